"""Parse raw web shop API responses, where each page is a JSON array of orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import pack_struct
from tillhouse.operators.columns import with_column_once
from tillhouse.operators.routing import Split
from tillhouse.specs import TIMESTAMP_NTZ
from tillhouse.tables import STAGED_ORDERS

ORDER_SCHEMA = STAGED_ORDERS.schema_without(
    "page_id", "order_position", "extract_date", "batch"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIMESTAMP_REGEX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_END_OF_PAGE_SENTINEL = "tillhouse:end-of-page"

# When parsed as text, a JSON string is indistinguishable from an object or array with the same
# content, and long numbers lose precision. So every string and numeric field value is first
# rewritten as a string prefixed with this tag. This does not change whether a page is valid JSON.
_TAG = "="
_JSON_STRING_REGEX = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER_REGEX = r"(:\s*+)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"


def validate_pages(pages_df: DataFrame) -> DataFrame:
    """Return one typed row per order, plus one row with ``corrupt_page`` set per invalid page.

    A page is valid if its entire payload is a single JSON array. A missing or unparseable field,
    such as a nested object, becomes null without invalidating the order or the page. For duplicate
    JSON keys, the last value is used.
    """
    tagged_payload = F.regexp_replace(
        "payload", f"{_JSON_STRING_REGEX}|{_JSON_NUMBER_REGEX}", f'$2"{_TAG}$1$3"'
    )
    # Spark's JSON functions ignore trailing content after the first value. Append a sentinel and
    # parse through to it to verify that the payload is exactly one array.
    wrapped_payload = F.concat(
        F.lit("["), tagged_payload, F.lit(f',["{_END_OF_PAGE_SENTINEL}"]]')
    )
    parts = F.from_json(wrapped_payload, "array<array<string>>", _STRICT_JSON_OPTIONS)
    is_valid = F.expr(
        "(size(_parts) = 2 AND get(_parts, 0) IS NOT NULL"
        f" AND get(get(_parts, 1), 0) = '{_END_OF_PAGE_SENTINEL}') IS TRUE"
    )
    exploded_df = (
        with_column_once(pages_df, "_parts", parts)
        .select(
            "page_id",
            F.when(~is_valid, pack_struct(pages_df.columns)).alias("corrupt_page"),
            F.when(is_valid, F.get("_parts", 0)).alias("_elements"),
        )
        .selectExpr(
            "page_id",
            "corrupt_page",
            "posexplode_outer(_elements) AS (_index, _element)",
        )
        .filter("startswith(_element, '{') OR corrupt_page IS NOT NULL")
    )
    fields = F.json_tuple("_element", *[_TAG + name for name in ORDER_SCHEMA.names])
    return exploded_df.select("*", fields.alias(*ORDER_SCHEMA.names)).select(
        "page_id",
        F.expr("_index + 1 AS order_position"),
        *[_cast_field(name).alias(name) for name in ORDER_SCHEMA.names],
        "corrupt_page",
    )


def split_pages(validated_df: DataFrame) -> Split:
    """Split validated rows into parsed orders and the original corrupt pages."""
    corrupt_df = validated_df.filter("corrupt_page IS NOT NULL")
    return Split(
        validated_df.filter("corrupt_page IS NULL").drop("corrupt_page"),
        corrupt_df.selectExpr("corrupt_page.*", "'corrupt_page' AS reason"),
    )


def parse_orders(pages_df: DataFrame) -> Split:
    """Validate and split pages. Intended for callers that use only one of the two outputs."""
    return split_pages(validate_pages(pages_df))


def _cast_field(name: str) -> Column:
    value = F.col(name)
    data_type = ORDER_SCHEMA[name].dataType
    untagged = F.substr(value, F.lit(len(_TAG) + 1))
    text = F.when(value.startswith(_TAG), untagged).when(
        value.isin("true", "false"), value
    )
    if data_type == TIMESTAMP_NTZ:
        text = F.when(text.rlike(_ISO_TIMESTAMP_REGEX), text)
    return text.try_cast(data_type.simpleString())
