"""Data quality checks for staged data: flag invalid rows, count violations and route rejects."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import text
from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import totals
from tillhouse.functions.names import ColumnOrName, as_column, pack_struct
from tillhouse.functions.rules import Rules, all_matching_rules
from tillhouse.operators.columns import union_branches
from tillhouse.operators.lookups import Dimensions, lookup_date_key, mark_matched
from tillhouse.operators.sales import is_positive

ISSUE_DESCRIPTIONS = {
    "not_positive": "Quantity or unit price is zero or less",
    "total_mismatch": "The total is more than a cent away from quantity, price and discount",
    "future_date": "The sale is dated after its extract",
    "unknown_store": "The store is not in the store dimension",
    "unknown_product": "The product has no current version",
    "unknown_customer": "The customer is not known",
    "missing_quantity": "The quantity on hand or on order is missing",
    "negative_stock": "The quantity on hand is below zero",
    "restock_after_snapshot": "The last restock is dated after the snapshot",
    "missing_name": "The first or last name is missing",
    "duplicate": "A newer record of the same customer exists",
    "bad_email": "The email is not a well-formed address",
    "bad_phone": "The phone number has neither seven nor ten digits",
    "modified_before_created": "The record was modified before it was created",
}

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class QualityCheck(NamedTuple):
    """Data quality rules and the rows to check, joined to any reference data the rules need.

    Attributes:
        parts: cheaper sub-checks that together cover the rules and give the same counts. If
            present, the ``_rows`` column holds the number of source rows each row represents.
    """

    rows: DataFrame
    rules: Rules
    parts: tuple[QualityCheck, ...] = ()

    def only(self, *rule_names: str) -> QualityCheck:
        parts = [
            part.only(*[name for name in rule_names if name in part.rules])
            for part in self.parts
        ]
        rules = {name: self.rules[name] for name in rule_names}
        return QualityCheck(
            self.rows, rules, tuple(part for part in parts if part.rules)
        )


def stock_row_id() -> Column:
    """Build a composite id string from a stock row's store, product and snapshot date."""
    return F.concat_ws(
        "|", "store_id", "product_id", F.col("snapshot_date").cast("string")
    )


def _build_foreign_key_check(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> QualityCheck:
    """Build an ``unknown_<name>`` rule per parent table to flag unmatched non-null ``<name>_id``."""
    rules = {}
    for name, parent in parents.items():
        df = mark_matched(df, parent, f"{name}_id", f"_has_{name}")
        rules[f"unknown_{name}"] = F.expr(f"{name}_id IS NOT NULL AND NOT _has_{name}")
    return QualityCheck(df, rules)


def _build_quality_check(
    df: DataFrame, value_rules: Rules, parents: Mapping[str, DataFrame]
) -> QualityCheck:
    """Combine value and foreign key rules. Count-only checks look up each distinct id once."""
    fk_check = _build_foreign_key_check(df, parents)
    per_id_checks = [
        _build_foreign_key_check(
            df.groupBy(f"{name}_id").agg(F.count("*").alias("_rows")), {name: parent}
        )
        for name, parent in parents.items()
    ]
    return QualityCheck(
        fk_check.rows,
        {**value_rules, **fk_check.rules},
        (QualityCheck(df, value_rules), *per_id_checks),
    )


def known_members(dims: Dimensions) -> dict[str, DataFrame]:
    """Return the dimension rows a lookup can match: all stores, current products and customers."""
    return {
        "store": dims.store,
        "product": dims.product.filter("is_current"),
        "customer": dims.customer.filter("is_current"),
    }


def build_sales_check(
    sales: DataFrame, parents: Mapping[str, DataFrame]
) -> QualityCheck:
    """Build value and cross-field rules for sales, plus a foreign key rule per parent table."""
    expected_cents = "quantity * unit_price * (100 - coalesce(discount, 0.00BD))"
    value_rules = {
        "not_positive": ~is_positive(),
        "total_mismatch": F.expr(f"abs(total_amount * 100 - {expected_cents}) > 1"),
        "future_date": F.expr("transaction_date > extract_date"),
    }
    return _build_quality_check(sales, value_rules, parents)


def build_stock_check(
    stock: DataFrame, parents: Mapping[str, DataFrame]
) -> QualityCheck:
    """Build value, cross-field and store/product foreign key rules for stock snapshots."""
    value_rules = {
        "missing_quantity": F.expr(
            "quantity_on_hand IS NULL OR quantity_on_order IS NULL"
        ),
        "negative_stock": F.expr("quantity_on_hand < 0"),
        "restock_after_snapshot": truncate_to_day("last_restock_date")
        > F.col("snapshot_date"),
    }
    return _build_quality_check(
        stock, value_rules, {n: p for n, p in parents.items() if n != "customer"}
    )


def build_customer_check(customers: DataFrame) -> QualityCheck:
    """Build value and cross-field rules for customer records."""
    rules = {
        "missing_name": F.expr("first_name IS NULL OR last_name IS NULL"),
        "bad_email": ~text.is_valid_email(text.standard_email("email")),
        "modified_before_created": F.expr("last_modified_date < created_date"),
    }
    return QualityCheck(customers, rules)


def mark_invalid(check: QualityCheck) -> DataFrame:
    """Add ``issues``, listing every rule a row violates, and ``is_valid``, true if it has none."""
    source_columns = [
        name for name in check.rows.columns if not name.startswith("_has_")
    ]
    flagged = check.rows.select(
        *source_columns, all_matching_rules(check.rules).alias("issues")
    )
    return flagged.withColumn("is_valid", F.col("issues") == "")


def issue_summary(checks: Mapping[str, QualityCheck]) -> DataFrame:
    """Count ``affected_rows`` per ``source_table`` and ``issue_type``."""
    summaries = []
    for table, check in checks.items():
        for df, rules, _ in check.parts or [check]:
            weight = F.col("_rows") if "_rows" in df.columns else F.lit(1)
            sums = {
                name: F.sum(F.when(is_violated, weight))
                for name, is_violated in rules.items()
            }
            counts = df.agg(
                *[F.coalesce(n, F.lit(0)).alias(name) for name, n in sums.items()]
            )
            summaries.append(
                counts.withColumn("source_table", F.lit(table)).unpivot(
                    "source_table", list(rules), "issue_type", "affected_rows"
                )
            )
    return union_branches(*summaries)


def lookup_misses(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Return each unmatched lookup value with its sales count, amount and first/last seen dates."""
    parents = known_members(dims)
    df, fk_rules, _ = _build_foreign_key_check(
        lookup_date_key(sales, dims.date, "transaction_date"), parents
    )
    unmatched = {
        "date": F.when(
            F.isnull("date_key"), truncate_to_day("transaction_date").cast("string")
        ),
        **{
            name: F.when(fk_rules[f"unknown_{name}"], F.col(f"{name}_id"))
            for name in parents
        },
    }
    unmatched_columns = [value.alias(name) for name, value in unmatched.items()]
    return (
        df.select("total_amount", "extract_date", *unmatched_columns)
        .unpivot(
            ["total_amount", "extract_date"],
            list(unmatched),
            "lookup_name",
            "missing_value",
        )
        .filter("missing_value IS NOT NULL")
        .groupBy("lookup_name", "missing_value")
        .agg(
            F.count("*").alias("missed_rows"),
            *totals("total_amount"),
            F.min("extract_date").alias("first_seen"),
            F.max("extract_date").alias("last_seen"),
        )
    )


def find_rule_violations(check: QualityCheck, rule_name: str) -> DataFrame:
    """Return the rows that violate the given rule, with ``reason`` set to its name."""
    return check.rows.filter(check.rules[rule_name]).withColumn(
        "reason", F.lit(rule_name)
    )


def normalize_rejects(
    rejects: Mapping[str, tuple[DataFrame, ColumnOrName]],
) -> DataFrame:
    """Union rejected rows with different schemas into a common error schema.

    ``rejects`` maps each source table to its rejected rows and a column that identifies each row.
    ``row_text`` holds the full row, serialized losslessly as JSON.
    """
    errors = []
    for table, (df, row_id) in rejects.items():
        payload = pack_struct(name for name in df.columns if name != "reason")
        errors.append(
            df.select(
                F.lit(table).alias("source_table"),
                "reason",
                as_column(row_id).cast("string").alias("row_id"),
                F.to_json(payload, _LOSSLESS_JSON).alias("row_text"),
            )
        )
    return union_branches(*errors)
