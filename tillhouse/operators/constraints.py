"""Database-style constraint checks: not null, max length, data type, unique and foreign key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.functions.money import zero_if_null
from tillhouse.functions.names import ColumnOrName, as_column, quoted
from tillhouse.functions.rules import Rules, all_matching_rules
from tillhouse.operators.key_bitmaps import join_bitmaps, build_key_bitmaps
from tillhouse.operators.lookups import mark_matched, new_members
from tillhouse.operators.routing import Split, split_by_reason, with_reject_reason
from tillhouse.specs import Field, TableSpec
from tillhouse.tables import CUSTOMER, PRODUCT, UNKNOWN_KEY


def _present_fields(df: DataFrame, spec: TableSpec) -> list[Field]:
    columns = set(df.columns)
    return [field for field in spec.fields if field.name in columns]


def _fields_to_cast(df: DataFrame, spec: TableSpec) -> list[Field]:
    return [
        f for f in _present_fields(df, spec) if df.schema[f.name].dataType != f.type
    ]


def not_null_rules(df: DataFrame, spec: TableSpec) -> Rules:
    """Build a rule that flags nulls for each required column in ``df``."""
    return {
        f"missing_{f.name}": F.isnull(f.name)
        for f in _present_fields(df, spec)
        if f.required
    }


def max_length_rules(df: DataFrame, spec: TableSpec) -> Rules:
    """Build a rule that flags values over the declared length for each string column in ``df``."""
    return {
        f"{field.name}_too_long": F.expr(
            f"length({quoted(field.name)}) > {field.width}"
        )
        for field in _present_fields(df, spec)
        if field.width
    }


def conversion_rules(df: DataFrame, spec: TableSpec) -> Rules:
    """Build a rule that flags failed casts for each column whose type differs from the spec."""
    return {
        f"unconvertible_{f.name}": F.isnotnull(f.name)
        & F.col(f.name).try_cast(f.type).isNull()
        for f in _fields_to_cast(df, spec)
    }


def convert_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to their declared types. Values that cannot be cast become null.

    Fractional numbers cast to an integer type are truncated toward zero.
    """
    casts = {f.name: F.col(f.name).try_cast(f.type) for f in _fields_to_cast(df, spec)}
    return df.withColumns(casts) if casts else df


def check_columns(df: DataFrame, spec: TableSpec, widths: bool = True) -> Split:
    """Validate rows against the table's column constraints and cast accepted rows to its types.

    Strings are never truncated. Rejected rows keep their original values.
    """
    rules = {
        **not_null_rules(df, spec),
        **conversion_rules(df, spec),
        **(max_length_rules(df, spec) if widths else {}),
    }
    accepted, rejected = split_by_reason(with_reject_reason(df, rules))
    return Split(convert_types(accepted, spec), rejected)


def column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count not-null and max-length violations for each string column with a declared width."""
    column_stats = []
    for field in _present_fields(df, spec):
        if field.width:
            length = F.length(field.name)
            column_stats.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.width).alias("max_width"),
                    F.lit(field.required).alias("is_required"),
                    F.count_if(length.isNull() & field.required).alias(
                        "null_violations"
                    ),
                    F.count_if(length > field.width).alias("width_violations"),
                    F.max(length).alias("longest"),
                )
            )
    return df.agg(F.array(*column_stats).alias("reports")).select(F.inline("reports"))


def duplicate_keys(df: DataFrame, key: ColumnOrName) -> DataFrame:
    """Return each duplicated ``key_value`` with its total and distinct row counts."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        row_counts.groupBy(as_column(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def require_unique(df: DataFrame, *keys: str) -> None:
    """Raise ``DataError`` unless each key column is individually unique."""
    for key in keys:
        duplicate = duplicate_keys(df.select(key), key).first()
        if duplicate:
            raise DataError(
                f"{key} {duplicate.key_value!r} occurs {duplicate.row_count} times"
            )


def find_orphans(child: DataFrame, parent: DataFrame, join_key: str) -> DataFrame:
    """Return child rows with no matching parent. Rows with a null key are not orphans."""
    return new_members(child.filter(F.isnotnull(join_key)), parent, join_key)


def orphan_facts(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return facts with unmatched foreign keys, listing those key columns in ``broken_keys``.

    The guest customer key needs no dimension row. Guest facts are salted with a hash of their
    foreign keys to avoid join skew, as they would otherwise all go to a single task.
    """
    flagged_facts, rules = facts, {}
    for key, dimension in dimensions.items():
        is_guest = F.lit(key == CUSTOMER.surrogate_key) & F.col(key).eqNullSafe(
            UNKNOWN_KEY
        )
        join_key = F.when(is_guest, F.hash(*dimensions)).otherwise(F.col(key))
        dimension_keys = dimension.select(F.col(key).alias("_sought"))
        match_flag = f"_has_{key}"
        flagged_facts = flagged_facts.withColumn("_sought", join_key)
        bitmaps = None
        if key in (CUSTOMER.surrogate_key, PRODUCT.surrogate_key):
            bitmaps = build_key_bitmaps(
                dimension_keys.withColumn(match_flag, F.lit(True)), "_sought"
            )
        if bitmaps is None:
            flagged_facts = mark_matched(
                flagged_facts, dimension_keys, "_sought", match_flag
            )
        else:
            flagged_facts = join_bitmaps(flagged_facts, bitmaps, "_sought")
        rules[key] = ~(F.col(match_flag).eqNullSafe(True) | is_guest)
    broken_keys = all_matching_rules(rules)
    return flagged_facts.select(
        *facts.columns, broken_keys.alias("broken_keys")
    ).filter("broken_keys <> ''")


def orphan_summary(
    orphans: DataFrame, keys: Sequence[str], amount_column: str
) -> DataFrame:
    """Return the orphan row count, distinct orphan key count and total amount per key column."""
    key_values = F.create_map(
        *[part for key in keys for part in (F.lit(key), F.col(key))]
    )
    violations = (
        orphans.withColumn("key_column", F.explode(F.split("broken_keys", ",")))
        .select(
            "key_column", key_values[F.col("key_column")].alias("_value"), amount_column
        )
        .withColumn("_orphan", F.lit(True))
    )
    all_key_columns = orphans.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(keys))).alias("key_column")
    )
    return (
        violations.unionByName(all_key_columns, allowMissingColumns=True)
        .groupBy("key_column")
        .agg(
            F.count("_orphan").alias("orphan_rows"),
            F.count_distinct("_value").alias("orphan_keys"),
            zero_if_null(F.sum(amount_column)).alias(f"orphan_{amount_column}"),
        )
    )
