"""Column operations for conforming DataFrames to table schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.names import quoted
from tillhouse.functions.text import full_name
from tillhouse.specs import RUN_TIME, Field, TableSpec


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a ``mapping`` of old names to new names."""
    return df.selectExpr(
        *[f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items()]
    )


def add_audit_columns(
    df: DataFrame, run_ts: datetime, source_system: str | None = None
) -> DataFrame:
    """Add the ``extract_date`` audit column and, if given, ``source_system``."""
    audited_df = df.withColumn("extract_date", timestamp_literal(run_ts))
    return (
        audited_df.withColumn("source_system", F.lit(source_system))
        if source_system
        else audited_df
    )


def add_full_name(customers: DataFrame) -> DataFrame:
    """Add ``full_name``, built from ``first_name`` and ``last_name``."""
    return customers.withColumn("full_name", full_name("first_name", "last_name"))


def apply_defaults(
    df: DataFrame, spec: TableSpec, run_ts: datetime | None = None
) -> DataFrame:
    """Add the table's columns missing from ``df``, filled with their declared default or null.

    Nulls in existing columns are left unchanged.
    """
    existing_columns = set(df.columns)
    defaults = {
        f.name: _default_value(f, run_ts)
        for f in spec.fields
        if f.name not in existing_columns
    }
    return df.withColumns(defaults) if defaults else df


def _default_value(field: Field, run_ts: datetime | None) -> Column:
    if field.default is not RUN_TIME:
        return F.lit(field.default).cast(field.type.simpleString())
    if run_ts is None:
        raise ValueError(f"{field.name} defaults to the run time, but none was given")
    return timestamp_literal(run_ts)


def conform_to_schema(
    df: DataFrame,
    spec: TableSpec,
    run_ts: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast and reorder columns to match the table schema, adding missing ones with defaults.

    Other columns are dropped unless listed in ``keep``.
    """
    extra_columns = [quoted(name) for name in keep if name not in spec.columns]
    casts = [
        f"CAST({quoted(field.name)} AS {field.type.simpleString()}) AS {quoted(field.name)}"
        for field in spec.fields
    ]
    return apply_defaults(df, spec, run_ts).selectExpr(*casts, *extra_columns)


def union_branches(*branches: DataFrame) -> DataFrame:
    """Union all branches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), branches
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines a projected expression into each filter, but does not inline the
    output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_columns = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_columns:
        name = f"_{name}"
    return name
