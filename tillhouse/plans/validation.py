"""Load validation, used to stop a failed nightly run from advancing its watermarks."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.functions.dates import date_key_of, truncate_to_day, timestamp_literal
from tillhouse.operators.load_checks import (
    VIOLATION_COLUMNS,
    LoadAuditInputs,
    night_verdicts,
)
from tillhouse.operators.lookups import Dimensions
from tillhouse.operators.sales import prefilter_facts
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse, format_batch_label
from tillhouse.specs import TableSpec
from tillhouse.tables import FACT_SALES

LOAD_CHECKS = TableSpec("audit", "load_checks", partition_by="batch")


def audit_loads(
    warehouse: Warehouse,
    inputs: LoadAuditInputs,
    dims: Dimensions,
    run_ts: datetime,
    only: date | None = None,
) -> DataFrame:
    """Write and return counts and pass/fail status for every load date, or just for ``only``."""
    results = night_verdicts(inputs, dims, only)
    written_df = warehouse.table(LOAD_CHECKS).replace_partition(
        results, format_batch_label(run_ts)
    )
    return written_df.drop("batch")


def require_balanced_counts(
    label: str, rows_read: int, rows_loaded: int, rows_rejected: int
) -> None:
    """Raise ``DataError`` unless rows read equals rows loaded plus rows rejected."""
    if rows_read != rows_loaded + rows_rejected:
        raise DataError(
            f"{label}: {rows_read} rows read, but {rows_loaded} loaded and {rows_rejected} rejected"
        )


def validate_run(
    warehouse: Warehouse,
    staged_sales: DataFrame,
    rejected_sales: DataFrame,
    run_ts: datetime,
) -> None:
    """Validate the facts and customer versions written by a run, and raise on any violation.

    ``staged_sales`` holds the rows the run tried to load, and ``rejected_sales`` those it rejected.
    Pre-existing violations do not fail the run: its new versions are compared only with current
    versions and those it expired.
    """
    dims = warehouse.dimensions()
    run_ts_col = timestamp_literal(run_ts)
    facts = warehouse.read(FACT_SALES)
    sale_days, candidate_facts = run_concurrently(
        warehouse.spark,
        staged_sales.select(truncate_to_day("transaction_date"))
        .dropna()
        .distinct()
        .collect,
        lambda: prefilter_facts(facts, staged_sales),
    )
    partition_filter = F.col("date_key").isin(
        [date_key_of(day) for (day,) in sale_days]
    )
    is_new = partition_filter & (F.col("load_date") == run_ts_col)
    versions = dims.customer.filter(
        F.col("is_current") | (F.col("end_date") == run_ts_col)
    )
    new_version_ts = F.when(F.col("record_created_date") == run_ts_col, run_ts_col)
    inputs = LoadAuditInputs(
        staged=staged_sales.withColumn("extract_date", run_ts_col),
        facts=facts.filter(is_new),
        other_facts=candidate_facts.filter(~is_new.eqNullSafe(True)).withColumn(
            "load_date", run_ts_col
        ),
        versions=versions.withColumn("record_created_date", new_version_ts),
        excused=rejected_sales.filter("reason NOT IN ('duplicate', 'already_loaded')"),
    )
    for result in audit_loads(warehouse, inputs, dims, run_ts, run_ts.date()).collect():
        if not result.passed:
            violations = ", ".join(
                f"{result[name]} {name}" for name in VIOLATION_COLUMNS if result[name]
            )
            raise DataError(
                f"The load of {result.night} failed its checks: {violations}"
            )
