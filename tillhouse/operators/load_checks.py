"""Post-load audit for missing sales, duplicate facts, orphaned foreign keys and invalid history."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.operators.columns import union_branches
from tillhouse.operators.constraints import orphan_facts
from tillhouse.operators.history_checks import flag_invalid_versions
from tillhouse.operators.lookups import (
    Dimensions,
    enrich,
    lookup_required_keys,
    missing_key_rules,
)
from tillhouse.operators.sales import is_positive
from tillhouse.tables import CUSTOMER

ROW_COUNT_COLUMNS = ("staged_rows", "facts")
VIOLATION_COLUMNS = (
    "missing_sales",
    "repeated_facts",
    "orphan_facts",
    "broken_versions",
)


class LoadAuditInputs(NamedTuple):
    """Input DataFrames for the load audit.

    Attributes:
        staged: staged sales, assigned to a nightly load by ``extract_date``.
        facts: inserted facts, assigned to a nightly load by ``load_date``.
        other_facts: must include all remaining facts for the transactions in either of the above.
        versions: customer versions, assigned to a nightly load by ``record_created_date``.
        excused: transactions whose staged rows are excluded from the audit.
    """

    staged: DataFrame
    facts: DataFrame
    other_facts: DataFrame
    versions: DataFrame
    excused: DataFrame | None = None


def night_verdicts(
    inputs: LoadAuditInputs, dims: Dimensions, audit_date: date | None = None
) -> DataFrame:
    """Return row counts, four violation counts and a ``passed`` flag for each ``night``.

    A night passes if it has no violations. A sale is missing if it was loadable but has no fact
    loaded on or before that night. A fact is a duplicate if its transaction also has a lower
    ``sales_key``, and an orphan if any foreign key has no dimension row. Passing ``audit_date``
    restricts the audit to one night and saves two shuffles of the transactions.
    """
    staged = inputs.staged.withColumn("night", truncate_to_day("extract_date"))
    facts = inputs.facts.withColumn("night", truncate_to_day("load_date"))
    versions = inputs.versions.withColumn(
        "night", truncate_to_day("record_created_date")
    )
    check_results = [
        _transaction_violations(
            _mark_loadable(staged, dims), facts, inputs, audit_date
        ),
        orphan_facts(facts, dims.by_key(facts)).selectExpr(
            "night", "1 AS orphan_facts"
        ),
        flag_invalid_versions(versions, CUSTOMER).selectExpr(
            "night", "INT(is_broken) AS broken_versions"
        ),
    ]
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*ROW_COUNT_COLUMNS, *VIOLATION_COLUMNS)
    ]
    summary = union_branches(*check_results).groupBy("night").agg(*sums)
    if audit_date:
        summary = summary.filter(F.col("night") == audit_date)
    return summary.withColumn("passed", F.greatest(*VIOLATION_COLUMNS) == 0)


def _mark_loadable(staged: DataFrame, dims: Dimensions) -> DataFrame:
    """Add ``is_due``, true for valid sales whose required keys resolve. Never duplicates rows."""
    unique_stores = dims.store.groupBy("store_id").agg(
        F.max("store_key").alias("store_key")
    )
    with_keys = lookup_required_keys(
        staged, replace(dims, store=unique_stores), "transaction_date"
    )
    return with_keys.withColumn(
        "is_due", is_positive() & ~F.greatest(*missing_key_rules().values())
    )


def _transaction_violations(
    staged: DataFrame,
    facts: DataFrame,
    inputs: LoadAuditInputs,
    audit_date: date | None,
) -> DataFrame:
    """Count staged rows, facts, duplicate facts and missing sales per night and transaction."""
    group_keys = ["night", "transaction_id"]
    audited_rows = union_branches(
        staged.select(*group_keys, "is_due"),
        facts.selectExpr(*group_keys, "sales_key", "true is_fact"),
    )
    nightly_aggs = [
        F.count("is_due").alias("staged_rows"),
        F.max("is_due").alias("is_due"),
        F.max("is_fact").alias("has_fact"),
        F.count("sales_key").alias("facts"),
        F.min("sales_key").alias("lowest_key"),
    ]
    # Facts loaded on audit_date are already in audited_rows, so avoid shuffling them twice.
    remaining_facts = (
        facts.filter(~F.col("night").eqNullSafe(audit_date)) if audit_date else facts
    )
    history = union_branches(remaining_facts, inputs.other_facts).selectExpr(
        "transaction_id",
        "sales_key AS any_key",
        "DATE(load_date) AS any_night",
        "false is_excused",
    )
    if inputs.excused is not None:
        history = union_branches(
            history, inputs.excused.selectExpr("transaction_id", "true is_excused")
        )
    history = history.filter("transaction_id IS NOT NULL")
    history_aggs = [
        F.min("any_key").alias("first_key"),
        F.min("any_night").alias("first_night"),
        F.max("is_excused").alias("is_excused"),
    ]
    if audit_date:
        grouped = union_branches(
            audited_rows.filter(F.col("night") == audit_date), history
        ).groupBy("transaction_id")
        is_loaded = F.expr("has_fact AND transaction_id IS NOT NULL")
        transactions = grouped.agg(
            F.max("night").alias("night"), *nightly_aggs, *history_aggs
        ).withColumns(
            {
                "first_key": F.least(
                    "first_key", F.when(is_loaded, F.col("lowest_key"))
                ),
                "first_night": F.least(
                    "first_night", F.when(is_loaded, F.col("night"))
                ),
            }
        )
    else:
        first_loads = history.groupBy("transaction_id").agg(*history_aggs)
        per_night = audited_rows.groupBy(*group_keys).agg(*nightly_aggs)
        transactions = enrich(per_night, first_loads, "transaction_id", hot=False)
    is_expected = "(has_fact OR is_due AND is_excused IS NOT TRUE) IS TRUE"
    return transactions.selectExpr(
        "night",
        "IF(is_excused, 0, staged_rows) AS staged_rows",
        "facts",
        "facts - INT(lowest_key = first_key) AS repeated_facts",
        f"INT({is_expected} AND (first_night <= night) IS NOT TRUE) AS missing_sales",
        "has_fact",
    ).filter("has_fact OR staged_rows > 0")
