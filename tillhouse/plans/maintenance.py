"""Table maintenance: compaction, statistics, and repair of dimension history and facts."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.operators.history_checks import (
    RepairResult,
    repair_history,
    remap_fact_keys,
)
from tillhouse.operators.lookups import Dimensions
from tillhouse.operators.routing import split_by_reason
from tillhouse.operators.sales import apply_fact_repairs
from tillhouse.operators.skew import range_partition
from tillhouse.operators.statistics import (
    combine_statistics,
    partition_statistics,
    table_statistics,
)
from tillhouse.session import materialize
from tillhouse.sources.warehouse import (
    StoredTable,
    Warehouse,
    format_batch_label,
    get_partition_fingerprints,
    lookup_fingerprint,
)
from tillhouse.specs import TableSpec
from tillhouse.tables import CUSTOMER, DIM_CUSTOMER, FACT_SALES

ROWS_PER_FILE = 5_000_000

# Split a small table across idle cores only while each file still gets at least this many rows.
_MIN_ROWS_PER_FILE = 25_000


def compact(table: StoredTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite a table into similarly sized files, range-partitioned by its layout columns.

    The ranges do not overlap, so Parquet min/max statistics enable data skipping. The old files
    stay readable throughout and are replaced only if the row counts match.
    """
    df = table.read()
    row_count = df.count()

    def check_row_count(written: DataFrame) -> None:
        if (new_count := written.count()) != row_count:
            raise DataError(
                f"Compacting {table.spec.name} turned {row_count} rows into {new_count}"
            )

    parallelism = min(
        table.spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_FILE
    )
    num_ranges = max(math.ceil(row_count / rows_per_file), parallelism, 1)
    return table.replace(
        range_partition(df, table.spec.layout, num_ranges), check=check_row_count
    ).read()


def _statistics_table(warehouse: Warehouse, spec: TableSpec) -> StoredTable:
    return warehouse.table(TableSpec("statistics", f"{spec.name}_partitions"))


def refresh_statistics(warehouse: Warehouse, spec: TableSpec) -> None:
    """Refresh a fact table's statistics, reading only the partitions that changed."""
    facts = warehouse.read(spec)
    stats_table = _statistics_table(warehouse, spec)
    partition_col = spec.partition_by
    fingerprints = get_partition_fingerprints(facts)
    current_fingerprint = lookup_fingerprint("partition_value", fingerprints)

    def compute_stats(df: DataFrame) -> DataFrame:
        return partition_statistics(df, partition_col).withColumn(
            "files", current_fingerprint
        )

    if not stats_table.exists() or "files" not in stats_table.read().columns:
        stats_table.replace(compute_stats(facts))
        return
    stats = stats_table.read()
    old_fingerprints = dict(
        stats.selectExpr("string(partition_value)", "files").collect()
    )
    if old_fingerprints != fingerprints:
        is_changed = ~lookup_fingerprint(partition_col, old_fingerprints).eqNullSafe(
            lookup_fingerprint(partition_col, fingerprints)
        )
        unchanged_stats = stats.filter(F.col("files") == current_fingerprint)
        stats_table.replace(
            unchanged_stats.unionByName(compute_stats(facts.filter(is_changed)))
        )


def read_statistics(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return a fact table's statistics as of the last refresh, one row per column."""
    return combine_statistics(_statistics_table(warehouse, spec).read())


def store_profile(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Compute and store exact statistics for any table. Requires two full scans."""
    table = warehouse.table(TableSpec("statistics", f"{name}_profile"))
    return table.replace(table_statistics(df)).read()


def repair_customers(
    warehouse: Warehouse, dim: DataFrame, facts: DataFrame
) -> RepairResult:
    """Remove redundant customer versions, remap the facts' foreign keys, and rewrite both tables.

    Facts are written first: the surviving keys also exist in the old dimension, so readers never
    see orphaned facts.
    """
    repair = repair_history(dim, CUSTOMER)
    remapped = remap_fact_keys(facts, repair.merged, CUSTOMER.surrogate_key)
    warehouse.table(FACT_SALES).replace(range_partition(remapped, FACT_SALES.layout))
    return RepairResult(
        warehouse.table(DIM_CUSTOMER).replace(repair.dimension).read(), repair.merged
    )


def repair_facts(
    warehouse: Warehouse, facts: DataFrame, dims: Dimensions, run_ts: datetime
) -> DataFrame:
    """Repair and rewrite the sales facts, quarantining earlier loads of duplicate transactions.

    Returns all rows, including removed ones, with their ``repairs`` and any removal ``reason``.
    """
    repaired = materialize(apply_fact_repairs(facts, dims))
    warehouse.load_split(
        split_by_reason(repaired),
        "removed_facts",
        format_batch_label(run_ts),
        lambda df: warehouse.table(FACT_SALES).replace(
            range_partition(df, FACT_SALES.layout)
        ),
    )
    return repaired
