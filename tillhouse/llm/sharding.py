"""Split rows into contiguous shards of nearly equal byte size using global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.prefix_sums import with_prefix_sums
from tillhouse.operators.ordered import count_up_to
from tillhouse.session import materialize

# Bytes stored per record in addition to its text: an id and a length.
RECORD_OVERHEAD = 16


def record_size(text_column: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus the record overhead."""
    return (
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + RECORD_OVERHEAD
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order_column: str = "doc_id",
    size_column: str = "size",
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive, zero-based ``slot`` in that shard.

    The cumulative size of the sorted rows is split into ``num_shards`` equal ranges, and each row
    goes to the shard containing its midpoint. A shard therefore deviates from its target size by
    at most the largest row, and may be empty if a row exceeds the target. All columns are
    shuffled, so pass narrow rows.

    Every row is assigned, including duplicates. Null keys sort first, and ties are broken by size.
    A size that is null or below one counts as one. Existing ``shard`` and ``slot`` columns are
    replaced, and empty input produces no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    sized = df.select(
        F.struct("*").alias("row"),
        F.col(order_column).alias("key"),
        F.greatest(F.col(size_column).cast("long"), F.lit(1)).alias("size"),
    )
    measures = {"bytes_before": F.col("size"), "rows_before": F.lit(1)}
    with_sums, totals = with_prefix_sums(materialize(sized), ["key", "size"], measures)

    twice_total = 2 * max(totals["bytes_before"], 1)
    shard_expr = (
        f"CAST(2 * bytes_before + size AS DECIMAL(20)) * {num_shards} DIV {twice_total}"
    )
    assigned = materialize(
        with_sums.selectExpr("row", "rows_before", f"INT({shard_expr}) AS shard")
    )
    shard_starts = assigned.groupBy("shard").agg(F.min("rows_before").alias("opening"))
    slot = F.col("rows_before") - F.col("opening")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    # Safe to broadcast: there is only one start offset per shard.
    return (
        assigned.join(F.broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the documents, in id order, as one Parquet file per ``shard=N`` in a new directory.

    Boundaries are computed from ids and sizes alone, so the texts are shuffled only once. Rows
    with the same id stay together, in the last shard that :func:`assign_shards` assigns to them.
    """
    sizes = docs.select(
        F.col(id_column).alias("id"), record_size(text_column).alias("size")
    )
    shard_starts = (
        assign_shards(sizes, num_shards, "id")
        .groupBy("shard")
        .agg(F.min("id").alias("id"))
    )
    boundaries = sorted(shard_starts.dropna().collect())
    range_index = count_up_to(
        F.lit([boundary["id"] for boundary in boundaries]),
        len(boundaries),
        F.col(id_column),
    )
    shard = F.lit([0, *(boundary["shard"] for boundary in boundaries)])[range_index]
    partitioned = docs.withColumn("shard", shard).repartitionById(num_shards, "shard")
    partitioned.sortWithinPartitions("shard", id_column).write.partitionBy(
        "shard"
    ).parquet(output_dir)
