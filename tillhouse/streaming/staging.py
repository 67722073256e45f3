"""Streams that append to staging. Each batch has its own partition, which a replay overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import epoch_micros
from tillhouse.operators.columns import union_branches
from tillhouse.operators.routing import Split, split_by_reason, with_reject_reason
from tillhouse.plans.extracts import TILL_COLUMNS
from tillhouse.session import materialize
from tillhouse.sources.price_files import validate_price_lines, split_price_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import STRING, TableSpec, required
from tillhouse.streaming.state import for_each_batch, get_stream_dir
from tillhouse.tables import STAGED_PRICES, STAGED_SALES

REPLAY_DAYS = 7


def _build_micro_batch_spec(name: str, base_spec: TableSpec) -> TableSpec:
    """Build a staging table spec with a micro-batch ID in place of the extract metadata."""
    metadata_cols = ("extract_date", "source_system", "batch")
    fields = [field for field in base_spec.fields if field.name not in metadata_cols]
    return TableSpec(
        "staging", name, (*fields, required("batch", STRING)), partition_by="batch"
    )


STREAMED_PRICES = _build_micro_batch_spec("streamed_prices", STAGED_PRICES)
STREAMED_SALES = _build_micro_batch_spec("streamed_sales", STAGED_SALES)


def _stage_micro_batch(
    warehouse: Warehouse, spec: TableSpec, split: Split, batch_id: int
) -> None:
    table = warehouse.table(spec)
    partition = str(batch_id)
    warehouse.load_split(
        split, spec.name, partition, lambda df: table.replace_partition(df, partition)
    )


def stage_price_stream(warehouse: Warehouse, files: DataFrame) -> DataStreamWriter:
    """Append valid lines from incoming price files to staging and quarantine invalid ones."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = materialize(validate_price_lines(batch_df))
        _stage_micro_batch(
            warehouse, STREAMED_PRICES, split_price_lines(lines_df), batch_id
        )

    return for_each_batch(
        files, get_stream_dir(warehouse, STREAMED_PRICES.name), process_batch
    )


def stage_first_copies(
    warehouse: Warehouse, sales: DataFrame, days: int = REPLAY_DAYS
) -> DataStreamWriter:
    """Deduplicate and stage sales, retaining state for ``days``. Input must be in extract order.

    Rows that are too late to deduplicate, or dated after their extract, are quarantined first.
    This prevents a future timestamp from advancing the watermark past on-time rows.
    """
    rules = {
        "future_date": F.expr("transaction_date > extract_date"),
        "too_late": F.expr(f"transaction_date <= extract_date - INTERVAL {days} DAYS"),
    }
    on_time_df, rejected_df = split_by_reason(with_reject_reason(sales, rules))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _stage_micro_batch(
            warehouse, STREAMED_SALES, split_by_reason(materialize(batch_df)), batch_id
        )

    output_df = union_branches(
        _deduplicate_within_watermark(on_time_df.select(*TILL_COLUMNS), days),
        rejected_df,
    )
    stream_dir = get_stream_dir(warehouse, STREAMED_SALES.name)
    return for_each_batch(output_df, stream_dir, process_batch).outputMode("update")


def _deduplicate_within_watermark(sales: DataFrame, days: int) -> DataFrame:
    """Emit each distinct row in the first batch that contains it. The watermark evicts old state.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Partial aggregation
    merges them before the shuffle. A row is new if its earliest and latest batch times match.
    """
    return (
        sales.withColumn(
            "_event_time", F.timestamp_micros(epoch_micros("transaction_date"))
        )
        .withColumn("_batch_time", F.current_timestamp())
        .withWatermark("_event_time", f"{days} days")
        .groupBy(*sales.columns, "_event_time")
        .agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .select(*sales.columns)
    )
