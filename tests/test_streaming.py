"""Tests for streaming replays, restarts and invalid rows. Final outputs are verified with SQL."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import RUN_TS, dimensions, table, values
from tillhouse.operators.history_checks import check_scd2
from tillhouse.sources.landing import LANDED_SCHEMAS
from tillhouse.sources.price_files import read_price_file_stream
from tillhouse.streaming import latest, loads, staging, state
from tillhouse.streaming.replay import (
    process_available_data,
    assign_batches_by_hash,
    assign_batches_by_time,
    replay,
    read_parquet_stream,
    write_replay_batches,
)
from tillhouse.tables import CUSTOMER, FACT_SALES


@pytest.fixture
def crash_and_resume(spark, tmp_path, monkeypatch):
    """Return a runner that crashes a job between a batch's write and commit, then restarts it."""

    def failing_for_each_batch(stream, directory, handler):
        def process_then_crash(batch, batch_id):
            handler(batch, batch_id)
            raise RuntimeError("power cut")

        return state.for_each_batch(stream, directory, process_then_crash)

    def run(df, module, job):
        input_dir = str(tmp_path / "inbox")
        df.write.mode("append").parquet(input_dir)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(module, "for_each_batch", failing_for_each_batch)
            process_available_data(
                spark, job(read_parquet_stream(spark, input_dir, df.schema))
            )
        process_available_data(
            spark, job(read_parquet_stream(spark, input_dir, df.schema))
        )

    return run


def test_state_table_applies_each_batch_once_across_compactions(spark, warehouse):
    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    totals = state.StateTable(warehouse, "totals", sum_by_key, fold_every=3)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        totals.upsert(
            spark.range(batch_id + 1).selectExpr("id AS key", "1L AS n"), batch_id
        )
    assert values(totals.read()) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]
    assert totals.parts().count() == 4 + 5
    superseded = [
        path.removeprefix(totals.folder)
        for path in state.list_superseded_state_dirs(warehouse)
    ]
    assert superseded == ["/snapshots/v000000", "/changes/v000001", "/changes/v000002"]


def test_replayed_batch_is_not_double_counted(spark, warehouse, crash_and_resume):
    for _ in range(2):
        sales = table(
            spark, "pos_sales", {}, {"transaction_date": "2024-01-14 12:59:59.999999"}
        )
        crash_and_resume(sales, latest, partial(latest.track_hourly_sales, warehouse))
    assert values(latest.hourly_sales(warehouse).read(), "row_count", "quantity") == [
        (4, 12)
    ]


def test_replayed_batch_does_not_duplicate_facts(spark, warehouse, crash_and_resume):
    sales = table(spark, "pos_sales", {}, {"transaction_id": "T2", "store_id": "S9"})
    job = partial(
        loads.merge_arriving_sales,
        warehouse,
        dims=dimensions(spark),
        clock=lambda: RUN_TS,
    )
    crash_and_resume(sales, loads, job)
    assert values(warehouse.read(FACT_SALES), "transaction_id", "sales_key") == [
        ("T1", 1)
    ]
    assert "unknown_store" in values(
        warehouse.quarantine("fact_sales").read(), "reason"
    )


def test_replayed_batch_does_not_duplicate_scd2_versions(
    spark, warehouse, crash_and_resume
):
    for changes in ({"01": "A", "02": "B"}, {"03": "B", "04": "A"}):
        rows = [
            {"last_modified_date": f"2024-01-{d}", "city": city}
            for d, city in changes.items()
        ]
        job = partial(loads.track_customer_history, warehouse)
        crash_and_resume(table(spark, "crm_customers", *rows), loads, job)
    history = loads.customer_history(warehouse).read()
    assert values(history, "customer_key", "day(start_date)") == [
        (1, 1),
        (2, 2),
        (3, 4),
    ]
    assert check_scd2(history, CUSTOMER).count() == 0


def test_batch_does_not_scan_expired_versions_in_snapshot(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    history = loads.customer_history(warehouse)

    def run_batch(changes):
        rows = [
            {"last_modified_date": f"2024-01-{d}", "city": city}
            for d, city in changes.items()
        ]
        customers = table(spark, "crm_customers", *rows)
        customers.coalesce(1).write.mode("append").parquet(input_dir)
        stream = read_parquet_stream(spark, input_dir, customers.schema)
        process_available_data(spark, loads.track_customer_history(warehouse, stream))

    run_batch({"01": "A", "02": "B", "03": "C"})
    expired_files = Path(history.folder).glob("snapshots/*/is_current=false/*.parquet")
    original_contents = {file: file.read_bytes() for file in expired_files}
    assert original_contents
    for file, content in original_contents.items():
        # Deliberately corrupt the file so that any batch that reads it fails.
        file.write_bytes(bytes(len(content)))
    run_batch({"04": "C", "05": "A"})
    run_batch({"06": "B"})
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert values(history.read(), "customer_key", "city") == list(enumerate("ABCAB", 1))
    assert check_scd2(history.read(), CUSTOMER).count() == 0


def test_replayed_batch_stages_deduplicated_rows_exactly_once(
    spark, warehouse, crash_and_resume
):
    for quantities in ([1, 1, 2], [2, 3]):
        sales = table(spark, "pos_sales", *[{"quantity": n} for n in quantities])
        crash_and_resume(sales, staging, partial(staging.stage_first_copies, warehouse))
    assert values(warehouse.read(staging.STREAMED_SALES), "quantity") == [1, 2, 3]


def test_deduplication_evicts_old_state_and_ignores_future_timestamps(
    spark, warehouse, tmp_path
):
    def run_batch(extract_date, **event_times):
        rows = [
            {
                "transaction_id": txn_id,
                "transaction_date": event_time,
                "extract_date": extract_date,
            }
            for txn_id, event_time in event_times.items()
        ]
        table(spark, "pos_sales", *rows).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        stream = read_parquet_stream(
            spark, str(tmp_path / "inbox"), LANDED_SCHEMAS["pos_sales"]
        )
        query = (
            staging.stage_first_copies(warehouse, stream)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    run_batch("2024-01-08", a="2024-01-08", future="2031-01-01")
    num_state_rows = run_batch(
        "2024-01-08", a="2024-01-08", b="2024-01-01 00:00:01", old="2024-01-01"
    )
    assert num_state_rows == 2
    assert run_batch("2024-02-01", c="2024-02-01") == 1
    assert values(warehouse.read(staging.STREAMED_SALES), "transaction_id") == [
        "a",
        "b",
        "c",
    ]
    quarantined = warehouse.quarantine("streamed_sales").read()
    assert values(quarantined, "transaction_id", "reason") == [
        ("future", "future_date"),
        ("old", "too_late"),
    ]


def test_each_price_file_is_loaded_once_regardless_of_age(spark, warehouse, tmp_path):
    input_dir = Path(tmp_path, "prices")
    input_dir.mkdir()
    for years_old, name in enumerate(("pricing_a.csv", "notes.csv", "pricing_b.csv")):
        (input_dir / name).write_bytes(b"header\nV,P,1,2024-01-02\nshort line")
        mtime = RUN_TS.replace(year=RUN_TS.year - years_old).timestamp()
        os.utime(input_dir / name, (mtime, mtime))
        process_available_data(
            spark,
            staging.stage_price_stream(
                warehouse, read_price_file_stream(spark, str(input_dir))
            ),
        )
    spec = staging.STREAMED_PRICES
    for output_table in (warehouse.table(spec), warehouse.quarantine(spec.name)):
        assert values(output_table.read(), "file_name") == [
            "pricing_a.csv",
            "pricing_b.csv",
        ]


def test_invalid_stock_levels_pages_and_orders_are_quarantined(spark, warehouse):
    stock = table(
        spark,
        "stock_levels",
        {},
        {"snapshot_date": "2024-01-16", "quantity_on_hand": None},
    )
    pages = table(
        spark, "order_pages", {"payload": '[{}, {"order_id": "W"}]'}, {"page_id": 2}
    )
    replay(stock, F.lit(0), partial(latest.track_stock, warehouse))
    replay(pages, F.lit(0), partial(latest.track_orders, warehouse))
    assert values(latest.current_stock(warehouse).read(), "quantity_on_hand") == [30]
    names = ("streamed_stock", "streamed_orders")
    assert [values(warehouse.quarantine(name).read(), "reason") for name in names] == [
        ["missing_quantity_on_hand"],
        ["corrupt_page", "missing_order_id"],
    ]


def test_replay_batches_contain_each_row_exactly_once(spark):
    rows = [
        {"quantity": n, "extract_date": f"2024-01-0{n // 4 + 1}"} for n in range(24)
    ]
    sales = table(spark, "pos_sales", *rows)
    time_batches, hash_batches = (
        [
            values(spark.read.parquet(path), "quantity")
            for path in write_replay_batches(sales, batch_expr)
        ]
        for batch_expr in (
            assign_batches_by_time(sales, "extract_date"),
            assign_batches_by_hash("quantity"),
        )
    )
    assert time_batches == [list(range(start, start + 8)) for start in (0, 8, 16)]
    assert all(hash_batches) and sorted(sum(hash_batches, [])) == list(range(24))
