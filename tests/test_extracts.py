"""Tests for the output and rerun behavior of extracts, watermarks, backfills and change feeds."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import NEXT_RUN_TS, RUN_TS, get_file_mtimes, table, values
from tillhouse.errors import UnknownSourceError
from tillhouse.operators.increments import BEGINNING_OF_TIME, high_water
from tillhouse.plans import feeds
from tillhouse.plans.backfill import Backfill
from tillhouse.plans.bookmarks import Watermarks
from tillhouse.queries.increments import staged_high_water_marks
from tillhouse.tables import DIM_CUSTOMER, EXTRACT_LOG, STAGED_SALES

START = datetime(2024, 1, 1)


def make_sales_at(spark, **timestamps):
    rows = [
        {"transaction_id": txn_id, "transaction_date": ts}
        for txn_id, ts in timestamps.items()
    ]
    return table(spark, "pos_sales", *rows)


@pytest.fixture
def seeded(warehouse):
    Watermarks(warehouse).seed(START, START)
    return warehouse


def test_watermark_is_monotonic_and_capped_at_run_time(seeded):
    watermarks = Watermarks(seeded)
    later_ts = datetime(2024, 1, 9)
    watermarks.advance(
        {"pos_sales": later_ts, "stock_levels": datetime(2031, 1, 1)}, RUN_TS
    )
    watermarks.advance({"pos_sales": START, "crm_customers": None}, NEXT_RUN_TS)
    watermarks.seed(BEGINNING_OF_TIME, NEXT_RUN_TS)
    assert values(watermarks.read(), "source_table", "watermark_value") == [
        ("crm_customers", START),
        ("pos_sales", later_ts),
        ("stock_levels", RUN_TS),
    ]
    watermarks.reset("pos_sales", None, NEXT_RUN_TS)
    assert Watermarks(seeded).get("pos_sales") is None


def test_unknown_source_raises_without_advancing_watermarks(seeded):
    with pytest.raises(UnknownSourceError):
        Watermarks(seeded).advance({"pos_sales": RUN_TS, "returns": RUN_TS}, RUN_TS)
    assert Watermarks(seeded).get("pos_sales") == START


def test_high_watermark_of_empty_table_is_min_timestamp(spark):
    watermark_df = high_water(table(spark, "stock_levels"), "snapshot_date")
    assert values(watermark_df, "high_water") == [BEGINNING_OF_TIME]


def test_backfill_resumes_without_rewriting_completed_slices(spark, warehouse):
    sales_df = make_sales_at(
        spark, a="2023-12-31 23:59", b=START, c="2024-01-07 23:59", d="2024-01-08"
    )

    def make_backfill(days=7):
        return Backfill(
            warehouse, "history", sales_df, "transaction_date", days, START.date()
        )

    assert make_backfill().run(stop_after=1) == [date(2023, 12, 25)]
    mtimes_before = get_file_mtimes(f"{warehouse.root}/staging")
    assert make_backfill().run(slices_per_pass=1) == [
        date(2024, 1, 1),
        date(2024, 1, 8),
    ]
    assert mtimes_before.items() <= get_file_mtimes(f"{warehouse.root}/staging").items()
    assert make_backfill().run() == []

    make_backfill().load([START.date()])
    assert values(make_backfill().staged(), "day(slice_start)") == [1, 1, 8, 25]
    with pytest.raises(ValueError, match="other slices"):
        make_backfill(days=14).run()


@pytest.mark.usefixtures("as_if_large")
def test_modified_customers_feed_is_sorted_across_files(spark, warehouse):
    timestamps = [START + timedelta(hours=(n * 37) % 101) for n in range(101)]
    customers_df = table(
        spark, "crm_customers", *[{"last_modified_date": ts} for ts in timestamps]
    )
    feeds.publish_modified_customers(warehouse, customers_df, START)
    files = sorted(get_file_mtimes(warehouse.table(feeds.MODIFIED_CUSTOMERS).path))
    feed_rows = [
        row for path in files for row in spark.read.parquet(str(path)).collect()
    ]
    assert len(files) > 1
    assert [(row.feed_position, row.last_modified_date) for row in feed_rows] == list(
        enumerate(sorted(timestamps)[1:], 1)
    )


def test_change_feed_includes_deletes_and_persists_synced_version(spark, warehouse):
    changes_df = table(
        spark,
        "crm_changes",
        *[{"change_version": version} for version in (1, 2, 2, 3, 9)],
        {"change_version": 4, "customer_id": "gone", "change_type": "D"},
    )
    customers_df = table(spark, "crm_customers", {})
    feed_df = feeds.publish_customer_changes(
        warehouse, changes_df, customers_df, after=1, through=4
    )
    assert values(
        feed_df, "customer_id", "change_version", "changes", "first_name"
    ) == [
        ("C1", 3, 2, "Ann"),
        ("gone", 4, 1, None),
    ]
    assert (
        feeds.publish_customer_changes(
            warehouse, changes_df, customers_df, 4, None
        ).count()
        == 0
    )
    assert feeds.synced_version(warehouse).get() == 4


def test_apply_changes_is_idempotent_even_if_applied_version_is_lost(spark, warehouse):
    dim_df = table(
        spark, "dim_customer", {}, {"customer_key": 101, "customer_id": "gone"}
    )
    customers_df = table(
        spark,
        "crm_customers",
        {"loyalty_tier": "Summit"},
        {"customer_id": "unmentioned"},
    )
    changes_df = table(
        spark,
        "crm_changes",
        {"change_version": 5},
        {"change_version": 6, "customer_id": "gone", "change_type": "D"},
    )
    feeds.apply_changes(warehouse, dim_df, changes_df, customers_df, RUN_TS)
    assert feeds.applied_version(warehouse).get() == 6

    for version_lost in (False, True):
        if version_lost:
            feeds.applied_version(warehouse).set(None)
        feeds.apply_changes(
            warehouse,
            warehouse.read(DIM_CUSTOMER),
            changes_df,
            customers_df,
            NEXT_RUN_TS,
        )
        dim_rows = values(
            warehouse.read(DIM_CUSTOMER), "customer_key", "customer_id", "end_date"
        )
        assert dim_rows == [
            (100, "C1", RUN_TS),
            (101, "gone", RUN_TS),
            (102, "C1", None),
        ]
