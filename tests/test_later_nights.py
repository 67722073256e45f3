"""Tests for three consecutive nightly runs on one small warehouse, with hand-computed results."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NEXT_RUN_TS,
    RUN_TS,
    get_file_mtimes,
    write_landing_tables,
    table,
    values,
)
from tillhouse import tables
from tillhouse.errors import DataError
from tillhouse.plans import sales_facts, summaries
from tillhouse.plans.arrivals import PROCESSED_ITEMS
from tillhouse.plans.bookmarks import Watermarks
from tillhouse.plans.bootstrap import LEGACY_TABLES
from tillhouse.plans.cleansing import current_orders
from tillhouse.plans.dimensions import load_supplier_costs
from tillhouse.plans.nightly import Sources, run_nightly
from tillhouse.plans.validation import LOAD_CHECKS
from tillhouse.queries.common import create_seeded_warehouse
from tillhouse.streaming.loads import merge_arriving_sales
from tillhouse.streaming.replay import replay

THIRD_RUN_TS = datetime(2024, 1, 17, 2)


def page(page_id, fetched_at, **totals):
    defaults = {
        "customer_id": "C1",
        "order_date": "2024-01-05T10:00:00",
        "order_status": "paid",
    }
    orders = [
        {"order_id": order_id, "total_amount": total, **defaults}
        for order_id, total in totals.items()
    ]
    return {
        "page_id": page_id,
        "page_url": f"page {page_id}",
        "fetched_at": fetched_at,
        "payload": json.dumps(orders),
    }


def price_file(name, modified_at, cost):
    content = f"header\nV1,P2,{cost},2024-01-02".encode()
    return {
        "file_name": f"pricing_{name}.csv",
        "modified_at": modified_at,
        "file_bytes": content,
    }


def sales(extract_ts, **rows_by_id):
    return [
        {"transaction_id": txn_id, "extract_date": extract_ts, **row}
        for txn_id, row in rows_by_id.items()
    ]


RAW_CONTACT_FIELDS = {
    "email": " Ann@Example.com",
    "phone": "(555) 010 0001",
    "address": "1  Mill Street",
}
INHERITED_ROWS = {
    "dim_store": [{}],
    "dim_product": [{}],
    "dim_customer": [
        {"customer_key": 100, **RAW_CONTACT_FIELDS},
        {"customer_key": 101, "customer_id": "overlong", "address": "2 New Rd"},
        {"customer_key": 102, "customer_id": "leaver"},
        {"customer_key": 103, "customer_id": "mover", "is_current": False},
        {"customer_key": 104, "customer_id": "mover"},
    ],
    "fact_sales": [
        {},
        {"sales_key": 8, "store_key": 99},
        {"sales_key": 9, "date_key": 19000101, "transaction_date": "2023-11-03"},
    ],
}
SOURCE_ROWS_BY_RUN = {
    RUN_TS: {
        "pos_sales": sales(
            RUN_TS,
            plain={},
            held={"store_id": "S2"},
            voided={"store_id": "S2", "quantity": 5},
            corrected={"store_id": "S2", "quantity": 5},
            future={"transaction_date": "2031-01-01"},
        ),
        "stock_levels": [
            {},
            {"quantity_on_hand": None, "extract_date": RUN_TS},
            {"snapshot_date": "2024-01-14"},
        ],
        "crm_customers": [
            RAW_CONTACT_FIELDS,
            {
                "customer_id": "overlong",
                "address": "9 Old Rd",
                "last_modified_date": "2021-01-01",
            },
            {"customer_id": "overlong", "address": "x" * 256},
            {"customer_id": "nameless", "last_name": None},
        ],
        "order_pages": [page(1, RUN_TS, W1=5, W2=6)],
        "supplier_files": [price_file("a", "2024-01-10", "11.50")],
        "master_updates": [{"product_row": {"product_id": "P2"}}],
    },
    NEXT_RUN_TS: {
        "pos_sales": sales(
            NEXT_RUN_TS,
            plain={"quantity": 9},
            voided={"store_id": "S2", "quantity": 0},
            corrected={"store_id": "S2", "quantity": 6},
            late={"transaction_date": "2023-11-20"},
        ),
        "crm_customers": [
            {"customer_id": "mover", "city": "Bay", "last_modified_date": NEXT_RUN_TS},
            {"customer_id": "unannounced", "last_modified_date": NEXT_RUN_TS},
        ],
        "crm_changes": [
            {"change_version": 1, "customer_id": "mover", "committed_at": NEXT_RUN_TS},
            {"change_version": 2, "customer_id": "leaver", "change_type": "D"},
        ],
        "order_pages": [page(2, NEXT_RUN_TS, W2=-6)],
        "supplier_files": [price_file("backdated", "2024-01-03", "13.00")],
    },
    THIRD_RUN_TS: {
        "stock_levels": [
            {
                "snapshot_date": "2024-01-14",
                "product_id": "P2",
                "extract_date": THIRD_RUN_TS,
            }
        ],
        "master_updates": [
            {
                "update_id": 2,
                "received_at": THIRD_RUN_TS,
                "store_row": {"store_id": "S2"},
            }
        ],
    },
}


@pytest.fixture(scope="module")
def nights(spark, tmp_path_factory):
    """Run three nightly loads. After the first, apply supplier costs and stream a sale that is deferred."""
    landed_rows, result = dict(INHERITED_ROWS), SimpleNamespace()
    for run_ts, new_rows in SOURCE_ROWS_BY_RUN.items():
        landed_rows |= {
            name: landed_rows.get(name, []) + rows for name, rows in new_rows.items()
        }
        data_dir = write_landing_tables(
            tmp_path_factory.mktemp("landing"), **landed_rows
        )
        if run_ts == RUN_TS:
            warehouse = result.warehouse = create_seeded_warehouse(
                spark, data_dir, *LEGACY_TABLES
            )
        run_nightly(spark, Sources.landed(spark, data_dir), warehouse.root, run_ts)
        if run_ts == RUN_TS:
            result.june_files = june_files(warehouse)
            products_df, prices_df = map(
                warehouse.read, (tables.DIM_PRODUCT, tables.STAGED_PRICES)
            )
            load_supplier_costs(warehouse, products_df, prices_df, RUN_TS)
            sales_df = table(
                spark, "pos_sales", *sales(RUN_TS, streamed={"store_id": "S2"})
            )
            replay(
                sales_df,
                F.lit(0),
                lambda stream_df: merge_arriving_sales(warehouse, stream_df),
            )
    return result


def june_files(warehouse):
    return get_file_mtimes(
        f"{warehouse.root}/summaries", "sale_month=2023-06-01/*.parquet"
    )


def test_loads_late_deferred_and_corrected_sales_and_skips_voided(nights):
    new_facts_df = nights.warehouse.read(tables.FACT_SALES).filter("sales_key > 9")
    assert values(new_facts_df, "day(load_date)", "transaction_id", "quantity") == [
        (15, "plain", 3),
        (16, "late", 3),
        (17, "corrected", 6),
        (17, "held", 3),
        (17, "streamed", 3),
    ]
    assert nights.warehouse.read(sales_facts.WAITING_SALES).count() == 0


def test_incremental_runs_process_only_new_data(nights):
    processed_df = nights.warehouse.read(PROCESSED_ITEMS).filter("batch > '20240116'")
    assert values(processed_df, "left(batch, 8)", "kind", "item_id") == [
        ("20240116", "customer", "mover"),
        ("20240116", "deleted_customer", "leaver"),
        ("20240116", "page", "page 2"),
        ("20240116", "price_file", "pricing_backdated.csv"),
        *[
            ("20240116", "sale", txn_id)
            for txn_id in ("corrected", "late", "plain", "voided")
        ],
        ("20240117", "stock_day", "2024-01-14"),
        ("20240117", "store", "S2"),
    ]
    assert values(nights.warehouse.read(tables.STAGED_ORDERS), "page_id") == [1, 1, 2]
    assert values(nights.warehouse.read(tables.STAGED_PRICES), "unit_cost") == [
        11.5,
        13,
    ]
    assert values(current_orders(nights.warehouse), "order_id") == ["W1"]


def test_issue_log_counts_rows_rejected_in_staging(nights):
    issues_df = nights.warehouse.read(tables.ISSUE_LOG).filter(
        "day(identified_date) = 15"
    )
    issue_counts = dict(values(issues_df, "issue_type", "affected_rows"))
    assert (issue_counts["missing_quantity"], issue_counts["missing_name"]) == (1, 1)


def test_invalid_recount_yields_no_fact_and_new_count_preserves_same_day_facts(nights):
    facts_df = nights.warehouse.read(tables.FACT_INVENTORY)
    assert values(facts_df, "date_key", "product_key") == [
        (20240114, 10),
        (20240114, 11),
    ]


def test_scd2_history_records_only_actual_changes_in_change_feed(nights):
    history_df = nights.warehouse.read(tables.DIM_CUSTOMER)
    assert values(
        history_df, "customer_key", "customer_id", "day(end_date)", "is_current"
    ) == [
        (-1, "(unknown)", None, True),
        (100, "C1", None, True),
        (101, "overlong", None, True),
        (102, "leaver", 16, False),
        (103, "mover", None, False),
        (104, "mover", 16, False),
        (105, "mover", None, True),
    ]


def test_stale_master_record_does_not_overwrite_supplier_cost(nights):
    product_table = nights.warehouse.table(tables.DIM_PRODUCT)
    assert values(product_table.read(), "product_id", "unit_cost") == [
        ("P1", 12),
        ("P2", 11.5),
    ]
    assert product_table.bookmark == 1


def test_summaries_skip_unchanged_months_and_count_facts_with_wrong_date_key(nights):
    assert (
        len(nights.june_files) >= 4
        and june_files(nights.warehouse) == nights.june_files
    )
    for spec in summaries.SALES_SUMMARIES:
        monthly_df = (
            nights.warehouse.read(spec).groupBy(F.month("sale_month")).sum("facts")
        )
        assert sorted(map(tuple, monthly_df.collect())) == [(1, 4), (6, 2), (11, 2)]


def test_legacy_data_issues_do_not_fail_load_checks(nights):
    checks_df = nights.warehouse.read(LOAD_CHECKS)
    assert values(checks_df, "day(night)", "facts", "passed") == [
        (15, 1, True),
        (16, 1, True),
        (17, 3, True),
    ]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda df: df.filter("quantity = 3"),
            "2 rows read, but 1 loaded and 0 rejected",
        ),
        (
            lambda df: df.withColumns(
                {"store_key": F.lit(99), "transaction_id": F.lit("a")}
            ),
            "1 missing_sales, 1 repeated_facts, 2 orphan_facts",
        ),
    ],
)
def test_failed_load_validation_does_not_advance_watermarks(
    spark, tmp_path, monkeypatch, damage, complaint
):
    # Deliberately corrupt the fact rows so that validation fails.
    original_to_facts = sales_facts.to_facts
    monkeypatch.setattr(
        sales_facts, "to_facts", lambda *args: damage(original_to_facts(*args))
    )
    data_dir = write_landing_tables(
        tmp_path, **INHERITED_ROWS, pos_sales=sales(RUN_TS, a={}, b={"quantity": 4})
    )
    warehouse = create_seeded_warehouse(spark, data_dir, *LEGACY_TABLES)
    with pytest.raises(DataError, match=complaint):
        run_nightly(
            spark,
            Sources.landed(spark, data_dir, ["pos_sales"]),
            warehouse.root,
            RUN_TS,
        )
    assert Watermarks(warehouse).position("pos_sales") == (None, None, None)
