"""Tests for the quarantine tables, logs and error rows produced by the quality and audit jobs."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    NEXT_RUN_TS,
    RUN_TS,
    assert_matches_sql,
    dimensions,
    write_landing_tables,
    table,
    values,
)
from tests.untidy import write_dirty_landing_tables
from tillhouse.errors import DataError
from tillhouse.operators.customers import cleanse_customer_records
from tillhouse.operators.quality import build_customer_check
from tillhouse.plans import cleansing
from tillhouse.plans.audit import BatchLog, import_executions, record_issues
from tillhouse.queries.quality import route_error_rows
from tillhouse.queries.quality_sql import ERROR_ROW_IDS
from tillhouse.sources.landing import scan_table
from tillhouse.tables import EXECUTION_LOG, ISSUE_LOG


def test_cleansing_quarantines_rows_and_counts_each_issue(spark, warehouse):
    records = table(
        spark,
        "crm_customers",
        {"email": "broken", "phone": "12"},
        {"last_modified_date": "2023-01-01"},
        {"last_modified_date": "2024-01-12", "first_name": None},
        {"customer_id": "C2", "created_date": "2024-02-01", "phone": " "},
        {"customer_id": "C3", "is_active": False, "first_name": None},
    )
    cleansed = cleansing.load_cleansed_customers(warehouse, records, RUN_TS)
    assert values(cleansed, "customer_id", "email_valid") == [
        ("C1", False),
        ("C2", True),
    ]
    quarantined = warehouse.quarantine("cleansed_customers").read()
    assert values(quarantined, "reason") == ["duplicate", "missing_name"]
    issues = (
        "bad_email",
        "bad_phone",
        "duplicate",
        "missing_name",
        "modified_before_created",
    )
    logged = values(warehouse.read(ISSUE_LOG), "issue_type", "affected_rows")
    assert logged == [(issue, 1) for issue in issues]


def test_cleansing_is_idempotent(spark, tmp_path):
    cleansed = cleanse_customer_records(
        scan_table(spark, write_dirty_landing_tables(tmp_path), "crm_customers")
    ).drop("phone_valid")
    assert values(cleanse_customer_records(cleansed), *cleansed.columns) == values(
        cleansed
    )


def test_issue_logging_is_idempotent_per_run(spark, warehouse):
    checks = {
        "crm": build_customer_check(table(spark, "crm_customers", {"email": "broken"}))
    }
    for run_ts in (RUN_TS, RUN_TS, NEXT_RUN_TS):
        record_issues(warehouse, checks, run_ts)
    log = warehouse.read(ISSUE_LOG)
    assert values(log.filter("affected_rows > 0"), "identified_date") == [
        RUN_TS,
        NEXT_RUN_TS,
    ]
    assert values(log, "count(DISTINCT issue_id)", "count(issue_description)") == [
        (6, 6)
    ]


def test_error_files_contain_all_invalid_rows(spark, tmp_path):
    data_dir = write_dirty_landing_tables(tmp_path)
    assert_matches_sql(
        route_error_rows(spark, data_dir).drop("row_text"), data_dir, ERROR_ROW_IDS
    )


def test_error_row_serialization_is_lossless(spark, tmp_path):
    # A synthetic ID full of characters that are difficult to escape in a delimited file.
    special_id = ' "é",\r\n\\ '
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 1)
    sale = {
        "transaction_id": special_id,
        "transaction_date": timestamp,
        "quantity": 0,
        "discount": None,
    }
    (error,) = route_error_rows(
        spark, write_landing_tables(tmp_path, pos_sales=[sale])
    ).collect()
    row = json.loads(error.row_text, parse_float=Decimal)
    assert error.row_id == row["transaction_id"] == special_id
    assert datetime.fromisoformat(row["transaction_date"]) == timestamp
    assert (len(row), row["discount"], row["unit_price"]) == (
        11,
        None,
        Decimal("20.00"),
    )


def test_orphan_facts_are_quarantined_with_invalid_foreign_keys(spark, warehouse):
    orphan = {"sales_key": 8, "date_key": 20230229, "product_key": 99}
    facts = table(spark, "fact_sales", {"customer_key": -1}, orphan)
    cleansing.audit_foreign_keys(
        warehouse, "sales", facts, dimensions(spark), "net_revenue", RUN_TS
    )
    quarantined = warehouse.quarantine("sales_orphans").read()
    assert values(quarantined, "sales_key", "broken_keys") == [
        (8, "date_key,product_key")
    ]


def test_end_event_without_start_event_is_quarantined(spark, warehouse):
    events = table(
        spark,
        "package_events",
        {"event_id": 1, "status": "Running", "logged_at": RUN_TS},
        {
            "event_id": 2,
            "status": "Success",
            "logged_at": RUN_TS,
            "package_name": "other",
        },
    )
    for _ in range(2):
        import_executions(warehouse, events, RUN_TS)
    assert values(warehouse.read(EXECUTION_LOG), "execution_id", "status") == [
        (1, "Running")
    ]
    assert values(warehouse.quarantine("package_events").read(), "event_id") == [2]


def test_failed_step_fails_batch_but_not_other_steps(warehouse):
    def fail():
        raise DataError("no stores")

    with pytest.raises(DataError), BatchLog(warehouse, "night") as log:
        assert values(warehouse.read(EXECUTION_LOG), "status") == ["Running"]
        log.run({"bad": fail, "good": lambda: 5})
    columns = (
        "execution_id",
        "package_name",
        "status",
        "rows_processed",
        "error_message",
    )
    assert values(warehouse.read(EXECUTION_LOG), *columns) == [
        (1, "night", "Failed", None, "DataError: no stores"),
        (2, "bad", "Failed", None, "DataError: no stores"),
        (3, "good", "Success", 5, None),
    ]
