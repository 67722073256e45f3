"""Tests for reports and data quality checks on small synthetic datasets.

Expected results are computed by hand and cover ties, nulls and boundary values. Rows are compared
as strings, with null rendered as a dash.
"""

import json
from datetime import datetime, timedelta

import pytest

from tests.support import write_landing_tables
from tillhouse.cli import find_queries

QUERIES = find_queries()


@pytest.fixture
def run(spark, tmp_path):
    def format_value(value):
        if isinstance(value, datetime):
            return value.isoformat().removesuffix(":00").removesuffix("T00:00")
        return (
            "-"
            if value is None
            else f"{value:.4g}" if isinstance(value, float) else str(value)
        )

    def run_query(query_name, **tables):
        rows = QUERIES[query_name](
            spark, write_landing_tables(tmp_path, **tables)
        ).collect()
        return sorted(" ".join(map(format_value, row)) for row in rows)

    return run_query


def rows(columns, *tuples):
    return [dict(zip(columns.split(), values)) for values in tuples]


def facts(columns, *tuples):
    return [
        {"sales_key": key, **row} for key, row in enumerate(rows(columns, *tuples), 1)
    ]


def price_file(*lines, name="a", modified_at="2024-01-10"):
    content = "\n".join(["header", *lines]).encode()
    return {
        "file_name": f"pricing_{name}.csv",
        "modified_at": modified_at,
        "file_bytes": content,
    }


def pages(*orders):
    defaults = {
        "customer_id": "C1",
        "order_date": "2024-01-05T10:00:00",
        "order_status": "paid",
    }
    base_orders = [
        {"order_id": f"W{n}", "total_amount": 5, **defaults} for n in range(len(orders))
    ]
    return [
        {
            "payload": json.dumps(
                [base | order for base, order in zip(base_orders, orders)]
            )
        }
    ]


def test_changes_hidden_by_nulls(spark, tmp_path):
    data_dir = write_landing_tables(
        tmp_path,
        dim_customer=rows(
            "customer_key customer_id", (1, "a"), (2, "b"), (3, "c"), (4, "d")
        ),
        crm_customers=[
            {"customer_id": "a", "email": None},
            {"customer_id": "b", "city": "Bay"},
            {"customer_id": "c", "email": None, "loyalty_tier": "Summit"},
            {"customer_id": "d"},
        ],
    )
    hidden_changes = QUERIES["changes_hidden_by_nulls"](spark, data_dir).collect()
    assert sorted(row.customer_key for row in hidden_changes) == [1, 2]


def test_latest_expired_versions(run):
    versions = rows(
        "customer_key customer_id end_date is_current",
        (1, "C1", "2023-01-01", False),
        (2, "C1", "2023-02-01", False),
        (3, "C1", "2023-02-01", False),
        (4, "C2", "2023-01-01", False),
        (5, "C2", "2023-03-01", True),
        (6, "C3", "2023-01-01", False),
    )
    customers = rows(
        "customer_id is_active", ("C1", True), ("C1", True), ("C2", True), ("C3", False)
    )
    assert run(
        "latest_expired_versions", dim_customer=versions, crm_customers=customers
    ) == [
        "2 C1 2022-01-01 2023-02-01 Plus - False",
        "3 C1 2022-01-01 2023-02-01 Plus - False",
    ]


def test_loyalty_tier_moves(run):
    versions = rows(
        "customer_key start_date loyalty_tier",
        (1, "2023-01-01 23:00", "Plus"),
        (2, "2023-01-05", "Plus"),
        (4, "2023-01-11", "Plus"),
        (3, "2023-01-11", None),
        (5, "2023-01-16", None),
    )
    assert run("loyalty_tier_moves", dim_customer=versions) == [
        "2023-01-01 - Plus 1 1 0",
        "2023-01-01 Plus - 2 1 7.5",
    ]


STOCK = rows(
    "product_id quantity_on_hand reorder_point",
    ("P1", "5.9", 5),
    ("P1", 2, 5),
    ("P2", "-1.5", None),
    ("P3", 6, 5),
    ("P4", None, 5),
)


def test_inventory_summary(run):
    costs = [(1, "P1", 9), (2, "P1", 2), (3, "P2", None), (4, "P4", 1)]
    products = rows("product_key product_id unit_cost", *costs)
    assert run(
        "inventory_summary", stock_levels=STOCK, dim_store=[{}], dim_product=products
    ) == ["2024-01-15 Coast Kitchen 2 4 0 10.00 1"]


def test_reorder_report(run):
    files = [price_file("V1,P1,4,2024-01-15", "V1,P1,3,2024-01-16")]
    report = run("reorder_report", stock_levels=STOCK, supplier_files=files)
    assert report == ["S1 P1 5 0 5 V1 4.00"]


def test_stockout_spells(run):
    qty_by_day = {1: 0, 2: None, 4: "0.9", 5: 1, 6: -2}
    stock = [
        {"snapshot_date": f"2024-01-0{d}", "quantity_on_hand": n}
        for d, n in qty_by_day.items()
    ]
    assert run("stockout_spells", stock_levels=stock) == [
        "S1 P1 2024-01-01 2024-01-04 2 2024-01-05",
        "S1 P1 2024-01-06 2024-01-06 1 -",
    ]


PRICING_TABLES = {
    "supplier_files": [
        price_file(
            "V1,P1,1,2024-01-14",
            "V3,P1,9.995,2024-01-15 23:59:59",
            "V2,P1,10,2024-01-15",
            "V1,P1,11,2024-01-15",
            "V1,P1,2,2024-01-16",
            "V1,P2,0,2024-01-01",
        )
    ],
    "dim_product": rows("product_key product_id", (1, "P1"), (2, "P2"), (3, "P3")),
}


def test_effective_supplier_cost(run):
    assert run("effective_supplier_cost", **PRICING_TABLES) == [
        "P1 12.00 V2 10.00 2024-01-15 -2.00",
        "P2 12.00 V1 0.00 2024-01-01 -12.00",
        "P3 12.00 - - - -",
    ]


def test_apply_supplier_costs(spark, tmp_path):
    products = QUERIES["apply_supplier_costs"](
        spark, write_landing_tables(tmp_path, **PRICING_TABLES)
    ).collect()
    assert {row.product_id: row.unit_cost for row in products} == {
        "P1": 10,
        "P2": 12,
        "P3": 12,
    }


def test_supplier_price_periods(run):
    files = [
        price_file("V,P,4,2024-01-01", "V,P,4,2024-01-03", "V,P,1,2024-01-05"),
        price_file(
            "V,P,6,2024-01-05", "V,P,5,2024-01-05", name="b", modified_at="2024-01-11"
        ),
    ]
    assert run("supplier_price_periods", supplier_files=files) == [
        "V P 2024-01-01 2024-01-05 4.00 -",
        "V P 2024-01-05 - 5.00 4.00",
    ]


def test_margin_at_supplier_cost(run):
    timestamps = (
        "2023-12-31",
        "2024-01-13 23:59",
        "2024-01-14 00:00",
        "2024-01-15 01:00",
    )
    sales = [{"transaction_id": ts, "transaction_date": ts} for ts in timestamps]
    assert run("margin_at_supplier_cost", pos_sales=sales, **PRICING_TABLES) == [
        "P1 2023-12-01 1 0 - - -",
        "P1 2024-01-01 3 2 120.00 33.00 87.00",
    ]


def test_mark_invalid_sales(run):
    sales = [
        {
            "transaction_id": "a",
            "total_amount": "54.01",
            "transaction_date": "2024-01-15 02:00",
        },
        {"transaction_id": "b", "total_amount": "54.02", "customer_id": None},
        {
            "transaction_id": "c",
            "discount": None,
            "total_amount": 60,
            "customer_id": "",
        },
        {
            "transaction_id": "d",
            "quantity": 0,
            "store_id": "s1",
            "transaction_date": "2031-01-01",
        },
    ]
    dims = dict.fromkeys(["dim_store", "dim_product", "dim_customer"], [{}])
    assert run("mark_invalid_sales", pos_sales=sales, **dims) == [
        "a 2024-01-15T02:00 54.01  True",
        "b 2024-01-15T02:00 54.02 total_mismatch False",
        "c 2024-01-15T02:00 60.00 unknown_customer False",
        "d 2024-01-15T02:00 54.00 not_positive,total_mismatch,future_date,unknown_store False",
    ]


def test_validate_ecommerce_orders(run):
    cases = [
        ({"order_id": "W1"}, "W1 superseded"),
        ({"order_status": None}, "W1 missing_field"),
        ({"shipping_address": "x" * 500, "total_amount": 0}, "W2 valid"),
        ({"shipping_address": "x" * 501, "total_amount": -1}, "W3 too_long"),
        ({"total_amount": -0.005}, "W4 negative_total"),
        ({"ship_date": "2024-01-05T09:59:59"}, "W5 shipped_before_ordered"),
        (
            {"ship_date": "2024-01-05T10:00:00", "customer_id": "c1"},
            "W6 unknown_customer",
        ),
    ]
    orders = pages(*[order for order, _ in cases])
    assert run("validate_ecommerce_orders", order_pages=orders, crm_customers=[{}]) == [
        f"1 {position} {expected}" for position, (_, expected) in enumerate(cases, 1)
    ]


ORDERS = pages(
    {"order_id": "W1", "total_amount": 100},
    {"order_status": " PAID ", "ship_date": "2024-01-05T13:00:00"},
    {"total_amount": -2, "ship_date": "2024-01-05T10:00:00"},
    {"order_status": None, "total_amount": None, "ship_date": "2024-01-05T09:00:00"},
    {"order_date": None},
)


def test_order_fulfilment_summary(run):
    assert run("order_fulfilment_summary", order_pages=ORDERS) == [
        "2024-01-01 - 1 - 0 -",
        "2024-01-01 paid 2 3.00 2 1.5",
    ]


def test_customer_value_across_channels(run):
    sales = [{}, {}, {"transaction_id": "guest", "customer_id": None}]
    customers = [{}, {}, {"customer_id": "C2", "is_active": False}]
    assert run(
        "customer_value_across_channels",
        order_pages=ORDERS,
        pos_sales=sales,
        crm_customers=customers,
    ) == ["C1 1 54.00 1 5.00 2024-01-14T12:00", "C2 0 0.00 0 0.00 -"]


def test_package_run_history(run):
    run_outcomes = [
        (1, "Failed", 1),
        (1, "Success", 1),
        (2, "Success", 2),
        (3, "Success", 3),
    ]
    run_outcomes += [
        (4, "Success", 7.6),
        (5, "Success", -1),
        (6, "Failed", 99),
        (7, "Running", 0),
    ]
    events = [
        {
            "event_id": event_id,
            "start_time": datetime(2024, 1, day),
            "status": status,
            "logged_at": datetime(2024, 1, day) + timedelta(seconds=seconds),
            "rows_processed": 10,
        }
        for event_id, (day, status, seconds) in enumerate(run_outcomes)
    ]
    assert run("package_run_history", package_events=events) == [
        "load 2024-01-01 7 5 1 1 60 2.5 7.6 1"
    ]


def test_late_sales_report(run):
    sales = rows(
        "transaction_id extract_date transaction_date",
        ("a", "2024-01-10", "2023-01-01"),
        ("a", "2024-01-12", "2023-01-01"),
        ("b", "2024-01-11", "2024-01-10 00:00:00.000001"),
        ("c", "2024-01-11", "2024-01-10"),
        ("d", "2024-01-11", "2024-01-07"),
    )
    assert run("late_sales_report", pos_sales=sales) == [
        "2024-01-10 - 1 0 0 -",
        "2024-01-11 2024-01-10 3 2 1 2024-01-07",
        "2024-01-12 2024-01-11 0 0 0 -",
    ]


def test_reconcile_row_counts(run):
    sales = [{"transaction_id": d, "transaction_date": f"2024-01-0{d}"} for d in "1234"]
    fact_rows = facts(
        "transaction_date net_revenue store_key",
        ("2024-01-01", 54),
        ("2024-01-02", "54.01"),
        ("2024-01-03", 27),
        ("2024-01-03", 27),
        ("2024-01-04", 54, 99),
    )
    assert run(
        "reconcile_row_counts", pos_sales=sales, fact_sales=fact_rows, dim_store=[{}]
    ) == [
        "2024-01-01 S1 1 1 54.00 54.00 match",
        "2024-01-02 S1 1 1 54.00 54.01 amount_differs",
        "2024-01-03 S1 1 2 54.00 54.00 count_differs",
        "2024-01-04 - 0 1 0.00 54.00 target_only",
        "2024-01-04 S1 1 0 54.00 0.00 source_only",
    ]


def test_reconcile_checksums(run):
    # The MD5 of "T0|1|20.00|NULL|20.00" starts with 220249dd, and that of
    # "T1|3|20.00|10.00|54.00" with f2f27cd8.
    matching_sale = {
        "transaction_id": "T0",
        "transaction_date": "2023-06-01",
        "quantity": 1,
    }
    sales = [{**matching_sale, "discount": None, "total_amount": 20}, {}]
    assert run(
        "reconcile_checksums", pos_sales=sales, fact_sales=[{}], dim_store=[{}]
    ) == [
        "2023-06-01 S1 1 1 570575325 570575325 True",
        "2024-01-14 S1 1 0 4075977944 - False",
    ]


def test_diff_rebuilt_facts(run):
    june_dates = {
        "extract_date": "2023-06-02 02:00",
        "transaction_date": "2023-06-01 10:00",
    }
    sales = [
        {
            **june_dates,
            "transaction_id": "T0",
            "quantity": 1,
            "discount": None,
            "total_amount": 20,
        },
        {**june_dates, "quantity": 1, "unit_price": "10.05"},
        {"transaction_id": "not due yet"},
    ]
    assert run(
        "diff_rebuilt_facts", pos_sales=sales, fact_sales=facts("", (), (), ())
    ) == [
        "new T1 2023-06-01T10:00 1 10.05 1.01 54.00 1 False",
        "old T0 2023-06-01T10:00 1 20.00 - 20.00 2 True",
    ]


def test_repair_sales_facts(run):
    fact_rows = facts(
        "transaction_id date_key cost product_key",
        ("a", 20230601, 5),
        ("a", 20230601, 5),
        ("b", 19000101, None),
        ("c", 20230601, None, 99),
    )
    assert run("repair_sales_facts", fact_sales=fact_rows, dim_product=[{}]) == [
        "1 a loaded_twice 20230601 5.00 15.00",
        "3 b date_key,cost 20230601 12.00 8.00",
    ]


def test_validate_nightly_loads(run):
    sales = rows(
        "transaction_id extract_date quantity",
        ("a", "2024-01-01 23:00", 1),
        ("b", "2024-01-02", 1),
        ("b", "2024-01-02", 1),
        ("c", "2024-01-02", 0),
    )
    fact_rows = facts(
        "transaction_id load_date customer_key date_key",
        ("a", "2024-01-01", -1),
        ("a", "2024-01-03", 100),
        ("b", "2024-01-03", 7, 20230229),
    )
    versions = rows(
        "customer_key start_date end_date is_current",
        (100, "2022-01-01", "2022-02-01", False),
        (101, "2022-02-01", None, False),
        (102, "2022-03-01", None, True),
    )
    versions.append(
        {"customer_key": 103, "customer_id": "C2", "record_created_date": "2023-01-01"}
    )
    tables = {"pos_sales": sales, "fact_sales": fact_rows, "dim_customer": versions}
    assert run(
        "validate_nightly_loads", dim_store=[{}], dim_product=[{}], **tables
    ) == [
        "2022-01-01 0 0 0 0 0 2 False",
        "2023-01-01 0 0 0 0 0 0 True",
        "2024-01-01 1 1 0 0 0 0 True",
        "2024-01-02 3 0 1 0 0 0 False",
        "2024-01-03 0 2 0 1 1 0 False",
    ]


def test_monthly_category_sales(run):
    fact_rows = facts(
        "transaction_date net_revenue product_key",
        ("2023-01-31 23:59", 30),
        ("2023-01-01", 10, 99),
        ("2023-02-01", 45),
        ("2023-04-01", 0),
    )
    assert run("monthly_category_sales", fact_sales=fact_rows, dim_product=[{}]) == [
        "2023-01-01 - 1 1 10.00 0.25 - -",
        "2023-01-01 Kitchen 1 1 30.00 0.75 - -",
        "2023-02-01 Kitchen 1 1 45.00 1 30.00 0.5",
        "2023-04-01 Kitchen 1 1 0.00 - - -",
    ]


def test_sales_geography_subtotals(run):
    fact_rows = facts("store_key gross_profit", (1, 8), (99, None))
    assert run("sales_geography_subtotals", fact_sales=fact_rows, dim_store=[{}]) == [
        "0 - - - 1 1 20.00 - 20.00",
        "0 Coast AA S1 1 1 20.00 8.00 20.00",
        "1 - - - 1 1 20.00 - 20.00",
        "1 Coast AA - 1 1 20.00 8.00 20.00",
        "2 - - - 1 1 20.00 - 20.00",
        "2 Coast - - 1 1 20.00 8.00 20.00",
        "3 - - - 2 2 40.00 8.00 40.00",
    ]


def test_sales_by_segment_and_tier(run):
    fact_rows = facts(
        "customer_key net_revenue discount_amount", (100, 10, 1), (101, 5), (-1, 3)
    )
    versions = [{}, {"customer_key": 101, "is_current": False}]
    assert run(
        "sales_by_segment_and_tier", fact_sales=fact_rows, dim_customer=versions
    ) == [
        "False - - 1 0 3.00 - 3",
        "True - Plus 2 1 15.00 1.00 7.5",
    ]


def test_sales_by_fiscal_period(run):
    fact_rows = facts(
        "date_key", (20230101,), (20230201,), (20230204,), (20230229,), (19000101,)
    )
    assert run("sales_by_fiscal_period", fact_sales=fact_rows) == [
        "FY2023-P12 holiday 1 1 20.00 20",
        "FY2024-P01 weekday 20 1 20.00 1",
        "FY2024-P01 weekend 8 1 20.00 2.5",
    ]


def test_top_products_by_region(run):
    products = [
        {"product_key": key, "product_id": name}
        for key, name in enumerate("kkjihgfedcba")
    ]
    fact_rows = facts("product_key", *[(key,) for key in range(13)])
    actual = run(
        "top_products_by_region",
        fact_sales=fact_rows,
        dim_store=[{}],
        dim_product=products,
    )
    tied = [
        f"Coast 2023-06-01 {rank} {name} 1 20.00"
        for rank, name in enumerate("abcdefghi", 2)
    ]
    assert actual == sorted(["Coast 2023-06-01 1 k 2 40.00", *tied])


def test_rolling_store_sales(run):
    fact_rows = facts(
        "transaction_date net_revenue", ("2023-01-31", 1), ("2023-02-28", 10)
    )
    daily_rows = run("rolling_store_sales", fact_sales=fact_rows)
    assert len(daily_rows) == 29 and [daily_rows[n] for n in (0, 6, 7, 27, 28)] == [
        "1 2023-01-31 1 1.00 1.00 1.00 1.00",
        "1 2023-02-06 0 0.00 1.00 1.00 0.00",
        "1 2023-02-07 0 0.00 0.00 1.00 0.00",
        "1 2023-02-27 0 0.00 0.00 1.00 0.00",
        "1 2023-02-28 1 10.00 10.00 10.00 10.00",
    ]


def test_sales_by_tier_at_sale_time(run):
    versions = rows(
        "customer_key start_date end_date is_current loyalty_tier",
        (1, "2023-02-01", "2023-03-01", False, "Base"),
        (2, "2023-02-01", "2023-03-01", False, "Plus"),
        (3, "2023-04-01", None, True, "Summit"),
    )
    sales = [{"transaction_id": m, "transaction_date": f"2023-0{m}-01"} for m in "234"]
    assert run(
        "sales_by_tier_at_sale_time", pos_sales=sales, dim_customer=versions
    ) == [
        "2023-02-01 True Plus Summit 1 54.00",
        "2023-03-01 False - Summit 1 54.00",
        "2023-04-01 True Summit Summit 1 54.00",
    ]
