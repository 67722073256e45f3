"""Tests for filters, conditional splits, defaults, column checks and lookups."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import RUN_TS, dimensions, table, values_as_strings, values
from tillhouse.errors import DataError
from tillhouse.operators.columns import (
    add_full_name,
    apply_defaults,
    map_columns,
    union_branches,
)
from tillhouse.operators.constraints import check_columns, find_orphans, require_unique
from tillhouse.operators.lookups import lookup, lookup_customer_key, star_join
from tillhouse.operators.routing import (
    after_watermark,
    conditional_split,
    trailing_window,
)
from tillhouse.tables import STAGED_CUSTOMERS, STAGED_SALES, STAGED_STOCK


def test_watermark_bound_is_exclusive_and_window_bound_is_inclusive(spark):
    bound = datetime(2024, 1, 14, 2)
    sales = table(spark, "pos_sales", {"transaction_date": bound})
    assert after_watermark(sales, "transaction_date", bound).count() == 0
    assert after_watermark(sales, "transaction_date", None).count() == 1
    assert trailing_window(sales, "transaction_date", RUN_TS).count() == 1


def test_conditional_split_routes_each_row_to_exactly_one_branch(spark):
    sales = table(spark, "pos_sales", *[{"quantity": n} for n in (9, 1, -1, None)])
    routes = {"bulk": F.expr("quantity > 5"), "valid": F.expr("quantity > 0")}
    branches = conditional_split(sales, routes, "invalid")
    actual = {name: values(df, "quantity") for name, df in branches.items()}
    assert actual == {"bulk": [9], "valid": [1], "invalid": [None, -1]}


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    sales = table(spark, "pos_sales", {"source_system": None})
    null_source_df = apply_defaults(sales.drop("extract_date"), STAGED_SALES, RUN_TS)
    default_source_df = apply_defaults(sales.drop("source_system"), STAGED_SALES)
    assert values(null_source_df, "extract_date", "source_system") == [(RUN_TS, None)]
    assert values(default_source_df, "source_system") == ["POS"]
    with pytest.raises(ValueError, match="run time"):
        apply_defaults(sales.drop("extract_date"), STAGED_SALES)


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    sales = table(spark, "pos_sales", {})
    mapped = map_columns(sales, {"store_id": "store", "quantity": "units"})
    unioned = union_branches(mapped, mapped, map_columns(sales, {"quantity": "units"}))
    assert values(unioned) == [(None, 3), ("S1", 3), ("S1", 3)]


def test_integer_cast_truncates_toward_zero_and_rejects_overflow(spark):
    quantities = ["2.7", "-2.7", "2147483647.9", "2147483648", None]
    stock = table(spark, "stock_levels", *[{"quantity_on_hand": n} for n in quantities])
    accepted, rejected = check_columns(stock, STAGED_STOCK)
    assert values(accepted, "quantity_on_hand") == [-2, 2, 2147483647]
    assert values_as_strings(rejected, "quantity_on_hand", "reason") == [
        (None, "missing_quantity_on_hand"),
        ("2147483648.000", "unconvertible_quantity_on_hand"),
    ]


def test_full_name_over_max_length_is_rejected_despite_valid_parts(spark):
    names = [{"first_name": "😀" * 100, "last_name": "b" * size} for size in (99, 100)]
    customers = add_full_name(table(spark, "crm_customers", *names))
    accepted, rejected = check_columns(customers, STAGED_CUSTOMERS)
    assert values(accepted, "length(full_name)") == [200]
    assert values(rejected, "reason") == ["full_name_too_long"]


def test_require_unique_reports_duplicate_key(spark):
    stores = table(spark, "dim_store", {}, {"store_key": 2})
    require_unique(stores, "store_key")
    with pytest.raises(DataError, match="store_id 'S1' occurs 2 times"):
        require_unique(stores, "store_key", "store_id")


def test_find_orphans_ignores_null_foreign_keys(spark):
    sales = table(
        spark, "pos_sales", *[{"customer_id": c} for c in ("C1", "c1", "", None)]
    )
    orphans = find_orphans(sales, table(spark, "dim_customer", {}, {}), "customer_id")
    assert values(orphans, "customer_id") == ["", "c1"]


class TestLookup:
    @pytest.fixture
    def sales(self, spark):
        return table(spark, "pos_sales", {}, {"store_id": "S9"})

    @pytest.fixture
    def stores(self, spark):
        return table(spark, "dim_store", {})

    def test_redirects_unmatched_rows(self, sales, stores):
        matched, unmatched = lookup(sales, stores, "store_id", ["store_key"])
        assert values(matched, "store_id", "store_key") == [("S1", 1)]
        assert values(unmatched, "store_id", "reason") == [("S9", "unknown_store_id")]

    def test_defaults_unmatched_rows_but_preserves_matched_nulls(self, sales, stores):
        result_df, _ = lookup(sales, stores, "store_id", ["address"], {"address": "?"})
        assert values(result_df, "store_id", "address") == [("S1", None), ("S9", "?")]

    def test_raises_on_unmatched_rows_in_fail_mode(self, sales, stores):
        with pytest.raises(DataError, match="missing"):
            lookup(sales, stores, "store_id", ["store_key"], "fail")

    def test_raises_on_duplicate_lookup_keys(self, sales, stores):
        with pytest.raises(DataError, match="more than once"):
            lookup(sales, stores.union(stores), "store_id", ["store_key"])


def test_multiple_current_versions_do_not_cause_join_fanout(spark):
    dims = dimensions(
        spark,
        stores=[{"is_active": False}],
        products=[{}, {"product_key": 11}, {"product_key": 12, "is_current": False}],
        customers=[{}, {"customer_key": 101}],
    )
    sales = table(
        spark, "pos_sales", {"transaction_date": "2024-01-14 23:59:59.999999"}
    )
    keyed = lookup_customer_key(
        star_join(sales, dims, "transaction_date"), dims.customer
    )
    keys = values(keyed, "date_key", "store_key", "product_key", "customer_key")
    assert keys == [(20240114, 1, 11, 101)]
