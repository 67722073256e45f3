from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import NEXT_RUN_TS, RUN_TS, table, values
from tillhouse.errors import DataError
from tillhouse.operators.calendar import Calendar
from tillhouse.operators.customers import customer_updates, loadable_customers
from tillhouse.operators.history import scd2_apply, scd2_replay
from tillhouse.operators.history_checks import check_scd2
from tillhouse.plans import dimensions
from tillhouse.plans.maintenance import repair_customers
from tillhouse.session import materialize
from tillhouse.tables import (
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    PRODUCT,
)


def source(spark, *records):
    return loadable_customers(table(spark, "crm_customers", *records))


@pytest.mark.parametrize(
    ("record", "null_safe", "versions"),
    [
        ({"loyalty_tier": "Summit"}, True, 2),
        ({"loyalty_tier": "Summit"}, False, 2),
        ({"email": None}, True, 2),
        ({"email": None, "city": "Port"}, False, 1),
        ({"loyalty_points": 9, "zip_code": "01234", "country": "US"}, True, 1),
        ({"is_active": False, "loyalty_tier": "Summit"}, True, 1),
    ],
)
def test_scd2_change_detection(spark, record, null_safe, versions):
    dim_df = table(spark, "dim_customer", {})
    updated_df = scd2_apply(
        dim_df, source(spark, record), CUSTOMER, RUN_TS, null_safe
    ).dimension
    assert values(updated_df, "is_current") == [False] * (versions - 1) + [True]


def test_customer_scd2_load_is_idempotent(spark, warehouse):
    warehouse.table(DIM_CUSTOMER).replace(table(spark, "dim_customer", {}))
    source_df = source(spark, {"loyalty_tier": "Summit"})
    for run_ts in (RUN_TS, RUN_TS, NEXT_RUN_TS):
        dimensions.load_customer_versions(
            warehouse, warehouse.read(DIM_CUSTOMER), source_df, run_ts
        )
    stored_rows = values(
        warehouse.read(DIM_CUSTOMER), "customer_key", "end_date", "record_modified_date"
    )
    assert stored_rows == [(100, RUN_TS, RUN_TS), (101, None, RUN_TS)]


NIGHTLY_SNAPSHOTS = st.lists(
    st.dictionaries(
        st.sampled_from("ABC"), st.sampled_from(["Plus", "", None]), min_size=2
    ),
    min_size=3,
    max_size=4,
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(nights=NIGHTLY_SNAPSHOTS)
def test_incremental_scd2_matches_full_replay_and_passes_validation(spark, nights):
    dim_df = empty_df = table(spark, "dim_customer")
    all_records = []
    for day_offset, tiers in enumerate(nights):
        run_ts = RUN_TS + timedelta(days=day_offset)
        records = [
            {
                "customer_id": customer_id,
                "loyalty_tier": tier,
                "last_modified_date": run_ts,
            }
            for customer_id, tier in tiers.items()
        ]
        all_records += records
        dim_df = materialize(
            scd2_apply(dim_df, source(spark, *records), CUSTOMER, run_ts).dimension
        )

    updates_df = customer_updates(table(spark, "crm_customers", *all_records))
    replayed_df = scd2_replay(
        empty_df, updates_df, CUSTOMER, RUN_TS, ["last_modified_date"]
    ).dimension
    columns = ("customer_id", "start_date", "end_date", "is_current", "loyalty_tier")
    assert values(dim_df, *columns) == values(replayed_df, *columns)
    assert check_scd2(dim_df, CUSTOMER).count() == 0


def test_fixed_attribute_change_is_quarantined_and_not_applied(spark, warehouse):
    dim_df = table(
        spark, "dim_customer", {}, {"customer_key": 101, "customer_id": "C2"}
    )
    warehouse.table(DIM_CUSTOMER).replace(dim_df)
    new_address = {"city": "Bay", "zip_code": "01234"}
    source_df = source(
        spark, {"phone": None, **new_address}, {"customer_id": "C2", **new_address}
    )
    for expected_count in (2, 0):
        stored_df = warehouse.read(DIM_CUSTOMER)
        revision = dimensions.load_classified_customers(
            warehouse, stored_df, source_df, RUN_TS
        )
        assert revision.touched.count() == expected_count

    current_df = warehouse.read(DIM_CUSTOMER).filter("is_current")
    assert values(current_df, "customer_key", "city", "zip_code") == [
        (100, None, None),
        (102, "Bay", None),
    ]
    quarantined_df = warehouse.quarantine("fixed_attribute_changes").read()
    assert values(quarantined_df, "customer_id", "changed_columns") == [
        ("C1", "phone,city")
    ]


def test_product_upsert_overwrites_in_place_including_nulls(spark, warehouse):
    dim_df = table(spark, "dim_product", {"product_key": 9, "is_current": False}, {})
    warehouse.table(DIM_PRODUCT).replace(dim_df)
    records = [
        {"brand": "Old"},
        {"unit_cost": None},
        {"category": None},
        {"product_id": "P2"},
    ]
    updates_df = table(
        spark,
        "master_updates",
        *[{"update_id": n, "product_row": r} for n, r in enumerate(records)],
    )
    for run_ts in (RUN_TS, NEXT_RUN_TS):
        stored_df = dimensions.load_products(
            warehouse, warehouse.read(DIM_PRODUCT), updates_df, run_ts
        )
        assert values(stored_df, "product_key", "brand", "unit_cost", "start_date") == [
            (9, None, 12, datetime(2022, 1, 1)),
            (10, None, None, datetime(2022, 1, 1)),
            (11, None, 12, RUN_TS),
        ]
    quarantined_df = warehouse.quarantine("product_records").read()
    assert set(values(quarantined_df, "update_id", "reason")) == {
        (2, "missing_category")
    }


def test_product_scd2_load_builds_contiguous_history_and_is_idempotent(
    spark, warehouse
):
    warehouse.table(DIM_PRODUCT).replace(table(spark, "dim_product", {}))
    updates = [
        {
            "update_id": n,
            "received_at": f"2024-01-0{day}",
            "product_row": {"unit_price": price},
        }
        for n, (day, price) in enumerate([(1, 20), (2, 21), (3, 21), (4, 22), (4, 20)])
    ]
    for _ in range(2):
        stored_df = warehouse.read(DIM_PRODUCT)
        dimensions.load_product_versions(
            warehouse, stored_df, table(spark, "master_updates", *updates), RUN_TS
        )
        stored_df = warehouse.read(DIM_PRODUCT)
        periods = values(stored_df, "product_key", "unit_price", "day(end_date)")
        assert periods == [(10, 20, 2), (11, 21, 4), (12, 22, 4), (13, 20, None)]
    assert values(check_scd2(stored_df, PRODUCT), "product_key", "problem") == [
        (12, "empty_period")
    ]


def test_store_dimension_with_duplicate_business_key_is_not_published(spark, warehouse):
    dim_df = table(spark, "dim_store", {}, {"store_key": 2})
    with pytest.raises(DataError, match="store_id"):
        dimensions.load_stores(
            warehouse, dim_df, table(spark, "master_updates"), RUN_TS
        )
    assert not warehouse.table(DIM_STORE).exists()


def test_date_dimension_extends_without_duplicate_dates(warehouse):
    dimensions.load_calendar(warehouse, Calendar(2023, 2024))
    dates_df = dimensions.load_calendar(warehouse, Calendar(2024, 2025))
    assert (
        dates_df.count()
        == dates_df.select("date_key").distinct().count()
        == 365 + 366 + 365
    )


def test_repair_restores_valid_history_and_remaps_fact_foreign_keys(spark, warehouse):
    dim_df = table(
        spark,
        "dim_customer",
        {"customer_key": 1},
        {"customer_key": 2, "start_date": "2022-02-01", "loyalty_points": 5},
        {
            "customer_key": 3,
            "start_date": "2022-03-01",
            "city": "Bay",
            "end_date": "2021-01-01",
        },
        {"customer_key": 4, "start_date": "2022-04-01", "is_current": False},
    )
    facts_df = table(
        spark, "fact_sales", *[{"customer_key": key} for key in (-1, 1, 2, 3)]
    )
    repair_customers(warehouse, dim_df, facts_df)
    repaired_df = warehouse.read(DIM_CUSTOMER)
    assert values(repaired_df, "customer_key", "month(end_date)") == [
        (1, 3),
        (3, 4),
        (4, None),
    ]
    assert check_scd2(repaired_df, CUSTOMER).count() == 0
    assert values(warehouse.read(FACT_SALES), "customer_key") == [-1, 1, 1, 3]
