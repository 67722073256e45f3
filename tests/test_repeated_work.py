"""Check that sales loads avoid redundant scans, hashing and sorts. All data is synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    RUN_TS,
    get_file_mtimes,
    dimensions,
    get_executed_plan,
    settings,
    table,
    values,
)
from tests.test_shuffle_sizes import ROWS, generate_rows
from tillhouse.operators.ordered import RangePartitioner
from tillhouse.operators.sales import validate_recent_sales, screen_for_merge
from tillhouse.operators.sieve import BloomFilter
from tillhouse.plans.sales_facts import WAITING_SALES, append_new_sales
from tillhouse.session import MAX_BROADCAST_ROWS_SETTING
from tillhouse.sources.warehouse import StoredTable
from tillhouse.streaming.loads import merge_arriving_sales
from tillhouse.streaming.replay import read_parquet_stream
from tillhouse.tables import FACT_SALES


def test_large_micro_batch_is_read_at_most_four_times(spark, warehouse, tmp_path):
    pending = [{"transaction_id": txn_id} for txn_id in ("1", "2", "not sent again")]
    warehouse.table(WAITING_SALES).replace(table(spark, "pos_sales", *pending))
    store_id = "IF(id = 3, 'S9', 'S1')"
    quantity = "IF(id = 2, 0, 1)"
    sales = generate_rows(
        spark, "pos_sales", transaction_id="id", store_id=store_id, quantity=quantity
    )
    sales.write.parquet(str(tmp_path / "inbox"))
    stream = read_parquet_stream(spark, str(tmp_path / "inbox"), sales.schema)
    writer = merge_arriving_sales(warehouse, stream, dimensions(spark), lambda: RUN_TS)
    with settings(spark, {MAX_BROADCAST_ROWS_SETTING: "2000"}):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    assert (
        ROWS
        <= sum(progress.numInputRows for progress in query.recentProgress)
        <= 4 * ROWS
    )
    assert warehouse.read(FACT_SALES).count() == ROWS - 2
    assert values(warehouse.read(WAITING_SALES), "transaction_id") == [
        "3",
        "not sent again",
    ]


def test_new_facts_are_sorted_once_and_stored_in_order(spark, warehouse, monkeypatch):
    written, original_sorted = {}, StoredTable._sorted

    def sorted_spy(stored_table, df):
        return written.setdefault(
            stored_table.spec.layer, original_sorted(stored_table, df)
        )

    monkeypatch.setattr(StoredTable, "_sorted", sorted_spy)
    store_id = "concat('S', 1 + id % 2)"
    day = "date_add(DATE '2024-01-01', INT(id % 3))"
    sales = generate_rows(
        spark,
        "pos_sales",
        transaction_id="-id",
        store_id=store_id,
        transaction_date=day,
    )
    dims = dimensions(spark, stores=({"store_key": 5}, {"store_id": "S2"}))
    append_new_sales(warehouse, sales, dims, RUN_TS)
    assert get_executed_plan(written[FACT_SALES.layer]).count("Sort [date_key") == 1
    paths = get_file_mtimes(warehouse.table(FACT_SALES).path)
    arrow_tables = [pq.read_table(path) for path in paths]
    assert (
        len({path.parent for path in paths}) == 3
        and sum(map(len, arrow_tables)) == ROWS
    )
    sort_keys = [(name, "ascending") for name in FACT_SALES.sort_by]
    assert all(
        arrow_table.equals(arrow_table.sort_by(sort_keys))
        for arrow_table in arrow_tables
    )


@pytest.mark.parametrize(
    "day", ["id DIV 4000", "least(id, 9)"], ids=["even days", "a hot day"]
)
def test_partitioning_into_many_ranges_avoids_higher_order_functions(spark, day):
    df = spark.range(400_000).selectExpr(f"INT({day}) AS day", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        numbered = RangePartitioner(df, ["day", "id"]).number(df, "key", start=0)
    checked = numbered.selectExpr(
        "key = id AS is_right", "spark_partition_id() AS task"
    )
    summary = checked.selectExpr(
        "count_if(is_right) AS numbered", "count(DISTINCT task) AS tasks"
    )
    assert "lambda" not in get_executed_plan(summary)
    assert numbered.columns == ["day", "id", "key"] and values(summary) == [
        (400_000, 40)
    ]


def test_bloom_filter_hashes_each_row_once(spark):
    df = spark.range(100)
    bloom = BloomFilter(df.filter("id < 10"), ["id"])
    for filtered in (bloom.candidates(df), bloom.others(df)):
        assert (
            filtered.columns == ["id"]
            and get_executed_plan(filtered).count("xxhash64") == 1
        )


def test_amount_overflow_is_detected_for_each_input_column(spark):
    cases = {
        "cost": {"product_id": "dear", "quantity": 10},
        "discount": {"quantity": 2, "unit_price": 10**15, "discount": "-999.99"},
        "large": {
            "quantity": 999_999,
            "unit_price": "99999999.99",
            "discount": "998.99",
        },
        "largest": {"quantity": 1, "unit_price": "9999999999999999.99"},
        "price": {"quantity": 10, "unit_price": 10**15, "discount": None},
        "quantity": {"quantity": 10**9, "unit_price": 10**7},
    }
    sales = table(
        spark, "pos_sales", *[{"transaction_id": n, **row} for n, row in cases.items()]
    )
    overflow_product = {"product_key": 11, "product_id": "dear", "unit_cost": -(10**15)}
    dims = dimensions(spark, products=({}, overflow_product))
    is_overflow = "reason = 'amount_out_of_range'"
    validation_rejects = values(
        validate_recent_sales(sales, dims, RUN_TS).filter(is_overflow), "transaction_id"
    )
    merge_rejects = values(
        screen_for_merge(sales, None, dims).filter(is_overflow), "transaction_id"
    )
    assert validation_rejects == [
        "discount",
        "price",
        "quantity",
    ] and merge_rejects == ["cost", *validation_rejects]
