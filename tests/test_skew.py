"""Tests for joins and row numbering on skewed keys."""

import pytest
from pyspark.sql import functions as F

from tests.support import settings, values
from tillhouse.operators.ordered import RangePartitioner, count_up_to
from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import MAX_BROADCAST_ROWS_SETTING, store

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_BROADCAST_ROWS_SETTING: "0",
}


def max_partition_rows(df):
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(24_000).selectExpr("id", "IF(id < 12000, 0, id) AS key")
    lookup_df = spark.range(0, 24_000, 2).selectExpr("id AS key", "id + 1 AS value")
    with settings(spark, NO_BROADCAST_CONF):
        joined = broadcast_or_salted_join(skewed_df, lookup_df, "key", "id", "left")
        assert values(joined, "count(*)", "count_if(value = key + 1)") == [
            (24_000, 18_000)
        ]
        assert max_partition_rows(joined) < 6_000


@pytest.mark.parametrize(
    "day", ["least(id, 9)", "pmod(id, 50)"], ids=["a hot day", "even days"]
)
def test_range_partitioner_numbers_rows_in_order_with_balanced_partitions(spark, day):
    df = store(
        spark.range(70_000).selectExpr(f"INT({day}) AS day", "md5(string(id)) AS name")
    )
    numbered = RangePartitioner(df, ["day", "name"]).number(
        df.repartition(3), "key", start=5
    )
    actual = values(numbered, "day", "name", "key")
    assert [key for _, _, key in actual] == list(range(5, 70_005))
    assert max_partition_rows(numbered) < 25_000


@pytest.mark.parametrize("length", [0, 1, 31, 32, 100])
def test_binary_search_counts_values_up_to_bound(spark, length):
    count_col = count_up_to(F.lit(list(range(1, 2 * length, 2))), length, F.col("id"))
    actual = values(spark.range(2 * length + 3).select("id", count_col.alias("n")))
    assert actual == [(n, min((n + 1) // 2, length)) for n in range(2 * length + 3)]
