"""Check that skew-aware operators match a simple single-machine reference implementation."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import table, values
from tillhouse.operators.dedupe import keep_latest, mark_first
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.ordered import OrderedGroups, exact_medians, number_rows
from tillhouse.operators.point_in_time import join_version_as_of
from tillhouse.operators.skew import range_partition, is_skewed
from tillhouse.tables import CUSTOMER


@pytest.fixture(scope="module")
def readings():
    """Return sorted (key, position, value) rows with a hot key and long runs of nulls."""
    rng = random.Random(1)
    keys = ["hot"] * 120 + [f"k{rng.randrange(25)}" for _ in range(80)]
    return sorted(
        (key, position, rng.randrange(50) if rng.random() < 0.15 else None)
        for position, key in enumerate(keys)
    )


@pytest.fixture
def frame(spark, readings):
    return spark.createDataFrame(
        readings, "key string, position int, value int"
    ).repartition(5)


def max_partition_share(df):
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot", [False, True])
def test_annotate_finds_adjacent_values_across_partitions(frame, readings, hot):
    expected = []
    for _, group in groupby(readings, lambda row: row[0]):
        rows, seen = list(group), []
        for row, next_row in zip(rows, [*rows[1:], (None, None)]):
            expected.append(
                (*row, seen[-1] if seen else None, next_row[1], max(seen, default=None))
            )
            seen += [] if row[2] is None else [row[2]]

    result_df = OrderedGroups(frame.limit(0), ["key"], ["position"], hot).annotate(
        frame,
        previous={"last": F.col("value")},
        following={"next": F.col("position")},
        greatest_before={"most": F.col("value")},
    )
    assert values(result_df) == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_do_not_depend_on_partitioning(frame, readings, partitions):
    numbered = number_rows(
        frame.repartition(partitions), ["key", "position"], "n", start=10
    )
    assert values(numbered) == [(*row, n) for n, row in enumerate(readings, 10)]


@pytest.mark.usefixtures("as_if_large")
def test_medians_are_exact(frame, readings):
    groups = groupby(
        (row for row in readings if row[2] is not None), lambda row: row[0]
    )
    expected = [
        (key, statistics.median(row[2] for row in rows)) for key, rows in groups
    ]
    assert values(exact_medians(frame, ["key"], "value", "median")) == expected


@pytest.mark.parametrize(
    ("existing", "first"), [([], 1), ([-1], 1), ([-1, 4, 2**40], 2**40 + 1)]
)
def test_surrogate_keys_continue_from_max_existing_key(spark, existing, first):
    existing_df = table(
        spark, "dim_customer", *[{"customer_key": key} for key in existing]
    )
    new_df = table(spark, "crm_customers", {"customer_id": "b"}, {"customer_id": "a"})
    keyed = assign_surrogate_keys(new_df, existing_df, "customer_key", ["customer_id"])
    assert values(keyed, "customer_id", "customer_key") == [
        ("a", first),
        ("b", first + 1),
    ]


def test_is_skewed_detects_only_hot_keys(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id < 10000, -1, id) AS hot")
    assert is_skewed(df, ["hot"])
    assert not is_skewed(df, ["id"])
    assert not is_skewed(df.limit(0), ["hot"])


@pytest.mark.usefixtures("as_if_large")
class TestSkewFromDuplicateRows:
    @pytest.fixture
    def rows(self, spark):
        ids = spark.range(30_000, numPartitions=24)
        return ids.selectExpr("IF(pmod(id, 3) = 0, -1, id) AS key", "0 AS time")

    def test_range_partitions_are_balanced(self, rows):
        assert max_partition_share(range_partition(rows, ["key", "time"])) < 0.2

    def test_mark_first_flags_one_row_per_key_without_skew(self, rows):
        marked = mark_first(rows, ["key"], ["time"], "kept")
        counts_df = marked.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_if("kept")
        )
        _, sizes, marked_counts = zip(*counts_df.collect())
        assert (sum(sizes), sum(marked_counts)) == (30_000, 20_001)
        assert max(sizes) < 7_500


def test_keep_latest_breaks_ties_by_columns_descending_nulls_last(spark):
    sales = table(
        spark,
        "pos_sales",
        {"customer_id": "Z", "extract_date": "2024-01-14 02:00"},
        {"customer_id": None, "quantity": 9},
        {"customer_id": "", "quantity": 2},
        {"customer_id": "", "quantity": 1},
    )
    assert values(
        keep_latest(sales, ["transaction_id"], "extract_date"), "quantity"
    ) == [2]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("short_history", [0, 10, 1000])
def test_as_of_join_handles_overlapping_validity_periods(spark, short_history):
    rng = random.Random(2)

    def random_ts():
        return datetime(1969, 12, 1) + timedelta(rng.randrange(60), 0, rng.randrange(2))

    versions = [
        {
            "customer_key": key,
            "customer_id": rng.choice("AAAAAAABC"),
            "start_date": random_ts(),
            "end_date": rng.choice([random_ts()] * 9 + [None]),
        }
        for key in range(60)
    ]
    sales = [
        {
            "quantity": n,
            "customer_id": rng.choice([*"AAABCD", None]),
            "transaction_date": random_ts(),
        }
        for n in range(200)
    ]

    def get_effective_key(sale):
        candidates = [
            (v["start_date"], v["customer_key"])
            for v in versions
            if v["customer_id"] == sale["customer_id"]
            and v["start_date"]
            <= sale["transaction_date"]
            < (v["end_date"] or datetime.max)
        ]
        return max(candidates, default=(None, None))[1]

    events = table(spark, "pos_sales", *sales)
    dim = table(spark, "dim_customer", *versions)
    joined = join_version_as_of(
        events, "transaction_date", dim, CUSTOMER, [], short_history
    )
    assert values(joined, "quantity", "version.customer_key") == list(
        enumerate(map(get_effective_key, sales))
    )
