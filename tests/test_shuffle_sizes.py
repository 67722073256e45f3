"""Tests for the shuffle and write volume of the loads. All data is synthetic."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    RUN_TS,
    get_file_mtimes,
    dimensions,
    settings,
    table,
    values_as_strings,
    values,
)
from tillhouse.operators import quality
from tillhouse.operators.constraints import orphan_facts
from tillhouse.operators.customers import screen_newest
from tillhouse.operators.inventory import validate_stock
from tillhouse.operators.load_checks import (
    VIOLATION_COLUMNS,
    ROW_COUNT_COLUMNS,
    LoadAuditInputs,
    night_verdicts,
)
from tillhouse.operators.lookups import lookup_customer_key
from tillhouse.operators.ordered import RangePartitioner
from tillhouse.operators.sales import prefilter_facts, screen_arrivals, screen_for_merge
from tillhouse.operators.sieve import BloomFilter
from tillhouse.operators.summaries import monthly_segment_totals, sales_summary
from tillhouse.plans import sales_facts, validation
from tillhouse.plans.bootstrap import import_tables
from tillhouse.plans.cleansing import write_error_files
from tillhouse.plans.nightly import Sources, run_nightly
from tillhouse.session import MAX_BROADCAST_ROWS_SETTING, materialize
from tillhouse.sources.warehouse import StoredTable
from tillhouse.streaming.replay import write_replay_batches
from tillhouse.tables import DIM_CUSTOMER, FACT_SALES

ROWS = 20_000


@pytest.fixture
def few_broadcast_rows(spark):
    limits = {
        MAX_BROADCAST_ROWS_SETTING: "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, limits):
        yield


def generate_rows(spark, name, count=ROWS, tasks=4, **columns):
    """Replicate a table's default row, overriding columns with SQL over a sequential ``id``."""
    template_df = table(spark, name, {})
    df = spark.range(count, numPartitions=tasks).crossJoin(F.broadcast(template_df))
    overrides = {
        n: F.expr(sql).cast(template_df.schema[n].dataType)
        for n, sql in columns.items()
    }
    return materialize(df.withColumns(overrides).drop("id"))


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return the column names and row count of each shuffle."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "ShuffleExchangeExec":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((set(node.schema().fieldNames()), records_written))
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffles


def count_shuffled_rows(df, with_column=None):
    return sum(
        n
        for columns, n in collect_shuffle_metrics(df)
        if not with_column or with_column in columns
    )


@pytest.mark.parametrize(
    ("limit", "most"), [(1_000_000, 2_600), (100, 9_000), (0, ROWS)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, most):
    df = spark.range(ROWS).selectExpr("id", "string(nullif(id, 0)) AS name")
    with settings(spark, {MAX_BROADCAST_ROWS_SETTING: str(limit)}):
        bloom = BloomFilter(df.filter("id % 10 = 0"), ["name"])
    candidates = values(bloom.candidates(df), "id")
    excluded = values(bloom.others(df), "id")
    assert set(candidates) >= set(range(0, ROWS, 10)) and len(candidates) <= most
    assert sorted(candidates + excluded) == list(range(ROWS))


def test_foreign_key_check_shuffles_ids_instead_of_sales_rows(spark):
    sales = generate_rows(
        spark, "pos_sales", customer_id="concat('C', nullif(id % 4, 0))"
    )
    check = quality.build_sales_check(sales, quality.known_members(dimensions(spark)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        summary = quality.issue_summary({"pos_sales": check})
        assert count_shuffled_rows(summary) < 200
    counts = dict(values(summary, "issue_type", "affected_rows"))
    assert counts == {**dict.fromkeys(check.rules, 0), "unknown_customer": ROWS // 2}


def test_days_of_supply_window_excludes_sales_without_stock_counts(spark):
    sales = generate_rows(spark, "pos_sales", product_id="concat('P', id)")
    validated = validate_stock(
        table(spark, "stock_levels", {}), dimensions(spark), sales
    )
    assert count_shuffled_rows(validated, "product_id") < ROWS / 20
    assert values(validated, "days_of_supply") == [280]


def test_segment_totals_shuffle_each_sale_at_most_once(spark):
    facts = generate_rows(spark, "fact_sales", customer_key="IF(id % 4 = 0, -1, id)")
    customers = table(spark, "dim_customer", {"customer_key": 1, "segment": "Regular"})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        totals = monthly_segment_totals(facts, customers)
        assert count_shuffled_rows(totals) < ROWS * 0.76
    assert values(totals, "segment", "facts") == [(None, ROWS - 1), ("Regular", 1)]


def test_null_customer_id_never_matches_a_customer(spark):
    guest_sales = generate_rows(
        spark, "pos_sales", 100, transaction_id="id", customer_id="NULL"
    )
    customers = generate_rows(
        spark, "dim_customer", customer_key="id", customer_id="id"
    )
    keyed = lookup_customer_key(guest_sales, customers)
    assert keyed.columns == [*guest_sales.columns, "customer_key"]
    assert values(keyed, "customer_id", "customer_key") == [(None, -1)] * 100


def test_derived_measures_are_not_shuffled_and_facts_use_zstd(
    spark, warehouse, monkeypatch
):
    shuffled_columns = set()
    original_write_facts = sales_facts.write_facts

    def write_facts_spy(target, facts, *args):
        shuffled_columns.update(
            *[columns for columns, _ in collect_shuffle_metrics(facts)]
        )
        return original_write_facts(target, facts, *args)

    monkeypatch.setattr(sales_facts, "write_facts", write_facts_spy)
    staged = table(spark, "pos_sales", {})
    facts = sales_facts.append_new_sales(warehouse, staged, dimensions(spark), RUN_TS)
    assert values_as_strings(facts, "revenue", "gross_profit") == [("60.00", "24.00")]
    assert "quantity" in shuffled_columns and not shuffled_columns & {
        "revenue",
        "gross_profit",
    }
    (file,) = get_file_mtimes(warehouse.table(FACT_SALES).path)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    ("day", "is_shuffled"), [("id DIV 1000", False), ("id % 20", True)]
)
def test_import_shuffles_only_unclustered_dates(
    spark, warehouse, monkeypatch, day, is_shuffled
):
    calls, arrange = [], RangePartitioner.arrange
    monkeypatch.setattr(
        RangePartitioner, "arrange", lambda *a: calls.append(a) or arrange(*a)
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, 8)
    facts = generate_rows(
        spark,
        "fact_sales",
        tasks=num_partitions,
        sales_key="id",
        date_key=f"20230601 + {day}",
    )
    import_tables(warehouse, {FACT_SALES: facts})
    assert bool(calls) == is_shuffled
    keys = ["sales_key", "date_key"]
    assert values(warehouse.read(FACT_SALES), *keys) == values(facts, *keys)


@pytest.mark.usefixtures("few_broadcast_rows")
@pytest.mark.parametrize(("gap", "most"), [(1, 100), (1000, 4 * ROWS)])
def test_large_dimension_lookup_avoids_fact_shuffle_when_keys_are_dense(
    spark, gap, most
):
    key = f"(id - 300) * {gap}"
    segment = "nullif(id % 3, 0)"
    customers = generate_rows(
        spark, "dim_customer", 18_000, customer_key=key, segment=segment
    )
    facts = generate_rows(spark, "fact_sales", sales_key="id", customer_key=key)
    totals = monthly_segment_totals(facts, customers)
    orphans = orphan_facts(facts, {"customer_key": customers})
    assert count_shuffled_rows(totals) < most and count_shuffled_rows(orphans) < most
    assert values(totals, "segment", "facts") == [
        (None, 8_000),
        ("1", 6_000),
        ("2", 6_000),
    ]
    assert values(orphans, "sales_key") == list(range(18_000, ROWS))


@pytest.mark.usefixtures("few_broadcast_rows")
def test_large_stock_batch_deduplicates_to_latest_count(spark):
    stock = generate_rows(spark, "stock_levels", product_id="concat('P', id)")
    recount = table(
        spark, "stock_levels", {"quantity_on_hand": 7, "extract_date": RUN_TS}
    )
    validated = validate_stock(stock.union(recount), dimensions(spark))
    actual = values(validated.groupBy("reason", "quantity_on_hand").count())
    assert actual == [(None, 7, 1), ("unknown_product", 30, ROWS - 1)]


@pytest.mark.usefixtures("few_broadcast_rows")
def test_nightly_run_preserves_unchanged_customers_in_large_dimension(spark, warehouse):
    dim = generate_rows(
        spark, "dim_customer", 3_000, customer_key="id", customer_id="concat('C', id)"
    )
    import_tables(warehouse, {DIM_CUSTOMER: dim})
    changed = table(spark, "crm_customers", {"loyalty_tier": "Elite"})
    run_nightly(spark, Sources(crm_customers=changed), warehouse.root, RUN_TS)
    versions = values(
        warehouse.read(DIM_CUSTOMER), "customer_key", "customer_id", "is_current"
    )
    assert versions[1:] == [
        *[(n, f"C{n}", n != 1) for n in range(3_000)],
        (3_000, "C1", True),
    ]


@pytest.mark.parametrize(("gzip_above", "pattern"), [(1, "*.csv.gz"), (2, "*.csv")])
def test_error_files_are_gzipped_above_row_threshold(
    spark, warehouse, gzip_above, pattern
):
    rejected = table(spark, "pos_sales", {}, {"transaction_id": "T2"}).withColumn(
        "reason", F.lit("x")
    )
    errors = write_error_files(
        warehouse, {"sales": (rejected, "transaction_id")}, RUN_TS.date(), gzip_above
    )
    assert values(errors, "row_id") == ["T1", "T2"]
    assert get_file_mtimes(warehouse.error_folder("rows"), pattern)


@pytest.mark.parametrize("screen", [screen_for_merge, screen_arrivals])
@pytest.mark.parametrize("loaded", [300, ROWS - 800], ids=["first attempt", "restart"])
def test_large_batch_validation_shuffles_small_fraction_of_sales(spark, screen, loaded):
    id_sql = f"nullif(id % {ROWS - 500}, 5)"
    date_sql = "date_add(DATE '2024-01-01', INT(id % 7))"
    staged = generate_rows(
        spark,
        "pos_sales",
        transaction_id=id_sql,
        quantity="id % 9",
        extract_date=date_sql,
    )
    facts = generate_rows(spark, "fact_sales", loaded, transaction_id="id + 200")
    dims = dimensions(spark)
    columns = ["transaction_id", "extract_date", "quantity", "reason", "revenue"]
    expected = values_as_strings(screen(staged, facts, dims), *columns)
    with settings(spark, {MAX_BROADCAST_ROWS_SETTING: "2000"}):
        validated = screen(staged, facts, dims).select(*columns)
        assert count_shuffled_rows(validated, "quantity") < ROWS / 10
    assert values_as_strings(validated, *columns) == expected


@pytest.mark.usefixtures("few_broadcast_rows")
def test_duplicate_store_does_not_duplicate_incoming_sales(spark):
    staged = generate_rows(spark, "pos_sales", transaction_id="id")
    dims = dimensions(spark, stores=({}, {"store_key": 2}))
    validated = screen_arrivals(staged, table(spark, "fact_sales"), dims)
    assert validated.filter("reason IS NULL").count() == ROWS


@pytest.mark.usefixtures("few_broadcast_rows")
def test_deduplication_shuffles_only_duplicate_customers(spark):
    records = generate_rows(
        spark, "crm_customers", customer_id=f"id % {ROWS - 500}", loyalty_points="id"
    )
    validated = screen_newest(records)
    assert count_shuffled_rows(validated) < ROWS / 10 and validated.count() == ROWS
    assert values(validated.filter("reason = 'duplicate'"), "loyalty_points") == list(
        range(500)
    )


def test_single_date_audit_shuffles_transactions_once(spark):
    ids = ["loaded", "loaded", "lost", "excused", "twice"]
    staged = table(
        spark, "pos_sales", *[{"transaction_id": t} for t in ids], {"quantity": 0}
    )
    facts = table(
        spark,
        "fact_sales",
        {"transaction_id": "twice"},
        {"transaction_id": "twice", "sales_key": 8, "load_date": RUN_TS},
        {"transaction_id": "loaded", "sales_key": 9, "load_date": RUN_TS},
    )
    dims = dimensions(spark)
    inputs = LoadAuditInputs(
        staged, facts, facts, dims.customer, staged.filter("transaction_id = 'excused'")
    )
    audit_df = night_verdicts(inputs, dims, RUN_TS.date())
    assert (
        sum(
            "transaction_id" in columns
            for columns, _ in collect_shuffle_metrics(audit_df)
        )
        == 1
    )
    assert values(audit_df, *ROW_COUNT_COLUMNS, *VIOLATION_COLUMNS) == [
        (5, 2, 1, 1, 0, 0)
    ]
    assert values(audit_df) == values(night_verdicts(inputs, dims))[-1:]


def test_row_numbering_skips_sampling_when_days_give_enough_parallelism(spark):
    days = 4 * spark.sparkContext.defaultParallelism
    df = spark.range(days * 12_000).selectExpr(f"INT(id % {days}) AS day", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": str(2 * days)}):
        numbered = RangePartitioner(df, ["day", "id"]).number(df, "key")
        assert numbered.select("day", F.spark_partition_id()).distinct().count() == days
        assert numbered.filter(f"key <> day * 12000 + id DIV {days} + 1").count() == 0


@pytest.mark.usefixtures("few_broadcast_rows")
def test_save_pending_sales_avoids_shuffling_full_batch(spark, warehouse, monkeypatch):
    pending = generate_rows(spark, "pos_sales", 400, transaction_id="id - 200")
    warehouse.table(sales_facts.WAITING_SALES).replace(pending)
    batch_df = generate_rows(spark, "pos_sales", transaction_id="id")
    written = []
    rejected = batch_df.filter("transaction_id = '7'").withColumn(
        "reason", F.lit("unknown_store")
    )
    monkeypatch.setattr(StoredTable, "replace", lambda _, df: written.append(df))
    sales_facts.save_pending_sales(warehouse, rejected, batch_df)
    assert count_shuffled_rows(written[0]) < ROWS / 10
    assert values(written[0], "INT(transaction_id)") == [*range(-200, 0), 7]


def test_single_file_replay_batch_is_splittable(spark):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS name"
    )
    (folder,) = write_replay_batches(df, F.lit(0))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        sizes = values(
            spark.read.parquet(folder).groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(sizes) == 200_000 and max(sizes) < 100_000


@pytest.mark.usefixtures("few_broadcast_rows")
def test_late_arriving_sale_does_not_shuffle_all_later_facts(spark):
    facts = generate_rows(spark, "fact_sales", 5 * ROWS, transaction_id="100000 + id")
    sales = generate_rows(
        spark, "pos_sales", 4_000, transaction_id="IF(id = 0, 100000, 200000 + id)"
    )
    candidates = prefilter_facts(facts, sales).select("transaction_id").distinct()
    assert count_shuffled_rows(candidates) < 4_000
    assert values(candidates.join(sales, "transaction_id"), "transaction_id") == [
        "100000"
    ]
    validated = screen_for_merge(sales, facts, dimensions(spark))
    assert values(validated.groupBy("reason").count()) == [
        (None, 3_999),
        ("already_loaded", 1),
    ]


@pytest.mark.usefixtures("few_broadcast_rows")
def test_validate_run_shuffles_each_new_fact_once(spark, warehouse, monkeypatch):
    sales = generate_rows(spark, "pos_sales", transaction_id="id")
    audit_results = []
    sales_facts.append_new_sales(warehouse, sales, dimensions(spark), RUN_TS)

    def audit_spy(inputs, _, run_date):
        audit_results.append(night_verdicts(inputs, dimensions(spark), run_date))
        return audit_results[-1]

    monkeypatch.setattr(validation, "night_verdicts", audit_spy)
    validation.validate_run(
        warehouse, sales, warehouse.quarantine("fact_sales").read(), RUN_TS
    )
    shuffle_counts = [
        n
        for columns, n in collect_shuffle_metrics(audit_results[0])
        if {"transaction_id", "min"} <= columns
    ]
    assert shuffle_counts == [2 * ROWS]
    assert values(audit_results[0], *ROW_COUNT_COLUMNS, "passed") == [
        (ROWS, ROWS, True)
    ]


def test_summaries_sum_decimals_as_longs_without_precision_loss(spark):
    cases = [
        ["0.01", "-999999.99", "1000000.00", "-1000000.01", "1999999.99", None],
        ["9999999999999999.99"] * 12,
        ["-9999999999999999.99", "0.05"],
        [None],
    ]
    rows = [
        {"store_key": n, "cost": c and Decimal(c)}
        for n, cs in enumerate(cases)
        for c in cs
    ]
    facts = table(spark, "fact_sales", *rows)
    summary = sales_summary(facts, ["store_key"])
    assert not any(
        "isEmpty" in columns for columns, _ in collect_shuffle_metrics(summary)
    )
    expected_df = facts.groupBy("store_key").agg(
        F.sum("cost").cast("decimal(38,2)").alias("cost")
    )
    assert summary.select(*expected_df.columns).dtypes == expected_df.dtypes
    assert values(summary, *expected_df.columns) == values(expected_df)
