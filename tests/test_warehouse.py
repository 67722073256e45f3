"""Tests for table storage, the shared directory and warehouse bootstrap."""

import threading
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import RUN_TS, table, values
from tillhouse.errors import DataError
from tillhouse.plans.bootstrap import bootstrap
from tillhouse.session import (
    SHARED_DIR_SETTING,
    run_concurrently,
    get_shared_dir,
    new_scratch_path,
)
from tillhouse.specs import TableSpec
from tillhouse.tables import (
    CORE_TABLES,
    DIM_CUSTOMER,
    DIM_STORE,
    FACT_SALES,
    STAGED_STOCK,
)


def test_table_can_be_replaced_by_a_query_on_itself(spark, warehouse):
    stores = warehouse.table(DIM_STORE).replace(table(spark, "dim_store", {}))
    before, old_path = stores.read(), stores.path
    stores.replace(before.withColumn("city", F.lit("Bay")))
    assert values(stores.read(), "city") == ["Bay"]
    assert values(before, "city") == ["Port"]
    assert stores.superseded() == [old_path]


def test_replace_leaves_table_unchanged_on_write_or_validation_failure(
    spark, warehouse
):
    stores = warehouse.table(DIM_STORE).replace(table(spark, "dim_store", {}))

    def failing_check(df):
        raise DataError(f"{df.count()} rows")

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        stores.replace(stores.read().withColumn("city", F.raise_error("store_id")))
    with pytest.raises(DataError, match="2 rows"):
        stores.replace(table(spark, "dim_store", {}, {}), check=failing_check)
    assert values(stores.read(), "city") == ["Port"]
    assert stores.replace(table(spark, "dim_store")).read().count() == 0


def test_missing_table_reads_as_empty_only_with_declared_schema(warehouse):
    assert warehouse.read(FACT_SALES).schema == FACT_SALES.schema
    with pytest.raises(FileNotFoundError):
        warehouse.read(TableSpec("summaries", "nothing"))


def test_partitions_are_overwritten_and_truncated_independently(spark, warehouse):
    def make_snapshots(*days):
        return table(
            spark, "stock_levels", *[{"snapshot_date": date(2024, 1, d)} for d in days]
        )

    stock = warehouse.table(STAGED_STOCK).replace_partitions(make_snapshots(1, 2, 2, 3))
    stock.replace_partitions(make_snapshots(2, 4))
    stock.empty_partitions([date(2024, 1, 3), date(2024, 1, 9)])
    assert values(stock.read(), "day(snapshot_date)") == [1, 2, 4]
    assert stock.read().columns == STAGED_STOCK.columns


def test_finds_max_key_in_any_partition(spark, warehouse):
    date_keys = {1: 20230601, 9: 20230601, 4: 20230602, 5: 20230602}
    df = table(
        spark,
        "fact_sales",
        *[{"sales_key": k, "date_key": d} for k, d in date_keys.items()],
    )
    facts = warehouse.table(FACT_SALES).replace(df)
    assert values(facts.with_highest(facts.read(), "sales_key"), "sales_key") == [5, 9]


def test_replace_partition_rejects_path_traversal(spark, warehouse):
    with pytest.raises(ValueError, match="names no partition"):
        warehouse.quarantine("sales").replace_partition(
            table(spark, "pos_sales"), "x/../.."
        )


def mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given config."""
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_scratch_paths_and_checkpoints_use_configured_shared_dir():
    spark = mock_cluster_session({SHARED_DIR_SETTING: "hdfs:///shared"})
    first = new_scratch_path(spark, "a")
    second = new_scratch_path(spark, "a")
    assert first.startswith("hdfs:///shared/a-") and first != second
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_cluster_session_requires_shared_dir():
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(mock_cluster_session({}))


def test_run_concurrently_waits_for_other_tasks_before_raising(spark):
    failed, finished = threading.Event(), []

    def fail():
        failed.set()
        raise DataError("first")

    with pytest.raises(DataError):
        run_concurrently(
            spark,
            fail,
            lambda: finished.append(failed.wait() and spark.range(3).count()),
        )
    assert finished == [3]


def test_bootstrap_applies_schemas_and_drops_tables_only_on_request(spark, warehouse):
    initial_tables = {
        spec: table(spark, spec.name, {}) for spec in (DIM_CUSTOMER, FACT_SALES)
    }
    bootstrap(warehouse, initial_tables, RUN_TS)
    assert all(warehouse.table(spec).exists() for spec in CORE_TABLES)
    assert all(
        warehouse.read(spec).dtypes == _get_column_types(spec) for spec in CORE_TABLES
    )
    assert values(warehouse.read(DIM_CUSTOMER), "customer_key") == [-1, 100]

    warehouse.table(FACT_SALES).append(table(spark, "fact_sales", {"sales_key": 8}))
    before = [values(warehouse.read(spec)) for spec in CORE_TABLES]
    bootstrap(warehouse, initial_tables, RUN_TS)
    assert [values(warehouse.read(spec)) for spec in CORE_TABLES] == before

    bootstrap(warehouse, initial_tables, RUN_TS, drop_existing=True)
    assert values(warehouse.read(FACT_SALES), "sales_key") == [7]


def _get_column_types(spec):
    return [(field.name, field.type.simpleString()) for field in spec.fields]
