"""Test data builders and assertion helpers. All customer and store data is synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.operators.calendar import Calendar, build_date_dim
from tillhouse.operators.lookups import Dimensions
from tillhouse.operators.skew import MIN_HOT_ROWS_SETTING
from tillhouse.session import MAX_BROADCAST_ROWS_SETTING
from tillhouse.sources.landing import LANDED_SCHEMAS

RUN_TS = datetime(2024, 1, 15, 2)
NEXT_RUN_TS = datetime(2024, 1, 16, 2)

# Force small inputs through the large-data code paths: split hot keys, and disable
# row-count-based broadcasts and partition coalescing.
LARGE_DATA_CONF = {
    MIN_HOT_ROWS_SETTING: "1",
    MAX_BROADCAST_ROWS_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_CUSTOMER_DEFAULTS = {
    "email": "ann@example.com",
    "phone": "555-010-0001",
    "loyalty_tier": "Plus",
}

# Default row for each table. Tests specify only the columns they override.
DEFAULT_ROWS = {
    "pos_sales": {
        "transaction_id": "T1",
        "store_id": "S1",
        "product_id": "P1",
        "customer_id": "C1",
        "transaction_date": "2024-01-14 12:00",
        "quantity": 3,
        "unit_price": "20.00",
        "discount": "10.00",
        "total_amount": "54.00",
        "extract_date": RUN_TS,
        "source_system": "POS",
    },
    "stock_levels": {
        "store_id": "S1",
        "product_id": "P1",
        "quantity_on_hand": 30,
        "quantity_on_order": 0,
        "reorder_point": 5,
        "snapshot_date": "2024-01-15",
        "extract_date": "2024-01-15 01:00",
    },
    "crm_customers": {
        "customer_id": "C1",
        "first_name": "Ann",
        "last_name": "Lee",
        **_CUSTOMER_DEFAULTS,
        "created_date": "2022-01-01",
        "last_modified_date": "2024-01-10",
        "is_active": True,
    },
    "crm_changes": {
        "customer_id": "C1",
        "change_type": "U",
        "committed_at": "2024-01-10",
    },
    "order_pages": {
        "page_id": 1,
        "page_url": "https://shop.example/orders",
        "fetched_at": RUN_TS,
        "http_status": 200,
    },
    "supplier_files": {"file_name": "pricing_a.csv", "modified_at": "2024-01-10"},
    "master_updates": {"update_id": 1, "received_at": "2024-01-10"},
    "package_events": {"package_name": "load", "start_time": "2024-01-10 02:00"},
    "dim_store": {
        "store_key": 1,
        "store_id": "S1",
        "store_name": "Harbour",
        "city": "Port",
        "state": "AA",
        "country": "US",
        "region": "Coast",
        "is_active": True,
    },
    "dim_product": {
        "product_key": 10,
        "product_id": "P1",
        "product_name": "Kettle",
        "category": "Kitchen",
        "unit_price": "20.00",
        "unit_cost": "12.00",
        "is_active": True,
        "start_date": "2022-01-01",
        "is_current": True,
    },
    "dim_customer": {
        "customer_key": 100,
        "customer_id": "C1",
        "full_name": "Ann Lee",
        **_CUSTOMER_DEFAULTS,
        "start_date": "2022-01-01",
        "is_current": True,
        "record_created_date": "2022-01-01",
        "record_modified_date": "2022-01-01",
    },
    "fact_sales": {
        "sales_key": 7,
        "date_key": 20230601,
        "store_key": 1,
        "product_key": 10,
        "customer_key": 100,
        "transaction_id": "T0",
        "quantity": 1,
        "unit_price": "20.00",
        "revenue": "20.00",
        "net_revenue": "20.00",
        "transaction_date": "2023-06-01 10:00",
        "load_date": "2023-06-02 02:00",
    },
}
_STRUCT_COLUMN_TABLES = {"product_row": "dim_product", "store_row": "dim_store"}


def _coerce_value(value, field):
    if value is None:
        return None
    if field.name in _STRUCT_COLUMN_TABLES:
        return _build_row(
            {**DEFAULT_ROWS[_STRUCT_COLUMN_TABLES[field.name]], **value}, field.dataType
        )
    if isinstance(field.dataType, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(field.dataType, TimestampNTZType):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and isinstance(field.dataType, DateType):
        return date.fromisoformat(value)
    return value


def _build_row(record, schema):
    return {
        field.name: _coerce_value(record.get(field.name), field) for field in schema
    }


def make_arrow_table(name, rows):
    schema = LANDED_SCHEMAS[name]
    assert all(row.keys() <= set(schema.names) for row in rows)
    records = [_build_row({**DEFAULT_ROWS[name], **row}, schema) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def table(spark, name, *rows):
    """Build a landing table DataFrame with one row per dict of overrides to the default row."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), LANDED_SCHEMAS[name]
    ).coalesce(3)


def write_landing_tables(data_dir, **tables):
    """Write all landing tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in LANDED_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def dimensions(spark, stores=({},), products=({},), customers=({},)):
    return Dimensions(
        build_date_dim(spark, Calendar.for_run(RUN_TS)),
        table(spark, "dim_store", *stores),
        table(spark, "dim_product", *products),
        table(spark, "dim_customer", *customers),
    )


def values(df, *columns):
    """Collect sorted values, nulls first: scalars if one column is given, otherwise tuples."""
    rows = [tuple(row) for row in df.selectExpr(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def values_as_strings(df, *columns):
    """Like :func:`values`, but cast each column to string."""
    return values(df, *[f"CAST({column} AS STRING)" for column in columns])


def get_file_mtimes(directory, pattern="*.parquet"):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob(pattern)}


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the landing tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in LANDED_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result_df, data_dir, statement):
    def to_multiset(rows):
        return Counter(
            tuple(f"{v:.12g}" if isinstance(v, float) else v for v in r) for r in rows
        )

    columns, expected_rows = run_sql(data_dir, statement)
    assert result_df.columns == columns
    actual = to_multiset(result_df.collect())
    expected = to_multiset(expected_rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
