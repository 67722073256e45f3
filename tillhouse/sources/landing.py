"""Landing zone readers for source extracts and existing warehouse tables, stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DataType, DecimalType, StructField, StructType

from tillhouse import tables
from tillhouse.sources.files import Folder
from tillhouse.sources.flat_files import read_delimited
from tillhouse.sources.price_files import read_price_files
from tillhouse.specs import DATE, INT, LONG, TIMESTAMP_NTZ, STRING


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_STOCK_QUANTITY_TYPE = DecimalType(20, 3)
_INGESTION_COLUMNS = ("extract_date", "source_system")

LANDED_SCHEMAS = {
    "pos_sales": tables.STAGED_SALES.schema_without("batch"),
    "stock_levels": _build_schema(
        store_id=STRING,
        product_id=STRING,
        quantity_on_hand=_STOCK_QUANTITY_TYPE,
        quantity_on_order=_STOCK_QUANTITY_TYPE,
        last_restock_date=TIMESTAMP_NTZ,
        reorder_point=_STOCK_QUANTITY_TYPE,
        snapshot_date=DATE,
        extract_date=TIMESTAMP_NTZ,
    ),
    "crm_customers": tables.STAGED_CUSTOMERS.schema_without(
        "full_name", "extract_timestamp"
    ),
    "crm_changes": _build_schema(
        change_version=LONG,
        customer_id=STRING,
        change_type=STRING,
        committed_at=TIMESTAMP_NTZ,
    ),
    "order_pages": _build_schema(
        page_id=LONG,
        page_url=STRING,
        fetched_at=TIMESTAMP_NTZ,
        http_status=INT,
        payload=STRING,
    ),
    "supplier_files": _build_schema(
        file_name=STRING, modified_at=TIMESTAMP_NTZ, file_bytes=BinaryType()
    ),
    "master_updates": _build_schema(
        update_id=LONG,
        received_at=TIMESTAMP_NTZ,
        product_row=tables.DIM_PRODUCT.schema_without(
            "product_key", "start_date", "end_date", "is_current"
        ),
        store_row=tables.DIM_STORE.schema_without("store_key"),
    ),
    "package_events": _build_schema(
        event_id=LONG,
        package_name=STRING,
        start_time=TIMESTAMP_NTZ,
        status=STRING,
        logged_at=TIMESTAMP_NTZ,
        rows_processed=LONG,
        error_message=STRING,
        server_name=STRING,
        user_name=STRING,
    ),
    "dim_store": tables.DIM_STORE.schema,
    "dim_product": tables.DIM_PRODUCT.schema,
    "dim_customer": tables.DIM_CUSTOMER.schema,
    "fact_sales": tables.FACT_SALES.schema,
}


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def scan_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with :func:`scan_table`."""
    return [scan_table(spark, data_dir, name) for name in names]


def scan_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source, detecting the format it was delivered in.

    Supports Parquet, ``<name>.csv`` (a UTF-8 export with a header and no ingestion metadata
    columns) and, for ``supplier_files``, a directory of price files.
    """
    folder = Folder(spark, data_dir)
    if folder.has(f"{name}.csv"):
        source_fields = [
            field
            for field in LANDED_SCHEMAS[name]
            if field.name not in _INGESTION_COLUMNS
        ]
        return read_delimited(
            spark, f"{data_dir}/{name}.csv", StructType(source_fields)
        )
    if name == "supplier_files" and folder.has(name):
        return read_price_files(spark, f"{data_dir}/{name}")
    return scan_table(spark, data_dir, name)
