"""Warehouse table definitions: staging, the star schema (``dw``) and the audit trail."""

from pyspark.sql.types import DecimalType

from tillhouse.specs import (
    DATE,
    BOOLEAN,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    MONEY,
    PERCENT,
    RUN_TIME,
    STRING,
    Dimension,
    TableSpec,
    optional,
    required,
)

# Surrogate key for guests and for customers missing from the customer dimension.
UNKNOWN_KEY = -1

STAGED_SALES = TableSpec(
    "staging",
    "pos_sales",
    (
        required("transaction_id", STRING, 50),
        required("store_id", STRING, 20),
        required("product_id", STRING, 50),
        optional("customer_id", STRING, 50),
        required("transaction_date", TIMESTAMP_NTZ),
        required("quantity", INT),
        required("unit_price", MONEY),
        optional("discount", PERCENT),
        required("total_amount", MONEY),
        required("extract_date", TIMESTAMP_NTZ, default=RUN_TIME),
        required("source_system", STRING, 50, default="POS"),
        optional("batch", STRING),
    ),
    partition_by="batch",
)

STAGED_STOCK = TableSpec(
    "staging",
    "inventory_levels",
    (
        required("store_id", STRING, 20),
        required("product_id", STRING, 50),
        required("quantity_on_hand", INT),
        required("quantity_on_order", INT),
        optional("last_restock_date", TIMESTAMP_NTZ),
        optional("reorder_point", INT),
        required("snapshot_date", DATE),
        required("extract_date", TIMESTAMP_NTZ, default=RUN_TIME),
    ),
    partition_by="snapshot_date",
    sort_by=("store_id", "product_id"),
)

STAGED_CUSTOMERS = TableSpec(
    "staging",
    "crm_customers",
    (
        required("customer_id", STRING, 50),
        required("first_name", STRING, 100),
        required("last_name", STRING, 100),
        required("full_name", STRING, 200),
        optional("email", STRING, 255),
        optional("phone", STRING, 50),
        optional("address", STRING, 255),
        optional("city", STRING, 100),
        optional("state", STRING, 50),
        optional("zip_code", STRING, 20),
        optional("country", STRING, 50),
        optional("loyalty_tier", STRING, 50),
        optional("loyalty_points", INT),
        optional("segment", STRING, 50),
        required("created_date", TIMESTAMP_NTZ),
        required("last_modified_date", TIMESTAMP_NTZ),
        required("is_active", BOOLEAN),
        required("extract_timestamp", TIMESTAMP_NTZ, default=RUN_TIME),
    ),
)

STAGED_ORDERS = TableSpec(
    "staging",
    "ecommerce_orders",
    (
        required("page_id", LONG),
        required("order_position", INT),
        required("order_id", STRING, 50),
        required("customer_id", STRING, 50),
        required("order_date", TIMESTAMP_NTZ),
        optional("ship_date", TIMESTAMP_NTZ),
        required("order_status", STRING, 50),
        required("total_amount", MONEY),
        optional("shipping_address", STRING, 500),
        optional("payment_method", STRING, 50),
        required("extract_date", TIMESTAMP_NTZ, default=RUN_TIME),
        optional("batch", STRING),
    ),
    partition_by="batch",
)

STAGED_PRICES = TableSpec(
    "staging",
    "supplier_pricing",
    (
        required("file_name", STRING),
        required("supplier_id", STRING, 50),
        required("product_id", STRING, 50),
        required("unit_cost", MONEY),
        required("effective_date", DATE),
        required("extract_date", TIMESTAMP_NTZ, default=RUN_TIME),
        optional("batch", STRING),
    ),
    partition_by="batch",
)

DIM_DATE = TableSpec(
    "dw",
    "dim_date",
    (
        required("date_key", INT),
        required("date", DATE),
        required("day_of_week", STRING, 20),
        required("day_of_month", INT),
        required("day_of_year", INT),
        required("week_of_year", INT),
        required("month", INT),
        required("month_name", STRING, 20),
        required("quarter", INT),
        required("year", INT),
        required("is_holiday", BOOLEAN, default=False),
        optional("holiday_name", STRING, 100),
        required("is_weekend", BOOLEAN, default=False),
        optional("fiscal_period", STRING, 20),
        optional("fiscal_quarter", STRING, 20),
        optional("fiscal_year", INT),
    ),
)

DIM_STORE = TableSpec(
    "dw",
    "dim_store",
    (
        required("store_key", LONG),
        required("store_id", STRING, 20),
        required("store_name", STRING, 200),
        optional("address", STRING, 255),
        required("city", STRING, 100),
        required("state", STRING, 50),
        optional("zip_code", STRING, 20),
        required("country", STRING, 50),
        required("region", STRING, 50),
        optional("store_format", STRING, 50),
        optional("open_date", DATE),
        optional("close_date", DATE),
        required("is_active", BOOLEAN, default=True),
        optional("square_footage", INT),
        optional("manager_name", STRING, 200),
    ),
)

DIM_PRODUCT = TableSpec(
    "dw",
    "dim_product",
    (
        required("product_key", LONG),
        required("product_id", STRING, 50),
        required("product_name", STRING, 255),
        required("category", STRING, 100),
        optional("sub_category", STRING, 100),
        optional("brand", STRING, 100),
        required("unit_price", MONEY),
        optional("unit_cost", MONEY),
        optional("color", STRING, 50),
        optional("size", STRING, 50),
        optional("weight", DecimalType(10, 2)),
        required("is_active", BOOLEAN, default=True),
        required("start_date", TIMESTAMP_NTZ, default=RUN_TIME),
        optional("end_date", TIMESTAMP_NTZ),
        required("is_current", BOOLEAN, default=True),
    ),
)

DIM_CUSTOMER = TableSpec(
    "dw",
    "dim_customer",
    (
        required("customer_key", LONG),
        required("customer_id", STRING, 50),
        required("full_name", STRING, 200),
        optional("email", STRING, 255),
        optional("phone", STRING, 50),
        optional("address", STRING, 255),
        optional("city", STRING, 100),
        optional("state", STRING, 50),
        optional("zip_code", STRING, 20),
        optional("country", STRING, 50),
        optional("segment", STRING, 50),
        optional("loyalty_tier", STRING, 50),
        optional("loyalty_points", INT),
        required("start_date", TIMESTAMP_NTZ, default=RUN_TIME),
        optional("end_date", TIMESTAMP_NTZ),
        required("is_current", BOOLEAN, default=True),
        required("record_created_date", TIMESTAMP_NTZ, default=RUN_TIME),
        required("record_modified_date", TIMESTAMP_NTZ, default=RUN_TIME),
    ),
)

FACT_SALES = TableSpec(
    "dw",
    "fact_sales",
    (
        required("sales_key", LONG),
        required("date_key", INT),
        required("store_key", LONG),
        required("product_key", LONG),
        required("customer_key", LONG),
        required("transaction_id", STRING, 50),
        required("quantity", INT),
        required("unit_price", MONEY),
        optional("discount_percent", PERCENT),
        optional("discount_amount", MONEY),
        required("revenue", MONEY),
        optional("cost", MONEY),
        optional("gross_profit", MONEY),
        required("net_revenue", MONEY),
        required("transaction_date", TIMESTAMP_NTZ),
        required("load_date", TIMESTAMP_NTZ, default=RUN_TIME),
    ),
    partition_by="date_key",
    sort_by=("store_key", "product_key", "sales_key"),
)

FACT_INVENTORY = TableSpec(
    "dw",
    "fact_inventory",
    (
        required("inventory_key", LONG),
        required("date_key", INT),
        required("store_key", LONG),
        required("product_key", LONG),
        required("quantity_on_hand", INT),
        required("quantity_on_order", INT),
        optional("reorder_point", INT),
        optional("days_of_supply", LONG),
        optional("inventory_value", MONEY),
        required("snapshot_date", DATE),
        required("load_date", TIMESTAMP_NTZ, default=RUN_TIME),
    ),
    partition_by="snapshot_date",
    sort_by=("store_key", "product_key"),
)

EXECUTION_LOG = TableSpec(
    "audit",
    "package_execution",
    (
        required("execution_id", LONG),
        required("package_name", STRING, 255),
        required("start_time", TIMESTAMP_NTZ),
        optional("end_time", TIMESTAMP_NTZ),
        required("status", STRING, 50),
        optional("rows_processed", LONG),
        optional("error_message", STRING),
        optional("server_name", STRING, 100),
        optional("user_name", STRING, 100),
        optional("batch_id", LONG),
    ),
    partition_by="batch_id",
)

EXTRACT_LOG = TableSpec(
    "audit",
    "extract_log",
    (
        required("extract_id", LONG),
        required("source_table", STRING, 255),
        required("source_system", STRING, 100),
        required("extract_date", TIMESTAMP_NTZ),
        optional("row_count", LONG),
        optional("high_water", TIMESTAMP_NTZ),
        required("extract_status", STRING, 50),
    ),
)

ISSUE_LOG = TableSpec(
    "audit",
    "data_quality_issues",
    (
        required("issue_id", LONG),
        required("source_table", STRING, 255),
        required("issue_type", STRING, 100),
        optional("issue_description", STRING),
        optional("affected_rows", LONG),
        required("identified_date", TIMESTAMP_NTZ, default=RUN_TIME),
    ),
)

WATERMARKS = TableSpec(
    "audit",
    "watermarks",
    (
        required("source_table", STRING, 255),
        required("watermark_column", STRING, 100),
        optional("watermark_value", TIMESTAMP_NTZ),
        optional("arrivals_through", TIMESTAMP_NTZ),
        optional("highest_serial", LONG),
        required("last_update_date", TIMESTAMP_NTZ, default=RUN_TIME),
        optional("old_value", TIMESTAMP_NTZ),
        optional("old_arrivals_through", TIMESTAMP_NTZ),
        optional("old_highest_serial", LONG),
    ),
)

CORE_TABLES = (
    STAGED_SALES,
    STAGED_STOCK,
    STAGED_CUSTOMERS,
    STAGED_ORDERS,
    STAGED_PRICES,
    DIM_DATE,
    DIM_STORE,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    FACT_SALES,
    FACT_INVENTORY,
    EXECUTION_LOG,
    EXTRACT_LOG,
    ISSUE_LOG,
    WATERMARKS,
)

STORE = Dimension(DIM_STORE, "store_key", "store_id")

PRODUCT = Dimension(
    DIM_PRODUCT,
    "product_key",
    "product_id",
    tracked=("product_name", "category", "sub_category", "brand", "unit_price"),
)

CUSTOMER = Dimension(
    DIM_CUSTOMER,
    "customer_key",
    "customer_id",
    tracked=(
        "full_name",
        "email",
        "phone",
        "address",
        "city",
        "state",
        "loyalty_tier",
        "segment",
    ),
    modified_column="record_modified_date",
)
