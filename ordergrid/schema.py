"""Names, keys, types and rules of the order-line export and the star schema.

Everything that must stay fixed for results to be right lives here, as plain
data, so operators take it as defaults and callers can override it.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType

# Personal columns removed before modelling (normalised export names).
PII_COLUMNS = [
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
]

# Columns without analytic value: always NULL, mostly NULL, or an image URL.
DEAD_COLUMNS = ["product_description", "order_zipcode", "product_image"]

# Columns that copy another column of the export.
DUPLICATE_COLUMNS = ["benefit_per_order", "product_category_id", "order_customer_id"]

# Candidate copies measured by the duplicate-column probe: (copy, original).
DUPLICATE_PROBE_PAIRS = [
    ("sales_per_customer", "sales"),
    ("benefit_per_order", "order_profit_per_order"),
    ("product_category_id", "category_id"),
    ("order_customer_id", "customer_id"),
    ("order_item_cardprod_id", "product_card_id"),
]

# A copy is dropped when it agrees with its original in more than this share of rows.
DUPLICATE_THRESHOLD = 0.99

# Arrival columns added by the delivery process, not part of the export itself.
ARRIVAL_COLUMNS = ["batch_id", "ingest_time"]

# Text layout of the order and shipping date columns (Java pattern M/d/yyyy H:mm).
EXPORT_DATE_PATTERN = "M/d/yyyy H:mm"

LATE_STATUS = "Late delivery"
FRAUD_STATUS = "SUSPECTED_FRAUD"

MONEY = DecimalType(12, 2)
RATE = DecimalType(6, 4)
COORDINATE = DecimalType(9, 6)
TOTAL = DecimalType(22, 2)

# Fact columns in order: (fact name, export name, Spark type as DDL text).
FACT_COLUMNS = [
    ("order_item_id", "order_item_id", "bigint"),
    ("order_id", "order_id", "bigint"),
    ("customer_id", "customer_id", "bigint"),
    ("product_card_id", "product_card_id", "bigint"),
    ("category_id", "category_id", "bigint"),
    ("department_id", "department_id", "bigint"),
    ("order_date_key", None, "int"),
    ("shipping_date_key", None, "int"),
    ("payment_type", "type", "string"),
    ("shipping_mode", "shipping_mode", "string"),
    ("delivery_status", "delivery_status", "string"),
    ("order_item_quantity", "order_item_quantity", "int"),
    ("order_item_product_price", "order_item_product_price", "decimal(12,2)"),
    ("order_item_discount", "order_item_discount", "decimal(12,2)"),
    ("sales", "sales", "decimal(12,2)"),
    ("order_item_total", "order_item_total", "decimal(12,2)"),
    ("order_item_profit", "order_profit_per_order", "decimal(12,2)"),
    ("days_shipping_real", "days_for_shipping_real", "smallint"),
    ("days_shipping_scheduled", "days_for_shipment_scheduled", "smallint"),
    ("late_delivery_risk", "late_delivery_risk", "smallint"),
    ("order_item_discount_rate", "order_item_discount_rate", "decimal(6,4)"),
    ("order_item_profit_ratio", "order_item_profit_ratio", "decimal(6,4)"),
    ("store_latitude", "latitude", "decimal(9,6)"),
    ("store_longitude", "longitude", "decimal(9,6)"),
]

FACT_NAMES = [name for name, _, _ in FACT_COLUMNS]

# Star tables with their columns (name, type); the first column is the key.
STAR_COLUMNS = {
    "dim_date": [
        ("date_key", "int"),
        ("full_date", "date"),
        ("year", "smallint"),
        ("quarter", "smallint"),
        ("month", "smallint"),
        ("month_name", "string"),
        ("day", "smallint"),
        ("day_of_week", "string"),
        ("is_weekend", "boolean"),
    ],
    "dim_category": [("category_id", "bigint"), ("category_name", "string")],
    "dim_department": [("department_id", "bigint"), ("department_name", "string")],
    "dim_customer": [
        ("customer_id", "bigint"),
        ("customer_segment", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
        ("customer_country", "string"),
        ("customer_zipcode", "int"),
    ],
    "dim_product": [
        ("product_card_id", "bigint"),
        ("product_name", "string"),
        ("product_price", "decimal(12,2)"),
        ("product_status", "smallint"),
        ("category_id", "bigint"),
    ],
    "dim_order": [
        ("order_id", "bigint"),
        ("order_city", "string"),
        ("order_state", "string"),
        ("order_country", "string"),
        ("order_region", "string"),
        ("market", "string"),
        ("order_status", "string"),
        ("order_date", "timestamp_ntz"),
        ("order_date_key", "int"),
    ],
    "fact_order_items": [(name, dtype) for name, _, dtype in FACT_COLUMNS],
}

# Load order: dimensions before the fact.
STAR_TABLES = [
    "dim_date",
    "dim_category",
    "dim_department",
    "dim_customer",
    "dim_product",
    "dim_order",
    "fact_order_items",
]

PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_category": "category_id",
    "dim_department": "department_id",
    "dim_customer": "customer_id",
    "dim_product": "product_card_id",
    "dim_order": "order_id",
    "fact_order_items": "order_item_id",
}

# Fact foreign keys: (fact column, dimension table, dimension key).
FOREIGN_KEYS = [
    ("customer_id", "dim_customer", "customer_id"),
    ("product_card_id", "dim_product", "product_card_id"),
    ("category_id", "dim_category", "category_id"),
    ("department_id", "dim_department", "department_id"),
    ("order_id", "dim_order", "order_id"),
    ("order_date_key", "dim_date", "date_key"),
    ("shipping_date_key", "dim_date", "date_key"),
]

# Keys between dimensions: (table, column, parent table, parent key). NULL passes.
DIMENSION_LINKS = [
    ("dim_product", "category_id", "dim_category", "category_id"),
    ("dim_order", "order_date_key", "dim_date", "date_key"),
]

# Columns that must never be NULL, beyond each table's key.
NOT_NULL_COLUMNS = {
    "dim_date": [name for name, _ in STAR_COLUMNS["dim_date"]],
    "dim_category": ["category_id", "category_name"],
    "dim_department": ["department_id", "department_name"],
}

# Maximum text length in characters: (table, column, limit).
MAX_LENGTHS = [
    ("dim_category", "category_name", 100),
    ("dim_department", "department_name", 100),
    ("dim_customer", "customer_segment", 30),
    ("dim_customer", "customer_city", 100),
    ("dim_customer", "customer_state", 30),
    ("dim_customer", "customer_country", 50),
    ("dim_product", "product_name", 200),
    ("dim_order", "order_city", 100),
    ("dim_order", "order_state", 100),
    ("dim_order", "order_country", 100),
    ("dim_order", "order_region", 50),
    ("dim_order", "market", 30),
    ("dim_order", "order_status", 30),
    ("dim_date", "month_name", 12),
    ("dim_date", "day_of_week", 10),
    ("fact_order_items", "payment_type", 20),
    ("fact_order_items", "shipping_mode", 30),
    ("fact_order_items", "delivery_status", 30),
]

# Checks of the load gate on the fact's values.
NON_NEGATIVE_COLUMNS = ["sales", "order_item_quantity"]
RATE_BOUNDS = ("order_item_discount_rate", 0, 1)

# Order statuses whose orders are settled, and those still stuck in the pipeline;
# every other status, NULL included, is lost.
SETTLED_STATUSES = ["COMPLETE", "CLOSED"]
STUCK_STATUSES = ["PENDING", "PENDING_PAYMENT", "PROCESSING", "ON_HOLD", "PAYMENT_REVIEW"]

# Re-quoted promise per shipping mode, in days; other modes keep their promise.
REQUOTED_DAYS = {"First Class": 2, "Second Class": 4}
