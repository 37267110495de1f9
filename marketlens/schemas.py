"""Declared schemas of the raw inputs and of the stored star-schema tables.

Raw inputs keep their delivered types: timestamps are text and money is
``decimal(10,2)``. Stored tables carry the declared column order, types and
text widths (in UTF-8 bytes).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
SMALL = T.ShortType()
INT = T.IntegerType()
BIG = T.LongType()
DBL = T.DoubleType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Input name -> schema of the raw table as delivered.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", SMALL), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", MONEY), ("freight_value", MONEY),
    ),
    "payments": _struct(
        ("order_id", S), ("payment_sequential", SMALL), ("payment_type", S),
        ("payment_installments", SMALL), ("payment_value", MONEY),
    ),
    "reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", SMALL),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", INT),
        ("customer_city", S), ("customer_state", S),
    ),
    "products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_photos_qty", SMALL),
        ("product_weight_g", DBL), ("product_length_cm", DBL), ("product_height_cm", DBL),
        ("product_width_cm", DBL),
    ),
    "sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", INT), ("seller_city", S), ("seller_state", S),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", INT), ("geolocation_lat", DBL), ("geolocation_lng", DBL),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "category_translation": _struct(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

# The nine inputs of one run, in load order.
INPUT_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Text columns holding timestamps, per raw input.
TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "reviews": ("review_creation_date", "review_answer_timestamp"),
    "order_items": ("shipping_limit_date",),
}

# Stored tables: declared column order and types.
STORED_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _struct(
        ("customer_unique_id", S), ("customer_zip_code_prefix", INT),
        ("customer_city", S), ("customer_state", S),
    ),
    "dim_products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_weight_g", INT),
        ("product_length_cm", INT), ("product_height_cm", INT), ("product_width_cm", INT),
    ),
    "dim_sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", INT), ("seller_city", S), ("seller_state", S),
    ),
    "dim_geolocation": _struct(
        ("geolocation_zip_code_prefix", INT), ("geolocation_lat", DBL), ("geolocation_lng", DBL),
    ),
    "dim_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "fact_order_items": _struct(
        ("order_id", S), ("order_item_id", SMALL), ("product_id", S), ("seller_id", S),
        ("customer_unique_id", S), ("order_purchase_timestamp", TS), ("price", MONEY),
        ("freight_value", MONEY), ("payment_value", MONEY), ("payment_installments", SMALL),
        ("payment_type", S), ("review_score", SMALL),
    ),
    "customer_rfm": _struct(
        ("customer_unique_id", S), ("customer_city", S), ("customer_state", S),
        ("recency", INT), ("frequency", BIG), ("monetary", T.DecimalType(38, 2)),
        ("recency_score", BIG), ("frequency_score", BIG), ("monetary_score", BIG),
        ("rfm_segment", S),
    ),
}

# Declared text widths in UTF-8 bytes, per stored table.
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "dim_customers": {"customer_unique_id": 32, "customer_city": 256, "customer_state": 2},
    "dim_products": {"product_id": 32, "product_category_name": 256},
    "dim_sellers": {"seller_id": 32, "seller_city": 256, "seller_state": 2},
    "dim_orders": {"order_id": 32, "customer_id": 32, "order_status": 32},
    "fact_order_items": {
        "order_id": 32, "product_id": 32, "seller_id": 32, "customer_unique_id": 32,
        "payment_type": 32,
    },
}

# Widths of the raw customer record, as the customer table declares them.
CUSTOMER_WIDTHS: dict[str, int] = {
    "customer_id": 32, "customer_unique_id": 32, "customer_city": 256, "customer_state": 2,
}

# The six star-schema tables in load order: dimensions before the fact.
STAR_TABLES: tuple[str, ...] = (
    "dim_customers", "dim_products", "dim_sellers", "dim_geolocation", "dim_orders",
    "fact_order_items",
)

# Declared keys. No load enforces them: a person with two addresses has two rows, for example.
PRIMARY_KEYS: dict[str, str] = {
    "dim_customers": "customer_unique_id",
    "dim_products": "product_id",
    "dim_sellers": "seller_id",
    "dim_geolocation": "geolocation_zip_code_prefix",
    "dim_orders": "order_id",
}

# Columns of the fact that refer to a dimension's primary key.
REFERENCES: dict[str, str] = {
    "product_id": "dim_products",
    "seller_id": "dim_sellers",
    "customer_unique_id": "dim_customers",
}
