"""Declared schemas of the ten raw marketplace sources.

Fields bind by position when a CSV export is read, so the order here is the export's
column order.  File sources make every field nullable whatever is declared, so the
quality jobs still measure NULL keys.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()

ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", T), ("order_approved_at", T),
    ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
    ("order_estimated_delivery_date", T),
)
CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
    ("customer_city", S), ("customer_state", S),
)
ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", T), ("price", D), ("freight_value", D),
)
ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", D),
)
ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", T), ("review_answer_timestamp", T),
)
CUSTOMER_UPDATES = _schema(
    ("change_id", L), ("customer_unique_id", S), ("op", S), ("customer_zip_code_prefix", I),
    ("customer_city", S), ("customer_state", S), ("changed_at", T),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_length", I),
    ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", I),
    ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
)
SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
)
GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S),
)
CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S), ("product_category_name_english", S),
)

# Source name -> declared schema, in delivery order.
SOURCES: dict[str, StructType] = {
    "shop_orders": ORDERS,
    "shop_customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customer_updates": CUSTOMER_UPDATES,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
}

# Natural key of each source, used by the uniqueness profile.
SOURCE_KEYS: dict[str, list[str]] = {
    "shop_orders": ["order_id"],
    "shop_customers": ["customer_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "customer_updates": ["change_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "geolocation": ["geolocation_zip_code_prefix"],
    "category_translation": ["product_category_name"],
}

# References between sources, child column -> parent column.
SOURCE_REFERENCES: list[tuple[str, str]] = [
    ("shop_orders.customer_id", "shop_customers.customer_id"),
    ("order_items.order_id", "shop_orders.order_id"),
    ("order_payments.order_id", "shop_orders.order_id"),
    ("order_reviews.order_id", "shop_orders.order_id"),
    ("order_items.product_id", "products.product_id"),
    ("order_items.seller_id", "sellers.seller_id"),
    ("products.product_category_name", "category_translation.product_category_name"),
    ("customer_updates.customer_unique_id", "shop_customers.customer_unique_id"),
    ("shop_customers.customer_zip_code_prefix", "geolocation.geolocation_zip_code_prefix"),
    ("sellers.seller_zip_code_prefix", "geolocation.geolocation_zip_code_prefix"),
]
