"""Declared schemas, keys, references and text limits of the store model.

Every table is read and written with these fixed schemas and columns are bound
by name, so a file whose physical column order differs still loads correctly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, DT, TS = StringType(), IntegerType(), LongType(), DoubleType(), DateType(), TimestampType()

CUSTOMERS = _schema(("customer_id", S), ("customer_name", S), ("segment", S))
PRODUCTS = _schema(("product_id", S), ("product_name", S), ("category", S), ("sub_category", S))
LOCATIONS = _schema(("postal_code", I), ("country", S), ("city", S), ("state", S), ("region", S))
ORDERS = _schema(
    ("order_id", S), ("order_date", DT), ("ship_date", DT), ("ship_mode", S), ("customer_id", S)
)
LINES = _schema(
    ("row_id", L), ("order_id", S), ("product_id", S), ("postal_code", I),
    ("sales", D), ("quantity", I), ("discount", D), ("profit", D),
)

# The flat extract: one row per delivered order line, in stored column order.
EXTRACT = _schema(
    ("row_id", L), ("order_id", S), ("order_date", DT), ("ship_date", DT), ("ship_mode", S),
    ("customer_id", S), ("customer_name", S), ("segment", S), ("country", S), ("city", S),
    ("state", S), ("postal_code", I), ("region", S), ("product_id", S), ("category", S),
    ("sub_category", S), ("product_name", S), ("sales", D), ("quantity", I), ("discount", D),
    ("profit", D), ("batch_no", I), ("received_at", TS),
)

# Logical model role -> schema, primary key and the name of the stored table.
ROLES = ("customers", "products", "locations", "orders", "lines")
SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "locations": LOCATIONS,
    "orders": ORDERS,
    "lines": LINES,
}
KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "locations": "postal_code",
    "orders": "order_id",
    "lines": "row_id",
}
# Names under which the store keeps its five model tables.
STORED_NAMES = {
    "customers": "shopper",
    "products": "product_catalog",
    "locations": "postal_area",
    "orders": "order_header",
    "lines": "order_line",
}
EXTRACT_NAME = "store_extract"

# Foreign keys: (child role, child column, parent role). Parents come first in
# ROLES, so loading in ROLES order always has the parent in place.
REFERENCES = (
    ("orders", "customer_id", "customers"),
    ("lines", "order_id", "orders"),
    ("lines", "product_id", "products"),
    ("lines", "postal_code", "locations"),
)

# Declared text limits in characters; every other text column allows 50.
DEFAULT_TEXT_LIMIT = 50
TEXT_LIMITS = {"customer_name": 100, "product_name": 150}


def text_limit(column: str) -> int:
    return TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)


def text_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
