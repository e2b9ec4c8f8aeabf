"""Data quality checks over the stored model.

An empty result means clean. Keys, references and text limits are the
model's declared constraints (see sources.schemas); values compare exactly,
so case, spaces and Unicode form make values differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.keys import (
    duplicate_keys,
    key_violations,
    orphan_values,
    too_long_counts,
    union_all,
)
from shopframe.sources import schemas
from shopframe.sources.model import as_model


def duplicate_customers(spark: SparkSession, source) -> DataFrame:
    """Customer ids on more than one customer row (identical or conflicting)."""
    return duplicate_keys(as_model(spark, source).customers, "customer_id")


def duplicate_products(spark: SparkSession, source) -> DataFrame:
    """Product ids on more than one product row."""
    return duplicate_keys(as_model(spark, source).products, "product_id")


def duplicate_orders(spark: SparkSession, source) -> DataFrame:
    """Order ids on more than one order header row."""
    return duplicate_keys(as_model(spark, source).orders, "order_id")


def duplicate_locations(spark: SparkSession, source) -> DataFrame:
    """Postal codes on more than one location row."""
    return duplicate_keys(as_model(spark, source).locations, "postal_code")


def duplicate_sales_rows(spark: SparkSession, source) -> DataFrame:
    """Line row ids on more than one line."""
    return duplicate_keys(as_model(spark, source).lines, "row_id")


DUPLICATE_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*) AS duplicate_count FROM shopper GROUP BY customer_id HAVING COUNT(*) > 1
"""
DUPLICATE_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS duplicate_count FROM product_catalog GROUP BY product_id HAVING COUNT(*) > 1
"""
DUPLICATE_ORDERS_SQL = """
SELECT order_id, COUNT(*) AS duplicate_count FROM order_header GROUP BY order_id HAVING COUNT(*) > 1
"""
DUPLICATE_LOCATIONS_SQL = """
SELECT postal_code, COUNT(*) AS duplicate_count FROM postal_area GROUP BY postal_code HAVING COUNT(*) > 1
"""
DUPLICATE_SALES_ROWS_SQL = """
SELECT row_id, COUNT(*) AS duplicate_count FROM order_line GROUP BY row_id HAVING COUNT(*) > 1
"""


def orphan_sales(spark: SparkSession, source) -> DataFrame:
    """Lines whose product id matches no product row; NULL product ids included.

    A product id repeated in the catalog is deduplicated before the anti-join,
    so it still counts as one match and never multiplies lines.
    """
    m = as_model(spark, source)
    product_ids = m.products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return m.lines.join(product_ids, "product_id", "left_anti").select(*schemas.LINES.fieldNames())


ORPHAN_SALES_SQL = """
SELECT s.* FROM order_line s
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = s.product_id)
"""


def primary_key_violations(spark: SparkSession, source) -> DataFrame:
    """NULL or repeated primary keys of all five tables: table_name, key_value, row_count."""
    m = as_model(spark, source)
    return union_all([
        key_violations(m.table(role), schemas.KEYS[role])
        .select(F.lit(schemas.STORED_NAMES[role]).alias("table_name"), "key_value", "row_count")
        for role in schemas.ROLES
    ])


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in [("shopper", "customer_id"), ("product_catalog", "product_id"),
                 ("postal_area", "postal_code"), ("order_header", "order_id"),
                 ("order_line", "row_id")]
)


def foreign_key_violations(spark: SparkSession, source) -> DataFrame:
    """Non-NULL references without a parent row, for all four references of the model."""
    m = as_model(spark, source)
    return union_all([
        orphan_values(m.table(child), column, m.table(parent), schemas.KEYS[parent]).select(
            F.lit(schemas.STORED_NAMES[child]).alias("table_name"),
            F.lit(column).alias("column_name"), "key_value", "row_count",
        )
        for child, column, parent in schemas.REFERENCES
    ])


FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS key_value, "
    f"COUNT(*) AS row_count FROM {c} x WHERE {col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} y WHERE y.{pk} = x.{col}) GROUP BY {col}"
    for c, col, p, pk in [("order_header", "customer_id", "shopper", "customer_id"),
                          ("order_line", "order_id", "order_header", "order_id"),
                          ("order_line", "product_id", "product_catalog", "product_id"),
                          ("order_line", "postal_code", "postal_area", "postal_code")]
)


def _limits(schema) -> dict[str, int]:
    return {c: schemas.text_limit(c) for c in schemas.text_columns(schema)}


def length_violations(spark: SparkSession, source) -> DataFrame:
    """Text columns with values over their declared limit, with the number of rows over it."""
    m = as_model(spark, source)
    return union_all([
        too_long_counts(m.table(role), _limits(schemas.SCHEMAS[role])).select(
            F.lit(schemas.STORED_NAMES[role]).alias("table_name"),
            "column_name", "max_length", "row_count",
        )
        for role in schemas.ROLES
    ])


def _length_sql() -> str:
    parts = []
    for role in schemas.ROLES:
        table = schemas.STORED_NAMES[role]
        for c in schemas.text_columns(schemas.SCHEMAS[role]):
            n = schemas.text_limit(c)
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
                f"COUNT(*) AS row_count FROM {table} WHERE length({c}) > {n} HAVING COUNT(*) > 0"
            )
    return " UNION ALL ".join(parts)


LENGTH_VIOLATIONS_SQL = _length_sql()


def model_quality_report(spark: SparkSession, source) -> DataFrame:
    """Every violation of the model in one table.

    check_name is null_key, duplicate_key, orphan or too_long; column_name is
    the key, reference or text column; key_value is the offending value as
    text (NULL for null_key and too_long); row_count counts the rows concerned.
    """
    m = as_model(spark, source)
    keys = union_all([
        key_violations(m.table(role), schemas.KEYS[role]).select(
            F.when(F.col("is_null"), "null_key").otherwise("duplicate_key").alias("check_name"),
            F.lit(schemas.STORED_NAMES[role]).alias("table_name"),
            F.lit(schemas.KEYS[role]).alias("column_name"), "key_value", "row_count",
        )
        for role in schemas.ROLES
    ])
    orphans = foreign_key_violations(spark, m).select(
        F.lit("orphan").alias("check_name"), "table_name", "column_name", "key_value", "row_count"
    )
    lengths = length_violations(spark, m).select(
        F.lit("too_long").alias("check_name"), "table_name", "column_name",
        F.lit(None).cast("string").alias("key_value"), "row_count",
    )
    return union_all([keys, orphans, lengths])


MODEL_QUALITY_REPORT_SQL = f"""
SELECT CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS check_name,
       table_name,
       CASE table_name WHEN 'shopper' THEN 'customer_id' WHEN 'product_catalog' THEN 'product_id'
            WHEN 'postal_area' THEN 'postal_code' WHEN 'order_header' THEN 'order_id'
            ELSE 'row_id' END AS column_name,
       key_value, row_count
FROM ({PRIMARY_KEY_VIOLATIONS_SQL}) k
UNION ALL
SELECT 'orphan' AS check_name, table_name, column_name, key_value, row_count
FROM ({FOREIGN_KEY_VIOLATIONS_SQL}) f
UNION ALL
SELECT 'too_long' AS check_name, table_name, column_name, CAST(NULL AS VARCHAR) AS key_value, row_count
FROM ({LENGTH_VIOLATIONS_SQL}) l
"""
