"""The sales mart: every order line with all attributes of its order, customer, place and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.sources import schemas
from shopframe.sources.model import as_model
from shopframe.sources.tables import open_database, replace_table

# The mart's columns: those of the flat extract, without what describes a delivery.
MART_COLUMNS = [c for c in schemas.EXTRACT.fieldNames() if c not in ("batch_no", "received_at")]


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Each non-NULL key once, every other column being its smallest non-NULL value."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.min(c).alias(c) for c in rows.columns if c != key])


def sales_mart(spark: SparkSession, source) -> DataFrame:
    """Each order line once, with the columns that its keys supply (NULL for unknown keys).

    Customers are attached to the order headers, so lines are joined three times
    only, always as the left side of a join with one row per key: no line is lost
    or multiplied, small dimensions are broadcast by their measured size, and
    adaptive execution splits the lines of a hot key.
    """
    m = as_model(spark, source)
    orders = one_row_per_key(m.orders, "order_id").join(
        one_row_per_key(m.customers, "customer_id"), "customer_id", "left")
    return (m.lines.join(orders, "order_id", "left")
            .join(one_row_per_key(m.locations, "postal_code"), "postal_code", "left")
            .join(one_row_per_key(m.products, "product_id"), "product_id", "left")
            .select(*MART_COLUMNS))


def build_sales_mart(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Write the sales mart as the table ``sales_mart``, replacing the earlier one; return it."""
    return replace_table(spark, open_database(spark, database), "sales_mart", sales_mart(spark, source))


def _attribute(column: str, table: str, key: str, value: str) -> str:
    return f"(SELECT MIN(d.{column}) FROM {table} d WHERE d.{key} = {value}) AS {column}"


BUILD_SALES_MART_SQL = f"""
WITH o AS (SELECT s.*, {', '.join(_attribute(c, 'order_header', 'order_id', 's.order_id')
                                  for c in ('order_date', 'ship_date', 'ship_mode', 'customer_id'))}
           FROM order_line s)
SELECT {', '.join(MART_COLUMNS)} FROM (
  SELECT o.*, {', '.join([
      *[_attribute(c, 'shopper', 'customer_id', 'o.customer_id') for c in ('customer_name', 'segment')],
      *[_attribute(c, 'postal_area', 'postal_code', 'o.postal_code') for c in ('country', 'city', 'state', 'region')],
      *[_attribute(c, 'product_catalog', 'product_id', 'o.product_id')
        for c in ('product_name', 'category', 'sub_category')]])}
  FROM o) x
"""
