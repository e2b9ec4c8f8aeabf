"""Merging delivered extract rows into the stored model (upserts).

For each model table the latest delivered copy of a key wins (latest
received_at, then larger batch_no, then larger row_id); every stored row of a
delivered key is replaced by that one winner, NULLs and text taken as
delivered; stored rows of other keys stay exactly as stored, repeats
included; new keys are added. No row is refused. Each merged table replaces
the old one whole (see sources.tables), and merging the same
extract again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.upsert import apply_upsert, key_overlap, latest_per_key
from shopframe.session import shared_dir
from shopframe.sources import schemas
from shopframe.sources.model import read_extract
from shopframe.sources.tables import open_model, replace_table


def delivered_winners(extract: DataFrame, role: str) -> DataFrame:
    """The winning delivered version of every key of one model table."""
    schema = schemas.SCHEMAS[role]
    key = schemas.KEYS[role]
    values = [c for c in schema.fieldNames() if c != key]
    return latest_per_key(extract, key, values).select(*schema.fieldNames())


def merge_table(extract: DataFrame, target: DataFrame, role: str, winners: DataFrame | None = None) -> DataFrame:
    """The merged rows of one model table (lazy); ``winners`` are those of the extract, if already found."""
    return apply_upsert(target, delivered_winners(extract, role) if winners is None else winners, schemas.KEYS[role])


def _merge_one(spark: SparkSession, source, role: str, database: str | None) -> DataFrame:
    database = open_model(spark, source, database)
    name = schemas.STORED_NAMES[role]
    merged = merge_table(read_extract(spark, source), spark.table(f"{database}.{name}"), role)
    return replace_table(spark, database, name, merged, schemas.SCHEMAS[role])


def merge_extract_customers(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Upsert delivered customers into shopper by customer_id; returns the merged table."""
    return _merge_one(spark, source, "customers", database)


def merge_extract_products(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Upsert delivered products into product_catalog by product_id."""
    return _merge_one(spark, source, "products", database)


def merge_extract_locations(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Upsert delivered places into postal_area by postal_code."""
    return _merge_one(spark, source, "locations", database)


def merge_extract_orders(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Upsert delivered order headers into order_header by order_id."""
    return _merge_one(spark, source, "orders", database)


def merge_extract_lines(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Upsert delivered lines into order_line by row_id (re-sent and late lines replace)."""
    return _merge_one(spark, source, "lines", database)


def merge_into_model(spark: SparkSession, extract: DataFrame, database: str) -> DataFrame:
    """Merge ``extract`` into all five model tables of ``database``, parents first and lines last.

    The winners of a table are found once and kept in the shared folder while
    the table is compared with them and merged, so the extract is read once per table.
    Returns (table_name, keys_updated, keys_inserted, rows_after).
    """
    shared_dir(spark)
    reports = []
    for role in schemas.ROLES:
        name, key = schemas.STORED_NAMES[role], schemas.KEYS[role]
        target = spark.table(f"{database}.{name}")
        winners = delivered_winners(extract, role).checkpoint()
        overlap = key_overlap(winners, target, key).first()
        merged = replace_table(spark, database, name, merge_table(extract, target, role, winners), schemas.SCHEMAS[role])
        reports.append((name, overlap["keys_updated"], overlap["keys_inserted"], merged.count()))
    return spark.createDataFrame(
        reports, "table_name string, keys_updated bigint, keys_inserted bigint, rows_after bigint"
    )


def merge_extract_into_model(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Run the five upserts of the extract into the stored model and report per table."""
    return merge_into_model(spark, read_extract(spark, source), open_model(spark, source, database))


def _merge_sql(role: str, target: str) -> str:
    schema = schemas.SCHEMAS[role]
    key = schemas.KEYS[role]
    cols = ", ".join(schema.fieldNames())
    return f"""
WITH w AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}
             ORDER BY received_at DESC, batch_no DESC, row_id DESC) AS rn
    FROM store_extract WHERE {key} IS NOT NULL) x
  WHERE rn = 1)
SELECT {cols} FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.{key} = t.{key})
UNION ALL SELECT {cols} FROM w
"""


MERGE_EXTRACT_CUSTOMERS_SQL = _merge_sql("customers", "shopper")
MERGE_EXTRACT_PRODUCTS_SQL = _merge_sql("products", "product_catalog")
MERGE_EXTRACT_LOCATIONS_SQL = _merge_sql("locations", "postal_area")
MERGE_EXTRACT_ORDERS_SQL = _merge_sql("orders", "order_header")
MERGE_EXTRACT_LINES_SQL = _merge_sql("lines", "order_line")


def _into_model_sql() -> str:
    parts = []
    for role in schemas.ROLES:
        name, key = schemas.STORED_NAMES[role], schemas.KEYS[role]
        parts.append(f"""
SELECT '{name}' AS table_name,
  (SELECT COUNT(DISTINCT {key}) FROM store_extract e WHERE {key} IS NOT NULL
     AND EXISTS (SELECT 1 FROM {name} t WHERE t.{key} = e.{key})) AS keys_updated,
  (SELECT COUNT(DISTINCT {key}) FROM store_extract e WHERE {key} IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {name} t WHERE t.{key} = e.{key})) AS keys_inserted,
  (SELECT COUNT(*) FROM ({_merge_sql(role, name)}) m) AS rows_after""")
    return " UNION ALL ".join(parts)


MERGE_EXTRACT_INTO_MODEL_SQL = _into_model_sql()
