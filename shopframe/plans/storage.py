"""Defining and storing the model tables, and checked appends.

``store_*_table`` write a stored table with its fixed schema (columns bound
by name) and return it as read back. ``checked_model_append`` appends the
loads of an extract to the stored model, refusing a table's whole batch when
any key or reference rule breaks; a refused batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.keys import duplicate_keys, orphan_values, union_all
from shopframe.plans.loads import model_from_extract
from shopframe.session import shared_dir
from shopframe.sources import schemas
from shopframe.sources.model import as_model, read_extract
from shopframe.sources.tables import files_query, model_files_query, open_database, open_model, point_table, replace_table, table_folder

# Stored names of the tables written by the store_* jobs.
TABLE_NAMES = {
    "customers": "customers",
    "products": "products",
    "locations": "locations",
    "orders": "orders",
    "lines": "lines",
}


def store_table(spark: SparkSession, source, role: str, database: str | None = None) -> DataFrame:
    """Write one model table of ``source`` with its fixed schema; return it as read back."""
    rows = as_model(spark, source).table(role)
    return replace_table(spark, open_database(spark, database), TABLE_NAMES[role], rows, schemas.SCHEMAS[role])


def store_customer_table(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Store the customer dimension (customer_id, customer_name, segment)."""
    return store_table(spark, source, "customers", database)


def store_product_table(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Store the product dimension (product_id, product_name, category, sub_category)."""
    return store_table(spark, source, "products", database)


def store_location_table(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Store the location dimension (integer postal_code, country, city, state, region)."""
    return store_table(spark, source, "locations", database)


def store_order_table(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Store the order headers (order_id, order and ship dates, ship_mode, customer_id)."""
    return store_table(spark, source, "orders", database)


def store_sales_table(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Store the line fact (row_id, order_id, product_id, postal_code and the measures)."""
    return store_table(spark, source, "lines", database)


def batch_problems(spark: SparkSession, batch: DataFrame, role: str, database: str) -> DataFrame:
    """Rows naming each rule the batch breaks (empty when the batch may be appended).

    Rules: the key is never NULL, never repeated in the batch and absent from
    the target; every non-NULL reference has a parent in the parent's current
    table (which already holds the parent's own accepted batch).
    """
    key = schemas.KEYS[role]
    target = spark.table(f"{database}.{schemas.STORED_NAMES[role]}")
    problems = [
        batch.where(F.col(key).isNull()).select(F.lit("null_key").alias("rule")),
        duplicate_keys(batch, key).select(F.lit("repeated_key").alias("rule")),
        batch.select(key).join(target.select(key), key, "left_semi")
        .select(F.lit("key_exists").alias("rule")),
    ]
    for child, column, parent in schemas.REFERENCES:
        if child == role:
            parents = spark.table(f"{database}.{schemas.STORED_NAMES[parent]}")
            problems.append(orphan_values(batch, column, parents, schemas.KEYS[parent])
                            .select(F.lit(f"orphan_{column}").alias("rule")))
    return union_all(problems)


def append_checked(spark: SparkSession, extract: DataFrame, source, database: str) -> DataFrame:
    """Append the five loads of ``extract`` to the model in ``database``, parents first.

    The model's first rows are the files of the folder ``source``. Each batch is
    computed once, checked, and appended whole or not at all.
    """
    batches = model_from_extract(extract)
    report = []
    for role in schemas.ROLES:
        name, schema = schemas.STORED_NAMES[role], schemas.SCHEMAS[role]
        batch = batches.table(role).checkpoint()
        rows_before, batch_rows = spark.table(f"{database}.{name}").count(), batch.count()
        accepted = batch_problems(spark, batch, role, database).isEmpty()
        if accepted:
            appended = f"{table_folder(spark, database, name)}/appended"
            batch.write.mode("append").parquet(appended)
            point_table(spark, database, name,
                        f"{model_files_query(source, role)} UNION ALL {files_query(appended, schema)}")
        after = rows_before + batch_rows if accepted else rows_before
        report.append((name, rows_before, batch_rows, accepted, after))
    return spark.createDataFrame(
        report,
        "table_name string, rows_before bigint, batch_rows bigint, accepted boolean, rows_after bigint",
    )


def checked_model_append(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Append the extract's loads to the stored model of the folder ``source`` under checks.

    The files of ``source`` stay as they are: accepted batches are written beside
    them, and the tables in ``database`` read both.
    """
    shared_dir(spark)
    return append_checked(spark, read_extract(spark, source), source, open_model(spark, source, database))
