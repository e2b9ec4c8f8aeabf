"""Which category each product had, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.sources.model import as_model, read_extract
from shopframe.sources.tables import open_database, replace_table


def class_changes(classes: DataFrame, by: list[str]) -> DataFrame:
    """The rows whose class differs from the one before, within each group and in order of time."""
    in_time = Window.partitionBy(*by).orderBy(F.asc_nulls_first("valid_from"))
    before = F.lag("class").over(in_time)
    return classes.withColumn("_before", before).where("_before IS NULL OR _before != class").drop("_before")


def category_versions(catalog: DataFrame, extract: DataFrame) -> DataFrame:
    """One row per product and version of its class (category and sub-category).

    The catalog's class comes first, without a beginning; each delivered class
    that differs from the one before begins a version when it was received. Of
    several at one instant the latest delivered counts, and classes with a NULL
    are skipped. Days are reduced to their changes first, so a product with a large
    share of all lines is not put in order by one task.
    """
    pair = F.struct("category", "sub_category")
    first = (catalog.groupBy("product_id").agg(F.min("category").alias("category"), F.min("sub_category").alias("sub_category"))
             .select("product_id", F.lit(None).cast("timestamp").alias("valid_from"), "category", "sub_category", pair.alias("class")))
    known = "product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL"
    delivered = extract.where(known).groupBy("product_id", F.col("received_at").alias("valid_from")).agg(
        F.max_by(pair, F.struct("batch_no", "row_id", "category", "sub_category")).alias("class"))
    daily = class_changes(delivered.withColumn("day", F.to_date("valid_from")), ["product_id", "day"]).drop("day")
    versions = class_changes(first.where(known).select("product_id", "valid_from", "class").unionByName(daily), ["product_id"])
    in_time = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("valid_from"))
    return versions.select("product_id", F.row_number().over(in_time).alias("version"), "class.*", "valid_from",
                           F.lead("valid_from").over(in_time).alias("valid_to"))


def product_category_history(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Write the class history of all products as the table ``product_category_history``; return it."""
    history = category_versions(as_model(spark, source).products, read_extract(spark, source))
    return replace_table(spark, open_database(spark, database), "product_category_history", history)


PRODUCT_CATEGORY_HISTORY_SQL = """
WITH d AS (SELECT product_id, received_at, category, sub_category,
                  row_number() OVER (PARTITION BY product_id, received_at
                                     ORDER BY batch_no DESC, row_id DESC, category DESC, sub_category DESC) AS r
           FROM store_extract WHERE product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL),
     e AS (SELECT product_id, NULL::TIMESTAMP AS since, MIN(category) AS c, MIN(sub_category) AS s
           FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id
           HAVING MIN(category) IS NOT NULL AND MIN(sub_category) IS NOT NULL
           UNION ALL SELECT product_id, received_at::TIMESTAMP, category, sub_category FROM d WHERE r = 1),
     v AS (SELECT *, lag(c) OVER w AS pc, lag(s) OVER w AS ps FROM e
           WINDOW w AS (PARTITION BY product_id ORDER BY since NULLS FIRST))
SELECT product_id, (row_number() OVER w)::INTEGER AS version, c AS category, s AS sub_category, since AS valid_from,
       lead(since) OVER w AS valid_to
FROM v WHERE pc IS NULL OR pc != c OR ps != s
WINDOW w AS (PARTITION BY product_id ORDER BY since NULLS FIRST)
"""
