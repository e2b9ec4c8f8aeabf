"""Checks on the delivered extract before it enters the model.

``extract_batch_audit`` describes each delivery batch; ``quarantine_extract_rows``
splits the extract into rows that can enter the model as declared and rows
set aside with the rules they fail.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.operators.keys import too_long_condition
from shopframe.sources import schemas
from shopframe.sources.model import as_model, read_extract
from shopframe.sources.tables import open_database, replace_table

KEY_COLUMNS = ("order_id", "customer_id", "product_id", "postal_code")


def batch_audit(extract: DataFrame, lines: DataFrame) -> DataFrame:
    """Per batch_no: rows, rows missing a key, re-deliveries, lines already stored, arrival span.

    A row is re-delivered when its row_id occurs in a smaller batch_no. Both the
    first-delivery window and the stored-line lookup are keyed by row_id, so
    they share one shuffle of the extract.
    """
    first_batch = F.min("batch_no").over(Window.partitionBy("row_id"))
    stored = lines.select("row_id").distinct().withColumn("_stored", F.lit(True))
    missing_key = F.lit(False)
    for c in KEY_COLUMNS:
        missing_key = missing_key | F.col(c).isNull()
    flagged = (
        extract.select("row_id", "batch_no", "received_at", *KEY_COLUMNS)
        .withColumn("_first_batch", first_batch)
        .join(stored, "row_id", "left")
    )
    return flagged.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing_key).alias("null_key_rows"),
        F.count_if(F.col("batch_no") > F.col("_first_batch")).alias("redelivered_rows"),
        F.count_if(F.col("_stored").isNotNull()).alias("stored_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def extract_batch_audit(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Audit each delivery batch and write the audit as a table of this run."""
    audit = batch_audit(read_extract(spark, source), as_model(spark, source).lines)
    return replace_table(spark, open_database(spark, database), "extract_batch_audit", audit).orderBy("batch_no")


EXTRACT_BATCH_AUDIT_SQL = """
WITH e AS (
  SELECT *, MIN(batch_no) OVER (PARTITION BY row_id) AS first_batch,
         row_id IN (SELECT row_id FROM order_line) AS stored
  FROM store_extract)
SELECT batch_no, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                        OR postal_code IS NULL) AS null_key_rows,
       COUNT(*) FILTER (WHERE batch_no > first_batch) AS redelivered_rows,
       COUNT(*) FILTER (WHERE stored) AS stored_rows,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM e GROUP BY batch_no ORDER BY batch_no
"""

EXTRACT_LIMITS = {c: schemas.text_limit(c) for c in schemas.text_columns(schemas.EXTRACT)}


def quarantine(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with reasons); together exactly the extract.

    ``reasons`` lists the rules that a row fails, in rule order. Only failing
    rows get that list; every reader of the clean rows just tests the rules.
    """
    rules = {f"null_{c}": F.col(c).isNull() for c in KEY_COLUMNS}
    rules["too_long"] = F.coalesce(too_long_condition(EXTRACT_LIMITS), F.lit(False))
    fails = reduce(or_, rules.values())
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(rule)) for rule, failed in rules.items()]))
    return extract.where(~fails), extract.where(fails).withColumn("reasons", reasons)


def quarantine_extract_rows(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Write clean rows and quarantined rows as two tables; return the quarantined rows.

    Rows fail on a NULL order, customer, product or postal code, or on text
    longer than the model allows. NULL measures, unknown references, old
    dates and re-deliveries do not fail.
    """
    clean, failing = quarantine(read_extract(spark, source))
    database = open_database(spark, database)
    replace_table(spark, database, "extract_clean", clean)
    return replace_table(spark, database, "extract_quarantine", failing)


def _quarantine_sql() -> str:
    too_long = " OR ".join(f"length({c}) > {n}" for c, n in EXTRACT_LIMITS.items())
    rules = ", ".join(
        [f"CASE WHEN {c} IS NULL THEN 'null_{c}' END" for c in KEY_COLUMNS]
        + [f"CASE WHEN {too_long} THEN 'too_long' END"]
    )
    return f"""
SELECT * FROM (SELECT *, list_filter([{rules}], lambda r: r IS NOT NULL) AS reasons FROM store_extract)
WHERE len(reasons) > 0
"""


QUARANTINE_EXTRACT_ROWS_SQL = _quarantine_sql()


