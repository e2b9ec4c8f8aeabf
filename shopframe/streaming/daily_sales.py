"""Running daily sales, profit and line counts per region as deliveries stream in.

Each row_id counts once however often it is delivered (its copies are alike,
so any copy will do): Structured Streaming's deduplication keeps the seen
row_ids in its state store, and the aggregation keeps exact decimal running
sums per (order_date, region). After every micro-batch the complete result
replaces the result table in one catalog update, so readers always see the figures
as of a whole micro-batch. Nothing is dropped by age (no watermark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.measures import as_double, money_sum
from shopframe.sources.tables import open_database, replace_table, table_folder
from shopframe.streaming.deliveries import delivery_stream, run_until_caught_up

RESULT_TABLE = "daily_sales_by_region"


def daily_region_totals(deliveries: DataFrame) -> DataFrame:
    """Streaming aggregate: lines, sales and profit per (order_date, region), row_ids once."""
    return (
        deliveries.select("row_id", "order_date", "region", "sales", "profit")
        .dropDuplicates(["row_id"])
        .groupBy("order_date", "region")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_sum("sales").alias("total_sales"),
            money_sum("profit").alias("total_profit"),
        )
    )


def stream_daily_sales(spark: SparkSession, landing: str, database: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Run the running totals over everything landed so far; return the result table."""
    database = open_database(spark, database)

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch.sparkSession, database, RESULT_TABLE, batch.select(
            "order_date", "region", "lines",
            as_double("total_sales").alias("total_sales"),
            as_double("total_profit").alias("total_profit"),
        ))

    totals = daily_region_totals(delivery_stream(spark, landing, files_per_trigger or 16))
    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    run_until_caught_up(writer, table_folder(spark, database, "_checkpoint"))
    if not spark.catalog.tableExists(f"{database}.{RESULT_TABLE}"):  # nothing has landed yet
        return spark.createDataFrame(
            [], "order_date date, region string, lines bigint, total_sales double, total_profit double")
    return spark.table(f"{database}.{RESULT_TABLE}")
