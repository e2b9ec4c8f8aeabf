"""Incremental ingest of delivered lines, once per row_id.

Each micro-batch keeps the copy of every row_id that was received first (then
the one of the smallest batch_no), leaves out the row_ids that earlier
micro-batches wrote, and writes the rest as its own partition of the lines
table. A micro-batch replayed after a stop overwrites its partition, so nothing
is lost or written twice, and no line is held in streaming state.

Deliveries are read in the order in which they landed. Of copies in different
micro-batches the first one written stays, also if a copy with an earlier
received_at lands later. No watermark drops old orders or late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.sources import schemas
from shopframe.streaming.deliveries import begin_table, delivery_stream, run_until_caught_up, write_micro_batch

INGESTED_COLUMNS = ["row_id", "order_id", "product_id", "postal_code", "sales", "quantity",
                    "discount", "profit", "batch_no"]


def first_copies(deliveries: DataFrame) -> DataFrame:
    """The copy of each row_id received first."""
    values = [c for c in INGESTED_COLUMNS if c != "row_id"]
    first = F.min_by(F.struct(*values), F.struct("received_at", "batch_no"))
    return deliveries.groupBy("row_id").agg(first.alias("_copy")).select("row_id", *[f"_copy.{c}" for c in values])


def ingest_deliveries(spark: SparkSession, landing: str, out: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Ingest everything landed so far into the lines table ``out/lines``; return the table.

    Progress lives in ``out/_checkpoint``; call again after new deliveries
    land (or after a stop) and only the new rows are processed.
    """
    def write_new(batch: DataFrame, batch_id: int) -> None:
        written = batch.sparkSession.read.parquet(lines).where(F.col("micro_batch") < batch_id)
        new = first_copies(batch).join(written.select("row_id"), "row_id", "left_anti")
        write_micro_batch(new, lines, batch_id)

    lines = f"{out}/lines"
    begin_table(first_copies(spark.createDataFrame([], schemas.EXTRACT)), lines)
    writer = delivery_stream(spark, landing, files_per_trigger or 16).writeStream.foreachBatch(write_new)
    run_until_caught_up(writer, f"{out}/_checkpoint")
    return spark.read.parquet(lines).select(*INGESTED_COLUMNS)
