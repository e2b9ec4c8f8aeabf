"""The extract as a stream of delivery batches.

Deliveries land as Parquet files in a landing folder (directly or in one
sub-folder per delivery), one or more files per delivery batch, in batch
order. The jobs read that folder with Structured Streaming's file source using the extract's declared schema; the source
records which files each micro-batch took in the checkpoint, so a restarted
job resumes exactly where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.sources import schemas

# Files per micro-batch; the file source hands files over oldest first.
DEFAULT_FILES_PER_TRIGGER = 16


def delivery_stream(spark: SparkSession, landing: str,
                    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """A streaming DataFrame of extract rows landing under ``landing``."""
    return (
        spark.readStream.schema(schemas.EXTRACT)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start ``writer`` with ``checkpoint``, process everything landed so far, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def write_micro_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write the rows of one micro-batch as a partition of ``folder``; a replay overwrites it."""
    rows.write.mode("overwrite").parquet(f"{folder}/micro_batch={batch_id}")


def begin_table(rows: DataFrame, folder: str) -> None:
    """Give a table of micro-batches its columns before the first one, so that it can be read."""
    rows.limit(0).write.mode("ignore").parquet(f"{folder}/micro_batch=-1")
