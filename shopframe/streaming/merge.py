"""Applying the five model upserts batch by batch as deliveries stream in.

Each micro-batch is reduced to the latest delivered version of every key it
touches and written as its own partition of one change table per model table,
customers first and lines last; a replayed micro-batch overwrites its
partition. The model tables are views: the stored rows whose key has no change,
plus the latest version of each changed key. A micro-batch therefore shows in
the tables as soon as its partition is written, at a cost that follows the
batch, not the model, and the tables do not depend on how the stream was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.keys import union_all
from shopframe.operators.upsert import DELIVERY_ORDER, key_overlap, latest_per_key
from shopframe.sources import schemas
from shopframe.sources.tables import files_query, model_files_query, open_database, point_table, table_folder
from shopframe.streaming.deliveries import begin_table, delivery_stream, run_until_caught_up, write_micro_batch


def changes_table(role: str) -> str:
    return f"{schemas.STORED_NAMES[role]}_changes"


def versioned_winners(rows: DataFrame, role: str) -> DataFrame:
    """Latest version of each key in ``rows``, with what orders it among other versions."""
    key = schemas.KEYS[role]
    values = [c for c in schemas.SCHEMAS[role].fieldNames() if c != key]
    versioned = rows.select(*schemas.SCHEMAS[role].fieldNames(),
                            F.struct(*DELIVERY_ORDER).alias("version"))
    return latest_per_key(versioned, key, [*values, "version"], ("version",))


def merged_query(source: str, role: str, database: str) -> str:
    """SQL of a model table: stored rows without a change, and each changed key's latest version."""
    key, columns = schemas.KEYS[role], schemas.SCHEMAS[role].fieldNames()
    changes = f"{database}.{changes_table(role)}"
    return f"""
SELECT * FROM ({model_files_query(source, role)}) s LEFT ANTI JOIN {changes} c ON s.{key} = c.{key}
UNION ALL
SELECT {', '.join(f"latest.{c}" for c in columns)}
FROM (SELECT max_by(struct({', '.join(columns)}), version) AS latest FROM {changes} GROUP BY {key})"""


def begin_changes(spark: SparkSession, source: str, database: str) -> None:
    """Let the five model tables read the files of ``source`` together with their changes."""
    nothing = spark.createDataFrame([], schemas.EXTRACT)
    for role in schemas.ROLES:
        folder = table_folder(spark, database, changes_table(role))
        begin_table(versioned_winners(nothing, role), folder)
        point_table(spark, database, changes_table(role), files_query(folder))
        point_table(spark, database, schemas.STORED_NAMES[role], merged_query(source, role, database))


def record_changes(batch: DataFrame, batch_id: int, database: str) -> None:
    """Write one micro-batch's winners to the five change tables, lines last.

    The micro-batch feeds five writes, so it is kept in memory for the call
    instead of being read from the landing files five times.
    """
    batch.persist()
    try:
        for role in schemas.ROLES:
            folder = table_folder(batch.sparkSession, database, changes_table(role))
            write_micro_batch(versioned_winners(batch, role), folder, batch_id)
    finally:
        batch.unpersist()


def stream_merge(spark: SparkSession, landing: str, source: str, database: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream everything landed so far into the model tables of ``database``.

    The tables begin as the files of the folder ``source``. Returns (table_name,
    keys_updated, keys_inserted, rows_after), keys counted against those files.
    """
    database = open_database(spark, database)
    begin_changes(spark, source, database)
    writer = delivery_stream(spark, landing, files_per_trigger or 16).writeStream.foreachBatch(
        lambda batch, batch_id: record_changes(batch, batch_id, database))
    run_until_caught_up(writer, table_folder(spark, database, "_checkpoint"))
    reports = []
    for role in schemas.ROLES:
        name, key = schemas.STORED_NAMES[role], schemas.KEYS[role]
        stored = spark.sql(model_files_query(source, role))
        keys = key_overlap(spark.table(f"{database}.{changes_table(role)}").select(key), stored, key)
        rows_after = spark.table(f"{database}.{name}").select(F.count(F.lit(1))).scalar()
        reports.append(keys.select(F.lit(name).alias("table_name"), "*", rows_after.alias("rows_after")))
    return union_all(reports)
