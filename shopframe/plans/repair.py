"""Repairing the stored model so that its declared keys and references hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.keys import union_all
from shopframe.plans.mart import one_row_per_key
from shopframe.sources import schemas
from shopframe.sources.model import RetailModel, bind
from shopframe.sources.tables import open_model, replace_table, stored_model

REPAIR_LOG = "repair_log"


def merged_keys(rows: DataFrame, role: str) -> DataFrame:
    """Log of the keys on more than one row, with the columns in which those rows disagree."""
    key = schemas.KEYS[role]
    others = [c for c in schemas.SCHEMAS[role].fieldNames() if c != key]
    conflicts = F.array(*[F.when(F.min(c) != F.max(c), F.lit(c)) for c in others])
    found = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"), F.array_compact(conflicts).alias("conflicting_columns"))
    return found.where("row_count > 1").select(
        F.lit(schemas.STORED_NAMES[role]).alias("table_name"), F.col(key).cast("string").alias("key_value"),
        F.lit("merged").alias("action"), "row_count", "conflicting_columns")


def missing_parents(model: RetailModel) -> dict[str, DataFrame]:
    """For each model table that others refer to, the referred keys that it lacks."""
    return {parent: model.table(child).select(F.col(column).alias(schemas.KEYS[parent])).where(F.col(column).isNotNull())
            .distinct().join(model.table(parent).select(schemas.KEYS[parent]), schemas.KEYS[parent], "left_anti")
            for child, column, parent in schemas.REFERENCES}


def repair_stored_model(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Give every key one row and every reference a parent; return what was changed.

    Rows that share a key become one, each other column being the smallest
    non-NULL value among them. A referred key without a row then gets one that is
    NULL elsewhere, so no line is lost. The model tables of ``database``, which
    begin as the files of the folder ``source``, are replaced whole, lines last;
    repairing them again changes nothing.

    Returns the log, which is also stored as the table ``repair_log``: table_name,
    key_value, action ('merged' or 'added'), row_count (rows that had the key) and
    conflicting_columns.
    """
    database = open_model(spark, source, database)
    stored = stored_model(spark, database)
    merged = RetailModel(**{role: one_row_per_key(stored.table(role), schemas.KEYS[role]) for role in schemas.ROLES})
    added = missing_parents(merged)
    log = [merged_keys(stored.table(role), role) for role in schemas.ROLES]
    log += [keys.select(F.lit(schemas.STORED_NAMES[role]).alias("table_name"), F.col(schemas.KEYS[role]).cast("string").alias("key_value"),
                        F.lit("added").alias("action"), F.lit(0).cast("long").alias("row_count"),
                        F.array().cast("array<string>").alias("conflicting_columns")) for role, keys in added.items()]
    changes = replace_table(spark, database, REPAIR_LOG, union_all(log))
    for role in schemas.ROLES:
        schema = schemas.SCHEMAS[role]
        rows = bind(merged.table(role), schema)
        if role in added:
            rows = rows.unionByName(added[role], allowMissingColumns=True)
        replace_table(spark, database, schemas.STORED_NAMES[role], rows, schema)
    return changes
