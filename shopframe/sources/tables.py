"""Stored tables: Parquet folders written by Spark, each behind one catalog view.

A table is replaced by writing its rows to a new folder and then pointing its
view there. The view changes in one catalog update, so readers see the old or
the new table, and a job that dies before that changes nothing. Earlier
folders stay until the operator of the store removes them.

Tables live in a catalog database whose location all executors reach. With a
persistent catalog, later sessions find the tables by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopframe.session import shared_dir
from shopframe.sources import schemas
from shopframe.sources.model import RetailModel, bind


def open_database(spark: SparkSession, database: str | None = None) -> str:
    """Name of the database, created under the session's shared folder if missing.

    Without a name the run gets a new database of its own.
    """
    name = database or f"shopframe_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{shared_dir(spark)}/shopframe/{name}'")
    return name


def table_folder(spark: SparkSession, database: str, table: str) -> str:
    """The folder below the database's location that holds the files of ``table``."""
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}"


def files_query(path: str, schema: StructType | None = None) -> str:
    """SQL that reads a Parquet folder, listing its files anew at each read."""
    columns = "*" if schema is None else ", ".join(
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields)
    return f"SELECT {columns} FROM parquet.`{path}`"


def point_table(spark: SparkSession, database: str, table: str, query: str) -> DataFrame:
    """Let the table's view stand for ``query`` from now on; return the table."""
    name = f"{database}.{table}"
    verb = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{verb} VIEW {name} AS {query}")
    return spark.table(name)


def replace_table(spark: SparkSession, database: str, table: str, rows: DataFrame,
                  schema: StructType | None = None) -> DataFrame:
    """Replace ``table`` whole with ``rows``; return the table as read back."""
    folder = f"{table_folder(spark, database, table)}/{uuid.uuid4().hex}"
    (rows if schema is None else bind(rows, schema)).write.parquet(folder)
    return point_table(spark, database, table, files_query(folder, schema))


def open_model(spark: SparkSession, source: str, database: str | None = None) -> str:
    """A database whose five model tables start as the files of the folder ``source``.

    Tables that the database already has stay as they are; the files of
    ``source`` are read in place and never changed.
    """
    name = open_database(spark, database)
    for role in schemas.ROLES:
        table = schemas.STORED_NAMES[role]
        if not spark.catalog.tableExists(f"{name}.{table}"):
            point_table(spark, name, table, model_files_query(source, role))
    return name


def model_files_query(source: str, role: str) -> str:
    """SQL that reads one model table of the folder ``source`` with its declared schema."""
    return files_query(f"{str(source).rstrip('/')}/{schemas.STORED_NAMES[role]}.parquet", schemas.SCHEMAS[role])


def stored_model(spark: SparkSession, database: str, names: dict[str, str] | None = None) -> RetailModel:
    """The model as its tables in ``database`` stand now; ``names`` maps roles to table names."""
    names = names or schemas.STORED_NAMES
    return RetailModel(**{role: spark.table(f"{database}.{names[role]}") for role in schemas.ROLES})
