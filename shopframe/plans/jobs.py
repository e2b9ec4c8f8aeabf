"""The whole jobs: from a delivered extract to model, quality report, views and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.keys import union_all
from shopframe.plans.dashboard import write_dashboard
from shopframe.plans.deliveries import quarantine
from shopframe.plans.loads import BUILT_NAMES, build_model
from shopframe.plans.merge import merge_into_model
from shopframe.plans.quality import model_quality_report
from shopframe.plans.views import publish_views
from shopframe.sources import schemas
from shopframe.sources.model import read_extract
from shopframe.sources.tables import open_database, open_model, replace_table, stored_model


def artifact_counts(counts: DataFrame, name: str, kind: str = "table") -> DataFrame:
    """(name, kind, row_count) from a report whose column ``name`` names the artifact."""
    return counts.select(F.col(name).alias("name"), F.lit(kind).alias("kind"), "row_count")


def table_count(table: DataFrame, name: str) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("name"), F.lit("table").alias("kind"), "row_count")


def report_on_model(spark: SparkSession, database: str, names: dict[str, str], n: int) -> list[DataFrame]:
    """Check the stored model, publish its views and write its dashboard tables."""
    model = stored_model(spark, database, names)
    report = replace_table(spark, database, "quality_report", model_quality_report(spark, model))
    views = publish_views(spark, {role: f"SELECT * FROM {database}.{names[role]}" for role in schemas.ROLES})
    dashboard = write_dashboard(spark, model, database, n)
    return [table_count(report, "quality_report"), artifact_counts(views, "view_name", "view"),
            artifact_counts(dashboard, "table_name")]


def extract_to_reports(spark: SparkSession, source, database: str | None = None, n: int = 10) -> DataFrame:
    """Read the extract, build and store the model, check it, publish views, write the dashboard.

    Everything downstream of the build reads the stored model just written,
    not any other copy of the tables. Violations are reported, never fatal.
    Running again with the same ``database`` replaces every table whole and
    re-registers the views. Returns (name, kind, row_count) per artifact.
    """
    database = open_database(spark, database)
    built = build_model(spark, source, database)[1]
    return union_all([artifact_counts(built, "table_name"),
                      *report_on_model(spark, database, BUILT_NAMES, n)])


def nightly_model_refresh(spark: SparkSession, source, database: str | None = None, n: int = 10) -> DataFrame:
    """Merge the night's extract into the stored model and renew everything that reads it.

    Rows that cannot enter the model go to the table ``quarantine`` with their
    reasons; the clean rows are merged into the five model tables of
    ``database``, lines last. Then the quality report, the ten views and the six
    dashboard tables are made anew. Violations are reported and stop nothing.

    Each step replaces its tables whole, and merging the same rows again changes
    nothing, so a run that stopped anywhere is finished by running it again.
    Returns (name, kind, row_count) per artifact.
    """
    database = open_model(spark, source, database)
    clean, failing = quarantine(read_extract(spark, source))
    quarantined = replace_table(spark, database, "quarantine", failing)
    merged = merge_into_model(spark, clean, database)
    return union_all([
        table_count(quarantined, "quarantine"),
        artifact_counts(merged.withColumnRenamed("rows_after", "row_count"), "table_name"),
        *report_on_model(spark, database, schemas.STORED_NAMES, n),
    ])
