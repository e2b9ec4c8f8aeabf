"""The store model: five DataFrames read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shopframe.sources import schemas


@dataclass(frozen=True)
class RetailModel:
    """Customers, products, locations, order headers and order lines."""

    customers: DataFrame
    products: DataFrame
    locations: DataFrame
    orders: DataFrame
    lines: DataFrame

    def table(self, role: str) -> DataFrame:
        return getattr(self, role)

    def with_table(self, role: str, df: DataFrame) -> "RetailModel":
        return replace(self, **{role: df})


def bind(df: DataFrame, schema) -> DataFrame:
    """Select and cast the schema's columns by name, in schema order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_model(spark: SparkSession, root: str, names: dict[str, str] | None = None) -> RetailModel:
    """Read the five stored tables ``<root>/<name>.parquet`` lazily.

    ``names`` maps model roles to stored table names (defaults to the store's
    own names: shopper, product_catalog, postal_area, order_header, order_line).
    Only the columns a query needs are ever scanned.
    """
    names = names or schemas.STORED_NAMES
    root = root.rstrip("/")
    tables = {
        role: read_table(spark, f"{root}/{names[role]}.parquet", schemas.SCHEMAS[role])
        for role in schemas.ROLES
    }
    return RetailModel(**tables)


def as_model(spark: SparkSession, source) -> RetailModel:
    """Accept a RetailModel as is, or read one from a folder path."""
    if isinstance(source, RetailModel):
        return source
    return read_model(spark, str(source))


def read_extract(spark: SparkSession, source) -> DataFrame:
    """The flat extract with its declared 23 typed columns.

    ``source`` is a DataFrame (bound by name), a ``.parquet`` path, or a folder
    holding ``store_extract.parquet``.
    """
    if isinstance(source, DataFrame):
        return bind(source, schemas.EXTRACT)
    path = str(source).rstrip("/")
    if not path.endswith(".parquet"):
        path = f"{path}/{schemas.EXTRACT_NAME}.parquet"
    return read_table(spark, path, schemas.EXTRACT)
