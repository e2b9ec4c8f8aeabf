"""Key, reference and text-length checks as distributed aggregations.

Every check groups by the value it inspects, so a partial aggregate collapses
repeated values map-side before anything is shuffled, and violations come
back as ordinary DataFrames (empty when the data is clean).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (NULL is one group): key, row_count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return key_counts(df, key).where(F.col("row_count") > 1).withColumnRenamed("row_count", count_name)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """The NULL-key group (if any) and every non-NULL key on more than one row.

    Columns: key_value (as text, NULL for the NULL group), row_count, is_null.
    """
    counts = key_counts(df, key)
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.col(key).cast("string").alias("key_value"),
        "row_count",
        F.col(key).isNull().alias("is_null"),
    )


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL values of ``child.column`` that match no ``parent_key``, with child row counts.

    The child is reduced to one row per value before the anti-join, so the
    join only sees distinct values on both sides. Both are dealt out by value
    already, so the parents' keys are hashed in place instead of sorted.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    parents = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    return values.join(parents.hint("shuffle_hash"), column, "left_anti").select(
        F.col(column).cast("string").alias("key_value"), "row_count"
    )


def too_long_counts(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """One pass over ``df``: rows whose text is longer than its limit, per column.

    Length counts characters (Unicode code points), spaces included; NULL is
    never too long. Columns: column_name, max_length, row_count (> 0 only).
    """
    counts = df.agg(*[
        F.count_if(F.length(F.col(c)) > F.lit(limit)).alias(c) for c, limit in limits.items()
    ])
    stacked = counts.unpivot([], list(limits), "column_name", "row_count")
    limit_map = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n))])
    return stacked.where(F.col("row_count") > 0).select(
        "column_name", limit_map[F.col("column_name")].cast("int").alias("max_length"), "row_count"
    )


def too_long_condition(limits: dict[str, int]):
    """Row-level test: any text column longer than its limit."""
    tests = [F.coalesce(F.length(F.col(c)) > F.lit(n), F.lit(False)) for c, n in limits.items()]
    return reduce(lambda a, b: a | b, tests)
