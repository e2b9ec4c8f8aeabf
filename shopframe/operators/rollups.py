"""Rollups of order lines to orders and to dimension attributes.

Every report that groups lines by a dimension first reduces the lines to one
row per join key (order, product, postal code). The partial aggregate runs
map-side before the shuffle, so a hot key -- a product or postal code holding a
large share of all lines -- collapses to one row per task instead of one huge
shuffle partition, and the join that follows sees dimension-sized inputs.

Repeated dimension rows keep the meaning of a plain join: each copy of a row
joins the one rolled-up row of its key, so a key repeated k times counts its
lines k times, exactly as the join of raw lines would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions.measures import money_sum

LINE_MEASURES = ("sales", "profit", "quantity")


def rollup_lines(lines: DataFrame, keys: list[str] | str) -> DataFrame:
    """Per key: sums and non-NULL counts of sales, profit, quantity, plus line count.

    Lines whose key is NULL never join anything and are dropped up front.
    Output columns: keys, ``_sales``, ``_n_sales``, ``_profit``, ``_n_profit``,
    ``_quantity``, ``_n_quantity``, ``_lines``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = lines
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    aggs = []
    for m in LINE_MEASURES:
        total = F.sum(F.col(m).cast("long")) if m == "quantity" else money_sum(m)
        aggs += [total.alias(f"_{m}"), F.count(m).alias(f"_n_{m}")]
    aggs.append(F.count(F.lit(1)).alias("_lines"))
    return kept.groupBy(*keys).agg(*aggs)


def regroup(joined: DataFrame, by: list[str]) -> DataFrame:
    """Group rolled-up rows again by ``by``; rows without lines count as one joined row.

    Output: ``by`` + total_sales, total_profit (exact decimals), total_quantity
    (NULL when no non-NULL value), n_sales, n_profit, n_quantity, joined_rows.
    """
    return joined.groupBy(*by).agg(
        F.sum("_sales").alias("total_sales"),
        F.sum("_profit").alias("total_profit"),
        F.sum("_quantity").alias("total_quantity"),
        F.coalesce(F.sum("_n_sales"), F.lit(0)).alias("n_sales"),
        F.coalesce(F.sum("_n_profit"), F.lit(0)).alias("n_profit"),
        F.coalesce(F.sum("_n_quantity"), F.lit(0)).alias("n_quantity"),
        F.sum(F.coalesce(F.col("_lines"), F.lit(1))).alias("joined_rows"),
    )


def dimension_rollup(dim: DataFrame, lines: DataFrame, key: str, by: list[str]) -> DataFrame:
    """Every ``dim`` row left-joined to its lines, grouped by ``by``.

    Lines with a NULL or unknown key are left out; dimension rows without lines
    give NULL sums. Equivalent to ``dim LEFT JOIN lines USING (key) GROUP BY by``.
    """
    rolled = rollup_lines(lines.select(key, *LINE_MEASURES), key)
    joined = dim.select(key, *[c for c in by if c != key]).join(rolled, key, "left")
    return regroup(joined, by)


def order_rollup(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order_id of the headers, each header row left-joined to its lines.

    A header id repeated k times counts its lines k times; lines without a
    header are ignored; an order without lines has NULL sums and one joined
    row. Columns: order_id, total_sales, total_profit, total_quantity,
    n_sales, n_profit, n_quantity, joined_rows.
    """
    rolled = rollup_lines(lines.select("order_id", *LINE_MEASURES), "order_id")
    joined = orders.select("order_id").join(rolled, "order_id", "left")
    return regroup(joined, ["order_id"])


def order_product_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct non-NULL products per header order_id (0 when none)."""
    per_order = (
        lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id").distinct()
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("_products"))
    )
    ids = orders.select("order_id").distinct()
    return ids.join(per_order, "order_id", "left").select(
        "order_id", F.coalesce("_products", F.lit(0)).cast("long").alias("products_per_order")
    )
