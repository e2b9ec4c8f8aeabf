"""Which products belong together, and which to stock where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions.measures import as_double, money_sum
from shopframe.session import shared_dir
from shopframe.sources.model import as_model

# Products of one basket that a task pairs with the whole basket; larger baskets go to several tasks.
BASKET_PIECE = 500


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Each pair product_a < product_b of each basket (order_id, product_id), one row per basket.

    A basket of more than BASKET_PIECE products is dealt out in pieces, each
    paired with the whole basket in a task of its own.
    """
    sized = baskets.withColumn("pieces", F.ceil(
        F.count(F.lit(1)).over(Window.partitionBy("order_id")) / F.lit(BASKET_PIECE)).cast("int"))
    left = sized.select("order_id", F.col("product_id").alias("product_a"),
                        F.pmod(F.hash("product_id"), F.col("pieces")).alias("piece"))
    right = sized.select("order_id", F.col("product_id").alias("product_b"),
                         F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    return left.join(right, ["order_id", "piece"]).where("product_a < product_b").select("product_a", "product_b")


def products_bought_together(spark: SparkSession, source, min_orders: int = 10) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` baskets, and how much more often than chance.

    A basket is the set of products on the lines of an order that has a header.
    ``lift`` compares the shared baskets with those expected if the two products
    were bought independently: above 1 they meet more often. Products in fewer
    than ``min_orders`` baskets are left out before any pair is formed.
    """
    m = as_model(spark, source)
    shared_dir(spark)
    baskets = (m.lines.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL")
               .distinct().join(m.orders.select("order_id"), "order_id", "left_semi").checkpoint())
    all_baskets = baskets.select(F.count_distinct("order_id")).scalar()
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
                .where(F.col("orders") >= min_orders))
    pairs = product_pairs(baskets.join(frequent.select("product_id"), "product_id", "left_semi"))
    together = (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
                .where(F.col("orders_together") >= min_orders))
    return (
        together
        .join(frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_a", "orders_b", "orders_together",
                (as_double("orders_together") * as_double(all_baskets)
                 / (as_double("orders_a") * as_double("orders_b"))).alias("lift"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_line
           WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_header)),
     n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
     t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
           GROUP BY 1, 2 HAVING COUNT(*) >= 10)
SELECT product_a, product_b, na.orders AS orders_a, nb.orders AS orders_b, orders_together,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM b)
         / (na.orders::DOUBLE * nb.orders) AS lift
FROM t JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""


def best_products_per_state(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` most profitable products of each state, numbered by position.

    Lines with an unknown product or postal code are left out. A product's name
    is the smallest one in the catalog. Lines are summed per postal code and
    product before they meet a dimension, and each task passes on no more than
    ``n`` products of a state.
    """
    m = as_model(spark, source)
    sold = (m.lines.where("postal_code IS NOT NULL AND product_id IS NOT NULL").groupBy("postal_code", "product_id")
            .agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit")))
    names = m.products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    per_state = (sold.join(m.locations.select("postal_code", "state"), "postal_code").groupBy("state", "product_id")
                 .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
                 .join(names, "product_id"))
    best_first = Window.partitionBy("state").orderBy(F.desc_nulls_last("total_profit"), F.asc("product_id"))
    return (per_state.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= n)
            .select("state", "position", "product_id", "product_name",
                    as_double("total_sales").alias("total_sales"), as_double("total_profit").alias("total_profit")))


BEST_PRODUCTS_PER_STATE_SQL = """
SELECT state, CAST(position AS INTEGER) AS position, product_id, product_name, total_sales, total_profit
FROM (SELECT a.state, s.product_id, c.product_name, SUM(s.sales) AS total_sales, SUM(s.profit) AS total_profit,
             row_number() OVER (PARTITION BY a.state
                                ORDER BY SUM(s.profit::DECIMAL(18, 6)) DESC NULLS LAST, s.product_id) AS position
      FROM order_line s JOIN postal_area a USING (postal_code)
      JOIN (SELECT product_id, MIN(product_name) AS product_name FROM product_catalog GROUP BY product_id) c
        ON c.product_id = s.product_id
      GROUP BY a.state, s.product_id, c.product_name) x
WHERE position <= 10
"""
