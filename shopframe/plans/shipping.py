"""Shipping times: how long each ship mode takes from order to shipment.

Days to ship are ``ship_date - order_date`` per order header. One grouping by
ship mode with conditional counts; the partial aggregate runs map-side, so a
ship mode holding most orders reduces to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.measures import mean
from shopframe.sources.model import as_model

# Delay buckets in days after the order date: (column, lowest day, highest day).
DELAY_BUCKETS = [
    ("same_day", 0, 0),
    ("days_1_to_3", 1, 3),
    ("days_4_to_9", 4, 9),
]


def ship_mode_delay_distribution(spark: SparkSession, source) -> DataFrame:
    """Per ship mode: orders by days from order to shipment.

    Columns: ship_mode (NULL is its own group), orders, shipped_early (ship
    date before order date), same_day, days_1_to_3, days_4_to_9, days_10_plus,
    undated (ship or order date NULL), avg_days_to_ship over dated orders
    (two decimals). Every header row counts, repeated rows included; the
    buckets add up to ``orders``. Sorted by ship_mode, NULL last.
    """
    m = as_model(spark, source)
    days = F.datediff(F.col("ship_date"), F.col("order_date"))
    dated = m.orders.select("ship_mode", days.alias("days"))

    def count_when(cond) -> F.Column:
        return F.count(F.when(cond, F.lit(1)))

    buckets = [
        count_when(F.col("days").between(lo, hi)).alias(name) for name, lo, hi in DELAY_BUCKETS
    ]
    return (
        dated.groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_when(F.col("days") < 0).alias("shipped_early"),
            *buckets,
            count_when(F.col("days") >= 10).alias("days_10_plus"),
            count_when(F.col("days").isNull()).alias("undated"),
            F.round(mean(F.sum("days"), F.count("days")), 2).alias("avg_days_to_ship"),
        )
        .orderBy(F.col("ship_mode").asc_nulls_last())
    )


SHIP_MODE_DELAY_DISTRIBUTION_SQL = """
SELECT ship_mode, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE ship_date - order_date < 0) AS shipped_early,
       COUNT(*) FILTER (WHERE ship_date - order_date = 0) AS same_day,
       COUNT(*) FILTER (WHERE ship_date - order_date BETWEEN 1 AND 3) AS days_1_to_3,
       COUNT(*) FILTER (WHERE ship_date - order_date BETWEEN 4 AND 9) AS days_4_to_9,
       COUNT(*) FILTER (WHERE ship_date - order_date >= 10) AS days_10_plus,
       COUNT(*) FILTER (WHERE ship_date IS NULL OR order_date IS NULL) AS undated,
       ROUND(AVG(ship_date - order_date), 2) AS avg_days_to_ship
FROM order_header
GROUP BY ship_mode
ORDER BY ship_mode NULLS LAST
"""
