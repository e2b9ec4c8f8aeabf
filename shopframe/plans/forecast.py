"""Sales expected per category and month, from last year's season and the year's growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.measures import as_double, money_sum
from shopframe.sources.model import as_model


def forecast_category_sales(spark: SparkSession, source) -> DataFrame:
    """Each category's forecast for the twelve months after the last full month.

    A month is expected to sell what it sold a year earlier, times the growth of
    the category's last twelve months over the twelve before. Months without
    sales count as 0; growth and forecast are NULL if the earlier year sold
    nothing. Every category on any line whose order and product are known gets
    its twelve rows.
    """
    m = as_model(spark, source)
    latest = F.date_add(F.max("order_date"), 1)
    last_month = m.orders.select(F.add_months(F.trunc(latest, "month"), -1)).scalar()
    months_ago = ((F.year(last_month) - F.year("order_date")) * 12
                  + F.month(last_month) - F.month("order_date"))
    dated = m.orders.select("order_id", months_ago.alias("months_ago"))
    sold = (m.lines.select("order_id", "product_id", "sales").where("product_id IS NOT NULL")
            .join(dated, "order_id")
            .groupBy("product_id", F.when(F.col("months_ago").between(0, 23), F.col("months_ago")).alias("months_ago"))
            .agg(money_sum("sales").alias("sales")))

    def sales_of(first: int, last: int):
        return as_double(F.coalesce(F.sum(F.when(F.col("months_ago").between(first, last), F.col("sales"))), F.lit(0)))

    seasons = (sold.join(m.products.select("product_id", "category"), "product_id").groupBy("category")
               .agg(F.array(*[sales_of(k, k) for k in range(11, -1, -1)]).alias("season"),
                    sales_of(0, 11).alias("last_year"), sales_of(12, 23).alias("year_before"))
               .where(last_month.isNotNull()))
    month = F.add_months(last_month, F.col("ahead") + 1)
    return (seasons.select("category", F.try_divide("last_year", "year_before").alias("growth"),
                           F.posexplode("season").alias("ahead", "last_year_sales"))
            .select("category", F.year(month).alias("year"), F.month(month).alias("month"), "last_year_sales",
                    "growth", (F.col("last_year_sales") * F.col("growth")).alias("forecast_sales")))


FORECAST_CATEGORY_SALES_SQL = """
WITH l AS (SELECT CASE WHEN MAX(order_date) = last_day(MAX(order_date)) THEN date_trunc('month', MAX(order_date))
                       ELSE date_trunc('month', MAX(order_date)) - INTERVAL 1 MONTH END::DATE AS last FROM order_header),
     j AS (SELECT p.category, date_trunc('month', o.order_date)::DATE AS m, s.sales
           FROM order_line s JOIN order_header o USING (order_id) JOIN product_catalog p USING (product_id)),
     c AS (SELECT DISTINCT category FROM j),
     g AS (SELECT c.category, (SELECT last FROM l) AS last,
                  (SELECT SUM(sales) FROM j, l WHERE j.category IS NOT DISTINCT FROM c.category
                     AND m BETWEEN last - INTERVAL 11 MONTH AND last) AS recent,
                  (SELECT SUM(sales) FROM j, l WHERE j.category IS NOT DISTINCT FROM c.category
                     AND m BETWEEN last - INTERVAL 23 MONTH AND last - INTERVAL 12 MONTH) AS earlier
           FROM c),
     r AS (SELECT g.*, (last + to_months(CAST(k AS INTEGER)))::DATE AS month
           FROM g, range(1, 13) t(k) WHERE last IS NOT NULL),
     s AS (SELECT r.*, COALESCE((SELECT SUM(sales) FROM j WHERE j.category IS NOT DISTINCT FROM r.category
                                   AND j.m = r.month - INTERVAL 12 MONTH), 0.0) AS last_year_sales FROM r)
SELECT category, year(month)::INTEGER AS year, month(month)::INTEGER AS month, last_year_sales,
       COALESCE(recent, 0) / NULLIF(earlier, 0) AS growth,
       last_year_sales * COALESCE(recent, 0) / NULLIF(earlier, 0) AS forecast_sales
FROM s
"""
