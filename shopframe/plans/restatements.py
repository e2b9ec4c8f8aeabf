"""How figures already reported change with the delivered extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.measures import as_double, no_negative_zero
from shopframe.plans.merge import MERGE_EXTRACT_LINES_SQL, MERGE_EXTRACT_ORDERS_SQL, merge_table
from shopframe.plans.profitability import period_rollup
from shopframe.sources.model import as_model, read_extract


def closed_month_restatements(spark: SparkSession, source, extract=None) -> DataFrame:
    """Sales and profit of each stored year-month before and after the extract is merged.

    ``extract`` defaults to the one beside the model in the folder ``source``.
    Orders and lines are merged on the fly, and no table is written. Months that
    only the extract brings are left out; undated orders are one month with NULL
    year and month. Amounts have four decimals; a missing sum is NULL and counts
    as 0 in the change.
    """
    stored = as_model(spark, source)
    delivered = read_extract(spark, source if extract is None else extract)
    merged = stored
    for role in ("orders", "lines"):
        merged = merged.with_table(role, merge_table(delivered, stored.table(role), role))
    months = {"year": F.year, "month": F.month}
    before, after = (period_rollup(spark, m, months).select("year", "month", "total_sales", "total_profit")
                     for m in (stored, merged))
    same_month = before["year"].eqNullSafe(after["year"]) & before["month"].eqNullSafe(after["month"])

    def amounts(name: str):
        old, new = before[f"total_{name}"], after[f"total_{name}"]
        change = F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))
        return [no_negative_zero(as_double(F.round(value, 4))).alias(f"{name}_{when}")
                for when, value in (("before", old), ("after", new), ("change", change))]

    return before.join(after, same_month, "left").select(
        before["year"], before["month"], *amounts("sales"), *amounts("profit"))


def _months_sql(orders: str, lines: str) -> str:
    return f"""SELECT year(o.order_date)::INTEGER AS year, month(o.order_date)::INTEGER AS month,
      SUM(s.sales::DECIMAL(18, 6)) AS sales, SUM(s.profit::DECIMAL(18, 6)) AS profit
    FROM ({orders}) o LEFT JOIN ({lines}) s ON o.order_id = s.order_id GROUP BY 1, 2"""


CLOSED_MONTH_RESTATEMENTS_SQL = f"""
SELECT b.year, b.month, round(b.sales, 4)::DOUBLE AS sales_before, round(a.sales, 4)::DOUBLE AS sales_after,
       round(COALESCE(a.sales, 0) - COALESCE(b.sales, 0), 4)::DOUBLE AS sales_change,
       round(b.profit, 4)::DOUBLE AS profit_before, round(a.profit, 4)::DOUBLE AS profit_after,
       round(COALESCE(a.profit, 0) - COALESCE(b.profit, 0), 4)::DOUBLE AS profit_change
FROM ({_months_sql('FROM order_header', 'FROM order_line')}) b
LEFT JOIN ({_months_sql(MERGE_EXTRACT_ORDERS_SQL, MERGE_EXTRACT_LINES_SQL)}) a
  ON a.year IS NOT DISTINCT FROM b.year AND a.month IS NOT DISTINCT FROM b.month
"""
