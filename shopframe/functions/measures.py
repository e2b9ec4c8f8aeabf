"""Column-level measures shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Money (sales, profit, discount) is summed as an exact decimal: the result is
# the same however Spark partitions and orders the rows, so an order whose
# lines cancel out is break-even on every run and equal totals tie exactly.
# Six decimals hold every value of the stored data exactly; the per-line value
# stays long-backed, and Spark widens the running sum on its own.
MONEY = "decimal(18,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Aggregate: exact decimal sum of a money column (NULL when no non-NULL value)."""
    return F.sum(col(c).cast(MONEY))


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def no_negative_zero(c: Column) -> Column:
    """Map -0.0 to 0.0 (IEEE: -0.0 + 0.0 = 0.0) so equal values print and hash alike."""
    return c + F.lit(0.0)


def percent(part: str | Column, whole: str | Column, digits: int) -> Column:
    """round(100 * part / whole, digits), half away from zero; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(F.lit(100.0) * col(part).cast("double"), col(whole).cast("double"))
    return no_negative_zero(F.round(ratio, digits))


def margin(profit: str | Column = "total_profit", sales: str | Column = "total_sales",
           digits: int = 2) -> Column:
    """Profit as a percentage of sales: a ratio of sums, not a mean of ratios."""
    return percent(profit, sales, digits)


def mean(total: str | Column, count: str | Column) -> Column:
    """Unrounded mean from a sum and a count of non-NULL values (NULL when count is 0)."""
    return F.try_divide(col(total).cast("double"), col(count).cast("double"))


def truncated_mean(total: str | Column, count: str | Column) -> Column:
    """Integer mean truncated toward zero, as integer AVG does: (0, -3) gives -1, not -2."""
    t, n = col(total).cast("long"), col(count).cast("long")
    quotient = F.try_divide(t - (t % n), n)
    return F.when(n > 0, quotient.cast("long"))


def int_avg(c: str | Column) -> Column:
    """Aggregate: truncated integer mean of the non-NULL values of ``c``."""
    return truncated_mean(F.sum(col(c)), F.count(col(c)))


def with_shares(df: DataFrame, shares: dict[str, str], digits: int = 2) -> DataFrame:
    """Add, per ``{value: name}``, name = round(100 * value / sum of value over all rows, digits).

    All totals come from one scalar subquery over the same grouped rows, so even
    many groups are never gathered in one task. The groups' shuffle is read once
    if all their measures are in ``shares``. Shares are NULL when the total is 0
    or NULL, and may be negative or above 100.
    """
    totals = df.select(F.struct(*[F.sum(v).alias(f"t{i}") for i, v in enumerate(shares)])).scalar()
    for i, (value, name) in enumerate(shares.items()):
        df = df.withColumn(name, percent(F.col(value), totals.getField(f"t{i}"), digits))
    return df


def with_share(df: DataFrame, value: str, name: str, digits: int = 2) -> DataFrame:
    """Add one share column to few groups, such as categories, places or periods.

    The total is taken over the grouped rows themselves, so the table behind
    them is read once. See with_shares for many groups.
    """
    return df.withColumn(name, percent(F.col(value), F.sum(value).over(Window.partitionBy()), digits))
