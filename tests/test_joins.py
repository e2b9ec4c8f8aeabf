"""The preserving join against a plain left join, on built rows with odd keys."""

from __future__ import annotations

from shopframe.operators.joins import preserving_join
from tests.compare import rows_match, spark_rows


def test_preserving_join_equals_left_join(spark):
    left = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (4, "d")], "k int, l string")
    # key 1 is hot on the right; key 3 has no left row; NULL never matches
    right = spark.createDataFrame(
        [(1, "x")] * 50 + [(2, "y"), (3, "z"), (None, "n")], "k int, r string")
    want = spark_rows(left.join(right, "k", "left"))
    got = spark_rows(preserving_join(left, right, "k"))
    ok, why = rows_match(got, want)
    assert ok, why
    got_keys = spark_rows(preserving_join(left, right, "k", right_keys=right.select("k")))
    assert rows_match(got_keys, want)[0]


def test_preserving_join_holds_no_sorted_partition(spark):
    left = spark.createDataFrame([(1, "a")], "k int, l string")
    right = spark.createDataFrame([(1, "x")], "k int, r string")
    plan = preserving_join(left, right, "k")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
