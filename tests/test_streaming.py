"""Streaming jobs: stopped and restarted between deliveries, they must end with
the same tables as one pass over the whole extract."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopframe.plans import merge
from shopframe.sources import schemas
from shopframe.streaming.daily_sales import stream_daily_sales
from shopframe.streaming.ingest import INGESTED_COLUMNS, ingest_deliveries
from shopframe.streaming.merge import begin_changes, record_changes, stream_merge
from tests.compare import duck_rows, rows_match, spark_rows
from tests.edge_model import flat_extract

EARLIEST_COPY_SQL = """
SELECT row_id, order_id, product_id, postal_code, sales, quantity, discount, profit, batch_no
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at, batch_no) AS rn
      FROM store_extract) x WHERE rn = 1
"""
DAILY_SQL = """
SELECT order_date, region, COUNT(*) AS lines, SUM(sales) AS total_sales, SUM(profit) AS total_profit
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at) AS rn
      FROM store_extract) x WHERE rn = 1 GROUP BY order_date, region
"""


class Landing:
    """Lands ranges of delivery batches as files in batch order, stamped oldest first.

    Each range becomes a few files; range partitioning keeps every batch in
    one file and earlier batches in earlier files, as deliveries arrive.
    """

    def __init__(self, spark, root, folder):
        self.extract = spark.read.parquet(os.path.join(root, "store_extract.parquet"))
        self.folder = folder
        self.count = 0

    def land(self, first_batch, last_batch):
        self.count += 1
        target = os.path.join(self.folder, f"part-{self.count:03d}")
        (self.extract.where(F.col("batch_no").between(first_batch, last_batch))
         .repartitionByRange(3, "batch_no").write.parquet(target))
        files = sorted(n for n in os.listdir(target) if n.endswith(".parquet"))
        for i, name in enumerate(files):
            stamp = 1_700_000_000 + self.count * 100 + i
            os.utime(os.path.join(target, name), (stamp, stamp))


@pytest.fixture
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_ingest_keeps_earliest_copy_once_across_restarts(spark, odd, scratch):
    landing = Landing(spark, odd, os.path.join(scratch, "landing"))
    out = os.path.join(scratch, "ingest")
    landing.land(1, 40)
    landing.land(41, 80)
    ingest_deliveries(spark, landing.folder, out, files_per_trigger=1)
    landing.land(81, 10_000)
    ingest_deliveries(spark, landing.folder, out, files_per_trigger=3)
    result = ingest_deliveries(spark, landing.folder, out)   # nothing new: no change
    _, want = duck_rows(odd, EARLIEST_COPY_SQL)
    ok, why = rows_match(spark_rows(result), want)
    assert ok, why


def test_daily_totals_count_each_row_once_across_restarts(spark, data_dir, scratch, database):
    # The job relies on re-delivered copies being alike; the odd set breaks
    # that on purpose, so this runs on the smallest regular tables.
    root = os.path.join(data_dir, "sf0.001")
    landing = Landing(spark, root, os.path.join(scratch, "landing"))
    landing.land(1, 60)
    stream_daily_sales(spark, landing.folder, database, files_per_trigger=1)
    landing.land(61, 10_000)
    result = stream_daily_sales(spark, landing.folder, database, files_per_trigger=1)
    _, want = duck_rows(root, DAILY_SQL)
    ok, why = rows_match(spark_rows(result), want)
    assert ok, why


def test_streamed_merge_equals_batch_merge(spark, odd, scratch, database):
    landing = Landing(spark, odd, os.path.join(scratch, "landing"))
    landing.land(1, 30)
    landing.land(31, 90)
    stream_merge(spark, landing.folder, odd, database, files_per_trigger=1)
    landing.land(91, 10_000)
    report = stream_merge(spark, landing.folder, odd, database, files_per_trigger=2)
    _, want = duck_rows(odd, merge.MERGE_EXTRACT_INTO_MODEL_SQL)
    ok, why = rows_match(spark_rows(report), want)
    assert ok, why
    for role in schemas.ROLES:
        name = schemas.STORED_NAMES[role]
        _, want = duck_rows(odd, getattr(merge, f"MERGE_EXTRACT_{role.upper()}_SQL"))
        ok, why = rows_match(spark_rows(spark.table(f"{database}.{name}")), want)
        assert ok, f"{name}: {why}"


def test_each_micro_batch_shows_in_the_model_tables(spark, scratch, database):
    for role in schemas.ROLES:
        spark.createDataFrame([], schemas.SCHEMAS[role]).write.parquet(
            os.path.join(scratch, f"{schemas.STORED_NAMES[role]}.parquet"))
    extract = flat_extract(spark)
    begin_changes(spark, scratch, database)
    lines = lambda: sorted(r.row_id for r in spark.table(f"{database}.order_line").collect())
    assert lines() == []
    record_changes(extract.where("row_id <= 3"), 0, database)
    assert lines() == [1, 2, 3]
    record_changes(extract.where("row_id BETWEEN 3 AND 5"), 1, database)
    record_changes(extract.where("row_id BETWEEN 3 AND 5"), 1, database)   # a replay changes nothing
    assert lines() == [1, 2, 3, 4, 5]


def test_an_earlier_copy_that_lands_later_leaves_the_written_line(spark, scratch):
    first = flat_extract(spark).where("row_id <= 2")
    earlier = first.withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 1 DAY")).withColumn("sales", F.lit(1.0))
    first.write.parquet(os.path.join(scratch, "landing", "1"))
    ingest_deliveries(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "out"))
    earlier.write.parquet(os.path.join(scratch, "landing", "2"))
    lines = ingest_deliveries(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "out"))
    assert sorted((r.row_id, r.sales) for r in lines.collect()) == [(1, 100.0), (2, 50.0)]


def test_ingest_of_an_empty_landing_folder(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    lines = ingest_deliveries(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert lines.columns == INGESTED_COLUMNS and lines.count() == 0


def test_daily_sales_of_an_empty_landing_folder(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    result = stream_daily_sales(spark, str(tmp_path / "landing"))
    assert result.columns == ["order_date", "region", "lines", "total_sales", "total_profit"]
    assert result.count() == 0
