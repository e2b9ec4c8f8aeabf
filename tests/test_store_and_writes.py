"""Writes: tables replaced whole, refused appends, idempotent merges, stored views, the whole jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopframe.plans import deliveries, jobs, merge, storage
from shopframe.sources import schemas
from shopframe.sources.model import read_extract, read_model
from shopframe.sources.tables import open_model, replace_table, table_folder
from tests.compare import rows_match, spark_rows
from tests.edge_model import flat_extract


def write_model(spark, folder, frames=None):
    """Write model tables as files of ``folder``; those not given are empty."""
    for role in schemas.ROLES:
        rows = (frames or {}).get(role, spark.createDataFrame([], schemas.SCHEMAS[role]))
        rows.write.parquet(os.path.join(folder, f"{schemas.STORED_NAMES[role]}.parquet"))
    return folder


def test_a_replaced_table_changes_at_once_for_every_session(spark, database):
    other = spark.newSession()
    replace_table(spark, database, "t", spark.range(3))
    assert other.table(f"{database}.t").count() == 3
    # A writer that died after writing its files but before pointing the table at them.
    spark.range(100).write.parquet(f"{table_folder(spark, database, 't')}/unfinished")
    assert other.table(f"{database}.t").count() == 3
    grown = spark.table(f"{database}.t").union(spark.range(2))   # reads the table it replaces
    replace_table(spark, database, "t", grown)
    assert other.table(f"{database}.t").count() == 5


def test_store_tables_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    model = read_model(spark, root)
    for role, job in [("customers", storage.store_customer_table), ("lines", storage.store_sales_table)]:
        back = job(spark, root)
        assert back.schema == schemas.SCHEMAS[role]
        ok, why = rows_match(spark_rows(back), spark_rows(model.table(role)))
        assert ok, why


def test_checked_append_refuses_whole_batches(spark, data_dir, database):
    root = os.path.join(data_dir, "odd")
    report = {r.table_name: r for r in storage.checked_model_append(spark, root, database).collect()}
    for role in schemas.ROLES:
        name = schemas.STORED_NAMES[role]
        after = spark.table(f"{database}.{name}")
        assert after.count() == report[name].rows_after
        if not report[name].accepted:
            ok, why = rows_match(spark_rows(after), spark_rows(read_model(spark, root).table(role)))
            assert ok, why
    # the extract repeats keys of the stored model, so the customer batch must be refused
    assert report["shopper"].accepted is False


def test_checked_append_accepts_clean_batches_once(spark, scratch, database):
    root = write_model(spark, scratch)
    extract = flat_extract(spark).where(F.col("postal_code").isNotNull())
    open_model(spark, root, database)
    report = {r.table_name: r for r in storage.append_checked(spark, extract, root, database).collect()}
    # every key is new and every reference resolves once the parents are appended
    assert all(r.accepted for r in report.values())
    assert spark.table(f"{database}.order_line").count() == 6
    # the same keys again are refused, other keys are added to the rows appended before
    again = {r.table_name: r for r in storage.append_checked(spark, extract, root, database).collect()}
    assert not any(r.accepted for r in again.values())
    more = extract.where("row_id = 6").withColumn("row_id", F.lit(60).cast("long"))
    for column in ("customer_id", "product_id", "order_id"):
        more = more.withColumn(column, F.concat(column, F.lit("-new")))
    more = more.withColumn("postal_code", F.lit(10001))
    storage.append_checked(spark, more, root, database)
    assert sorted(r.row_id for r in spark.table(f"{database}.order_line").collect()) == [1, 2, 3, 4, 5, 6, 60]


def test_merge_twice_changes_nothing(spark, data_dir, database):
    root = os.path.join(data_dir, "sf0.001")
    first = {r.table_name: r for r in merge.merge_extract_into_model(spark, root, database).collect()}
    tables = {n: spark_rows(spark.table(f"{database}.{n}")) for n in first}
    again = {r.table_name: r for r in merge.merge_extract_into_model(spark, root, database).collect()}
    for name, r in again.items():
        assert r.keys_inserted == 0
        assert r.rows_after == first[name].rows_after
        ok, why = rows_match(spark_rows(spark.table(f"{database}.{name}")), tables[name])
        assert ok, f"{name}: {why}"


def test_merge_reads_the_extract_once_per_table(spark, data_dir, database):
    root, read = os.path.join(data_dir, "sf0.001"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    extract = read_extract(spark, root).limit(50)
    merge.merge_into_model(spark, extract.mapInArrow(counted, extract.schema), open_model(spark, root, database))
    assert read.value == 50 * len(schemas.ROLES)


def test_clean_and_quarantined_rows_make_up_the_extract(spark, data_dir, database):
    folder = os.path.join(data_dir, "sf0.001")
    failing = deliveries.quarantine_extract_rows(spark, folder, database)
    clean = spark.table(f"{database}.extract_clean")
    extract = read_extract(spark, folder)
    together = clean.unionByName(failing.drop("reasons"))
    assert failing.count() > 0
    assert together.exceptAll(extract).isEmpty() and extract.exceptAll(together).isEmpty()


@pytest.fixture
def night(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    clean, failing = deliveries.quarantine(read_extract(spark, root))
    return root, clean, failing
