"""Repair of repeated keys and missing parents."""

from __future__ import annotations

import os

from shopframe.plans import quality, repair
from shopframe.sources.tables import stored_model


def test_a_repaired_model_passes_its_checks_and_stays(spark, data_dir, database):
    root = os.path.join(data_dir, "odd")
    before = spark.read.parquet(f"{root}/order_line.parquet").select("row_id").distinct().count()
    log = repair.repair_stored_model(spark, root, database)
    assert log.count() > 0 and log.select("table_name", "key_value").distinct().count() == log.count()
    model = stored_model(spark, database)
    assert quality.primary_key_violations(spark, model).isEmpty() and quality.foreign_key_violations(spark, model).isEmpty()
    assert model.lines.count() == before
    assert repair.repair_stored_model(spark, root, database).isEmpty()
