"""The master settled by a priority table, and layer jobs that replace tables under a target."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfline.plans import core
from shelfline.sources.tables import fresh_folder, read_table
from tests.compare import spark_rows


def test_priority_row_decides_the_surviving_value(spark, odd_dir):
    folder = fresh_folder(spark, "priority-test")
    for feed in ("pos_item", "ecom_catalog", "supplier_catalog", "pricing"):
        read_table(spark, odd_dir, feed).write.parquet(os.path.join(folder, f"{feed}.parquet"))
    rules = read_table(spark, odd_dir, "source_priority")
    first = F.when((F.col("attribute") == "product_name") & (F.col("source_system") == "supplier"), 0)
    changed = rules.withColumn("priority", F.coalesce(first, "priority").cast("int"))
    changed.write.parquet(os.path.join(folder, "source_priority.parquet"))
    before = {r.upc_gtin: r.product_name for r in core.product_master_plan(spark, odd_dir).collect()}
    after = {r.upc_gtin: r.product_name for r in core.master_from_source_priority(spark, folder).collect()}
    offered = {
        r.gtin: r.name
        for r in read_table(spark, odd_dir, "supplier_catalog").where("trim(description) <> ''")
        .groupBy("gtin").agg(F.max("description").alias("name")).collect()
    }
    assert before.keys() == after.keys()
    moved = {k for k in after if after[k] != before[k]}
    assert moved and all(after[k] == offered[k] for k in moved)


def test_layer_job_replaces_its_table_under_a_target(spark, odd_dir):
    target = fresh_folder(spark, "target-test")
    first = spark_rows(core.product_keys(spark, odd_dir, target))
    assert spark_rows(core.product_keys(spark, odd_dir, target)) == first
    assert spark_rows(spark.read.parquet(os.path.join(target, "silver", "s_product_keys"))) == first
