"""Layer store: views follow rebuilt tables; writes replace tables in full."""

from __future__ import annotations

import tempfile

import pytest

from shelfline.sources.layers import LayerStore, SchemaChangeError


def test_view_shows_rebuilt_table_without_republishing(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), "gold", "t")
    view = store.publish_view("v_test_table", "gold", "t")
    assert sorted(r.k for r in view.collect()) == ["a", "b"]
    store.write(spark.createDataFrame([("c", 3)], "k string, v int"), "gold", "t")
    assert [r.k for r in spark.table("v_test_table").collect()] == ["c"]
    assert [r.k for r in spark.sql("SELECT k FROM v_test_table").collect()] == ["c"]


def test_write_replaces_in_full(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write(spark.range(10).toDF("id"), "silver", "t")
    assert store.write(spark.range(3).toDF("id"), "silver", "t").count() == 3
    assert store.exists("silver", "t") and not store.exists("silver", "missing")


def test_empty_partitioned_table_reads_back_and_guard_needs_no_marker_file(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.write(spark.createDataFrame([("a", 1)], "k string, v int"), "audit", "t", ["k"]).count() == 1
    assert store.write(spark.createDataFrame([], "k string, v int"), "audit", "t", ["k"]).count() == 0
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        store.write(spark.range(3), "gold", "g")
        with pytest.raises(SchemaChangeError):
            store.write_guarded(spark.range(3).selectExpr("int(id) AS id"), "gold", "g")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
