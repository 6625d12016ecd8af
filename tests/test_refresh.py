"""Refresh job guarantees: reruns change nothing, strict runs raise after writing,
a stopped run recovers, and guarded writes refuse schema changes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfline.operators.quality import (
    ACCEPTED_VALUES,
    ROW_KINDS,
    UNIQUE,
    Check,
    CheckFailed,
    _may_hold,
    _may_repeat,
    failing_checks,
    failure_rows,
    failures_by_value,
)
from shelfline.plans import refresh
from shelfline.plans.checks import DECLARED_CHECKS
from shelfline.plans.core import product_master_plan
from shelfline.sources.layers import LayerStore, SchemaChangeError
from shelfline.sources.tables import read_feeds
from tests.compare import spark_rows

TABLES = [("raw", "pricing"), ("bronze", "stg_pos_item"), ("silver", "s_product_keys"),
          ("silver", "s_product_attributes"), ("silver", "s_product_pricing"), ("gold", "dim_product_master"),
          ("audit", "check_failures"), ("audit", "check_report")]


def _snapshot(store):
    return {t: spark_rows(store.read(*t)) for t in TABLES}


def test_rerun_changes_nothing_and_strict_raises_after_writing(spark, odd_dir):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    job = refresh.ProductMasterRefresh(spark, read_feeds(spark, odd_dir), store)
    first_report = spark_rows(job.execute(refresh.REPORT_ONLY))
    first = _snapshot(store)
    with pytest.raises(CheckFailed):
        job.execute(refresh.STRICT)
    assert _snapshot(store) == first
    assert spark_rows(store.read("audit", "check_report")) == first_report
    assert len(first_report) == 44


def test_stopped_run_recovers(spark, odd_dir):
    clean = LayerStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    refresh.ProductMasterRefresh(spark, read_feeds(spark, odd_dir), clean).execute(refresh.REPORT_ONLY)
    for stop in ("raw.pricing", "silver.s_product_attributes", "gold.dim_product_master"):
        store = LayerStore(spark, tempfile.mkdtemp(prefix="refresh-"))
        job = refresh.ProductMasterRefresh(spark, read_feeds(spark, odd_dir), store)
        job.build_layers(until=stop)
        job.execute(refresh.REPORT_ONLY)
        assert _snapshot(store) == _snapshot(clean)
    master = store.read("gold", "dim_product_master")
    assert master.select("product_key").distinct().count() == master.count()


def test_stored_rows_add_up_to_the_report(spark, odd_dir):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    job = refresh.ProductMasterRefresh(spark, read_feeds(spark, odd_dir), store)
    report = {r.check_id: r for r in job.execute(refresh.REPORT_ONLY).collect()}
    assert len(report) == 44
    rows = store.read("audit", "check_failures")
    summary = failures_by_value(store.read("audit", "check_report"), rows).collect()
    assert {r.check_id for r in summary} == {c for c, r in report.items() if not r.passed}
    for check_id, r in report.items():
        mine = [x for x in summary if x.check_id == check_id]
        if r.kind in ("unique", "accepted_values"):
            assert len(mine) == r.failures
        elif r.kind != "equal_rowcount":
            assert sum(x.affected_rows for x in mine) == r.failures
    # Every row of a repeated sku is stored with all its columns.
    pos = store.read("raw", "pos_item")
    repeated = pos.groupBy("pos_sku").count().where("count > 1")
    wanted = sorted(r[0] for r in pos.join(repeated, "pos_sku").select(F.to_json(F.struct(*pos.columns), {"ignoreNullFields": "false"})).collect())
    assert sorted(r.row for r in rows.where("check_id = 'pos_item.pos_sku.unique'").collect()) == wanted and wanted


def test_schema_guard(spark, small_dir):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="guard-"))
    master = product_master_plan(spark, small_dir)
    store.write_guarded(master, "gold", "m")
    before = spark_rows(store.read("gold", "m"))
    stored = store.read("gold", "m")
    for bad in (stored.withColumn("source_count", F.col("source_count").cast("int")),
                stored.withColumn("extra", F.lit(1)),
                stored.select(*reversed(stored.columns))):
        with pytest.raises(SchemaChangeError):
            store.write_guarded(bad, "gold", "m")
        assert spark_rows(store.read("gold", "m")) == before
    store.write_guarded(master, "gold", "m")
    assert spark_rows(store.read("gold", "m")) == before


def test_passing_checks_shuffle_no_rows(spark, odd_dir):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    job = refresh.ProductMasterRefresh(spark, read_feeds(spark, odd_dir), store)
    passed = {r.check_id for r in job.execute(refresh.REPORT_ONLY).where("passed").collect()}
    left = {c.check_id for c in failing_checks(spark, job.stored(), DECLARED_CHECKS) if c.kind not in ROW_KINDS}
    assert "dim_product_master.product_key.unique" in passed and left and not left & passed


def test_repeated_texts_are_found_by_their_hashes(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,)], "code string")
    found = _may_repeat(rows, Check("rows", "code", UNIQUE))
    assert dict(found.dtypes)["code"] == "bigint" and [r.rows for r in found.collect()] == [2]


def test_rows_without_a_repeated_value_are_left_out_early(spark):
    rows = spark.range(20_000).selectExpr("CAST(id AS STRING) AS code")
    repeated = spark.range(0, 20_000, 100).selectExpr("CAST(id AS STRING) AS code")
    kept = {r.code for r in _may_hold(rows, "code", repeated).collect()}
    assert {str(i) for i in range(0, 20_000, 100)} <= kept and len(kept) < 250


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_with_unaccepted_values_are_stored_without_a_shuffle(spark):
    rows = spark.createDataFrame([(1, "ACTIVE"), (2, "GONE"), (2, "GONE"), (3, None), (4, ""), (None, "active")], "id int, status string")
    found = failure_rows({"items": rows}, [Check("items", "status", ACCEPTED_VALUES, values=("ACTIVE", "SEASONAL"))])
    assert sorted((r.offending_value, r.affected_rows, r.row) for r in found.collect()) == [
        ("", 1, '{"id":4,"status":""}'), ("GONE", 1, '{"id":2,"status":"GONE"}'), ("GONE", 1, '{"id":2,"status":"GONE"}'),
        ("active", 1, '{"id":null,"status":"active"}'),
    ]
    assert not any(word in _executed_plan(found) for word in ("Exchange", "Join"))


def test_repeated_values_are_counted_once_for_all_joins(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    items = store.write(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5), ("", 6), ("", 6)], "sku string, n int"), "raw", "items")
    found = failure_rows({"items": items}, [Check("items", "sku", UNIQUE)])
    assert sorted((r.offending_value, r.row[-3:]) for r in found.collect()) == [("", ":6}"), ("", ":6}"), ("a", ":1}"), ("a", ":2}")]
    final = _executed_plan(found).split("Initial Plan")[0]
    assert "ReusedExchange" in final
