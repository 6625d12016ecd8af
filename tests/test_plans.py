"""Physical plan shape of the flagship master: one scan per feed, two shuffles, no Python."""

from __future__ import annotations

from shelfline.plans.core import product_master_plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_master_plan_shape(spark, small_dir):
    df = product_master_plan(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for feed in ("pos_item", "ecom_catalog", "supplier_catalog", "pricing"):
        assert plan.count(f"{feed}.parquet") == 1, feed
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BroadcastExchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(product_master_plan(spark, small_dir))
    assert "ReadSchema: struct<gtin:string,description:string,brand:string>" in plan
    assert "supplier_name" not in plan and "case_size" not in plan and "received_at" not in plan
