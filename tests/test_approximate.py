"""Approximate and sampling queries checked against exact counts and their stated tolerances."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfline.plans import audits, core


def test_price_quantiles_within_rank_error(spark, small_dir):
    staged = core.build(spark, small_dir).stg_pricing
    rows = staged.where(F.col("is_current") & F.col("price").isNotNull() & F.col("channel").isin("store", "ecom"))
    out = {r.channel: r for r in audits.approx_price_quantiles(spark, small_dir).collect()}
    assert set(out) == {"store", "ecom"}
    for ch, r in out.items():
        prices = sorted(float(p.price) for p in rows.where(F.col("channel") == ch).select("price").collect())
        n = len(prices)
        assert r.rows == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in prices
            assert sum(p <= v for p in prices) >= (q - 0.01) * n
            assert sum(p < v for p in prices) <= (q + 0.01) * n


def test_distinct_codes_within_five_percent(spark, small_dir):
    from shelfline.operators.audit import FEED_CODES
    from shelfline.sources.tables import read_table

    for r in audits.approx_distinct_codes_per_source(spark, small_dir).collect():
        t = read_table(spark, small_dir, r.source_table)
        exact = t.select(F.countDistinct(FEED_CODES[r.source_table])).collect()[0][0]
        assert r.rows == t.count()
        assert abs(r.approx_codes - exact) <= 0.05 * exact


def test_sample_rate_per_grade_and_repeatability(spark, small_dir):
    master = core.product_master_plan(spark, small_dir)
    sample = audits.sample_master_for_review(spark, small_dir)
    again = audits.sample_master_for_review(spark, small_dir)
    assert sorted(r.product_key for r in sample.collect()) == sorted(r.product_key for r in again.collect())
    assert sample.select("product_key").distinct().count() == sample.count()
    n_by = {r.data_quality_status: r["count"] for r in master.groupBy("data_quality_status").count().collect()}
    k_by = {r.data_quality_status: r["count"] for r in sample.groupBy("data_quality_status").count().collect()}
    for status, n in n_by.items():
        k = k_by.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    joined = sample.join(master.select("product_key", "upc_gtin", "product_name", "data_quality_status"),
                         ["product_key", "upc_gtin", "product_name", "data_quality_status"], "left_anti")
    assert joined.count() == 0
