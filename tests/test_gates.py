"""Rows behind quality gates, and prices taken into a stored target."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from shelfline.config import FIXED_RUN_CONTEXT
from shelfline.plans.build import MasterBuild
from shelfline.plans.gates import refresh_behind_gates, refresh_with_quality_gates
from shelfline.plans.price_deliveries import apply_price_delivery
from shelfline.plans.refresh import ProductMasterRefresh
from shelfline.sources.layers import LayerStore
from shelfline.sources.tables import FEEDS, read_feeds
from tests.compare import spark_rows


def test_every_row_passes_or_is_quarantined_with_its_reasons(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="gates-")
    master = refresh_with_quality_gates(spark, odd_dir, target)
    store, feeds = LayerStore(spark, target), read_feeds(spark, odd_dir)
    counts = {r.feed: r for r in store.read("audit", "gate_counts").collect()}
    for f in FEEDS:
        held = store.read("audit", f"quarantine_{f}")
        assert held.where("size(failed_checks) = 0").isEmpty()
        together = store.read("raw", f).select(feeds[f].columns).union(held.select(feeds[f].columns))
        assert Counter(map(tuple, together.collect())) == Counter(map(tuple, feeds[f].collect()))
        assert counts[f].quarantined == held.count() and counts[f].rows == feeds[f].count()
    reasons = {r.failed_checks[0] for r in store.read("audit", "quarantine_pos_item").where("upc IS NULL AND size(failed_checks) = 1").collect()}
    assert reasons == {"pos_item.upc.not_null"}

    upc, status = F.col("upc"), F.col("status")
    clean = {
        "pos_item": feeds["pos_item"].where(upc.rlike(r"^[0-9]{12}\z") & F.col("name").isNotNull() & (status.isNull() | status.isin("ACTIVE", "DISCONTINUED", "SEASONAL"))),
        "ecom_catalog": feeds["ecom_catalog"].where("gtin IS NOT NULL"),
        "supplier_catalog": feeds["supplier_catalog"],
        "pricing": feeds["pricing"].where("product_upc IS NOT NULL AND (price IS NULL OR price BETWEEN 0 AND 10000)"),
    }
    want = MasterBuild(clean, FIXED_RUN_CONTEXT).dim_product_master
    assert spark_rows(master) == spark_rows(want)
    again = refresh_behind_gates(spark, clean, LayerStore(spark, tempfile.mkdtemp(prefix="gates-")))
    assert spark_rows(again) == spark_rows(want)


def _files(target: str, tables: list[str]) -> dict[str, list[str]]:
    return {t: sorted(os.listdir(os.path.join(target, t))) for t in tables}


def test_price_delivery_replaces_price_tables_only(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    late = F.col("received_at") >= F.lit("2026-02-01").cast("timestamp")
    target = tempfile.mkdtemp(prefix="prices-")
    job = ProductMasterRefresh(spark, {**feeds, "pricing": feeds["pricing"].where(~late)}, LayerStore(spark, target))
    job.build_layers()
    master = {r.product_key: r for r in job.store.read("gold", "dim_product_master").collect()}
    kept = ["raw/pos_item", "bronze/stg_pos_item", "bronze/stg_supplier_catalog", "silver/s_product_keys", "silver/s_product_attributes"]
    before = _files(target, kept)

    changes = {r.product_key: r for r in apply_price_delivery(job, feeds["pricing"].where(late)).collect()}
    assert _files(target, kept) == before
    after = job.store.read("gold", "dim_product_master")
    assert spark_rows(after) == spark_rows(MasterBuild(feeds, FIXED_RUN_CONTEXT).dim_product_master)
    for new in after.collect():
        old = master[new.product_key]
        changed = (old.price_store, old.price_ecom) != (new.price_store, new.price_ecom)
        assert changed == (new.product_key in changes)
        if changed:
            c = changes[new.product_key]
            assert (c.old_price_store, c.new_price_store, c.old_price_ecom, c.new_price_ecom) == (old.price_store, new.price_store, old.price_ecom, new.price_ecom)
    assert changes
    assert apply_price_delivery(job, feeds["pricing"].where(late)).isEmpty()
