"""Named layers: later sessions read them by name, and views follow their tables."""

from __future__ import annotations

import uuid

from shelfline.plans.refresh import ProductMasterRefresh, publish_named_layers
from shelfline.sources.named import NamedLayers
from shelfline.sources.tables import read_feeds
from tests.compare import spark_rows


def test_later_session_reads_all_relations_and_views_follow(spark, odd_dir):
    prefix = f"t{uuid.uuid4().hex[:8]}"
    first = publish_named_layers(spark, odd_dir, prefix).collect()
    assert len(first) == 13 and {r.relation for r in first if r.kind == "view"} == {"stg_pricing", "v_product_master"}
    count = {r.relation: r.row_count for r in first}
    assert count["stg_pricing"] == count["pricing"] > 0 and count["v_product_master"] == count["dim_product_master"]

    # One row in each feed now; nothing is published again.
    later = spark.newSession()
    names = NamedLayers(spark, prefix)
    feeds = {f: df.limit(1) for f, df in read_feeds(spark, odd_dir).items()}
    job = ProductMasterRefresh(spark, feeds, names)
    for step in job.steps():
        if step.name not in ("bronze.stg_pricing", "gold.v_product_master"):
            step.action()
    assert later.table(f"{prefix}_bronze.stg_pricing").count() == 1
    assert spark_rows(later.table(f"{prefix}_gold.v_product_master")) == spark_rows(names.read("gold", "dim_product_master"))

    assert sorted(publish_named_layers(spark, odd_dir, prefix).collect()) == sorted(first)
    assert len([t for t in spark.catalog.listTables(f"{prefix}_gold") if not t.isTemporary]) == 2


def test_stored_attributes_and_prices_join_without_a_shuffle(spark, odd_dir):
    names = NamedLayers(spark, f"t{uuid.uuid4().hex[:8]}")
    job = ProductMasterRefresh(spark, read_feeds(spark, odd_dir), names)
    job.build_layers(until="silver.s_product_pricing")
    joined = names.read("silver", "s_product_attributes").join(names.read("silver", "s_product_pricing"), "upc_gtin", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
