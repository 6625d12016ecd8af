"""Silver results ignore row order, partitioning and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfline.config import FIXED_RUN_CONTEXT
from shelfline.plans.build import MasterBuild
from shelfline.sources.tables import read_feeds
from tests.compare import spark_rows


def _shaken(feeds, seed):
    out = {}
    for name, df in feeds.items():
        doubled = df.unionByName(df.sample(fraction=0.3, seed=seed))
        out[name] = doubled.orderBy(F.rand(seed)).repartition(7, F.rand(seed + 1))
    return out


def test_repeats_and_partitioning_change_nothing(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    base = MasterBuild(feeds, FIXED_RUN_CONTEXT)
    for seed in (1, 2):
        shaken = MasterBuild(_shaken(feeds, seed), FIXED_RUN_CONTEXT)
        assert spark_rows(shaken.s_product_attributes) == spark_rows(base.s_product_attributes)
        assert spark_rows(shaken.s_product_pricing) == spark_rows(base.s_product_pricing)
        assert spark_rows(shaken.dim_product_master) == spark_rows(base.dim_product_master)
        assert spark_rows(shaken.s_product_keys.distinct()) == spark_rows(base.s_product_keys.distinct())
