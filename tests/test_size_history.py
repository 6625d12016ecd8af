"""Sizes of the layers over several refreshes of one target."""

from __future__ import annotations

import tempfile
from datetime import date

from shelfline.plans.refresh import ProductMasterRefresh
from shelfline.plans.size_history import TABLE_SIZES, refresh_with_sizes, size_changes
from shelfline.sources.layers import LayerStore
from shelfline.sources.tables import read_feeds


def test_changes_against_the_refresh_before(spark):
    # Made-up sizes: a fifth more, then slightly over a fifth less, then nothing, then something again.
    sizes = [(date(2026, m, 1), "t", n) for m, n in enumerate((100, 120, 95, 0, 1), 1)]
    rows = size_changes(spark.createDataFrame(sizes, "refreshed_for date, relation string, row_count long")).orderBy("refreshed_for").collect()
    assert [r.baseline_count for r in rows] == [None, 100, 120, 95, 0]
    assert [r.failed for r in rows] == [False, False, True, True, True]
    assert [r.variance_pct for r in rows] == [None, 20.0, 2500 / 120, 100.0, None]


def test_a_shrunken_feed_is_reported_and_a_repeated_refresh_counts_once(spark, odd_dir):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="layers-"))
    feeds = read_feeds(spark, odd_dir)
    first = refresh_with_sizes(ProductMasterRefresh(spark, feeds, store), date(2026, 1, 1)).collect()
    assert len(first) == 13 and not any(r.failed for r in first)
    fewer = ProductMasterRefresh(spark, {**feeds, "pricing": feeds["pricing"].limit(1)}, store)
    for _ in range(2):
        second = refresh_with_sizes(fewer, date(2026, 2, 1)).collect()
        assert {r.relation for r in second if r.failed} >= {"pricing", "stg_pricing", "s_product_pricing"}
        assert not any(r.failed for r in second if r.relation in ("pos_item", "dim_product_master"))
    assert store.read("audit", TABLE_SIZES).count() == 26
