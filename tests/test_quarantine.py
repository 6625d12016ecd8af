"""Price routing: every input row lands in exactly one of the clean and quarantine tables."""

from __future__ import annotations

import tempfile

from shelfline.plans.audits import route_price_rows
from shelfline.sources.layers import LayerStore
from shelfline.sources.tables import read_table
from tests.compare import spark_rows


def test_clean_and_quarantine_partition_the_input(spark, odd_dir):
    pricing = read_table(spark, odd_dir, "pricing")
    store = LayerStore(spark, tempfile.mkdtemp(prefix="route-"))
    clean, quarantine = route_price_rows(pricing, store)
    assert clean.count() + quarantine.count() == pricing.count()
    together = clean.unionByName(quarantine.drop("reason"))
    assert spark_rows(together.select(*pricing.columns)) == spark_rows(pricing)
    assert quarantine.where("reason IS NULL").count() == 0
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"missing_code", "missing_channel", "missing_price", "price_out_of_range",
                       "missing_from", "ends_before_start"}
