"""Incremental jobs end with the same tables as one batch computation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfline.config import FIXED_RUN_CONTEXT
from shelfline.plans import incremental
from shelfline.plans import incremental_sql as sql
from shelfline.plans.build import MasterBuild
from shelfline.plans.incremental import DeliveryLog
from shelfline.sources.layers import LayerStore
from shelfline.sources.tables import fresh_folder, read_feeds
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

def test_snapshot_holds_the_newest_rows(spark, odd_dir):
    assert_same(incremental.upsert_catalog_snapshots(spark, odd_dir), duck(odd_dir), sql.CATALOG_SNAPSHOT_SQL)


def test_master_by_delivery_equals_the_batch(spark, odd_dir):
    batch = MasterBuild(read_feeds(spark, odd_dir), FIXED_RUN_CONTEXT).dim_product_master
    assert spark_rows(incremental.upsert_master_by_delivery(spark, odd_dir)) == spark_rows(batch)


def test_master_from_latest_rows(spark, odd_dir):
    feeds, con = read_feeds(spark, odd_dir), duck(odd_dir)
    latest = {f: spark.createDataFrame(con.execute(q).to_arrow_table(), feeds[f].schema) for f, q in sql.LATEST_ROWS_SQL.items()}
    want = MasterBuild({**feeds, **latest}, FIXED_RUN_CONTEXT).dim_product_master
    assert spark_rows(incremental.master_from_latest_snapshots(spark, odd_dir)) == spark_rows(want)


def test_history_shows_the_attributes_of_any_day(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    history = incremental.product_change_history(spark, odd_dir)
    days = incremental.delivery_days({f: feeds[f] for f in incremental.CATALOG_FEEDS})
    columns = [c for c in history.columns if not c.startswith("valid_")]
    for day in (days[0], days[len(days) // 2], days[-1]):
        then = {f: feeds[f].where(incremental.delivery_day() <= F.lit(day)) for f in incremental.CATALOG_FEEDS}
        want = MasterBuild({**feeds, **then}, FIXED_RUN_CONTEXT).s_product_attributes.select(columns)
        valid = history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        assert spark_rows(valid.select(columns)) == spark_rows(want)


def _log(spark, layer: str, name: str) -> DeliveryLog:
    return DeliveryLog(LayerStore(spark, fresh_folder(spark, "merge-test")), layer, name)


def _first_days(spark, odd_dir, n: int):
    """The feeds with only the first deliveries, and their days."""
    feeds = read_feeds(spark, odd_dir)
    cats = {f: feeds[f] for f in incremental.CATALOG_FEEDS}
    days = incremental.delivery_days(cats)[:n]
    return feeds, {f: df.where(incremental.delivery_day().isin(days)) for f, df in cats.items()}, days


def test_remerging_a_delivery_changes_nothing(spark, odd_dir):
    _, cats, days = _first_days(spark, odd_dir, 3)
    log = _log(spark, "silver", "catalog_snapshot")
    first = spark_rows(incremental.merge_snapshot_deliveries(log, cats, days))
    again = spark_rows(incremental.merge_snapshot_deliveries(DeliveryLog(log.store, log.layer, log.name), cats, days))
    assert first == again and len(first) > 0


def test_master_is_complete_after_every_merge_and_stop(spark, odd_dir, monkeypatch):
    feeds, cats, days = _first_days(spark, odd_dir, 5)
    monkeypatch.setattr(DeliveryLog, "PARTS_BEFORE_FOLDING", 2)
    log = _log(spark, "silver", "settled_products")
    prices = MasterBuild(feeds, FIXED_RUN_CONTEXT).s_product_pricing

    def merge(some):
        master = incremental.StoredMaster(log.store, prices, FIXED_RUN_CONTEXT)
        incremental.merge_master_deliveries(DeliveryLog(log.store, log.layer, log.name), cats, some, master)
        return spark_rows(master.read())

    def batch(some):
        part = {f: df.where(incremental.delivery_day().isin(some)) for f, df in cats.items()}
        return spark_rows(MasterBuild({**feeds, **part}, FIXED_RUN_CONTEXT).dim_product_master)

    assert merge(days[3:]) == batch(days[3:])
    with monkeypatch.context() as stopped:  # after the master is merged, before the day's ledger mark
        stopped.setattr(DeliveryLog, "commit", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            merge(days[:1])
    assert merge(days[:2]) == batch(days[:2] + days[3:])
    assert merge(days) == batch(days)


def test_several_deliveries_read_the_whole_log_once(spark, odd_dir, monkeypatch):
    feeds, cats, days = _first_days(spark, odd_dir, 4)
    # Made-up rows: every item also comes twice, without its code and with a padded one.
    pos = cats["pos_item"]
    cats["pos_item"] = pos.unionByName(pos).unionByName(pos.withColumn("upc", F.lit(None).cast("string"))).unionByName(pos.withColumn("upc", F.concat(F.lit(" "), "upc")))
    log, found, read = _log(spark, "silver", "settled_products"), [], DeliveryLog.read

    def recorded(self, parts=None, **how):
        found.extend((self.name, part) for part in (self.parts() if parts is None else parts))
        return read(self, parts, **how)

    monkeypatch.setattr(DeliveryLog, "read", recorded)
    master = incremental.StoredMaster(log.store, MasterBuild(feeds, FIXED_RUN_CONTEXT).s_product_pricing, FIXED_RUN_CONTEXT)
    incremental.merge_master_deliveries(log, cats, days, master)
    assert found.count(("settled_products", 1)) == 1
    assert spark_rows(master.read()) == spark_rows(MasterBuild({**feeds, **cats}, FIXED_RUN_CONTEXT).dim_product_master)


def test_untouched_buckets_keep_their_files(spark, odd_dir):
    feeds, cats, days = _first_days(spark, odd_dir, 3)
    log = _log(spark, "silver", "settled_products")
    master = incremental.StoredMaster(log.store, MasterBuild(feeds, FIXED_RUN_CONTEXT).s_product_pricing, FIXED_RUN_CONTEXT)
    incremental.merge_master_deliveries(log, cats, days[:2], master)
    files = lambda: {f for f in master.store.read("gold", "dim_product_master").inputFiles()}
    before = files()
    # A made-up delivery of one product.
    one = {f: df.where("false") for f, df in cats.items()}
    one["pos_item"] = cats["pos_item"].where("upc = trim(upc) AND upc <> ''").orderBy("upc").limit(1).withColumn("extracted_at", F.lit(days[2]).cast("timestamp"))
    incremental.merge_master_deliveries(log, one, days, master)
    assert before < files() and len(files() - before) == 1 and len(before) > 1


def test_small_deliveries_do_not_rewrite_a_large_part(spark, monkeypatch):
    monkeypatch.setattr(DeliveryLog, "PARTS_BEFORE_FOLDING", 2)
    log = _log(spark, "silver", "numbers")
    everything = lambda rows: rows.coalesce(1)
    log.add(spark.range(100_000), "2026-01-01")
    for day in range(2, 7):
        log.add(spark.range(day, day + 1), f"2026-01-0{day}")
        log.fold(everything)
    assert log.parts()[0] == 1 and len(log.parts()) == 2
    assert sorted(r.id for r in log.read(log.parts()[1:]).collect()) == [2, 3, 4, 5, 6]
    log.add(spark.range(100_000, 300_000), "2026-01-07")
    log.fold(everything)
    assert len(log.parts()) == 1 and log.read().count() == 300_005
    again = DeliveryLog(log.store, log.layer, log.name)
    assert again.parts() == log.parts() and len(again.days()) == 7


def test_a_day_with_most_rows_is_stored_by_several_tasks(spark, odd_dir):
    rows = spark.range(0, 400_000, 1, 8).select(F.lit("2026-01-05").alias("delivery"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size, None)
    spark.conf.set(size, "4m")
    try:
        stored = LayerStore(spark, fresh_folder(spark, "merge-test")).write(incremental.balanced(rows, "delivery"), "raw", "one_day", ["delivery"])
    finally:
        spark.conf.set(size, before) if before else spark.conf.unset(size)
    assert len(stored.inputFiles()) > 3 and stored.count() == 400_000
