"""Incremental maintenance across daily catalog deliveries.

A delivery is the set of catalog rows exported on one UTC day. Jobs here
merge deliveries one by one into stored tables and record merged days in a
ledger, so a rerun or a restart skips what is done and re-merging a day
changes nothing. A merge adds one part holding only the keys its delivery
touched and never rewrites earlier parts; readers combine the rows of each
key, and a merge now and then folds the small parts into one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.config import AS_WRITTEN, ATTRIBUTES, ECOM, FIXED_RUN_CONTEXT, POS, SUPPLIER, RunContext
from shelfline.functions.columns import surrogate_key, trim_spaces, utc_date
from shelfline.operators import cleanse, pricing
from shelfline.operators.survivorship import (
    active_flag,
    attribute_records,
    keyed_records,
    merge_settled,
    priority_aggregates,
    settled_products,
    source_mask,
    surviving_value,
)
from shelfline.plans.build import MasterBuild
from shelfline.sources.layers import LayerStore
from shelfline.sources.tables import fresh_folder, read_feeds, stored

CATALOG_FEEDS = {"pos_item": (POS, "pos_sku", "upc", "name"), "ecom_catalog": (ECOM, "ecom_sku", "gtin", "title"),
                 "supplier_catalog": (SUPPLIER, "supplier_sku", "gtin", "description")}
SNAPSHOT_COLUMNS = ["source_system", "sku", "code", "name", "brand", "status", "extracted_at"]


def delivery_day() -> F.Column:
    return utc_date("extracted_at")


def delivery_days(catalogs: dict[str, DataFrame]) -> list[date]:
    """Distinct delivery days across the catalogs, ascending; bounded by the calendar, not the rows."""
    days = None
    for df in catalogs.values():
        d = df.select(delivery_day().alias("day")).distinct()
        days = d if days is None else days.union(d)
    return [r.day for r in days.distinct().orderBy("day").collect()]


def delivered_on(df: DataFrame, day: date) -> DataFrame:
    """Rows of this UTC day. Tables from ``deliveries_by_day`` are read from the day's folder only."""
    if "delivery" in df.columns:
        return df.where(F.col("delivery") == F.lit(day)).drop("delivery")
    start = datetime.combine(day, time(), timezone.utc)
    return df.where((F.col("extracted_at") >= F.lit(start)) & (F.col("extracted_at") < F.lit(start + timedelta(days=1))))


def latest_rows(distinct: DataFrame, keys: list[str], ts: str = "extracted_at") -> DataFrame:
    """Rows holding the greatest timestamp of their key; tied rows are all kept.

    The per-key maximum aggregates partially before its shuffle, so a key
    carried by many rows does not overload one task; the join back is
    one-to-many on distinct rows and AQE splits a skewed key.
    """
    newest = distinct.groupBy(*keys).agg(F.max(ts).alias("__max"))
    cond = [distinct[k].eqNullSafe(newest[k]) for k in keys] + [distinct[ts] == newest["__max"]]
    return distinct.join(newest, cond, "left_semi")


def catalog_rows_as_snapshot(catalogs: dict[str, DataFrame]) -> DataFrame:
    out = None
    for feed, df in catalogs.items():
        src, sku, code, name = CATALOG_FEEDS[feed]
        status = F.col("status") if "status" in df.columns else F.lit(None).cast("string")
        part = df.distinct().select(
            F.lit(src).alias("source_system"), F.col(sku).alias("sku"), F.col(code).alias("code"),
            F.col(name).alias("name"), F.col("brand"), status.alias("status"), F.col("extracted_at"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def deliveries_by_day(store: LayerStore, catalogs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The catalogs stored once with a folder for each delivery day, so that a merge reads only its own day."""
    return {
        feed: store.write(balanced(df.withColumn("delivery", delivery_day()), "delivery"), "raw", f"{feed}_by_day", partition_by=["delivery"])
        for feed, df in catalogs.items()
    }


def balanced(df: DataFrame, column: str) -> DataFrame:
    """Rows dealt by a column, with a value that many rows carry split over several tasks."""
    return df.hint("rebalance", F.col(column))


class DeliveryLog:
    """A stored table that grows by one part per merged delivery, with the ledger of merged days.

    A merge writes its part and then one mark ``<part>.<day>`` in the ledger
    folder, which commits it: without the mark nobody reads the part, and the
    merge is redone under the same number. Neither committed parts nor marks
    are ever rewritten. A part marked ``from-<n>`` replaces the parts from
    number n up to itself. One writer at a time.
    """

    PARTS_BEFORE_FOLDING = 16

    def __init__(self, store: LayerStore, layer: str, name: str):
        self.store = store
        self.layer = layer
        self.name = name
        marks = [m.split(".") for m in store.entries("audit", f"{name}_deliveries")]
        self.merged = {int(part): what for part, what in marks}

    def days(self) -> set[date]:
        return {date.fromisoformat(what) for what in self.merged.values() if not what.startswith("from-")}

    def parts(self) -> list[int]:
        """Numbers of the parts that make up the table now."""
        current: list[int] = []
        for part, what in sorted(self.merged.items()):
            if what.startswith("from-"):
                current = [p for p in current if p < int(what.removeprefix("from-"))]
            current.append(part)
        return current

    def read(self, parts: list[int] | None = None, numbered: bool = False, beside: Sequence[str] = ()) -> DataFrame:
        """All rows of the current parts or the given ones, and of the folders ``beside`` them; there must be one.

        ``numbered`` adds their part as ``merge``.
        """
        reader = self.store.spark.read
        if numbered:
            reader = reader.option("basePath", self.store.path(self.layer, self.name))
        return reader.parquet(*beside, *[self._path(part) for part in (self.parts() if parts is None else parts)])

    def add(self, rows: DataFrame, what: str, before: Callable[[DataFrame], None] = lambda part: None) -> None:
        """Store the rows of a delivery (``what`` is its day) or of folded parts (``from-<n>``).

        ``before`` gets the stored rows and runs before they are committed.
        """
        part = max(self.merged, default=0) + 1
        rows.write.mode("overwrite").parquet(self._path(part))
        before(self.store.spark.read.schema(rows.schema).parquet(self._path(part)))
        self.commit(part, what)

    def fold(self, combine: Callable[[DataFrame], DataFrame], numbered: bool = False) -> None:
        """Once there are many parts, combine them into one.

        The first part stays as it is until the later ones have outgrown it, so
        small deliveries do not rewrite a large table.
        """
        parts = self.parts()
        if len(parts) <= self.PARTS_BEFORE_FOLDING:
            return
        first, *later = [self.store.size(self.layer, f"{self.name}/merge={part}") for part in parts]
        folded = parts if sum(later) > first else parts[1:]
        self.add(combine(self.read(folded, numbered)), f"from-{folded[0]}")

    def commit(self, part: int, what: str) -> None:
        self.store.mark("audit", f"{self.name}_deliveries", f"{part}.{what}")
        self.merged[part] = what

    def _path(self, part: int) -> str:
        return self.store.path(self.layer, f"{self.name}/merge={part}")


def current_snapshot(log: DeliveryLog) -> DataFrame:
    """The newest row of every source and sku over the merged deliveries; tied rows are all kept."""
    return newest_of_skus(log.read())


def newest_of_skus(rows: DataFrame) -> DataFrame:
    return latest_rows(rows, ["source_system", "sku"])


def merge_snapshot_deliveries(log: DeliveryLog, catalogs: dict[str, DataFrame], days: list[date]) -> DataFrame:
    """Merge the given deliveries one by one into the stored snapshot; merged days are skipped."""
    for day in sorted(set(days) - log.days()):
        log.add(catalog_rows_as_snapshot({f: delivered_on(df, day) for f, df in catalogs.items()}), str(day))
        log.fold(newest_of_skus)
    return current_snapshot(log)


def upsert_catalog_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every daily catalog delivery into one snapshot per source and sku."""
    catalogs = read_feeds(spark, data_dir, tuple(CATALOG_FEEDS))
    log = DeliveryLog(LayerStore(spark, fresh_folder(spark, "upsert_catalog_snapshots")), "silver", "catalog_snapshot")
    days = delivery_days(catalogs)
    if not days:
        return catalog_rows_as_snapshot(catalogs)
    return merge_snapshot_deliveries(log, deliveries_by_day(log.store, catalogs), days).select(*SNAPSHOT_COLUMNS)


def latest_catalog_versions(catalogs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each catalog restricted to the newest export of every sku (distinct rows, ties kept)."""
    return {feed: latest_rows(df.distinct(), [CATALOG_FEEDS[feed][1]]) for feed, df in catalogs.items()}


def master_from_latest_snapshots(spark: SparkSession, data_dir: str, run: RunContext = FIXED_RUN_CONTEXT) -> DataFrame:
    """The product master built only from the newest export of each catalog sku."""
    feeds = read_feeds(spark, data_dir)
    latest = latest_catalog_versions({f: feeds[f] for f in CATALOG_FEEDS})
    return MasterBuild({**feeds, **latest}, run).dim_product_master


# Change history --------------------------------------------------------------------------------

def product_change_history_frame(catalogs: dict[str, DataFrame]) -> DataFrame:
    """Dated versions of each product's surviving attributes across delivery days.

    Survivorship aggregates are monotone as rows accumulate (maxima, any,
    bit union), so each product's state after day d is the running
    combination of per-day partial aggregates: no day is recomputed from
    scratch. Per-day partials bound each product's window by the number of
    delivery days, however many rows the product has.
    """
    staged = {
        POS: _keep_day(catalogs["pos_item"], cleanse.stage_pos),
        ECOM: _keep_day(catalogs["ecom_catalog"], cleanse.stage_ecom),
        SUPPLIER: _keep_day(catalogs["supplier_catalog"], cleanse.stage_supplier),
    }
    pri = AS_WRITTEN.priorities
    daily = keyed_records(staged, AS_WRITTEN, keep=("__day",)).groupBy("natural_key", "__day").agg(
        *priority_aggregates(pri), active_flag(), source_mask()
    )
    w = Window.partitionBy("natural_key").orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part_cols = [c for c in daily.columns if c.startswith("__") and c not in ("__day", "__mask")]
    running = daily.select(
        "natural_key", "__day",
        *[F.max(c).over(w).alias(c) for c in part_cols],
        F.max(F.col("is_active").cast("int")).over(w).alias("__active"),
        F.bit_or(F.coalesce("__mask", F.lit(0))).over(w).alias("__mask"),
    )
    state = running.select(
        "natural_key", F.col("__day").alias("valid_from"),
        *[surviving_value(a, pri.get(a, ())) for a in ATTRIBUTES],
        (F.col("__active") == 1).alias("is_active"),
        F.bit_count("__mask").cast("bigint").alias("source_count"),
    )
    tracked = [*ATTRIBUTES, "is_active", "source_count"]
    k = Window.partitionBy("natural_key").orderBy("valid_from")
    prev = F.lag(F.struct(*tracked)).over(k)
    changed = state.withColumn("__prev", prev).where(
        F.col("__prev").isNull() | ~F.struct(*tracked).eqNullSafe(F.col("__prev"))
    )
    return changed.withColumn("valid_to", F.lead("valid_from").over(k)).select(
        surrogate_key("natural_key").alias("product_key"), F.col("natural_key").alias("upc_gtin"),
        "valid_from", "valid_to", "product_name", "brand", "category", "size_value", "size_uom", "subcategory",
        "is_active", "source_count",
    )


def _keep_day(raw: DataFrame, stage) -> DataFrame:
    """Stage a catalog, carrying each row's delivery day along."""
    return stage(raw.withColumn("__day", delivery_day()), AS_WRITTEN, keep=("__day",))


def product_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of surviving attributes, stored as a history table keyed by product and start."""
    catalogs = read_feeds(spark, data_dir, tuple(CATALOG_FEEDS))
    store = LayerStore(spark, fresh_folder(spark, "product_change_history"))
    return store.write(product_change_history_frame(catalogs), "silver", "product_history")


# Master maintained by delivery -----------------------------------------------------------------

#: Up to so many keys are sent to every task, so that the table they are looked up in is not shuffled.
FEW_KEYS = 1_000_000


def rows_of_keys(table: DataFrame, column: str, keys: DataFrame, few: bool) -> DataFrame:
    """The rows of a table that carry one of the keys, a DataFrame of one column."""
    keys = keys.toDF("__key")
    return table.join(F.broadcast(keys) if few else keys, F.col(column) == F.col("__key"), "left_semi")


def newest_products(rows: DataFrame) -> DataFrame:
    """The row of every product that the latest merge wrote."""
    return latest_rows(rows, ["product_key"], "merge").drop("merge")


class StoredMaster:
    """The stored product master, kept complete while deliveries are merged into it by product.

    A merge adds the new rows of the products it touched; they replace those
    products' earlier rows for every reader. So its cost follows the delivery
    and not the table.
    """

    def __init__(self, store: LayerStore, prices: DataFrame, run: RunContext):
        self.store = store
        self.run = run
        self.log = DeliveryLog(store, "gold", "dim_product_master")
        self.prices = store.write(prices, "silver", "s_product_pricing")

    def read(self) -> DataFrame:
        return newest_products(self.log.read(numbered=True)).select(*pricing.MASTER_COLUMNS)

    def merge(self, settled: DataFrame | None, prices: DataFrame, delivered: DataFrame, day: date, few: bool = False) -> None:
        """Insert or replace the products of ``delivered``, settled from all rows of ``settled`` and ``delivered``.

        ``few`` tells that they are known to be at most ``FEW_KEYS``; otherwise they are counted.
        """
        touched = delivered.select("natural_key")
        few = few or touched.count() <= FEW_KEYS
        prices = rows_of_keys(prices, "upc_gtin", touched, few) if few else prices
        if settled is not None:
            delivered = merge_settled(rows_of_keys(settled, "natural_key", touched, few).unionByName(delivered))
        self.log.add(pricing.product_master(attribute_records(delivered, self.run), prices, self.run), str(day))
        self.log.fold(newest_products, numbered=True)


def delivered_keys(catalogs: dict[str, DataFrame], days: list[date]) -> DataFrame:
    """The natural keys of all products delivered on the given days."""
    feeds = {f: df.where((F.col("delivery") if "delivery" in df.columns else delivery_day()).isin(days)) for f, df in catalogs.items()}
    return MasterBuild(feeds, FIXED_RUN_CONTEXT).s_product_keys.select("natural_key")


def merge_master_deliveries(log: DeliveryLog, catalogs: dict[str, DataFrame], days: list[date], master: StoredMaster) -> None:
    """Merge the given deliveries one by one into the stored master; merged days are skipped.

    The log keeps what each product is settled from: the greatest value per
    attribute and source, the activity flag and the sources. These only grow
    as rows arrive, so a merge reads the new delivery and the logged rows of its
    products, and late days may come in any order. A day is committed after the
    master holds it; a merge that was stopped is redone with the same result.

    The whole log and the whole price table are read once for several
    deliveries: the rows of their products are stored apart, and each merge
    looks its own products up there.
    """
    waiting = sorted(set(days) - log.days())
    while waiting:
        known = log.parts()
        together = log.PARTS_BEFORE_FOLDING if known else 1  # the first delivery has no earlier rows to look up
        group, waiting = waiting[:together], waiting[together:]
        prices, apart, few = master.prices, [], False
        if len(group) > 1:
            keys = stored(delivered_keys(catalogs, group), "delivered-products")
            few = keys.count() <= FEW_KEYS
            prices = stored(rows_of_keys(prices, "upc_gtin", keys, few), "delivered-products")
            apart = [fresh_folder(log.store.spark, "delivered-products")]
            merge_settled(rows_of_keys(log.read(), "natural_key", keys, few)).write.parquet(apart[0])
        for day in group:
            parts = [part for part in log.parts() if not apart or part not in known]
            settled = log.read(parts, beside=apart) if parts or apart else None
            delivered = MasterBuild({f: delivered_on(df, day) for f, df in catalogs.items()}, FIXED_RUN_CONTEXT)
            log.add(settled_products(delivered.staged_catalogs), str(day), lambda part: master.merge(settled, prices, part, day, few))
        log.fold(merge_settled)


def upsert_master_by_delivery(spark: SparkSession, data_dir: str, run: RunContext = FIXED_RUN_CONTEXT) -> DataFrame:
    """Maintain the stored master by every daily catalog delivery instead of rebuilding it from all of them."""
    feeds = read_feeds(spark, data_dir)
    catalogs = {f: feeds[f] for f in CATALOG_FEEDS}
    log = DeliveryLog(LayerStore(spark, fresh_folder(spark, "upsert_master_by_delivery")), "silver", "settled_products")
    days = delivery_days(catalogs)
    build = MasterBuild(feeds, run)
    if not days:
        return build.dim_product_master
    master = StoredMaster(log.store, build.s_product_pricing, run)
    merge_master_deliveries(log, deliveries_by_day(log.store, catalogs), days, master)
    return master.read()
