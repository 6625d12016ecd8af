"""Runnable jobs for the layers of the product master.

Each job takes a Spark session and the folder holding the raw feed tables,
builds its relation with the operators and, where the layer is meant to be
stored, writes it below ``target``, replacing the table there, and returns
what was stored; without a target it takes a fresh folder under the
session's storage root. All jobs use a fixed run context unless one is
passed, so reruns reproduce their output exactly.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import AS_WRITTEN, CORRECTED, FIXED_RUN_CONTEXT, RunContext
from shelfline.operators import categories, cleanse, pricing, survivorship
from shelfline.operators.price_history import price_history
from shelfline.plans.build import MasterBuild
from shelfline.sources.layers import LayerStore
from shelfline.sources.tables import fresh_folder, read_feeds, read_table

DEFAULT_AS_OF = date(2026, 3, 31)
PREVIEW_ROWS = 20


def build(spark: SparkSession, data_dir: str, run: RunContext = FIXED_RUN_CONTEXT, preset=AS_WRITTEN) -> MasterBuild:
    return MasterBuild(read_feeds(spark, data_dir), run, preset)


def _store(spark: SparkSession, purpose: str, target: str | None) -> LayerStore:
    return LayerStore(spark, target or fresh_folder(spark, purpose))


def stage_pos_item(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bronze POS items, stored as ``bronze.stg_pos_item``."""
    return _store(spark, "stage_pos_item", target).write(build(spark, data_dir).stg_pos_item, "bronze", "stg_pos_item")


def stage_ecom_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bronze web catalog, stored as ``bronze.stg_ecom_catalog``."""
    b = build(spark, data_dir)
    return _store(spark, "stage_ecom_catalog", target).write(b.stg_ecom_catalog, "bronze", "stg_ecom_catalog")


def stage_supplier_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bronze supplier offers, stored as ``bronze.stg_supplier_catalog``."""
    b = build(spark, data_dir)
    return _store(spark, "stage_supplier_catalog", target).write(b.stg_supplier_catalog, "bronze", "stg_supplier_catalog")


def stage_pricing(spark: SparkSession, data_dir: str, target: str | None = None,
                  run: RunContext = FIXED_RUN_CONTEXT) -> DataFrame:
    """Bronze prices, published as the view ``stg_pricing`` over the stored raw price table."""
    store = _store(spark, "stage_pricing", target)
    store.write(read_table(spark, data_dir, "pricing"), "raw", "pricing")
    return store.publish_view("stg_pricing", "raw", "pricing", cleanse.staged_price_columns(run), "bronze")


def product_keys(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Silver key registry, stored as ``silver.s_product_keys``."""
    return _store(spark, "product_keys", target).write(build(spark, data_dir).s_product_keys, "silver", "s_product_keys")


def product_attributes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Silver surviving attributes, stored as ``silver.s_product_attributes``."""
    b = build(spark, data_dir)
    return _store(spark, "product_attributes", target).write(b.s_product_attributes, "silver", "s_product_attributes")


def product_pricing(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Silver current prices, stored as ``silver.s_product_pricing``."""
    b = build(spark, data_dir)
    return _store(spark, "product_pricing", target).write(b.s_product_pricing, "silver", "s_product_pricing")


def product_master_plan(spark: SparkSession, data_dir: str, run: RunContext = FIXED_RUN_CONTEXT) -> DataFrame:
    """The gold master as a lazy plan from the raw feeds, without storing it."""
    return build(spark, data_dir, run).dim_product_master


def product_master(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Gold product master, stored as ``gold.dim_product_master``."""
    return _store(spark, "product_master", target).write(product_master_plan(spark, data_dir), "gold", "dim_product_master")


def product_master_view(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The stored master published as the view ``v_product_master``."""
    store = _store(spark, "product_master_view", target)
    store.write(product_master_plan(spark, data_dir), "gold", "dim_product_master")
    return store.publish_view("v_product_master", "gold", "dim_product_master")


def preview_relation(df: DataFrame, n: int = PREVIEW_ROWS, order_by: list[str] | None = None) -> DataFrame:
    """A first page of any relation; ordered by ``order_by`` it is repeatable.

    Ordering then limiting plans a per-partition top-n, never a full sort.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview_product_master(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n master rows by surrogate key."""
    return preview_relation(product_master_plan(spark, data_dir), n, ["product_key"])


def product_master_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master under the corrected preset (trimmed ids, working activity flag, kept case units)."""
    return build(spark, data_dir, preset=CORRECTED).dim_product_master


def master_preset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that appear, disappear or change between the as-written and corrected masters."""
    from shelfline.operators.compare import compare_masters

    return compare_masters(product_master_plan(spark, data_dir), product_master_corrected(spark, data_dir))


def survive_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving attributes driven by the ``source_priority`` table."""
    b = build(spark, data_dir)
    rules = survivorship.priorities_from_table(read_table(spark, data_dir, "source_priority"))
    return survivorship.survive_configured(b.staged_catalogs, rules)


def master_from_source_priority(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The product master with attributes settled by the ``source_priority`` table, stored as ``gold.dim_product_master``."""
    rules = survivorship.priorities_from_table(read_table(spark, data_dir, "source_priority"))
    master = build(spark, data_dir, preset=replace(AS_WRITTEN, priorities=rules)).dim_product_master
    return _store(spark, "master_from_source_priority", target).write(master, "gold", "dim_product_master")


def attribute_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source supplied each surviving attribute of each product."""
    b = build(spark, data_dir)
    rules = survivorship.priorities_from_table(read_table(spark, data_dir, "source_priority"))
    return survivorship.attribute_lineage(b.staged_catalogs, rules)


def prices_as_of(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Store and web price of every code on a date, from validity ranges."""
    return pricing.prices_valid_on(build(spark, data_dir).stg_pricing, as_of)


def price_history_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated store and web price of every product over all validity ranges."""
    b = build(spark, data_dir)
    return price_history(b.stg_pricing, b.s_product_keys)


def current_prices_all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest current price and row count per code and staged channel, in long form."""
    staged = build(spark, data_dir).stg_pricing
    return (
        staged.where(F.col("is_current"))
        .groupBy("upc_gtin", "channel")
        .agg(F.max("price").alias("price"), F.count(F.lit(1)).alias("rows"))
    )


def unify_master_categories(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """A store department for every product; the mapping of web categories is stored as ``silver.category_mapping``."""
    b = build(spark, data_dir)
    mapping = _store(spark, "unify_master_categories", target).write(categories.category_mapping(b.staged_catalogs), "silver", "category_mapping")
    settled = survivorship.settled_products(b.staged_catalogs)
    return categories.unified_categories(categories.category_with_source(settled, AS_WRITTEN.priorities["category"]), mapping)
