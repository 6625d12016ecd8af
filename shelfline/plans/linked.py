"""Jobs over linked code groups: the components themselves and a master per component."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import AS_WRITTEN, ATTRIBUTES, CORRECTED, FIXED_RUN_CONTEXT, RunContext
from shelfline.functions.columns import surrogate_key, utc_timestamp
from shelfline.operators import cleanse, pricing
from shelfline.operators.linking import code_components, identifies_item
from shelfline.operators.survivorship import active_flag, priority_aggregates, source_mask, stack_sources, surviving_value
from shelfline.sources.tables import read_feeds

CATALOGS = ("pos_item", "ecom_catalog", "supplier_catalog")


def link_code_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes grouped into components by the skus that carried them."""
    return code_components(read_feeds(spark, data_dir, CATALOGS))


def component_master(feeds: dict[str, DataFrame], components: DataFrame, run: RunContext) -> DataFrame:
    """The product master with one record per component of linked codes.

    Every catalog row whose trimmed code belongs to a component contributes
    to it, so an item keeps one record across its old and new codes. The
    survivorship rules and price, gap and grade rules are those of the
    product master; the component's smallest code is its natural key.
    """
    staged = {
        "pos": cleanse.stage_pos(feeds["pos_item"], CORRECTED),
        "ecom": cleanse.stage_ecom(feeds["ecom_catalog"], CORRECTED),
        "supplier": cleanse.stage_supplier(feeds["supplier_catalog"], CORRECTED),
    }
    comp = components.select(F.col("code").alias("__code"), "component_id", "component_size")
    recs = stack_sources(staged).where(F.col("raw_id").isNotNull() & (F.col("raw_id") != ""))
    recs = recs.join(comp, recs["raw_id"] == comp["__code"]).withColumn("matched", F.lit(True))
    pri = AS_WRITTEN.priorities
    grouped = recs.groupBy("component_id").agg(
        *priority_aggregates(pri), active_flag(), source_mask(), F.max("component_size").alias("component_size")
    )
    attributes = grouped.select(
        surrogate_key("component_id").alias("product_key"),
        F.col("component_id").alias("upc_gtin"),
        *[surviving_value(a, pri.get(a, ())) for a in ATTRIBUTES],
        "is_active",
        F.coalesce(F.bit_count("__mask"), F.lit(0)).cast("bigint").alias("source_count"),
        utc_timestamp(run.loaded_at).alias("loaded_at"),
        F.lit(run.run_id).alias("run_id"),
        "component_size",
    )
    staged_prices = cleanse.stage_pricing(feeds["pricing"], run, CORRECTED)
    priced = staged_prices.join(comp, staged_prices["upc_gtin"] == comp["__code"]).select(
        F.col("component_id").alias("upc_gtin"), "channel", "price", "is_current"
    )
    prices = pricing.current_channel_prices(priced)
    return pricing.product_master(attributes, prices, run, keep=("component_size",))


def master_by_code_component(spark: SparkSession, data_dir: str, run: RunContext = FIXED_RUN_CONTEXT) -> DataFrame:
    """One master record per linked group of codes, with the group's size.

    Placeholder and unreadable codes do not link items.
    """
    feeds = read_feeds(spark, data_dir)
    components = code_components({f: feeds[f] for f in CATALOGS}, identifies_item())
    return component_master(feeds, components, run)


