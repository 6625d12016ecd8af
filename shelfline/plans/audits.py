"""Runnable audit and report jobs over the raw feeds and the product master.

Each job takes a Spark session and the folder holding the feed tables.
Reports over the master use the as-written rules and the fixed run context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import AS_WRITTEN
from shelfline.operators import audit
from shelfline.operators.survivorship import keyed_records
from shelfline.plans.core import build, product_master_plan
from shelfline.sources.layers import LayerStore
from shelfline.sources.tables import fresh_folder, read_feeds, read_table

QUARANTINE_REASONS = (
    "missing_code", "missing_channel", "missing_price", "price_out_of_range", "missing_from", "ends_before_start",
)


def check_rowcount_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog deliveries whose row count moves more than 20 percent from the previous day."""
    return audit.rowcount_variance(read_feeds(spark, data_dir, audit.CATALOGS))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric text column, the non-null values that are not plain decimals."""
    return audit.column_type_fit(read_feeds(spark, data_dir, audit.CATALOGS))


def duplicate_source_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skus occurring in more than one catalog row, with versions and codes."""
    return audit.duplicate_skus(read_feeds(spark, data_dir, audit.CATALOGS))


def invalid_upc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw codes per feed that are not exactly twelve digits."""
    return audit.invalid_codes(read_feeds(spark, data_dir))


def prices_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows outside 0 to 10000 inclusive."""
    return audit.out_of_range_prices(read_table(spark, data_dir, "pricing"))


def unmatched_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows the master drops because their code is no natural key."""
    b = build(spark, data_dir)
    return audit.unmatched_prices(b.feeds["pricing"], b.s_product_keys)


def duplicate_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and channel pairs with more than one current price row."""
    return audit.duplicate_current(read_table(spark, data_dir, "pricing"))


def price_validity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price histories with overlapping ranges, uncovered days or ranges ending before they start."""
    return audit.price_validity_conflicts(read_table(spark, data_dir, "pricing"))


def channel_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw channel spelling, its staged form and its row counts."""
    return audit.channel_values(read_table(spark, data_dir, "pricing"))


def size_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct size texts per catalog that staging cannot read as numbers."""
    return audit.size_failures(read_feeds(spark, data_dir, audit.CATALOGS))


def standardize_gtin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw code in its 14-digit form, with validity and check digit."""
    return audit.standardized_codes(read_feeds(spark, data_dir))


def product_keys_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key registry on 14-digit codes, so format variants of one item share a key."""
    return audit.standardized_keys(read_feeds(spark, data_dir, audit.CATALOGS))


def most_repeated_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 codes carried by the most rows across all feeds."""
    return audit.most_repeated_codes(read_feeds(spark, data_dir))


def brand_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand spellings that differ only in case, spacing or punctuation."""
    return audit.brand_variants(read_feeds(spark, data_dir, audit.CATALOGS))


def duplicate_products_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master products under different keys sharing normalized name, brand and size."""
    return audit.duplicate_descriptions(product_master_plan(spark, data_dir))


def brand_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose catalogs disagree on brand, with the brand the master kept."""
    return audit.brand_conflicts(keyed_records(build(spark, data_dir).staged_catalogs, AS_WRITTEN))


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 master brands by products, with activity, price coverage and mean best price."""
    return audit.brand_summary(product_master_plan(spark, data_dir))


def supplier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: offers, skus, codes, codes sold in store or online, case codes."""
    b = build(spark, data_dir)
    return audit.supplier_coverage(b.stg_supplier_catalog, b.feeds["pos_item"], b.feeds["ecom_catalog"])


def source_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per combination of describing catalogs, and how many are active."""
    return audit.source_combinations(keyed_records(build(spark, data_dir).staged_catalogs, AS_WRITTEN))


def completeness_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master products per category and completeness grade."""
    return audit.completeness_by_category(product_master_plan(spark, data_dir))


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change per code and channel with previous price and percentage change."""
    return audit.price_change_log(read_table(spark, data_dir, "pricing"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows far from the median of their code and channel."""
    return audit.price_outliers(read_table(spark, data_dir, "pricing"))


def price_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and rows with a valid store or web price on each month's first day."""
    return audit.price_coverage_by_month(read_table(spark, data_dir, "pricing"))


def price_variance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose store and web prices differ by more than 20 percent of the store price."""
    return audit.price_variance_alerts(product_master_plan(spark, data_dir))


def price_variance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-versus-web price gaps per category."""
    return audit.price_variance_by_category(product_master_plan(spark, data_dir))


def inactive_with_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products marked inactive that still carry a current price."""
    return audit.inactive_with_price(product_master_plan(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of current store and web prices."""
    return audit.approx_price_quantiles(build(spark, data_dir).stg_pricing)


def approx_distinct_codes_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct codes per feed."""
    return audit.approx_distinct_codes(read_feeds(spark, data_dir))


def sample_master_for_review(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """A repeatable one-percent sample of master products for steward review."""
    return audit.sample_rows(product_master_plan(spark, data_dir), 0.01, seed)


def quarantine_reason(low=0, high=10000):
    code, price = F.col("product_upc"), F.col("price")
    return (
        F.when(code.isNull() | (F.trim(code, F.lit(" ")) == ""), "missing_code")
        .when(F.col("channel").isNull(), "missing_channel")
        .when(price.isNull(), "missing_price")
        .when((price < low) | (price > high), "price_out_of_range")
        .when(F.col("valid_from").isNull(), "missing_from")
        .when(F.col("valid_to") < F.col("valid_from"), "ends_before_start")
    )


def route_price_rows(pricing: DataFrame, store: LayerStore) -> tuple[DataFrame, DataFrame]:
    """Tag each row with its first failing reason and write clean and quarantined rows.

    Every row lands in exactly one of ``bronze.clean_pricing`` and
    ``audit.quarantined_pricing``, which has its reason.
    """
    tagged = pricing.withColumn("reason", quarantine_reason())
    clean = store.write(tagged.where("reason IS NULL").drop("reason"), "bronze", "clean_pricing")
    quarantine = store.write(tagged.where("reason IS NOT NULL"), "audit", "quarantined_pricing")
    return clean, quarantine


def quarantine_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows failing validation, with the first failing reason."""
    store = LayerStore(spark, fresh_folder(spark, "quarantine_price_rows"))
    _, quarantine = route_price_rows(read_table(spark, data_dir, "pricing"), store)
    return quarantine.select(
        "product_upc", "channel", "price", "current", "valid_from", "valid_to", "received_at", "reason"
    )


def match_uncoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows without a usable code, matched to products by name, brand and size."""
    from shelfline.operators.matching import match_uncoded

    return match_uncoded(build(spark, data_dir).staged_catalogs)


def stale_catalog_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skus not exported for more than a week before their catalog's last delivery: likely delisted."""
    return audit.stale_skus(read_feeds(spark, data_dir, audit.CATALOGS))


def active_without_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active master products with no current store or web price: gaps in the price feed."""
    return audit.active_without_price(product_master_plan(spark, data_dir))
