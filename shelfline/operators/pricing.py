"""Channel prices and the gold product master.

Prices are pivoted to one row per code before they meet the product
attributes, so the join is one-to-one on both sides and never fans out.
Neither side is broadcast by force: both grow with the catalog, and AQE
picks the join at run time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import STORE, WEB, RunContext
from shelfline.functions.columns import utc_timestamp

MASTER_COLUMNS = (
    "product_key", "upc_gtin", "product_name", "brand", "size_value", "size_uom", "category",
    "subcategory", "is_active", "price_store", "price_ecom", "price_variance_pct", "best_price",
    "data_quality_status", "source_count", "loaded_at", "run_id", "gold_processed_at",
)


def pivot_channel_prices(prices: DataFrame, channels: dict[str, str], key: str = "upc_gtin") -> DataFrame:
    """One row per code with the highest price per named channel (null when absent).

    ``channels`` maps output column to staged channel value. A null code is a
    group of its own.
    """
    return prices.groupBy(key).agg(
        *[F.max(F.when(F.col("channel") == ch, F.col("price"))).alias(name) for name, ch in channels.items()]
    )


def current_channel_prices(staged_pricing: DataFrame) -> DataFrame:
    """Highest current store and web price per code; dates are ignored."""
    current = staged_pricing.where(F.col("is_current"))
    return pivot_channel_prices(current, {"price_store": STORE, "price_ecom": WEB})


def product_pricing(staged_pricing: DataFrame, run: RunContext) -> DataFrame:
    """Silver price relation: current store and web price per code with audit columns."""
    return current_channel_prices(staged_pricing).select(
        "upc_gtin", "price_store", "price_ecom",
        utc_timestamp(run.loaded_at).alias("loaded_at"),
        F.lit(run.run_id).alias("run_id"),
    )


def prices_valid_on(staged_pricing: DataFrame, as_of) -> DataFrame:
    """Store and web price per code on a date, from validity ranges (ends inclusive, null end open)."""
    d = F.lit(as_of).cast("date")
    valid = staged_pricing.where(
        F.col("valid_from").isNotNull()
        & (F.col("valid_from") <= d)
        & (F.col("valid_to").isNull() | (d <= F.col("valid_to")))
    )
    return pivot_channel_prices(valid, {"price_store": STORE, "price_ecom": WEB})


def price_variance_pct(store: Column, web: Column) -> Column:
    """|store - web| / store * 100 as an unrounded double; null unless both exist and store is not 0."""
    gap = F.abs(store - web).cast("double")
    return F.when(store != 0, gap / store.cast("double") * F.lit(100.0))


def best_price(store: Column, web: Column) -> Column:
    """The lower price, the only one present, or null (``least`` skips nulls)."""
    return F.least(store, web)


def completeness_grade(name: Column, brand: Column, store: Column, web: Column) -> Column:
    """First failing rule wins: Missing Name, Missing Brand, Missing Price, else Complete."""
    return (
        F.when(name.isNull(), "Missing Name")
        .when(brand.isNull(), "Missing Brand")
        .when(store.isNull() & web.isNull(), "Missing Price")
        .otherwise("Complete")
    )


def attach_prices(attributes: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join of one-row-per-product attributes to one-row-per-code prices."""
    p = prices.select("upc_gtin", "price_store", "price_ecom")
    return attributes.join(p, "upc_gtin", "left")


def product_master(attributes: DataFrame, prices: DataFrame, run: RunContext, keep: tuple[str, ...] = ()) -> DataFrame:
    """Gold product dimension: attributes, current prices, gap, best price, grade, audit columns.

    ``keep`` names further attribute columns to carry through.
    """
    joined = attach_prices(attributes, prices)
    s, w = F.col("price_store"), F.col("price_ecom")
    return joined.select(
        "product_key", "upc_gtin", "product_name", "brand", "size_value", "size_uom", "category",
        "subcategory", "is_active", "price_store", "price_ecom",
        price_variance_pct(s, w).alias("price_variance_pct"),
        best_price(s, w).alias("best_price"),
        completeness_grade(F.col("product_name"), F.col("brand"), s, w).alias("data_quality_status"),
        "source_count", "loaded_at", "run_id",
        utc_timestamp(run.gold_at).alias("gold_processed_at"),
        *keep,
    )
