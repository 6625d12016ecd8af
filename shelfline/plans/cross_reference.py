"""What the product master tells each source system: the product behind every sku, and values its listings lack."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import blank_to_null, surrogate_key, trim_spaces
from shelfline.plans.core import build
from shelfline.plans.incremental import CATALOG_FEEDS, latest_rows
from shelfline.sources.layers import LayerStore
from shelfline.sources.tables import fresh_folder, read_feeds


def sku_codes(catalogs: dict[str, DataFrame]) -> DataFrame:
    """Every code that each sku of each source carried, with its product and when it was seen.

    Codes lose outer spaces; a missing or empty one counts as a code without a
    product. Those seen last are current. Rows are reduced to one for each sku
    and code before any window looks at them.
    """
    parts = []
    for feed, df in catalogs.items():
        source, sku, code, _ = CATALOG_FEEDS[feed]
        trimmed = F.nullif(trim_spaces(F.col(code).cast("string")), F.lit(""))
        parts.append(df.select(F.lit(source).alias("source_system"), F.col(sku).alias("sku"), trimmed.alias("upc_gtin"), "extracted_at"))
    seen = reduce(DataFrame.union, parts).groupBy("source_system", "sku", "upc_gtin").agg(
        F.min("extracted_at").alias("first_seen"), F.max("extracted_at").alias("last_seen")
    )
    newest = F.max("last_seen").over(Window.partitionBy("source_system", "sku"))
    return seen.select(
        "source_system", "sku", "upc_gtin", surrogate_key("upc_gtin").alias("product_key"), "first_seen", "last_seen",
        F.col("last_seen").eqNullSafe(newest).alias("is_current"),
    )


def source_gaps(catalogs: dict[str, DataFrame], attributes: DataFrame) -> DataFrame:
    """Names and brands that a source's newest listings lack although the product has them.

    A listing belongs to the product of exactly its code; the all-zero
    placeholder names none. Listings without a gap are dropped before the join.
    """
    parts = []
    for feed, df in catalogs.items():
        source, sku, code, name = CATALOG_FEEDS[feed]
        listed = df.select(F.col(sku).alias("sku"), F.col(code).alias("upc_gtin"), blank_to_null(name).alias("product_name"),
                           blank_to_null("brand").alias("brand"), "extracted_at")
        own = latest_rows(listed, ["sku"]).where(F.col("upc_gtin").rlike("[^0]"))
        own = own.groupBy("sku", "upc_gtin").agg(F.max("product_name").alias("own_name"), F.max("brand").alias("own_brand"))
        parts.append(own.where("own_name IS NULL OR own_brand IS NULL").withColumn("source_system", F.lit(source)))
    known = attributes.select("upc_gtin", "product_name", "brand")
    lacking = reduce(DataFrame.union, parts).join(known, "upc_gtin")
    values = F.array(
        F.when(F.col("own_name").isNull(), F.struct(F.lit("product_name").alias("attribute"), F.col("product_name").alias("value"))),
        F.when(F.col("own_brand").isNull(), F.struct(F.lit("brand").alias("attribute"), F.col("brand").alias("value"))),
    )
    return lacking.select("source_system", "sku", "upc_gtin", F.inline(values)).where("value IS NOT NULL")


def _catalogs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_feeds(spark, data_dir, tuple(CATALOG_FEEDS))


def sku_cross_reference(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The product behind every sku, now and earlier, stored as ``gold.sku_cross_reference``."""
    store = LayerStore(spark, target or fresh_folder(spark, "sku_cross_reference"))
    return store.write(sku_codes(_catalogs(spark, data_dir)), "gold", "sku_cross_reference")


def fill_source_gaps(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Corrections for each source system, stored as ``gold.source_corrections`` with a folder for each source."""
    store = LayerStore(spark, target or fresh_folder(spark, "fill_source_gaps"))
    gaps = source_gaps(_catalogs(spark, data_dir), build(spark, data_dir).s_product_attributes)
    return store.write(gaps, "gold", "source_corrections", partition_by=["source_system"]).select(gaps.columns)
