"""Bronze layer: one projection per feed that cleans values and tags the source.

Every function is a single ``select`` over its input: no shuffle, no
de-duplication, one output row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.config import AS_WRITTEN, CANONICAL_CHANNELS, ECOM, POS, SUPPLIER, Preset, RunContext
from shelfline.functions.columns import (
    blank_to_null,
    parse_plain_decimal,
    sentinel_to_null,
    trim_spaces,
    upper_code,
    utc_micros,
)


def _id(col: str, preset: Preset):
    c = F.col(col).cast("string")
    return trim_spaces(c) if preset.trim_ids else c


def stage_pos(raw: DataFrame, preset: Preset = AS_WRITTEN, keep: tuple[str, ...] = ()) -> DataFrame:
    """Point-of-sale items: parsed size, upper-cased unit and status, source tag."""
    return raw.select(
        F.col("pos_sku").cast("string").alias("pos_sku"),
        _id("upc", preset).alias("upc"),
        blank_to_null("name").alias("name"),
        blank_to_null("brand").alias("brand"),
        parse_plain_decimal("size").alias("size_value"),
        upper_code("size_uom").alias("size_uom"),
        blank_to_null("category").alias("category"),
        blank_to_null("subcategory").alias("subcategory"),
        sentinel_to_null("status", preset.status_sentinel).alias("status"),
        F.lit(POS).alias("source_system"),
        *keep,
    )


def stage_ecom(raw: DataFrame, preset: Preset = AS_WRITTEN, keep: tuple[str, ...] = ()) -> DataFrame:
    """Web catalog listings: net content becomes the size, plus unit, status and tag."""
    return raw.select(
        F.col("ecom_sku").cast("string").alias("ecom_sku"),
        _id("gtin", preset).alias("gtin"),
        blank_to_null("title").alias("title"),
        blank_to_null("brand").alias("brand"),
        parse_plain_decimal("net_content").alias("size_value"),
        upper_code("net_uom").alias("size_uom"),
        blank_to_null("category").alias("category"),
        sentinel_to_null("status", preset.status_sentinel).alias("status"),
        F.lit(ECOM).alias("source_system"),
        *keep,
    )


def stage_supplier(raw: DataFrame, preset: Preset = AS_WRITTEN, keep: tuple[str, ...] = ()) -> DataFrame:
    """Supplier offers: parsed case size, case unit and source tag."""
    return raw.select(
        F.col("supplier_sku").cast("string").alias("supplier_sku"),
        blank_to_null("supplier_name").alias("supplier_name"),
        _id("gtin", preset).alias("gtin"),
        blank_to_null("description").alias("description"),
        blank_to_null("brand").alias("brand"),
        parse_plain_decimal("case_size").alias("case_size"),
        sentinel_to_null("case_uom", preset.case_unit_sentinel).alias("case_uom"),
        F.lit(SUPPLIER).alias("source_system"),
        *keep,
    )


def staged_price_columns(run: RunContext, preset: Preset = AS_WRITTEN) -> list[str]:
    """The staged price relation as SQL expressions over the raw feed, which a view can keep as text."""
    known = ", ".join(f"'{c}'" for c in CANONICAL_CHANNELS)
    code = "trim(BOTH ' ' FROM CAST(product_upc AS STRING))" if preset.trim_ids else "CAST(product_upc AS STRING)"
    run_id = run.run_id.replace("\\", "\\\\").replace("'", "\\'")
    return [
        f"{code} AS upc_gtin",
        f"CASE WHEN lower(channel) IN ({known}) THEN lower(channel) ELSE channel END AS channel",
        "CAST(price AS DECIMAL(10,2)) AS price",
        "`current` AS is_current",
        "valid_from",
        "valid_to",
        f"timestamp_micros({utc_micros(run.loaded_at)}) AS loaded_at",
        f"'{run_id}' AS run_id",
    ]


def stage_pricing(raw: DataFrame, run: RunContext, preset: Preset = AS_WRITTEN) -> DataFrame:
    """Price records with canonical channel names and the run's audit columns."""
    return raw.selectExpr(*staged_price_columns(run, preset))
