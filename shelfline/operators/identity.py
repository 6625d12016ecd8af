"""Product identity: the registry of natural codes and their surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.config import AS_WRITTEN, ECOM, POS, SUPPLIER, Preset
from shelfline.functions.columns import surrogate_key, trim_spaces

# Raw code column of each staged (or raw) catalog, by source tag.
CODE_COLUMNS = {POS: "upc", ECOM: "gtin", SUPPLIER: "gtin"}
SKU_COLUMNS = {POS: "pos_sku", ECOM: "ecom_sku", SUPPLIER: "supplier_sku"}


def catalog_codes(catalogs: dict[str, DataFrame], with_source: bool = False) -> DataFrame:
    """Bag union of the code column of each catalog, as ``code`` (and ``source_system``)."""
    frames = []
    for source, df in catalogs.items():
        cols = [F.col(CODE_COLUMNS[source]).cast("string").alias("code")]
        if with_source:
            cols.append(F.lit(source).alias("source_system"))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def product_keys(catalogs: dict[str, DataFrame], preset: Preset = AS_WRITTEN) -> DataFrame:
    """Registry of natural keys and their MD5 surrogate keys.

    As written, distinct raw ids are taken first and trimmed afterwards, so
    ids differing only in outer spaces give identical rows and an id of
    spaces gives the key ''. The corrected preset trims first (staging did),
    drops blank ids, then de-duplicates.
    """
    codes = catalog_codes(catalogs).where(F.col("code").isNotNull())
    if preset.trim_ids:
        codes = codes.select(trim_spaces("code").alias("code")).where(F.col("code") != "")
    ids = codes.distinct()
    return ids.select(
        trim_spaces("code").alias("natural_key"),
        surrogate_key(trim_spaces("code")).alias("product_key"),
    )
