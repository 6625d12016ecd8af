"""Attaching catalog rows without a usable code to existing products.

A row is uncoded when its code is missing, blank, all zeros (the
placeholder for items rung up without a code) or unreadable as a 8 to
14 digit code. Such rows are matched by description: the same source's
coded rows with the same normalized name, brand key, size and unit point to
products. Coded rows are first reduced to one row per description with the
number of distinct products behind it, so the match is one equi-join that
never pairs rows with each other; a description shared by several products
is reported as ambiguous rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import brand_key, gtin14, name_key, surrogate_key, trim_spaces
from shelfline.operators.identity import CODE_COLUMNS, SKU_COLUMNS

DESCRIPTION = ["source_system", "name_key", "brand_key", "size_value", "size_uom"]
OUTPUT_ROW = ["source_system", "sku", "raw_code", "name", "brand", "size_value", "size_uom"]


def described_rows(staged: dict[str, DataFrame]) -> DataFrame:
    """Catalog rows as (source, sku, raw code, name, brand, size, unit) with description keys."""
    names = {"pos": "name", "ecom": "title", "supplier": "description"}
    out = None
    for source, df in staged.items():
        size = F.col("size_value") if "size_value" in df.columns else F.lit(None).cast("double")
        unit = F.col("size_uom") if "size_uom" in df.columns else F.lit(None).cast("string")
        part = df.select(
            F.lit(source).alias("source_system"), F.col(SKU_COLUMNS[source]).alias("sku"),
            F.col(CODE_COLUMNS[source]).alias("raw_code"), F.col(names[source]).alias("name"), "brand",
            size.alias("size_value"), unit.alias("size_uom"),
        )
        out = part if out is None else out.unionByName(part)
    return out.distinct().withColumn("name_key", name_key("name")).withColumn("brand_key", brand_key("brand"))


def is_uncoded(code) -> F.Column:
    t = trim_spaces(code)
    return t.isNull() | (t == "") | t.rlike(r"^0+\z") | gtin14(code).isNull()


def match_uncoded(staged: dict[str, DataFrame]) -> DataFrame:
    rows = described_rows(staged).withColumn("__uncoded", is_uncoded(F.col("raw_code")))
    complete = F.col("name_key").isNotNull() & (F.col("name_key") != "")
    reference = rows.where(~F.col("__uncoded") & complete).select(
        *DESCRIPTION, trim_spaces("raw_code").alias("natural_key")
    ).distinct().groupBy(*DESCRIPTION).agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates"), F.min("natural_key").alias("natural_key")
    )
    uncoded = rows.where(F.col("__uncoded"))
    # Rows without a name share no description; they skip the join instead of
    # crowding one partition under a null key.
    named_rows = uncoded.where(complete)
    nameless = uncoded.where(~complete | F.col("name_key").isNull())
    cond = [named_rows[c].eqNullSafe(reference[c]) for c in DESCRIPTION]
    j = named_rows.alias("u").join(reference.alias("r"), cond, "left")
    cands = F.coalesce(F.col("r.candidates"), F.lit(0)).cast("bigint")
    status = F.when(cands == 0, "unmatched").when(cands == 1, "matched").otherwise("ambiguous")
    single = F.when(cands == 1, F.col("r.natural_key"))
    matched = j.select(
        *[F.col(f"u.{c}").alias(c) for c in OUTPUT_ROW],
        status.alias("match_status"), cands.alias("candidates"),
        surrogate_key(single).alias("product_key"), single.alias("upc_gtin"),
    )
    unnamed = nameless.select(
        *OUTPUT_ROW, F.lit("no_name").alias("match_status"), F.lit(0).cast("bigint").alias("candidates"),
        F.lit(None).cast("string").alias("product_key"), F.lit(None).cast("string").alias("upc_gtin"),
    )
    return matched.unionByName(unnamed)
