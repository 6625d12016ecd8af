"""Linking product codes that one catalog sku carried over time.

The codes of one sku form a star around its smallest code; the connected
components of all stars group the codes of one item across re-coding.
Lineage is cut with ``checkpoint`` every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import gtin14, trim_spaces
from shelfline.sources.tables import checkpoint_root

SKU_AND_CODE = {"pos_item": ("pos", "pos_sku", "upc"), "ecom_catalog": ("ecom", "ecom_sku", "gtin"),
                "supplier_catalog": ("supplier", "supplier_sku", "gtin")}


def code_edges(catalogs: dict[str, DataFrame]) -> DataFrame:
    """Distinct (sku node, code) links; skus of different sources never share a node."""
    out = None
    for feed, df in catalogs.items():
        src, sku, code = SKU_AND_CODE[feed]
        part = df.select(
            F.struct(F.lit(src).alias("source"), F.col(sku).alias("sku")).alias("node"),
            trim_spaces(code).alias("code"),
        ).where(F.col("code").isNotNull() & (F.col("code") != ""))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an undirected graph of ``src, dst`` links.

    ``component`` is the smallest node reachable. Each round first hangs every
    node under the smallest neighbour of its neighbour, then under its own
    smallest neighbour ("large star" and "small star"), so the depth of a
    chain shrinks by a constant factor and the rounds grow with the logarithm
    of the size. It ends when the links no longer change; only their count and
    checksum reach the driver. Null ends and links to itself are ignored, so a
    node without another link has no row.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("low").alias("component")).union(links.select("low", "low")).distinct()
        seen = state
        lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
        links = links.join(lowest.withColumnRenamed("node", "low"), "low", "left").select(
            "node", F.coalesce("lowest", "low").alias("low")
        )
        lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
        links = (
            links.join(lowest, "node")
            .select(F.when(F.col("low") == F.col("lowest"), F.col("node")).otherwise(F.col("low")).alias("node"),
                    F.col("lowest").alias("low"))
            .distinct()
            .checkpoint()
        )


def identifies_item() -> Column:
    """Whether a code can be read and is not the all-zero placeholder that many unrelated items carry."""
    return F.coalesce(gtin14("code") != "0" * 14, F.lit(False))


def code_components(catalogs: dict[str, DataFrame], linking: Column | None = None) -> DataFrame:
    """One row per code: the smallest code of its component and the component's size.

    With ``linking``, a condition on ``code``, other codes link nothing and stay alone.
    """
    links = code_edges(catalogs)
    used = links if linking is None else links.where(linking)
    first = used.groupBy("node").agg(F.min("code").alias("src"))
    linked = connected_components(used.join(first, "node").select("src", F.col("code").alias("dst")))
    labels = (
        links.select("code").distinct()
        .join(linked.withColumnRenamed("node", "code"), "code", "left")
        .select("code", F.coalesce("component", "code").alias("component_id"))
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "component_id").select("code", "component_id", "component_size")
