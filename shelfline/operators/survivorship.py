"""Silver layer: settle one record per product across the three catalogs.

All sources are stacked into one long relation and settled by a single
``groupBy`` on the trimmed code. Each attribute takes the first source in its
priority order that holds a non-null value, and within that source the
greatest value, so a product's columns may come from different rows. The
grouping aggregates partially before the shuffle, so a code carried by a
third of all rows still reaches the reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import (
    AS_WRITTEN,
    ATTRIBUTES,
    ECOM,
    POS,
    SOURCE_COLUMNS,
    SOURCES,
    SUPPLIER,
    Preset,
    RunContext,
)
from shelfline.functions.columns import surrogate_key, trim_spaces, utc_timestamp
from shelfline.operators.identity import CODE_COLUMNS

ATTRIBUTE_TYPES = {"size_value": "double"}
_SOURCE_BIT = {POS: 1, ECOM: 2, SUPPLIER: 4}


def stack_sources(catalogs: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Bag union of staged catalogs in one layout: raw id, source tag, attributes, status.

    A source without a column for an attribute contributes null to it;
    ``keep`` names extra columns every catalog carries through.
    """
    frames = []
    for source, df in catalogs.items():
        cols = [F.col(CODE_COLUMNS[source]).alias("raw_id"), F.lit(source).alias("source_system")]
        for attr in ATTRIBUTES:
            src_col = SOURCE_COLUMNS[attr].get(source)
            typ = ATTRIBUTE_TYPES.get(attr, "string")
            cols.append((F.col(src_col) if src_col else F.lit(None)).cast(typ).alias(attr))
        status = F.col("status") if "status" in df.columns else F.lit(None).cast("string")
        cols.append(status.alias("status"))
        frames.append(df.select(*cols, *keep))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def keyed_records(catalogs: dict[str, DataFrame], preset: Preset = AS_WRITTEN, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stacked records with their natural key and whether they match it.

    Keys are the trimmed non-null raw ids, exactly the registry of
    ``product_keys``; grouping by them replaces the key join. A row matches
    only when its raw id equals its key, so padded ids add a key but no
    attributes unless the preset trims ids in staging.
    """
    recs = stack_sources(catalogs, keep).where(F.col("raw_id").isNotNull())
    recs = recs.withColumn("natural_key", trim_spaces("raw_id"))
    if preset.trim_ids:
        recs = recs.where(F.col("natural_key") != "")
    return recs.withColumn("matched", F.col("raw_id") == F.col("natural_key"))


def _source_max(attr: str, source: str) -> Column:
    cond = F.col("matched") & (F.col("source_system") == source)
    return F.max(F.when(cond, F.col(attr))).alias(f"__{attr}__{source}")


def priority_aggregates(priorities: dict[str, tuple[str, ...]]) -> list[Column]:
    """One ``max`` per attribute and listed source, restricted to matched rows."""
    return [_source_max(a, s) for a, order in priorities.items() for s in order]


def surviving_value(attr: str, order: tuple[str, ...]) -> Column:
    typ = ATTRIBUTE_TYPES.get(attr, "string")
    if not order:
        return F.lit(None).cast(typ).alias(attr)
    return F.coalesce(*[F.col(f"__{attr}__{s}") for s in order]).cast(typ).alias(attr)


def winning_source(attr: str, order: tuple[str, ...]) -> Column:
    if not order:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(F.col(f"__{attr}__{s}").isNotNull(), F.lit(s)) for s in order])


def active_flag() -> Column:
    """True if a matched POS status is set and not DISCONTINUED, or a matched web status is ACTIVE."""
    pos = (F.col("source_system") == POS) & F.col("status").isNotNull() & (F.col("status") != "DISCONTINUED")
    ecom = (F.col("source_system") == ECOM) & (F.col("status") == "ACTIVE")
    return F.coalesce(F.bool_or(F.col("matched") & (pos | ecom)), F.lit(False)).alias("is_active")


def source_mask() -> Column:
    """Bit set of contributing sources; one aggregate instead of a distinct count."""
    expr = F.when(~F.col("matched"), F.lit(0))
    for s, b in _SOURCE_BIT.items():
        expr = expr.when(F.col("source_system") == s, F.lit(b))
    return F.bit_or(expr).alias("__mask")


def settle(records: DataFrame, priorities: dict[str, tuple[str, ...]], extra: list[Column] = ()) -> DataFrame:
    """Group keyed records by natural key with the per-source maxima and extra aggregates."""
    return records.groupBy("natural_key").agg(*priority_aggregates(priorities), *extra)


def settled_products(catalogs: dict[str, DataFrame], preset: Preset = AS_WRITTEN) -> DataFrame:
    """Per natural key, all that its attributes, activity and source count are decided from."""
    return settle(
        keyed_records(catalogs, preset),
        preset.priorities,
        [active_flag(), source_mask(), F.bool_or("matched").alias("__any")],
    )


def merge_settled(settled: DataFrame) -> DataFrame:
    """One row per natural key from settled rows of separate deliveries, as if settled from all rows at once."""
    merged = [(F.bit_or(c) if c == "__mask" else F.max(c)).alias(c) for c in settled.columns if c != "natural_key"]
    return settled.groupBy("natural_key").agg(*merged)


def attribute_records(settled: DataFrame, run: RunContext, preset: Preset = AS_WRITTEN) -> DataFrame:
    """The surviving record of each settled product with audit columns."""
    pri = preset.priorities
    any_match = F.coalesce(F.col("__any"), F.lit(False))
    return settled.select(
        surrogate_key("natural_key").alias("product_key"),
        F.col("natural_key").alias("upc_gtin"),
        *[surviving_value(a, pri.get(a, ())) for a in ATTRIBUTES],
        F.col("is_active"),
        F.coalesce(F.bit_count("__mask"), F.lit(0)).cast("bigint").alias("source_count"),
        F.when(any_match, utc_timestamp(run.loaded_at)).alias("loaded_at"),
        F.when(any_match, F.lit(run.run_id)).alias("run_id"),
    )


def product_attributes(
    catalogs: dict[str, DataFrame],
    run: RunContext,
    preset: Preset = AS_WRITTEN,
) -> DataFrame:
    """One surviving record per natural key with activity flag, source count and audit columns."""
    return attribute_records(settled_products(catalogs, preset), run, preset)


def survive_configured(catalogs: dict[str, DataFrame], priorities: dict[str, tuple[str, ...]]) -> DataFrame:
    """Surviving attributes driven by a priority list per attribute."""
    grouped = settle(keyed_records(catalogs, AS_WRITTEN), priorities)
    return grouped.select(
        surrogate_key("natural_key").alias("product_key"),
        F.col("natural_key").alias("upc_gtin"),
        *[surviving_value(a, priorities.get(a, ())) for a in ATTRIBUTES],
    )


def attribute_lineage(catalogs: dict[str, DataFrame], priorities: dict[str, tuple[str, ...]]) -> DataFrame:
    """The source that supplied each surviving attribute, one row per product and attribute."""
    grouped = settle(keyed_records(catalogs, AS_WRITTEN), priorities)
    attrs = [a for a in ATTRIBUTES if a in priorities]
    wide = grouped.select(
        surrogate_key("natural_key").alias("product_key"),
        F.col("natural_key").alias("upc_gtin"),
        *[winning_source(a, priorities[a]).alias(a) for a in attrs],
    )
    return wide.unpivot(["product_key", "upc_gtin"], attrs, "attribute", "winning_source")


def priorities_from_table(rules: DataFrame, max_rules: int = len(ATTRIBUTES) * len(SOURCES)) -> dict[str, tuple[str, ...]]:
    """Read a source priority table (attribute, source_system, priority) into ordered lists.

    Repeated rules count once, with their best priority, so what reaches the
    driver is bounded by attributes x sources; more than that holds unknown
    names and is rejected.
    """
    best = rules.groupBy("attribute", "source_system").agg(F.min("priority").alias("priority"))
    rows = best.limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise ValueError(f"source priority table holds more than {max_rules} rules")
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        if r.attribute not in SOURCE_COLUMNS or r.source_system not in SOURCES:
            raise ValueError(f"unknown priority rule {r.attribute}/{r.source_system}")
        out.setdefault(r.attribute, []).append((r.priority, r.source_system))
    return {a: tuple(s for _, s in sorted(v)) for a, v in out.items()}
