"""A refresh behind quality gates: rows that fail a feed check never reach a layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline.config import FIXED_RUN_CONTEXT, RunContext
from shelfline.operators.quality import ROW_KINDS, Check, row_violation
from shelfline.plans.checks import DECLARED_CHECKS
from shelfline.plans.refresh import ProductMasterRefresh
from shelfline.sources.layers import LayerStore
from shelfline.sources.tables import FEEDS, fresh_folder, read_feeds

GATE_COUNTS = "feed string, rows long, passed long, quarantined long"


def failed_checks(checks: list[Check]) -> Column:
    """Ids of all checks that a row fails; uniqueness and other checks over several rows don't count."""
    fails = [F.when(row_violation(c), c.check_id) for c in checks if c.kind in ROW_KINDS]
    return F.filter(F.array(*fails), lambda x: x.isNotNull()) if fails else F.array().cast("array<string>")


def pass_gate(feed: DataFrame, name: str, store: LayerStore) -> tuple[DataFrame, tuple]:
    """The rows of a feed that fail no check, and its counts of all, passing and quarantined rows.

    Each row is tested once, and Spark counts the rows as they are written. The
    others are stored as ``audit.quarantine_<feed>`` with ``failed_checks``.
    """
    tested = feed.withColumn("failed_checks", failed_checks([c for c in DECLARED_CHECKS if c.relation == name]))
    counts = Observation(f"gate-{name}")
    bad = F.size("failed_checks") > 0
    tested = tested.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("held")).withColumn("held", bad.cast("int"))
    gated = store.write(tested, "audit", f"gate_{name}", partition_by=["held"])
    store.write(gated.where("held = 1").drop("held"), "audit", f"quarantine_{name}")
    n = counts.get
    return gated.where("held = 0").select(feed.columns), (name, n["rows"], n["rows"] - n["held"], n["held"])


def refresh_behind_gates(spark: SparkSession, feeds: dict[str, DataFrame], store: LayerStore, run: RunContext = FIXED_RUN_CONTEXT) -> DataFrame:
    """Rebuild all layers from the passing rows of every feed and return the master; ``audit.gate_counts`` tells what was held back."""
    gated = {name: pass_gate(feeds[name], name, store) for name in FEEDS}
    store.write(spark.createDataFrame([counts for _, counts in gated.values()], GATE_COUNTS), "audit", "gate_counts")
    ProductMasterRefresh(spark, {name: rows for name, (rows, _) in gated.items()}, store, run).build_layers()
    return store.read("gold", "dim_product_master")


def refresh_with_quality_gates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The product master from only those raw rows that pass the declared checks of their feed."""
    store = LayerStore(spark, target or fresh_folder(spark, "refresh_with_quality_gates"))
    return refresh_behind_gates(spark, read_feeds(spark, data_dir), store)
