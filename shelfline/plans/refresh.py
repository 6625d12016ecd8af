"""The whole refresh: raw, bronze, silver and gold tables, then the checks.

The refresh is a fixed sequence of steps. Each step replaces one table in
full and later steps read only what earlier steps stored in the same run,
so a run stopped part-way is recovered by simply running again: every
table is rewritten from the raw feeds and no layer mixes rows of two runs.
With the same inputs and run context a rerun reproduces every table, every
stored failure and the report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import AS_WRITTEN, FIXED_RUN_CONTEXT, Preset, RunContext
from shelfline.operators import cleanse, identity, pricing, survivorship
from shelfline.operators.quality import CheckFailed, failing_checks, failure_rows, failures_by_value, report_from_failures
from shelfline.plans.checks import DECLARED_CHECKS, check_report
from shelfline.plans.core import build
from shelfline.sources.layers import LayerStore
from shelfline.sources.named import NamedLayers
from shelfline.sources.tables import FEEDS, fresh_folder, read_feeds, stored

STRICT = "strict"
REPORT_ONLY = "report_only"

#: Layer and name of every stored table.
STORED_TABLES = [
    *(("raw", f) for f in FEEDS),
    ("bronze", "stg_pos_item"), ("bronze", "stg_ecom_catalog"), ("bronze", "stg_supplier_catalog"),
    ("silver", "s_product_keys"), ("silver", "s_product_attributes"), ("silver", "s_product_pricing"),
    ("gold", "dim_product_master"),
]


@dataclass(frozen=True)
class Step:
    """One relation of the refresh: its ``layer.name``, the relations it is built from, and how."""

    name: str
    reads: tuple[str, ...]
    action: Callable[[], object]


class ProductMasterRefresh:
    """Rebuilds every layer of the product master into a ``LayerStore`` or ``NamedLayers``."""

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame], store: LayerStore | NamedLayers,
                 run: RunContext = FIXED_RUN_CONTEXT, preset: Preset = AS_WRITTEN):
        self.spark = spark
        self.feeds = feeds
        self.store = store
        self.run = run
        self.preset = preset

    def stored(self) -> dict[str, DataFrame]:
        """All relations as stored, by name."""
        found = {name: self.store.read(layer, name) for layer, name in STORED_TABLES}
        return {**found, "stg_pricing": self.publish_prices(), "v_product_master": self.publish_master()}

    def publish_prices(self) -> DataFrame:
        """Bronze prices are a view over the raw price table, not a copy."""
        columns = cleanse.staged_price_columns(self.run, self.preset)
        return self.store.publish_view("stg_pricing", "raw", "pricing", columns, "bronze")

    def publish_master(self) -> DataFrame:
        return self.store.publish_view("v_product_master", "gold", "dim_product_master")

    def _staged_catalogs(self) -> dict[str, DataFrame]:
        s = self.store
        return {
            "pos": s.read("bronze", "stg_pos_item"),
            "ecom": s.read("bronze", "stg_ecom_catalog"),
            "supplier": s.read("bronze", "stg_supplier_catalog"),
        }

    def steps(self) -> Iterator[Step]:
        """Every relation, each after those it reads."""
        s, run, preset = self.store, self.run, self.preset

        def table(name: str, reads: tuple[str, ...], build: Callable[[], DataFrame]) -> Step:
            return Step(name, reads, lambda: s.write(build(), *name.split(".")))

        for f in FEEDS:
            yield table(f"raw.{f}", (), lambda f=f: self.feeds[f])
        stages = {"pos_item": cleanse.stage_pos, "ecom_catalog": cleanse.stage_ecom, "supplier_catalog": cleanse.stage_supplier}
        for f, stage in stages.items():
            yield table(f"bronze.stg_{f}", (f"raw.{f}",), lambda f=f, stage=stage: stage(s.read("raw", f), preset))
        yield Step("bronze.stg_pricing", ("raw.pricing",), self.publish_prices)
        staged = tuple(f"bronze.stg_{f}" for f in stages)
        yield table("silver.s_product_keys", staged, lambda: identity.product_keys(self._staged_catalogs(), preset))
        yield table("silver.s_product_attributes", staged,
                    lambda: survivorship.product_attributes(self._staged_catalogs(), run, preset))
        yield table("silver.s_product_pricing", ("bronze.stg_pricing",), lambda: pricing.product_pricing(self.publish_prices(), run))
        yield table("gold.dim_product_master", ("silver.s_product_attributes", "silver.s_product_pricing"),
                    lambda: pricing.product_master(s.read("silver", "s_product_attributes"), s.read("silver", "s_product_pricing"), run))
        yield Step("gold.v_product_master", ("gold.dim_product_master",), self.publish_master)

    def derived_steps(self, changed: str) -> list[Step]:
        """The steps whose relations are built from a changed relation, directly or through others."""
        reached, found = {changed}, []
        for step in self.steps():
            if reached & set(step.reads):
                reached.add(step.name)
                found.append(step)
        return found

    def store_failures(self) -> DataFrame:
        """Replace all stored failures with this run's offending rows, partitioned by check."""
        relations = self.stored()
        rows = failure_rows(relations, failing_checks(self.spark, relations, DECLARED_CHECKS))
        return self.store.write(rows, "audit", "check_failures", partition_by=["check_id"])

    def write_report(self) -> DataFrame:
        stored = self.store.read("audit", "check_failures")
        report = report_from_failures(self.spark, stored, DECLARED_CHECKS)
        return self.store.write(report.coalesce(1), "audit", "check_report")

    def build_layers(self, until: str | None = None) -> None:
        """Write every relation in order; ``until`` stops after the named one (a partial run)."""
        for step in self.steps():
            step.action()
            if step.name == until:
                return

    def execute(self, mode: str = STRICT) -> DataFrame:
        """Write every relation, store the rows that fail a check and return the report."""
        self.build_layers()
        self.store_failures()
        report = self.write_report()
        if mode == STRICT:
            failed = report.where("NOT passed").select("check_id").collect()  # at most one row a declared check
            if failed:
                raise CheckFailed("failed checks: " + ", ".join(r.check_id for r in failed))
        return report


def refresh_product_master(spark: SparkSession, data_dir: str, target: str | None = None,
                           run: RunContext = FIXED_RUN_CONTEXT, mode: str = REPORT_ONLY) -> DataFrame:
    """Rebuild all layers from the feeds in ``data_dir`` and return the check report."""
    store = LayerStore(spark, target or fresh_folder(spark, "refresh_product_master"))
    return ProductMasterRefresh(spark, read_feeds(spark, data_dir), store, run).execute(mode)


def store_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers, store every failing check's offending rows and return them as stored."""
    store = LayerStore(spark, fresh_folder(spark, "store_check_failures"))
    job = ProductMasterRefresh(spark, read_feeds(spark, data_dir), store)
    job.execute(REPORT_ONLY)
    return store.read("audit", "check_failures")


def check_failures_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing checks with each offending value and the stored rows it affects, for data stewards."""
    store = LayerStore(spark, fresh_folder(spark, "check_failures_summary"))
    job = ProductMasterRefresh(spark, read_feeds(spark, data_dir), store)
    return failures_by_value(job.execute(REPORT_ONLY), store.read("audit", "check_failures"))


def publish_named_layers(spark: SparkSession, data_dir: str, prefix: str = "main", run: RunContext = FIXED_RUN_CONTEXT) -> DataFrame:
    """Store every layer under lasting names and count what a later session reads by them."""
    ProductMasterRefresh(spark, read_feeds(spark, data_dir), NamedLayers(spark, prefix), run).build_layers()
    later = NamedLayers(spark.newSession(), prefix)
    views = [("bronze", "stg_pricing"), ("gold", "v_product_master")]
    counts = [
        later.read(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(later.schema(layer)).alias("schema_name"), F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count"
        )
        for kind, relations in (("table", STORED_TABLES), ("view", views)) for layer, name in relations
    ]
    return reduce(DataFrame.union, counts)


def run_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared checks over the raw feeds and the layers built from them.

    The derived layers (keys, attributes, prices, master) are each read by
    several checks, so they are built once and stored; a check then reads only
    the columns it needs. Raw feeds and staging projections stay lazy scans.
    The master also stands for its view.
    """
    b = build(spark, data_dir)
    rel = b.relations()
    for name in ("s_product_keys", "s_product_attributes", "s_product_pricing"):
        rel[name] = stored(rel[name], "check-suite")
    master = pricing.product_master(rel["s_product_attributes"], rel["s_product_pricing"], b.run)
    rel["dim_product_master"] = rel["v_product_master"] = stored(master, "check-suite")
    return check_report(spark, rel)
