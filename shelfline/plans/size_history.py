"""A lasting history of how many rows every layer holds, to notice a refresh that loses or repeats data."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.plans.refresh import ProductMasterRefresh

TABLE_SIZES = "table_sizes"


def record_sizes(job: ProductMasterRefresh, refreshed_for: date) -> None:
    """Add the row counts of all stored relations to ``audit.table_sizes``; a repeated refresh replaces its own."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count") for name, df in job.stored().items()]
    sizes = reduce(DataFrame.union, counts).withColumn("refreshed_for", F.lit(refreshed_for)).coalesce(1)
    job.store.replace_partitions(sizes, "audit", TABLE_SIZES, "refreshed_for")


def size_changes(sizes: DataFrame, most_percent: float = 20) -> DataFrame:
    """Every refresh's row counts beside those of the refresh before it.

    ``failed`` tells that a relation grew or shrank by more than ``most_percent``,
    or that an empty one got rows. The first refresh has nothing to differ from.
    """
    before = F.lag("row_count").over(Window.partitionBy("relation").orderBy("refreshed_for"))
    change = F.abs(F.col("row_count") - F.col("baseline_count"))
    return sizes.withColumn("baseline_count", before).select(
        "refreshed_for", "relation", "row_count", "baseline_count",
        F.when(F.col("baseline_count") > 0, change * 100.0 / F.col("baseline_count")).alias("variance_pct"),
        F.coalesce(change * 100 > F.col("baseline_count") * most_percent, F.lit(False)).alias("failed"),
    )


def refresh_with_sizes(job: ProductMasterRefresh, refreshed_for: date) -> DataFrame:
    """Replace every layer, record the sizes, and return this refresh's changes against the one before."""
    job.build_layers()
    record_sizes(job, refreshed_for)
    return size_changes(job.store.read("audit", TABLE_SIZES)).where(F.col("refreshed_for") == F.lit(refreshed_for))
