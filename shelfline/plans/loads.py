"""Jobs that load landing CSV files into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.landing import infer_types, load_feed_csv, read_by_header, with_types
from shelfline.sources.layers import LayerStore

COLUMN_TYPES = "feed string, column_name string, declared_type string, inferred_type string, column_type string, filled bigint"


def load_raw_feed(spark: SparkSession, landing_path: str, feed: str, store: LayerStore, multi_line: bool = False) -> DataFrame:
    """Read a feed's landing files and replace its raw table in full; returns the stored rows."""
    return store.write(load_feed_csv(spark, landing_path, feed, multi_line), "raw", feed)


def load_partly_declared(spark: SparkSession, landing_paths: dict[str, str], declared: dict[str, dict[str, str]],
                         store: LayerStore, multi_line: bool = True) -> DataFrame:
    """Replace the raw table of every feed, with the types of undeclared columns inferred; returns each column's types.

    ``declared`` gives the types of some columns of each feed; every file must
    have these. The files are read twice: for the types, then for the rows.
    Quoted line breaks are allowed, so one task reads a whole file; turn
    ``multi_line`` off for feeds of few large files without them.
    """
    report = []
    for feed, path in landing_paths.items():
        own = declared.get(feed, {})
        texts = read_by_header(spark, path, dict.fromkeys(own, "string"), tuple(own), multi_line)
        found = infer_types(texts)
        types = {name: own.get(name, column.type) for name, column in found.items()}
        store.write(with_types(texts, types), "raw", feed)
        report += [(feed, name, own.get(name), column.type, types[name], column.filled) for name, column in found.items()]
    return store.write(spark.createDataFrame(report, COLUMN_TYPES).coalesce(1), "audit", "column_types")
