"""Layered table storage: raw, bronze, silver and gold tables under one root.

Each table is a Parquet folder ``<root>/<layer>/<name>`` replaced in full on
every write, compressed with Zstandard. Views are published as SQL over a table's folder, so they hold
no copy and show a rebuilt table without being republished.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("raw", "bronze", "silver", "gold", "audit")


class SchemaChangeError(ValueError):
    """A replacement would change a stored table's column names, order or types."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class LayerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer}")
        return os.path.join(self.root, layer, name)

    def _folder(self, layer: str, name: str):
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def entries(self, layer: str, name: str) -> list[str]:
        """Names in the table's folder that a finished write leaves: data files, partitions or marks."""
        fs, jpath = self._folder(layer, name)
        names = [x.getPath().getName() for x in fs.listStatus(jpath)] if fs.exists(jpath) else []
        return [n for n in names if not n.startswith(("_", "."))]

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.entries(layer, name))

    def size(self, layer: str, name: str) -> int:
        """Bytes of the files in the table's folder."""
        fs, jpath = self._folder(layer, name)
        return fs.getContentSummary(jpath).getLength()

    def mark(self, layer: str, name: str, entry: str) -> None:
        """Add an empty file to a folder of marks; it appears as a whole or not at all."""
        fs, jpath = self._folder(layer, f"{name}/{entry}")
        fs.create(jpath).close()

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table in full and return a DataFrame reading what was stored."""
        w = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(layer, name))
        if partition_by and not self.exists(layer, name):  # no row, so no partition: keep the schema in an empty file
            self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(self.path(layer, name))
        return self.read(layer, name)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, column: str) -> None:
        """Replace those partitions of the table that ``df`` has rows of; it may have been read from the table."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(self.path(layer, name))

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add rows to a stored table of the same columns and return a DataFrame reading all of it."""
        df.write.mode("append").parquet(self.path(layer, name))
        return self.read(layer, name)

    def write_guarded(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace the table only if column names, order and types stay the same.

        Nullability is ignored. A refused write leaves the stored table as it was.
        """
        if self.exists(layer, name):
            stored = _shape(self.read(layer, name).schema)
            incoming = _shape(df.schema)
            if stored != incoming:
                raise SchemaChangeError(f"{layer}.{name}: stored {stored} differs from incoming {incoming}")
        return self.write(df, layer, name)

    def publish_view(self, view: str, layer: str, name: str, columns: Sequence[str] = ("*",), view_layer: str | None = None) -> DataFrame:
        """Session view of SQL expressions over a stored table: SQL text over its folder, no copy."""
        location = self.path(layer, name).replace("`", "``")
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS SELECT {', '.join(columns)} FROM parquet.`{location}`")
        return self.spark.table(view)
