"""Layers as lasting tables and views in Spark's catalog, one schema for each layer.

Later sessions query them by name: ``SELECT * FROM main_gold.dim_product_master``.
They last as long as the catalog does, so a cluster needs a shared one, such
as a Hive metastore; the built-in default ends with the application.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: Column by which tables that are joined on product codes are dealt into buckets.
BUCKET_COLUMNS = {"s_product_attributes": "upc_gtin", "s_product_pricing": "upc_gtin"}


class NamedLayers:
    """Stores relations like ``LayerStore``, under the names ``<prefix>_<layer>.<name>``.

    A new version of a table is written to a folder of its own and then takes
    over the name, so readers see the old rows until the new ones are complete.
    Folders of earlier versions stay for sessions that still read them.
    """

    def __init__(self, spark: SparkSession, prefix: str = "main", buckets: int | None = None):
        self.spark = spark
        self.prefix = prefix
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def schema(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"`{self.schema(layer)}`.`{name}`"

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace the table in full and return a DataFrame reading what was stored."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.schema(layer)}`")
        location = self.spark.catalog.getDatabase(self.schema(layer)).locationUri
        version = uuid.uuid4().hex
        next_name = f"{name}_{version}"
        key = BUCKET_COLUMNS.get(name)
        writer = (df.repartition(self.buckets, key) if key else df).write.option("path", os.path.join(location, name, version))
        if key:
            writer = writer.bucketBy(self.buckets, key).sortBy(key)
        writer.saveAsTable(self.table(layer, next_name))
        # The table's rows lie outside of what the catalog manages: dropping and renaming only change names.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(layer, name)}")
        self.spark.sql(f"ALTER TABLE {self.table(layer, next_name)} RENAME TO {self.table(layer, name)}")
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add rows to a stored table of the same columns and return a DataFrame reading all of it."""
        df.select(self.read(layer, name).columns).write.insertInto(self.table(layer, name))
        return self.read(layer, name)

    def publish_view(self, view: str, layer: str, name: str, columns: Sequence[str] = ("*",), view_layer: str | None = None) -> DataFrame:
        """A lasting view of SQL expressions over a table; it shows new rows once the table is replaced."""
        schema = view_layer or layer
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.schema(schema)}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(schema, view)} AS SELECT {', '.join(columns)} FROM {self.table(layer, name)}")
        return self.read(schema, view)
