"""Idempotent upsert sink for streaming aggregates.

Each micro-batch's changed rows are written to their own ``batch_id=N``
folder, replacing that folder in full, so a batch replayed after a failure
or restart rewrites the same rows instead of adding them twice. The current
table is the newest row per key across batches.

``compact`` folds everything up to the newest batch into a base folder
``_base/upto=N``; readers then take the newest base plus the batches after
it, so reading cost stays bounded however long the stream runs. Compaction
writes a new folder and removes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_PREFIX = "batch_id="
BASE_DIR = "_base"
BASE_PREFIX = "upto="


class UpsertLog:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], compact_every: int | None = None):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(self.path, f"{BATCH_PREFIX}{batch_id}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write_batch(batch, batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact()

    def _ids(self, folder: str, prefix: str) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix) and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_temporary")):
                out.append(int(name[len(prefix):]))
        return sorted(out)

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        w = Window.partitionBy(*[F.col(k) for k in self.keys]).orderBy(F.col("__version").desc())
        return rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", "__version")

    def latest(self) -> DataFrame:
        """The newest row per key (null keys included)."""
        return self._newest_per_key(self.versions())

    def versions(self) -> DataFrame:
        """The newest base and all rows of later batches, which may hold a key several times; ``__version`` tells their order."""
        bases = self._ids(os.path.join(self.path, BASE_DIR), BASE_PREFIX)
        upto = bases[-1] if bases else -1
        batches = [b for b in self._ids(self.path, BATCH_PREFIX) if b > upto]
        parts = []
        if bases:
            base = self.spark.read.parquet(os.path.join(self.path, BASE_DIR, f"{BASE_PREFIX}{upto}"))
            parts.append(base.withColumn("__version", F.lit(upto).cast("bigint")))
        if batches:
            log = self.spark.read.option("basePath", self.path).parquet(
                *[os.path.join(self.path, f"{BATCH_PREFIX}{b}") for b in batches]
            )
            parts.append(log.withColumn("__version", F.col("batch_id").cast("bigint")).drop("batch_id"))
        if not parts:
            raise FileNotFoundError(f"no batches written under {self.path}")
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def compact(self) -> int | None:
        """Write the current table as a base covering every batch so far; returns its batch id."""
        batches = self._ids(self.path, BATCH_PREFIX)
        if not batches:
            return None
        upto = batches[-1]
        current = self.latest()
        current.write.mode("overwrite").parquet(os.path.join(self.path, BASE_DIR, f"{BASE_PREFIX}{upto}"))
        return upto
