"""Raw feed tables and session-level storage locations.

The raw feeds are Parquet tables named after the feed inside one folder.
Storage for written layers and checkpoints comes from the session: the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("pos_item", "ecom_catalog", "supplier_catalog", "pricing")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_feeds(spark: SparkSession, data_dir: str, names=FEEDS) -> dict[str, DataFrame]:
    """Raw feeds by name, read lazily so Catalyst prunes columns and pushes filters."""
    return {n: read_table(spark, data_dir, n) for n in names}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints that jobs write without a target.

    It is the folder ``spark.checkpoint.dir`` names. Only a local session may
    leave it unset and then uses its warehouse folder; on a cluster that
    folder may be local to each machine, so an unset one is an error.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors and the driver share")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set below the storage root only when it is unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(storage_root(spark), "_checkpoints"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the storage root for one run of a job."""
    return os.path.join(storage_root(spark), "shelfline", purpose, uuid.uuid4().hex)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once to a new shared Parquet folder and read back.

    Cuts lineage: later jobs read the files, so a lost executor costs no
    recomputation. The written schema is passed on, which keeps empty tables readable.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
