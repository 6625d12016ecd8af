"""A SparkSession configured for the product master jobs.

On a cluster, pass the cluster's own builder settings; these are the
settings the jobs rely on: UTC session time, AQE with partition coalescing
and skew-join splitting, and a shuffle width sized to the data.

Broadcast joins are left to AQE alone: the static planner never
broadcasts from estimates, and AQE broadcasts a join side only when the
measured size of its shuffle output is below the adaptive threshold.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 << 20, floor: int = 8) -> int:
    """Initial shuffle width for an input size: about one target-sized partition per
    128 MB of input, which AQE then coalesces at run time; for 100 TB this gives
    roughly 800,000, so clusters usually cap it near their total task slots times
    a small factor and let AQE split skew."""
    return max(floor, -(-input_bytes // target_bytes))


def get_session(master: str | None = None, shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName("shelfline")
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
