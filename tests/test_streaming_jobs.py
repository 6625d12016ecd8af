"""Streaming jobs on landing folders the tests fill themselves, drained file by file.

All codes and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from shelfline.sources.landing import FEED_SCHEMAS
from shelfline.streaming.sinks import UpsertLog

SCHEMA = ", ".join(f"{c} {t}" for c, t in FEED_SCHEMAS["pricing"])
TS = dt.datetime(2026, 2, 1, 9, 0, 0)


def _row(code, channel, price, current=True):
    return (code, channel, Decimal(price) if price is not None else None, current, dt.date(2026, 1, 1), None, TS)


BATCHES = [
    [_row("1", "store", "2.00"), _row("1", "ecom", "3.00"), _row(None, "store", "1.00")],
    [_row("1", "STORE", "2.50"), _row("2", "Wholesale", "9.00"), _row("3", "store", "4.00", current=False)],
    [_row("1", "store", "2.10"), _row("2", "eCom", "5.00"), _row("2", "ecom", None), _row("4", "store", "1.00", None)],
]


def _land(spark, root):
    path = os.path.join(root, "landing")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(path, f"part-{i}"))
    return path


def _stream(spark, path):
    reader = spark.readStream.schema(spark.createDataFrame([], SCHEMA).schema).option("maxFilesPerTrigger", 1)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def test_upsert_log_replay_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="log-")
    log = UpsertLog(spark, root, ["k"])
    b0 = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    b1 = spark.createDataFrame([("a", 2)], "k string, v int")
    log(b0, 0)
    log(b1, 1)
    log(b1, 1)
    got = {r.k: r.v for r in log.latest().collect()}
    assert got == {"a": 2, "b": 1}


def test_upsert_log_compaction(spark):
    root = tempfile.mkdtemp(prefix="log-")
    log = UpsertLog(spark, root, ["k"])
    log(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int"), 0)
    log(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    assert log.compact() == 1
    log(spark.createDataFrame([("b", 3)], "k string, v int"), 2)
    got = {r.k: r.v for r in log.latest().collect()}
    assert got == {"a": 2, "b": 3, None: 1}
    log(spark.createDataFrame([("b", 3)], "k string, v int"), 2)
    assert {r.k: r.v for r in log.latest().collect()} == got


def test_upsert_log_compacts_every_n_batches(spark):
    root = tempfile.mkdtemp(prefix="log-")
    log = UpsertLog(spark, root, ["k"], compact_every=2)
    for i in range(5):
        log(spark.createDataFrame([("a", i), (f"k{i}", i)], "k string, v int"), i)
    assert os.path.isdir(os.path.join(root, "_base", "upto=4"))
    got = {r.k: r.v for r in log.latest().collect()}
    assert got == {"a": 4, **{f"k{i}": i for i in range(5)}}
