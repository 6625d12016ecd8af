"""Prices of each product over time, from validity ranges.

Ranges are first reduced to one row for each product and pair of dates, which
bounds a product by the calendar, however many price rows it has. A sweep then
goes through a product's ranges by their first day and keeps the open ones with
the highest price on top. Rows stream through it, so no product is held whole
and no row a day arises.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.config import STORE, WEB
from shelfline.functions.columns import surrogate_key

#: End of a range that stays open.
FOREVER = 2**31 - 1
ROWS_AT_ONCE = 20_000

Range = tuple[int, int, int | None, int | None]


def highest_runs(ranges: Iterable[Range]) -> Iterator[Range]:
    """Runs of days with the same two prices, as ``(first day, last day, price, price)``.

    ``ranges`` has the same form and ascends by first day. On each day the
    highest price of every range that holds it counts; days without any are left out.
    """
    heaps: tuple[list, list] = ([], [])
    run = None
    day = 0

    def until(stop: int) -> Iterator[Range]:
        """The stretches from ``day`` to before ``stop`` between which a price may change."""
        nonlocal day
        while day < stop:
            for heap in heaps:
                while heap and heap[0][1] < day:
                    heappop(heap)
            if not any(heaps):
                break
            last = min([stop - 1, *(heap[0][1] for heap in heaps if heap)])
            yield day, last, *(-heap[0][0] if heap else None for heap in heaps)
            day = last + 1
        day = stop

    def stretches() -> Iterator[Range]:
        for first, last, *prices in ranges:
            yield from until(first)
            for heap, price in zip(heaps, prices, strict=True):
                if price is not None:
                    heappush(heap, (-price, last))
        yield from until(FOREVER + 1)

    for first, last, *prices in stretches():
        if run and run[1] + 1 == first and run[2:] == prices:
            run[1] = last
        else:
            if run:
                yield tuple(run)
            run = [first, last, *prices]
    if run:
        yield tuple(run)


def price_history(staged_pricing: DataFrame, keys: DataFrame) -> DataFrame:
    """Store and web price of every product in ``keys``, one row for each run of days on which neither changes.

    The highest price valid on a day counts, whatever the current flag says.
    ``valid_to`` is null for a run that never ends. Rows without a first day or
    price, or that end before they start, never apply.
    """
    price = lambda channel: F.max(F.when(F.col("channel") == channel, (F.col("price") * 100).cast("long")))
    ranges = staged_pricing.where("price IS NOT NULL AND valid_from <= coalesce(valid_to, valid_from)").where(F.col("channel").isin(STORE, WEB)).groupBy(
        F.col("upc_gtin").alias("code"), F.unix_date("valid_from").alias("first"), F.coalesce(F.unix_date("valid_to"), F.lit(FOREVER)).alias("last")
    ).agg(price(STORE).alias("store"), price(WEB).alias("web"))
    known = keys.select(F.col("natural_key").alias("code")).distinct()

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["code", "first", "last", "store", "web"]
        types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out = []
        for code, own in groupby(rows, itemgetter(0)):
            for run in highest_runs(r[1:] for r in own):
                out.append((code, *run))
                if len(out) == ROWS_AT_ONCE:
                    yield batch(out)
                    out = []
        if out:
            yield batch(out)

    swept = (
        ranges.join(known, "code", "left_semi").repartition("code").sortWithinPartitions("code", "first")
        .mapInArrow(sweep, "code string, first int, last int, store long, web long")
    )
    money = lambda c: (F.col(c).cast("decimal(20,0)") / 100).cast("decimal(10,2)")
    return swept.select(
        surrogate_key("code").alias("product_key"), F.col("code").alias("upc_gtin"), F.date_from_unix_date("first").alias("valid_from"),
        F.when(F.col("last") != FOREVER, F.date_from_unix_date("last")).alias("valid_to"),
        money("store").alias("price_store"), money("web").alias("price_ecom"),
    )
