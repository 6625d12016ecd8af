"""How text filters overlap, and what each removes in whatever order they run.

Every document gets a bit for each filter it fails. Four filters look at one
text alone. The fifth finds exact copies, for which whole texts must meet. A
counting Bloom sketch decides which ones: tasks count the cells of their texts'
digests, the counts are added up, and a text with a cell that only it was
counted in has no copy anywhere. Only the others are shuffled and grouped by
their full text. The sketch grows with the table up to ``MOST_CELLS``; beyond
that more texts are shuffled, with the same result.

All orders of the filters then follow from the number of documents with each
combination of bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.arrow import map_rows, slices
from shelfline.sources.tables import stored

#: Short texts, repeated words, capitals, symbols, exact copies. The filters have bits 0 to 4 in this order.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"

#: Cells that a text is counted in, cells of the sketch for each text, and the most it ever has (128 MB as bits).
PLACES = 4
CELLS_A_TEXT = 8
MOST_CELLS = 1 << 30
#: Cells whose counts one task adds up.
SLICE = 1 << 18
#: Digests that a task counts at once.
DIGESTS_AT_ONCE = 1 << 18


def failed_alone(text: str) -> int:
    """Bits of the filters A to D that a text fails."""
    raw = text.encode()
    words = raw.split()
    fails = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 10 * len(text),
        any(c in raw for c in SYMBOLS),
    )
    return sum(fail << i for i, fail in enumerate(fails))


def cells_of(digests: np.ndarray, cells: int) -> np.ndarray:
    """The cells that each digest is counted in, all different; ``cells`` is a power of two."""
    digests = digests.view(np.uint64)
    step = digests >> np.uint64(32) | np.uint64(1)
    return (digests[:, None] + step[:, None] * np.arange(PLACES, dtype=np.uint64)) & np.uint64(cells - 1)


def repeated_cells(digests: DataFrame, cells: int) -> np.ndarray:
    """A bit for each cell: whether more than one of the digests is counted in it.

    Tasks send the numbers of the cells they counted, so the work follows the
    texts and not the size of the sketch. One bit a cell reaches the driver.
    """

    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, n = np.unique(cells_of(np.concatenate(held), cells), return_counts=True)
        part = (found // np.uint64(SLICE)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for start, stop in zip(cuts, cuts[1:]):
            low = (found[start:stop] % np.uint64(SLICE)).astype(np.uint32)
            columns = [pa.array([part[start]]), pa.array([low.tobytes()]), pa.array([(n[start:stop] > 1).tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "cells", "more"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            if sum(map(len, held)) >= DIGESTS_AT_ONCE:
                yield from counted(held)
                held = []
        if held:
            yield from counted(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, np.zeros(SLICE, np.uint8)

        def summed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now]), pa.array([np.packbits(total > 1, bitorder="little").tobytes()])], ["slice", "bits"])

        for batch in batches:
            for part, numbers, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != now:
                    if now is not None:
                        yield summed()
                    now, total = part, np.zeros(SLICE, np.uint8)
                at = np.frombuffer(numbers, np.uint32)
                total[at] = np.minimum(total[at] + 1 + np.frombuffer(more, np.uint8), 2)
        if now is not None:
            yield summed()

    partial = digests.mapInArrow(count, "slice long, cells binary, more binary")
    merged = partial.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, "slice long, bits binary")
    sketch = np.zeros((cells // SLICE, SLICE // 8), np.uint8)
    for row in merged.collect():
        sketch[row.slice] = np.frombuffer(row.bits, np.uint8)
    return sketch.ravel()


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id, part, failed`` for every row: its value of the column ``part`` and the bits of the filters it fails.

    A copy is a text that a row with a smaller id has too; a null text counts as
    an empty one. A row without an id is no copy and makes none.
    """

    def mark(doc_ids, parts, texts):
        texts = [t or "" for t in texts]
        digests = np.array([xxhash.xxh3_64_intdigest(t.encode()) for t in texts], np.uint64)
        return {"doc_id": pa.array(doc_ids, pa.int64()), "part": pa.array(parts, pa.string()), "failed": pa.array(map(failed_alone, texts), pa.int32()), "digest": digests.view(np.int64)}

    marks = stored(map_rows(docs, ["doc_id", part, "text"], mark, "doc_id long, part string, failed int, digest long"), "filter-marks")
    cells = min(MOST_CELLS, max(SLICE, 1 << (CELLS_A_TEXT * marks.count()).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(marks.select("digest"), cells))

    def may_repeat(digests: np.ndarray) -> np.ndarray:
        places = cells_of(digests, cells)
        return (sketch.value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(1)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            texts = pc.fill_null(rows.column(1), "")
            digests = np.array([xxhash.xxh3_64_intdigest(t.as_buffer()) for t in texts], np.uint64)
            columns = [rows.column(0), texts, pa.array(digests.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "digest"]).filter(pa.array(may_repeat(digests)))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield rows.append_column("may_repeat", pa.array(may_repeat(rows.column("digest").to_numpy())))

    possible = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(repeats, "doc_id long, text string, digest long")
    firsts = possible.groupBy("digest", "text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(True).alias("first")).distinct()
    marked = marks.mapInArrow(known, "doc_id long, part string, failed int, digest long, may_repeat boolean")
    copy = F.when(F.col("may_repeat") & F.col("first").isNull() & F.col("doc_id").isNotNull(), COPY).otherwise(0)
    return marked.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def filter_steps() -> Column:
    """``filter_order, step, own, before`` of every step of every order, with bits of its filter and of earlier ones."""
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = [
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(bit[f]).alias("own"), F.lit(sum(bit[x] for x in order[:i])).alias("before"))
        for order in permutations(FILTERS)
        for i, f in enumerate(order)
    ]
    return F.array(*steps)


def audit_orders(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, filter order and step with the documents it keeps, removes and wrongly removes.

    ``failed`` comes from ``failed_filters``; a null part is named by an empty
    string. Of several labels of a document any that says good or toxic counts.
    """
    of = lambda name: F.max(F.col(name) == 1).alias(name)
    marked = failed.join(labels.groupBy("doc_id").agg(of("quality"), of("toxic")), "doc_id", "left")
    counts = marked.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("quality").alias("good"), F.count_if("toxic").alias("toxic")
    )
    steps = counts.select("*", F.inline(filter_steps()))
    hit = F.col("failed").bitwiseAND(F.col("own")) != 0
    earlier = F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda condition, of, name: F.sum(F.when(condition, F.col(of)).otherwise(0)).alias(name)
    summed = steps.groupBy("part", "filter_order", "step", "own").agg(
        total(~hit & ~earlier, "n", "kept"), total(hit & ~earlier, "n", "removed"), total(hit & earlier, "n", "redundant"),
        total(F.col("failed") == F.col("own"), "n", "unique_fails"),
        total(hit & ~earlier, "good", "good_lost"), total(hit & ~earlier, "toxic", "toxic_lost"),
    )
    return summed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
