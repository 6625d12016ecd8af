"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrow import map_rows, whole_groups
from shelfline.llm.tokens import encoder
from shelfline.sources.tables import stored

PIECES = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"
PACKED = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class OpenBins:
    """Open sequences by room left, in a segment tree that finds the tightest fit.

    Leaf ``r`` holds the sequences with room for ``r`` tokens; an inner node
    counts the sequences below it.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, room: int, sequence: int) -> None:
        self.bins[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` of the fullest sequence that has room for ``length``."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:  # a right child: go on above it
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            node += not self.count[node]
        room = node - self.size
        self._change(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """``(sequence, offset)`` for each length: longest first, each into the fullest sequence that takes it."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    bins, used = OpenBins(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = bins.take(lengths[i])
        if found is None:
            found, used = (capacity, used), used + 1
        room, sequence = found
        placed[i] = sequence, capacity - room
        if room > lengths[i]:
            bins.add(room - lengths[i], sequence)
    return placed


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token counts of every document, cut into pieces of ``capacity`` where it is longer.

    The first piece takes the remainder. ``copy`` tells apart rows that share a ``doc_id``.
    """
    end = end_id.to_bytes(4, "little")

    def cut(doc_ids, copies, texts):
        out = {name.split()[0]: [] for name in PIECES.split(", ")}
        for doc_id, copy, ids in zip(doc_ids, copies, encoder(tokenizer).encode(texts), strict=True):
            ids += end
            total = len(ids) // 4
            first = (total - 1) % capacity + 1
            ends = range(first, total + 1, capacity)
            for piece, stop in enumerate(ends):
                start = max(0, stop - capacity) if piece else 0
                row = doc_id, copy, piece, start, stop - start, crc32(ids[4 * start : 4 * stop])
                for column, value in zip(out.values(), row, strict=True):
                    column.append(value)
        return {k: pa.array(v, pa.int32() if k == "piece" else pa.int64()) for k, v in out.items()}

    return map_rows(docs.withColumn("copy", F.monotonically_increasing_id()), ["doc_id", "copy", "text"], cut, PIECES)


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, group_rows: int = 16_384) -> DataFrame:
    """Where every piece of every document goes: ``sequence_id`` and ``offset``.

    Pieces are dealt at random into groups of about ``group_rows`` and packed
    best-fit decreasing within each, so a sequence never spans groups and at
    most one sequence a group stays mostly empty. Null and empty texts are
    one end id. Documents that share an id are packed separately and told
    apart by ``copy``. An empty table has no pieces.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity), "token-pieces")
    groups = max(1, -(-pieces.count() // group_rows))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "bin_group"):
            for group in rows.column("bin_group").unique().to_pylist():
                own = rows.filter(pa.compute.equal(rows.column("bin_group"), group)).drop_columns("bin_group")
                placed = best_fit_decreasing(own.column("length").to_pylist(), capacity)
                own = own.append_column("sequence_id", pa.array([(group << 32) + s for s, _ in placed], pa.int64()))
                yield from own.append_column("offset", pa.array([o for _, o in placed], pa.int64())).to_batches()

    dealt = pieces.withColumn("bin_group", F.pmod(F.xxhash64("doc_id", "copy", "piece"), F.lit(groups)))
    return dealt.repartition("bin_group").sortWithinPartitions("bin_group", "doc_id", "copy", "piece").mapInArrow(pack, PACKED)
