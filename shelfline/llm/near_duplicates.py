"""Near-duplicate documents: min-hash signatures find candidates, full shingle sets decide.

1. Every text becomes its set of distinct five-word shingles. Documents with
   equal sets form a class, which one of them stands for from here on.
2. A signature has ``COORDINATES`` smallest hash values. Classes are posted
   under their coordinate-value pairs. Similar sets agree in at least
   ``least_matches`` coordinates, so two of them must meet in the rarest
   ``COORDINATES - least_matches + 1`` pairs of both: only those are posted,
   and the long lists of common passages are skipped.
3. Within each posting list, classes that agree in enough coordinates are
   joined. The connected groups hold every pair that can be similar.
4. Each group compares full sets. A class is compared only with those not yet
   joined to it, so dense groups do not cost all their pairs.

The chance to miss a pair right at the threshold is below one in a billion
(from 48 percent on).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrow import map_rows, whole_groups
from shelfline.operators.linking import connected_components
from shelfline.sources.tables import stored

SHINGLE = 5
COORDINATES = 32
#: Chance to miss a pair right at the threshold.
MISSED = 1e-9
#: Classes that one task compares at once.
GROUP = 4000

_numbers = np.random.default_rng(11)
FACTORS = _numbers.integers(1 << 62, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _numbers.integers(1 << 62, size=SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """64-bit hashes of the distinct five-word shingles, ascending; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    mixed = sum(hashes[i : i + n] * PLACES[i] for i in range(SHINGLE))
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * PLACES[0])


def signature(found: np.ndarray) -> np.ndarray:
    """Coordinate-value pairs as numbers: the coordinate above 32 bits of the smallest hash."""
    least = np.full(COORDINATES, 2**32 - 1, np.uint64)
    for start in range(0, len(found), 4096):
        part = found[start : start + 4096]
        least = np.minimum(least, ((FACTORS[:, None] * part) >> np.uint64(32)).min(1))
    return (least | np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)).astype(np.int64)


def least_matches(percent: int) -> int:
    """Coordinates in which sets of that similarity agree, but for a chance below ``MISSED``.

    Under 48 percent all of them may differ more often than that.
    """
    p, below = percent / 100, 0.0
    for matches in range(COORDINATES):
        below += math.comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)
        if below >= MISSED:
            return max(1, matches)
    return COORDINATES


def stars(n: int, partners: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Connected groups of ``0..n-1`` as ``(smallest member, member)`` links.

    ``partners(i, others)`` tells which of ``others`` are linked with ``i``. Every
    member is asked once, about those not yet reached.
    """
    links, left = [], np.arange(n)
    while len(left):
        first, left = int(left[0]), left[1:]
        front = [first]
        while front and len(left):
            linked = partners(front.pop(), left)
            links += [(first, int(x)) for x in left[linked]]
            front += left[linked].tolist()
            left = left[~linked]
    return links


class SetOverlap:
    """Tells which of several hash sets are at least ``percent`` similar to one of them."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        flat, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.ends = np.cumsum(self.sizes)
        self.marks = np.zeros(len(flat), bool)
        self.percent = percent
        self.among, self.flat, self.starts = np.arange(len(sets)), self.codes, self.ends - self.sizes

    def own(self, i: int) -> np.ndarray:
        return self.codes[self.ends[i] - self.sizes[i] : self.ends[i]]

    def __call__(self, i: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) <= len(self.among):  # fewer are left: look at their hashes only
            self.among, self.flat = others, np.concatenate([self.own(j) for j in others])
            self.starts = np.cumsum(self.sizes[others]) - self.sizes[others]
        self.marks[self.own(i)] = True
        common = np.add.reduceat(self.marks[self.flat], self.starts, dtype=np.int64)
        self.marks[self.own(i)] = False
        common = common[np.searchsorted(self.among, others)]
        return 100 * common >= self.percent * (self.sizes[i] + self.sizes[others] - common)


def links_within(rows: DataFrame, group: list[str], compare: Callable[[pa.Table], Callable]) -> DataFrame:
    """``src, dst`` links of the connected groups among rows of ``group``, each handled in one task.

    ``compare`` makes the partner test from the rows' ``data`` column.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            table = table.combine_chunks()
            keys, nodes = table["key"].to_numpy(), table["node"].to_numpy()
            cuts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            src, dst = [], []
            for start, stop in zip(cuts, [*cuts[1:], len(keys)], strict=True):
                if stop - start > 1:
                    found = stars(stop - start, compare(table["data"].slice(start, stop - start)))
                    src += [nodes[start + a] for a, _ in found]
                    dst += [nodes[start + b] for _, b in found]
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    keyed = rows.select(F.xxhash64(*group).alias("key"), "node", "data")
    return keyed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(link, "src long, dst long")


def candidate_groups(classes: DataFrame, matches: int) -> DataFrame:
    """``node, component`` of classes that may be similar; ``classes`` has ``node`` and its ``signature``."""
    posts = classes.select("node", F.explode("signature").alias("pair"))
    shared = posts.groupBy("pair").count().where("count > 1")
    by_class = posts.join(shared, "pair").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("count", "pair"))).alias("pairs"))
    # Pairs that no other class has are the rarest, so they fill the prefix first.
    prefix = F.slice("pairs", F.lit(1), F.greatest(F.size("pairs") - (matches - 1), F.lit(0)))
    posted = stored(by_class.select("node", F.explode(prefix).alias("p")).select("node", "p.*"), "near-postings")

    def agree(data: pa.ChunkedArray):
        values = data.combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        return lambda i, others: (values[others] == values[i]).sum(1) >= matches

    short = posted.where(F.col("count") <= GROUP).join(classes.select("node", F.col("signature").alias("data")), "node")
    # A longer list joins all its classes unseen: groups may be too large, and full sets part them later.
    long = posted.where(F.col("count") > GROUP)
    first = long.groupBy("pair").agg(F.min("node").alias("src"))
    links = links_within(short, ["pair"], agree).union(long.join(first, "pair").select("src", F.col("node").alias("dst")))
    return connected_components(links)


def similar_classes(sets: DataFrame, percent: int, group_rows: int = GROUP) -> DataFrame:
    """``node, component`` of classes linked by similar sets; ``sets`` has ``component, node, data`` (sorted hashes).

    Groups beyond ``group_rows`` are compared in parts. Every part also holds a
    common share of the group, which ties together what is alike across parts.
    Then each class outside the group's largest component is compared with the
    whole group, part by part. No pair that could join two components is left out.
    """

    def overlap(data: pa.ChunkedArray):
        return SetOverlap([np.frombuffer(x, np.uint64) for x in data.to_pylist()], percent)

    sizes = sets.groupBy("component").count()
    sized = sets.join(sizes, "component")
    links = links_within(sized.where(F.col("count") <= group_rows), ["component"], overlap)
    if sizes.where(F.col("count") > group_rows).isEmpty():
        return links.select(F.col("dst").alias("node"), F.col("src").alias("component"))
    large = stored(sized.where(F.col("count") > group_rows), "near-large-groups")
    half = max(1, group_rows // 2)
    parts = F.ceil(F.col("count") / half).cast("long")
    part = F.pmod(F.xxhash64("node"), parts)
    common = F.pmod(F.xxhash64("node", F.lit("common")), parts) == 0
    everywhere = F.when(common, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(part))
    found = links_within(large.withColumn("part", F.explode(everywhere)), ["component", "part"], overlap)
    links = stored(links.union(found), "near-links")
    joined = connected_components(links).withColumnRenamed("component", "joined")
    state = large.join(joined, "node", "left").withColumn("joined", F.coalesce("joined", "node"))
    totals = state.groupBy("component", "joined").agg(F.count(F.lit(1)).alias("n"))
    largest = totals.groupBy("component").agg(F.max(F.struct("n", "joined"))["joined"].alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
    state = stored(state.join(largest, "component").where("outside > 0"), "near-outside")
    outer_parts = F.ceil(F.col("outside") / half).cast("long")
    zero = F.lit(0).cast("long")
    rows = state.withColumn("a", F.explode(F.sequence(zero, outer_parts - 1))).withColumn("b", F.array(part)).union(
        state.where("joined <> main").withColumn("a", F.pmod(F.xxhash64("node", F.lit("outer")), outer_parts))
        .withColumn("b", F.sequence(zero, parts - 1))
    )
    rows = rows.withColumn("b", F.explode("b")).dropDuplicates(["component", "node", "a", "b"])
    return connected_components(links.union(links_within(rows, ["component", "a", "b"], overlap)))


def near_duplicates(docs: DataFrame, percent: int = 80, group_rows: int = GROUP) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked when their sets of five-word shingles are at least
    ``percent`` similar (shared to all); ``component_id`` is the smallest id
    reachable over links, and that document is ``kept``. Texts that are null
    or without words have no shingle and are linked with nothing, like rows
    with a null id. Rows that share an id count as one document.
    """

    def sign(doc_ids, texts):
        sets = [shingles(t) for t in texts]
        return {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            "signature": pa.array([signature(s) for s in sets], pa.list_(pa.int64())),
        }

    signed = stored(map_rows(docs, ["doc_id", "text"], sign, "doc_id long, n_shingles long, set_key binary, signature array<long>"), "near-signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(
        filled.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")),
        "near-classes",
    )
    # A set of n is at most n / (n + 1) similar to any other.
    groups = candidate_groups(classes.where(100 * F.col("n") >= percent * (F.col("n") + 1)), least_matches(percent))

    def hashes(components, nodes, texts):
        sets = [shingles(t).tobytes() for t in texts]
        return {"component": pa.array(components, pa.int64()), "node": pa.array(nodes, pa.int64()), "data": pa.array(sets, pa.binary())}

    texts = docs.select(F.col("doc_id").alias("node"), "text").join(groups, "node")
    sets = stored(map_rows(texts, ["component", "node", "text"], hashes, "component long, node long, data binary").where("length(data) > 0"), "near-sets")
    linked = similar_classes(sets, percent, group_rows).groupBy("node").agg(F.min("component").alias("component"))
    named = classes.select("set_key", "node").join(linked, "node", "left").select("set_key", F.coalesce("component", "node").alias("found"))
    component = F.coalesce("found", "doc_id")
    return (
        signed.withColumn("key", F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("set_key")))
        .join(named.withColumnRenamed("set_key", "key"), "key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with its own columns."""
    kept = near_duplicates(docs, percent).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(kept, "doc_id").select(docs.columns).dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))
