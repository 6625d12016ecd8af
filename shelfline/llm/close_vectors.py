"""Near-duplicate embeddings by refining a graph of neighbours.

1. Equal vectors form a class, which one of them stands for.
2. A first graph comes from sorting the vectors by the signs of their random
   projections: vectors that stand near each other are compared.
3. The graph is refined as neighbours of neighbours are likely neighbours: the
   vectors around each vector meet and are compared (NN-descent).
4. An audit compares a few vectors with all others. While too few of their links
   are found, steps 2 and 3 go on with other projections.
5. A short list that is full of links does not show all of them. Lists of linked
   vectors are therefore enlarged to all that they are connected with, and the
   links are counted there.

Links are decided by the cosine in double precision. They are counted within
tasks and never listed, so a large group of near copies costs no row a pair.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shelfline.llm.arrow import whole_groups
from shelfline.llm.near_duplicates import stars
from shelfline.operators.linking import connected_components
from shelfline.sources.tables import stored

#: Neighbours that a vector keeps while the graph is refined.
NEIGHBOURS = 6
#: Vectors that are compared with each other at once.
CHUNK = 2048
#: Sign bits by which vectors are sorted, and projections tried before the first audit.
BITS = 48
PROJECTIONS = 4
#: Vectors in an audit, the share of their links to be found, and the most audits.
AUDITED = 2048
RECALL = 0.995
AUDITS = 8


def unit_rows(vectors: pa.Array, kind: str) -> np.ndarray:
    """Vectors of one length in double precision, scaled to length 1."""
    rows = np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(len(vectors), -1).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps very large and small values from overflowing when squared
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def packed_vectors(vectors: DataFrame, column: str, kind: str) -> DataFrame:
    """``vec_id, vector``: vectors as bytes, null where they can't be compared."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, values in zip(batch.column(0), batch.column(1), strict=True):
                row = values.values.to_numpy() if vec_id.is_valid and values.is_valid and not values.values.null_count else np.zeros(0)
                # + 0 turns -0 into 0, which makes equal vectors equal bytes.
                rows.append((row + 0).astype(kind).tobytes() if np.isfinite(row).all() and row.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), column).mapInArrow(pack, "vec_id long, vector binary")


def chunks(batches: Iterator[pa.RecordBatch], rows: int = CHUNK) -> Iterator[pa.Table]:
    """Neighbouring rows with vectors of one size, at most ``rows`` of them."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> Iterator[pa.Table]:
        sizes = table["size"].to_numpy()
        edges = np.flatnonzero(np.diff(sizes, prepend=-1, append=-1))
        for start, stop in zip(edges, edges[1:]):
            yield table.slice(start, stop - start)

    for batch in batches:
        while batch.num_rows:
            room = rows - sum(b.num_rows for b in held)
            held.append(batch.slice(0, room))
            batch = batch.slice(room)
            if sum(b.num_rows for b in held) == rows:
                yield from cut(pa.Table.from_batches(held))
                held = []
    if held:
        yield from cut(pa.Table.from_batches(held))


def compare_neighbours(rows: DataFrame, kind: str, threshold: float) -> DataFrame:
    """Compare the vectors of rows that follow each other: ``node, hub, less, others``.

    ``others`` are the nearest of them, with the negative cosine in ``less``;
    ``hub`` is the first of those that the node is connected with by links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
            if len(nodes) < 2:
                continue
            units = unit_rows(table["vector"].combine_chunks().take(pa.array(first)), kind)
            cosines = units @ units.T
            np.fill_diagonal(cosines, -2)
            n, hubs = min(NEIGHBOURS, len(nodes) - 1), nodes.copy()
            linked = np.flatnonzero(cosines.max(1) >= threshold)
            for a, b in stars(len(linked), lambda i, others: cosines[linked[i], linked[others]] >= threshold):
                hubs[linked[b]] = nodes[linked[a]]
            best = np.argpartition(-cosines, n - 1, axis=1)[:, :n]
            ends = pa.array(np.arange(0, best.size + 1, n, dtype=np.int32))
            less = pa.ListArray.from_arrays(ends, pa.array(-np.take_along_axis(cosines, best, 1).ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(hubs), less, pa.ListArray.from_arrays(ends, pa.array(nodes[best].ravel()))], ["node", "hub", "less", "others"])

    return rows.select("node", "size", "vector").mapInArrow(run, "node long, hub long, less array<double>, others array<long>")


def by_projection(classes: DataFrame, kind: str, number: int) -> DataFrame:
    """The vectors sorted by the signs of random projections; equal ones stand in random order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            units = unit_rows(table["vector"].combine_chunks(), kind)
            planes = np.random.default_rng([number, units.shape[1]]).standard_normal((units.shape[1], BITS))
            signs = (units @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64))
            yield from table.append_column("signs", pa.array(signs)).to_batches()

    order = ["size", "signs", "place"]
    signed = classes.select("node", "size", "vector").mapInArrow(run, "node long, size int, vector binary, signs long")
    return signed.withColumn("place", F.xxhash64("node", F.lit(number))).repartitionByRange(*order).sortWithinPartitions(*order)


def around_each(classes: DataFrame, found: DataFrame) -> DataFrame:
    """The nearest vectors found around each vector, one after the other."""
    near = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("less", "others")))))
    lists = found.groupBy("node").agg(F.slice(near, 1, NEIGHBOURS).alias("near"))
    pairs = lists.select("node", F.explode("near.others").alias("other"))
    members = pairs.union(pairs.select("other", "node")).union(lists.select("node", "node")).toDF("around", "node").distinct()
    return members.join(classes, "node").repartition("around").sortWithinPartitions("size", "around", "node")


def audited_recall(named: DataFrame, kind: str, threshold: float, number: int) -> float:
    """Share of the links of some vectors that lead to a vector of the same component, on average; all rows are searched."""
    chosen = named.orderBy(F.xxhash64("node", F.lit(number))).select("component", "size", "vector").limit(AUDITED).toArrow()
    queries = {}
    for table in chunks(iter(chosen.sort_by("size").combine_chunks().to_batches())):
        queries[table["size"][0].as_py()] = table["component"].to_numpy(), unit_rows(table["vector"].combine_chunks(), kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            size = table["size"][0].as_py()
            if size in queries:
                components, units = queries[size]
                linked = units @ unit_rows(table["vector"].combine_chunks(), kind).T >= threshold
                same = linked & (components[:, None] == table["component"].to_numpy())
                columns = [np.full(len(units), size), np.arange(len(units)), linked.sum(1), same.sum(1)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["size", "query", "links", "found"])

    links = named.select("component", "size", "vector").mapInArrow(search, "size long, query long, links long, found long")
    # Each vector finds itself.
    total = links.groupBy("size", "query").agg((F.sum("links") - 1).alias("links"), (F.sum("found") - 1).alias("found"))
    return total.where("links > 0").agg(F.avg(F.col("found") / F.col("links"))).first()[0] or 1.0


def links_in_small(members: DataFrame, kind: str, threshold: float) -> DataFrame:
    """``node, links`` in components that fit into one comparison; a vector counts itself and its copies too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "component"):
            table = table.combine_chunks()
            cuts = np.flatnonzero(np.diff(table["component"].to_numpy(), prepend=np.nan, append=np.nan))
            links = []
            for start, stop in zip(cuts, cuts[1:]):
                part = table.slice(start, stop - start)
                units = unit_rows(part["vector"].combine_chunks(), kind)
                linked = units @ units.T >= threshold
                np.fill_diagonal(linked, True)
                links.append(linked @ part["copies"].to_numpy())
            yield pa.RecordBatch.from_arrays([table["node"].combine_chunks(), pa.array(np.concatenate(links))], ["node", "links"])

    return members.select("component", "node", "copies", "vector").repartition("component").sortWithinPartitions("component").mapInArrow(run, "node long, links long")


def links_in_large(members: DataFrame, kind: str, threshold: float, rows: int) -> DataFrame:
    """``node, links`` in components of more than ``rows`` vectors; a vector counts itself and its copies too.

    Two vectors are linked for sure if their angles to the component's mean add up
    to no more than the angle of the threshold. Vectors within half that angle are
    therefore all linked. Only the outer ones are compared with the component, in
    parts that are dealt over the tasks.
    """
    half = math.cos(math.acos(threshold) / 2) + 1e-9

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            sums = pa.table({"component": table["component"], "at": np.arange(len(table))}).group_by("component").aggregate([("at", "list")])
            units = unit_rows(table["vector"].combine_chunks(), kind)
            total = [units[at.values.to_numpy()].sum(0).tolist() for at in sums["at_list"]]
            yield pa.RecordBatch.from_arrays([sums["component"].combine_chunks(), pa.array(total, pa.list_(pa.float64()))], ["component", "total"])

    def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            means = np.stack(table["mean"].combine_chunks().flatten().to_numpy().reshape(len(table), -1))
            cosines = (unit_rows(table["vector"].combine_chunks(), kind) * means).sum(1) / np.linalg.norm(means, axis=1)
            yield from table.drop_columns("mean").append_column("inner", pa.array(cosines >= half)).to_batches()

    fields = "component long, node long, copies long, size int, vector binary"
    sums = members.select("component", "size", "vector").mapInArrow(add, "component long, total array<double>")
    means = sums.select("component", F.posexplode("total")).groupBy("component", "pos").agg(F.sum("col").alias("x")).groupBy("component").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda s: s["x"]).alias("mean")
    )
    placed = members.join(means, "component").select("component", "node", "copies", "size", "vector", "mean").mapInArrow(inner, f"{fields}, inner boolean")
    placed = stored(placed, "vectors-placed")
    sizes = placed.groupBy("component").agg(
        F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("base"), F.count_if(~F.col("inner")).alias("outside"), F.count(F.lit(1)).alias("n")
    )
    placed = placed.join(sizes, "component")
    parts = lambda n: F.ceil(F.col(n) / rows).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), parts(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), parts(n))
    outer = placed.where("NOT inner").withColumn("a", own("outside")).withColumn("b", every("n")).withColumn("role", F.lit(0))
    whole = placed.where("outside > 0").withColumn("b", own("n")).withColumn("a", every("outside")).withColumn("role", F.lit(1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            table = table.combine_chunks()
            cuts = np.flatnonzero(np.diff(table["key"].to_numpy(), prepend=np.nan, append=np.nan))
            for start, stop in zip(cuts, cuts[1:]):
                part = table.slice(start, stop - start)
                role, copies, nodes = (part[c].to_numpy() for c in ("role", "copies", "node"))
                units = unit_rows(part["vector"].combine_chunks(), kind)
                o, w = role == 0, role == 1
                linked = (units[o] @ units[w].T >= threshold) | (nodes[o][:, None] == nodes[w])
                near = w & part["inner"].to_numpy()  # outer ones are counted from their own side
                links = np.concatenate([linked @ copies[w], copies[o] @ linked[:, near[w]]])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([nodes[o], nodes[near]])), pa.array(links)], ["node", "links"])

    keyed = outer.union(whole.select(outer.columns)).select(F.xxhash64("component", "a", "b").alias("key"), "role", "node", "copies", "vector", "inner")
    compared = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "node long, links long")
    return placed.where("inner").select("node", F.col("base").alias("links")).union(compared).groupBy("node").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, column: str = "embedding", threshold: float = 0.95, group_rows: int = CHUNK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Rows are linked if the cosine of their vectors is at least ``threshold``;
    ``n_links`` counts the other rows linked with one. ``component_id`` is the
    smallest id reachable over links, and that row is ``kept``. Vectors that are
    null, zero or hold a null, infinite or undefined number are linked with
    nothing, like rows without an id and vectors of different lengths with each
    other. Repeated rows are copies. Components of more than ``group_rows``
    different vectors are counted in parts.
    """
    kind = "<f4" if isinstance(vectors.schema[column].dataType.elementType, FloatType) else "<f8"
    packed = stored(packed_vectors(vectors, column, kind), "vectors-packed")
    grouped = packed.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    classes = stored(grouped.select("node", "copies", F.length("vector").alias("size"), "vector"), "vectors-classes")
    found = None
    for audit in range(AUDITS):
        for number in range(PROJECTIONS * audit, PROJECTIONS * (audit + 1)):
            part = compare_neighbours(by_projection(classes, kind, number), kind, threshold)
            found = found.union(part) if found else part
        found = stored(found, "vectors-found")
        found = found.union(stored(compare_neighbours(around_each(classes, found), kind, threshold), "vectors-found"))
        components = connected_components(found.select(F.col("hub").alias("src"), F.col("node").alias("dst")))
        named = stored(classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "vectors-named")
        recall = audited_recall(named, kind, threshold, audit)
        if recall >= RECALL:
            break
    else:
        warnings.warn(f"only {recall:.1%} of the links of audited vectors were found", stacklevel=2)
    sized = named.join(named.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")
    links = links_in_small(sized.where(f"n BETWEEN 2 AND {group_rows}"), kind, threshold)
    large = sized.where(f"n > {group_rows}").drop("n")
    if not large.isEmpty():
        links = links.union(links_in_large(large, kind, threshold, group_rows))
    counted = named.join(links, "node", "left").select("vector", "component", (F.coalesce("links", "copies") - 1).alias("links"))
    component = F.coalesce("component", "vec_id")
    return packed.join(counted, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
