"""Mixing documents of several sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.sources.tables import stored

#: Steps that a random offset is drawn from; a power of two keeps sums with whole numbers exact.
STEPS = 1 << 20


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+")
    outside = (F.get(parts, F.lit(0)) == "").cast("int") + ((F.get(parts, F.size(parts) - 1) == "") & (F.size(parts) > 1)).cast("int")
    return (F.size(parts) - outside).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code point order, null last, take the weights in turn and
    divide ``share`` times all words by them. No target exceeds ``most`` times
    its source's size; what is cut off goes to the others by weight. That ends
    at ``least(most * size, level * weight)`` with one level for all sources,
    found with sums over sources sorted by the level at which each is full.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limited = by_source.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size"))
    everything = Window.partitionBy()  # one row a source
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / F.sum("weight").over(after))
    # The level that holds is that of the first source that does not fill up; none before it exceeds its own limit.
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    target = F.coalesce(F.least(F.col("limit"), open_level["level"] * F.col("weight")), F.col("limit"))
    return levels.select("source", "source_size", target.alias("target"))


def expected_copies(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float, seed: int) -> DataFrame:
    """``doc_id, row, size, source_size, target, copies`` for stored rows of ``doc_id, row, source, size``.

    The running sum is distributed: rows are split into ranges by source and
    size, each range counts its rows per source, and those counts (one row a
    range and source) shift the numbering within ranges.
    """
    order = [F.col("source").asc_nulls_last(), "size", "doc_id", "row"]
    ranges = stored(sizes.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "mix-ranges")
    counts = ranges.groupBy("source", "part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.withColumn("shift", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("c").join(
        source_targets(sizes, weights, share, most).alias("t"), F.expr("c.source <=> t.source")
    ).select("c.source", "c.part", "shift", "source_size", "target")
    place = F.row_number().over(Window.partitionBy("source", "part").orderBy("size", "doc_id", "row")) - 1
    numbered = ranges.withColumn("place", place).alias("d").join(
        shifts.alias("s"), F.expr("d.source <=> s.source AND d.part = s.part")
    )
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("d.source")), F.lit(STEPS)) / STEPS
    k = F.col("place") + F.col("shift")
    crossed = F.floor((k + 1) * each + offset) - F.floor(k * each + offset)
    copies = F.least(crossed, F.ceil(each)).cast("long")
    return numbered.select("d.doc_id", "d.row", "d.size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each document is taken: ``doc_id, row, size, source_size, target, copies``.

    Every document of a source is expected ``target / source_size`` times.
    Documents stand in order of source and size; the expected copies are
    summed along that order from one random offset per source, and a document
    is taken once for each whole number its share crosses. Short and long
    documents thereby contribute alike, and reruns agree.

    ``row`` numbers the input rows, so repeated ids count as documents of
    their own. Null and blank texts have size 0 and are taken like any other.
    A source without words has target 0 and gives nothing.
    """
    sizes = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "source", word_count().alias("size"))
    return expected_copies(stored(sizes, "mix-sizes"), weights, share, most, seed)


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The documents of the mix, each row repeated as often as it is taken, with their own columns."""
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"), "doc_id", "source", word_count().alias("size"))
    rows = stored(own.withColumn("row", F.monotonically_increasing_id()), "mix-documents")
    copies = expected_copies(rows.select("doc_id", "row", "source", "size"), weights, share, most, seed).where("copies > 0")
    repeated = rows.select("row", "own").join(copies.select("row", F.expr("explode(sequence(1, int(copies)))")), "row")
    return repeated.select("own.*")
