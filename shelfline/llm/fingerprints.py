"""Document fingerprints that tell how many paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup sketch. Each paragraph's digest
goes to one cell in each of three tables; a cell holds the number, the XOR of
the digests and the XOR of their check hashes. Subtracting two sketches leaves
only paragraphs that differ. Cells with one of them reveal its digest, which is
taken out of its other cells, and so on until all are recovered.

The tables grow with the text, in powers of two, so a larger sketch folds onto a
smaller one. If two sketches differ in more digests than they can hold, larger
ones are made for that pair.

Digests and cells are rows of DataFrames that stay in the partition of their
document; filling and peeling are aggregations over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.sources.tables import stored

TABLES = 3
#: Cells in each table of the smallest fingerprint.
LEAST_CELLS = 8
#: Steps in which digests are recovered; each looks at one table.
STEPS = 12
#: How often a pair gets larger sketches before its digests are compared themselves.
RETRIES = 2
#: Bytes from which on a line is cut further.
LONG = 128
#: Pieces of a long line, read byte by byte: each ends after one of the characters whose last byte leaves 3 when
#: divided by 8, so versions of a text are cut alike after an edit; without any, it ends after 192 bytes.
PIECE = r"(?s).{64,191}?[%s](?![\x80-\xBF])|.{1,192}" % "".join(rf"\x{c:02X}" for c in range(3, 0xC0, 8))


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the non-blank lines, long ones in pieces."""

    def pieces(p: Column) -> Column:
        return F.when(F.octet_length(p) < LONG, F.array(p)).otherwise(F.regexp_extract_all(F.decode(p.cast("binary"), "ISO-8859-1"), F.lit(PIECE), F.lit(0)))

    parts = F.filter(F.flatten(F.transform(F.split(text, r"[\n\r\x{2028}\x{2029}]"), pieces)), lambda p: F.trim(p) != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def cells_for(digests: Column) -> Column:
    """Cells in each table for so many digests: a power of two, at least as many."""
    return F.greatest(F.lit(LEAST_CELLS), F.pow(F.lit(2), F.ceil(F.log2(F.greatest(digests, F.lit(1))))).cast("int"))


def check_hash(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(1)).bitwiseAND(F.lit(0xFFFFFFFF))


def places(digest: Column) -> list[tuple[int, Column]]:
    """Each table, and the bits of a digest that give its cell there in a table of any size."""
    return [(t, F.call_function("shiftrightunsigned", digest, F.lit(20 * t)).bitwiseAND(F.lit(0xFFFFF)).cast("int")) for t in range(TABLES)]


def added(cells: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Cells with the same place added up; empty ones are dropped."""
    xor = [F.bit_xor(c).alias(c) for c in ("digest", "check")]
    return cells.groupBy(*keys, "t", "cell").agg(F.sum("n").cast("int").alias("n"), *xor, *more).where("t < 0 OR n <> 0 OR digest <> 0")


def sketches(digests: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, t, cell, n, digest, check`` of sketches with ``m`` cells in a table; ``digests`` has ``keys, n, digest``, with ``m`` among the keys."""
    at = F.array(*[F.struct(F.lit(t).alias("t"), bits.bitwiseAND(F.col("m") - 1).alias("cell")) for t, bits in places(F.col("digest"))])
    return added(digests.select(*keys, "n", "digest", check_hash(F.col("digest")).alias("check"), F.inline(at)), keys)


def peeled(difference: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, differing`` from differences of sketches: the number of digests recovered, or null if some are left.

    A digest is in one cell of a table, so a step that looks at one table finds
    it once. A row of table -1 counts what was found. Equal sketches have no row.
    """
    left = difference.withColumn("found", F.lit(0))
    row = lambda t, cell, n, digest, check, found: F.struct(
        F.lit(t).alias("t"), cell.alias("cell"), n.alias("n"), digest.alias("digest"), check.alias("check"), found.alias("found")
    )
    same, none = [F.col(c) for c in ("t", "cell", "n", "digest", "check", "found")], F.lit(0)
    for step in range(STEPS):
        table = step % TABLES
        single = (F.col("t") == table) & (F.abs("n") == 1) & (F.col("check") == check_hash(F.col("digest")))
        out = [row(t, bits.bitwiseAND(F.col("m") - 1), -F.col("n"), F.col("digest"), F.col("check"), none) for t, bits in places(F.col("digest")) if t != table]
        taken = F.array(row(-1, none, none, none.cast("long"), none.cast("long"), F.lit(1)), *out)
        moved = left.select(*keys, "m", F.inline(F.when(single, taken).otherwise(F.array(F.struct(*same)))))
        left = added(moved, [*keys, "m"], F.sum("found").cast("int").alias("found"))
    return left.groupBy(*keys).agg(F.when(F.max("t") < 0, F.sum("found")).alias("differing"))


def written(cells: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, fingerprint``: sketches as text, the cells of a table and then table, cell, number, digests and check hashes of each used cell."""
    listed = F.array_sort(F.collect_list(F.struct("t", "cell", "n", "digest", "check")))
    text = lambda c: F.concat_ws(".", c["t"], c["cell"], c["n"], F.hex(c["digest"]), F.hex(c["check"]))
    return cells.groupBy(*keys, "m").agg(listed.alias("cells")).select(*keys, F.concat_ws("-", F.col("m"), F.transform("cells", text)).alias("fingerprint"))


def read_fingerprints(texts: DataFrame, keys: list[str], column: str) -> DataFrame:
    """The cells of written fingerprints, as ``sketches`` gives them."""
    cells = texts.select(*keys, F.split(column, "-").alias("c")).select(*keys, F.get("c", F.lit(0)).cast("int").alias("m"), F.explode(F.slice("c", 2, F.size("c"))).alias("c"))
    part = lambda i: F.split_part("c", F.lit("."), F.lit(i))
    number = lambda i: F.conv(part(i), 16, -10).cast("long")
    return cells.select(*keys, "m", part(1).cast("int").alias("t"), part(2).cast("int").alias("cell"), part(3).cast("int").alias("n"), number(4).alias("digest"), number(5).alias("check"))


def pair_differences(cells: DataFrame, keys: list[str]) -> DataFrame:
    """The differences of sketches; ``cells`` has ``sign`` 1 or -1 for the two of a pair and folds onto ``least`` cells in a table."""
    folded = cells.select(*keys, F.col("least").alias("m"), "t", F.col("cell").bitwiseAND(F.col("least") - 1).alias("cell"), (F.col("n") * F.col("sign")).alias("n"), "digest", "check")
    return added(folded, [*keys, "m"])


def signed_digests(texts: DataFrame, first: str, others: list[str], larger: int) -> DataFrame:
    """``row, pair, m, n, digest``: the digests of a row's first text and, with ``n`` -1, of every other one, for sketches that hold both."""
    pairs = [
        F.struct(F.lit(i).alias("pair"), (cells_for(F.size(first) + F.size(c)) * larger).alias("m"), F.lit(n).alias("n"), F.col(of).alias("digests"))
        for i, c in enumerate(others, 1) for n, of in ((1, first), (-1, c))
    ]
    return texts.select("row", F.inline(F.array(*pairs))).select("row", "pair", "m", "n", F.explode("digests").alias("digest"))


def differing_digests(texts: DataFrame, cells: DataFrame, first: str, others: list[str]) -> DataFrame:
    """``row, pair, differing``: digests that only one of two texts has; equal texts have no row.

    The fingerprints are subtracted first. Pairs that differ in more than those
    hold get larger sketches. Digests that share all their cells even then (about
    one pair in a billion) are compared themselves.
    """
    sides = [F.struct(F.lit(i).alias("pair"), F.col(f"least_{i}").alias("least"), F.lit(1).alias("sign")) for i in range(1, len(others) + 1)]
    other = F.array(F.struct(F.col("text").alias("pair"), F.get(F.array(*[F.col(f"least_{i}") for i in range(1, len(others) + 1)]), F.col("text") - 1).alias("least"), F.lit(-1).alias("sign")))
    both = cells.select("row", "m", "t", "cell", "n", "digest", "check", F.inline(F.when(F.col("text") == 0, F.array(*sides)).otherwise(other)))
    keys = ["row", "pair"]
    found = stored(peeled(pair_differences(both, keys), keys), "fingerprints-compared")
    done, stuck = found.where("differing IS NOT NULL"), found.where("differing IS NULL").select(*keys)
    for retry in range(RETRIES):
        again = texts.join(stuck.select("row").distinct(), "row")
        digests = signed_digests(again, first, others, 4**retry).join(stuck, keys, "left_semi")
        found = stored(peeled(sketches(digests.repartition("row"), [*keys, "m"]), keys), "fingerprints-compared")
        done, stuck = done.union(found.where("differing IS NOT NULL")), found.where("differing IS NULL").select(*keys)
    exact = signed_digests(texts.join(stuck.select("row").distinct(), "row"), first, others, 1).join(stuck, keys, "left_semi")
    return done.union(exact.groupBy(*keys, "digest").agg(F.sum("n").alias("n")).groupBy(*keys).agg(F.count_if(F.col("n") != 0).cast("int")))


def compared(texts: DataFrame, first: str, others: list[str], shown: list[str]) -> DataFrame:
    """``row``, ``<column>_fingerprint`` of every column in ``shown``, and the likeness ``near_<other>`` of the first text to each other one.

    ``texts`` has ``row``, a unique number, and the texts' digests. The likeness is
    the share of their paragraphs that two texts have in common, 1 if neither has any.
    """
    columns = [first, *others]
    cells = [cells_for(F.size(c)) for c in columns]
    least = [F.least(cells[0], m).alias(f"least_{i}") for i, m in enumerate(cells) if i]
    lists = F.array(*[F.struct(F.lit(i).alias("text"), m.alias("m"), F.col(c).alias("digests")) for i, (c, m) in enumerate(zip(columns, cells))])
    digests = texts.repartition("row").select("row", *least, F.inline(lists)).select("*", F.lit(1).alias("n"), F.explode("digests").alias("digest")).drop("digests")
    own = sketches(digests, ["row", "text", "m", *(f"least_{i}" for i in range(1, len(columns)))])
    differing = differing_digests(texts, own, first, others).groupBy("row").agg(*[F.max(F.when(F.col("pair") == i, F.col("differing"))).alias(f"d_{i}") for i in range(1, len(columns))])
    prints = written(own.where(F.col("text").isin([columns.index(c) for c in shown])), ["row", "text"]).groupBy("row").agg(
        *[F.max(F.when(F.col("text") == columns.index(c), F.col("fingerprint"))).alias(f"{c}_fingerprint") for c in shown]
    )
    total = lambda c: F.size(first) + F.size(c)
    near = [F.when(total(c) == 0, 1.0).otherwise(1 - F.coalesce(f"d_{i}", F.lit(0)) / total(c)).alias(f"near_{c}") for i, c in enumerate(others, 1)]
    blank = F.lit(str(LEAST_CELLS))
    return texts.join(prints, "row", "left").join(differing, "row", "left").select("row", *[F.coalesce(f"{c}_fingerprint", blank).alias(f"{c}_fingerprint") for c in shown], *near)


def written_difference(prints: DataFrame, a: str, b: str) -> DataFrame:
    """``row, differing`` for two columns of written fingerprints: null if they differ in more digests than they hold."""
    size = lambda c: F.split_part(c, F.lit("-"), F.lit(1)).cast("int")
    sized = prints.withColumn("least", F.least(size(F.col(a)), size(F.col(b))))
    cells = [read_fingerprints(sized, ["row", "least"], c).withColumn("sign", F.lit(sign)) for c, sign in ((a, 1), (b, -1))]
    return prints.select("row").join(peeled(pair_differences(cells[0].union(cells[1]), ["row"]), ["row"]).withColumn("unequal", F.lit(True)), "row", "left").select(
        "row", F.when(F.col("unequal"), F.col("differing")).otherwise(0).alias("differing")
    )
