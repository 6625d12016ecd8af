"""Spelling variants: words of a corpus that one typing slip turns into each other.

Comparing all words is out of reach, and so is listing every word that one edit
can make over a large alphabet. Here letters are first mapped to a few symbols.
Over those, the full one-edit neighbourhood of a word is short. Words whose
reduced form lies in another word's neighbourhood are candidates, because an
edit of the letters changes at most one symbol. The original strings decide.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrow import map_rows, slices
from shelfline.sources.tables import stored

#: For texts in Latin-1: A-Z as small letters, a-z and U+00C0 to U+00FF as they are, anything else as a blank.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 0xC0 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
#: Distinct words that a task counts before it passes them on.
WORDS_AT_ONCE = 200_000
SYMBOLS = 8
#: Neighbourhood members that are made at once.
KEYS_AT_ONCE = 1 << 20

_numbers = np.random.default_rng(5)
VALUES = _numbers.integers(1 << 63, size=SYMBOLS, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


def symbols(words: np.ndarray) -> np.ndarray:
    """Symbols of equally long words, a row each."""
    letters = words.view(np.uint32).reshape(len(words), -1)
    return (letters * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(SYMBOLS)


def reduced_keys(words: np.ndarray) -> np.ndarray:
    """A 64-bit number for the reduced form of each of some equally long words."""
    values = VALUES[symbols(words)]
    return (values * powers(BASE, values.shape[1])).sum(1, dtype=np.uint64)


def neighbour_keys(words: np.ndarray) -> np.ndarray:
    """The numbers of all reduced forms within one edit of each word, a row each, ascending.

    A form is numbered by the sum of its symbols' values times a power for their
    place, so an edit moves the sum of all later places up or down by one power.
    """
    values = VALUES[symbols(words)]
    n, length = values.shape
    power = powers(BASE, length + 1)
    terms = values * power[:length]
    before = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(terms, 1, dtype=np.uint64)], 1)
    whole = before[:, -1:]
    after = whole - before
    deleted = before[:, :-1] + after[:, 1:] * np.uint64(INVERSE)
    replaced = (whole - terms)[:, :, None] + power[:length, None] * VALUES
    inserted = (before + after * np.uint64(BASE))[:, :, None] + power[:, None] * VALUES
    return np.sort(np.concatenate([deleted, replaced.reshape(n, -1), inserted.reshape(n, -1)], 1), 1)


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """The words in arrays of one length each, small enough for their neighbourhoods."""
    groups: dict[int, list[str]] = {}
    for w in words:
        groups.setdefault(len(w), []).append(w)
    for length, group in groups.items():
        step = max(1, KEYS_AT_ONCE // (2 * SYMBOLS * (length + 1)))
        for start in range(0, len(group), step):
            yield np.array(group[start : start + step])


def keyed(words: DataFrame, neighbours: bool) -> DataFrame:
    """``key, word, own``: each word under its own reduced form, or also under the others within one edit of it.

    Of two forms that are in each other's neighbourhood, only the smaller number lists the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for group in by_length(part.column(0).to_pylist()):
                keys = own = reduced_keys(group)[:, None]
                if neighbours:
                    keys = neighbour_keys(group)
                listed = (np.diff(keys, axis=1, prepend=keys[:, :1] + np.uint64(1)) != 0) & (keys >= own)
                rows = np.nonzero(listed)[0]
                columns = [pa.array(keys[listed].view(np.int64)), pa.array(group.tolist()).take(pa.array(rows)), pa.array((keys == own)[listed])]
                yield pa.RecordBatch.from_arrays(columns, ["key", "word", "own"])

    return words.select("word").mapInArrow(run, "key long, word string, own boolean")


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters in Latin-1, with A-Z as small letters."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n`` of the words in all texts: runs of Latin letters, with A-Z as small letters.

    Shorter and rarer words are left out. Null and empty texts have no words.
    """

    def counted(found: Counter) -> pa.RecordBatch:
        long = [w for w in found if len(w) >= least_length]
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in long], pa.string()), pa.array([found[w] for w in long], pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                found.update(words_of(text))
            if len(found) > WORDS_AT_ONCE:
                yield counted(found)
                found.clear()
        yield counted(found)

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for every ordered pair that differs by one inserted, deleted or replaced character."""
    forms = keyed(words, False).select("key", F.col("word").alias("near"))
    pairs = keyed(words, True).join(forms, "key").where(F.levenshtein("word", "near", 1) == 1)
    pair = lambda a, b: F.struct(F.col(a).alias("word"), F.col(b).alias("near"))
    # Words with the same reduced form have listed each other already.
    return pairs.select(F.inline(F.when(F.col("own"), F.array(pair("word", "near"))).otherwise(F.array(pair("word", "near"), pair("near", "word")))))


def spelling_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (``word, n``; each word once).

    ``form`` is the near word with the largest ``n``, the smallest of several, if
    it is at least ``times`` as frequent, else null. ``root`` ends the chain of
    forms that begins at the word, or is the word itself.
    """
    words = stored(words.where("word IS NOT NULL").select("word", "n"), "spelling-words")
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(words).join(others, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    formed = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    is_form = F.col("form_n") >= times * F.col("n")
    formed = stored(
        formed.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(is_form, F.col("form_n")).alias("form_n")),
        "spelling-forms",
    )
    links = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by ``times`` along a chain, which bounds its length; every join below doubles the steps taken.
    longest = math.log(max(2, words.agg(F.max("n")).first()[0] or 0), times) + 1
    for _ in range(math.ceil(math.log2(longest))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
