"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(n: int) -> Column:
    """CRC-32 of the document id as text, modulo ``n``: a fixed fold for held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def shares(ones: int, zeros: int, rows: int, least_share: float = 0.5) -> tuple[int, int]:
    """How many of ``rows`` go to label 1 and label 0: as their numbers are, but ``least_share`` to a rarer label that has so many."""
    rows = min(rows, ones + zeros)
    least = int(rows * least_share)
    of_ones = round(rows * ones / max(1, ones + zeros))
    of_ones = min(max(of_ones, min(ones, least)), rows - min(zeros, least))
    return of_ones, rows - of_ones


@dataclass(frozen=True)
class LabelledSample:
    """``doc_id, text, label`` of some labelled documents.

    ``log_odds`` is what a model fitted on them must add to its log-odds of
    label 1, since a rare label has a larger share here than among all labels.
    """

    rows: DataFrame
    log_odds: float


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, least_share: float = 0.5) -> LabelledSample:
    """At most ``rows`` labelled documents, the same ones in every run, with enough of a rare label.

    Rows without a label or text are left out; a document with both labels
    counts as 0. The chosen ids, at most ``rows`` of them, are broadcast, so
    that the texts are not shuffled.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    n = marked.agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros")).first()
    taken = shares(n.ones, n.zeros, rows, least_share)
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = reduce(DataFrame.union, (marked.where(F.col("label") == k).orderBy(*order).limit(most) for k, most in zip((1, 0), taken, strict=True)))
    chosen = chosen.groupBy("doc_id").agg(F.min("label").alias("label"))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    both = n.ones and n.zeros
    return LabelledSample(texts, log(n.ones / n.zeros) - log(taken[0] / taken[1]) if both else 0.0)
