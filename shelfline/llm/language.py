"""Language of documents from the order of their most frequent n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.arrow import map_rows, slices

#: N-grams in a profile.
PROFILE = 300
UNKNOWN = "und"
BLANK = 32


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the text's n-grams of one to three letters, in ascending order, and their counts.

    Words are lower-case runs of letters with a blank on either side; no n-gram spans two words.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    x = np.concatenate([[BLANK], np.where(letters()[points], points, BLANK), [BLANK]])
    inside = x != BLANK
    pairs = (x[:-1] << 21 | x[1:])[inside[:-1] | inside[1:]]
    triples = (x[:-2] << 42 | x[1:-1] << 21 | x[2:])[inside[1:-1]]
    return np.unique(np.concatenate([x[inside], pairs, triples]), return_counts=True)


def ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent codes first; the smaller code first among equals."""
    return codes[np.argsort(-counts, kind="stable")[:PROFILE]]


@dataclass
class Profiles:
    """Ranks of the profile n-grams for every language; ``PROFILE`` where a profile lacks one."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> Profiles:
        codes = np.unique(np.concatenate([np.zeros(0, np.int64), *grams.values()]))
        ranks = np.full((len(grams), len(codes) + 1), PROFILE)
        languages = sorted(grams)
        for row, language in zip(ranks, languages, strict=True):
            row[np.searchsorted(codes, grams[language])] = np.arange(len(grams[language]))
        return cls(languages, codes, ranks)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language whose profile is least out of place, and one minus that distance's share of the largest possible."""
        own = ranked(*gram_counts(text))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != own] = len(self.codes)
        ranks = self.ranks[:, at]
        away = np.where(ranks < PROFILE, np.abs(ranks - np.arange(len(own))), PROFILE).sum(1)
        best = int(np.argmin(away))
        return self.languages[best], float(1 - away[best] / (PROFILE * len(own)))


def language_profiles(docs: DataFrame, rows: int = 2000) -> Profiles:
    """Profiles from about ``rows`` documents of every language in ``lang``, the same ones in every run.

    Texts are counted in tasks and added up by language and n-gram; only the
    profiles, ``PROFILE`` n-grams a language, reach the driver. Rows without
    a language or text are left out.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    shares = known.groupBy("lang").count().select("lang", (F.lit(rows) / F.col("count")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # One row a language, fewer than the profiles hold, so no text is shuffled.
    chosen = known.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.Table.from_batches([batch])
            for language in texts["lang"].unique().to_pylist():
                own = texts.filter(pa.compute.equal(texts["lang"], language))["text"].to_pylist()
                codes, counts = gram_counts(" ".join(own))
                names = pa.array([language] * len(codes), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(codes), pa.array(counts)], ["lang", "code", "n"])

    counts = chosen.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    found: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect():
        found.setdefault(row.lang, []).append(row.code)
    return Profiles.of({k: np.array(v, np.int64) for k, v in found.items()})


def languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``und`` and 0 for texts without a letter."""

    def predict(doc_ids, texts):
        found = [profiles.predict(t) for t in texts]
        return {"doc_id": pa.array(doc_ids, pa.int64()), "lang_pred": pa.array([f[0] for f in found], pa.string()),
                "score": pa.array([f[1] for f in found], pa.float64())}

    return map_rows(docs, ["doc_id", "text"], predict, "doc_id long, lang_pred string, score double")
