"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrow import map_rows
from shelfline.llm.sample import labelled_sample

WORD = re.compile(r"\w+")


def hashed_terms(text: str | None) -> set[int]:
    """CRC-32 values of the distinct lower-case words of a whole text and of their first five letters.

    The beginnings let inflected and compound forms share what is learned.
    """
    words = set(WORD.findall((text or "").lower()))
    words.update({w[:5] + "-" for w in words})
    return {crc32(w.encode()) for w in words}


@dataclass
class FactorizationMachine:
    """Log-odds ``bias + sum of weights + sum over term pairs of the product of their factors``."""

    terms: dict[int, int]
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def margins(self, rows: list[list[int]]) -> np.ndarray:
        """Log-odds for rows of term positions."""
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        at = np.fromiter((i for r in rows for i in r), np.int64, len(owner))
        v = self.factors[at]
        sums = np.stack([np.bincount(owner, v[:, f], len(rows)) for f in range(v.shape[1])], 1)
        own = np.bincount(owner, (v**2).sum(1), len(rows))
        return self.bias + np.bincount(owner, self.weights[at], len(rows)) + ((sums**2).sum(1) - own) / 2

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        known = self.terms
        rows = [[known[t] for t in hashed_terms(text) if t in known] for text in texts]
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30)))


def partners(owner: np.ndarray, at: np.ndarray, labels: np.ndarray, holders: np.ndarray, n_terms: int) -> np.ndarray:
    """Terms that change the share of label 1 among the rows of a holder, such as a word that is toxic only beside another.

    ``owner`` (ascending) and ``at`` give the row and the term of each entry. The
    log-likelihood ratio must be so large that chance alone brings less than one
    term over all pairs looked at.
    """
    starts = np.searchsorted(owner, np.arange(len(labels) + 1))
    held = np.flatnonzero(np.isin(at, holders))
    held = held[np.argsort(at[held], kind="stable")]
    cuts = np.searchsorted(at[held], holders), np.searchsorted(at[held], holders, "right")
    least = 2 * np.log(2.0 * max(1, len(holders)) * n_terms)
    found = np.zeros(n_terms, bool)
    for start, stop in zip(*cuts, strict=True):
        own = owner[held[start:stop]]
        share = labels[own].mean()
        if not 0 < share < 1:
            continue
        ones, zeros = (
            np.bincount(np.concatenate([at[starts[r] : starts[r + 1]] for r in own[labels[own] == label]]), minlength=n_terms) for label in (1, 0)
        )
        # Even rows of one label only cannot bring the others to that ratio.
        open_terms = np.flatnonzero(~found & (-2 * np.log(min(share, 1 - share)) * (ones + zeros) >= least))
        a, b = ones[open_terms], zeros[open_terms]
        ratio = 2 * (a * np.log(np.maximum(a, 1) / ((a + b) * share)) + b * np.log(np.maximum(b, 1) / ((a + b) * (1 - share))))
        found[open_terms[ratio >= least]] = True
    return np.flatnonzero(found)


def fit(rows: list[np.ndarray], labels: np.ndarray, least_strength: float = 15.0, n_factors: int = 4, passes: int = 40, seed: int = 5,
        log_odds: float = 0.0) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss of rows of distinct hashed terms.

    Terms are kept that stand in four rows or more and whose share of label 1
    differs from the usual one by a chi-square of ``least_strength``, and their
    ``partners``, which may look harmless alone. With no rows or one label only,
    every score is that label's share. ``log_odds`` is added for a label that the
    rows hold more often than other texts do; rows of the other one weigh more by it.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    machine = FactorizationMachine({}, np.zeros(0), np.zeros((0, n_factors)), float(np.log(share / (1 - share)) + log_odds))
    if not 0 < labels.sum() < len(labels):
        return machine
    weight = np.exp(np.maximum(0, np.where(labels == 1, log_odds, -log_odds)))
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
    terms, at, seen = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    ones = np.bincount(at[labels[owner] == 1], minlength=len(terms))
    expected = seen * labels.mean()
    kept = np.flatnonzero((seen >= 4) & ((ones - expected) ** 2 >= least_strength * expected * (1 - labels.mean())))
    single = np.zeros(len(rows), bool)  # copies are no further evidence that terms act together
    single[list({(r.tobytes(), label): i for i, (r, label) in enumerate(zip(rows, labels, strict=True))}.values())] = True
    once = single[owner]
    kept = np.union1d(kept, partners(owner[once], at[once], labels, kept, len(terms)))
    place = np.full(len(terms), -1)
    place[kept] = np.arange(len(kept))
    used = place[at] >= 0
    owner, at = owner[used], place[at][used]
    rng = np.random.default_rng(seed)
    machine.terms = {int(t): i for i, t in enumerate(terms[kept])}
    machine.weights, machine.factors = np.zeros(len(kept)), rng.normal(0, 0.05, (len(kept), n_factors))
    state = np.full(len(kept), 1e-3), np.full((len(kept), n_factors), 1e-3)
    n, bias_state = len(rows), 1e-3
    for _ in range(passes):
        v = machine.factors[at]
        sums = np.stack([np.bincount(owner, v[:, f], n) for f in range(n_factors)], 1)
        margin = machine.bias + np.bincount(owner, machine.weights[at], n) + ((sums**2).sum(1) - np.bincount(owner, (v**2).sum(1), n)) / 2
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        slope = np.bincount(at, error[owner], len(kept)) + 0.1 * machine.weights
        pairs = error[owner, None] * (sums[owner] - v)
        slopes = np.stack([np.bincount(at, pairs[:, f], len(kept)) for f in range(n_factors)], 1) + 2.0 * machine.factors
        for value, step, total in ((machine.weights, slope, state[0]), (machine.factors, slopes, state[1])):
            total += step**2
            value -= 0.3 * step / np.sqrt(total)
        bias_state += error.sum() ** 2
        machine.bias -= 0.3 * error.sum() / np.sqrt(bias_state)
    return machine


def toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> FactorizationMachine:
    """Fit on at most ``rows`` labelled documents; only their hashed terms reach the driver."""
    sample = labelled_sample(docs, labels, "toxic", rows)

    def hashed(doc_ids, texts, marks):
        found = [np.sort(np.fromiter(hashed_terms(t), np.uint32)).tobytes() for t in texts]
        return {"doc_id": pa.array(doc_ids, pa.int64()), "terms": pa.array(found, pa.binary()), "label": pa.array(marks, pa.int32())}

    found = map_rows(sample.rows, ["doc_id", "text", "label"], hashed, "doc_id long, terms binary, label int").toArrow().sort_by("doc_id")
    terms = [np.frombuffer(t.as_buffer(), np.uint32) for t in found["terms"]]
    return fit(terms, found["label"].to_numpy().astype(float), log_odds=sample.log_odds)


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, predicted`` for every row; null and empty texts get the score of a text without known words."""

    def score(doc_ids, texts):
        found = model.score(texts)
        return {"doc_id": pa.array(doc_ids, pa.int64()), "score": found, "predicted": (found >= threshold).astype("i4")}

    return map_rows(docs, ["doc_id", "text"], score, "doc_id long, score double, predicted int")


def not_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that the model does not call toxic, with their own columns."""
    model = toxicity_model(docs, labels)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(model.score(texts.tolist()))

    return docs.where(score("text") < threshold)
