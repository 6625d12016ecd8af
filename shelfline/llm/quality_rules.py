"""Quality rules: counts with fixed limits and a calibrated n-gram classifier."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrow import map_rows
from shelfline.llm.sample import labelled_sample

WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: Buckets for hashed words and word pairs, then for hashed character triples.
WORD_BUCKETS, TRIPLE_BUCKETS = 1 << 16, 1 << 16


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the list."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(defaultdict(itertools.count().__next__).__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(words) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(words) + ids[2:], return_inverse=True, return_counts=True)
    marked = np.zeros(len(words) + 3, np.int64)
    starts = np.flatnonzero(count[window] > 1)
    np.add.at(marked, starts, 1)
    np.add.at(marked, starts + 3, -1)
    return int((np.cumsum(marked) > 0).sum())


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a whole text; zeros for null."""
    data = (text or "").encode()
    words = data.split()
    lines = Counter(line for line in data.split(b"\n") if line.strip(WHITE))
    return (
        len(words),
        len(text or "") - (len(data) - len(data.translate(None, WHITE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        lines.total() - len(lines),
        repeated_words(words),
    )


def gram_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and their shares.

    Words, neighbouring word pairs and byte triples each have shares that add
    up to one, so scores do not depend on length. A pair of equal words falls
    into one bucket whatever the word.
    """
    data = text.encode()
    words = np.fromiter(map(crc32, data.split()), np.int64)
    pairs = np.where(words[1:] == words[:-1], 0, words[1:] * 31 + words[:-1])
    b = np.frombuffer(data, np.uint8).astype(np.int64)
    triples = (b[:-2] * 65536 + b[1:-1] * 256 + b[2:]) * 2654435761 % (1 << 32) >> 16
    found = np.concatenate([words % WORD_BUCKETS, pairs % WORD_BUCKETS, WORD_BUCKETS + triples])
    share = np.repeat([1 / max(1, len(x)) for x in (words, pairs, triples)], [len(words), len(pairs), len(triples)])
    return found, share


def text_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and the summed share of each."""
    buckets, share = gram_buckets(text)
    kept, at = np.unique(buckets, return_inverse=True)
    return kept.astype("i4"), np.bincount(at, share, len(kept)).astype("f4")


@dataclass
class GramModel:
    """Logistic regression over hashed n-grams, then a fitted line from margin to calibrated log-odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def margin(self, text: str | None) -> float:
        buckets, share = gram_buckets(text or "")
        return float((self.weights[buckets] * share).sum())

    def score(self, text: str | None) -> float:
        """Calibrated probability of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.intercept, -30, 30)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 60) -> GramModel:
    """Fit on the ``text_grams`` of four fifths of the rows by AdaGrad; calibrate on the rest by Newton's method.

    Without both labels the model gives every text the share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = GramModel(np.zeros(WORD_BUCKETS + TRIPLE_BUCKETS, np.float32), 1.0, float(np.log(share / (1 - share))))
    if not 0 < labels.sum() < len(labels):
        return model
    held = np.arange(len(texts)) % 5 == 0
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held[:] = False
    grams = list(itertools.compress(texts, ~held))
    owner = np.repeat(np.arange(len(grams)), [len(g[0]) for g in grams])
    at, value, y = np.concatenate([g[0] for g in grams]), np.concatenate([g[1] for g in grams]), labels[~held]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    weights, state = np.zeros(len(model.weights)), np.full(len(model.weights), 1e-6)
    for _ in range(passes):
        margin = np.bincount(owner, weights[at] * value, len(y))
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y)
        step = np.bincount(at, error[owner] * value, len(weights)) + 1e-4 * weights
        state += step**2
        weights -= 0.5 * step / np.sqrt(state)
    model.weights = weights.astype("f4")
    check = held if held.any() else ~held
    margins, y = np.array([(model.weights[b] * share).sum() for b, share in itertools.compress(texts, check)]), labels[check]
    x = np.stack([margins, np.ones(len(y))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        line -= np.linalg.solve(curve, x.T @ (p - y) + 1e-2 * (line - [1.0, 0.0]))
    model.slope, model.intercept = line.tolist()
    return model


def quality_model(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> GramModel:
    """Fit on at most ``rows`` labelled documents of any length; only their n-gram shares, up to 1 MB each, reach the driver."""
    sample = labelled_sample(docs, labels, "quality", rows)

    def grams(doc_ids, texts, marks):
        found = [text_grams(t) for t in texts]
        return {"doc_id": pa.array(doc_ids, pa.int64()), "buckets": pa.array([b.tobytes() for b, _ in found], pa.binary()),
                "shares": pa.array([s.tobytes() for _, s in found], pa.binary()), "label": pa.array(marks, pa.int32())}

    schema = "doc_id long, buckets binary, shares binary, label int"
    found = map_rows(sample.rows, ["doc_id", "text", "label"], grams, schema).toArrow().sort_by("doc_id")
    texts = [(np.frombuffer(b.as_buffer(), "i4"), np.frombuffer(s.as_buffer(), "f4")) for b, s in zip(found["buckets"], found["shares"], strict=True)]
    model = fit(texts, found["label"].to_numpy().astype(float))
    model.intercept += sample.log_odds
    return model


def quality_verdicts(docs: DataFrame, model: GramModel, threshold: float = 0.3) -> DataFrame:
    """Counts and verdict for every row.

    A text fails the rules with under 50 words or when repeated windows hold
    over half of its words; otherwise it is kept if its calibrated probability
    of good quality is at least ``threshold``. Null and empty texts fail.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(doc_ids, texts):
        counts = np.array([rule_counts(t) for t in texts], np.int64).reshape(len(texts), 5)
        failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
        score = np.array([model.score(t) for t in texts], float)
        return {"doc_id": pa.array(doc_ids, pa.int64()), **dict(zip(names, counts.T, strict=True)), "base_failed": failed,
                "kept": ~failed & (score >= threshold), "score": score}

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", base_failed boolean, kept boolean, score double"
    return map_rows(docs, ["doc_id", "text"], judge, schema)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that pass the rules and the classifier, with their own columns."""
    model = quality_model(docs, labels)

    @F.pandas_udf("boolean")
    def kept(texts):
        import pandas as pd

        def passes(text):
            n_words, _, _, _, n_repeated = rule_counts(text)
            fails = n_words < LEAST_WORDS or 100 * n_repeated > MOST_REPEATED_PERCENT * n_words
            return not fails and bool(model.score(text) >= threshold)

        return pd.Series([passes(t) for t in texts], dtype=bool)

    return docs.where(kept("text"))
