"""Document quality from a conditional random field over lines.

Every line is good or bad. The odds depend on signs of the line and its two
neighbours, and on the label of the line before. A document's quality is the
probability of "good", averaged over its lines by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.arrow import map_rows
from shelfline.llm.sample import labelled_sample

SIGNS = 9
#: Lines that a chain has at most while learning; longer documents are learned from as several chains.
CHAIN_LINES = 400


def character_classes() -> np.ndarray:
    """For each byte one of: 0 other, 1 upper case, 2 digit, 3 symbol, 4 bar or exclamation mark."""
    kinds = np.zeros(256, np.uint8)
    for kind, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@[\\]^_`{}~", b"|!"), 1):
        kinds[list(members)] = kind
    return kinds


CLASSES = character_classes()


def line_signs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Signs of each line, with those of the lines before and after, and the line lengths in bytes."""
    data = (text or "").encode()
    lines = data.split(b"\n")
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    signs = np.zeros((len(lines) + 2, SIGNS))
    own = signs[1:-1]
    ends = np.cumsum(length + 1)
    kinds = CLASSES[np.frombuffer(data + b"\n", np.uint8)]
    for kind in range(1, 5):
        total = np.concatenate([[0], np.cumsum(kinds == kind)])
        own[:, kind - 1] = (total[ends] - total[ends - length - 1]) / np.maximum(length, 1)
    seen: set[bytes] = set()
    for i, line in enumerate(lines):
        words = line.split()
        n = len(words)
        own[i, 4:] = n == 0, n < 5, n > 8 and 1 - len(set(words)) / n, n > 1 and words[0] == words[1], n > 0 and line in seen
        seen.add(line)
    own[:, :4] = np.minimum(own[:, :4] * 4, 1)
    return np.hstack([np.ones((len(lines), 1)), own, signs[:-2], signs[2:]]), length


@dataclass
class LineField:
    """``emission`` gives the log-odds of "good"; ``transition[i, j]`` the log-potential of label j after i."""

    emission: np.ndarray
    transition: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def marginals(self, signs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected number of each transition.

        Documents follow one another in ``signs``; ``counts`` has their lines.
        Forward and backward passes take one line of every document at a time.
        """
        odds = np.clip((signs * self.emission).sum(1), -30, 30)
        local = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], 1)
        step = np.exp(np.clip(self.transition, -20, 20))
        order = np.argsort(-counts, kind="stable")
        starts = (np.cumsum(counts) - counts)[order]
        going = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")  # documents with a line there
        forward, backward = local.copy(), np.ones_like(local)
        for t, n in enumerate(going):
            at = starts[:n] + t
            if t:
                last = forward[at - 1]
                forward[at] *= last[:, :1] * step[0] + last[:, 1:] * step[1]
            forward[at] /= forward[at].sum(1, keepdims=True)
        for t in range(len(going) - 1, 0, -1):
            at = starts[: going[t]] + t
            ahead = local[at] * backward[at]
            found = ahead[:, :1] * step[:, 0] + ahead[:, 1:] * step[:, 1]
            backward[at - 1] = found / found.sum(1, keepdims=True)
        both = forward * backward
        follows = np.ones(len(signs), bool)
        follows[np.sort(starts)] = False
        later = np.flatnonzero(follows)
        pairs = forward[later - 1][:, :, None] * step * (local[later] * backward[later])[:, None, :]
        return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)

    def quality(self, texts: list[str | None]) -> np.ndarray:
        """Length-weighted share of good lines of each text, before calibration."""
        return self.document_quality([line_signs(t) for t in texts])

    def document_quality(self, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The same from the ``line_signs`` of each text."""
        counts = np.array([len(length) for _, length in found], np.int64)
        if not len(counts):
            return np.zeros(0)
        good, _ = self.marginals(np.concatenate([s for s, _ in found]), counts)
        weight = np.concatenate([length for _, length in found]) + 1
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality of each text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.quality(texts) + self.intercept, -30, 30)))


def chains(counts: np.ndarray) -> np.ndarray:
    """Lengths of the chains that documents with so many lines are cut into."""
    return np.concatenate([np.diff([*range(0, n, CHAIN_LINES), n]) for n in counts.tolist()])


def fit(found: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 4, passes: int = 60) -> LineField:
    """Fit on the ``line_signs`` of documents with a label each.

    All lines of good documents are good. Lines of bad ones begin as bad; after
    each round those that the field calls good change sides, except the worst
    line of each document. The field follows the gradient of the sequence
    likelihood by AdaGrad. Without both labels every text gets the share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    width = 1 + 3 * SIGNS
    field = LineField(np.zeros(width), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    if not 0 < labels.sum() < len(labels):
        return field
    counts = np.array([len(length) for _, length in found])
    signs, starts, parts = np.concatenate([s for s, _ in found]), np.cumsum(counts) - counts, chains(counts)
    bad_document = np.repeat(labels == 0, counts)
    truth = (~bad_document).astype(float)
    follows = np.ones(len(signs), bool)
    follows[np.cumsum(parts) - parts] = False
    later = np.flatnonzero(follows)
    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[later - 1].astype(int), truth[later].astype(int)), 1)
        weights, steps = np.full(width, 1e-3), np.full((2, 2), 1e-3)
        for _ in range(passes):
            good, pairs = field.marginals(signs, parts)
            slope = ((good - truth)[:, None] * signs).sum(0) + field.emission
            turn = pairs - seen + field.transition
            weights += slope**2
            steps += turn**2
            field.emission = field.emission - 0.5 * slope / np.sqrt(weights)
            field.transition = field.transition - 0.2 * turn / np.sqrt(steps)
        good, _ = field.marginals(signs, parts)
        worst = np.repeat(np.minimum.reduceat(good, starts), counts)
        truth = np.where(bad_document, (good > 0.5) & (good > worst), 1.0).astype(float)
    quality = field.document_quality(found)
    x, line = np.stack([quality, np.ones(len(quality))], 1), np.array([6.0, -3.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip((x * line).sum(1), -30, 30)))
        curve = (x[:, :, None] * x[:, None, :] * (p * (1 - p))[:, None, None]).sum(0) + 0.05 * np.eye(2)
        line = line - np.linalg.solve(curve, (x * (p - labels)[:, None]).sum(0) + 0.05 * (line - [6.0, -3.0]))
    field.slope, field.intercept = line.tolist()
    return field


def line_field(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> LineField:
    """Fit on at most ``rows`` labelled documents of any length; only the signs of their lines reach the driver."""
    sample = labelled_sample(docs, labels, "quality", rows)

    def signs(doc_ids, texts, marks):
        found = [line_signs(t) for t in texts]
        return {"doc_id": pa.array(doc_ids, pa.int64()), "signs": pa.array([s.tobytes() for s, _ in found], pa.binary()),
                "lengths": pa.array([n.tobytes() for _, n in found], pa.binary()), "label": pa.array(marks, pa.int32())}

    schema = "doc_id long, signs binary, lengths binary, label int"
    learned = map_rows(sample.rows, ["doc_id", "text", "label"], signs, schema).toArrow().sort_by("doc_id")
    found = [
        (np.frombuffer(s.as_buffer()).reshape(-1, 1 + 3 * SIGNS), np.frombuffer(n.as_buffer(), np.int64))
        for s, n in zip(learned["signs"], learned["lengths"], strict=True)
    ]
    field = fit(found, learned["label"].to_numpy().astype(float))
    field.intercept += sample.log_odds
    return field


def line_quality(docs: DataFrame, field: LineField, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row; null and empty texts count as one empty line."""

    def score(doc_ids, texts):
        found = field.score(texts)
        return {"doc_id": pa.array(doc_ids, pa.int64()), "score": found, "predicted": (found >= threshold).astype("i4")}

    return map_rows(docs, ["doc_id", "text"], score, "doc_id long, score double, predicted int")
