"""Operators that look at documents together: token files, packing, mixing and near duplicates."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate
from math import comb
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from shelfline.llm import mixing, near_duplicates, packing, token_files
from shelfline.llm.tokens import TextEncoder
from tests.llm.conftest import ODD_TEXTS


def ids_of(tokenizer, texts, end):
    return [x + end.to_bytes(4, "little") for x in TextEncoder(tokenizer).whole([t or "" for t in texts])]


def test_encoder_equals_the_library(tokenizer, docs):
    # Made-up texts with white space and special tokens in awkward places.
    texts = ["a  b", " a", "a ", "\na\n", "a\n b", "it's 'S.", "x<|endoftext|>. y", "a\xa0b c", "é é.", *(t or "" for t in ODD_TEXTS)]
    texts += [r.text for r in docs.limit(200).collect()]
    for name in (tokenizer, tokenizer.replace("byte_bpe_50k", "word_bpe_49k")):
        encoder = TextEncoder(name)
        assert encoder.encode(texts) == encoder.whole(texts) == encoder.encode(texts)


def test_a_word_is_encoded_once_for_capital_and_small_letters(tokenizer, monkeypatch):
    encoder, asked = TextEncoder(tokenizer.replace("byte_bpe_50k", "word_bpe_49k")), []
    plain_words = encoder.plain_words
    monkeypatch.setattr(encoder, "plain_words", lambda words: asked.extend(words) or plain_words(words))
    texts = ["Élan élan, ÉLAN.\nÉlan"]  # made up
    assert encoder.encode(texts) == encoder.whole(texts) and asked == ["élan"]


def test_token_files_round_trip(odd_docs, no_docs, docs, tokenizer):
    rows = token_files.token_files(odd_docs, tokenizer, 2).orderBy("doc_id").collect()
    ids = ids_of(tokenizer, ODD_TEXTS, 2)
    starts = [0, *accumulate(len(x) // 4 for x in ids)]
    assert [tuple(r) for r in rows] == [(i, starts[i], len(x) // 4, crc32(x)) for i, x in enumerate(ids)]
    assert token_files.token_files(no_docs, tokenizer, 2).count() == 0
    assert token_files.token_files(docs, tokenizer, 2).count() == docs.count()


def test_packing_places_every_token_once(odd_docs, no_docs, tokenizer):
    rows = packing.pack_sequences(odd_docs, tokenizer, capacity=64, group_rows=500).collect()
    ids = ids_of(tokenizer, ODD_TEXTS, 0)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert 1 <= r.length <= 64 and crc32(ids[r.doc_id][4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, found in pieces.items():
        ends = [start + length for _, start, length in sorted(found)]
        assert [start for _, start, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] == len(ids[doc_id]) // 4
        assert all(length == 64 for _, _, length in sorted(found)[1:])
    for found in sequences.values():
        ends = [offset + length for offset, length in sorted(found)]
        assert [offset for offset, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_sequences(no_docs, tokenizer).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(3)
    lengths = [rng.randint(1, 50) for _ in range(800)]
    rooms, expected = [], []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        expected.append(min(fits) if fits else 50)
        if fits:
            rooms.remove(min(fits))
        rooms.append(expected[-1] - length)
    placed = packing.best_fit_decreasing(lengths, 50)
    order = sorted(range(800), key=lambda i: -lengths[i])
    assert [50 - placed[i][1] for i in order] == expected


def test_mix_meets_its_targets(docs, odd_docs, no_docs):
    rows = mixing.mix(docs).collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        assert 0 <= r.copies <= 2
    sources = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    for r in rows:
        source = sources[r.doc_id]
        taken[source] += r.copies * r.size
        target[source], size[source] = r.target, r.source_size
    assert sum(target.values()) == np.float64(1.5 * sum(size.values())).round(3) or abs(sum(target.values()) / sum(size.values()) - 1.5) < 1e-9
    assert all(target[s] <= 2 * size[s] + 1e-6 for s in size)
    # Water level by the rule itself: share by weight, stop at twice the size, share the excess again.
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(size))}
    want, free, left = {}, set(size), 1.5 * sum(size.values())
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 2 * size[s]}
        want |= {s: 2 * size[s] for s in full} or {s: level * weights[s] for s in free}
        left -= sum(2 * size[s] for s in full)
        free = free - full if full else set()
    assert all(abs(want[s] - target[s]) < 1e-6 * want[s] for s in want)
    assert abs(sum(taken.values()) / sum(target.values()) - 1) < 0.05
    assert mixing.mix(odd_docs).count() == len(ODD_TEXTS)
    assert mixing.mix(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns


def made_up_copies(spark, seed=1):
    """Random word texts, each with edited copies at every distance, and a chain whose ends differ."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(6):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 1, 3])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
    rng.shuffle(texts)
    texts += [t.upper() for t in texts[:5]] + [None, "", " "]
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_pairs_at_the_threshold_are_hardly_ever_missed():
    n = near_duplicates.COORDINATES
    for percent in (70, 80, 85, 95):
        p, matches = percent / 100, near_duplicates.least_matches(percent)
        assert matches > 1 and sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(matches)) < 1e-9


def test_near_duplicates_against_all_pairs(spark, no_docs, odd_docs):
    texts, docs = made_up_copies(spark)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:  # the smallest label spreads until nothing changes
        before = list(component)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    component[i] = component[j] = min(component[i], component[j])
        if before == component:
            break
    for group_rows in (4000, 4):  # the second compares large groups in parts
        rows = near_duplicates.near_duplicates(docs, 85, group_rows).orderBy("doc_id").collect()
        assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component, strict=True))]
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert near_duplicates.without_near_duplicates(odd_docs.withColumn("node", F.lit(1))).count() == len(ODD_TEXTS) - 1
