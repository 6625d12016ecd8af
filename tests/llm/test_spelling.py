"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random

from shelfline.llm.spelling import near_words, spelling_forms, word_counts


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def test_words(spark, odd_docs, no_docs):
    texts = ["Éclair ÉCLAIR éclair eclair", "MAISON maison-maison, maison×maison", "x漢字maison1maison", None, "a" * 100_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    # Only A-Z has small letters; the multiplication sign is in the range of letters.
    assert {r.word: r.n for r in word_counts(docs, 6, 1).collect()} == {
        "Éclair": 2, "éclair": 1, "eclair": 1, "maison": 5, "maison×maison": 1, "a" * 100_000: 1,
    }
    assert word_counts(no_docs).count() == 0
    assert {r.word for r in word_counts(odd_docs, 4, 2).collect()} == {"same", "text", "here", "word"}


def test_forms_equal_a_plain_comparison(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abcé", k=draw.randint(3, 6))): draw.choice([5, 5, 30, 200, 2000]) for _ in range(400)}
    words |= {"b" * 5000: 5, "b" * 5001: 25, "b" * 5002: 125}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    assert sorted(map(tuple, near_words(frame).collect())) == sorted((w, x) for w in words for x in near[w])
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
    found = spelling_forms(frame).collect()
    assert len(found) == len(words)
    for r in found:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[r.word], root, words[r.word], len(near[r.word]), words.get(form[r.word]))


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
    lone = spark.createDataFrame([("lonely", 7), (None, 9)], "word string, n long")
    assert [tuple(r) for r in spelling_forms(lone).collect()] == [("lonely", None, "lonely", 7, 0, None)]
