"""Operators that give a result for every document."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import fingerprints, language, licenses, line_quality, queries, quality_rules, sample, toxicity
from tests.llm.conftest import ODD_TEXTS


def held_out_accuracy(spark, folder, query, label):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in query(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert all(0 <= r.score <= 1 for r in rows)
    return np.mean([r.predicted == labels[r.doc_id] for r in rows])


@pytest.mark.parametrize("query, label", [(queries.toxicity_scores, "toxic"), (queries.line_quality_scores, "quality")])
def test_held_out_labels(spark, small_dir, query, label):
    assert held_out_accuracy(spark, small_dir, query, label) > 0.9


def test_pair_of_words_that_are_harmless_alone():
    # Made-up rows of hashed terms: label 1 where 1 and 2 stand together or 3 stands; the others say nothing.
    rng = np.random.default_rng(4)
    marks = rng.random((12_000, 3)) < (0.03, 0.3, 0.2)
    rows = [np.concatenate([np.flatnonzero(m) + 1, np.unique(rng.integers(10, 500, 20))]).astype(np.uint32) for m in marks]
    machine = toxicity.fit(rows, (marks[:, 0] & marks[:, 1] | marks[:, 2]).astype(float))
    margins = machine.margins([[machine.terms[t] for t in terms if t in machine.terms] for terms in ([1, 2], [1], [2], [], [3])])
    assert (margins > 0).tolist() == [True, False, False, False, True]


def test_held_out_languages(spark, small_dir, docs):
    known = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    rows = [r for r in queries.document_languages(spark, small_dir).collect() if r.held_out]
    assert all((crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert np.mean([r.lang_pred == known[r.doc_id] for r in rows]) > 0.95


def test_quality_counts_against_plain_loops():
    def slow(text):
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)

    made_up = ["[a] b", "a b c a b c", "x x x x", "# a | b\n# a | b\n\n", "é é é ü", "a b c d a b c e b c d"]
    for text in [*ODD_TEXTS, *made_up]:
        assert quality_rules.rule_counts(text) == slow(text)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    # Made-up labels with one class only and with nulls.
    labels = spark.createDataFrame([(3, 1, 0), (4, None, None), (5, 1, 0)], "doc_id long, quality int, toxic int")
    for table in (odd_docs, no_docs):
        n = table.count()
        for found in (
            toxicity.toxicity_scores(table, toxicity.toxicity_model(table, labels)),
            line_quality.line_quality(table, line_quality.line_field(table, labels)),
            quality_rules.quality_verdicts(table, quality_rules.quality_model(table, labels)),
            language.languages(table, language.language_profiles(table)),
            licenses.license_notices(table),
        ):
            assert found.count() == n == found.dropna(subset=["doc_id"]).count()
        assert toxicity.not_toxic(table, labels).columns == table.columns
        assert quality_rules.good_documents(table, labels).count() == 0  # all are too short or repeat themselves
    predicted = {r.doc_id: r.lang_pred for r in language.languages(odd_docs, language.language_profiles(odd_docs)).collect()}
    assert predicted[0] == predicted[1] == predicted[2] == "und"


def test_licence_phrases_against_plain_search(spark):
    # Made-up notices: case, punctuation and line breaks between words, a phrase on a block border, near misses.
    texts = [
        "MIT\nLicense, mit-license! mit", "x " * 15 + "GNU General Public License", "general gnu public license", "ccKby cc  BY",
        "Licensed under the Apache License, Version 2.0.", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.license_notices(docs).collect()}
    places = {i: sorted((m.label, p) for m in r.found if m.exact for p in m.starts) for i, r in found.items()}
    assert places == {0: [("mit", 0), ("mit", 2)], 1: [("gpl", 15)], 2: [], 3: [("cc-by", 1)], 4: [("apache", 3)], 5: [], 6: []}
    assert "apache-2.0" in {m.label for m in found[4].found}
    assert [found[i].n_words for i in range(7)] == [5, 19, 4, 3, 8, 0, 0]


def test_licence_texts_and_notices_with_a_missing_word(spark):
    # Made-up documents around the usual wording, with clause numbers, changed words and filler.
    mit, bsd, isc, apache, gpl2, _ = (t.text for t in licenses.PARAGRAPHS)
    filler = "x " * 75
    texts = [
        filler + mit.replace("furnished", "given") + filler, bsd.replace("Redistributions", "1. Redistributions"), isc, apache, gpl2,
        "Licensed under the Apache License 2.0", "Licensed under CC BY-SA 4.0", "Permission is granted to any person",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {m.label for m in r.found if not m.exact} for r in licenses.license_notices(docs).collect()}
    assert [found[i] for i in range(8)] == [{"mit-text"}, {"bsd-text"}, {"isc-text"}, {"apache-2.0"}, {"gpl-2.0"}, {"apache-2.0"}, {"cc-by-sa-4.0"}, set()]


def compared_texts(spark, rows, others=("b",)):
    """Fingerprints and likeness of the first text of each row to the others."""
    names = ["a", *others]
    texts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row long, " + ", ".join(f"{n} string" for n in names))
    digests = texts.select("row", *[fingerprints.paragraph_digests(F.col(n)).alias(n) for n in names])
    return fingerprints.compared(digests, "a", list(others), names)


def test_fingerprints_recover_the_exact_difference(spark, monkeypatch):
    # Made-up lines; the versions differ in few, many and all paragraphs, and in length.
    def text(numbers):
        return "\n".join(f"line {n}" for n in numbers)

    pairs = [(range(40), range(2, 41)), (range(300), range(150, 450)), (range(90), range(100, 190)), ([], []), ([1], []), ([5, 5, 6], [6, 5]), (range(2000), range(9))]
    want = [1 - len({*a} ^ {*b}) / (len({*a}) + len({*b})) if a or b else 1.0 for a, b in pairs]
    rows = [(text(a), text(b)) for a, b in pairs]
    for steps, retries in ((12, 2), (2, 1), (1, 0)):  # with fewer steps, larger sketches and then the digests themselves decide
        monkeypatch.setattr(fingerprints, "STEPS", steps)
        monkeypatch.setattr(fingerprints, "RETRIES", retries)
        found = {r.row: r.near_b for r in compared_texts(spark, rows).collect()}
        assert [found[i] for i in range(len(pairs))] == pytest.approx(want)


def test_written_fingerprints_tell_the_difference_later(spark):
    # Made-up versions of 200 texts: a tenth of the lines is new, and every tenth text is new as a whole.
    text = lambda numbers: "\n".join(f"line {n}" for n in numbers)
    rows = [(text(range(i, 2 * i)), text(range(i + i // 10, 2 * i + i // 10) if i % 10 else range(-i, 0))) for i in range(200)]
    prints = compared_texts(spark, rows).select("row", "a_fingerprint", "b_fingerprint").collect()
    assert {r.row for r in prints if r.a_fingerprint == r.b_fingerprint} == {i for i, (a, b) in enumerate(rows) if a == b}
    frame = spark.createDataFrame(prints)
    found = {r.row: r.differing for r in fingerprints.written_difference(frame, "a_fingerprint", "b_fingerprint").collect()}
    want = {i: len({*a.split("\n")} ^ {*b.split("\n")}) for i, (a, b) in enumerate(rows)}
    decoded = {i for i, n in found.items() if n is not None}
    assert {i for i in range(200) if i % 10} <= decoded | {i for i in range(200) if want[i] > 0.8 * i}
    assert all(found[i] == want[i] for i in decoded)


def test_texts_on_one_line_keep_the_likeness_of_their_unchanged_half(spark):
    # Made-up texts of random letters: sentences, none, other scripts with and without blanks or marks, and one letter with blanks.
    rng = np.random.default_rng(6)

    def text(letters, end="", blank=" "):
        word = lambda: "".join(rng.choice(list(letters), rng.integers(2, 9)))
        return blank.join(word() + (end if i % 9 == 8 else "") for i in range(300))

    cyrillic, han = "абвгдежзиклмнопрст", "".join(map(chr, range(0x4E00, 0x4F00)))
    kinds = [("uvwxyz", "."), ("etaoinshrdlu",), (cyrillic,), (cyrillic, "!"), (han, "", ""), (han, "。", ""), ("กขคงจฉชซ", "", ""), ("a",)]
    rows = []
    for kind in kinds:
        a, b = text(*kind), text(*kind)
        rows.append((a, a[: len(a) // 2] + b[len(b) // 2 :], b))
    for r in compared_texts(spark, rows, ("edited", "b")).collect():
        assert 0.35 < r.near_edited < 0.65 and r.near_b < 0.1, r


def test_sample_follows_the_labels_but_keeps_rare_ones():
    assert sample.shares(100, 900, 2000) == (100, 900) and sample.shares(0, 5, 3) == (0, 3) and sample.shares(0, 0, 9) == (0, 0)
    assert sample.shares(40_000, 60_000, 12_000, 1 / 12) == (4800, 7200)
    assert sample.shares(40_000, 60_000, 12_000) == (6000, 6000)
    assert sample.shares(100, 399_900, 12_000) == (100, 11_900) and sample.shares(399_000, 1000, 1200, 1 / 12) == (1100, 100)


def test_a_rare_label_is_learned(spark):
    # Made-up words: "zork" stands for an insult in 20 of 8,000 texts.
    rng = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(300)])
    texts = [" ".join(rng.choice(words, 30)) + " zork" * (i % 400 == 7) for i in range(8000)]
    rows = [(i, t, int("zork" in t)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.toxicity_model(table, table, rows=600)
    scores = model.score(texts)
    assert scores[[bool(r[2]) for r in rows]].min() >= 0.5 > scores[[not r[2] for r in rows]].max()


def test_long_documents_are_learned_from_in_several_chains():
    assert line_quality.chains(np.array([3, 400, 401, 900])).tolist() == [3, 400, 400, 1, 400, 400, 100]
    # Made-up documents of 1,000 lines of text or of symbols.
    good, bad = "A plain line of words that says something new.\n" * 999, "## $$ %% @@ | !\n" * 999
    field = line_quality.fit([line_quality.line_signs(t) for t in (good, bad) * 4], np.array([1.0, 0.0] * 4))
    assert field.score([good])[0] > 0.5 > field.score([bad])[0]
