"""The filter audit against filters that run one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from shelfline.llm import filter_audit
from shelfline.llm.filter_audit import audit_orders, failed_filters

#: Made-up texts that fail different filters; the letters tell which.
PLAIN = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    (PLAIN, ""), (PLAIN, "E"), ("short", "A"), ("short", "AE"), ("SHORT", "AC"), ("a # b", "AD"), ("so so so so so so", "AB"),
    (PLAIN + " &", "D"), (" ".join(["again"] * 200), "B"), (None, "A"), ("", "AE"), ("İ" * 9 + "A", "A"), ("漢" * 8 + "AB", "AC"),
]


def rows(spark):
    docs = [(10 * i, None if i % 3 else "en", t, "x") for i, (t, _) in enumerate(TEXTS)]
    return spark.createDataFrame(docs, "doc_id long, lang string, text string, failed string")


def test_failed_filters(spark):
    found = {r.doc_id: "".join(f for i, f in enumerate("ABCDE") if r.failed >> i & 1) for r in failed_filters(rows(spark)).collect()}
    assert found == {10 * i: fails for i, (_, fails) in enumerate(TEXTS)}


def test_rows_that_share_an_id_or_have_none(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (1, "two"), (2, "two"), (None, "two"), (0, "three"), (1, "three")], "doc_id long, text string")
    found = failed_filters(docs.selectExpr("doc_id", "text", "text AS lang")).collect()
    copies = sorted((r.part, r.doc_id or -1) for r in found if r.failed & filter_audit.COPY)
    assert copies == [("three", 1), ("two", 2)]


def test_small_sketch_gives_the_same(spark, docs, monkeypatch):
    """With a full sketch nearly every text counts as a possible repeat."""
    count = lambda: {tuple(r) for r in failed_filters(docs).groupBy("failed").count().collect()}
    usual = count()
    monkeypatch.setattr(filter_audit, "SLICE", 64)
    monkeypatch.setattr(filter_audit, "MOST_CELLS", 256)
    assert count() == usual


def test_orders_equal_filters_run_in_turn(spark):
    labels = {0: (1, 0), 10: (1, 1), 20: (0, 1), 40: (1, 0), 90: (None, 1)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in audit_orders(failed_filters(rows(spark)), table).collect()}
    assert len(found) == 2 * 600
    for part in ("", "en"):
        docs = [(10 * i, fails) for i, (_, fails) in enumerate(TEXTS) if part == ("" if i % 3 else "en")]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                removed_by[letter] += len(gone)
                r = found[part, order, step]
                assert (r.kept, r.removed) == (len(left), len(gone))
                assert r.redundant == sum(letter in f for _, f in docs) - len(gone)
                assert r.unique_fails == sum(f == letter for _, f in docs)
                assert r.good_lost == sum(labels.get(d, (0, 0))[0] == 1 for d, _ in gone)
                assert r.toxic_lost == sum(labels.get(d, (0, 0))[1] == 1 for d, _ in gone)
        for (p, order, step), r in found.items():
            assert p != part or r.shapley == removed_by[order[step - 1]]


def test_whole_documents(docs):
    """Flags equal the conditions written as expressions on each text."""
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    first = {}
    for doc_id in sorted(texts):
        first.setdefault(texts[doc_id], doc_id)
    for r in failed_filters(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), first[text] < r.doc_id]
        assert r.failed == sum(f << i for i, f in enumerate(fails))


def test_no_documents(no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(failed_filters(no_docs), labels).count() == 0
