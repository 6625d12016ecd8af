"""Code components against a union-find over the same links, and on made-up chains."""

from __future__ import annotations

import datetime as dt

from shelfline.operators.linking import code_components, connected_components, identifies_item
from shelfline.plans import linked
from shelfline.sources.tables import read_feeds


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, code in pairs:
        a, b = find(("n",) + node), find(("c", code))
        if a != b:
            parent[a] = b
    groups = {}
    for x in list(parent):
        if x[0] == "c":
            groups.setdefault(find(x), []).append(x[1])
    out = {}
    for codes in groups.values():
        for c in codes:
            out[c] = (min(codes), len(codes))
    return out


def test_components_match_union_find(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir, linked.CATALOGS)
    got = {r.code: (r.component_id, r.component_size) for r in linked.link_code_components(spark, odd_dir).collect()}
    pairs = []
    for feed, (src, sku, code) in {"pos_item": ("pos", "pos_sku", "upc"), "ecom_catalog": ("ecom", "ecom_sku", "gtin"),
                                   "supplier_catalog": ("supplier", "supplier_sku", "gtin")}.items():
        for r in feeds[feed].select(sku, code).collect():
            c = r[code].strip(" ") if r[code] is not None else None
            if c:
                pairs.append(((src, r[sku]), c))
    assert got == _union_find(pairs)


def test_long_chain_and_sources_kept_apart(spark):
    ts = dt.datetime(2026, 1, 5)
    # Made-up sku histories: sku 1 carries a then b, sku 2 carries b then c, and so on,
    # so codes a..f form one chain; the web sku "1" shares a name with the till sku but not its codes.
    chain = [("1", "a"), ("1", "b"), ("2", "b"), ("2", "c"), ("3", "c"), ("3", "d"), ("4", "d"), ("4", "e"),
             ("5", "e"), ("5", "f")]
    pos = spark.createDataFrame([(s, c, ts) for s, c in chain], "pos_sku string, upc string, extracted_at timestamp")
    ecom = spark.createDataFrame([("1", " x ", ts), ("1", "y", ts), ("9", None, ts)],
                                 "ecom_sku string, gtin string, extracted_at timestamp")
    sup = spark.createDataFrame([], "supplier_sku string, gtin string, extracted_at timestamp")
    out = {r.code: (r.component_id, r.component_size)
           for r in code_components({"pos_item": pos, "ecom_catalog": ecom, "supplier_catalog": sup}).collect()}
    assert {c: out[c] for c in "abcdef"} == {c: ("a", 6) for c in "abcdef"}
    assert out["x"] == ("x", 2) and out["y"] == ("x", 2)


def test_long_chain_settles_in_few_rounds(spark):
    n = 1500
    chain = spark.range(n).selectExpr("id * 7919 % 1500 AS src", "(id + 1) * 7919 % 1500 AS dst").where("dst <> 0")
    before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    out = connected_components(chain).groupBy("component").count().collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - len(before)
    assert [(r.component, r["count"]) for r in out] == [(0, n)]
    assert jobs < 150


def test_placeholder_and_unreadable_codes_link_nothing_when_excluded(spark):
    ts = dt.datetime(2026, 1, 5)
    # Made-up items 1 and 2 share only the placeholder and an unreadable code; item 3 was re-coded.
    rows = [("1", "000000000000"), ("1", "4.1E+11"), ("1", "111111111117"), ("2", "000000000000"), ("2", "4.1E+11"),
            ("2", "222222222224"), ("3", "333333333331"), ("3", "444444444448")]
    pos = spark.createDataFrame([(s, c, ts) for s, c in rows], "pos_sku string, upc string, extracted_at timestamp")
    out = {r.code: r.component_id for r in code_components({"pos_item": pos}, identifies_item()).collect()}
    assert out == {**{c: c for _, c in rows}, "444444444448": "333333333331"}
