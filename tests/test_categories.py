"""Web categories map to the store department that most of their products have."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

from shelfline.operators.categories import category_mapping
from shelfline.plans.core import build, unify_master_categories
from shelfline.sources.layers import LayerStore


def test_majority_ties_and_catch_alls(spark):
    """Made-up products 0 to 9 with their store and web categories."""
    store = [("0", "Dairy "), ("0", "DAIRY"), ("1", "dairy"), ("2", "Bakery"), ("3", "Bakery"), ("4", "Frozen"), ("5", ""), (" 6", "Dairy"), ("7", None), ("8", "B"), ("8", "A")]
    web = [("0", "Milk"), ("0", "Milk"), ("1", "Milk"), ("2", "Milk"), ("5", "Milk"), (" 6", "Milk"), ("2", "ONLINE"), ("4", "ONLINE"), ("7", "Ice"), ("9", "Ice"), ("8", "Two"), ("1", None)]
    frame = lambda rows, code: spark.createDataFrame(rows, f"{code} string, category string")
    found = category_mapping({"pos": frame(store, "upc"), "ecom": frame(web, "gtin")}).collect()
    assert {tuple(r) for r in found} == {("Milk", "DAIRY"), ("Two", "A")}


def test_every_product_gets_its_department(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="categories-")
    rows = unify_master_categories(spark, odd_dir, target).collect()
    b = build(spark, odd_dir)
    master = {r.product_key: r.category for r in b.s_product_attributes.collect()}
    assert {r.product_key: r.category for r in rows} == master and len(rows) == len(master)

    # The same by plain loops.
    departments, web = defaultdict(set), defaultdict(set)
    for r in b.stg_pos_item.collect():
        if r.upc and r.category and r.category.strip(" "):
            departments[r.upc].add(r.category.strip(" ").upper())
    for r in b.stg_ecom_catalog.collect():
        if r.gtin and r.category and r.gtin in departments and r.gtin == r.gtin.strip(" "):
            web[r.category].add(r.gtin)
    mapping = {}
    for category, codes in web.items():
        best, n = min(Counter(d for c in codes for d in departments[c]).items(), key=lambda x: (-x[1], x[0]))
        if 2 * n > len(codes):
            mapping[category] = best
    assert {tuple(r) for r in LayerStore(spark, target).read("silver", "category_mapping").collect()} == set(mapping.items())
    for r in rows:
        want = {"pos": (r.category or "").strip(" ").upper() or None, "ecom": mapping.get(r.category), None: None}
        assert r.department == want[r.category_source]
