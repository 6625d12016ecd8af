"""Survivorship on generated feeds against a plain-Python evaluation of the same rules.

The feeds are made up for the test: a few codes with padding, blanks and
nulls, repeated rows, and attribute values drawn from small pools.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest

from shelfline.config import AS_WRITTEN, CORRECTED, DEFAULT_PRIORITIES, FIXED_RUN_CONTEXT
from shelfline.plans.build import MasterBuild
from shelfline.sources.landing import FEED_SCHEMAS

CODES = ["1", " 1", "1 ", "2", " 2", "   ", "", None, "3"]
NAMES = [None, "", "a", "b", "B", "é"]
STATUS = [None, "", "ACTIVE", "active", "DISCONTINUED", "SEASONAL", "INACTIVE"]
SIZES = [None, "", "2", " 3 ", "12 oz", "1e1"]
UNITS = [None, "", "oz", "OZ", "ct"]
TS = dt.datetime(2026, 1, 5)


def _feeds(spark, rng):
    def pick(pool):
        return rng.choice(pool)

    pos = [(str(i), pick(CODES), pick(NAMES), pick(NAMES), pick(SIZES), pick(UNITS), pick(NAMES), pick(NAMES),
            pick(STATUS), TS) for i in range(rng.randint(0, 12))]
    ecom = [(f"E{i}", pick(CODES), pick(NAMES), pick(NAMES), pick(SIZES), pick(UNITS), pick(NAMES), pick(STATUS), TS)
            for i in range(rng.randint(0, 12))]
    sup = [(f"S{i}", pick(NAMES), pick(CODES), pick(NAMES), pick(NAMES), pick(SIZES), pick(["UNIT", "unit", None]), TS)
           for i in range(rng.randint(0, 12))]
    pos += pos[: rng.randint(0, 3)]
    raw = {"pos_item": pos, "ecom_catalog": ecom, "supplier_catalog": sup}

    def schema(feed):
        return ", ".join(f"{c} {t}" for c, t in FEED_SCHEMAS[feed])

    dfs = {f: spark.createDataFrame(rows, schema(f)) for f, rows in raw.items()}
    dfs["pricing"] = spark.createDataFrame([], schema("pricing"))
    return raw, dfs


def _plain(s):
    import re

    if s is None or not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", s):
        return None
    return float(s.strip(" "))


def _blank(v):
    return None if v == "" else v


def _expected(raw, corrected):
    def code(c):
        return c.strip(" ") if (corrected and c is not None) else c

    def status(s):
        if s is None:
            return None
        return s.upper() if corrected else (None if s == "ACTIVE" else s.upper())

    recs = []
    for r in raw["pos_item"]:
        recs.append(("pos", code(r[1]), {"product_name": _blank(r[2]), "brand": _blank(r[3]),
                                         "size_value": _plain(r[4]), "size_uom": _blank(r[5]).upper() if _blank(r[5]) else None,
                                         "category": _blank(r[6]), "subcategory": _blank(r[7])}, status(r[8])))
    for r in raw["ecom_catalog"]:
        recs.append(("ecom", code(r[1]), {"product_name": _blank(r[2]), "brand": _blank(r[3]),
                                          "size_value": _plain(r[4]), "size_uom": _blank(r[5]).upper() if _blank(r[5]) else None,
                                          "category": _blank(r[6])}, status(r[7])))
    for r in raw["supplier_catalog"]:
        recs.append(("supplier", code(r[2]), {"product_name": _blank(r[3]), "brand": _blank(r[4])}, None))
    keys = {c.strip(" ") for _, c, _, _ in recs if c is not None}
    if corrected:
        keys.discard("")
    out = {}
    for k in keys:
        matched = [(s, a, st) for s, c, a, st in recs if c == k]
        row = {}
        for attr, order in DEFAULT_PRIORITIES.items():
            value = None
            for src in order:
                vals = [a.get(attr) for s, a, _ in matched if s == src and a.get(attr) is not None]
                if vals:
                    value = max(vals)
                    break
            row[attr] = value
        row["is_active"] = any(
            (s == "pos" and st is not None and st != "DISCONTINUED") or (s == "ecom" and st == "ACTIVE")
            for s, _, st in matched
        )
        row["source_count"] = len({s for s, _, _ in matched})
        row["product_key"] = hashlib.md5(k.encode()).hexdigest()
        out[k] = row
    return out


@pytest.mark.parametrize("seed", range(6))
def test_attributes_match_brute_force(spark, seed):
    rng = random.Random(seed)
    raw, dfs = _feeds(spark, rng)
    for preset in (AS_WRITTEN, CORRECTED):
        got = {r.upc_gtin: r.asDict() for r in MasterBuild(dfs, FIXED_RUN_CONTEXT, preset).s_product_attributes.collect()}
        want = _expected(raw, preset is CORRECTED)
        assert set(got) == set(want)
        for k, w in want.items():
            g = got[k]
            assert {c: g[c] for c in w} == w, (preset.name, k)
