"""Column functions against plain-Python versions on generated strings."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfline.functions import columns as C

ALPHABET = st.sampled_from(list("0123456789 -.eE+,/x\tdaZ") + ["\u00a0", "\u2011", "\u2019", "&", "\u00e9", "\u0301"])
TEXTS = st.lists(st.text(ALPHABET, max_size=16), min_size=1, max_size=60)

PLAIN = re.compile(r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *")


def py_parse(s):
    if s is None or not PLAIN.fullmatch(s):
        return None
    return float(s.strip(" "))


def py_gtin14(s):
    if s is None:
        return None
    t = re.sub("[ \t\u00a0-]", "", s)
    return t.rjust(14, "0") if re.fullmatch(r"[0-9]{8,14}", t) else None


def py_check(g):
    if g is None:
        return None
    total = sum(int(d) * (3 if i % 2 == 0 else 1) for i, d in enumerate(g[:13]))
    return (10 - total % 10) % 10 == int(g[13])


def py_brand_key(s):
    if s is None:
        return None
    k = "".join(ch for ch in s.lower() if unicodedata.category(ch)[0] in "LN")
    return k or None


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.out for r in df.select(expr(F.col("s")).alias("out")).collect()]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_plain_decimal_and_codes(spark, values):
    values = values + [None]
    assert _eval(spark, values, C.parse_plain_decimal) == [py_parse(v) for v in values]
    g = _eval(spark, values, C.gtin14)
    assert g == [py_gtin14(v) for v in values]
    assert _eval(spark, values, lambda c: C.gtin_check_digit_ok(C.gtin14(c))) == [py_check(x) for x in g]
    assert _eval(spark, values, C.is_twelve_digits) == [
        None if v is None else bool(re.fullmatch(r"[0-9]{12}", v)) for v in values
    ]
    assert _eval(spark, values, C.brand_key) == [py_brand_key(v) for v in values]


def test_known_codes(spark):
    # A valid 12-digit code, its 11-digit form, a hyphenated form and spreadsheet notation.
    got = _eval(spark, ["036000291452", "36000291452", "0-36000-29145-2", "3.60003E+11"], C.gtin14)
    assert got == ["00036000291452", "00036000291452", "00036000291452", None]
    assert _eval(spark, got[:1], C.gtin_check_digit_ok) == [True]


def test_name_key_composes_and_collapses(spark):
    got = _eval(spark, ["Cre\u0300me \u00a0Bru\u0302le\u0301e  ", "CR\u00c8ME BR\u00dbL\u00c9E"], C.name_key)
    assert got[0] == got[1] == "crème brûlée"
