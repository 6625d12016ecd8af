"""Survivorship, key, price and grading rules on small feeds built by the tests.

All item rows, codes and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfline.config import AS_WRITTEN, CORRECTED, FIXED_RUN_CONTEXT
from shelfline.operators.quality import run_check_suite
from shelfline.plans.build import MasterBuild
from shelfline.plans.checks import DECLARED_CHECKS
from shelfline.sources.landing import FEED_SCHEMAS

TS = dt.datetime(2026, 1, 5, 8, 0, 0)
D = dt.date(2026, 1, 1)


def _schema(feed: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in FEED_SCHEMAS[feed])


def feeds(spark, pos=(), ecom=(), sup=(), prices=()):
    def rows(feed, items):
        cols = [c for c, _ in FEED_SCHEMAS[feed]]
        out = []
        for it in items:
            row = {c: None for c in cols}
            row.update(it)
            if "extracted_at" in cols and row["extracted_at"] is None:
                row["extracted_at"] = TS
            if "received_at" in cols and row["received_at"] is None:
                row["received_at"] = TS
            out.append(tuple(row[c] for c in cols))
        return spark.createDataFrame(out, _schema(feed))

    return {
        "pos_item": rows("pos_item", pos),
        "ecom_catalog": rows("ecom_catalog", ecom),
        "supplier_catalog": rows("supplier_catalog", sup),
        "pricing": rows("pricing", prices),
    }


def master(spark, preset=AS_WRITTEN, **kw):
    b = MasterBuild(feeds(spark, **kw), FIXED_RUN_CONTEXT, preset)
    return {r.upc_gtin: r for r in b.dim_product_master.collect()}, b


def price(code, channel, amount, current=True):
    return {"product_upc": code, "channel": channel, "price": Decimal(amount) if amount is not None else None,
            "current": current, "valid_from": D}


def test_priority_per_attribute(spark):
    m, _ = master(
        spark,
        pos=[{"pos_sku": "1", "upc": "100", "name": "pos name", "category": "Dairy", "status": "SEASONAL"}],
        ecom=[{"ecom_sku": "E1", "gtin": "100", "title": "web name", "category": "ONLINE"}],
        sup=[{"supplier_sku": "S1", "gtin": "100", "description": "supplier name"}],
    )
    assert m["100"].product_name == "web name" and m["100"].category == "Dairy"
    assert m["100"].source_count == 3


def test_fallback_to_supplier(spark):
    m, _ = master(
        spark,
        pos=[{"pos_sku": "1", "upc": "100", "name": None}],
        ecom=[{"ecom_sku": "E1", "gtin": "100", "title": ""}],
        sup=[{"supplier_sku": "S1", "gtin": "100", "description": "case of six"}],
    )
    assert m["100"].product_name == "case of six"


@pytest.mark.parametrize("pos_status,ecom_status,as_written,corrected", [
    ("ACTIVE", "ACTIVE", False, True),
    ("SEASONAL", None, True, True),
    (None, "active", True, True),
    ("DISCONTINUED", "ACTIVE", False, True),
])
def test_activity_flag(spark, pos_status, ecom_status, as_written, corrected):
    kw = dict(pos=[{"pos_sku": "1", "upc": "100", "status": pos_status}],
              ecom=[{"ecom_sku": "E1", "gtin": "100", "status": ecom_status}])
    assert master(spark, AS_WRITTEN, **kw)[0]["100"].is_active is as_written
    assert master(spark, CORRECTED, **kw)[0]["100"].is_active is corrected


def test_pos_only_without_status_is_inactive(spark):
    assert master(spark, pos=[{"pos_sku": "1", "upc": "100"}])[0]["100"].is_active is False


def test_case_unit_sentinel(spark):
    kw = dict(sup=[{"supplier_sku": "S1", "gtin": "1", "case_uom": "UNIT"}, {"supplier_sku": "S2", "gtin": "1", "case_uom": "unit"}])

    def units(preset):
        staged = MasterBuild(feeds(spark, **kw), FIXED_RUN_CONTEXT, preset).stg_supplier_catalog
        return sorted((r.case_uom or "") for r in staged.collect())

    assert units(AS_WRITTEN) == ["", "UNIT"]
    assert units(CORRECTED) == ["UNIT", "UNIT"]


def test_padded_ids(spark):
    kw = dict(pos=[{"pos_sku": "1", "upc": " 1", "name": "a"}], ecom=[{"ecom_sku": "E1", "gtin": "1", "title": "b"}])
    m, b = master(spark, AS_WRITTEN, **kw)
    assert b.s_product_keys.count() == 2 and len(m) == 1 and m["1"].source_count == 1
    m, b = master(spark, CORRECTED, **kw)
    assert b.s_product_keys.count() == 1 and m["1"].source_count == 2


def test_blank_and_null_ids(spark):
    kw = dict(pos=[{"pos_sku": "1", "upc": "   ", "name": "a"}, {"pos_sku": "2", "upc": None, "name": "b"}])
    m, _ = master(spark, AS_WRITTEN, **kw)
    assert list(m) == [""]
    m, _ = master(spark, CORRECTED, **kw)
    assert m == {}


def test_only_padded_id(spark):
    kw = dict(pos=[{"pos_sku": "1", "upc": " 2", "name": "a", "brand": "b", "status": "SEASONAL"}])
    r = master(spark, AS_WRITTEN, **kw)[0]["2"]
    assert r.source_count == 0 and r.data_quality_status == "Missing Name" and r.loaded_at is None
    r = master(spark, CORRECTED, **kw)[0]["2"]
    assert r.product_name == "a" and r.source_count == 1 and r.is_active


def test_greatest_value_per_column(spark):
    m, _ = master(spark, ecom=[{"ecom_sku": "E1", "gtin": "1", "title": "b", "brand": "X"},
                               {"ecom_sku": "E2", "gtin": "1", "title": "Z", "brand": "Y"}])
    assert (m["1"].product_name, m["1"].brand) == ("b", "Y")


def test_size_and_unit_survive_separately(spark):
    m, _ = master(spark, pos=[{"pos_sku": "1", "upc": "1", "size": "32", "size_uom": "oz"}],
                  ecom=[{"ecom_sku": "E1", "gtin": "1", "net_content": "2", "net_uom": ""}])
    assert (m["1"].size_value, m["1"].size_uom) == (2.0, "OZ")


def test_supplier_only(spark):
    r = master(spark, sup=[{"supplier_sku": "S1", "gtin": "1", "description": "d", "brand": "b"}])[0]["1"]
    assert r.is_active is False and r.category is None and r.size_value is None


def test_prices(spark):
    cat = [{"pos_sku": str(i), "upc": c, "name": "n", "brand": "b"} for i, c in enumerate("ABCDEFG")]
    m, b = master(spark, pos=cat, prices=[
        price("A", "store", "5.00"), price("A", "STORE", "4.00"),
        price("B", "Wholesale", "3.00"),
        price("C", "store", "0.00"), price("C", "ecom", "1.00"),
        price("D", "store", "4.00"), price("D", "ecom", "5.00"),
        price("E", "store", "5.00"), price("E", "eCom", "4.00"),
        price("F", "ecom", "3.00"), price("F", "store", "9.00", current=False), price("F", "store", "8.00", None),
        price("ZZ", "store", "1.00"),
    ])
    assert m["A"].price_store == Decimal("5.00")
    assert m["B"].price_store is None and m["B"].data_quality_status == "Missing Price"
    assert m["C"].price_variance_pct is None and m["C"].best_price == Decimal("0.00")
    assert m["D"].price_variance_pct == pytest.approx(25.0) and m["E"].price_variance_pct == pytest.approx(20.0)
    assert m["F"].price_store is None and m["F"].best_price == Decimal("3.00") and m["F"].data_quality_status == "Complete"
    assert m["G"].data_quality_status == "Missing Price"
    assert "ZZ" not in m and b.s_product_pricing.where("upc_gtin = 'ZZ'").count() == 1


def test_grade_order(spark):
    m, _ = master(spark, pos=[{"pos_sku": "1", "upc": "1"}])
    assert m["1"].data_quality_status == "Missing Name"


def test_size_parsing(spark):
    b = MasterBuild(feeds(spark, pos=[{"pos_sku": str(i), "upc": "1", "size": s} for i, s in
                                      enumerate([" 12 ", "12 oz", "12d", "1e3", "-1", "1,5", "  ", ".5"])]),
                    FIXED_RUN_CONTEXT)
    got = {r.pos_sku: r.size_value for r in b.stg_pos_item.collect()}
    assert [got[str(i)] for i in range(8)] == [12.0, None, None, 1000.0, -1.0, None, None, None]


def test_price_bounds_check(spark):
    f = feeds(spark, prices=[price("1", "store", v) for v in ("-0.01", "0", "10000", "10000.01", None)])
    bad = [c for c in DECLARED_CHECKS if c.check_id == "pricing.price.between"]
    r = run_check_suite(spark, f, bad).collect()[0]
    assert r.failures == 2 and r.passed is False


def test_empty_feeds(spark):
    b = MasterBuild(feeds(spark), FIXED_RUN_CONTEXT)
    assert b.dim_product_master.count() == 0
    assert len(b.dim_product_master.columns) == 18
    report = run_check_suite(spark, b.relations(), DECLARED_CHECKS).collect()
    assert len(report) == 44 and all(r.passed for r in report)
