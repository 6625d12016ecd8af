"""Landing CSV loader on small files the test writes, including malformed ones."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfline.plans.loads import load_partly_declared
from shelfline.sources.landing import LandingFormatError, load_feed_csv
from shelfline.sources.layers import LayerStore

PRICING_HEADER = "product_upc,channel,price,current,valid_from,valid_to,received_at\n"


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_pricing_types_and_header_binding(spark):
    d = tempfile.mkdtemp(prefix="landing-")
    # Columns in another order than declared bind by header name.
    _write(d, "a.csv", "channel,product_upc,price,current,valid_from,valid_to,received_at\n"
                       '"Store","012345678905",1.50,TRUE,2026-01-01,,2026-01-01T00:00:00.000001Z\n'
                       '"ecom"," 012345678905",-0.01,FALSE,2026-01-02,2026-02-01,2026-01-02T10:00:00Z\n')
    rows = load_feed_csv(spark, d, "pricing").orderBy("valid_from").collect()
    assert [r.product_upc for r in rows] == ["012345678905", " 012345678905"]
    assert rows[0].channel == "Store" and str(rows[0].price) == "1.50" and rows[0].current is True
    assert rows[0].valid_to is None and rows[1].valid_to.isoformat() == "2026-02-01"
    assert rows[0].received_at.microsecond == 1


def test_pos_text_kept_exactly(spark):
    d = tempfile.mkdtemp(prefix="landing-")
    header = "pos_sku,upc,name,brand,size,size_uom,category,subcategory,status,extracted_at\n"
    # Made-up item rows with leading zeros, padding, a no-break space and an empty field.
    _write(d, "p.csv", header + '"007","000123"," Milk  ","","4.12345E+11","oz","Dairy ","","active",'
                                '2026-01-05T02:00:00Z\n')
    r = load_feed_csv(spark, d, "pos_item").collect()[0]
    assert r.pos_sku == "007" and r.upc == "000123" and r.name == " Milk  "
    assert r.brand is None and r.size == "4.12345E+11" and r.category == "Dairy " and r.status == "active"


def test_missing_declared_column_fails(spark):
    d = tempfile.mkdtemp(prefix="landing-")
    _write(d, "p.csv", "pos_sku,upc\n1,2\n")
    with pytest.raises(LandingFormatError):
        load_feed_csv(spark, d, "pos_item")


def test_value_not_fitting_type_fails(spark):
    d = tempfile.mkdtemp(prefix="landing-")
    _write(d, "a.csv", PRICING_HEADER + "1,store,12x,TRUE,2026-01-01,,2026-01-01T00:00:00Z\n")
    with pytest.raises(Exception):
        load_feed_csv(spark, d, "pricing").collect()


def test_impossible_date_fails(spark):
    d = tempfile.mkdtemp(prefix="landing-")
    _write(d, "a.csv", PRICING_HEADER + "1,store,1.00,TRUE,2026-02-30,,2026-01-01T00:00:00Z\n")
    with pytest.raises(Exception):
        load_feed_csv(spark, d, "pricing").collect()


def test_files_with_other_column_orders_load_together(spark):
    d = tempfile.mkdtemp(prefix="landing-")
    _write(d, "a.csv", PRICING_HEADER + "1,store,1.00,TRUE,2026-01-01,,2026-01-01T00:00:00Z\n")
    _write(d, "b.csv", "channel,product_upc,price,current,valid_from,valid_to,received_at\n"
                       "store,2,2.00,TRUE,2026-01-01,,2026-01-01T00:00:00Z\n")
    _write(d, "empty.csv", "")
    rows = load_feed_csv(spark, d, "pricing").collect()
    assert sorted((r.product_upc, r.channel, str(r.price)) for r in rows) == [("1", "store", "1.00"), ("2", "store", "2.00")]


def test_one_file_without_a_declared_column_fails(spark):
    d = tempfile.mkdtemp(prefix="landing-")
    _write(d, "a.csv", PRICING_HEADER + "1,store,1.00,TRUE,2026-01-01,,2026-01-01T00:00:00Z\n")
    _write(d, "b.csv", "channel,product_upc\nstore,2\n")
    with pytest.raises(LandingFormatError):
        load_feed_csv(spark, d, "pricing")


def test_undeclared_columns_get_the_type_that_all_values_fit(spark):
    d = tempfile.mkdtemp(prefix="landing-")
    # Made-up rows: each column is named after the type that fits all its values.
    _write(d, "a.csv", 'code,bigint,double,boolean,date,timestamp,string,none,mixed\n'
                       '007,-5,1,TRUE,2026-02-28,2026-01-05T02:00:00.5Z,2026-02-30,,1\n'
                       '" 8\nb ",9223372036854775807,1e3,false,2026-01-01,2026-01-05T02:00:00+01:00,2026-01-01,,true\n')
    _write(d, "b.csv", 'mixed,double,code,bigint,late\n"",9223372036854775808,,,x\n')
    store = LayerStore(spark, tempfile.mkdtemp(prefix="layers-"))
    report = {r.column_name: r for r in load_partly_declared(spark, {"items": d}, {"items": {"code": "string"}}, store).collect()}
    for name in ("bigint", "double", "boolean", "date", "timestamp", "string"):
        assert report[name].column_type == report[name].inferred_type == name and report[name].declared_type is None
    assert report["none"].column_type == "string" and report["none"].filled == 0
    assert report["mixed"].column_type == "string" and report["late"].filled == 1
    assert report["code"].declared_type == report["code"].column_type == "string"
    stored = store.read("raw", "items")
    assert dict(stored.dtypes)["timestamp"] == "timestamp" and dict(stored.dtypes)["bigint"] == "bigint"
    assert {r.code for r in stored.collect()} == {"007", " 8\nb ", None}


def test_value_outside_its_declared_type_fails_the_inferring_load(spark):
    d = tempfile.mkdtemp(prefix="landing-")
    _write(d, "a.csv", "n,m\n1,1\nx,2\n")
    with pytest.raises(Exception, match="n is not bigint"):
        load_partly_declared(spark, {"t": d}, {"t": {"n": "bigint"}}, LayerStore(spark, tempfile.mkdtemp(prefix="layers-")))
