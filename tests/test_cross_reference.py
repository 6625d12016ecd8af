"""What sources are told about their skus, on small made-up catalogs and compared with SQL over the feeds."""

from __future__ import annotations

from datetime import datetime

from shelfline.plans import cross_reference
from shelfline.plans.core import build
from tests.compare import assert_same
from tests.conftest import duck_with_layers

CURRENT_CODES_SQL = """
WITH listed AS (
  SELECT 'pos' AS source_system, pos_sku AS sku, upc AS code, extracted_at FROM pos_item
  UNION ALL SELECT 'ecom', ecom_sku, gtin, extracted_at FROM ecom_catalog
  UNION ALL SELECT 'supplier', supplier_sku, gtin, extracted_at FROM supplier_catalog
), coded AS (SELECT * REPLACE (nullif(trim(code, ' '), '') AS code) FROM listed)
SELECT source_system, sku, code AS upc_gtin, md5(code) AS product_key, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen,
       max(extracted_at) = (SELECT max(extracted_at) FROM coded b WHERE b.source_system = a.source_system AND b.sku = a.sku) AS is_current
FROM coded a GROUP BY source_system, sku, code
"""

SOURCE_GAPS_SQL = """
WITH listed AS (
  SELECT 'pos' AS source_system, pos_sku AS sku, upc AS code, name, brand, extracted_at FROM pos_item
  UNION ALL SELECT 'ecom', ecom_sku, gtin, title, brand, extracted_at FROM ecom_catalog
  UNION ALL SELECT 'supplier', supplier_sku, gtin, description, brand, extracted_at FROM supplier_catalog
), newest AS (SELECT * FROM listed QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY source_system, sku)),
own AS (
  SELECT source_system, sku, code, max(nullif(name, '')) AS name, max(nullif(brand, '')) AS brand
  FROM newest WHERE replace(code, '0', '') <> '' GROUP BY ALL
)
SELECT source_system, sku, code AS upc_gtin, 'product_name' AS attribute, p.product_name AS value
FROM own JOIN s_product_attributes p ON p.upc_gtin = code WHERE name IS NULL AND p.product_name IS NOT NULL
UNION ALL
SELECT source_system, sku, code, 'brand', p.brand
FROM own JOIN s_product_attributes p ON p.upc_gtin = code WHERE own.brand IS NULL AND p.brand IS NOT NULL
"""


def test_codes_of_a_sku_over_time(spark):
    # Made-up till items: a re-coded one, one whose last two codes tie, one without a code.
    day = [datetime(2026, 1, d) for d in range(1, 4)]
    rows = [("a", "1", day[0]), ("a", " 1 ", day[1]), ("a", "2", day[2]), ("b", "3", day[1]), ("b", " ", day[1]), ("c", None, day[0])]
    found = cross_reference.sku_codes({"pos_item": spark.createDataFrame(rows * 2, "pos_sku string, upc string, extracted_at timestamp")}).collect()
    assert {(r.sku, r.upc_gtin): (r.first_seen, r.last_seen, r.is_current) for r in found} == {
        ("a", "1"): (day[0], day[1], False), ("a", "2"): (day[2], day[2], True), ("b", "3"): (day[1], day[1], True),
        ("b", None): (day[1], day[1], True), ("c", None): (day[0], day[0], True),
    }
    assert len(found) == 5 and all((r.product_key is None) == (r.upc_gtin is None) for r in found)


def test_cross_reference_equals_sql_and_names_known_products(spark, odd_dir):
    found = cross_reference.sku_cross_reference(spark, odd_dir)
    assert_same(found, duck_with_layers(spark, odd_dir), CURRENT_CODES_SQL)
    keys = build(spark, odd_dir).s_product_keys
    assert found.where("product_key IS NOT NULL").join(keys, "product_key", "left_anti").count() == 0


def test_source_gaps_equal_sql(spark, odd_dir):
    found = cross_reference.fill_source_gaps(spark, odd_dir)
    assert found.count() > 0
    assert_same(found, duck_with_layers(spark, odd_dir), SOURCE_GAPS_SQL)
