"""Reference SQL (DuckDB dialect) stating what the incremental jobs end with."""

from __future__ import annotations

CATALOG_SNAPSHOT_SQL = """
WITH r AS (
  SELECT 'pos' AS source_system, pos_sku AS sku, upc AS code, name, brand, status, extracted_at
  FROM (SELECT DISTINCT * FROM pos_item)
  UNION ALL SELECT 'ecom', ecom_sku, gtin, title, brand, status, extracted_at FROM (SELECT DISTINCT * FROM ecom_catalog)
  UNION ALL SELECT 'supplier', supplier_sku, gtin, description, brand, NULL, extracted_at
  FROM (SELECT DISTINCT * FROM supplier_catalog))
SELECT * FROM r QUALIFY rank() OVER (PARTITION BY source_system, sku ORDER BY extracted_at DESC) = 1
"""

# The newest export of every sku, by catalog; repeated rows count once.
LATEST_ROWS_SQL = {
    feed: f"SELECT DISTINCT * FROM {feed} QUALIFY rank() OVER (PARTITION BY {sku} ORDER BY extracted_at DESC) = 1"
    for feed, sku in (("pos_item", "pos_sku"), ("ecom_catalog", "ecom_sku"), ("supplier_catalog", "supplier_sku"))
}
