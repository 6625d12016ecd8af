"""Reference SQL (DuckDB dialect) stating what the declared checks report over the layer relations."""

from __future__ import annotations

# The 44 declared checks as (relation, column, kind, failure-count expression).
# Row-level kinds count offending rows; unique and accepted_values count
# distinct offending values; relationship counts child rows with no parent.
_CHECKS = [
    ("pos_item", "pos_sku", "not_null"), ("pos_item", "pos_sku", "unique"),
    ("pos_item", "upc", "not_null"), ("pos_item", "upc", "digits12"), ("pos_item", "name", "not_null"),
    ("pos_item", "status", "accepted_values:'ACTIVE','DISCONTINUED','SEASONAL'"),
    ("ecom_catalog", "ecom_sku", "not_null"), ("ecom_catalog", "ecom_sku", "unique"),
    ("ecom_catalog", "gtin", "not_null"),
    ("supplier_catalog", "supplier_sku", "not_null"), ("supplier_catalog", "supplier_sku", "unique"),
    ("pricing", "product_upc", "not_null"), ("pricing", "price", "between"),
    ("stg_pos_item", "upc", "not_null"), ("stg_pos_item", "upc", "unique"),
    ("stg_pos_item", "source_system", "not_null"), ("stg_pos_item", "source_system", "accepted_values:'pos'"),
    ("stg_ecom_catalog", "gtin", "not_null"), ("stg_ecom_catalog", "gtin", "unique"),
    ("stg_ecom_catalog", "source_system", "not_null"),
    ("stg_ecom_catalog", "source_system", "accepted_values:'ecom'"),
    ("stg_supplier_catalog", "gtin", "not_null"), ("stg_supplier_catalog", "source_system", "not_null"),
    ("stg_supplier_catalog", "source_system", "accepted_values:'supplier'"),
    ("stg_pricing", "upc_gtin", "not_null"),
    ("s_product_keys", "product_key", "not_null"), ("s_product_keys", "product_key", "unique"),
    ("s_product_keys", "natural_key", "not_null"),
    ("s_product_attributes", "product_key", "not_null"), ("s_product_attributes", "product_key", "unique"),
    ("s_product_attributes", "product_key", "relationship"),
    ("s_product_attributes", "product_name", "not_null"), ("s_product_attributes", "is_active", "not_null"),
    ("s_product_attributes", "is_active", "accepted_values:true,false"),
    ("s_product_pricing", "upc_gtin", "not_null"), ("s_product_pricing", "price_store", "between"),
    ("dim_product_master", "*", "equal_rowcount"),
    ("dim_product_master", "product_key", "not_null"), ("dim_product_master", "product_key", "unique"),
    ("dim_product_master", "product_name", "not_null"), ("dim_product_master", "upc_gtin", "not_null"),
    ("dim_product_master", "price_store", "between"),
    ("v_product_master", "product_key", "not_null"), ("v_product_master", "product_key", "unique"),
]


def _check_sql(relation: str, column: str, kind: str) -> str:
    rel = "dim_product_master" if relation == "v_product_master" else relation
    name = kind.split(":")[0]
    if name == "not_null":
        count = f"(SELECT count(*) FROM {rel} WHERE {column} IS NULL)"
    elif name == "unique":
        count = (f"(SELECT count(*) FROM (SELECT {column} FROM {rel} WHERE {column} IS NOT NULL "
                 f"GROUP BY {column} HAVING count(*) > 1))")
    elif name == "accepted_values":
        values = kind.split(":", 1)[1]
        count = f"(SELECT count(DISTINCT {column}) FROM {rel} WHERE {column} NOT IN ({values}))"
    elif name == "digits12":
        count = f"(SELECT count(*) FROM {rel} WHERE NOT regexp_full_match({column}, '[0-9]{{12}}'))"
    elif name == "between":
        count = f"(SELECT count(*) FROM {rel} WHERE {column} < 0 OR {column} > 10000)"
    elif name == "relationship":
        count = (f"(SELECT count(*) FROM {rel} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                 f"(SELECT 1 FROM s_product_keys p WHERE p.product_key = c.{column}))")
    else:
        count = ("(SELECT CASE WHEN (SELECT count(*) FROM dim_product_master) = "
                 "(SELECT count(*) FROM s_product_keys) THEN 0 ELSE 1 END)")
    cid = f"{relation}.{column}.{name}"
    return (f"SELECT '{cid}' AS check_id, '{relation}' AS relation, '{column}' AS column_name, "
            f"'{name}' AS kind, CAST({count} AS BIGINT) AS failures")


CHECK_SUITE_SQL = (
    "SELECT *, failures = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(_check_sql(*c) for c in _CHECKS)
    + "\n)"
)
