"""The declared checks of the product master and the jobs that run them.

Forty-four checks cover the four raw feeds and every derived relation:
identifiers present and unique, codes of twelve digits, status and source
tags from their lists, prices within bounds, attributes pointing to
existing keys, and one master row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.config import MAX_PRICE, MIN_PRICE
from shelfline.operators.quality import (
    ACCEPTED_VALUES,
    BETWEEN,
    DIGITS12,
    EQUAL_ROWCOUNT,
    NOT_NULL,
    RELATIONSHIP,
    UNIQUE,
    Check,
    run_check_suite,
)


def _nn(rel, col):
    return Check(rel, col, NOT_NULL)


def _uq(rel, col):
    return Check(rel, col, UNIQUE)


def _av(rel, col, *values):
    return Check(rel, col, ACCEPTED_VALUES, values=values)


def _bt(rel, col):
    return Check(rel, col, BETWEEN, low=MIN_PRICE, high=MAX_PRICE)


DECLARED_CHECKS: list[Check] = [
    _nn("pos_item", "pos_sku"), _uq("pos_item", "pos_sku"),
    _nn("pos_item", "upc"), Check("pos_item", "upc", DIGITS12),
    _nn("pos_item", "name"),
    _av("pos_item", "status", "ACTIVE", "DISCONTINUED", "SEASONAL"),
    _nn("ecom_catalog", "ecom_sku"), _uq("ecom_catalog", "ecom_sku"), _nn("ecom_catalog", "gtin"),
    _nn("supplier_catalog", "supplier_sku"), _uq("supplier_catalog", "supplier_sku"),
    _nn("pricing", "product_upc"), _bt("pricing", "price"),
    _nn("stg_pos_item", "upc"), _uq("stg_pos_item", "upc"),
    _nn("stg_pos_item", "source_system"), _av("stg_pos_item", "source_system", "pos"),
    _nn("stg_ecom_catalog", "gtin"), _uq("stg_ecom_catalog", "gtin"),
    _nn("stg_ecom_catalog", "source_system"), _av("stg_ecom_catalog", "source_system", "ecom"),
    _nn("stg_supplier_catalog", "gtin"),
    _nn("stg_supplier_catalog", "source_system"), _av("stg_supplier_catalog", "source_system", "supplier"),
    _nn("stg_pricing", "upc_gtin"),
    _nn("s_product_keys", "product_key"), _uq("s_product_keys", "product_key"),
    _nn("s_product_keys", "natural_key"),
    _nn("s_product_attributes", "product_key"), _uq("s_product_attributes", "product_key"),
    Check("s_product_attributes", "product_key", RELATIONSHIP, other="s_product_keys", other_column="product_key"),
    _nn("s_product_attributes", "product_name"),
    _nn("s_product_attributes", "is_active"), _av("s_product_attributes", "is_active", True, False),
    _nn("s_product_pricing", "upc_gtin"), _bt("s_product_pricing", "price_store"),
    Check("dim_product_master", "*", EQUAL_ROWCOUNT, other="s_product_keys"),
    _nn("dim_product_master", "product_key"), _uq("dim_product_master", "product_key"),
    _nn("dim_product_master", "product_name"), _nn("dim_product_master", "upc_gtin"),
    _bt("dim_product_master", "price_store"),
    _nn("v_product_master", "product_key"), _uq("v_product_master", "product_key"),
]


def check_report(spark: SparkSession, relations: dict[str, DataFrame]) -> DataFrame:
    return run_check_suite(spark, relations, DECLARED_CHECKS)
