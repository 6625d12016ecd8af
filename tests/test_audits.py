"""Audit and report jobs against their DuckDB reference SQL."""

from __future__ import annotations

from functools import cache

import pytest

from shelfline.operators.audit import supplier_coverage
from shelfline.plans import audit_sql as sql
from shelfline.plans import audits, core, refresh
from shelfline.plans.check_sql import CHECK_SUITE_SQL
from tests.compare import assert_same
from tests.conftest import duck_with_layers

CASES = [
    ("check_rowcount_variance", sql.ROWCOUNT_VARIANCE_SQL),
    ("check_column_types", sql.COLUMN_TYPE_FIT_SQL),
    ("duplicate_source_skus", sql.DUPLICATE_SKUS_SQL),
    ("invalid_upc_codes", sql.INVALID_CODES_SQL),
    ("prices_out_of_range", sql.OUT_OF_RANGE_PRICES_SQL),
    ("unmatched_price_rows", sql.UNMATCHED_PRICES_SQL),
    ("duplicate_current_prices", sql.DUPLICATE_CURRENT_SQL),
    ("price_validity_conflicts", sql.VALIDITY_CONFLICTS_SQL),
    ("channel_value_audit", sql.CHANNEL_VALUES_SQL),
    ("size_parse_failures", sql.SIZE_FAILURES_SQL),
    ("standardize_gtin", sql.STANDARDIZED_CODES_SQL),
    ("product_keys_standardized", sql.STANDARDIZED_KEYS_SQL),
    ("most_repeated_codes", sql.MOST_REPEATED_CODES_SQL),
    ("brand_variants", sql.BRAND_VARIANTS_SQL),
    ("brand_conflicts", sql.BRAND_CONFLICTS_SQL),
    ("brand_summary", sql.BRAND_SUMMARY_SQL),
    ("supplier_coverage", sql.SUPPLIER_COVERAGE_SQL),
    ("source_coverage_summary", sql.SOURCE_COMBINATIONS_SQL),
    ("completeness_by_category", sql.COMPLETENESS_BY_CATEGORY_SQL),
    ("price_change_log", sql.PRICE_CHANGE_LOG_SQL),
    ("price_outliers", sql.PRICE_OUTLIERS_SQL),
    ("price_coverage_by_month", sql.PRICE_COVERAGE_BY_MONTH_SQL),
    ("price_variance_alerts", sql.PRICE_VARIANCE_ALERTS_SQL),
    ("price_variance_by_category", sql.PRICE_VARIANCE_BY_CATEGORY_SQL),
    ("inactive_with_current_price", sql.INACTIVE_WITH_PRICE_SQL),
    ("quarantine_price_rows", sql.QUARANTINE_SQL),
    ("stale_catalog_skus", sql.STALE_SKUS_SQL),
    ("active_without_price", sql.ACTIVE_WITHOUT_PRICE_SQL),
]


@pytest.fixture(scope="module")
def layers(spark):
    """DuckDB over the tables and layers of a folder, opened once."""
    return cache(lambda data_dir: duck_with_layers(spark, data_dir))


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_audit_matches_reference(spark, layers, request, which, name, query):
    data_dir = request.getfixturevalue(which)
    df = getattr(audits, name)(spark, data_dir)
    assert_same(df, layers(data_dir), query)


@pytest.mark.parametrize("name,query", [
    ("duplicate_products_by_description", sql.DUPLICATE_DESCRIPTIONS_SQL),
    ("match_uncoded_records", sql.MATCH_UNCODED_SQL),
], ids=["duplicate_products_by_description", "match_uncoded_records"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_description_audits(spark, layers, request, which, name, query):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(audits, name)(spark, data_dir), layers(data_dir), query)


@pytest.mark.parametrize("name,query", [
    ("survive_configured", sql.SURVIVE_CONFIGURED_SQL), ("attribute_lineage", sql.ATTRIBUTE_LINEAGE_SQL),
    ("prices_as_of", sql.PRICES_AS_OF_SQL), ("current_prices_all_channels", sql.CURRENT_PRICES_ALL_CHANNELS_SQL),
], ids=["survive_configured", "attribute_lineage", "prices_as_of", "current_prices_all_channels"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_configured_values_and_prices(spark, layers, request, which, name, query):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(core, name)(spark, data_dir), layers(data_dir), query)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_check_suite(spark, layers, request, which):
    data_dir = request.getfixturevalue(which)
    report = refresh.run_check_suite(spark, data_dir)
    assert report.count() == 44
    assert_same(report, layers(data_dir), CHECK_SUITE_SQL)


def test_case_codes(spark):
    """Made-up offers: 14 digits are a case code unless two zeros lead to a unit code."""
    codes = ["10012345678902", "01012345678902", "00012345678905", "012345678905", "1001234567890a", " 10012345678902", None, "10012345678902"]
    offers = spark.createDataFrame([("S", f"s{i}", c) for i, c in enumerate(codes)], "supplier_name string, supplier_sku string, gtin string")
    sold = spark.createDataFrame([("012345678905",)], "upc string")
    found = supplier_coverage(offers, sold, sold.selectExpr("upc AS gtin").where("false")).collect()
    assert [tuple(r) for r in found] == [("S", 8, 8, 6, 1, 2)]
