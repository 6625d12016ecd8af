"""Reference SQL (DuckDB dialect) stating what the audit and report jobs return.

Each constant is a complete query over the raw feed tables registered as
views under their own names. The tests run them in DuckDB and compare.
"""

from __future__ import annotations

# Staged catalog rows beside the product whose code they carry; products without such a row stay.
_MATCHED = """
WITH records AS (
  SELECT 'pos' AS src, upc AS raw_id, name AS product_name, brand, category, subcategory, size_value, size_uom FROM stg_pos_item
  UNION ALL BY NAME
  SELECT 'ecom' AS src, gtin AS raw_id, title AS product_name, brand, category, size_value, size_uom FROM stg_ecom_catalog
  UNION ALL BY NAME
  SELECT 'supplier' AS src, gtin AS raw_id, description AS product_name, brand FROM stg_supplier_catalog),
keyed AS (SELECT DISTINCT natural_key, product_key FROM s_product_keys),
matched AS (SELECT k.natural_key, k.product_key, r.* FROM keyed k LEFT JOIN records r ON r.raw_id = k.natural_key)
"""
_CANON = "CASE WHEN lower(channel) IN ('store', 'ecom') THEN lower(channel) ELSE channel END"
_PLAIN = "' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *'"
_CODES = """
codes AS (
  SELECT 'pos_item' AS tbl, 'pos' AS source_system, upc AS code FROM pos_item
  UNION ALL SELECT 'ecom_catalog', 'ecom', gtin FROM ecom_catalog
  UNION ALL SELECT 'supplier_catalog', 'supplier', gtin FROM supplier_catalog
  UNION ALL SELECT 'pricing', 'pricing', product_upc FROM pricing)
"""

ROWCOUNT_VARIANCE_SQL = """
WITH d AS (
  SELECT 'pos_item' AS feed, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS day FROM pos_item
  UNION ALL SELECT 'ecom_catalog', CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) FROM ecom_catalog
  UNION ALL SELECT 'supplier_catalog', CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) FROM supplier_catalog),
c AS (SELECT feed, day, count(*) AS n FROM d GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
g AS (SELECT f.feed, days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
      FROM days CROSS JOIN (VALUES ('pos_item'), ('ecom_catalog'), ('supplier_catalog')) f(feed)
      LEFT JOIN c ON c.feed = f.feed AND c.day = days.day),
b AS (SELECT *, CAST(coalesce(lag(row_count) OVER (PARTITION BY feed ORDER BY day), 0) AS BIGINT) AS baseline_count FROM g)
SELECT feed, day AS delivery_date, row_count, baseline_count,
       CASE WHEN baseline_count > 0 THEN abs(row_count - baseline_count) * 100.0 / baseline_count END AS variance_pct,
       CASE WHEN baseline_count > 0 THEN abs(row_count - baseline_count) * 100 > 20 * baseline_count
            ELSE row_count > 0 END AS failed
FROM b
"""

COLUMN_TYPE_FIT_SQL = f"""
SELECT 'pos_item' AS relation, 'size' AS column_name, 'double' AS declared_type,
       CAST(count(size) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE size IS NOT NULL AND NOT regexp_full_match(size, {_PLAIN})) AS BIGINT) AS bad_values
FROM pos_item
UNION ALL
SELECT 'ecom_catalog', 'net_content', 'double', count(net_content),
       count(*) FILTER (WHERE net_content IS NOT NULL AND NOT regexp_full_match(net_content, {_PLAIN}))
FROM ecom_catalog
UNION ALL
SELECT 'supplier_catalog', 'case_size', 'double', count(case_size),
       count(*) FILTER (WHERE case_size IS NOT NULL AND NOT regexp_full_match(case_size, {_PLAIN}))
FROM supplier_catalog
"""

DUPLICATE_SKUS_SQL = """
SELECT 'pos' AS source_system, pos_sku AS sku, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (pos_sku, upc, name, brand, size, size_uom, category, subcategory, status, extracted_at)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT upc) AS BIGINT) AS distinct_codes
FROM pos_item GROUP BY pos_sku HAVING count(*) >= 2
UNION ALL
SELECT 'ecom', ecom_sku, count(*),
       count(DISTINCT (ecom_sku, gtin, title, brand, net_content, net_uom, category, status, extracted_at)),
       count(DISTINCT gtin)
FROM ecom_catalog GROUP BY ecom_sku HAVING count(*) >= 2
UNION ALL
SELECT 'supplier', supplier_sku, count(*),
       count(DISTINCT (supplier_sku, supplier_name, gtin, description, brand, case_size, case_uom, extracted_at)),
       count(DISTINCT gtin)
FROM supplier_catalog GROUP BY supplier_sku HAVING count(*) >= 2
"""

INVALID_CODES_SQL = "WITH " + _CODES + """
SELECT source_system, code, CAST(count(*) AS BIGINT) AS "rows",
       CAST(length(regexp_replace(code, '[^0-9]', '', 'g')) AS INTEGER) AS digit_count,
       regexp_matches(code, '[^0-9]') AS has_non_digit
FROM codes WHERE code IS NOT NULL AND NOT regexp_full_match(code, '[0-9]{12}')
GROUP BY source_system, code
"""

OUT_OF_RANGE_PRICES_SQL = "SELECT * FROM pricing WHERE price IS NOT NULL AND (price < 0 OR price > 10000)"

UNMATCHED_PRICES_SQL = """
SELECT * FROM pricing p
WHERE p.product_upc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_product_keys k WHERE k.natural_key = p.product_upc)
"""

DUPLICATE_CURRENT_SQL = f"""
WITH r AS (SELECT DISTINCT product_upc, {_CANON} AS channel, price, "current", valid_from, valid_to, received_at
           FROM pricing WHERE "current" AND product_upc IS NOT NULL AND channel IS NOT NULL)
SELECT product_upc, channel, CAST(count(*) AS BIGINT) AS current_rows,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices, min(price) AS min_price, max(price) AS max_price
FROM r GROUP BY ALL HAVING count(*) >= 2
"""

# Brute force over days: each covering row is expanded to its days, fine for a test oracle.
VALIDITY_CONFLICTS_SQL = f"""
WITH r AS (SELECT DISTINCT product_upc, {_CANON} AS channel, price, "current", valid_from, valid_to, received_at
           FROM pricing WHERE product_upc IS NOT NULL AND channel IS NOT NULL AND valid_from IS NOT NULL),
rn AS (SELECT *, row_number() OVER () AS id FROM r),
ok AS (SELECT * FROM rn WHERE valid_to IS NULL OR valid_to >= valid_from),
pairs AS (
  SELECT a.product_upc, a.channel, count(*) AS n FROM ok a JOIN ok b
    ON a.product_upc = b.product_upc AND a.channel = b.channel AND a.id < b.id
   AND greatest(a.valid_from, b.valid_from) <= least(coalesce(a.valid_to, DATE '9999-12-31'), coalesce(b.valid_to, DATE '9999-12-31'))
  GROUP BY ALL),
bounds AS (SELECT product_upc, channel, min(valid_from) AS lo, max(valid_from) AS hi FROM ok GROUP BY ALL),
days AS (SELECT product_upc, channel, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
gaps AS (
  SELECT d.product_upc, d.channel, count(*) AS n FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM ok o WHERE o.product_upc = d.product_upc AND o.channel = d.channel
                    AND o.valid_from <= d.day AND (o.valid_to IS NULL OR d.day <= o.valid_to))
  GROUP BY ALL),
bad AS (SELECT product_upc, channel, count(*) AS n FROM rn WHERE valid_to < valid_from GROUP BY ALL),
keys AS (SELECT product_upc, channel FROM rn GROUP BY ALL)
SELECT k.product_upc, k.channel, CAST(coalesce(p.n, 0) AS BIGINT) AS overlapping_pairs,
       CAST(coalesce(g.n, 0) AS BIGINT) AS uncovered_days, CAST(coalesce(b.n, 0) AS BIGINT) AS invalid_rows
FROM keys k LEFT JOIN pairs p USING (product_upc, channel) LEFT JOIN gaps g USING (product_upc, channel)
LEFT JOIN bad b USING (product_upc, channel)
WHERE coalesce(p.n, 0) > 0 OR coalesce(g.n, 0) > 0 OR coalesce(b.n, 0) > 0
"""

CHANNEL_VALUES_SQL = f"""
SELECT channel AS raw_channel, {_CANON} AS staged_channel, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE "current") AS BIGINT) AS current_rows
FROM pricing GROUP BY channel
"""

SIZE_FAILURES_SQL = f"""
WITH s AS (SELECT 'pos' AS source_system, size AS raw_value FROM pos_item
           UNION ALL SELECT 'ecom', net_content FROM ecom_catalog
           UNION ALL SELECT 'supplier', case_size FROM supplier_catalog)
SELECT source_system, raw_value, CAST(count(*) AS BIGINT) AS "rows" FROM s
WHERE raw_value IS NOT NULL AND NOT regexp_full_match(raw_value, {_PLAIN}) GROUP BY ALL
"""

# Spaces, tabs, no-break spaces and hyphens are removed before the digit test.
_STRIP = "'[ \t\u00a0-]'"
_GTIN = f"""
CASE WHEN regexp_full_match(regexp_replace(raw_code, {_STRIP}, '', 'g'), '[0-9]{{8,14}}')
     THEN lpad(regexp_replace(raw_code, {_STRIP}, '', 'g'), 14, '0') END
"""

STANDARDIZED_CODES_SQL = "WITH " + _CODES + f"""
, c AS (SELECT code AS raw_code, CAST(count(*) AS BIGINT) AS occurrences FROM codes WHERE code IS NOT NULL GROUP BY 1),
g AS (SELECT raw_code, {_GTIN} AS gtin14, occurrences FROM c)
SELECT raw_code, gtin14, gtin14 IS NOT NULL AS valid,
       CASE WHEN gtin14 IS NOT NULL THEN
         (10 - (list_sum([CAST(substr(gtin14, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END
                          FOR i IN range(1, 14)]) % 10)) % 10 = CAST(substr(gtin14, 14, 1) AS INTEGER)
       END AS check_digit_ok,
       occurrences
FROM g
"""

STANDARDIZED_KEYS_SQL = "WITH " + _CODES + f"""
, g AS (SELECT source_system, code AS raw_code, {_GTIN} AS gtin14 FROM codes WHERE tbl <> 'pricing')
SELECT gtin14 AS natural_key, md5(gtin14) AS product_key, CAST(count(DISTINCT raw_code) AS BIGINT) AS raw_variants,
       CAST(count(DISTINCT source_system) AS BIGINT) AS sources
FROM g WHERE gtin14 IS NOT NULL GROUP BY gtin14
"""

MOST_REPEATED_CODES_SQL = "WITH " + _CODES + """
SELECT code,
       CAST(count(*) FILTER (WHERE tbl = 'pos_item') AS BIGINT) AS pos_rows,
       CAST(count(*) FILTER (WHERE tbl = 'ecom_catalog') AS BIGINT) AS ecom_rows,
       CAST(count(*) FILTER (WHERE tbl = 'supplier_catalog') AS BIGINT) AS supplier_rows,
       CAST(count(*) FILTER (WHERE tbl = 'pricing') AS BIGINT) AS price_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM codes WHERE code IS NOT NULL GROUP BY code ORDER BY total_rows DESC, code LIMIT 20
"""

_BRAND_KEY = "nullif(regexp_replace(lower({c}), '[^\\p{{L}}\\p{{N}}]', '', 'g'), '')"

BRAND_VARIANTS_SQL = f"""
WITH b AS (SELECT brand FROM pos_item UNION ALL SELECT brand FROM ecom_catalog UNION ALL SELECT brand FROM supplier_catalog),
s AS (SELECT brand, {_BRAND_KEY.format(c='brand')} AS brand_key, count(*) AS n FROM b WHERE brand IS NOT NULL GROUP BY brand)
SELECT brand_key, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS "rows",
       arg_min(brand, (-n, brand)) AS most_common
FROM s WHERE brand_key IS NOT NULL GROUP BY brand_key HAVING count(*) >= 2
"""

BRAND_CONFLICTS_SQL = _MATCHED + f"""
, k AS (SELECT product_key, natural_key, src, {_BRAND_KEY.format(c='brand')} AS bk FROM matched WHERE src IS NOT NULL)
SELECT k.product_key, k.natural_key AS upc_gtin, CAST(count(DISTINCT bk) AS BIGINT) AS brand_keys,
       CAST(count(DISTINCT CASE WHEN bk IS NOT NULL THEN src END) AS BIGINT) AS sources_with_brand,
       any_value(a.brand) AS surviving_brand
FROM k JOIN s_product_attributes a ON a.product_key = k.product_key
GROUP BY k.product_key, k.natural_key HAVING count(DISTINCT bk) >= 2
"""

BRAND_SUMMARY_SQL = """
SELECT brand, CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_products,
       CAST(count(best_price) AS BIGINT) AS priced_products,
       avg(CAST(best_price AS DOUBLE)) AS avg_best_price
FROM dim_product_master WHERE brand IS NOT NULL GROUP BY brand ORDER BY products DESC, brand LIMIT 50
"""

SUPPLIER_COVERAGE_SQL = """
WITH sold AS (SELECT upc AS c FROM pos_item WHERE upc IS NOT NULL UNION SELECT gtin FROM ecom_catalog WHERE gtin IS NOT NULL)
SELECT supplier_name, CAST(count(*) AS BIGINT) AS offers, CAST(count(DISTINCT supplier_sku) AS BIGINT) AS skus,
       CAST(count(DISTINCT gtin) AS BIGINT) AS codes,
       CAST(count(DISTINCT CASE WHEN gtin IN (SELECT c FROM sold) THEN gtin END) AS BIGINT) AS codes_sold,
       CAST(count(DISTINCT CASE WHEN regexp_full_match(gtin, '(0[1-9]|[1-9][0-9])[0-9]{12}') THEN gtin END) AS BIGINT) AS case_codes
FROM stg_supplier_catalog GROUP BY supplier_name
"""

SOURCE_COMBINATIONS_SQL = _MATCHED + """
, p AS (SELECT m.product_key, coalesce(string_agg(DISTINCT m.src, '+' ORDER BY m.src), '') AS sources
        FROM matched m GROUP BY m.product_key)
SELECT p.sources, CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE a.is_active) AS BIGINT) AS active_products
FROM p JOIN s_product_attributes a ON a.product_key = p.product_key GROUP BY p.sources
"""

COMPLETENESS_BY_CATEGORY_SQL = """
SELECT category, data_quality_status, CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_products
FROM dim_product_master GROUP BY ALL
"""

PRICE_CHANGE_LOG_SQL = f"""
WITH d AS (SELECT product_upc, {_CANON} AS channel, valid_from, max(price) AS price FROM pricing
           WHERE product_upc IS NOT NULL AND channel IS NOT NULL AND valid_from IS NOT NULL AND price IS NOT NULL
           GROUP BY ALL),
l AS (SELECT *, lag(valid_from) OVER w AS previous_from, lag(price) OVER w AS previous_price FROM d
      WINDOW w AS (PARTITION BY product_upc, channel ORDER BY valid_from))
SELECT product_upc, channel, valid_from, price, previous_from, previous_price,
       CASE WHEN previous_price <> 0
            THEN CAST(price - previous_price AS DOUBLE) * 100.0 / CAST(previous_price AS DOUBLE) END AS change_pct
FROM l WHERE previous_from IS NOT NULL
"""

PRICE_OUTLIERS_SQL = f"""
WITH r AS (SELECT DISTINCT product_upc, {_CANON} AS channel, price, "current", valid_from, valid_to, received_at
           FROM pricing WHERE product_upc IS NOT NULL AND channel IS NOT NULL AND price > 0),
m AS (SELECT product_upc, channel, median(CAST(price AS DOUBLE)) AS median_price FROM r
      GROUP BY ALL HAVING count(*) >= 3)
SELECT r.product_upc, r.channel, r.price, r."current", r.valid_from, r.valid_to, m.median_price,
       CAST(r.price AS DOUBLE) / m.median_price AS ratio
FROM r JOIN m USING (product_upc, channel)
WHERE CAST(r.price AS DOUBLE) > 3 * m.median_price OR CAST(r.price AS DOUBLE) < m.median_price / 3
"""

PRICE_COVERAGE_BY_MONTH_SQL = f"""
WITH r AS (SELECT product_upc, {_CANON} AS channel, valid_from, valid_to FROM pricing
           WHERE price IS NOT NULL AND valid_from IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
grid AS (SELECT month_start, channel FROM months CROSS JOIN (VALUES ('store'), ('ecom')) c(channel))
SELECT g.month_start, g.channel,
       CAST(count(DISTINCT r.product_upc) AS BIGINT) AS products, CAST(count(r.channel) AS BIGINT) AS rows_valid
FROM grid g LEFT JOIN r ON r.channel = g.channel AND r.valid_from <= g.month_start
  AND (r.valid_to IS NULL OR g.month_start <= r.valid_to)
GROUP BY g.month_start, g.channel
"""

PRICE_VARIANCE_ALERTS_SQL = """
SELECT product_key, upc_gtin, product_name, category, price_store, price_ecom, price_variance_pct
FROM dim_product_master WHERE price_variance_pct > 20
"""

PRICE_VARIANCE_BY_CATEGORY_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE price_store IS NOT NULL AND price_ecom IS NOT NULL) AS BIGINT) AS priced_both,
       CAST(count(price_variance_pct) AS BIGINT) AS with_variance,
       avg(price_variance_pct) AS mean_variance_pct, max(price_variance_pct) AS max_variance_pct,
       CAST(count(*) FILTER (WHERE price_variance_pct > 20) AS BIGINT) AS over_threshold
FROM dim_product_master GROUP BY category
"""

INACTIVE_WITH_PRICE_SQL = """
SELECT product_key, upc_gtin, product_name, source_count, price_store, price_ecom, best_price
FROM dim_product_master WHERE NOT is_active AND best_price IS NOT NULL
"""

QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN product_upc IS NULL OR trim(product_upc, ' ') = '' THEN 'missing_code'
    WHEN channel IS NULL THEN 'missing_channel'
    WHEN price IS NULL THEN 'missing_price'
    WHEN price < 0 OR price > 10000 THEN 'price_out_of_range'
    WHEN valid_from IS NULL THEN 'missing_from'
    WHEN valid_to < valid_from THEN 'ends_before_start' END AS reason
  FROM pricing) WHERE reason IS NOT NULL
"""

# Lower-case NFC text with runs of Unicode white space as one space, trimmed.
_WHITE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _name_key(c: str) -> str:
    return "trim(regexp_replace(lower(nfc_normalize(" + c + ")), '" + _WHITE + "', ' ', 'g'), ' ')"


DUPLICATE_DESCRIPTIONS_SQL = f"""
WITH k AS (SELECT {_name_key('product_name')} AS name_key, {_BRAND_KEY.format(c='brand')} AS brand_key,
               size_value, size_uom, upc_gtin
        FROM dim_product_master
        WHERE product_name IS NOT NULL AND brand IS NOT NULL AND size_value IS NOT NULL AND size_uom IS NOT NULL)
SELECT name_key, brand_key, size_value, size_uom, CAST(count(*) AS BIGINT) AS products,
       min(upc_gtin) AS min_upc, max(upc_gtin) AS max_upc
FROM k GROUP BY ALL HAVING count(*) >= 2
"""

MATCH_UNCODED_SQL = f"""
WITH d AS (
  SELECT DISTINCT 'pos' AS source_system, pos_sku AS sku, upc AS raw_code, name, brand, size_value, size_uom
  FROM stg_pos_item
  UNION SELECT 'ecom', ecom_sku, gtin, title, brand, size_value, size_uom FROM stg_ecom_catalog
  UNION SELECT 'supplier', supplier_sku, gtin, description, brand, NULL, NULL FROM stg_supplier_catalog),
k AS (
  SELECT *, {_name_key('name')} AS name_key, {_BRAND_KEY.format(c='brand')} AS brand_key,
         (trim(raw_code, ' ') IS NULL OR trim(raw_code, ' ') = '' OR regexp_full_match(trim(raw_code, ' '), '0+')
          OR NOT regexp_full_match(regexp_replace(raw_code, {_STRIP}, '', 'g'), '[0-9]{{8,14}}')) AS uncoded
  FROM d),
ref AS (
  SELECT source_system, name_key, brand_key, size_value, size_uom,
         count(DISTINCT trim(raw_code, ' ')) AS candidates, min(trim(raw_code, ' ')) AS natural_key
  FROM k WHERE NOT uncoded AND name_key IS NOT NULL AND name_key <> '' GROUP BY ALL)
SELECT u.source_system, u.sku, u.raw_code, u.name, u.brand, u.size_value, u.size_uom,
       CASE WHEN u.name_key IS NULL OR u.name_key = '' THEN 'no_name'
            WHEN coalesce(r.candidates, 0) = 0 THEN 'unmatched'
            WHEN r.candidates = 1 THEN 'matched' ELSE 'ambiguous' END AS match_status,
       CAST(coalesce(r.candidates, 0) AS BIGINT) AS candidates,
       CASE WHEN r.candidates = 1 THEN md5(r.natural_key) END AS product_key,
       CASE WHEN r.candidates = 1 THEN r.natural_key END AS upc_gtin
FROM k u LEFT JOIN ref r
  ON u.source_system IS NOT DISTINCT FROM r.source_system AND u.name_key IS NOT DISTINCT FROM r.name_key
 AND u.brand_key IS NOT DISTINCT FROM r.brand_key AND u.size_value IS NOT DISTINCT FROM r.size_value
 AND u.size_uom IS NOT DISTINCT FROM r.size_uom
WHERE u.uncoded
"""

STALE_SKUS_SQL = """
WITH r AS (SELECT 'pos' AS source_system, pos_sku AS sku, extracted_at FROM pos_item
           UNION ALL SELECT 'ecom', ecom_sku, extracted_at FROM ecom_catalog
           UNION ALL SELECT 'supplier', supplier_sku, extracted_at FROM supplier_catalog),
s AS (SELECT source_system, sku, max(extracted_at) AS last_extracted_at FROM r GROUP BY ALL),
f AS (SELECT source_system, max(last_extracted_at) AS feed_last_extracted_at FROM s GROUP BY ALL)
SELECT s.source_system, s.sku, s.last_extracted_at, f.feed_last_extracted_at,
       CAST(date_diff('day', CAST(s.last_extracted_at AT TIME ZONE 'UTC' AS DATE),
                      CAST(f.feed_last_extracted_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_silent
FROM s JOIN f USING (source_system)
WHERE date_diff('day', CAST(s.last_extracted_at AT TIME ZONE 'UTC' AS DATE),
                CAST(f.feed_last_extracted_at AT TIME ZONE 'UTC' AS DATE)) > 7
"""

ACTIVE_WITHOUT_PRICE_SQL = """
SELECT product_key, upc_gtin, product_name, brand, category, source_count
FROM dim_product_master WHERE is_active AND price_store IS NULL AND price_ecom IS NULL
"""

PRICES_AS_OF_SQL = f"""
SELECT product_upc AS upc_gtin, max(price) FILTER ({_CANON} = 'store') AS price_store, max(price) FILTER ({_CANON} = 'ecom') AS price_ecom
FROM pricing WHERE DATE '2026-03-31' BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31') GROUP BY product_upc
"""

CURRENT_PRICES_ALL_CHANNELS_SQL = f"""
SELECT product_upc AS upc_gtin, {_CANON} AS channel, max(price) AS price, CAST(count(*) AS BIGINT) AS "rows"
FROM pricing WHERE "current" GROUP BY ALL
"""

# Surviving attributes and their winning source from the source_priority table.
_CONFIGURED = _MATCHED + r"""
, long_values AS (
  SELECT m.product_key, m.natural_key, a.attribute, m.src,
         CASE a.attribute WHEN 'product_name' THEN m.product_name WHEN 'brand' THEN m.brand
              WHEN 'category' THEN m.category WHEN 'size_uom' THEN m.size_uom
              WHEN 'subcategory' THEN m.subcategory END AS text_value,
         CASE WHEN a.attribute = 'size_value' THEN m.size_value END AS num_value
  FROM matched m CROSS JOIN (SELECT DISTINCT attribute FROM source_priority) a
  WHERE m.src IS NOT NULL),
per_source AS (
  SELECT l.product_key, l.natural_key, l.attribute, l.src, p.priority,
         max(l.text_value) AS text_value, max(l.num_value) AS num_value
  FROM long_values l JOIN source_priority p ON p.attribute = l.attribute AND p.source_system = l.src
  WHERE l.text_value IS NOT NULL OR l.num_value IS NOT NULL
  GROUP BY ALL),
winners AS (
  SELECT product_key, natural_key, attribute,
         arg_min(src, priority) AS winning_source,
         arg_min(text_value, priority) AS text_value, arg_min(num_value, priority) AS num_value
  FROM per_source GROUP BY ALL)
"""

SURVIVE_CONFIGURED_SQL = _CONFIGURED + """
SELECT k.product_key, k.natural_key AS upc_gtin,
       max(CASE WHEN w.attribute = 'product_name' THEN w.text_value END) AS product_name,
       max(CASE WHEN w.attribute = 'brand' THEN w.text_value END) AS brand,
       max(CASE WHEN w.attribute = 'category' THEN w.text_value END) AS category,
       max(CASE WHEN w.attribute = 'size_value' THEN w.num_value END) AS size_value,
       max(CASE WHEN w.attribute = 'size_uom' THEN w.text_value END) AS size_uom,
       max(CASE WHEN w.attribute = 'subcategory' THEN w.text_value END) AS subcategory
FROM keyed k LEFT JOIN winners w ON w.product_key = k.product_key
GROUP BY k.product_key, k.natural_key
"""

ATTRIBUTE_LINEAGE_SQL = _CONFIGURED + """
SELECT k.product_key, k.natural_key AS upc_gtin, a.attribute, w.winning_source
FROM keyed k CROSS JOIN (SELECT DISTINCT attribute FROM source_priority) a
LEFT JOIN winners w ON w.product_key = k.product_key AND w.attribute = a.attribute
"""
