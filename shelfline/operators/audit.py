"""Feed and master audits: code shapes, duplicates, brands, coverage and price reports.

Each function takes DataFrames and returns a DataFrame. Groupings aggregate
partially before their shuffle, so a value carried by a large share of the
rows (a placeholder code, a dominant supplier) reaches the reducer as one
partial row per map task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.config import ECOM, MAX_PRICE, MAX_ROWCOUNT_VARIANCE_PCT, MIN_PRICE, POS, STORE, SUPPLIER, WEB
from shelfline.functions.columns import (
    brand_key,
    canonical_channel,
    digit_count,
    gtin14,
    gtin_check_digit_ok,
    is_plain_decimal,
    is_twelve_digits,
    name_key,
    surrogate_key,
    utc_date,
)
from shelfline.operators.intervals import bit_sums, covered_month_mask, validity_conflicts

# Raw code column per feed table, and the source tag of each catalog table.
FEED_CODES = {"pos_item": "upc", "ecom_catalog": "gtin", "supplier_catalog": "gtin", "pricing": "product_upc"}
FEED_SOURCE = {"pos_item": POS, "ecom_catalog": ECOM, "supplier_catalog": SUPPLIER, "pricing": "pricing"}
SIZE_COLUMNS = {"pos_item": "size", "ecom_catalog": "net_content", "supplier_catalog": "case_size"}
SKU_COLUMNS = {"pos_item": "pos_sku", "ecom_catalog": "ecom_sku", "supplier_catalog": "supplier_sku"}
CATALOGS = ("pos_item", "ecom_catalog", "supplier_catalog")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tagged_codes(feeds: dict[str, DataFrame], tables=tuple(FEED_CODES)) -> DataFrame:
    """(table, source_system, code) for every row of the named feeds, raw and untrimmed."""
    return _union([
        feeds[t].select(F.lit(t).alias("table"), F.lit(FEED_SOURCE[t]).alias("source_system"),
                        F.col(FEED_CODES[t]).alias("code"))
        for t in tables
    ])


def rowcount_variance(feeds: dict[str, DataFrame], pct: float = MAX_ROWCOUNT_VARIANCE_PCT) -> DataFrame:
    """Per catalog and calendar day: rows, previous day's rows, change and whether it exceeds ``pct``.

    Days run from the first to the last delivery day over all catalogs,
    empty days included; the day grid is generated from the bounds, never
    collected.
    """
    days = _union([
        feeds[t].select(F.lit(t).alias("feed"), utc_date("extracted_at").alias("delivery_date"))
        for t in CATALOGS
    ])
    counts = days.groupBy("feed", "delivery_date").agg(F.count(F.lit(1)).alias("row_count"))
    grid = counts.agg(F.min("delivery_date").alias("lo"), F.max("delivery_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("delivery_date"),
    ).select("delivery_date", F.explode(F.array(*[F.lit(t) for t in CATALOGS])).alias("feed"))
    full = grid.join(counts, ["feed", "delivery_date"], "left").withColumn(
        "row_count", F.coalesce("row_count", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("feed").orderBy("delivery_date")
    base = F.coalesce(F.lag("row_count").over(w), F.lit(0)).cast("bigint")
    out = full.withColumn("baseline_count", base)
    diff = F.abs(F.col("row_count") - F.col("baseline_count"))
    return out.select(
        "feed", "delivery_date", "row_count", "baseline_count",
        F.when(F.col("baseline_count") > 0, diff * 100.0 / F.col("baseline_count")).alias("variance_pct"),
        F.when(F.col("baseline_count") > 0, diff * 100 > F.lit(pct) * F.col("baseline_count"))
        .otherwise(F.col("row_count") > 0).alias("failed"),
    )


def column_type_fit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per numeric text column: non-null values and those that are not plain decimals."""
    return _union([
        feeds[t].agg(
            F.lit(t).alias("relation"), F.lit(c).alias("column_name"), F.lit("double").alias("declared_type"),
            F.count(c).cast("bigint").alias("non_null_values"),
            F.count_if(F.col(c).isNotNull() & ~is_plain_decimal(c)).cast("bigint").alias("bad_values"),
        )
        for t, c in SIZE_COLUMNS.items()
    ])


def duplicate_skus(feeds: dict[str, DataFrame]) -> DataFrame:
    """Skus carried by two or more rows, with distinct full rows and distinct codes.

    Rows are first counted per distinct full row (one shuffle of whole rows,
    combined map-side), then the much smaller per-row counts are summed per
    sku, so whole rows are never expanded once per distinct count.
    """
    parts = []
    for t in CATALOGS:
        df = feeds[t]
        sku, code = SKU_COLUMNS[t], FEED_CODES[t]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            per_row.groupBy(F.col(sku).alias("sku")).agg(
                F.sum("__n").cast("bigint").alias("row_count"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                F.count_distinct(code).cast("bigint").alias("distinct_codes"),
            ).where("row_count >= 2").select(
                F.lit(FEED_SOURCE[t]).alias("source_system"), "sku", "row_count", "distinct_rows", "distinct_codes"
            )
        )
    return _union(parts)


def invalid_codes(feeds: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null raw codes per feed that are not exactly twelve ASCII digits."""
    codes = tagged_codes(feeds).where(F.col("code").isNotNull() & ~is_twelve_digits("code"))
    return codes.groupBy("source_system", "code").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_system", "code", F.col("rows").cast("bigint"),
        digit_count("code").alias("digit_count"),
        F.col("code").rlike("[^0-9]").alias("has_non_digit"),
    )


def out_of_range_prices(pricing: DataFrame, low=MIN_PRICE, high=MAX_PRICE) -> DataFrame:
    return pricing.where(F.col("price").isNotNull() & ((F.col("price") < low) | (F.col("price") > high)))


def unmatched_prices(pricing: DataFrame, keys: DataFrame) -> DataFrame:
    """Price rows whose code equals no natural key exactly (null codes are not listed)."""
    nk = keys.select(F.col("natural_key").alias("__nk")).distinct()
    rows = pricing.where(F.col("product_upc").isNotNull())
    return rows.join(nk, rows["product_upc"] == nk["__nk"], "left_anti")


def staged_channel_rows(pricing: DataFrame) -> DataFrame:
    return pricing.withColumn("channel", canonical_channel("channel"))


def duplicate_current(pricing: DataFrame) -> DataFrame:
    """Code and channel pairs with two or more distinct current rows.

    Distinct rows are counted per price first, so the per-pair counts need
    no distinct aggregate.
    """
    rows = staged_channel_rows(pricing).where(
        F.col("current") & F.col("product_upc").isNotNull() & F.col("channel").isNotNull()
    ).distinct()
    per_price = rows.groupBy("product_upc", "channel", "price").agg(F.count(F.lit(1)).alias("__n"))
    return per_price.groupBy("product_upc", "channel").agg(
        F.sum("__n").cast("bigint").alias("current_rows"),
        F.count("price").cast("bigint").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).where("current_rows >= 2")


def price_validity_conflicts(pricing: DataFrame) -> DataFrame:
    rows = staged_channel_rows(pricing).where(
        F.col("product_upc").isNotNull() & F.col("channel").isNotNull() & F.col("valid_from").isNotNull()
    ).distinct()
    out = validity_conflicts(rows, ["product_upc", "channel"])
    return out.where((F.col("overlapping_pairs") > 0) | (F.col("uncovered_days") > 0) | (F.col("invalid_rows") > 0))


def channel_values(pricing: DataFrame) -> DataFrame:
    return pricing.groupBy(F.col("channel").alias("raw_channel")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("current")).cast("bigint").alias("current_rows"),
    ).select("raw_channel", canonical_channel("raw_channel").alias("staged_channel"), "rows", "current_rows")


def size_failures(feeds: dict[str, DataFrame]) -> DataFrame:
    sizes = _union([
        feeds[t].select(F.lit(FEED_SOURCE[t]).alias("source_system"), F.col(c).alias("raw_value"))
        for t, c in SIZE_COLUMNS.items()
    ])
    bad = sizes.where(F.col("raw_value").isNotNull() & ~is_plain_decimal("raw_value"))
    return bad.groupBy("source_system", "raw_value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def standardized_codes(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw code with its 14-digit form, validity and check-digit result."""
    counts = tagged_codes(feeds).where(F.col("code").isNotNull()).groupBy(F.col("code").alias("raw_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences")
    )
    g = gtin14("raw_code")
    return counts.select(
        "raw_code", g.alias("gtin14"), g.isNotNull().alias("valid"), gtin_check_digit_ok(g).alias("check_digit_ok"),
        "occurrences",
    )


def standardized_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """Key registry on 14-digit codes with the raw variants and sources behind each.

    Raw variants are counted over distinct (14-digit code, raw code) pairs
    and sources as a bit mask, so no distinct aggregate expands the rows.
    """
    codes = tagged_codes(feeds, CATALOGS).select("source_system", "code", gtin14("code").alias("g"))
    src = F.col("source_system")
    bit = F.when(src == POS, 1).when(src == ECOM, 2).when(src == SUPPLIER, 4)
    pairs = codes.where(F.col("g").isNotNull()).groupBy("g", "code").agg(F.bit_or(bit).alias("__m"))
    return pairs.groupBy(F.col("g").alias("natural_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_variants"),
        F.bit_count(F.bit_or("__m")).cast("bigint").alias("sources"),
    ).select("natural_key", surrogate_key("natural_key").alias("product_key"), "raw_variants", "sources")


def most_repeated_codes(feeds: dict[str, DataFrame], n: int = 20) -> DataFrame:
    codes = tagged_codes(feeds).where(F.col("code").isNotNull())
    per = codes.groupBy("code").agg(
        *[F.count_if(F.col("table") == t).cast("bigint").alias(c) for t, c in
          (("pos_item", "pos_rows"), ("ecom_catalog", "ecom_rows"), ("supplier_catalog", "supplier_rows"),
           ("pricing", "price_rows"))],
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
    )
    return per.orderBy(F.col("total_rows").desc(), F.col("code").asc()).limit(n)


def brand_variants(feeds: dict[str, DataFrame]) -> DataFrame:
    brands = _union([feeds[t].select(F.col("brand")) for t in CATALOGS]).where(F.col("brand").isNotNull())
    per = brands.groupBy("brand").agg(F.count(F.lit(1)).alias("n")).withColumn("brand_key", brand_key("brand"))
    per = per.where(F.col("brand_key").isNotNull())
    return per.groupBy("brand_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("brand").alias("b")))["b"].alias("most_common"),
    ).where("spellings >= 2")


def duplicate_descriptions(master: DataFrame) -> DataFrame:
    rows = master.where(
        F.col("product_name").isNotNull() & F.col("brand").isNotNull()
        & F.col("size_value").isNotNull() & F.col("size_uom").isNotNull()
    ).select(
        name_key("product_name").alias("name_key"), brand_key("brand").alias("brand_key"),
        "size_value", "size_uom", "upc_gtin",
    )
    return rows.groupBy("name_key", "brand_key", "size_value", "size_uom").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.min("upc_gtin").alias("min_upc"),
        F.max("upc_gtin").alias("max_upc"),
    ).where("products >= 2")


def brand_conflicts(records: DataFrame) -> DataFrame:
    """Products whose matched catalog rows disagree on brand key, with the surviving brand.

    ``records`` are keyed records (see survivorship). Rows are first reduced
    to one row per product, source and brand key holding that group's
    greatest brand, so the distinct counts run over those few rows rather
    than over every catalog row; the surviving brand is settled in the same
    pass, so there is no join back to the attributes.
    """
    m = F.col("matched")
    per_key = records.groupBy(
        "natural_key", "source_system", F.when(m, brand_key("brand")).alias("bk")
    ).agg(F.max(F.when(m, F.col("brand"))).alias("b"))
    surviving = F.coalesce(*[F.max(F.when(F.col("source_system") == s, F.col("b"))) for s in (ECOM, POS, SUPPLIER)])
    out = per_key.groupBy("natural_key").agg(
        F.count_distinct("bk").cast("bigint").alias("brand_keys"),
        F.count_distinct(F.when(F.col("bk").isNotNull(), F.col("source_system"))).cast("bigint").alias("sources_with_brand"),
        surviving.alias("surviving_brand"),
    ).where("brand_keys >= 2")
    return out.select(
        surrogate_key("natural_key").alias("product_key"), F.col("natural_key").alias("upc_gtin"),
        "brand_keys", "sources_with_brand", "surviving_brand",
    )


def brand_summary(master: DataFrame, n: int = 50) -> DataFrame:
    per = master.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count_if(F.col("is_active")).cast("bigint").alias("active_products"),
        F.count("best_price").cast("bigint").alias("priced_products"),
        F.avg(F.col("best_price").cast("double")).alias("avg_best_price"),
    )
    return per.orderBy(F.col("products").desc(), F.col("brand").asc()).limit(n)


def supplier_coverage(staged_supplier: DataFrame, pos: DataFrame, ecom: DataFrame) -> DataFrame:
    """Per supplier name: offers, skus, codes, codes also sold in store or online, case codes.

    Offers are first reduced to distinct (supplier, sku, code) with their
    row counts, so repeats never cross the join with the sold codes. Code
    counts come from one row per (supplier, code) and sku counts from one
    row per (supplier, sku); the two per-supplier results are joined on the
    supplier name (null is a supplier of its own).
    """
    offers = staged_supplier.groupBy("supplier_name", "supplier_sku", "gtin").agg(F.count(F.lit(1)).alias("n"))
    sold = pos.select(F.col("upc").alias("c")).unionByName(ecom.select(F.col("gtin").alias("c")))
    sold = sold.where(F.col("c").isNotNull()).distinct().withColumn("sold", F.lit(True))
    per_code = offers.where(F.col("gtin").isNotNull()).select("supplier_name", "gtin").distinct()
    per_code = per_code.join(sold, per_code["gtin"] == sold["c"], "left")
    case = F.col("gtin").rlike(r"^(?!00)[0-9]{14}\z")
    codes = per_code.groupBy("supplier_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("codes"),
        F.count_if(F.coalesce(F.col("sold"), F.lit(False))).cast("bigint").alias("codes_sold"),
        F.count_if(case).cast("bigint").alias("case_codes"),
    )
    skus = offers.groupBy("supplier_name", "supplier_sku").agg(F.sum("n").alias("n")).groupBy("supplier_name").agg(
        F.sum("n").cast("bigint").alias("offers"), F.count(F.lit(1)).cast("bigint").alias("skus"),
    )
    j = skus.join(codes, skus["supplier_name"].eqNullSafe(codes["supplier_name"]), "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        skus["supplier_name"], "offers", "skus",
        F.coalesce("codes", zero).alias("codes"), F.coalesce("codes_sold", zero).alias("codes_sold"),
        F.coalesce("case_codes", zero).alias("case_codes"),
    )


def source_combinations(records: DataFrame) -> DataFrame:
    """Products per combination of describing catalogs, and how many are active."""
    from shelfline.operators.survivorship import active_flag, source_mask

    per = records.groupBy("natural_key").agg(active_flag(), source_mask())
    mask = F.coalesce(F.col("__mask"), F.lit(0))
    names = F.concat_ws(
        "+",
        *[F.when(mask.bitwiseAND(F.lit(b)) != 0, F.lit(s)) for s, b in sorted({"ecom": 2, "pos": 1, "supplier": 4}.items())],
    )
    return per.groupBy(names.alias("sources")).agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count_if(F.col("is_active")).cast("bigint").alias("active_products"),
    )


def completeness_by_category(master: DataFrame) -> DataFrame:
    return master.groupBy("category", "data_quality_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count_if(F.col("is_active")).cast("bigint").alias("active_products"),
    )


def price_change_log(pricing: DataFrame) -> DataFrame:
    """Every price change per code and channel by start date, with previous price and change."""
    rows = staged_channel_rows(pricing).where(
        F.col("product_upc").isNotNull() & F.col("channel").isNotNull()
        & F.col("valid_from").isNotNull() & F.col("price").isNotNull()
    )
    per_day = rows.groupBy("product_upc", "channel", "valid_from").agg(F.max("price").alias("price"))
    w = Window.partitionBy("product_upc", "channel").orderBy("valid_from")
    out = per_day.withColumn("previous_from", F.lag("valid_from").over(w)).withColumn(
        "previous_price", F.lag("price").over(w)
    ).where(F.col("previous_from").isNotNull())
    change = F.when(
        F.col("previous_price") != 0,
        (F.col("price") - F.col("previous_price")).cast("double") * 100.0 / F.col("previous_price").cast("double"),
    )
    return out.select("product_upc", "channel", "valid_from", "price", "previous_from", "previous_price",
                      change.alias("change_pct"))


def price_outliers(pricing: DataFrame, factor: float = 3.0, min_rows: int = 3) -> DataFrame:
    """Rows priced above ``factor`` times, or below 1/``factor`` of, their group's median."""
    rows = staged_channel_rows(pricing).where(
        F.col("product_upc").isNotNull() & F.col("channel").isNotNull()
        & F.col("price").isNotNull() & (F.col("price") > 0)
    ).distinct()
    med = rows.groupBy("product_upc", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("price").cast("double"), 0.5).alias("median_price"),
    ).where(F.col("n") >= min_rows)
    j = rows.join(med, ["product_upc", "channel"])
    p = F.col("price").cast("double")
    return j.where((p > F.col("median_price") * factor) | (p < F.col("median_price") / factor)).select(
        "product_upc", "channel", "price", "current", "valid_from", "valid_to", "median_price",
        (p / F.col("median_price")).alias("ratio"),
    )


def price_coverage_by_month(pricing: DataFrame, first: date = date(2023, 1, 1), months: int = 40) -> DataFrame:
    """For each month start and for store and web: codes with a valid price that day, and such rows.

    Each row's covered month starts become a bit mask, so rows are never
    multiplied by months: row counts sum mask bits, and distinct codes sum
    the bits of each code's combined mask.
    """
    rows = staged_channel_rows(pricing).where(
        F.col("channel").isin(STORE, WEB) & F.col("price").isNotNull() & F.col("valid_from").isNotNull()
    ).select("product_upc", "channel", covered_month_mask(F.col("valid_from"), F.col("valid_to"), first, months).alias("mask"))
    row_sums = rows.groupBy("channel").agg(*bit_sums(F.col("mask"), months))
    per_code = rows.where(F.col("product_upc").isNotNull()).groupBy("product_upc", "channel").agg(
        F.bit_or("mask").alias("mask")
    )
    code_sums = per_code.groupBy("channel").agg(*bit_sums(F.col("mask"), months))
    starts = [F.add_months(F.lit(first), i) for i in range(months)]

    def long(df, name):
        return df.select("channel", F.explode(F.arrays_zip(
            F.array(*starts).alias("month_start"), F.array(*[F.col(f"m{i}") for i in range(months)]).alias(name)
        )).alias("z")).select("channel", F.col("z.month_start").alias("month_start"), F.col(f"z.{name}").alias(name))

    grid = pricing.sparkSession.range(1).select(
        F.explode(F.array(*starts)).alias("month_start")
    ).select("month_start", F.explode(F.array(F.lit(STORE), F.lit(WEB))).alias("channel"))
    out = grid.join(long(code_sums, "products"), ["month_start", "channel"], "left").join(
        long(row_sums, "rows_valid"), ["month_start", "channel"], "left"
    )
    return out.select(
        "month_start", "channel",
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("rows_valid", F.lit(0)).cast("bigint").alias("rows_valid"),
    )


def price_variance_alerts(master: DataFrame, pct: float = 20.0) -> DataFrame:
    return master.where(F.col("price_variance_pct") > pct).select(
        "product_key", "upc_gtin", "product_name", "category", "price_store", "price_ecom", "price_variance_pct"
    )


def price_variance_by_category(master: DataFrame, pct: float = 20.0) -> DataFrame:
    v = F.col("price_variance_pct")
    return master.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count_if(F.col("price_store").isNotNull() & F.col("price_ecom").isNotNull()).cast("bigint").alias("priced_both"),
        F.count(v).cast("bigint").alias("with_variance"),
        F.avg(v).alias("mean_variance_pct"),
        F.max(v).alias("max_variance_pct"),
        F.count_if(v > pct).cast("bigint").alias("over_threshold"),
    )


def inactive_with_price(master: DataFrame) -> DataFrame:
    return master.where(~F.col("is_active") & F.col("best_price").isNotNull()).select(
        "product_key", "upc_gtin", "product_name", "source_count", "price_store", "price_ecom", "best_price"
    )


def approx_price_quantiles(staged_pricing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of current store and web prices (rank error about 1/accuracy)."""
    rows = staged_pricing.where(
        F.col("is_current") & F.col("price").isNotNull() & F.col("channel").isin(STORE, WEB)
    )
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("channel").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q")).select(
        "channel", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_codes(feeds: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    return _union([
        feeds[t].agg(
            F.lit(t).alias("source_table"), F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.approx_count_distinct(c, rsd).cast("bigint").alias("approx_codes"),
        )
        for t, c in FEED_CODES.items()
    ])


def sample_rows(master: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """An independent, repeatable draw of each row with probability ``fraction``.

    The draw hashes the product key with the seed, so it does not depend on
    partitioning or row order and reruns give the same sample.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("product_key")), F.lit(buckets))
    return master.where(h < F.lit(int(fraction * buckets))).select(
        "product_key", "upc_gtin", "product_name", "data_quality_status"
    )



def stale_skus(feeds: dict[str, DataFrame], max_silent_days: int = 7) -> DataFrame:
    """Catalog skus not exported for more than ``max_silent_days`` before their feed's last delivery.

    Per source and sku the newest export is compared with the feed's newest
    export day; both are single aggregations, joined on the source tag only
    (three rows on the feed side).
    """
    parts = []
    for t in CATALOGS:
        parts.append(feeds[t].select(
            F.lit(FEED_SOURCE[t]).alias("source_system"), F.col(SKU_COLUMNS[t]).alias("sku"), "extracted_at"
        ))
    rows = _union(parts)
    per_sku = rows.groupBy("source_system", "sku").agg(F.max("extracted_at").alias("last_extracted_at"))
    per_feed = per_sku.groupBy("source_system").agg(F.max("last_extracted_at").alias("feed_last_extracted_at"))
    silent = F.datediff(utc_date("feed_last_extracted_at"), utc_date("last_extracted_at"))
    return per_sku.join(per_feed, "source_system").select(
        "source_system", "sku", "last_extracted_at", "feed_last_extracted_at", silent.alias("days_silent")
    ).where(F.col("days_silent") > max_silent_days)


def active_without_price(master: DataFrame) -> DataFrame:
    """Products the master marks active that carry no current store or web price."""
    return master.where(F.col("is_active") & F.col("price_store").isNull() & F.col("price_ecom").isNull()).select(
        "product_key", "upc_gtin", "product_name", "brand", "category", "source_count"
    )
