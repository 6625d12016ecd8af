"""Validity-range analytics over price histories, without pairing rows.

A product and channel may hold a large share of all price rows (placeholder
codes do), so nothing here enumerates pairs of rows or sorts a whole group
in one task. Rows are first reduced to per-day event counts, which are
bounded by the number of distinct dates, and sweeps run over those.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_conflicts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: overlapping row pairs, uncovered days and rows that end before they start.

    ``rows`` holds distinct rows with ``valid_from`` (not null) and
    ``valid_to`` (null is open). Two rows overlap when they share a day;
    uncovered days lie between the earliest and latest start of covering
    rows and are covered by no row.

    Pairs are counted by their later start: a row starting on day d overlaps
    every earlier-starting row still open on d, and every other row starting
    on d. With s(d) rows starting on d and a(d) rows open just before d,
    pairs = sum over d of s(d) * a(d) + s(d) * (s(d) - 1) / 2.
    """
    valid = rows.where(F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from")))
    invalid = rows.where(F.col("valid_to") < F.col("valid_from")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invalid_rows")
    )
    # Events: +1 on the first day, -1 on the day after the last.
    starts = valid.select(*keys, F.col("valid_from").alias("day"), F.lit(1).alias("s"), F.lit(0).alias("e"))
    ends = valid.where(F.col("valid_to").isNotNull()).select(
        *keys, F.date_add("valid_to", 1).alias("day"), F.lit(0).alias("s"), F.lit(1).alias("e")
    )
    per_day = starts.unionByName(ends).groupBy(*keys, "day").agg(
        F.sum("s").cast("bigint").alias("s"), F.sum("e").cast("bigint").alias("e")
    )
    w = Window.partitionBy(*keys).orderBy("day")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (
        per_day.withColumn("cum_s", F.sum("s").over(cum))
        .withColumn("cum_e", F.sum("e").over(cum))
        .withColumn("next_day", F.lead("day").over(w))
        .withColumn("last_start", F.max(F.when(F.col("s") > 0, F.col("day"))).over(Window.partitionBy(*keys)))
    )
    # Rows open just before d: started before d and not ended on or before d.
    open_before = F.col("cum_s") - F.col("s") - F.col("cum_e")
    open_after = F.col("cum_s") - F.col("cum_e")
    seg_end = F.least(F.col("next_day"), F.date_add("last_start", 1))
    gap = F.when((open_after == 0) & (F.col("day") <= F.col("last_start")), F.datediff(seg_end, F.col("day")))
    per_group = swept.select(
        *keys,
        (F.col("s") * open_before + F.col("s") * (F.col("s") - 1) / 2).alias("pairs"),
        gap.alias("gap"),
    ).groupBy(*keys).agg(
        F.sum("pairs").cast("bigint").alias("overlapping_pairs"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("bigint").alias("uncovered_days"),
    )
    out = per_group.join(invalid, keys, "full_outer")
    return out.select(
        *keys,
        F.coalesce("overlapping_pairs", F.lit(0)).cast("bigint").alias("overlapping_pairs"),
        F.coalesce("uncovered_days", F.lit(0)).cast("bigint").alias("uncovered_days"),
        F.coalesce("invalid_rows", F.lit(0)).cast("bigint").alias("invalid_rows"),
    )


def month_index(d: Column, first: date) -> Column:
    return (F.year(d) - first.year) * 12 + F.month(d) - first.month


def covered_month_mask(valid_from: Column, valid_to: Column, first: date, months: int) -> Column:
    """Bit i is set when the row is valid on the first day of month ``first + i``.

    A row covers the month starts from the first one on or after
    ``valid_from`` through the last one on or before ``valid_to`` (open end:
    through the last month). At most 62 months fit in one long.
    """
    if months > 62:
        raise ValueError("at most 62 months per mask")
    lo = month_index(valid_from, first) + F.when(F.dayofmonth(valid_from) == 1, 0).otherwise(1)
    lo = F.greatest(lo, F.lit(0))
    hi = F.when(valid_to.isNull(), F.lit(months - 1)).otherwise(F.least(month_index(valid_to, first), F.lit(months - 1)))
    one = F.lit(1).cast("bigint")
    upto_hi = F.call_function("shiftleft", one, hi + 1) - 1
    below_lo = F.call_function("shiftleft", one, lo) - 1
    return F.when(valid_from.isNotNull() & (lo <= hi), upto_hi - below_lo).otherwise(F.lit(0).cast("bigint"))


def bit_sums(mask: Column, months: int) -> list[Column]:
    return [F.sum(F.shiftright(mask, i).bitwiseAND(F.lit(1))).cast("bigint").alias(f"m{i}") for i in range(months)]
