"""Declarative data-quality checks.

A check names a relation, a column and a kind. Each kind has two forms:
its offending rows (stored for analysts) and its failure count (reported).
Row-level checks on one relation are fused into a single aggregation, so a
relation is scanned once for all of them; uniqueness, accepted values and
relationships each need one grouped pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from shelfline.functions.columns import is_twelve_digits

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
DIGITS12 = "digits12"
BETWEEN = "between"
RELATIONSHIP = "relationship"
EQUAL_ROWCOUNT = "equal_rowcount"

#: Stored failing rows also show the columns that are null.
WITH_NULLS = {"ignoreNullFields": "false"}
#: Checks that a row passes or fails whatever the other rows hold.
ROW_KINDS = (NOT_NULL, DIGITS12, BETWEEN, ACCEPTED_VALUES)
#: Those whose failures are counted in rows; for accepted values each offending value counts once.
COUNTED_IN_ROWS = (NOT_NULL, DIGITS12, BETWEEN)

REPORT_SCHEMA = StructType([
    StructField("check_id", StringType()),
    StructField("relation", StringType()),
    StructField("column_name", StringType()),
    StructField("kind", StringType()),
    StructField("failures", LongType()),
    StructField("passed", BooleanType()),
])


@dataclass(frozen=True)
class Check:
    relation: str
    column: str
    kind: str
    values: tuple = field(default=())
    low: float | None = None
    high: float | None = None
    other: str | None = None
    other_column: str | None = None

    @property
    def check_id(self) -> str:
        return f"{self.relation}.{self.column}.{self.kind}"


def row_violation(check: Check) -> Column:
    """Predicate true on a row that fails a row-level check."""
    c = F.col(check.column)
    if check.kind == NOT_NULL:
        return c.isNull()
    if check.kind == DIGITS12:
        return c.isNotNull() & ~is_twelve_digits(c)
    if check.kind == BETWEEN:
        return c.isNotNull() & ~c.between(F.lit(check.low), F.lit(check.high))
    if check.kind == ACCEPTED_VALUES:
        return c.isNotNull() & ~c.isin(*check.values)
    raise ValueError(check.kind)


def _unique_violations(df: DataFrame, check: Check) -> DataFrame:
    c = F.col(check.column)
    return df.where(c.isNotNull()).groupBy(c.alias(check.column)).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def _accepted_violations(df: DataFrame, check: Check) -> DataFrame:
    return df.where(row_violation(check)).groupBy(check.column).agg(F.count(F.lit(1)).alias("rows"))


def _relationship_violations(df: DataFrame, parent: DataFrame, check: Check) -> DataFrame:
    child = df.where(F.col(check.column).isNotNull())
    keys = parent.select(F.col(check.other_column).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.join(keys, child[check.column] == keys["__parent_key"], "left_anti")


def _rowcount_pair(a: DataFrame, b: DataFrame) -> DataFrame:
    """Row counts of two relations as one row (left_rows, right_rows), without a cross join."""
    counts = a.select(F.lit(1).alias("side")).unionByName(b.select(F.lit(2).alias("side")))
    return counts.agg(
        F.count_if(F.col("side") == 1).alias("left_rows"),
        F.count_if(F.col("side") == 2).alias("right_rows"),
    )


def violations(relations: dict[str, DataFrame], check: Check) -> DataFrame:
    """The offending rows of one check."""
    df = relations[check.relation]
    if check.kind in COUNTED_IN_ROWS:
        return df.where(row_violation(check))
    if check.kind == UNIQUE:
        return _unique_violations(df, check)
    if check.kind == ACCEPTED_VALUES:
        return _accepted_violations(df, check)
    if check.kind == RELATIONSHIP:
        return _relationship_violations(df, relations[check.other], check)
    if check.kind == EQUAL_ROWCOUNT:
        return _rowcount_pair(df, relations[check.other]).where("left_rows <> right_rows")
    raise ValueError(check.kind)


def _report_row(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.check_id).alias("check_id"),
        F.lit(check.relation).alias("relation"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("kind"),
        failures.cast("bigint").alias("failures"),
    )


def _as_report(rows: DataFrame) -> DataFrame:
    return rows.select(
        "check_id", "relation", "column_name", "kind", "failures", (F.col("failures") == 0).alias("passed")
    )


def run_check_suite(spark: SparkSession, relations: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One report row per check: failure count and status.

    Row-level checks of a relation share one scan and one aggregate; the
    other kinds each aggregate their own grouped pass. Failures count rows
    for row-level and relationship checks, distinct values for uniqueness
    and accepted values, and 0 or 1 for equal row counts.
    """
    parts: list[DataFrame] = []
    by_relation: dict[str, list[Check]] = {}
    for chk in checks:
        if chk.kind in COUNTED_IN_ROWS:
            by_relation.setdefault(chk.relation, []).append(chk)
    for rel, group in by_relation.items():
        agg = relations[rel].agg(
            F.array(*[_report_row(c, F.count_if(row_violation(c))) for c in group]).alias("r")
        )
        parts.append(agg.select(F.inline("r")))
    for chk in checks:
        if chk.kind in COUNTED_IN_ROWS:
            continue
        v = violations(relations, chk)
        parts.append(v.agg(F.array(_report_row(chk, F.count(F.lit(1)))).alias("r")).select(F.inline("r")))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _as_report(out)


#: Bits of the map that tells which rows may hold an offending value; at most 8 MB are sent to every task.
VALUE_BITS = 1 << 26


def _may_hold(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The rows whose value has its bit set in a bit map of the values' hashes: all that hold one, and few others.

    The place in the map is never null, so joining on it adds no filter to ``values``
    and Spark can reuse them in other joins of the same query.
    """
    place = F.xxhash64(F.col(column).cast("string")).bitwiseAND(F.lit(VALUE_BITS - 1))
    bits = values.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits")
    )
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (position % 8).cast("int")) == 1
    return df.join(F.broadcast(bits), (F.bitmap_bucket_number(place) == F.col("__bucket")) & is_set, "left_semi")


def rows_with_values(df: DataFrame, check: Check, values: DataFrame) -> DataFrame:
    """The rows of ``df`` that hold one of the offending values of a uniqueness check.

    Rows that cannot hold one are left out before the shuffle, and adaptive
    execution splits a value that a large share of the rows carries over several tasks.
    """
    return _may_hold(df, check.column, values).join(values.select(F.col(check.column).alias("__value")), F.col(check.column) == F.col("__value"), "left_semi")


def failure_rows(relations: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Every offending row of every check: ``check_id, offending_value, affected_rows, row`` (the row as JSON text).

    Row-level checks of one relation share a single scan: each row is
    tagged with the ids of all row-level checks it fails and emitted once
    per failed check. For uniqueness these are all rows that carry a repeated
    value. Different row counts give one row that holds both, with their
    difference as ``affected_rows``.
    """
    shape = ("check_id", "offending_value", "affected_rows", "row")
    one = F.lit(1).cast("bigint").alias("affected_rows")
    parts: list[DataFrame] = []
    by_relation: dict[str, list[Check]] = {}
    for chk in checks:
        if chk.kind in ROW_KINDS:
            by_relation.setdefault(chk.relation, []).append(chk)
            continue
        rows, value, affected = violations(relations, chk), F.lit(None).cast("string"), one
        if chk.kind == EQUAL_ROWCOUNT:
            affected = F.abs(F.col("left_rows") - F.col("right_rows")).cast("bigint").alias("affected_rows")
        else:
            value = F.col(chk.column).cast("string")
        if chk.kind == UNIQUE:
            rows = rows_with_values(relations[chk.relation], chk, rows)
        parts.append(rows.select(F.lit(chk.check_id), value, affected, F.to_json(F.struct(*rows.columns), WITH_NULLS)).toDF(*shape))
    for rel, group in by_relation.items():
        df = relations[rel]
        failed = F.array(*[F.when(row_violation(c), F.struct(F.lit(c.check_id), F.col(c.column).cast("string"))) for c in group])
        tagged = df.select(F.filter(failed, lambda x: x.isNotNull()).alias("__failed"), F.struct(*df.columns).alias("__row"))
        tagged = tagged.where(F.size("__failed") > 0).select(F.inline("__failed"), one, F.to_json("__row", WITH_NULLS))
        parts.append(tagged.toDF(*shape))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _may_repeat(df: DataFrame, check: Check) -> DataFrame:
    """The hashes that occur more than once in a text column: one at least if a value does, and hardly any otherwise."""
    c = F.col(check.column)
    return _unique_violations(df.select(F.when(c.isNotNull(), F.xxhash64(c)).alias(check.column)), check)


def failing_checks(spark: SparkSession, relations: dict[str, DataFrame], checks: list[Check]) -> list[Check]:
    """The checks without those that compare rows with one another and pass.

    Finding that out takes only the checked columns, and for unique texts only
    their hashes; storing offending rows shuffles whole rows. Should two texts
    share a hash, their check is kept and then has no offending row.
    """
    hashed = [c for c in checks if c.kind == UNIQUE and relations[c.relation].schema[c.column].dataType == StringType()]
    compared = [c for c in checks if c.kind not in ROW_KINDS and c not in hashed]
    failed = run_check_suite(spark, relations, compared).where("NOT passed").select("check_id")
    for c in hashed:
        failed = failed.unionByName(_may_repeat(relations[c.relation], c).limit(1).select(F.lit(c.check_id).alias("check_id")))
    found = {r.check_id for r in failed.collect()}  # at most one row a check
    return [c for c in checks if c.kind in ROW_KINDS or c.check_id in found]


def report_from_failures(spark: SparkSession, stored: DataFrame, checks: list[Check]) -> DataFrame:
    """The report computed from stored failure rows.

    The declared checks are configuration (a few dozen rows), so they are
    built as a small local relation and joined to the per-check counts.
    """
    declared = spark.createDataFrame(
        [(c.check_id, c.relation, c.column, c.kind) for c in checks],
        "check_id string, relation string, column_name string, kind string",
    )
    values = stored.groupBy("check_id", "offending_value").agg(F.count(F.lit(1)).alias("rows"))
    counts = values.groupBy("check_id").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("values"))
    by_value = F.col("kind").isin(UNIQUE, ACCEPTED_VALUES)
    failures = F.coalesce(F.when(by_value, F.col("values")).otherwise(F.col("rows")), F.lit(0)).cast("bigint")
    return _as_report(declared.join(counts, "check_id", "left").withColumn("failures", failures))


def failures_by_value(report: DataFrame, stored: DataFrame) -> DataFrame:
    """One row for each failing check and offending value, with the number of rows it affects."""
    values = stored.groupBy("check_id", "offending_value").agg(F.sum("affected_rows").alias("affected_rows"))
    return values.join(report, "check_id").select(
        "check_id", "relation", "column_name", "kind", "failures", "offending_value", "affected_rows"
    )


class CheckFailed(RuntimeError):
    """Raised by strict runs after all tables are written when any check fails."""
