"""Column expressions shared by staging, keys, checks and reports.

Each function maps Columns to a Column built from Spark built-ins, so every
rule stays inside whole-stage code generation.
"""

from __future__ import annotations

import calendar
import unicodedata
from datetime import timezone

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfline.config import CANONICAL_CHANNELS

# A plain decimal number: optional sign, digits, optional fraction and
# optional exponent, optionally surrounded by U+0020 spaces.
PLAIN_DECIMAL = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
# Exactly twelve ASCII digits from start to end (\z: no final newline).
TWELVE_DIGITS = r"^[0-9]{12}\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes null; spaces are not trimmed."""
    return F.nullif(col_(c), F.lit(""))


def parse_plain_decimal(c: str | Column) -> Column:
    """Text to double when it is a plain decimal, else null ('12 oz', '1,5', '12d', 'n/a')."""
    c = col_(c)
    return F.when(c.rlike(PLAIN_DECIMAL), F.trim(c, F.lit(" ")).try_cast("double"))


def is_plain_decimal(c: str | Column) -> Column:
    return col_(c).rlike(PLAIN_DECIMAL)


def upper_code(c: str | Column) -> Column:
    """Blank unit code becomes null, others upper case; spaces kept."""
    return F.upper(blank_to_null(c))


def sentinel_to_null(c: str | Column, sentinel: str | None) -> Column:
    """The exact, case-sensitive sentinel becomes null; every other value is upper-cased."""
    c = col_(c)
    if sentinel is None:
        return F.upper(c)
    return F.upper(F.nullif(c, F.lit(sentinel)))


def canonical_channel(c: str | Column) -> Column:
    """Lower-case form when it is exactly a known channel name, else unchanged."""
    c = col_(c)
    return F.when(F.lower(c).isin(*CANONICAL_CHANNELS), F.lower(c)).otherwise(c)


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col_(c), F.lit(" "))


def surrogate_key(c: str | Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text, no salt or separator."""
    return F.md5(col_(c))


def is_twelve_digits(c: str | Column) -> Column:
    return col_(c).rlike(TWELVE_DIGITS)


def digit_count(c: str | Column) -> Column:
    c = col_(c)
    return (F.length(c) - F.length(F.regexp_replace(c, "[0-9]", ""))).cast("int")


def gtin14(c: str | Column) -> Column:
    """Standard 14-digit form of a product code, or null when it cannot be read.

    Spaces, tabs, no-break spaces and hyphens are removed; 8 to 14 ASCII
    digits are then left-padded with zeros to 14.
    """
    stripped = F.regexp_replace(col_(c), r"[ \t\u00a0-]", "")
    return F.when(stripped.rlike(r"^[0-9]{8,14}\z"), F.lpad(stripped, 14, "0"))


def gtin_check_digit_ok(g14: str | Column) -> Column:
    """Whether the last digit equals the mod-10 check digit of the first 13.

    Weights run 3, 1, 3, ... from the first digit.
    """
    g = col_(g14)
    total = None
    for i in range(13):
        term = F.substring(g, i + 1, 1).cast("int") * (3 if i % 2 == 0 else 1)
        total = term if total is None else total + term
    check = (F.lit(10) - total % 10) % 10
    return F.when(g.isNotNull(), check == F.substring(g, 14, 1).cast("int"))


def brand_key(c: str | Column) -> Column:
    """Lower-case (Unicode rules) with every non-letter, non-digit character removed.

    Null when the result is empty.
    """
    return F.nullif(F.regexp_replace(F.lower(col_(c)), r"[^\p{L}\p{N}]", ""), F.lit(""))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition; Spark has no built-in for it."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def name_key(c: str | Column) -> Column:
    """NFC, lower case, runs of Unicode white space (no-break space included) as one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(nfc(col_(c))), r"(?U)\s+", " ")
    return F.trim(collapsed, F.lit(" "))


def utc_micros(dt) -> int:
    """Microseconds since 1970 of a naive-UTC or aware datetime."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return calendar.timegm(dt.timetuple()) * 1_000_000 + dt.microsecond


def utc_timestamp(dt) -> Column:
    """A timestamp literal for a naive-UTC or aware datetime, independent of the session zone."""
    return F.timestamp_micros(F.lit(utc_micros(dt)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / micros_per_day).cast("int"))
