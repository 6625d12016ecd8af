"""Loading the raw feeds from headered UTF-8 CSV landing files.

Columns bind by header name, so the files of one feed may order their columns
differently: files are grouped by header, and each group is read with its own
schema. Declared columns keep their declared type and any other column is read
as text, or gets the type that all its values fit (``infer_types``). A missing
column, a malformed row or a value that does not fit its declared type fails
the load instead of yielding shifted or partial rows. Nothing is trimmed or
re-cased; an empty field, quoted or not, reads as null.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, _parse_datatype_string

# Declared column types of each feed, in the order of the stored raw table.
FEED_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "pos_item": [
        ("pos_sku", "string"), ("upc", "string"), ("name", "string"), ("brand", "string"), ("size", "string"),
        ("size_uom", "string"), ("category", "string"), ("subcategory", "string"), ("status", "string"),
        ("extracted_at", "timestamp"),
    ],
    "ecom_catalog": [
        ("ecom_sku", "string"), ("gtin", "string"), ("title", "string"), ("brand", "string"),
        ("net_content", "string"), ("net_uom", "string"), ("category", "string"), ("status", "string"),
        ("extracted_at", "timestamp"),
    ],
    "supplier_catalog": [
        ("supplier_sku", "string"), ("supplier_name", "string"), ("gtin", "string"), ("description", "string"),
        ("brand", "string"), ("case_size", "string"), ("case_uom", "string"), ("extracted_at", "timestamp"),
    ],
    "pricing": [
        ("product_upc", "string"), ("channel", "string"), ("price", "decimal(10,2)"), ("current", "boolean"),
        ("valid_from", "date"), ("valid_to", "date"), ("received_at", "timestamp"),
    ],
}

# Columns a landing file must carry; the others may be absent and read as null.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "pos_item": tuple(c for c, _ in FEED_SCHEMAS["pos_item"]),
    "ecom_catalog": ("ecom_sku", "gtin", "extracted_at"),
    "supplier_catalog": ("supplier_sku", "gtin", "extracted_at"),
    "pricing": tuple(c for c, _ in FEED_SCHEMAS["pricing"]),
}

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


class LandingFormatError(ValueError):
    """A landing file lacks a declared column."""


def _type(t: str) -> DataType:
    return StringType() if t == "string" else _parse_datatype_string(t)


def header_columns(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names from the first line of a file, compressed or not; empty for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        reader = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        line = jvm.java.io.BufferedReader(reader).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line]))) if line else ()


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below a landing path by their header; only first lines are read."""
    files = sorted(spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: header_columns(spark, file), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files, strict=True):
        if header:
            groups.setdefault(header, []).append(file)
    return groups


def read_by_header(spark: SparkSession, path: str, types: dict[str, str], required: tuple[str, ...], multi_line: bool = False) -> DataFrame:
    """All rows below a landing path: columns of ``types`` first, then any others as text.

    A column that a file lacks is null there, unless it is ``required``.
    ``multi_line`` allows quoted line breaks; it keeps each file in one task.
    """
    groups = files_by_header(spark, path)
    if not groups:
        raise LandingFormatError(f"{path}: no file with a header")
    for header, files in groups.items():
        if missing := [c for c in required if c not in header]:
            raise LandingFormatError(f"{files[0]}: lacks declared columns {missing}")
    others = sorted({c for header in groups for c in header} - set(types))
    columns = {**types, **dict.fromkeys(others, "string")}
    parts = []
    for header, files in groups.items():
        schema = StructType([StructField(c, _type(columns[c])) for c in header])
        part = spark.read.options(**CSV_OPTIONS, multiLine=str(multi_line).lower()).schema(schema).csv(files)
        values = {c: F.nullif(F.col(f"`{c}`"), F.lit("")) if t == "string" else F.col(f"`{c}`") for c, t in columns.items() if c in header}
        parts.append(part.select(*(values.get(c, F.lit(None).cast(_type(t))).alias(c) for c, t in columns.items())))
    return reduce(DataFrame.union, parts)


def load_feed_csv(spark: SparkSession, path: str, feed: str, multi_line: bool = False) -> DataFrame:
    """Read a feed's landing CSV files with its declared schema, bound by header name."""
    return read_by_header(spark, path, dict(FEED_SCHEMAS[feed]), REQUIRED_COLUMNS[feed], multi_line)


def fits_type(value: Column) -> dict[str, Column]:
    """Whether a text can be read as each type that is inferred, most special first."""
    number = r"\A[+-]?[0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?\z"
    day = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time = r"T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
    return {
        "bigint": value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(number),
        "boolean": F.lower(value).isin("true", "false"),
        "date": value.rlike(day + r"\z") & value.try_cast("date").isNotNull(),
        "timestamp": value.rlike(day + time) & value.try_cast("timestamp").isNotNull(),
    }


@dataclass(frozen=True)
class InferredColumn:
    """What all values of a text column fit, and how many there are."""

    type: str
    filled: int


def infer_types(texts: DataFrame) -> dict[str, InferredColumn]:
    """The first type that fits all values of each text column, from one pass over all rows; text without values stays text."""
    found = []
    for i, name in enumerate(texts.columns):
        value = F.col(f"`{name}`")
        found.append(F.count(value).alias(f"filled_{i}"))
        found += [F.bool_and(F.when(value.isNotNull(), fits)).alias(f"{t}_{i}") for t, fits in fits_type(value).items()]
    row = texts.agg(*found).first()
    kinds = list(fits_type(F.lit("")))
    return {
        name: InferredColumn(next((t for t in kinds if row[f"{t}_{i}"]), "string"), row[f"filled_{i}"])
        for i, name in enumerate(texts.columns)
    }


def with_types(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns turned to their types; a value that does not fit fails the job."""
    out = []
    for name, t in types.items():
        text = F.col(f"`{name}`")
        value = text.try_cast(t)
        unfit = F.raise_error(F.concat(F.lit(f"{name} is not {t}: "), text)).cast(t)
        out.append((text if t == "string" else F.when(text.isNotNull() & value.isNull(), unfit).otherwise(value)).alias(name))
    return texts.select(*out)
