"""Row-by-row comparison of two versions of the product master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED_COLUMNS = (
    "product_name", "brand", "size_value", "size_uom", "category", "subcategory", "is_active",
    "price_store", "price_ecom", "best_price", "data_quality_status", "source_count",
)


def compare_masters(left: DataFrame, right: DataFrame, columns=COMPARED_COLUMNS) -> DataFrame:
    """Full outer join on product_key listing presence, activity and changed columns.

    Both sides hold one row per key, so the join never fans out. Two nulls
    compare equal; audit columns are not compared.
    """
    a = left.select("product_key", "upc_gtin", *columns, F.lit(True).alias("__in"))
    b = right.select("product_key", "upc_gtin", *columns, F.lit(True).alias("__in"))
    j = a.alias("a").join(b.alias("b"), "product_key", "full_outer")
    both = F.col("a.__in").isNotNull() & F.col("b.__in").isNotNull()
    diffs = F.concat_ws(",", *[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns])
    return j.select(
        "product_key",
        F.coalesce(F.col("a.upc_gtin"), F.col("b.upc_gtin")).alias("upc_gtin"),
        F.col("a.__in").isNotNull().alias("in_as_written"),
        F.col("b.__in").isNotNull().alias("in_corrected"),
        F.col("a.is_active").alias("is_active_as_written"),
        F.col("b.is_active").alias("is_active_corrected"),
        F.when(both, diffs).alias("changed_columns"),
    )
