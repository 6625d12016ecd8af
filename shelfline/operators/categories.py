"""One category scheme for store and web products.

Store products carry a department; web listings carry a path of another
vocabulary. Products that both catalogs describe tell which department a path
stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import ECOM, POS
from shelfline.functions.columns import surrogate_key, trim_spaces


def department(category: str) -> Column:
    """A store category in upper case without outer spaces; null when nothing is left."""
    return F.nullif(F.upper(trim_spaces(category)), F.lit(""))


def category_mapping(catalogs: dict[str, DataFrame]) -> DataFrame:
    """``web_category, department``: the department of more than half of the products with that web category.

    Only products that a store row gives a department count, each once for
    every web category and department it has. Equal shares go to the first in
    code-point order. A catch-all category without a majority is left out.
    """
    codes = lambda source, code, value: catalogs[source].select(F.col(code).alias("code"), value).where(
        (F.col("code") == trim_spaces("code")) & value.isNotNull()
    ).distinct()
    web = codes(ECOM, "gtin", F.col("category")).toDF("code", "web_category")
    store = codes(POS, "upc", department("category")).toDF("code", "department")
    both = web.join(store.groupBy("code").agg(F.collect_set("department").alias("departments")), "code")
    total = F.count(F.lit(1)).alias("products")
    products = both.groupBy("web_category").agg(total)
    most = both.select("web_category", F.explode("departments").alias("department")).groupBy("web_category", "department").agg(F.count(F.lit(1)).alias("n"))
    most = most.groupBy("web_category").agg(F.min(F.struct((-F.col("n")).alias("less"), "department")).alias("best"))
    return most.join(products, "web_category").where(-2 * F.col("best.less") > F.col("products")).select("web_category", "best.department")


def unified_categories(lineage: DataFrame, mapping: DataFrame) -> DataFrame:
    """``product_key, upc_gtin, category, category_source, department`` of every product.

    ``lineage`` has each product's surviving category and the source it came from.
    """
    mapped = lineage.join(mapping.withColumnRenamed("department", "mapped"), F.when(F.col("category_source") == ECOM, F.col("category")) == F.col("web_category"), "left")
    own = F.when(F.col("category_source") == POS, department("category")).otherwise(F.col("mapped"))
    return mapped.select("product_key", "upc_gtin", "category", "category_source", own.alias("department"))


def category_with_source(settled: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Each settled product's surviving category and the source that supplied it."""
    sources = [F.when(F.col(f"__category__{s}").isNotNull(), F.lit(s)) for s in order]
    return settled.select(
        surrogate_key("natural_key").alias("product_key"), F.col("natural_key").alias("upc_gtin"),
        F.coalesce(*[F.col(f"__category__{s}") for s in order]).alias("category"), F.coalesce(*sources).alias("category_source"),
    )
