"""Taking a price delivery into a stored target without rebuilding the catalog layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.plans.refresh import ProductMasterRefresh

PRICES = ("price_store", "price_ecom")


def price_changes(master: DataFrame, prices: DataFrame) -> DataFrame:
    """Products whose store or web price in ``prices`` differs from the master's, with the old and new values."""
    new = prices.select("upc_gtin", *[F.col(p).alias(f"new_{p}") for p in PRICES])
    both = master.select("product_key", "upc_gtin", *[F.col(p).alias(f"old_{p}") for p in PRICES]).join(new, "upc_gtin", "left")
    same = [F.col(f"old_{p}").eqNullSafe(F.col(f"new_{p}")) for p in PRICES]
    return both.where(~(same[0] & same[1])).select("product_key", "upc_gtin", *[f"{age}_{p}" for p in PRICES for age in ("old", "new")])


def apply_price_delivery(job: ProductMasterRefresh, delivery: DataFrame) -> DataFrame:
    """Add a delivery to the raw price table, replace what derives from it, and return the changed prices.

    Everything else in the target keeps its stored version. The changes are
    stored as ``audit.price_changes`` before the master is replaced, as they need
    its old prices. Applying a delivery again changes no price.
    """
    store = job.store
    store.append(delivery, "raw", "pricing")
    changes = None
    for step in job.derived_steps("raw.pricing"):
        if step.name == "gold.dim_product_master":
            changes = store.write(price_changes(store.read("gold", "dim_product_master"), store.read("silver", "s_product_pricing")), "audit", "price_changes")
        step.action()
    return changes
