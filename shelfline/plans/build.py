"""The product master build as one lazy plan over the raw feeds.

``MasterBuild`` wires the operators in dependency order: staging, keys,
attributes, prices, master. Nothing runs until an action, so Catalyst sees
the whole plan from raw scans to the gold table and prunes and pushes down
across layers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from shelfline.config import AS_WRITTEN, ECOM, POS, SUPPLIER, Preset, RunContext
from shelfline.operators import cleanse, identity, pricing, survivorship


class MasterBuild:
    def __init__(self, feeds: dict[str, DataFrame], run: RunContext, preset: Preset = AS_WRITTEN):
        self.feeds = feeds
        self.run = run
        self.preset = preset

    @cached_property
    def stg_pos_item(self) -> DataFrame:
        return cleanse.stage_pos(self.feeds["pos_item"], self.preset)

    @cached_property
    def stg_ecom_catalog(self) -> DataFrame:
        return cleanse.stage_ecom(self.feeds["ecom_catalog"], self.preset)

    @cached_property
    def stg_supplier_catalog(self) -> DataFrame:
        return cleanse.stage_supplier(self.feeds["supplier_catalog"], self.preset)

    @cached_property
    def stg_pricing(self) -> DataFrame:
        return cleanse.stage_pricing(self.feeds["pricing"], self.run, self.preset)

    @property
    def staged_catalogs(self) -> dict[str, DataFrame]:
        return {POS: self.stg_pos_item, ECOM: self.stg_ecom_catalog, SUPPLIER: self.stg_supplier_catalog}

    @cached_property
    def s_product_keys(self) -> DataFrame:
        return identity.product_keys(self.staged_catalogs, self.preset)

    @cached_property
    def s_product_attributes(self) -> DataFrame:
        return survivorship.product_attributes(self.staged_catalogs, self.run, self.preset)

    @cached_property
    def s_product_pricing(self) -> DataFrame:
        return pricing.product_pricing(self.stg_pricing, self.run)

    @cached_property
    def dim_product_master(self) -> DataFrame:
        return pricing.product_master(self.s_product_attributes, self.s_product_pricing, self.run)

    def relations(self) -> dict[str, DataFrame]:
        """Every relation the checks cover, raw feeds included, by name."""
        return {
            **self.feeds,
            "stg_pos_item": self.stg_pos_item,
            "stg_ecom_catalog": self.stg_ecom_catalog,
            "stg_supplier_catalog": self.stg_supplier_catalog,
            "stg_pricing": self.stg_pricing,
            "s_product_keys": self.s_product_keys,
            "s_product_attributes": self.s_product_attributes,
            "s_product_pricing": self.s_product_pricing,
            "dim_product_master": self.dim_product_master,
            "v_product_master": self.dim_product_master,
        }
