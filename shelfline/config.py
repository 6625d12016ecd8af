"""Run context, survivorship priorities, thresholds and the two rule presets.

Everything here is plain configuration: operators take these objects as
arguments, so a job can swap priorities or presets without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Source system tags given to each catalog in staging.
POS = "pos"
ECOM = "ecom"
SUPPLIER = "supplier"
SOURCES = (POS, ECOM, SUPPLIER)

# Master attributes settled by survivorship, in output column order.
ATTRIBUTES = ("product_name", "brand", "category", "size_value", "size_uom", "subcategory")

# Which staged column feeds each master attribute, per source. A source with
# no column for an attribute can never supply it.
SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "product_name": {POS: "name", ECOM: "title", SUPPLIER: "description"},
    "brand": {POS: "brand", ECOM: "brand", SUPPLIER: "brand"},
    "category": {POS: "category", ECOM: "category"},
    "size_value": {POS: "size_value", ECOM: "size_value"},
    "size_uom": {POS: "size_uom", ECOM: "size_uom"},
    "subcategory": {POS: "subcategory"},
}

# Fixed survivorship order of the product attribute layer: the first source
# holding a non-null value wins.
DEFAULT_PRIORITIES: dict[str, tuple[str, ...]] = {
    "product_name": (ECOM, POS, SUPPLIER),
    "brand": (ECOM, POS, SUPPLIER),
    "category": (POS, ECOM),
    "size_value": (ECOM, POS),
    "size_uom": (ECOM, POS),
    "subcategory": (POS,),
}

# Allowed price range, both bounds inclusive, and the largest tolerated
# gap between store and web price as a percentage of the store price.
MIN_PRICE = 0
MAX_PRICE = 10000
MAX_PRICE_VARIANCE_PCT = 20.0
# Largest tolerated day-over-day move of a catalog delivery's row count.
MAX_ROWCOUNT_VARIANCE_PCT = 20.0

# Channel names that staging folds to lower case; others stay as written.
CANONICAL_CHANNELS = ("store", "ecom")
STORE = "store"
WEB = "ecom"


@dataclass(frozen=True)
class RunContext:
    """Audit values stamped on every row a run produces.

    They are fixed once per run so that a rerun with the same context
    reproduces every table exactly.
    """

    loaded_at: datetime
    run_id: str
    gold_processed_at: datetime | None = None

    @property
    def gold_at(self) -> datetime:
        return self.gold_processed_at or self.loaded_at

    @staticmethod
    def now(run_id: str) -> "RunContext":
        ts = datetime.now(timezone.utc).replace(tzinfo=None)
        return RunContext(ts, run_id, ts)


# A fixed context for repeatable runs and comparisons (UTC, naive).
FIXED_RUN_CONTEXT = RunContext(
    loaded_at=datetime(2026, 3, 30, 6, 0, 0),
    run_id="run-2026-03-30",
    gold_processed_at=datetime(2026, 3, 30, 6, 30, 0),
)


@dataclass(frozen=True)
class Preset:
    """Rule variant applied by staging, key building and survivorship.

    ``as_written`` keeps the established product rules, quirks included:
    the exact status ``ACTIVE`` and case unit ``UNIT`` are blanked to null,
    ids are de-duplicated before trimming, and catalog rows match keys on
    their untrimmed id. ``corrected`` trims ids in staging, keeps both
    sentinels and drops blank keys.
    """

    name: str
    trim_ids: bool
    status_sentinel: str | None
    case_unit_sentinel: str | None
    priorities: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(DEFAULT_PRIORITIES))


AS_WRITTEN = Preset("as_written", trim_ids=False, status_sentinel="ACTIVE", case_unit_sentinel="UNIT")
CORRECTED = Preset("corrected", trim_ids=True, status_sentinel=None, case_unit_sentinel=None)
