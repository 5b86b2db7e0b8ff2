"""Configuration for synthetic data generation: volumes, seed, date ranges and event rates."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from orderlens import defaults
from orderlens.functions.dates import Period


class Volume(NamedTuple):
    open_lines: int
    history_lines: int

    @classmethod
    def for_catalog(cls, num_products: int) -> "Volume":
        """Return the default volume, which scales with the number of products."""
        return cls(10 * num_products, 100 * num_products)


# Volume presets, from a quick development run to a load test.
VOLUMES = {
    "dev": Volume(2_000, 20_000),
    "poc": Volume(20_000, 300_000),
    "stress": Volume(100_000, 2_000_000),
}


@dataclass(frozen=True)
class Settings:
    seed: int = defaults.SEED
    as_of: date = defaults.AS_OF

    # Date ranges covered by the tables. If history_end is None, the history ends on the as-of date.
    history_start: date = defaults.HISTORY_START
    history_end: date | None = None
    open_order_days: int = 21
    allocation_days: int = defaults.ALLOCATION_DAYS
    report_weeks: int = defaults.REPORT_WEEKS
    horizon_weeks: int = defaults.HORIZON_WEEKS
    inbound_weeks: int = defaults.INBOUND_WEEKS

    # Probabilities per order line. The two cut rates are defined at a supply risk of 0.5.
    open_cut_rate: float = 0.18
    history_cut_rate: float = 0.15
    rejection_rate: float = 0.06
    cancellation_rate: float = 0.03
    unshipped_rate: float = 0.15
    secondary_reason_rate: float = 0.25
    delivery_block_rate: float = 0.05
    billing_block_rate: float = 0.03
    credit_block_rate: float = 0.02
    future_dated_rate: float = 0.10

    # Probability that a zero-risk family is on allocation in a run, and that a cut during allocation is attributed to it.
    allocation_rate: float = 0.08
    allocation_cut_share: float = 0.75

    # Reduction in headroom over demand at maximum risk, and the probability of a receipt per site and week.
    allocation_tightness: float = defaults.ALLOCATION_TIGHTNESS
    receipt_rate: float = 0.6

    # Child rows per parent in the synthetic dimensions, and the probability that a product is new.
    variants_per_family: int = 5
    max_ship_tos_per_account: int = 9
    new_product_rate: float = 0.04

    @property
    def history(self) -> Period:
        return Period(self.history_start, self.history_end or self.as_of)


DEFAULT_SETTINGS = Settings()
