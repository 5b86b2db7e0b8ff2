"""Order-processing reference codes, with descriptions and sampling weights for synthetic data."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

from orderlens.functions.numeric import ColumnOrName


class Code(NamedTuple):
    code: str
    description: str
    weight: float


@dataclass(frozen=True)
class CodeList:
    entries: tuple[Code, ...]

    @classmethod
    def of(cls, *entries: tuple[str, str, float]) -> "CodeList":
        return cls(tuple(Code(*entry) for entry in entries))

    @property
    def descriptions(self) -> dict[str, str]:
        return {entry.code: entry.description for entry in self.entries}

    @property
    def weights(self) -> dict[str, float]:
        return {entry.code: entry.weight for entry in self.entries}

    def weights_favouring(self, code: str, target_weight: float) -> dict[str, float]:
        """Return weights with ``code`` set to ``target_weight`` and the others rescaled so that the total is 1."""
        other_weights = {
            other: weight for other, weight in self.weights.items() if other != code
        }
        scale = (1 - target_weight) / sum(other_weights.values())
        return {code: target_weight} | {
            other: weight * scale for other, weight in other_weights.items()
        }

    def describe(self, code: ColumnOrName) -> Column:
        """Look up the description for a code column. Return null for null or unknown codes."""
        pairs = [lit(text) for pair in self.descriptions.items() for text in pair]
        return try_element_at(create_map(*pairs), code)


STANDARD_ORDER = "Standard"
ON_ALLOCATION = "On Allocation"
ALLOCATION_CUT = "ALOC"
ALLOCATION_RUNS = ("AM", "PM")

# Each entry below is (code, description, sampling weight).
ORDER_TYPES = CodeList.of(
    ("ZOR", STANDARD_ORDER, 0.86),
    ("ZRE", "Return", 0.05),
    ("ZFD", "Free Goods", 0.04),
    ("ZSA", "Sample", 0.03),
    ("ZIC", "Intercompany", 0.02),
)
CANCELLATION_REASONS = CodeList.of(
    ("CNCA", "Customer No Longer Needs", 0.4),
    ("CNCB", "Duplicate Order", 0.25),
    ("CNCC", "Price Discrepancy", 0.2),
    ("CNCD", "Found Alternate Supply", 0.15),
)
REJECTION_REASONS = CodeList.of(
    ("ZA", "Rejected - Customer Request", 0.6),
    ("ZB", "Rejected - Credit Block", 0.25),
    ("ZC", "Rejected - Pricing Dispute", 0.15),
)
CUT_REASONS = CodeList.of(
    (ALLOCATION_CUT, "Allocation", 0.35),
    ("QLTY", "Quality Hold", 0.2),
    ("CAPY", "Capacity Constraint", 0.2),
    ("TRAN", "Transportation Delay", 0.15),
    ("OTHR", "Other", 0.1),
)
ALLOCATION_REASONS = CodeList.of(
    ("SS", "Short Supply", 0.5),
    ("NC", "New Capacity Ramp", 0.3),
    ("QH", "Quality Hold", 0.2),
)
DELIVERY_BLOCKS = CodeList.of(
    ("01", "Delivery Block - Credit Hold", 0.6),
    ("02", "Delivery Block - Customer Request", 0.4),
)
BILLING_BLOCKS = CodeList.of(
    ("B1", "Billing Block - Price Review", 0.5),
    ("B2", "Billing Block - Missing Documentation", 0.5),
)
CREDIT_BLOCKS = CodeList.of(
    ("C1", "Credit Block - Over Limit", 0.5),
    ("C2", "Credit Block - Past Due", 0.5),
)
CHANNEL_STATUSES = CodeList.of(
    ("31", "Active Saleable", 0.82),
    ("32", "Discontinued Saleable", 0.06),
    ("33", "Obsolete", 0.06),
    ("37", "Obsolete with replace", 0.06),
)
