"""The order book's stock columns, named ``{site}_{metric}_{unit}`` and repeated for every distribution centre.

Column names ignore case, but site codes do not and may hold anything. A code of capitals and digits is simply
lower-cased. In any other, a small letter gets an underscore before it, and another character becomes its code point
between underscores: ``va14`` is ``_v_a14`` and ``VA-27`` is ``va_45_27``. Every site thus has names of its own, from
which its code can be read back.
"""

import re
import sys
from collections.abc import Iterable
from typing import NamedTuple

from orderlens.sources.layouts.layout import DOUBLE, Field


class Metric(NamedTuple):
    stock_type: str
    meaning: str


METRICS = {
    "atp": Metric("ATP", "Stock available to promise"),
    "inventory_qi_hold": Metric("QI_HOLD", "Inventory on hold for quality inspection"),
    "blocked_inventory": Metric("BLOCKED", "Blocked inventory"),
    "in_transit": Metric("IN_TRANSIT", "Stock in transit"),
}
UNITS = {"ea": "eaches", "cs": "cases"}

NETWORK_TOTALS: tuple[Field, ...] = (
    (
        "total_atp_ea",
        DOUBLE,
        "Eaches available to promise, over all distribution centres.",
    ),
    (
        "total_atp_cs",
        DOUBLE,
        "Cases available to promise, over all distribution centres.",
    ),
    (
        "network_in_transit_ea",
        DOUBLE,
        "Eaches on their way to any distribution centre.",
    ),
)

_STOCK_COLUMN_PATTERN = re.compile(
    rf"((?:[a-z0-9]|_[a-z]|_[0-9]{{1,7}}_)*)_({'|'.join(METRICS)})_({'|'.join(UNITS)})"
)

# Also escape the site codes TOTAL and NETWORK so their columns cannot collide with the network totals.
_NEEDS_ESCAPE_PATTERN = re.compile(r"([a-z])|[^A-Z0-9]|^(?=(?:TOTAL|NETWORK)\Z).")
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_([A-Z])|_([0-9]+)_")


def _prefix(site: str) -> str:
    return _NEEDS_ESCAPE_PATTERN.sub(
        lambda match: f"_{match[1]}" if match[1] else f"_{ord(match[0])}_", site
    ).lower()


def _decode_site(prefix: str) -> str:
    def unescape(match: re.Match) -> str:
        return match[1].lower() if match[1] else chr(min(int(match[2]), sys.maxunicode))

    return _ESCAPE_SEQUENCE_PATTERN.sub(unescape, prefix.upper())


class StockColumn(NamedTuple):
    site: str
    metric: str
    unit: str

    @classmethod
    def parse(cls, name: str) -> "StockColumn | None":
        """Parse a column name into site, metric and unit, or return None if it is not a stock column."""
        match = _STOCK_COLUMN_PATTERN.fullmatch(name.lower())
        return (
            cls(_decode_site(match[1]), match[2], match[3])
            if match and _prefix(_decode_site(match[1])) == match[1]
            else None
        )

    @property
    def name(self) -> str:
        return f"{_prefix(self.site)}_{self.metric}_{self.unit}"

    @property
    def is_plainly_named(self) -> bool:
        return _prefix(self.site).isalnum()

    @property
    def description(self) -> str:
        return f"{METRICS[self.metric].meaning} ({self.metric}) at site {self.site}, in {UNITS[self.unit]}."


def stock_fields(sites: Iterable[str]) -> tuple[Field, ...]:
    """Return the eight stock fields for each site, followed by the network totals."""
    columns = [
        StockColumn(site, metric, unit)
        for site in sites
        for metric in METRICS
        for unit in UNITS
    ]
    return (
        tuple((column.name, DOUBLE, column.description) for column in columns)
        + NETWORK_TOTALS
    )


def extract_sites(columns: Iterable[str]) -> list[str]:
    """Return the distinct site codes that have stock columns, in column order."""
    return list(
        dict.fromkeys(
            parsed.site for parsed in map(StockColumn.parse, columns) if parsed
        )
    )
