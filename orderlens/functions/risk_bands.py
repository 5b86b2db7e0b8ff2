"""Bucketing of the supply-risk index into planning tiers and the weekly report's traffic-light statuses."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Each label maps to its inclusive upper bound. The valid range has a tolerance of 0.01 at both ends.
RISK_TIERS = {"Low": 0.25, "Medium": 0.5, "High": 0.75, "Critical": 1.01}
REPORT_STATUSES = {"Green": 0.4, "Yellow": 0.65, "Red": 0.85, "Red-Black": 1.01}
_RISK_LOWER_BOUND = -0.01

YELLOW = "Yellow"
RED_STATUSES = ("Red", "Red-Black")


def _risk_band(risk_col: str, bands: Mapping[str, float]) -> Column:
    when_clauses = " ".join(
        f"WHEN `{risk_col}` <= {upper}D THEN '{label}'"
        for label, upper in bands.items()
    )
    return expr(
        f"CASE WHEN `{risk_col}` <= {_RISK_LOWER_BOUND}D THEN NULL {when_clauses} END"
    )


def risk_tier(risk_col: str = "risk_index") -> Column:
    """Map a risk index to Low, Medium, High or Critical. Return null for null or out-of-range values."""
    return _risk_band(risk_col, RISK_TIERS)


def report_status(risk_col: str = "risk_index") -> Column:
    """Map a risk index to Green, Yellow, Red or Red-Black. Return null for null or out-of-range values."""
    return _risk_band(risk_col, REPORT_STATUSES)


def is_yellow(status_col: str = "status") -> Column:
    return col(status_col) == YELLOW


def is_red(status_col: str = "status") -> Column:
    return col(status_col).isin(*RED_STATUSES)
