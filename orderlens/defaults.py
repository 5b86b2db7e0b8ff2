"""Default job parameters. No job reads the system clock, so every run is reproducible."""

from datetime import date

AS_OF = date(2026, 9, 28)
HISTORY_START = date(2023, 1, 1)
TRAINING_CUTOFF = date(2026, 6, 1)
SEED = 42

# The distribution centres that have stock columns in the order book.
STOCK_SITES = ("VA14", "VA27", "VE35", "XO52")

# Lookback and lookahead windows of the planning tables, relative to the as-of date.
ALLOCATION_DAYS = 90
REPORT_WEEKS = 104
HORIZON_WEEKS = 13
INBOUND_WEEKS = 14

# A zero-risk product family is allocated 2.2 times its demand; maximum risk reduces that multiplier by this amount.
ALLOCATION_TIGHTNESS = 1.8
