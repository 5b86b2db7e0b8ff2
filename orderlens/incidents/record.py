"""Incident log that records what each overlay changed, so that incidents can be looked up by their keys."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.dates import Period
from orderlens.sources.tables import (
    Source,
    Tables,
    discover_tables,
    create_small_df,
    write_tables,
)

logger = logging.getLogger(__name__)

LOG_TABLE = "incidents"

FILL_DROP = "overlay_fill_drop"
CUSTOMER_BLOCK = "overlay_customer_block"
STATUS_ESCALATION = "overlay_status_escalation"
OVER_ALLOCATION = "overlay_over_allocation"
LATE_WEEK = "overlay_late_week"


@dataclass(frozen=True)
class Incident:
    """Metadata for an injected incident. Only ``name`` is set if no rows matched."""

    name: str
    rows_changed: int = 0
    target: tuple[str, ...] = ()
    period: Period | None = None
    details: Mapping[str, str | None] = field(default_factory=dict)

    @property
    def applied(self) -> bool:
        return self.rows_changed > 0


def build_incident_log(spark: SparkSession, incidents: Iterable[Incident]) -> DataFrame:
    """Return one row per incident, applied or not. ``target`` is ``target_keys`` as a comma-separated string."""
    rows = [
        (
            incident.name,
            incident.applied,
            ",".join(incident.target) if incident.applied else None,
            incident.rows_changed,
            incident.period.start if incident.period else None,
            incident.period.end if incident.period else None,
            list(incident.details.items()),
            list(incident.target),
        )
        for incident in incidents
    ]
    schema = (
        "incident string, applied boolean, target string, rows_changed bigint,"
        " first_day date, last_day date, details map<string, string>, target_keys array<string>"
    )
    return create_small_df(spark, rows, schema)


def recorded_incidents(spark: SparkSession, source: Source) -> list[Incident]:
    """Read the incidents from a stored dataset's incident log."""
    (log_df,) = discover_tables(spark, source, [LOG_TABLE]).values()
    return [
        Incident(
            row.incident,
            row.rows_changed,
            tuple(row.target_keys),
            Period(row.first_day, row.last_day) if row.first_day else None,
            row.details,
        )
        for row in log_df.collect()
    ]


def write_with_incidents(
    spark: SparkSession, tables: Tables, incidents: Sequence[Incident], folder: str
) -> Tables:
    """Write the tables and their incident log, logging a warning for each incident that matched no rows."""
    for incident in incidents:
        if not incident.applied:
            logger.warning("%s matched no rows and changed nothing", incident.name)
    return write_tables(
        spark, {**tables, LOG_TABLE: build_incident_log(spark, incidents)}, folder
    )
