"""Write, log and summarise data-quality check results."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bool_and, expr

from orderlens.sources.tables import write_table

logger = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Raised when a job completes with failed checks. Its output is not rolled back."""

    def __init__(self, failures: list[str]):
        super().__init__(f"{len(failures)} failed: {'; '.join(failures)}")
        self.failures = failures


class Outcomes(NamedTuple):
    stored: DataFrame
    failures: list[str]


def describe_failures(failed_rows: Iterable[Row]) -> list[str]:
    """Return a sorted list of one-line messages, one per failed check."""
    return sorted(
        ", ".join(
            f"{column}={value}"
            for column, value in row.asDict().items()
            if column != "passed"
        )
        for row in failed_rows
    )


def store_outcomes(
    outcomes: DataFrame, folder: str, name: str = "check_results"
) -> Outcomes:
    """Evaluate the checks once, write one row per check, and return the stored table and failure messages."""
    stored_df = write_table(outcomes, folder, name)
    return Outcomes(
        stored_df, describe_failures(stored_df.filter("NOT passed").collect())
    )


def report_failures(failures: list[str], strict: bool) -> None:
    """Log each failure, then raise ``ChecksFailed`` if there are any and ``strict`` is set."""
    for failure in failures:
        logger.warning("failed: %s", failure)
    if failures and strict:
        raise ChecksFailed(failures)


def summarise_checks_by_table(outcomes: DataFrame) -> DataFrame:
    """Count checks, failures and violations per table. ``dataset_ok`` is true only if every table passes."""
    dataset_ok = outcomes.agg(bool_and("passed")).scalar()
    by_table = outcomes.groupBy("table_name").agg(
        expr("int(count(*)) AS checks"),
        expr("int(count_if(NOT passed)) AS failed_checks"),
        expr("sum(violations) AS violations"),
        expr(
            "array_join(sort_array(collect_list(check_name) FILTER (WHERE NOT passed)), ',') AS failed_names"
        ),
        expr("bool_and(passed) AS passed"),
    )
    return by_table.withColumn("dataset_ok", dataset_ok)
