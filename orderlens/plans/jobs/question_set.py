"""Batch job that runs all the standard questions.

Fifteen of them query the history, by far the largest table. The batch scans it three times: to aggregate by site and
day, to aggregate recent months by banner and by material, and for the one question that returns individual lines.
"""

import inspect
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from orderlens.defaults import AS_OF
from orderlens.functions.dates import (
    Period,
    last_month,
    rolling_quarter,
    covering_period,
    this_year,
)
from orderlens.operators.tallies import (
    BY_BANNER,
    BY_MATERIAL,
    BY_SITE,
    Grain,
    build_tallies,
)
from orderlens.plans.questions import (
    availability,
    fill_rates,
    open_orders,
    punctuality,
    risk_report,
    shortfalls,
)
from orderlens.quality.report import report_failures
from orderlens.session import run_concurrently
from orderlens.sources.folders import PathLike, join
from orderlens.sources.tables import (
    Source,
    Tables,
    resolve_output_folder,
    pin_source,
    create_small_df,
    write_table,
)
from orderlens.sources.workspace import Stage, staging

logger = logging.getLogger(__name__)

QUESTIONS = {
    question.__name__: question
    for question in (
        open_orders.open_orders_for_customer,
        open_orders.fill_rate_by_customer,
        open_orders.why_orders_short,
        open_orders.otif_style_filter,
        open_orders.cut_rate_by_brand,
        open_orders.npi_lines_open,
        open_orders.discontinued_with_open_orders,
        open_orders.block_rate_by_code,
        open_orders.customers_most_blocked,
        fill_rates.historical_fill_rate_by_month,
        fill_rates.historical_fill_rate_by_dc_last_month,
        fill_rates.historical_dollar_fill_rate_by_banner_last_quarter,
        fill_rates.lowest_fill_rate_skus_last_month,
        fill_rates.dc2_fill_rate_drop_investigation,
        shortfalls.cuts_by_reason_last_month,
        shortfalls.cut_share_from_allocation_last_quarter,
        shortfalls.cut_trace_recent,
        shortfalls.rejection_rate_by_customer_last_quarter,
        shortfalls.cancellation_rate_by_reason_this_year,
        punctuality.etd_by_lane,
        punctuality.on_time_rate_last_month,
        punctuality.on_time_month_over_month,
        punctuality.worst_dc_on_time_this_quarter,
        punctuality.late_gi_investigation,
        risk_report.highest_vulnerability_skus,
        risk_report.red_skus_next_two_weeks,
        risk_report.vreport_status_distribution_this_week,
        risk_report.yellow_to_red_movers,
        availability.skus_on_allocation_today,
        availability.allocation_consumption_by_group_this_month,
        availability.customers_over_90pct_allocation,
        availability.atp_by_dc_for_sku,
        availability.inbound_qty_next_4_weeks,
    )
}

_STATUS_SCHEMA = (
    "question_id string, status string, row_count bigint, error_message string"
)

# Grains aggregated in the same scan. Banner and material names are long, so they are only read for recent months.
_SHARED_SCANS = ((BY_SITE,), (BY_BANNER, BY_MATERIAL))


def _tally_requirements(
    as_of: date, until: date | None
) -> dict[str, tuple[Grain, Period | None]]:
    """Map each question to its aggregation grain and period. For a daily grain, any covering period is sufficient."""
    month = last_month(as_of)
    quarter = rolling_quarter(as_of, until)
    question_groups = {
        (BY_SITE, None): (
            fill_rates.historical_fill_rate_by_month,
            fill_rates.dc2_fill_rate_drop_investigation,
            punctuality.etd_by_lane,
        ),
        (BY_SITE, month): (
            fill_rates.historical_fill_rate_by_dc_last_month,
            shortfalls.cuts_by_reason_last_month,
            punctuality.on_time_rate_last_month,
        ),
        (BY_SITE, covering_period([rolling_quarter(as_of), this_year(as_of)])): (
            shortfalls.cut_share_from_allocation_last_quarter,
            shortfalls.cancellation_rate_by_reason_this_year,
            punctuality.on_time_month_over_month,
            punctuality.worst_dc_on_time_this_quarter,
            punctuality.late_gi_investigation,
        ),
        (BY_BANNER, quarter): (
            fill_rates.historical_dollar_fill_rate_by_banner_last_quarter,
            shortfalls.rejection_rate_by_customer_last_quarter,
        ),
        (BY_MATERIAL, month): (fill_rates.lowest_fill_rate_skus_last_month,),
    }
    return {
        question.__name__: requirement
        for requirement, questions in question_groups.items()
        for question in questions
    }


def _build_shared_sources(
    spark: SparkSession,
    source: Source,
    requirements: dict[str, tuple[Grain, Period | None]],
    stage: Stage,
) -> dict[str, Tables]:
    """Build pre-aggregated tables for the questions that share a history scan, keyed by question name."""

    def run_shared_scan(grains: Sequence[Grain]) -> dict[str, Tables]:
        scan_requirements = {
            name: requirement
            for name, requirement in requirements.items()
            if requirement[0] in grains
        }
        if len(scan_requirements) < 2:
            return {}
        periods_by_grain = {}
        for grain, period in scan_requirements.values():
            periods_by_grain[grain] = covering_period(
                [period, periods_by_grain.get(grain, period)]
            )
        try:
            return dict.fromkeys(
                scan_requirements, build_tallies(spark, source, periods_by_grain, stage)
            )
        except Exception as error:
            # The error may come from a column or month that only some questions need, so fall back to separate scans.
            logger.warning(
                "a shared scan failed, so its questions read the history one by one: %s",
                error,
            )
            return {}

    scan_results = run_concurrently(
        spark, {grains: partial(run_shared_scan, grains) for grains in _SHARED_SCANS}
    )
    return {
        name: aggregates
        for sources in scan_results.values()
        for name, aggregates in sources.items()
    }


def run_question_set(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
    questions: Sequence[str] = tuple(QUESTIONS),
    material: str | None = None,
    banner: str | None = None,
    horizon: int | None = None,
    until: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run ``questions``, writing each full result under ``answers`` and their statuses to ``question_status``.

    A status is "ok", "empty" or "error". An empty result is not a failure, and a failure does not stop other questions.
    A failed question's output is overwritten with a table containing only ``error_message``, so that stale results are
    not mistaken for current ones. ``material``, ``banner``, ``horizon`` and ``until`` are passed to the questions that
    accept them.
    """
    if unknown_questions := sorted(set(questions).difference(QUESTIONS)):
        raise ValueError(f"unknown questions: {', '.join(unknown_questions)}")
    source = pin_source(spark, source)
    folder = resolve_output_folder(spark, source, output_dir, "answers")
    options = {
        "as_of": as_of,
        "material": material,
        "banner": banner,
        "horizon": horizon,
        "until": until,
    }

    def run_question(
        name: str, question_source: Source
    ) -> tuple[str, str, int | None, str | None]:
        question = QUESTIONS[name]
        observation = Observation()
        kwargs = {
            key: value
            for key, value in options.items()
            if key in inspect.signature(question).parameters
        }
        try:
            result_df = question(spark, question_source, **kwargs).observe(
                observation, expr("count(*) AS rows")
            )
            write_table(result_df, join(folder, "answers"), name)
            row_count = observation.get["rows"]
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            write_table(
                create_small_df(spark, [(message,)], "error_message string"),
                join(folder, "answers"),
                name,
            )
            return name, "error", None, message
        if not row_count:
            logger.warning("%s has an empty answer", name)
        return name, "ok" if row_count else "empty", row_count, None

    requirements = {
        name: requirement
        for name, requirement in _tally_requirements(as_of, until).items()
        if name in questions
    }
    with staging(spark, "question-set") as stage:
        shared_sources = _build_shared_sources(spark, source, requirements, stage)
        question_tasks = {
            name: partial(run_question, name, shared_sources.get(name, source))
            for name in questions
        }
        statuses = run_concurrently(spark, question_tasks).values()
    status_df = write_table(
        create_small_df(spark, statuses, _STATUS_SCHEMA), folder, "question_status"
    )
    report_failures(
        [f"{name}: {message}" for name, _, _, message in statuses if message], strict
    )
    return status_df
