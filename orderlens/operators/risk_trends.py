"""Week-over-week supply risk trends, status projections and forecast backtests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    unix_date,
    weekday,
    zip_with,
)

from orderlens.defaults import HORIZON_WEEKS
from orderlens.functions.arrays import scan_array, inclusive_range
from orderlens.functions.dates import Period
from orderlens.functions.risk_bands import REPORT_STATUSES, report_status

_STATUSES = list(REPORT_STATUSES)
_STATES = range(len(_STATUSES))


def filter_assessed_rows(report: DataFrame) -> DataFrame:
    """Keep the risk report rows that were assessed in their own week, excluding projections."""
    return report.filter("horizon_offset = 0")


def last_two_reports_period(report: DataFrame) -> Period | None:
    """Return the period between the report's two latest assessed weeks, or None if there are fewer than two."""
    weeks = filter_assessed_rows(report).select("week_start_date").distinct()
    latest_weeks = weeks.orderBy(desc("week_start_date")).limit(2).collect()
    return (
        Period(latest_weeks[1][0], latest_weeks[0][0])
        if len(latest_weeks) == 2
        else None
    )


def _with_weekly_series(df: DataFrame, value: Column) -> DataFrame:
    """Return one row per material and week, with its index ``i`` into the series arrays ``days`` and ``levels``.

    A series holds a material's dates that fall on the same weekday, so the date range bounds its size.
    ``collect_set`` deduplicates in the same shuffle, whereas a window would need an extra one.
    """
    entry = struct(unix_date("week_start_date").alias("day"), value.alias("level"))
    sorted_entries = sort_array(collect_set(entry)).alias("series")
    series = df.groupBy("material", weekday("week_start_date")).agg(sorted_entries)
    return series.selectExpr("series.day AS days", "series.level AS levels").withColumn(
        "i", expr("explode(sequence(0, size(days) - 1))")
    )


def _fit_status_chain(report: DataFrame) -> DataFrame:
    """Fit a Markov chain to the weekly status transitions and return it as a single row.

    ``materials`` holds the latest week's count per status. ``chances_of_arriving`` is the transition matrix,
    indexed by target status, then source status.
    """
    rated = filter_assessed_rows(report).filter(col("status").isin(_STATUSES))
    transitions = _with_weekly_series(
        rated, array_position(lit(_STATUSES), col("status")) - 1
    ).selectExpr(
        "days[i] AS day",
        "levels[i] AS now",
        "if(get(days, i - 1) = days[i] - 7, levels[i - 1], NULL) AS before",
    )
    weekly_counts = transitions.groupBy("day").agg(
        expr(
            f"array({', '.join(f'double(count_if(now = {state}))' for state in _STATES)}) AS materials"
        ),
        *(
            expr(f"count_if(before = {a} AND now = {b}) AS moves_{a}_{b}")
            for a in _STATES
            for b in _STATES
        ),
    )

    def build_probability_expr(src: int, dst: int) -> str:
        outgoing_total = " + ".join(f"moves_{src}_{state}" for state in _STATES)
        return f"coalesce(try_divide(sum(moves_{src}_{dst}), sum({outgoing_total})), {int(src == dst)})"

    matrix_rows = ", ".join(
        f"array({', '.join(build_probability_expr(src, dst) for src in _STATES)})"
        for dst in _STATES
    )
    return weekly_counts.selectExpr(
        f"coalesce(max_by(materials, day), array_repeat(0D, {len(_STATUSES)})) AS materials",
        f"array({matrix_rows}) AS chances_of_arriving",
    )


def project_statuses(report: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Project the expected material count per status for 0 to ``weeks`` weeks ahead.

    Uses a Markov chain fitted to the weekly transitions. A status with no observed outgoing transitions is absorbing.
    """

    def apply_transitions(status_counts: Column, _: Column) -> Column:
        def compute_expected_count(probabilities: Column) -> Column:
            inflows = zip_with(
                status_counts,
                probabilities,
                lambda count, probability: count * probability,
            )
            return aggregate(inflows, lit(0.0), lambda acc, inflow: acc + inflow)

        return transform("chances_of_arriving", compute_expected_count)

    projection = scan_array(
        inclusive_range(1, weeks), col("materials"), apply_transitions
    )
    by_week = _fit_status_chain(report).select(
        posexplode(projection).alias("weeks_ahead", "materials")
    )
    by_status = explode(map_from_arrays(lit(_STATUSES), "materials")).alias(
        "status", "expected_skus"
    )
    return by_week.select("weeks_ahead", by_status)


def backtest_persistence(ratings: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Compute the error of a persistence forecast (rating carried forward) at each horizon from 1 to ``weeks``.

    Only ratings in [0, 1] are used. Each is paired with at most the next ``weeks`` entries of its series, which
    avoids a self-join.
    """
    pairs = (
        _with_weekly_series(
            ratings.filter("risk_index BETWEEN 0 AND 1"), col("risk_index")
        )
        .withColumn("ahead", explode(inclusive_range(1, weeks)))
        .withColumn(
            "horizon_offset", expr("int((get(days, i + ahead) - days[i]) DIV 7)")
        )
        .filter(f"horizon_offset <= {weeks}")
        .selectExpr(
            "horizon_offset", "levels[i] AS forecast", "levels[i + ahead] AS actual"
        )
    )
    return pairs.groupBy("horizon_offset").agg(
        expr("count(*) AS pairs"),
        expr("avg(abs(actual - forecast)) AS mean_abs_error"),
        expr("sqrt(avg((actual - forecast) * (actual - forecast))) AS rms_error"),
        avg(
            (report_status("forecast") == report_status("actual")).cast("double")
        ).alias("status_hit_rate"),
    )
