"""Day and week dimensions with fiscal labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from orderlens.defaults import REPORT_WEEKS
from orderlens.functions.dates import date_label, date_labels

_DAY_LABELS = (
    "cal_year",
    "cal_month",
    "day_of_week",
    "iso_year",
    "iso_week",
    "fisc_yr_wk_num",
    "fisc_yr_mo_num",
    "calweek",
    "fiscper",
)


def get_date_span(df: DataFrame, date_col: str) -> DataFrame:
    """Return a single row with the minimum (``first_day``) and maximum (``last_day``) of a date column."""
    return df.agg(F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"))


def create_date_span(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Create a date span from explicit bounds, for a calendar that is not derived from a table."""
    return spark.range(1).select(
        lit(first_day).alias("first_day"), lit(last_day).alias("last_day")
    )


def build_daily_calendar(span: DataFrame) -> DataFrame:
    """Build one row per day in the span, with calendar and fiscal labels."""
    days = span.filter("first_day <= last_day").selectExpr(
        "explode(sequence(first_day, last_day)) AS cal_date"
    )
    return days.select("cal_date", *date_labels("cal_date", *_DAY_LABELS))


def build_weekly_calendar(
    span: DataFrame, report_weeks: int = REPORT_WEEKS
) -> DataFrame:
    """Build one row per ISO week overlapping the span; ``in_report`` flags the last ``report_weeks`` weeks.

    A week is dated and labelled by its first day inside the span, so the first week need not start on a Monday.
    """
    mondays = expr(
        "explode(sequence(trunc(first_day, 'week'), last_day, INTERVAL 7 DAYS))"
    )
    weeks = span.filter("first_day <= last_day").withColumn("monday", mondays)
    return weeks.withColumn("week_start_date", greatest("monday", "first_day")).select(
        *date_labels("week_start_date", "iso_year"),
        date_label("week_start_date", "iso_week").alias("week_num"),
        "week_start_date",
        *date_labels(
            "week_start_date", "cal_year", "fisc_yr_wk_num", "calweek", "fiscper"
        ),
        expr(f"datediff(last_day, monday) < {7 * report_weeks} AS in_report"),
    )
