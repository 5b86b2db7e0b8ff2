from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, least, lit, struct

from orderlens.functions import codes, dates
from orderlens.functions.arrays import scan_array, inclusive_range
from orderlens.functions.numeric import to_cents, clip, eaches_to_cases, percent, whole
from orderlens.functions.risk_bands import report_status, risk_tier
from orderlens.sources.tables import create_small_df
from tests.support import day


def evaluate(spark, expression, inputs, schema="x double"):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


def test_percent_equals_the_exact_quotient_rounded_half_away_from_zero(spark):
    pairs = [
        (part, total)
        for total in (-80, 16, 400, 2000, 4000)
        for part in range(-300, 301)
    ]

    def exact_percent(part, total):
        tenths = Fraction(1000 * part, total)
        return int(tenths + Fraction(1 if tenths > 0 else -1, 2)) / 10

    assert evaluate(spark, percent("a", "b"), pairs, "a bigint, b bigint") == [
        exact_percent(*pair) for pair in pairs
    ]


def test_percent_is_null_for_zero_denominator_or_null_input(spark):
    assert (
        evaluate(
            spark,
            percent("a", "b"),
            [(1, 0), (None, 2), (1, None)],
            "a bigint, b bigint",
        )
        == [None] * 3
    )


def test_quantities_round_half_to_even_without_negative_zero(spark):
    rounded = evaluate(spark, whole("x"), [0.5, 1.5, 2.5, -2.5, -0.2, None])
    assert list(map(str, rounded)) == ["0.0", "2.0", "2.0", "-2.0", "0.0", "None"]


def test_clip_preserves_nulls_and_applies_upper_bound_last(spark):
    assert evaluate(spark, clip("x", 0.0, 1.0), [-1.0, 0.5, 2.0, None]) == [
        0.0,
        0.5,
        1.0,
        None,
    ]
    assert evaluate(spark, clip("x", 0.0, -5.0), [3.0]) == [-5.0]


def test_to_cents_rounds_positive_and_negative_amounts_to_nearest_cent(spark):
    assert evaluate(spark, to_cents("x"), [1.15, -1.15, 8.004, 19.996, 0.0, None]) == [
        115,
        -115,
        800,
        2000,
        0,
        None,
    ]


def test_eaches_to_cases_requires_positive_pack_size(spark):
    rows = [(10.0, 3), (1.0, 32), (10.0, 0), (10.0, -2), (10.0, None)]
    assert evaluate(
        spark, eaches_to_cases("x"), rows, "x double, case_pack_size bigint"
    ) == [3.3333, 0.0312, None, None, None]


def test_risk_bands_include_upper_bound_and_are_null_out_of_range(spark):
    tiers = evaluate(
        spark, risk_tier("x"), [-0.01, -0.009, 0.25, 0.5, 0.75, 1.01, 1.011, None]
    )
    assert tiers == [None, "Low", "Low", "Medium", "High", "Critical", None, None]
    statuses = evaluate(spark, report_status("x"), [0.4, 0.401, 0.65, 0.85, 0.851])
    assert statuses == ["Green", "Yellow", "Yellow", "Red", "Red-Black"]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (
            "2023-01-01",
            ("2022_wk52", "202252", "2023_01", "2023001", "1/2023", "Sunday"),
        ),
        (
            "2024-12-30",
            ("2025_wk01", "202501", "2024_12", "2024012", "12/2024", "Monday"),
        ),
    ],
)
def test_week_labels_use_the_iso_year_and_month_labels_the_calendar_year(
    spark, text, labels
):
    styles = (
        "fisc_yr_wk_num",
        "calweek",
        "fisc_yr_mo_num",
        "fiscper",
        "monthyear",
        "day_of_week",
    )
    assert evaluate(
        spark, struct(*dates.date_labels("x", *styles)), [day(text)], "x date"
    ) == [labels]


def test_add_days_truncates_toward_zero(spark):
    shifted_dates = evaluate(
        spark, dates.add_days(lit(day("2026-03-10")), "x"), [1.9, -1.9, None]
    )
    assert shifted_dates == [day("2026-03-11"), day("2026-03-09"), None]


def test_periods_at_month_and_year_boundaries():
    assert dates.last_month(date(2026, 1, 31)) == dates.Period(
        date(2025, 12, 1), date(2025, 12, 31)
    )
    assert dates.last_month(date(2024, 3, 31)) == dates.Period(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert dates.rolling_quarter(date(2026, 5, 31)) == dates.Period(date(2026, 2, 28))
    assert dates.weeks_ending(date(2026, 9, 30), 2) == dates.Period(
        date(2026, 9, 21), date(2026, 10, 4)
    )
    assert dates.weeks_after(date(2026, 9, 30), 1) == dates.Period(
        date(2026, 10, 5), date(2026, 10, 11)
    )


def test_code_lookup_requires_exact_match(spark):
    descriptions = evaluate(
        spark,
        codes.DELIVERY_BLOCKS.describe("x"),
        ["01", "1", "01 ", "", None],
        "x string",
    )
    assert descriptions == ["Delivery Block - Credit Hold", None, None, None, None]


def test_code_weights_sum_to_one():
    for code_list in (
        value for value in vars(codes).values() if isinstance(value, codes.CodeList)
    ):
        assert sum(code_list.weights.values()) == pytest.approx(1)
    biased_weights = codes.CUT_REASONS.weights_favouring("ALOC", 0.75)
    assert (sum(biased_weights.values()), biased_weights["ALOC"]) == pytest.approx(
        (1, 0.75)
    )
    assert biased_weights["QLTY"] == pytest.approx(2 * biased_weights["OTHR"])


def test_inclusive_range_never_descends_and_scan_array_returns_all_states(spark):
    assert evaluate(spark, inclusive_range(1, 0), [0.0]) == [[]]
    states = scan_array(
        inclusive_range(1, 3), col("x"), lambda acc, x: least(acc + x, lit(5.0))
    )
    assert evaluate(spark, states, [0.0]) == [[0.0, 1.0, 3.0, 5.0]]
