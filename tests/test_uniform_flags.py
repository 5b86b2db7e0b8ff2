"""Test that the within-group uniformity check avoids shuffling by value when the column is detected as a flag."""

from functools import partial

import pytest

from orderlens.quality.rules import (
    UniformWithinGroup,
    count_violations,
    write_and_count_violations,
)
from orderlens.sources.tables import create_small_df, write_table
from tests.support import actions, shuffled_columns, values

FLAGS = [
    ("a", "on"),
    ("a", "on"),
    ("b", None),
    ("c", "on"),
    ("c", None),
    ("c", None),
    (None, "on"),
    (None, None),
]


@pytest.mark.parametrize(
    ("rows", "violations", "by_value"),
    [
        (FLAGS, 5, False),
        ([*FLAGS, ("a", "no")], 8, True),
        (2 * [("a", None)], 0, False),
        ([], 0, False),
    ],
)
def test_uniformity_violation_counts_match_for_flags_non_flags_nulls_and_empty_input(
    spark, tmp_path, rows, violations, by_value
):
    df = create_small_df(spark, rows, "run string, status string")
    checks = [UniformWithinGroup("uniform", ("run",), "status")]
    result = write_and_count_violations(
        df.coalesce(1), checks, partial(write_table, folder=tmp_path, name="runs")
    )
    with actions(spark) as plans:
        outcomes = values(result.outcomes)
    assert ("uniform", violations, not violations) in outcomes
    assert outcomes == values(count_violations(df, checks))
    assert (
        any("status" in columns for columns in shuffled_columns(plans[0])) == by_value
    )
