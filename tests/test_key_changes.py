"""Tests for comparing keys between two versions of a table."""

from datetime import date, timedelta

import pytest

from orderlens.operators.changes import count_key_changes
from orderlens.sources.tables import create_small_df
from tests.support import actions, shuffled_columns, values

NUMBERS = [None, *range(-130, 130)]
KEY_VALUES = {
    "bigint": [*NUMBERS, -(2**63), 2**63 - 1],
    "date": [None, *(date(1970, 1, 1) + timedelta(offset) for offset in NUMBERS[1:])],
    "string": [None, "", "1", "01", "a", "A"],
}


@pytest.mark.parametrize("kind", KEY_VALUES)
def test_key_counts_match_set_operations_without_shuffling_individual_dates_or_ids(
    spark, kind
):
    keys = [(site, value) for site in (None, "A") for value in KEY_VALUES[kind]]
    old_rows = keys[::2] * 2
    new_rows = keys[::3] + keys[-5:]
    versions = (
        create_small_df(spark, rows, f"site string, part {kind}")
        for rows in (old_rows, new_rows)
    )
    with actions(spark) as plans:
        counts = values(count_key_changes(*versions, ["site", "part"]))
    before, after = set(old_rows), set(new_rows)
    assert counts == [
        (
            len(old_rows),
            len(new_rows),
            len(after - before),
            len(before - after),
            len(before & after),
        )
    ]
    assert any(
        "part" in columns for plan in plans for columns in shuffled_columns(plan)
    ) == (kind == "string")
