import random
from itertools import count

import pytest

from orderlens.operators.names import assign_unique_names
from orderlens.sources.tables import create_small_df
from tests.support import values


def assign_names_sequentially(names):
    assigned = []
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name} {suffix}" for suffix in count(1)
        )
        assigned.append(
            None
            if name is None
            else next(option for option in candidates if option not in assigned)
        )
    return assigned


def assign_names_with_spark(spark, names, **options):
    rows = [(f"{position:05}", name) for position, name in enumerate(names)]
    random.Random(0).shuffle(rows)
    result_df = assign_unique_names(
        create_small_df(spark, rows, "id string, label string"),
        "id",
        "label",
        **options,
    )
    return [name for _, name in values(result_df, "id", "unique_name")]


def test_suffixed_name_collisions_are_resolved_in_id_order(spark):
    names = [
        "A",
        "A",
        "A 2",
        "B",
        "B 2",
        "B",
        None,
        "C 02",
        "C 1",
        "C",
        "C",
        "",
        "",
        " 2",
        "x\ny",
        "x\ny",
        "x\ny 2",
    ]
    unique_names = assign_names_with_spark(spark, names)
    assert unique_names[:7] == ["A", "A 2", "A 2 2", "B", "B 2", "B 3", None]
    assert unique_names == assign_names_sequentially(names)


@pytest.mark.parametrize("chunk_size", [3, 1024])
def test_nested_and_skewed_collisions_match_sequential_reference(spark, chunk_size):
    rng = random.Random(chunk_size)

    def generate_name():
        suffixes = [
            str(rng.randint(1, max_suffix))
            for max_suffix in (12, 3, 3)[: rng.choice([0, 0, 1, 1, 2, 3])]
        ]
        return " ".join([rng.choice(["Hot"] * 5 + list("ABCDEFGHIJ")), *suffixes])

    names = [generate_name() for _ in range(900)]
    assert assign_names_with_spark(
        spark, names, chunk_size=chunk_size
    ) == assign_names_sequentially(names)
