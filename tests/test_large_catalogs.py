"""A catalog too large to broadcast produces the same synthetic data without shuffling full-width rows."""

import pytest

from orderlens.defaults import AS_OF, SEED
from orderlens.incidents.overlays import HISTORY_PROJECTION_COLUMNS, apply_all_overlays
from orderlens.operators.risk import attach_weekly_risk
from orderlens.sources.tables import write_table, write_tables
from orderlens.sources.workspace import cached
from orderlens.synthesis.dataset import generate_facts
from orderlens.synthesis.risk import generate_ratings
from orderlens.synthesis.settings import DEFAULT_SETTINGS
from tests.support import actions, final_plan, settings, shuffled_columns, table, values


@pytest.fixture(scope="module")
def dimensions(spark):
    products = [
        {"material": f"m{i}", "material_parent_cd": f"p{i % 3}"} for i in range(20)
    ]
    customers = [
        {"ship_to_num": f"c{i}", "cust_seg_cd": f"s{i % 2}"} for i in range(30)
    ]
    return {
        "dim_product": table(
            spark, "dim_product", products, material_desc="Soap", list_price=2.0
        ),
        "dim_customer": table(
            spark, "dim_customer", customers, key_cust_num="k", ship_to_nm="n" * 5000
        ),
        "dim_location": table(
            spark,
            "dim_location",
            [{"plnt_cd": "A"}, {"plnt_cd": "B"}],
            is_distribution_center=True,
        ),
    }


@pytest.fixture(scope="module")
def ratings(dimensions):
    with cached(
        generate_ratings(dimensions["dim_product"], DEFAULT_SETTINGS)
    ) as ratings_df:
        yield ratings_df


@pytest.fixture(scope="module")
def facts(dimensions, ratings):
    return generate_facts(
        *dimensions.values(), ratings, None, DEFAULT_SETTINGS, sites=[]
    )


@pytest.mark.parametrize(
    "limit", [-1, 100_000], ids=["all shuffled", "only customers shuffled"]
)
def test_shuffle_joins_generate_same_rows_and_join_products_after_last_shuffle(
    spark, dimensions, ratings, facts, limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        shuffled_facts = generate_facts(
            *dimensions.values(), ratings, None, DEFAULT_SETTINGS, sites=[]
        )
    for name, fact_column in {
        "historical": "line_id",
        "vulnerability": "week_start_date",
    }.items():
        with actions(spark) as plans:
            generated_rows = values(shuffled_facts[name])
        assert generated_rows == values(facts[name])
        shuffles = [columns for plan in plans for columns in shuffled_columns(plan)]
        assert shuffles and not any(
            {fact_column, "material_desc"} <= columns for columns in shuffles
        )


def test_generated_ratings_are_grouped_by_material_without_shuffle(dimensions, ratings):
    plan = final_plan(attach_weekly_risk(dimensions["dim_product"], ratings))
    assert (
        "Exchange"
        not in plan[plan.index("[collect_set") : plan.index("[partial_collect_set")]
    )


def test_history_projection_produces_same_incidents_without_scanning_full_table(
    spark, dimensions, facts, tmp_path
):
    tables = write_tables(spark, facts, tmp_path) | dimensions
    projection_df = write_table(
        tables["historical"].select(*HISTORY_PROJECTION_COLUMNS), tmp_path, "outline"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}), actions(
        spark
    ) as plans:
        actual, actual_incidents = apply_all_overlays(
            tables, AS_OF, SEED, projection_df
        )
    assert plans and not any("historical.parquet" in plan for plan in plans)
    expected, expected_incidents = apply_all_overlays(tables, AS_OF, SEED)
    assert actual_incidents == expected_incidents and all(
        incident.applied for incident in actual_incidents
    )
    assert values(actual["historical"]) == values(expected["historical"])
