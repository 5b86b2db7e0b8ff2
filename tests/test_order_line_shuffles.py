"""Order line shuffles include only the data needed downstream."""

from orderlens.operators.feed import get_latest_revisions, is_open, open_lines
from orderlens.operators.history import order_history
from orderlens.sources.tables import read_ratings, write_table
from tests.support import (
    actions,
    physical_plan,
    settings,
    shuffled_columns,
    table,
    values,
)


def test_closing_message_supersedes_other_revisions_without_shuffling_payload(
    spark, tmp_path
):
    messages = [
        *2 * [{"line_id": 1, "revision": 1}],
        *[
            {"line_id": 2, "revision": 1},
            {"line_id": 2, "revision": 2, "cancel_cd": ""},
        ],
        *[
            {"line_id": 3, "revision": None, "cancel_cd": "x"},
            {"line_id": 3, "revision": 1, "material": None},
        ],
        *[
            {"line_id": None, "revision": 1, "slip_days": 0},
            {"line_id": None, "revision": 2},
        ],
    ]
    feed = write_table(
        table(spark, "order_feed", messages, material="m", order_qty=3.0),
        tmp_path,
        "order_feed",
    )
    assert values(open_lines(feed), "line_id", "material") == [
        (None, "m"),
        (1, "m"),
        (3, None),
    ]
    assert values(open_lines(feed)) == values(
        get_latest_revisions(feed).filter(is_open())
    )
    assert (
        "THEN material#"
        in physical_plan(open_lines(feed).select("material")).partition("Exchange")[2]
    )
    assert not values(open_lines(feed.limit(0)))


def test_history_prunes_product_columns_before_shuffle_and_keeps_null_unmatched_and_duplicate_keys(
    spark,
):
    lines = [
        {"material": "m", "plnt_cd": "A", "ship_to_num": "c"},
        {"material": "x", "plnt_cd": "x"},
        {},
    ]
    feed = table(spark, "order_feed", lines, revision=1, order_date="2026-09-01")
    products = table(
        spark,
        "dim_product",
        [{"material": "m", "material_desc": "Soap", "mfg_plnt_cd": "B"}],
    )
    customers = table(spark, "dim_customer", [{"ship_to_num": "c"}])
    sites = table(
        spark,
        "dim_location",
        [{"plnt_cd": "A"}, {"plnt_cd": "A"}, {"plnt_cd": "B"}, {}],
        plnt_nm="Depot",
    )
    signals = table(
        spark,
        "risk_signals",
        [{"material": "m", "week_start_date": "2026-08-31", "assessed_risk": 0.5}],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), actions(
        spark
    ) as plans:
        history = order_history(
            feed,
            products,
            customers,
            sites,
            read_ratings(spark, {"risk_signals": signals}),
        )
        enriched_rows = values(
            history, "line_id", "plnt_nm", "mfg_site_nm", "matl_desc"
        )
    assert enriched_rows == [
        *2 * [(1, "Depot", "Depot", "Soap")],
        (2, None, None, None),
        (3, None, None, None),
    ]
    shuffles = [columns for plan in plans for columns in shuffled_columns(plan)]
    assert shuffles and not any("each_upc" in columns for columns in shuffles)
