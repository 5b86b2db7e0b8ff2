"""Test that synthetic tables match the specified distributions, track supply risk, and are partition-independent."""

import numpy as np
import pandas as pd
import pytest

from orderlens.defaults import AS_OF, STOCK_SITES
from orderlens.plans.analyses.risk import current_material_risk, family_risk_by_week
from orderlens.plans.analyses.service import link_allocation_weeks
from orderlens.plans.jobs import synthesis
from orderlens.plans.jobs.builds import build_vulnerability_report
from orderlens.plans.jobs.validation import check_risk_coherence
from orderlens.sources.layouts import DATASET_TABLES, FACT_TABLES, LAYOUTS
from orderlens.sources.tables import (
    discover_tables,
    read_ratings,
    read_table,
    read_tables,
)
from orderlens.synthesis.settings import Settings, Volume
from tests.odd_tables import SCHEMAS
from tests.support import (
    assert_mean,
    assert_shares,
    day,
    frame,
    settings,
    run_concurrently,
    thorough,
    values,
)

BASE_CUT_REASONS = {"ALOC": 0.35, "QLTY": 0.2, "CAPY": 0.2, "TRAN": 0.15, "OTHR": 0.1}


def uniform_shares(choices) -> dict:
    return dict.fromkeys(choices, 1 / len(choices))


def days(end: pd.Series, start: pd.Series) -> pd.Series:
    return (end - start).dt.days


def assert_follows_risk(sample: pd.Series, expected, risk: pd.Series) -> None:
    """Assert that the sample mean matches the expected mean for both low-risk and high-risk rows."""
    expected = pd.Series(expected, index=sample.index)
    for mask in (risk <= risk.quantile(0.5), risk >= risk.quantile(0.8)):
        assert_mean(sample[mask], expected[mask])


@pytest.fixture
def rng():
    return np.random.default_rng(0)


@pytest.fixture(scope="module")
def catalog(spark, small):
    products = frame(
        read_table(spark, small, "dim_product").join(
            current_material_risk(spark, small), "material"
        )
    )
    return products.assign(
        pack=products.case_pack_size.fillna(1).clip(lower=1)
    ).set_index("material")


def test_open_orders(spark, small, catalog, rng):
    lines = frame(synthesis.synthesize_open_orders(spark, small, lines=30_000)).join(
        catalog, on="material"
    )
    risk = lines.risk_index.clip(0, 1)
    assert sorted(lines.line_id) == list(range(1, 30_001))
    assert_shares(lines.material, uniform_shares(catalog.index))
    assert_shares(lines.shpt, uniform_shares(STOCK_SITES))
    assert set(lines.ship_to_num) == set(
        values(read_table(spark, small, "dim_customer"), "ship_to_num")
    )
    assert_shares(
        days(pd.Timestamp(AS_OF), lines.created_on), uniform_shares(range(22))
    )
    assert_follows_risk(
        days(lines.mad_date, lines.created_on),
        np.trunc(rng.normal(3 + 10 * risk, 2).clip(1)),
        risk,
    )
    assert_shares(days(lines.gi_date, lines.mad_date), uniform_shares(range(3)))
    assert_shares(days(lines.req_dlv_dt, lines.gi_date), uniform_shares(range(-3, 5)))
    cases = lines.order_quantity / lines.pack
    assert_shares(cases, uniform_shares(range(1, 25)))
    confirmed = np.round(cases * rng.uniform(0, 0.85, len(lines)))
    assert_follows_risk(
        lines.confirmed_qty / lines.pack,
        cases - 0.18 * (0.5 + risk) * (cases - confirmed),
        risk,
    )
    assert (lines.confirmed_qty % lines.pack == 0).all()
    assert_shares(lines.delivery_block_cd, {"01": 0.03, "02": 0.02, None: 0.95})
    assert_shares(lines.billing_block_cd, {"B1": 0.015, "B2": 0.015, None: 0.97})
    assert_shares(lines.credit_block_cd, {"C1": 0.01, "C2": 0.01, None: 0.98})


def test_order_history(spark, small, rng):
    lines = frame(synthesis.synthesize_order_history(spark, small))
    lines["week_start_date"] = lines.order_date - pd.to_timedelta(
        lines.order_date.dt.weekday, "D"
    )
    lines = lines.merge(frame(read_ratings(spark, small).distinct()), how="left")
    lines = lines.merge(frame(read_table(spark, small, "dim_customer")))
    risk = lines.risk_index.fillna(0.15).clip(0, 1)
    assert sorted(lines.line_id) == list(range(1, 20_001))
    assert (lines.order_date.min(), lines.order_date.max()) == (
        pd.Timestamp("2023-01-01"),
        pd.Timestamp(AS_OF),
    )
    assert set(lines.ordr_qty) == set(range(4, 200))
    assert_shares(
        lines.ordr_type_cd,
        {"ZOR": 0.86, "ZRE": 0.05, "ZFD": 0.04, "ZSA": 0.03, "ZIC": 0.02},
    )
    outcome_shares = {
        "cancelled": 0.03,
        "rejected": 0.97 * 0.06,
        "supplied": 0.97 * 0.94,
    }
    assert_shares(lines.outcome.replace(["cut", "full"], "supplied"), outcome_shares)
    assert_follows_risk(lines.outcome == "cut", 0.97 * 0.94 * 0.15 * (0.5 + risk), risk)
    fill_rate = lines.delv_qty / lines.ordr_qty
    assert_mean(fill_rate[lines.outcome == "cut"], 0.55)
    assert (fill_rate == (lines.outcome == "full"))[lines.outcome != "cut"].all()

    is_shipped = lines.fst_actl_ship_dt.notna()
    assert_mean(is_shipped, 0.85)
    delay_days = days(lines.fst_actl_ship_dt, lines.fst_plan_gi_dt)[is_shipped]
    assert_follows_risk(
        delay_days, np.trunc(rng.normal(4 * risk[is_shipped], 2)), risk[is_shipped]
    )
    lanes = (days(lines.fst_plan_gi_dt, lines.order_date) + 0.5 - 6 * risk).groupby(
        [lines.cust_seg_cd, lines.plnt_cd]
    )
    assert (
        lanes.mean().between(1.7, 10.3).all()
        and lanes.mean().std() > 1.5
        and lanes.std().between(1.1, 1.8).all()
    )


def test_allocation(spark, small):
    rows = frame(synthesis.synthesize_allocation(spark, small))
    rows["week_start_date"] = rows.calendar_dt - pd.to_timedelta(
        rows.calendar_dt.dt.weekday, "D"
    )
    weekly_risk = frame(family_risk_by_week(spark, small)).rename(
        columns={"material_parent_cd": "parent_code"}
    )
    rows = rows.merge(weekly_risk, how="left")
    rows["risk"] = rows.parent_risk.fillna(0.1).clip(0, 1)
    runs = rows.drop_duplicates(
        ["parent_code", "calendar_dt", "period", "alloc_status", "kc"]
    )
    assert (len(rows), len(runs)) == (40 * 180 * 6, 40 * 180)
    assert_follows_risk(
        runs.alloc_status == "On Allocation", 0.08 + 0.6 * runs.risk, runs.risk
    )
    assert_shares(runs.kc[runs.alloc_status.notna()], {"SS": 0.5, "NC": 0.3, "QH": 0.2})
    assert runs.kc.isna().equals(runs.alloc_status.isna())
    assert_mean(rows.ordered_qty, 100)
    assert_follows_risk(
        rows.allocated_qty, rows.ordered_qty * (2.2 - 1.8 * rows.risk) * 0.95, rows.risk
    )
    assert rows.remaining_qty.equals(
        (rows.allocated_qty - rows.ordered_qty).clip(lower=0)
    )
    assert np.allclose(
        rows.pct_consumed,
        (100 * rows.ordered_qty / rows.allocated_qty).clip(upper=250),
        atol=0.0501,
    )


def test_vulnerability(spark, small, rng):
    ratings = frame(build_vulnerability_report(spark, small)).rename(
        columns={"risk_index": "rating"}
    )
    rows = frame(synthesis.synthesize_vulnerability(spark, small)).merge(ratings)
    risk = rows.risk_index
    is_past = rows.horizon_offset == 0
    assert (
        len(rows) == 200 * 117
        and risk.between(0, 1).all()
        and risk[is_past].equals(rows.rating[is_past].clip(0, 1))
    )
    jitter = (risk - rows.rating)[~is_past & rows.rating.between(0.15, 0.85)]
    assert_mean(jitter**2, 0.03**2)
    assert_follows_risk(rows.single_source_flag, 0.15 + 0.3 * risk, risk)
    for column, mean, stddev, low, high in [
        ("safety_stock_days", 21 - 12 * risk, 4, 2, 45),
        ("days_of_supply", 30 - 20 * risk, 6, 0, 90),
        ("backorder_risk_score", 100 * risk, 8, 0, 100),
        ("forecast_error_pct", 15 + 25 * risk, 5, 2, 100),
        ("open_po_coverage_days", 25 - 15 * risk, 5, 0, 60),
    ]:
        assert rows[column].between(low, high).all() and rows[column].equals(
            rows[column].round(1)
        )
        assert_follows_risk(
            rows[column], rng.normal(mean, stddev).clip(low, high), risk
        )


def test_inventory(spark, small, catalog, rng):
    rows = frame(synthesis.synthesize_inventory(spark, small)).join(
        catalog, on="material"
    )
    rows["damping"] = (1.2 - rows.risk_index).clip(0.2, 1.2)
    stock_points = rows.drop_duplicates(["material", "dc", "atp_eaches"])
    assert (len(rows), len(stock_points)) == (200 * 4 * 14, 200 * 4)
    assert_follows_risk(
        stock_points.atp_eaches, 300 * stock_points.damping, stock_points.risk_index
    )
    assert np.allclose(
        stock_points.atp_cases,
        stock_points.atp_eaches / stock_points.pack,
        atol=0.0000501,
    )
    receipts = np.round(
        np.round(rng.gamma(1.5, 300, len(rows)) * rows.damping) / rows.pack
    )
    assert_follows_risk(
        rows.inbound_qty_cases * rows.pack, 0.6 * receipts * rows.pack, rows.risk_index
    )
    assert_mean(rows.inbound_qty_cases > 0, 0.6 * (receipts > 0))


def test_allocation_cut_reason_is_more_likely_in_allocation_weeks(spark, small):
    reasons = frame(synthesis.synthesize_cut_reasons(spark, small))
    supply_cut_filter = (
        "cut_qty > 0 AND cancelled_fl = 'NO' AND rjctn_rsn_prim_cd IS NULL"
    )
    cuts = read_table(spark, small, "historical").where(supply_cut_filter)
    linked = link_allocation_weeks(spark, small).join(cuts, "line_id", "left_semi")
    assert sorted(zip(reasons.line_id, reasons.parent_on_allocation)) == values(
        linked, "line_id", "parent_on_allocation"
    )
    assert_shares(
        reasons.cut_rsn_prim_cd[~reasons.parent_on_allocation], BASE_CUT_REASONS
    )
    on_allocation_shares = {
        code: 0.25 * share / 0.65 for code, share in BASE_CUT_REASONS.items()
    } | {"ALOC": 0.75}
    assert_shares(
        reasons.cut_rsn_prim_cd[reasons.parent_on_allocation], on_allocation_shares
    )
    assert_shares(
        reasons.cut_rsn_seco_cd,
        {code: share / 4 for code, share in BASE_CUT_REASONS.items()} | {None: 0.75},
    )


def test_hierarchies(spark, small):
    children = frame(synthesis.expand_hierarchies(spark, small))
    assert (
        children.child_code.str.isdigit().all()
        and not children.duplicated(["hierarchy", "child_code"]).any()
    )
    children["siblings"] = children.groupby(
        ["hierarchy", "parent_key"]
    ).child_number.transform("size")
    variants, ship_tos = (
        children[children.hierarchy == name] for name in ("product", "customer")
    )

    def get_parent_names(table_name, key_col, name_col):
        return (
            frame(read_table(spark, small, table_name))
            .dropna(subset=name_col)
            .groupby(key_col)[name_col]
            .min()
        )

    assert len(variants) == 40 * 5 and set(variants.child_number) == {1, 2, 3, 4, 5}
    parent_names = variants.parent_key.map(
        get_parent_names("dim_product", "material_parent_cd", "material_parent_desc")
    )
    assert variants.child_name.equals(
        parent_names + " VARIANT " + variants.child_number.astype(str)
    )
    assert variants.list_price.between(3, 300).all() and variants.list_price.equals(
        variants.list_price.round(2)
    )
    assert_mean(np.log(variants.list_price), np.log(12))
    assert (
        variants.each_upc.str.fullmatch(r"\d{12}").all()
        and variants.case_upc.str.fullmatch(r"\d{14}").all()
    )

    assert (
        set(ship_tos.siblings) == set(range(1, 10)) and ship_tos.list_price.isna().all()
    )
    suffixes = (" DC #" + ship_tos.child_number.astype(str)).where(
        ship_tos.siblings > 1, ""
    )
    parent_names = ship_tos.parent_key.map(
        get_parent_names("dim_customer", "sold_to_pt", "sold_to_nm")
    )
    assert ship_tos.child_name.equals(parent_names + suffixes)


SINGLE_TABLES = [
    synthesis.synthesize_open_orders,
    synthesis.synthesize_order_history,
    synthesis.synthesize_allocation,
    synthesis.synthesize_vulnerability,
    synthesis.synthesize_inventory,
    synthesis.synthesize_cut_reasons,
    synthesis.expand_hierarchies,
]


def test_output_depends_on_seed_but_not_on_partitioning_or_broadcast_joins(spark, odd):
    baseline = run_concurrently(lambda job: values(job(spark, odd)), SINGLE_TABLES)
    reseeded = run_concurrently(
        lambda job: values(job(spark, odd, settings=Settings(seed=7))), SINGLE_TABLES
    )
    tables = {
        name: df.repartition(7) for name, df in read_tables(spark, odd, LAYOUTS).items()
    }
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 19,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        repartitioned = run_concurrently(
            lambda job: values(job(spark, tables)), SINGLE_TABLES
        )
    for job in SINGLE_TABLES:
        assert (
            repartitioned[job].result()
            == baseline[job].result()
            != reseeded[job].result()
        ), job.__name__


@pytest.mark.parametrize(
    "job",
    [SINGLE_TABLES[0], *thorough(*SINGLE_TABLES[1:])],
    ids=lambda job: job.__name__,
)
def test_empty_dimensions_produce_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_single_table_jobs_write_all_layout_columns(spark, odd, tmp_path):
    for job in SINGLE_TABLES[:5]:
        job(spark, odd, tmp_path)
    tables = discover_tables(spark, tmp_path)
    assert all(
        set(LAYOUTS[name].columns) <= set(tables[name].columns) and tables[name].count()
        for name in FACT_TABLES
    )


def test_settings_control_dates_rates_and_fan_out(spark, tiny):
    history = synthesis.synthesize_order_history(
        spark, tiny, settings=Settings(history_end=day("2023-01-02"))
    )
    assert set(values(history, "order_date")) == {day("2023-01-01"), day("2023-01-02")}
    orders = frame(
        synthesis.synthesize_open_orders(
            spark, tiny, settings=Settings(open_order_days=0, open_cut_rate=0)
        )
    )
    assert orders.created_on.nunique() == 1 and orders.confirmed_qty.equals(
        orders.order_quantity
    )
    allocation = synthesis.synthesize_allocation(
        spark, tiny, settings=Settings(allocation_tightness=0)
    )
    assert max(values(allocation, "pct_consumed")) < 60
    one_child_settings = Settings(variants_per_family=1, max_ship_tos_per_account=1)
    assert set(
        values(
            synthesis.expand_hierarchies(spark, tiny, settings=one_child_settings),
            "child_number",
        )
    ) == {1}


def test_open_order_synthesis_requires_a_distribution_centre(spark, odd):
    tables = read_tables(spark, odd, LAYOUTS)
    with pytest.raises(ValueError, match="distribution centre"):
        synthesis.synthesize_open_orders(
            spark, tables | {"dim_location": tables["dim_location"].limit(0)}
        )


def test_full_dataset_passes_all_41_checks_and_is_consistent_across_tables(
    spark, tiny, tmp_path
):
    dimensions_dir = tmp_path / "dimensions"
    dataset_dir = tmp_path / "dataset"
    synthesis.expand_hierarchies(spark, tiny, dimensions_dir)
    midweek_settings = Settings(
        seed=3, as_of=day("2025-03-06"), history_start=day("2024-01-01")
    )
    summary = synthesis.synthesize_dataset(
        spark,
        dimensions_dir,
        dataset_dir,
        volume=Volume(900, 30_000),
        settings=midweek_settings,
        with_csv=True,
        strict=True,
    )
    assert {("shipments", 900, 0), ("historical", 30_000, 0)} <= set(values(summary))
    tables = discover_tables(spark, dataset_dir)
    assert (
        values(tables["check_results"], "passed")
        + values(tables["incident_checks"], "passed")
        == [True] * 41
    )
    assert all((dataset_dir / f"{name}.csv").is_dir() for name in DATASET_TABLES)
    assert (
        values(check_risk_coherence(spark, dataset_dir).where("pairs > 2000"), "passed")
        == [True] * 5
    )

    all_null_columns = set()
    for name in FACT_TABLES:
        assert tables[name].dtypes[: len(SCHEMAS[name])] == [
            (f.name, f.dataType.simpleString()) for f in SCHEMAS[name]
        ]
        all_null_columns |= {
            column
            for column, non_nulls in frame(tables[name]).count().items()
            if not non_nulls
        }
    assert all_null_columns == {"sap_desc", "pse", "national_code"}

    assert (
        tables["historical"]
        .where("(outcome = 'cut') != (cut_rsn_prim_cd IS NOT NULL)")
        .isEmpty()
    )
    cuts = frame(
        link_allocation_weeks(spark, dataset_dir)
        .join(tables["historical"], "line_id")
        .where("outcome = 'cut'")
    )
    cuts = cuts[cuts.fst_plan_gi_dt < "2025-02-01"]
    assert_mean(cuts.cut_rsn_prim_cd[cuts.parent_on_allocation] == "ALOC", 0.75)
    below_incident_threshold = cuts.cut_qty < 0.35 * cuts.ordr_qty
    assert_mean(
        cuts.cut_rsn_prim_cd[~cuts.parent_on_allocation & below_incident_threshold]
        == "ALOC",
        0.35,
    )


def test_incidents_can_be_disabled(spark, odd, tmp_path):
    synthesis.synthesize_dataset(spark, odd, tmp_path, with_incidents=False)
    tables = discover_tables(spark, tmp_path)
    assert tables["incidents"].isEmpty()
    assert (
        len(
            set(
                values(
                    tables["historical"].where("pgi_fisc_yr_mo_num = '2026_08'"),
                    "plnt_cd",
                )
            )
        )
        > 1
    )
