"""Each model beats its baseline on holdout data, reports correct metrics, and avoids temporal data leakage."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, when

from orderlens.defaults import TRAINING_CUTOFF
from orderlens.models import cut_risk, late_shipment, lead_time
from orderlens.plans.jobs.training import cut_risk_model, etd_model, late_shipment_model
from orderlens.sources.tables import discover_tables, read_table, read_tables
from tests.support import assert_same_rows, frame, table, values

CUTOFF = pd.Timestamp(TRAINING_CUTOFF)


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def read_accuracy_metric(spark, folder, metric):
    return dict(values(discover_tables(spark, folder)["accuracy"], "predictor", metric))


@pytest.fixture(scope="module")
def history(spark, small):
    return frame(read_table(spark, small, "historical"))


def test_lead_time_model_beats_lane_mean_baseline(spark, small, history, tmp_path):
    lines = history.assign(
        lead=(history.fst_actl_ship_dt - history.ordr_matl_alloc_dt).dt.days
    )
    lines["lane"] = lines.cust_seg_cd.astype(str) + "/" + lines.plnt_cd.astype(str)
    training = lines[
        (lines.ordr_matl_alloc_dt < CUTOFF) & (lines.fst_actl_ship_dt < CUTOFF)
    ]
    scored = frame(etd_model(spark, small, tmp_path)).merge(lines)
    assert sorted(scored.line_id) == sorted(
        lines.line_id[lines.ordr_matl_alloc_dt >= CUTOFF]
    )
    assert (
        scored.actual_lead_days.equals(scored.lead)
        and (scored.predicted_lead_days >= 0).all()
    )
    estimated_days = (scored.estimated_ship_dt - scored.ordr_matl_alloc_dt).dt.days
    assert (estimated_days == (scored.predicted_lead_days + 0.5) // 1).all()

    lane_mean = scored.lane.map(training.groupby("lane").lead.mean()).fillna(
        training.lead.mean()
    )
    predictions = {"model": scored.predicted_lead_days, "baseline": lane_mean}
    mae = {
        name: (predicted - scored.lead).abs().mean()
        for name, predicted in predictions.items()
    }
    assert mae["model"] < mae["baseline"]
    assert read_accuracy_metric(spark, tmp_path, "mean_abs_error") == pytest.approx(mae)

    unseen = table(
        spark,
        "historical",
        [{"plnt_cd": "new", "material": "new", "ordr_matl_alloc_dt": "2027-01-04"}],
    )
    (estimate,) = values(
        lead_time.score(unseen, tmp_path / "model"), "predicted_lead_days"
    )
    assert estimate == pytest.approx(training.lead.mean(), abs=0.2)


def test_late_shipment_model_beats_planned_delay_baseline_and_is_calibrated(
    spark, small, history, tmp_path
):
    scored = frame(late_shipment_model(spark, small, tmp_path)).merge(history)
    planned = history.dropna(subset=["fst_plan_gi_dt", "cust_req_delv_dt"])
    assert sorted(scored.line_id) == sorted(
        planned.line_id[planned.ordr_matl_alloc_dt >= CUTOFF]
    )
    assert scored.late_probability.between(
        0, 1
    ).all() and scored.was_late.isna().equals(scored.fst_actl_ship_dt.isna())

    shipped = scored.dropna(subset="was_late")
    planned_delay = shipped.fst_plan_gi_dt - shipped.cust_req_delv_dt
    predictions = {"model": shipped.late_probability, "baseline": planned_delay}
    auc = {
        name: roc_area(scores, shipped.was_late) for name, scores in predictions.items()
    }
    assert auc["model"] > auc["baseline"]
    assert read_accuracy_metric(spark, tmp_path, "roc_area") == pytest.approx(
        auc, abs=1e-12
    )
    assert shipped.late_probability.mean() == pytest.approx(
        shipped.was_late.mean(), abs=0.03
    )

    dates = {"ordr_matl_alloc_dt": "2027-01-04", "cust_req_delv_dt": "2027-01-15"}
    unseen = table(
        spark,
        "historical",
        [{"fst_plan_gi_dt": "2027-01-08"}, {"fst_plan_gi_dt": "2027-01-20"}],
        **dates
    )
    (_, early_plan_score), (_, late_plan_score) = values(
        late_shipment.score(unseen, tmp_path / "model"), "line_id", "late_probability"
    )
    assert early_plan_score < 0.05 and late_plan_score > 0.95


def test_cut_risk_model_beats_prior_week_score_baseline(
    spark, small, history, tmp_path
):
    scored = frame(cut_risk_model(spark, small, tmp_path)).merge(history)
    sales = history[
        (history.cancelled_fl == "NO") & (history.ordr_type_desc == "Standard")
    ]
    assert sorted(scored.line_id) == sorted(
        sales.line_id[sales.ordr_matl_alloc_dt >= CUTOFF]
    )
    assert scored.cut_probability.between(0, 1).all() and scored.was_cut.equals(
        scored.cut_rsn_prim_cd.notna()
    )

    risk_df = read_table(spark, small, "vulnerability")
    order_dates = scored.ordr_matl_alloc_dt
    scored["week_start_date"] = order_dates - pd.to_timedelta(
        order_dates.dt.weekday + 7, "D"
    )
    scored = scored.merge(
        frame(risk_df.where("horizon_offset = 0").distinct()), how="left"
    )
    predictions = {
        "model": scored.cut_probability,
        "baseline": scored.backorder_risk_score.fillna(0),
    }
    auc = {
        name: roc_area(scores, scored.was_cut) for name, scores in predictions.items()
    }
    assert auc["model"] > auc["baseline"]
    assert read_accuracy_metric(spark, tmp_path, "roc_area") == pytest.approx(
        auc, abs=1e-12
    )

    week_df = read_table(spark, small, "historical").where(
        "ordr_matl_alloc_dt BETWEEN '2026-07-06' AND '2026-07-12'"
    )
    as_of_risk_df = risk_df.where("week_start_date < '2026-07-06'")
    full_scores, as_of_scores = (
        cut_risk.score(week_df, df, tmp_path / "model")
        for df in (risk_df, as_of_risk_df)
    )
    assert_same_rows(full_scores.collect(), as_of_scores.collect())


def test_late_shipment_model_handles_requested_dates_weeks_after_planned_dates(
    spark, small, tmp_path
):
    shifted_dates = {
        name: date_add(name, 21) for name in ("cust_req_delv_dt", "fst_actl_ship_dt")
    }
    history = read_table(spark, small, "historical").withColumns(shifted_dates)
    shipped = frame(
        late_shipment_model(spark, {"historical": history}, tmp_path).dropna()
    )
    auc = read_accuracy_metric(spark, tmp_path, "roc_area")
    assert auc["model"] > auc["baseline"] > 0.85
    assert shipped.late_probability.mean() == pytest.approx(
        shipped.was_late.mean(), abs=0.03
    )


def test_cut_risk_model_learns_when_prior_week_score_is_the_only_signal(
    spark, tmp_path
):
    weekly_risk_df = spark.range(30 * 400).selectExpr(
        "id AS line_id",
        "string(id DIV 30) AS material",
        "date_add(DATE '2026-02-02', int(id % 30) * 7) AS week_start_date",
        "0L AS horizon_offset",
        "pmod(xxhash64(id), 1000) / 10 AS backorder_risk_score",
    )
    history = weekly_risk_df.selectExpr(
        "line_id",
        "material",
        "date_add(week_start_date, 8) AS ordr_matl_alloc_dt",
        "if(pmod(xxhash64(line_id, 1), 200) < backorder_risk_score, 'ALOC', NULL) AS cut_rsn_prim_cd",
        "'NO' AS cancelled_fl",
        "'Standard' AS ordr_type_desc",
    )
    cut_risk_model(
        spark, {"historical": history, "vulnerability": weekly_risk_df}, tmp_path
    )
    auc = read_accuracy_metric(spark, tmp_path, "roc_area")
    assert auc["model"] > auc["baseline"] - 0.002 > 0.65


@pytest.mark.parametrize("job", [etd_model, late_shipment_model, cut_risk_model])
def test_predictions_are_independent_of_holdout_outcomes_and_partitioning(
    spark, odd, job
):
    tables = read_tables(spark, odd, ["historical", "vulnerability"])
    before_cutoff = col("ordr_matl_alloc_dt") < TRAINING_CUTOFF
    outcome_columns = (
        "fst_actl_ship_dt",
        "late_fl_mad_ind",
        "cut_rsn_prim_cd",
        "cut_qty",
        "delv_qty",
    )
    masked_df = tables["historical"].withColumns(
        {name: when(before_cutoff, col(name)) for name in outcome_columns}
    )
    results = [
        job(spark, source)
        for source in (tables, tables | {"historical": masked_df.repartition(5)})
    ]
    expected, actual = (
        values(result_df, *result_df.columns[:2]) for result_df in results
    )
    assert expected == actual and all(prediction >= 0 for _, prediction in expected)


@pytest.mark.parametrize(
    ("job", "earlier_lines", "default"),
    [(etd_model, 0, 0.0), (late_shipment_model, 3, 0.5), (cut_risk_model, 0, 0.5)],
)
def test_model_predicts_default_with_insufficient_training_data(
    spark, job, earlier_lines, default
):
    date_columns = (
        "ordr_matl_alloc_dt",
        "fst_plan_gi_dt",
        "cust_req_delv_dt",
        "fst_actl_ship_dt",
    )
    lines = [
        dict.fromkeys(date_columns, date_str)
        for date_str in ["2026-01-05"] * earlier_lines + ["2026-06-01"]
    ]
    history = table(
        spark, "historical", lines, cancelled_fl="NO", ordr_type_desc="Standard"
    )
    result_df = job(
        spark, {"historical": history, "vulnerability": table(spark, "vulnerability")}
    )
    assert values(result_df, result_df.columns[1]) == [default]
