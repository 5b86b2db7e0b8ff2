"""Synthetic delivery history. Lead times depend on the lane, while delays and cuts depend on supply risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from orderlens.functions import codes
from orderlens.functions.dates import trunc_to_week
from orderlens.functions.draws import RandomColumns
from orderlens.operators.allocation import (
    attach_rationed_weeks,
    is_planned_while_rationed,
)
from orderlens.operators.history import (
    flag_late_shipments,
    to_history_schema,
    add_planned_dates,
    settle_lines,
)
from orderlens.operators.lead_times import LANE_KEY
from orderlens.operators.risk import attach_weekly_risk, risk_for_week
from orderlens.synthesis.lines import split_codegen_stage, draw_cut, generate_base_lines
from orderlens.synthesis.populations import Catalog
from orderlens.synthesis.risk import clamp_risk
from orderlens.synthesis.settings import Settings

# Sampling weights for item categories, and the constant labels that the source systems set on every line.
ITEM_CATEGORIES = {"TAN": 0.8, "ZTAN": 0.15, "REN": 0.05}
FIXED_LABELS = {
    "data_prvdr_cls_nm": ":",
    "data_prvdr_brk_out_val": "Base",
    "pom_seg_desc": "NA",
}

WEEKLY_SERIES = ("risk_by_week", "rationed_weeks")


def _draws(settings: Settings) -> RandomColumns:
    return RandomColumns(settings.seed, "history", "line_id")


def with_weekly_series(
    products_df: DataFrame,
    ratings_df: DataFrame,
    allocation_df: DataFrame | None = None,
) -> DataFrame:
    """Add the product columns that history lines need: weekly risk and, given ``allocation_df``, weeks on allocation."""
    return attach_weekly_risk(
        (
            products_df
            if allocation_df is None
            else attach_rationed_weeks(products_df, allocation_df)
        ),
        ratings_df,
    )


def generate_history_lines(
    catalog: Catalog, num_lines: int, settings: Settings, by_date: bool = False
) -> DataFrame:
    """Generate lines with planned dates, outcomes, product, customer and site, using the order feed's column names.

    The catalog's products must come from ``with_weekly_series``. If they have no ``rationed_weeks`` column,
    ``parent_on_allocation`` is false.
    """
    rng = _draws(settings)
    lines_df = generate_base_lines(catalog, num_lines, settings.history, rng, by_date)
    is_on_allocation = (
        is_planned_while_rationed()
        if "rationed_weeks" in lines_df.columns
        else lit(False)
    )
    lines_df = clamp_risk(
        lines_df.withColumn("risk_index", risk_for_week(trunc_to_week("order_date")))
    )
    is_shipped = rng.chance("shipped", 1 - settings.unshipped_rate)
    lines_df = lines_df.withColumns(
        {
            "lane_base_lead": RandomColumns(settings.seed, "lane", *LANE_KEY).uniform(
                "lead", 2, 10
            ),
            "lead_adjust_days": rng.normal("lead", 0, 1.5),
            "advance_days": rng.integer("advance", 0, 2),
            "slip_days": when(
                is_shipped, rng.normal("slip", expr("4 * risk_index"), 2)
            ),
            "order_qty": rng.integer("cases", 4, 199).cast("double"),
            "order_type_cd": rng.pick("order_type", codes.ORDER_TYPES.weights),
            "cancel_cd": rng.pick(
                "cancellation",
                codes.CANCELLATION_REASONS.weights,
                settings.cancellation_rate,
            ),
            "reject_cd": rng.pick(
                "rejection", codes.REJECTION_REASONS.weights, settings.rejection_rate
            ),
            "lost_fraction": when(
                draw_cut(rng, settings.history_cut_rate),
                rng.uniform("lost", 0.05, 0.85),
            ),
        }
    )
    settled_df = settle_lines(flag_late_shipments(add_planned_dates(lines_df)))
    return settled_df.withColumn("parent_on_allocation", is_on_allocation).drop(
        *WEEKLY_SERIES
    )


def draw_cut_reasons(settings: Settings) -> tuple[Column, Column]:
    """Sample the primary and secondary cut reasons.

    The primary reason is biased towards allocation where ``parent_on_allocation`` is true.
    """
    rng, reasons = _draws(settings), codes.CUT_REASONS
    biased_reason = rng.pick(
        "cut_reason",
        reasons.weights_favouring(codes.ALLOCATION_CUT, settings.allocation_cut_share),
    )
    primary_reason = when(col("parent_on_allocation"), biased_reason).otherwise(
        rng.pick("cut_reason", reasons.weights)
    )
    return primary_reason, rng.pick(
        "further_cut_reason", reasons.weights, settings.secondary_reason_rate
    )


def generate_history(catalog: Catalog, num_lines: int, settings: Settings) -> DataFrame:
    """Build the history table with its full schema from ``generate_history_lines``.

    Lines are partitioned by order date, so each partition spans only a few months.
    """
    lines_df = generate_history_lines(catalog, num_lines, settings, by_date=True)
    rng = _draws(settings)
    primary_cut_reason, secondary_cut_reason = draw_cut_reasons(settings)
    secondary_cut_reason = when(expr("outcome = 'cut'"), secondary_cut_reason)
    secondary_rejection_reason = when(
        expr("outcome = 'rejected'"),
        rng.pick(
            "further_rejection",
            codes.REJECTION_REASONS.weights,
            settings.secondary_reason_rate,
        ),
    )
    detail_cols = {
        "cut_cd": primary_cut_reason,
        "cut_rsn_seco_cd": secondary_cut_reason,
        "cut_rsn_seco_desc": codes.CUT_REASONS.describe(secondary_cut_reason),
        "rjctn_rsn_seco_cd": secondary_rejection_reason,
        "rjctn_rsn_seco_desc": codes.REJECTION_REASONS.describe(
            secondary_rejection_reason
        ),
        "delivery_block_cd": rng.pick(
            "block", codes.DELIVERY_BLOCKS.weights, settings.delivery_block_rate
        ),
        "line_item_cat_cd": rng.pick("item_category", ITEM_CATEGORIES),
        "cust_po_num": rng.number("purchase_order", 1_000_000, 9_999_999),
        "delv_doc_num": rng.number("delivery_note", 800_000_000, 899_999_999),
        "trd_cstm_mng_cd": rng.pick("trade_managed", ["N"], 0.1),
    }
    label_cols = {name: lit(label) for name, label in FIXED_LABELS.items()}
    enriched_df = split_codegen_stage(lines_df).withColumns(detail_cols)
    return to_history_schema(split_codegen_stage(enriched_df).withColumns(label_cols))
