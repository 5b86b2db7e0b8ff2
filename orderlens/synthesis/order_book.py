"""Synthetic open order book, with longer lead times and more cuts for high-risk materials."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, isnotnull, lit, rint, when

from orderlens.functions.codes import BILLING_BLOCKS, CREDIT_BLOCKS, DELIVERY_BLOCKS
from orderlens.functions.dates import recent_days
from orderlens.functions.draws import RandomColumns
from orderlens.operators.inventory import add_cases_and_totals
from orderlens.operators.order_book import (
    confirm_in_case_packs,
    to_order_book_schema,
    schedule_lines,
)
from orderlens.operators.risk import attach_current_risk, stock_damping
from orderlens.sources.layouts.stock_columns import StockColumn
from orderlens.synthesis.lines import split_codegen_stage, draw_cut, generate_base_lines
from orderlens.synthesis.populations import Catalog
from orderlens.synthesis.risk import clamp_risk
from orderlens.synthesis.settings import Settings
from orderlens.synthesis.supply import with_valid_pack_sizes

LINES_PER_ORDER = 4

# Maximum number of codegen stages for stock columns, one per site. Extra sites share stages to limit plan depth.
CUT_LINE_REJECTION_RATES = 32

# Fraction of cut lines assigned each rejection code; the rest have none.
REJECTIONS_OF_CUT_LINES = {"ZA": 0.08, "ZB": 0.04, "ZC": 0.03}

# Pass-through labels from the order system. Lists are sampled uniformly; dicts map values to sampling weights.
SOURCE_LABELS = {
    "dibi": [12, 22, 32, 42],
    "db": [11, 17, 23],
    "itca": ["ZTAQ", "ZTAE"],
    "su": {"CS": 0.7, "EA": 0.3},
    "delivery_header_description": {
        "Standard": 0.55,
        "Manual Long Lead": 0.25,
        "Auto Release": 0.15,
        "Exclusion": 0.05,
    },
}


def _draws(settings: Settings) -> RandomColumns:
    return RandomColumns(settings.seed, "order_book", "line_id")


def with_current_risk(products_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Prepare products for open lines: add ``risk_index`` clamped to [0, 1] and ensure a case pack size of at least 1."""
    return clamp_risk(
        attach_current_risk(with_valid_pack_sizes(products_df), ratings_df)
    )


def generate_open_lines(
    catalog: Catalog, num_lines: int, settings: Settings
) -> DataFrame:
    """Generate scheduled and confirmed open lines with product and customer, using the order feed's column names.

    The catalog's products must come from ``with_current_risk``.
    """
    rng = _draws(settings)
    period = recent_days(settings.as_of, settings.open_order_days, until=settings.as_of)
    lines_df = generate_base_lines(catalog, num_lines, period, rng)
    lines_df = lines_df.withColumns(
        {
            "lead_days": rng.normal("lead", expr("3 + 10 * risk_index"), 2),
            "handling_days": rng.integer("handling", 0, 2).cast("int"),
            "order_qty": (rng.integer("cases", 1, 24) * col("case_pack_size")).cast(
                "double"
            ),
            "kept_fraction": when(
                draw_cut(rng, settings.open_cut_rate), rng.uniform("kept", 0, 0.85)
            ),
            "delivery_block_cd": rng.pick(
                "delivery_block", DELIVERY_BLOCKS.weights, settings.delivery_block_rate
            ),
            "billing_block_cd": rng.pick(
                "billing_block", BILLING_BLOCKS.weights, settings.billing_block_rate
            ),
            "credit_block_cd": rng.pick(
                "credit_block", CREDIT_BLOCKS.weights, settings.credit_block_rate
            ),
        }
    )
    return confirm_in_case_packs(schedule_lines(lines_df))


def as_order_book(
    lines_df: DataFrame, num_lines: int, sites: Sequence[str], settings: Settings
) -> DataFrame:
    """Expand ``num_lines`` lines from ``generate_open_lines`` to the order book schema, with stock columns for ``sites``."""
    rng = _draws(settings)
    for stage in range(min(len(sites), CUT_LINE_REJECTION_RATES)):
        stock_cols = {
            name: qty
            for site in sites[stage::CUT_LINE_REJECTION_RATES]
            for name, qty in _draw_site_stock_columns(rng, site).items()
        }
        lines_df = split_codegen_stage(lines_df).withColumns(stock_cols)
    lines_df = split_codegen_stage(lines_df).withColumns(
        _draw_document_columns(rng, num_lines, settings)
    )
    lines_df = add_cases_and_totals(split_codegen_stage(lines_df), sites)
    return to_order_book_schema(split_codegen_stage(lines_df), settings.as_of)


def _draw_document_columns(
    rng: RandomColumns, num_lines: int, settings: Settings
) -> dict[str, Column]:
    """Sample the document numbers, flags and labels that are not used in report calculations."""
    num_orders = max(1, num_lines // LINES_PER_ORDER)
    rejection_code = rng.pick(
        "rejection", REJECTIONS_OF_CUT_LINES, sum(REJECTIONS_OF_CUT_LINES.values())
    )
    return {
        name: rng.pick(name, choices) for name, choices in SOURCE_LABELS.items()
    } | {
        "reject_cd": when(isnotnull("kept_fraction"), rejection_code),
        "sales_doc": concat(
            rng.number("order", 10_000_000, 10_000_000 + num_orders - 1), lit("0")
        ),
        "item": concat(rng.number("item", 1, 9, width=5), lit("0")),
        "po_number": rng.number("purchase_order", 800_000, 999_999),
        "cust_matl_num": when(
            rng.chance("has_own_number", 0.6),
            rng.number("own_number", 500_000, 599_999),
        ),
        "route": concat(
            expr("left(plnt_cd, 2) || '7D'"), rng.number("route", 1, 5, width=2)
        ),
        "line_block_description": rng.pick("line_block", ["Exclusion"], 0.04),
        "dsply_ind": rng.pick("display_item", ["X"], 0.3),
        "display_line_flag": rng.chance("display_line", 0.9),
        "forward_scheduling_flag": rng.chance("forward_scheduled", 0.03),
        "future_dated_po_flag": rng.chance("future_dated", settings.future_dated_rate),
    }


def _draw_site_stock_columns(rng: RandomColumns, site: str) -> dict[str, Column]:
    """Sample one site's stock quantities in eaches. Values vary across lines of the same material, as in real extracts."""

    def sample_zero_inflated_gamma(
        stock_type: str, nonzero_rate: float, scale: float
    ) -> Column:
        held_qty = rng.gamma(f"{site}/{stock_type}", 0.4, scale)
        return when(
            rng.chance(f"{site}/any_{stock_type}", nonzero_rate), held_qty
        ).otherwise(0.0)

    damping = stock_damping()
    eaches_by_metric = {
        "atp": rng.gamma(f"{site}/atp", 2, damping * 150),
        "inventory_qi_hold": sample_zero_inflated_gamma("hold", 0.2, 80),
        "blocked_inventory": sample_zero_inflated_gamma("blocked", 0.15, 40),
        "in_transit": rng.gamma(f"{site}/transit", 1, damping * 200),
    }
    return {
        StockColumn(site, metric, "ea").name: rint(qty)
        for metric, qty in eaches_by_metric.items()
    }
