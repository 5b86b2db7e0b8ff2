"""Build the open order book from raw order lines: schedule dates, confirmed quantities and line values.

The transforms expect the order feed's column names, so real and synthetic orders follow the same rules.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr, lit, nvl2

from orderlens.functions.codes import (
    BILLING_BLOCKS,
    CREDIT_BLOCKS,
    DELIVERY_BLOCKS,
    REJECTION_REASONS,
)
from orderlens.functions.dates import add_days
from orderlens.functions.numeric import clip, whole
from orderlens.operators.dimensions import (
    ORDER_BOOK_ATTRIBUTES,
    join_dimensions,
    add_dimension_attributes,
)
from orderlens.operators.feed import open_lines
from orderlens.sources.layouts import SHIPMENTS, resolve_layout


def schedule_lines(lines: DataFrame) -> DataFrame:
    """Add ``mad_date`` (at least a day after the order), then ``gi_date``, then ``req_dlv_dt``."""
    availability_date = add_days("order_date", clip("lead_days", low=1.0))
    goods_issue_date = date_add(availability_date, "handling_days")
    requested_date = date_add(goods_issue_date, "request_offset_days")
    return lines.withColumns(
        {
            "mad_date": availability_date,
            "gi_date": goods_issue_date,
            "req_dlv_dt": requested_date,
        }
    )


def confirm_in_case_packs(lines: DataFrame) -> DataFrame:
    """Add ``confirmed_qty``: the full order, or its ``kept_fraction`` in whole cases, capped at ``order_qty``."""
    ordered_qty = col("order_qty")
    pack_size = expr("CASE WHEN case_pack_size > 0 THEN case_pack_size END")
    partial_qty = clip(
        whole(expr("order_qty * kept_fraction") / pack_size) * pack_size,
        0.0,
        ordered_qty,
    )
    return lines.withColumn(
        "confirmed_qty", nvl2("kept_fraction", partial_qty, ordered_qty)
    )


def add_line_values(lines: DataFrame) -> DataFrame:
    """Add the unconfirmed quantity, the three values at list price, and the percentage confirmed."""
    return lines.withColumns(
        {
            "unit_unconfirmed": expr("order_qty - confirmed_qty"),
            "gts_order": expr("order_qty * list_price"),
            "gts_confirmed": expr("confirmed_qty * list_price"),
            "gts_unconfirmed": expr("(order_qty - confirmed_qty) * list_price"),
            "ufr": expr(
                "CASE WHEN order_qty <= 0 THEN 0 ELSE 100 * confirmed_qty / order_qty END"
            ),
        }
    )


def to_order_book_schema(lines: DataFrame, as_of: date) -> DataFrame:
    """Conform scheduled, confirmed lines with joined product and customer dimensions to the order book schema.

    Stock columns are kept for the sites present in the input. Missing columns are null.
    """
    return (
        add_dimension_attributes(add_line_values(lines), ORDER_BOOK_ATTRIBUTES)
        .withColumnsRenamed(
            {
                "order_date": "created_on",
                "order_qty": "order_quantity",
                "plnt_cd": "shpt",
                "reject_cd": "rj",
            }
        )
        .withColumns(
            {
                "fr": col("ufr"),
                "ship_dt": col("gi_date"),
                "rejection_description": REJECTION_REASONS.describe("rj"),
                "delivery_block_desc": DELIVERY_BLOCKS.describe("delivery_block_cd"),
                "billing_block_desc": BILLING_BLOCKS.describe("billing_block_cd"),
                "credit_block_desc": CREDIT_BLOCKS.describe("credit_block_cd"),
                "report_refreshed_dt": lit(as_of).cast("timestamp_ntz"),
            }
        )
        .to(resolve_layout(SHIPMENTS.name, lines.columns).schema)
    )


def open_order_book(
    feed: DataFrame, products: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Build the order book from the feed's open lines. Any stock columns in ``products`` are copied onto the lines."""
    lines = join_dimensions(open_lines(feed), products, customers, feed=feed)
    return to_order_book_schema(confirm_in_case_packs(schedule_lines(lines)), as_of)
