"""Build upserts for a stored delivery history from order messages.

Changes are detected using only ids and revisions. Full rows are then read for just the changed lines, so a run with
no changes shuffles no other columns. Extra columns in the original history are kept after the merged history's own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, try_divide
from pyspark.sql.types import StructType

from orderlens.functions.digests import quoted
from orderlens.operators.feed import get_latest_revisions
from orderlens.operators.history import flag_late_shipments, label_lines, settle_lines
from orderlens.operators.lookups import (
    Measured,
    materialize_and_measure,
    filter_by_keys,
)
from orderlens.sources.layouts import SETTLED_HISTORY
from orderlens.sources.layouts.layout import INT, STRING

MERGED_HISTORY = SETTLED_HISTORY.plus(
    (
        "origin",
        STRING,
        "kept, updated or inserted: what the order feed did to the original history.",
    ),
    (
        "revision",
        INT,
        "The message that the line was last taken from; null for a kept line.",
    ),
)

# Columns missing from feed messages, keyed by the SQL condition under which an amended line keeps its stored values.
_INHERITED_COLUMNS = {
    "true": (
        "line_item_cat_cd",
        "cust_po_num",
        "delv_doc_num",
        "data_prvdr_cls_nm",
        "data_prvdr_brk_out_val",
        "trd_cstm_mng_cd",
        "pom_seg_desc",
    ),
    "material = stored.material": (
        "matl_desc",
        "mfg_site_nm",
        "regn_globl_bu_desc",
        "regn_fran_desc",
        "regn_cat_desc",
        "regn_brnd_desc",
        "dstn_chn_sts_cd",
        "list_price",
    ),
    "ship_to_num = stored.ship_to_cust_num": (
        "ship_to_cust_nm",
        "sold_to_cust_nm",
        "key_cust_num",
        "key_cust_nm",
        "cust_seg_cd",
        "geo_clus_cust_chnl_cd",
    ),
    "plnt_cd = stored.plnt_cd": ("plnt_nm", "geo_ctry_nm"),
    "order_date = stored.ordr_matl_alloc_dt": ("fst_plan_gi_dt", "fst_delv_crt_dt"),
}
_COMPARED_COLUMNS = (
    "origin",
    "revision",
    "material",
    "ship_to_cust_num",
    "plnt_cd",
    "ordr_matl_alloc_dt",
)


def _inherited_column_exprs() -> dict[str, Column]:
    """Build expressions that inherit values from the ``stored`` struct, for rows that use the feed's column names."""
    return {
        name: expr(f"CASE WHEN {condition} THEN stored.{name} END")
        for condition, names in _INHERITED_COLUMNS.items()
        for name in names
    }


def _extra_columns(merged: DataFrame) -> list[str]:
    return merged.columns[len(MERGED_HISTORY.columns) :]


def _with_stored_struct(lines: DataFrame) -> DataFrame:
    """Select ``line_id`` and a ``stored`` struct of the merged history columns needed to apply an amendment."""
    extra_struct = struct("line_id", *map(quoted, _extra_columns(lines)))
    enriched = lines.withColumns(
        {"further": extra_struct, "list_price": try_divide("ordr_val", "ordr_qty")}
    )
    return enriched.select(
        "line_id",
        struct(*_COMPARED_COLUMNS, *_inherited_column_exprs(), "further").alias(
            "stored"
        ),
    )


def _align_to_merged_schema(merged: DataFrame, lines: DataFrame) -> DataFrame:
    """Conform amended lines to the ``merged`` schema. Messages lack the extra columns, so those come from ``stored``."""
    extra_exprs = {name: col("stored.further")[name] for name in _extra_columns(merged)}
    return lines.withColumns(extra_exprs).to(merged.schema)


def _filter_by_line_ids(lines: DataFrame, line_ids: Measured) -> DataFrame:
    return filter_by_keys(lines, line_ids, "line_id")


def init_merged_history(history: DataFrame, schema: StructType) -> DataFrame:
    """Convert a history to the merged ``schema``, with no messages applied yet."""
    return history.withColumn("origin", lit("kept")).to(schema)


def find_late_arriving_ids(stored: DataFrame, history: DataFrame) -> Measured:
    """Return the ids of lines added to ``history`` after it was copied into the ``stored`` merged history."""
    copied_ids = stored.filter("origin != 'inserted'").select("line_id")
    return materialize_and_measure(
        history.select("line_id").join(copied_ids, "line_id", "left_anti")
    )


def build_late_arriving_upserts(
    stored: DataFrame, history: DataFrame, line_ids: Measured
) -> DataFrame:
    """Build the rows to upsert for the ids from ``find_late_arriving_ids``.

    A line already inserted by the feed is marked as updated. It keeps the values from its message, and the columns
    that messages lack are backfilled from the history.
    """
    late_lines = init_merged_history(
        _filter_by_line_ids(history, line_ids), stored.schema
    )
    inserted = _filter_by_line_ids(stored, line_ids)
    feed_aliases = "ship_to_cust_num AS ship_to_num", "ordr_matl_alloc_dt AS order_date"
    matched = inserted.selectExpr(*MERGED_HISTORY.columns, *feed_aliases).join(
        _with_stored_struct(late_lines), "line_id"
    )
    backfilled = matched.withColumns(
        _inherited_column_exprs() | {"origin": lit("updated")}
    )
    repriced = backfilled.withColumns(
        {
            f"{prefix}_val": expr(f"{prefix}_qty * list_price")
            for prefix in ("ordr", "delv")
        }
    )
    return late_lines.join(inserted, "line_id", "left_anti").unionByName(
        _align_to_merged_schema(stored, repriced)
    )


def find_amended_ids(stored: DataFrame, feed: DataFrame) -> Measured:
    """Return the ids of feed lines that have no stored revision or are newer than it.

    Once these are applied, replaying the same feed or an older one returns no ids.
    """
    feed_revisions = feed.groupBy("line_id").agg(expr("max(revision) AS offered"))
    joined = feed_revisions.join(
        stored.select("line_id", "revision").filter("revision IS NOT NULL"),
        "line_id",
        "left",
    )
    return materialize_and_measure(
        joined.filter("revision IS NULL OR offered > revision").select("line_id")
    )


def build_amendment_upserts(
    stored: DataFrame, feed: DataFrame, line_ids: Measured
) -> DataFrame:
    """Build the rows to upsert for the ids from ``find_amended_ids``."""
    amended = (
        get_latest_revisions(_filter_by_line_ids(feed, line_ids))
        .join(
            _with_stored_struct(_filter_by_line_ids(stored, line_ids)),
            "line_id",
            "left",
        )
        .withColumn(
            "origin",
            expr("if(stored.origin IN ('kept', 'updated'), 'updated', 'inserted')"),
        )
        .withColumns(
            _inherited_column_exprs()
            | {
                "cust_po_num": expr(
                    "if(origin = 'inserted', sales_doc, stored.cust_po_num)"
                )
            }
        )
    )
    return _align_to_merged_schema(
        stored, label_lines(settle_lines(flag_late_shipments(amended)))
    )
