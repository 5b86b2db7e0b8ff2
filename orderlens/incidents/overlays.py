"""Inject the five incident scenarios as bulk updates.

Each overlay selects its target with a small aggregation, unless the caller specifies one, and then updates the
affected rows in a projection, so no table is shuffled with all its columns. It returns new tables with a ``changed``
column and leaves its input unmodified. Random values are derived from the row key, so duplicate rows stay identical
and are counted once.

If the history is expensive to read, pass an ``outline``: all history lines projected to ``HISTORY_PROJECTION_COLUMNS``.
Targets are then selected from that projection without scanning the full history.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from orderlens.functions.codes import (
    ALLOCATION_CUT,
    ALLOCATION_REASONS,
    CUT_REASONS,
    DELIVERY_BLOCKS,
    ON_ALLOCATION,
)
from orderlens.functions.dates import Period, add_days, last_month, recent_days
from orderlens.functions.draws import RandomColumns
from orderlens.functions.numeric import clip, whole
from orderlens.functions.risk_bands import report_status, risk_tier
from orderlens.incidents import record, targets
from orderlens.incidents.record import Incident
from orderlens.operators.allocation import RUN_KEY
from orderlens.operators.filters import filter_by_values
from orderlens.operators.lookups import join_salted, materialize_and_measure
from orderlens.operators.risk_trends import last_two_reports_period
from orderlens.operators.sampling import Quota, exact_sample_condition
from orderlens.session import run_concurrently
from orderlens.sources.tables import Tables
from orderlens.synthesis.risk import draw_scores

BLOCKED_LINES_QUOTA = Quota(Fraction(3, 5))
ALLOCATION_CUT_QUOTA = Quota(Fraction(1, 3))

# Risk values in the middle of the yellow and red bands, and the number of materials escalated from yellow to red.
YELLOW_RISK = 0.55
RED_RISK = 0.75
ESCALATED_MATERIALS = 5

SHORT_SUPPLY = "SS"

HISTORY_PROJECTION_COLUMNS = (
    "line_id",
    "material",
    "cust_seg_cd",
    "plnt_cd",
    "fst_plan_gi_dt",
)


class Overlay(NamedTuple):
    """An incident and its updated tables, plus the updated ``outline`` if one was provided and modified."""

    incident: Incident
    tables: dict[str, DataFrame]
    outline: DataFrame | None = None

    @property
    def unmarked(self) -> dict[str, DataFrame]:
        """The updated tables without the ``changed`` flag."""
        return {name: df.drop("changed") for name, df in self.tables.items()}


def _noop_overlay(name: str, **tables: DataFrame) -> Overlay:
    return Overlay(
        Incident(name),
        {table: _flag_changed(df, lit(False)) for table, df in tables.items()},
    )


def _flag_changed(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumn("changed", condition.eqNullSafe(True))


def _update_rows(
    df: DataFrame,
    updates: Mapping[str, Column | str | None],
    where: Column | None = None,
) -> DataFrame:
    """Apply ``updates`` to rows matching ``where`` (default: ``changed``). All expressions see pre-update values.

    Built and synthetic tables have a few more columns than extracts; those are updated only if present.
    """
    where = col("changed") if where is None else where
    applicable = {name: value for name, value in updates.items() if name in df.columns}
    return df.withColumns(
        {
            name: when(where, value).otherwise(col(name))
            for name, value in applicable.items()
        }
    )


def restate_cuts(history: DataFrame, cut_fraction: Column) -> DataFrame:
    """Apply an allocation cut to each ``changed`` line, preserving its unit price and clearing any cancellation."""
    ordered_qty = col("ordr_qty")
    cut_qty = whole(ordered_qty * cut_fraction)
    delivered_qty = ordered_qty - cut_qty
    return _update_rows(
        history,
        {
            "cut_qty": cut_qty,
            "delv_qty": delivered_qty,
            "delv_val": try_divide(delivered_qty * col("ordr_val"), ordered_qty),
            "cancelled_fl": "NO",
            "cancelled_rsn_cd": None,
            "cancelled_rsn_desc": None,
            "cut_rsn_prim_cd": ALLOCATION_CUT,
            "cut_rsn_prim_desc": CUT_REASONS.descriptions[ALLOCATION_CUT],
            "outcome": "cut",
            "reason_cd": ALLOCATION_CUT,
        },
    )


def fill_drop(
    history: DataFrame,
    locations: DataFrame,
    as_of: date,
    seed: int,
    *,
    dc: str | None = None,
    reassign: bool = True,
    outline: DataFrame | None = None,
) -> Overlay:
    """Reassign last month's lines to one site and cut each by 50% to 85%.

    The past week's lines for that week's most frequent material are also reassigned, and cut by 50% to 80%.
    The site is ``dc``, defaulting to the second distribution centre. If ``reassign`` is false, only lines already
    at that site are affected.
    """
    site = targets.select_distribution_centre(locations, dc)
    if site is None:
        return _noop_overlay(record.FILL_DROP, historical=history)
    month = last_month(as_of)
    week = recent_days(as_of, 7, until=as_of)
    site_filter = lit(True) if reassign else col("plnt_cd") == site.plnt_cd
    in_month, in_week = (
        site_filter & period.holds("fst_plan_gi_dt") for period in (month, week)
    )
    scope = targets.find_shortage_scope(
        history if outline is None else outline, in_month, in_week
    )
    if scope is None:
        return _noop_overlay(record.FILL_DROP, historical=history)

    is_affected = in_month | (in_week & (col("material") == scope.material))
    rng = RandomColumns(seed, record.FILL_DROP, "line_id")
    cut_fraction = when(in_month, rng.uniform("share", 0.5, 0.85)).otherwise(
        rng.uniform("share", 0.5, 0.8)
    )
    restated = restate_cuts(
        _update_rows(_flag_changed(history, is_affected), site.asDict()), cut_fraction
    )
    details = {
        "material": scope.material,
        "material_from": str(week.start),
        "material_to": str(week.end),
    }
    incident = Incident(record.FILL_DROP, scope.lines, (site.plnt_cd,), month, details)
    updated_outline = (
        None
        if outline is None
        else _update_rows(outline, site.asDict(), where=is_affected)
    )
    return Overlay(incident, {"historical": restated}, updated_outline)


def customer_block(
    order_book: DataFrame, seed: int, *, banner: str | None = None, code: str = "01"
) -> Overlay:
    """Apply a delivery block to exactly 60% of the open lines of ``banner`` (default: the one with the most lines)."""
    banner = targets.find_largest_banner(order_book) if banner is None else banner
    sample_key = RandomColumns(seed, record.CUSTOMER_BLOCK, "line_id").ticket("pick")
    is_sampled, line_count = exact_sample_condition(
        order_book,
        col("key_cust_num") == banner,
        BLOCKED_LINES_QUOTA,
        sample_key,
        "line_id",
    )
    if not line_count:
        return _noop_overlay(record.CUSTOMER_BLOCK, shipments=order_book)
    updates = {
        "delivery_block_cd": code,
        "delivery_block_desc": DELIVERY_BLOCKS.descriptions[code],
    }
    incident = Incident(
        record.CUSTOMER_BLOCK,
        line_count,
        (banner,),
        details={"delivery_block_cd": code},
    )
    return Overlay(
        incident,
        {"shipments": _update_rows(_flag_changed(order_book, is_sampled), updates)},
    )


def status_escalation(
    report: DataFrame, seed: int, *, materials: Sequence[str] | None = None
) -> Overlay:
    """Rescore selected materials as yellow in the prior report, and red in the latest report and projected weeks.

    Only materials assessed in both weeks are eligible. Selects those in ``materials``, or the first five by default.
    """
    weeks = last_two_reports_period(report)
    target_materials = (
        targets.find_materials_assessed_in_both_weeks(
            report, weeks, ESCALATED_MATERIALS, materials
        )
        if weeks
        else ()
    )
    if not target_materials:
        return _noop_overlay(record.STATUS_ESCALATION, vulnerability=report)

    assessed_week = expr("CASE WHEN horizon_offset = 0 THEN week_start_date END")
    is_affected = col("material").isin(*target_materials) & (
        assessed_week.isin(*weeks) | expr("horizon_offset >= 1")
    )
    risk = when(assessed_week == weeks.start, YELLOW_RISK).otherwise(RED_RISK)
    scores = draw_scores(
        RandomColumns(seed, record.STATUS_ESCALATION, "material", "week_start_date"),
        "new_risk",
    )
    scores |= {
        "risk_index": risk,
        "risk_tier": risk_tier("new_risk"),
        "status": report_status("new_risk"),
    }
    rescored = _update_rows(
        _flag_changed(report, is_affected).withColumn("new_risk", risk), scores
    ).drop("new_risk")
    changed_count = (
        report.filter(is_affected)
        .select("material", "week_start_date")
        .distinct()
        .count()
    )
    return Overlay(
        Incident(record.STATUS_ESCALATION, changed_count, target_materials, weeks),
        {"vulnerability": rescored},
    )


def over_allocation(
    allocation: DataFrame,
    history: DataFrame,
    products: DataFrame,
    seed: int,
    *,
    parent: str | None = None,
    group: str | None = None,
    outline: DataFrame | None = None,
) -> Overlay:
    """Put a product family on allocation, set one customer group's usage to 92-98%, and cut a third of its lines.

    If ``parent`` or ``group`` is omitted, it is taken from the matching pair with the most rows. The incident's row
    count covers the family's allocation rows; the number of history lines cut is recorded in its details.
    """
    pair = targets.find_largest_allocation_pair(allocation, parent, group)
    if pair is None:
        return _noop_overlay(
            record.OVER_ALLOCATION, allocation=allocation, historical=history
        )
    parent = pair.parent_code
    group = pair.customer_group
    restated, line_count = _cut_family_lines(
        history,
        filter_by_values(products, material_parent_cd=parent),
        group,
        seed,
        outline,
    )
    details = {"history_lines_cut": str(line_count)}
    incident = Incident(
        record.OVER_ALLOCATION, pair.family_rows, (parent, group), details=details
    )
    return Overlay(
        incident,
        {
            "allocation": _exhaust_allocation(allocation, parent, group, seed),
            "historical": restated,
        },
    )


def _exhaust_allocation(
    allocation: DataFrame, parent: str, group: str, seed: int
) -> DataFrame:
    """Put a family on allocation for all its groups, so that they agree, and raise the orders of one."""
    in_family = col("parent_code") == parent
    reason = {
        "kc": SHORT_SUPPLY,
        "kc_desc": ALLOCATION_REASONS.descriptions[SHORT_SUPPLY],
    }
    on_allocation = _update_rows(
        _flag_changed(allocation, in_family), {"alloc_status": ON_ALLOCATION, **reason}
    )

    pct_consumed = RandomColumns(seed, record.OVER_ALLOCATION, *RUN_KEY).uniform(
        "used", 92, 98
    )
    allocated_qty = col("allocated_qty")
    ordered_qty = whole(allocated_qty * pct_consumed / 100)
    updates = {
        "pct_consumed": F.round(pct_consumed, 1),
        "ordered_qty": ordered_qty,
        "remaining_qty": clip(allocated_qty - ordered_qty, 0.0),
    }
    return _update_rows(
        on_allocation, updates, where=in_family & (col("customer_group") == group)
    )


def _cut_family_lines(
    history: DataFrame,
    family: DataFrame,
    segment: str,
    seed: int,
    outline: DataFrame | None,
) -> tuple[DataFrame, int]:
    """Sample a third of the segment's lines for the products in ``family`` and cut each by 40% to 70%."""
    family_lookup = materialize_and_measure(
        family.selectExpr("material", "true AS in_family")
    )
    lines = join_salted(history, family_lookup, ["material"], skewed_like=outline)
    sample_source = (
        lines if outline is None else join_salted(outline, family_lookup, ["material"])
    )
    rng = RandomColumns(seed, record.OVER_ALLOCATION, "line_id")
    is_eligible = col("in_family") & (col("cust_seg_cd") == segment)
    is_sampled, line_count = exact_sample_condition(
        sample_source, is_eligible, ALLOCATION_CUT_QUOTA, rng.ticket("pick"), "line_id"
    )
    flagged = _flag_changed(lines, is_sampled).select(
        *history.drop("changed").columns, "changed"
    )
    return restate_cuts(flagged, rng.uniform("share", 0.4, 0.7)), line_count


def late_week(
    history: DataFrame,
    locations: DataFrame,
    as_of: date,
    seed: int,
    *,
    dc: str | None = None,
    outline: DataFrame | None = None,
) -> Overlay:
    """Delay one site's lines planned 15 to 21 days ago so that they ship 5 to 9 days after their requested date.

    The site is ``dc``, defaulting to the distribution centre with the most lines in that window.
    """
    window = Period(as_of - timedelta(days=21), as_of - timedelta(days=15))
    in_window = window.holds("fst_plan_gi_dt")
    site = targets.find_busiest_centre(
        (history if outline is None else outline).filter(in_window), locations, dc
    )
    if site is None:
        return _noop_overlay(record.LATE_WEEK, historical=history)
    days_late = RandomColumns(seed, record.LATE_WEEK, "line_id").integer("days", 5, 9)
    updates = {
        "fst_actl_ship_dt": add_days("cust_req_delv_dt", days_late),
        "late_fl_mad_ind": "YES",
    }
    delayed = _update_rows(
        _flag_changed(history, in_window & (col("plnt_cd") == site.plnt_cd)), updates
    )
    return Overlay(
        Incident(record.LATE_WEEK, site.size, (site.plnt_cd,), window),
        {"historical": delayed},
    )


def apply_all_overlays(
    tables: Tables, as_of: date, seed: int, outline: DataFrame | None = None
) -> tuple[dict[str, DataFrame], list[Incident]]:
    """Apply the five overlays cumulatively, in order. Return the four updated tables and the incidents.

    Only the three history overlays depend on each other, so the other two select their targets concurrently.
    """
    history = tables["historical"]
    locations = tables["dim_location"]
    products = tables["dim_product"]

    def apply_history_overlays() -> tuple[Overlay, Overlay, Overlay]:
        fill_overlay = fill_drop(history, locations, as_of, seed, outline=outline)
        # Of the three, only the fill drop modifies an outline column: it reassigns lines to its site.
        updated_outline = (
            outline if fill_overlay.outline is None else fill_overlay.outline
        )
        allocation_overlay = over_allocation(
            tables["allocation"],
            fill_overlay.unmarked["historical"],
            products,
            seed,
            outline=updated_outline,
        )
        return (
            fill_overlay,
            allocation_overlay,
            late_week(
                allocation_overlay.unmarked["historical"],
                locations,
                as_of,
                seed,
                outline=updated_outline,
            ),
        )

    jobs = {
        "historical": apply_history_overlays,
        "shipments": lambda: customer_block(tables["shipments"], seed),
        "vulnerability": lambda: status_escalation(tables["vulnerability"], seed),
    }
    (
        (fill_overlay, allocation_overlay, late_overlay),
        block_overlay,
        escalation_overlay,
    ) = run_concurrently(history.sparkSession, jobs).values()
    overlays = (
        fill_overlay,
        block_overlay,
        escalation_overlay,
        allocation_overlay,
        late_overlay,
    )
    updated_tables = {
        name: df for overlay in overlays for name, df in overlay.unmarked.items()
    }
    return updated_tables, [overlay.incident for overlay in overlays]
