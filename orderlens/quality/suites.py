"""The 34 structural checks for a dataset: six ``has_rows`` checks and the 28 defined here."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderlens.functions.codes import ALLOCATION_RUNS, ORDER_TYPES
from orderlens.functions.risk_bands import REPORT_STATUSES, RISK_TIERS
from orderlens.operators.allocation import MAX_PCT_CONSUMED, RUN_KEY
from orderlens.quality.rules import (
    Check,
    CheckedWrite,
    Rule,
    UniformWithinGroup,
    cases_match_eaches,
    close_to,
    count_violations,
    write_and_count_violations,
    if_and_only_if,
    in_order,
    known,
    one_of,
    in_range,
)
from orderlens.session import run_concurrently
from orderlens.sources.tables import Tables, union_all

# Tolerances for floating-point error and for rounding case quantities to four decimal places.
ARITHMETIC_TOLERANCE = 1e-6
CASE_TOLERANCE = 0.01

# A dataset is still considered complete if these tables are missing.
OPTIONAL_TABLES = ("atp_snapshot", "inbound_schedule")


def _material_known_rule(tables: Tables) -> Rule:
    return known("material_known", material=tables["dim_product"].select("material"))


def _stock_keys_known_rule(tables: Tables, *product_columns: str) -> Rule:
    materials = tables["dim_product"].select("material", *product_columns)
    return known(
        "keys_known", material=materials, dc=tables["dim_location"].select("plnt_cd")
    )


def shipments_checks(tables: Tables) -> list[Rule]:
    return [
        _material_known_rule(tables),
        in_order(
            "confirmed_within_ordered",
            "confirmed_qty",
            "order_quantity",
            tolerance=ARITHMETIC_TOLERANCE,
        ),
        in_order("dates_in_order", "created_on", "mad_date", "gi_date"),
    ]


def historical_checks(tables: Tables) -> list[Rule]:
    late_flag_rule = if_and_only_if(
        "late_flag_agrees",
        "late_fl_mad_ind = 'YES'",
        "fst_actl_ship_dt > fst_plan_gi_dt",
    )
    return [
        _material_known_rule(tables),
        known(
            "description_known",
            matl_desc=tables["dim_product"].select("material_desc").distinct(),
        ),
        in_order("plan_after_order", "ordr_matl_alloc_dt", "fst_plan_gi_dt"),
        in_order(
            "quantity_within_ordered",
            "delv_qty",
            "ordr_qty",
            tolerance=ARITHMETIC_TOLERANCE,
        ),
        in_order(
            "value_within_ordered",
            "delv_val",
            "ordr_val",
            tolerance=ARITHMETIC_TOLERANCE,
        ),
        close_to("cut_adds_up", "cut_qty", "ordr_qty - delv_qty", ARITHMETIC_TOLERANCE),
        one_of("cancel_flag_known", "cancelled_fl", ("YES", "NO")),
        one_of("order_type_known", "ordr_type_desc", ORDER_TYPES.descriptions.values()),
        late_flag_rule.only_where("fst_actl_ship_dt IS NOT NULL"),
        if_and_only_if(
            "cancel_reason_agrees",
            "cancelled_rsn_cd IS NOT NULL",
            "cancelled_fl = 'YES'",
        ),
    ]


def allocation_checks(tables: Tables) -> list[Check]:
    return [
        known(
            "parent_known",
            parent_code=tables["dim_product"].select("material_parent_cd").distinct(),
        ),
        known(
            "group_known",
            customer_group=tables["dim_customer"].select("cust_seg_cd").distinct(),
        ),
        one_of("period_known", "period", ALLOCATION_RUNS),
        in_range("remaining_not_negative", "remaining_qty", 0),
        in_range("consumed_in_range", "pct_consumed", 0, MAX_PCT_CONSUMED),
        UniformWithinGroup("status_uniform", RUN_KEY, "alloc_status"),
    ]


def vulnerability_checks(tables: Tables) -> list[Rule]:
    return [
        _material_known_rule(tables),
        one_of("tier_known", "risk_tier", RISK_TIERS),
        one_of("status_known", "status", REPORT_STATUSES),
        in_range("horizon_not_negative", "horizon_offset", 0),
        Rule("report_week_agrees", "report_week = week_start_date").only_where(
            "horizon_offset = 0"
        ),
    ]


def atp_snapshot_checks(tables: Tables) -> list[Rule]:
    keys_rule = _stock_keys_known_rule(tables, "case_pack_size")
    pack_sizes = keys_rule.lookups["material"]
    return [
        keys_rule,
        cases_match_eaches(
            "cases_match_eaches", "atp_cases", "atp_eaches", pack_sizes, CASE_TOLERANCE
        ),
    ]


def inbound_schedule_checks(tables: Tables) -> list[Rule]:
    return [
        _stock_keys_known_rule(tables),
        in_range("quantity_not_negative", "inbound_qty_cases", 0),
    ]


SUITES: dict[str, Callable[[Tables], list]] = {
    "shipments": shipments_checks,
    "historical": historical_checks,
    "allocation": allocation_checks,
    "vulnerability": vulnerability_checks,
    "atp_snapshot": atp_snapshot_checks,
    "inbound_schedule": inbound_schedule_checks,
}


def check_table(tables: Tables, name: str) -> DataFrame:
    """Return the check results for one fact table. ``tables`` must include the dimensions its checks reference."""
    return count_violations(tables[name], SUITES[name](tables))


def check_tables(tables: Tables, names: Iterable[str] | None = None) -> DataFrame:
    """Return the check results for the named fact tables (default: all present), labelled with ``table_name``."""
    names = [name for name in SUITES if name in tables] if names is None else names
    actions = {name: partial(check_table, tables, name) for name in names}
    return _union_outcomes(
        run_concurrently(tables["dim_product"].sparkSession, actions)
    )


def _union_outcomes(outcomes: Tables) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in outcomes.items()
    )


class CheckedTables(NamedTuple):
    stored: dict[str, DataFrame]
    row_counts: dict[str, int]
    outcomes: DataFrame


def write_and_check(
    tables: Tables, write: Callable[..., DataFrame], with_rows_read: bool = False
) -> CheckedTables:
    """Write the tables concurrently and compute the same results as ``check_tables``, reading back only key columns.

    ``write(df, name=...)`` must write one table and return a DataFrame that reads it. For ``with_rows_read``, see
    ``count_violations``.
    """

    def write_and_check_table(name: str) -> CheckedWrite:
        checks = SUITES[name](tables) if name in SUITES else []
        return write_and_count_violations(
            tables[name], checks, partial(write, name=name), with_rows_read
        )

    results = run_concurrently(
        tables["dim_product"].sparkSession,
        {name: partial(write_and_check_table, name) for name in tables},
    )
    return CheckedTables(
        {name: result.stored for name, result in results.items()},
        {name: result.row_count for name, result in results.items()},
        _union_outcomes(
            {name: results[name].outcomes for name in SUITES if name in results}
        ),
    )
