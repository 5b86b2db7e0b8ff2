"""Schemas for the supply tables: allocation, the weekly risk report, stock and their upstream feeds."""

from orderlens.sources.layouts.layout import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    Layout,
)

ALLOCATION = Layout(
    "allocation",
    "Twice-daily supply rationing: one row per product family, day, run and customer group.",
    (
        ("sap_mod", STRING, "Number of the planning document; not a key."),
        ("parent_code", STRING, "Product family; see dim_product.material_parent_cd."),
        (
            "allocation_level",
            STRING,
            "Level at which the planning system rations supply.",
        ),
        ("sap_desc", STRING, "Text of the planning document; normally empty."),
        ("parent_desc", STRING, "Name of the product family."),
        ("each_upc", STRING, "Unit bar code of one of the family's items."),
        ("case_upc", STRING, "Case bar code of one of the family's items."),
        ("sc_gbu", STRING, "Business unit of the family."),
        ("sc_franchise", STRING, "Franchise of the family."),
        ("sc_brand", STRING, "Brand of the family."),
        ("pom_4_box", STRING, "The family's quadrant in the product portfolio."),
        (
            "pse",
            STRING,
            "Label passed through from the planning system; normally empty.",
        ),
        (
            "alloc_status",
            STRING,
            '"On Allocation" while the family is rationed, else null.',
        ),
        ("kc", STRING, "Why the family is rationed; null if it is not."),
        ("kc_desc", STRING, "The rationing reason in words."),
        ("monthyear", STRING, "Month of the run, like 9/2026."),
        ("calendar_dt", DATE, "Day of the run."),
        ("period", STRING, 'Which of the two daily runs: "AM" or "PM".'),
        (
            "customer_group",
            STRING,
            "Trade segment that the share is for; see dim_customer.cust_seg_cd.",
        ),
        ("allocated_qty", DOUBLE, "Cases set aside for the group."),
        ("ordered_qty", DOUBLE, "Cases that the group has ordered."),
        ("remaining_qty", DOUBLE, "Cases that the group can still order."),
        (
            "pct_consumed",
            DOUBLE,
            "Ordered as a percentage of allocated; above 100 if oversubscribed.",
        ),
    ),
)

PLANNED_ALLOCATION = ALLOCATION.plus(
    ("parent_risk", DOUBLE, "Mean supply risk of the family's items that week.")
)

VULNERABILITY = Layout(
    "vulnerability",
    "The weekly supply-risk report: one row per material and week, assessed for the past and projected ahead.",
    (
        ("week_start_date", DATE, "Monday of the week that the row is about."),
        ("calyear", INT, "Calendar year of that Monday."),
        (
            "fiscper",
            STRING,
            "Calendar year and three-digit month of that Monday, like 2026009.",
        ),
        ("calweek", STRING, "ISO year and week, like 202640."),
        ("week_num", INT, "ISO week number."),
        ("national_code", STRING, "National product code; normally empty."),
        ("eanupc", STRING, "Bar code printed on a single unit."),
        ("material", STRING, "Item assessed; see dim_product.material."),
        ("material_desc", STRING, "Name of the item."),
        (
            "as_region",
            STRING,
            'Supply region. "NA" is a region here, not a missing value.',
        ),
        ("as_coo", STRING, "Country that the item comes from."),
        ("as_op_co", STRING, "Company that sells the item."),
        ("as_gbu", STRING, "Business unit of the item."),
        ("as_sub_gbu", STRING, "Division within the business unit."),
        ("report_week", DATE, "Monday of the week in which the row was assessed."),
        (
            "horizon_offset",
            BIGINT,
            "Weeks from the assessment to the week it is about; 0 unless projected.",
        ),
        ("single_source_flag", BOOLEAN, "True if there is no second source of supply."),
        ("safety_stock_days", DOUBLE, "Days of demand held as a buffer."),
        ("days_of_supply", DOUBLE, "Days that the stock on hand will last."),
        ("backorder_risk_score", DOUBLE, "Risk of running out, from 0 to 100."),
        (
            "forecast_error_pct",
            DOUBLE,
            "How far demand has missed its forecast, in percent.",
        ),
        (
            "open_po_coverage_days",
            DOUBLE,
            "Days of demand that open purchase orders will cover.",
        ),
        ("risk_tier", STRING, "Planners' band: Low, Medium, High or Critical."),
        ("status", STRING, "Traffic light: Green, Yellow, Red or Red-Black."),
    ),
)

RATED_VULNERABILITY = VULNERABILITY.plus(
    ("risk_index", DOUBLE, "The supply risk behind the tier and status.")
)

ATP_SNAPSHOT = Layout(
    "atp_snapshot",
    "Stock available to promise: one figure per material and distribution centre.",
    (
        ("as_of_date", DATE, "Day of the snapshot."),
        ("material", STRING, "Item in stock; see dim_product.material."),
        ("dc", STRING, "Distribution centre; see dim_location.plnt_cd."),
        ("atp_eaches", DOUBLE, "Eaches that can still be promised."),
        ("atp_cases", DOUBLE, "The same stock in cases."),
    ),
)

INBOUND_SCHEDULE = Layout(
    "inbound_schedule",
    "Expected receipts: one row per material, distribution centre and coming week.",
    (
        ("material", STRING, "Item expected; see dim_product.material."),
        ("dc", STRING, "Receiving distribution centre; see dim_location.plnt_cd."),
        ("inbound_week", DATE, "Monday of the week of arrival."),
        ("inbound_qty_cases", DOUBLE, "Cases due that week; 0 if nothing is."),
    ),
)

RISK_SIGNALS = Layout(
    "risk_signals",
    "Planners' weekly risk inputs: one row per material and week, with gaps and repeats.",
    (
        ("material", STRING, "Item rated; see dim_product.material."),
        ("week_start_date", DATE, "Monday of the week."),
        ("baseline", DOUBLE, "The item's usual level of risk."),
        ("shock", DOUBLE, "The week's disruption, of either sign."),
        (
            "assessed_risk",
            DOUBLE,
            "The planner's own rating, meant to lie between 0 and 1.",
        ),
    ),
)

STOCK_LOTS = Layout(
    "stock_lots",
    "Warehouse lots and expected receipts. A lot can be listed more than once.",
    (
        ("lot_id", BIGINT, "Number of the lot."),
        ("material", STRING, "Item in the lot; see dim_product.material."),
        ("dc", STRING, "Site that holds or expects the lot; see dim_location.plnt_cd."),
        ("stock_type", STRING, "ATP, QI_HOLD, BLOCKED, IN_TRANSIT or RECEIPT."),
        ("qty_eaches", DOUBLE, "Eaches in the lot; negative for a correction."),
        ("due_date", DATE, "Day a receipt is expected."),
    ),
)
