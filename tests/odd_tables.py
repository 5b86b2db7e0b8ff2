"""A small, hostile data set. Everything in it is made up for the tests, including the mangled codes and names.

It keeps only what the library may rely on: keys are filled, and rows with the same key are copies. Domains are
tiny, so ties and collisions are common, and any other value can be null, negative, off its scale or misspelt.
"""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.defaults import AS_OF, STOCK_SITES
from orderlens.sources.layouts import LAYOUTS, SHIPMENTS
from orderlens.sources.layouts.stock_columns import stock_fields

SCHEMAS = {name: layout.schema for name, layout in LAYOUTS.items()}
SCHEMAS["shipments"] = SHIPMENTS.plus(*stock_fields(STOCK_SITES)).schema

NULL_SHARE = 0.08


def _days(*offsets: int) -> list[date]:
    return [AS_OF + timedelta(days=offset) for offset in offsets]


MATERIALS = [f"00{number}" for number in range(12)]
REFERENCED_MATERIALS = [*MATERIALS[:10], "unlisted"]
SITES = [*STOCK_SITES, "VA61", "va14"]
SEGMENTS = ["Online", "online", "Big Box", ""]
FAMILIES = ["P1", "P2", "p2", ""]
TEXTS = [
    "A",
    "A",
    "A 2",
    "A 3",
    "A 2 2",
    "a",
    "A ",
    "",
    "NA",
    'say "hi", \\ twice\r\n',
    "Ünï",
    "\U0001f600",
    "～",
]
# Start and end dates of every reporting period, plus one day outside each boundary.
EDGE_DAYS = _days(
    -636,
    -271,
    -270,
    -120,
    -119,
    -93,
    -92,
    -61,
    -60,
    -59,
    -58,
    -40,
    -28,
    -27,
    -22,
    -21,
    -15,
    -14,
    -8,
    -7,
)
NEAR_DAYS = _days(-7, -3, 0, 1, 6, 7, 13, 94, 95, 104, 105)
WEEKS = _days(-728, -721, -98, -91, -42, -28, -21, -18, -14, -11, -7, 0)

VALUES_BY_TYPE = {
    StringType(): TEXTS,
    DoubleType(): [-2.0, 0.0, 0.5, 1.0, 2.0, 2.5, 6.0, 12.0, 12.0, 16.0, 60.0, 80.0],
    IntegerType(): [-3, 0, 1, 2],
    LongType(): [-6, 0, 6, 12, 12, 32],
    BooleanType(): [True, False],
    DateType(): EDGE_DAYS + NEAR_DAYS,
    TimestampNTZType(): [datetime(2026, 9, 27, 2, 30, 0, 123456)],
}
VALUES_BY_COLUMN = {
    name: choices
    for names, choices in {
        "material": REFERENCED_MATERIALS + MATERIALS[:1] * 5,
        "material_parent_cd": FAMILIES,
        "plnt_cd shpt dc mfg_plnt_cd": SITES,
        "cust_seg_cd": SEGMENTS,
        "ship_to_num ship_to_cust_num": ["S0", "S1", "S2", "S3", "unlisted"],
        "key_cust_num": ["K1", "K1", "K2", "K3", "k1"],
        "cancelled_fl late_fl_mad_ind": ["NO"] * 5 + ["YES", "YES", "no", ""],
        "ordr_type_desc": ["Standard"] * 6 + ["Return", "Standard "],
        "cut_rsn_prim_desc": ["Allocation", "Allocation", "allocation"],
        "plnt_nm": ["Depot"] * 5 + ["Shed"],
        "dstn_chn_sts_cd": ["31", "32", "33", "37", "32 "],
        "order_type_cd": ["ZOR", "ZRE", "zor", ""],
        "cancel_cd cancelled_rsn_cd": [None] * 6 + ["CNCA", ""],
        "reject_cd rjctn_rsn_prim_cd": [None] * 6 + ["ZB", ""],
        "cut_cd cut_rsn_prim_cd": [None, "ALOC", "TRAN", "?"],
        "delivery_block_cd": [None, "01", "01", "01", "1", ""],
        "billing_block_cd credit_block_cd delv_hdr_blk_cd": [
            None,
            None,
            None,
            "B1",
            "C2",
        ],
        "alloc_status": [None] * 6 + ["On Allocation", "on allocation"],
        "pct_consumed": [-1.0, 0.0, 90.0, 90.5, 95.0, 250.0, 251.0],
        "status": [
            "Green",
            "Yellow",
            "Yellow",
            "Yellow",
            "Red",
            "Red",
            "Red-Black",
            "RED",
        ],
        "risk_tier": ["Low", "Critical", "nan"],
        "assessed_risk": [-0.5, 0.0, 0.125, 0.25, 0.5, 0.625, 0.75, 0.875, 1.0, 1.5],
        "shock": [-2.0, -0.1, 0.04, 0.6],
        "kept_fraction lost_fraction": [None, -0.5, 0.0, 0.25, 0.5, 1.5],
        "slip_days": [None, None, None, -1.7, 0.0, 0.9, 3.2],
        "lead_days lead_adjust_days": [-9.5, 0.3, 2.75],
        "list_price ordr_val delv_val gts_order gts_confirmed": [
            -0.07,
            0.0,
            0.1,
            1.15,
            8.004,
            19.996,
            1234.56,
        ],
        "stock_type": [
            "ATP",
            "ATP",
            "QI_HOLD",
            "BLOCKED",
            "IN_TRANSIT",
            "RECEIPT",
            "RECEIPT",
            "atp",
        ],
        "due_date gi_date": NEAR_DAYS,
        "lane_leads": [
            [],
            [
                None,
                {"cust_seg_cd": None, "lane_base_lead": 1.0},
                {"cust_seg_cd": "Online", "lane_base_lead": None},
            ],
            *[
                [
                    {"cust_seg_cd": segment, "lane_base_lead": lead}
                    for segment in SEGMENTS
                    for lead in (7.5, 4.25)
                ]
            ]
            * 3,
        ],
    }.items()
    for name in names.split()
}


def _write(folder: Path, name: str, rows: list[dict]) -> None:
    table = pyarrow.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
    pyarrow.parquet.write_table(table, folder / f"{name}.parquet")


def write_empty_tables(folder: Path) -> str:
    for name in SCHEMAS:
        _write(folder, name, [])
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int, density: float = 1.0) -> str:
    """Write the edge-case tables as Parquet. ``density`` is the sampling fraction; low values yield single-row or empty groups."""
    rng = random.Random(seed)

    def sample_keys(*domains: Iterable) -> list[tuple]:
        return [key for key in product(*domains) if rng.random() < 0.8]

    def generate_value(field: StructField) -> object:
        return (
            None
            if rng.random() < NULL_SHARE
            else rng.choice(
                VALUES_BY_COLUMN.get(field.name) or VALUES_BY_TYPE[field.dataType]
            )
        )

    def write(
        name: str, columns: str, keys: Iterable[tuple], with_copies: bool = False
    ) -> None:
        rows = [
            {field.name: generate_value(field) for field in SCHEMAS[name]}
            | dict(zip(columns.split(), key))
            for key in keys
        ]
        if density < 1:
            rows = rng.sample(rows, max(4, round(density * len(rows))))
        if with_copies:
            rows += rng.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        _write(folder, name, rows)

    def generate_message_timestamps() -> tuple[datetime, datetime]:
        changed_ts = rng.choice(
            [
                datetime(2023, 1, 1),
                datetime(2024, 12, 30, 23, 59, 59),
                datetime(2026, 9, 26, 12),
            ]
        )
        return changed_ts, changed_ts + timedelta(
            hours=24, microseconds=rng.choice([-1, 0, 1])
        )

    write(
        "dim_product",
        "material material_parent_cd",
        [(MATERIALS[0], FAMILIES[0]), *zip(MATERIALS[1:])],
    )
    ship_tos = [(f"S{n}", f"K{n % 30}", f"B{n % 9}") for n in range(40)]
    write("dim_customer", "ship_to_num key_cust_num sold_to_pt", ship_tos)
    site_roles = [
        (site, site in STOCK_SITES[:3], site in ("VE35", "VA61")) for site in SITES[:5]
    ]
    write(
        "dim_location",
        "plnt_cd is_distribution_center is_manufacturing_site",
        site_roles,
    )
    write("historical", "line_id", zip(rng.sample(range(-(2**61), 2**61), 1500)))
    write(
        "shipments",
        "line_id sales_doc item",
        [(n, "1", "000010") for n in rng.sample(range(-(2**61), 2**61), 400)],
    )
    run_times = (_days(-90, -89, -28, -27, -7, -3, 0), ["AM", "PM", "am"])
    allocation_keys = sample_keys(
        [*FAMILIES, "unlisted"], *run_times, [*SEGMENTS, "ONLINE"]
    )
    allocation_keys += product(
        FAMILIES[:1], _days(-6, -5, -4, -2), ["AM", "PM"], SEGMENTS[:1]
    )
    write(
        "allocation",
        "parent_code calendar_dt period customer_group",
        allocation_keys,
        with_copies=True,
    )
    vulnerability_rows = [
        (m, w, rng.choice([0] * 12 + [-1, 1]))
        for m, w in sample_keys(REFERENCED_MATERIALS, WEEKS)
    ]
    vulnerability_rows += [
        (m, AS_OF + timedelta(weeks=offset), offset)
        for m, offset in sample_keys(REFERENCED_MATERIALS, [1, 2, 3])
    ]
    vulnerability_rows += [
        (MATERIALS[-1], WEEKS[-2], 0, "Yellow"),
        (MATERIALS[-1], WEEKS[-1], 0, "Red"),
    ]
    write(
        "vulnerability",
        "material week_start_date horizon_offset status",
        vulnerability_rows,
        with_copies=True,
    )
    write(
        "atp_snapshot",
        "as_of_date material dc",
        sample_keys([AS_OF], REFERENCED_MATERIALS, SITES),
    )
    write(
        "inbound_schedule",
        "material dc inbound_week",
        sample_keys(REFERENCED_MATERIALS, SITES, NEAR_DAYS + _days(20, 21)),
    )
    messages = [
        (*key, *generate_message_timestamps())
        for key in sample_keys(range(150), [1, 2, 5])
    ]
    write(
        "order_feed",
        "line_id revision changed_ts received_ts",
        messages,
        with_copies=True,
    )
    signals = [
        (*key, rng.choice([0.1, 0.2, 1.4]))
        for key in sample_keys(REFERENCED_MATERIALS, WEEKS + _days(7))
    ]
    write(
        "risk_signals", "material week_start_date baseline", signals, with_copies=True
    )
    lots = [
        (
            n,
            *(
                rng.choice(VALUES_BY_COLUMN[name])
                for name in ("material", "dc", "stock_type")
            ),
        )
        for n in range(400)
    ]
    write("stock_lots", "lot_id material dc stock_type", lots, with_copies=True)
    return str(folder)
