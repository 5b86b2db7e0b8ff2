"""Synthetic dimension tables, built by expanding product families into variants and sold-to accounts into ship-tos.

Child rows inherit all parent columns. Their codes are derived from the parent's sequential ID, so they are unique.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, isnotnull

from orderlens.functions.arrays import inclusive_range
from orderlens.functions.codes import CHANNEL_STATUSES
from orderlens.functions.draws import RandomColumns
from orderlens.functions.numeric import clip
from orderlens.operators.ranking import assign_sequential_ids
from orderlens.synthesis.settings import Settings

# Generated codes start at these offsets plus one.
MATERIAL_BASE = 100_000
SHIP_TO_BASE = 40_000_000

_FAMILY_COLUMNS = (
    "material_parent_desc",
    "gbu",
    "franchise",
    "category",
    "brand",
    "case_pack_size",
    "mfg_plnt_cd",
)
_ACCOUNT_COLUMNS = (
    "sold_to_nm",
    "key_cust_num",
    "key_cust_nm",
    "cust_seg_cd",
    "geo_clus_cust_chnl_cd",
)


def _aggregate_to_parents(
    df: DataFrame, key_col: str, columns: tuple[str, ...]
) -> DataFrame:
    return (
        df.filter(isnotnull(key_col))
        .groupBy(key_col)
        .agg(*(expr(f"min({name}) AS {name}") for name in columns))
    )


def derive_families(products_df: DataFrame) -> DataFrame:
    """Return one row per product family, taking the minimum of each family-level column across its variants."""
    return _aggregate_to_parents(products_df, "material_parent_cd", _FAMILY_COLUMNS)


def derive_accounts(customers_df: DataFrame) -> DataFrame:
    """Return one row per sold-to account, taking the minimum of each account-level column across its ship-tos."""
    return _aggregate_to_parents(customers_df, "sold_to_pt", _ACCOUNT_COLUMNS)


def expand_families(families_df: DataFrame, settings: Settings) -> DataFrame:
    """Numbered variants for each row of ``material_parent_cd`` and ``material_parent_desc``."""
    num_variants = settings.variants_per_family
    rng = RandomColumns(settings.seed, "variants", "material_parent_cd", "child_number")
    families_df = assign_sequential_ids(families_df, "material_parent_cd").rows
    status = RandomColumns(settings.seed, "families", "material_parent_cd").pick(
        "status", CHANNEL_STATUSES.weights
    )
    material_code = expr(
        f"string({MATERIAL_BASE} + position * {num_variants} + child_number)"
    )
    variants_df = families_df.withColumn(
        "child_number", explode(inclusive_range(1, num_variants))
    ).withColumns(
        {
            "material": material_code,
            "client_item_no": material_code,
            "material_desc": expr(
                "material_parent_desc || ' VARIANT ' || child_number"
            ),
            "list_price": F.round(
                clip(rng.log_normal("price", math.log(12), 0.6), 3.0, 300.0), 2
            ),
            "dstn_chn_sts_cd": status,
            "dstn_chn_sts_desc": CHANNEL_STATUSES.describe(status),
            "npi_ind": rng.chance("new", settings.new_product_rate),
            "each_upc": rng.number("each_upc", 10**11, 10**12 - 1),
            "case_upc": rng.number("case_upc", 10**13, 10**14 - 1),
        }
    )
    return variants_df.drop("position")


def expand_accounts(accounts_df: DataFrame, settings: Settings) -> DataFrame:
    """Generate one or more ship-tos for each account. Requires ``sold_to_pt`` and ``sold_to_nm``."""
    max_ship_tos = settings.max_ship_tos_per_account
    accounts_df = assign_sequential_ids(accounts_df, "sold_to_pt").rows
    num_ship_tos = (
        RandomColumns(settings.seed, "ship_tos", "sold_to_pt")
        .integer("count", 1, max_ship_tos)
        .cast("int")
    )
    with_counts_df = accounts_df.withColumn("siblings", num_ship_tos)
    ship_tos_df = with_counts_df.withColumn(
        "child_number", expr("explode(sequence(1, siblings))")
    )
    return ship_tos_df.withColumns(
        {
            "ship_to_num": expr(
                f"string({SHIP_TO_BASE} + position * {max_ship_tos} + child_number)"
            ),
            "ship_to_nm": expr(
                "if(siblings = 1, sold_to_nm, sold_to_nm || ' DC #' || child_number)"
            ),
        }
    ).drop("position", "siblings")
