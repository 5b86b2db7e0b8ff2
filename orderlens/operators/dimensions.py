"""Views of the dimension tables, and mappings from their attributes to order table columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from orderlens.operators.lookups import Lookup, join_all_salted, join_salted

FAMILY_ATTRIBUTES = (
    "material_parent_desc",
    "each_upc",
    "case_upc",
    "gbu",
    "franchise",
    "brand",
)

# The columns that each order table derives from the dimensions.
ORDER_BOOK_ATTRIBUTES = {
    "name_1": "key_cust_nm",
    "matl_shrt_desc": "material_desc",
    "matl_parnt_cd": "material_parent_cd",
    "matl_parnt_desc": "material_parent_desc",
    "sc_gbu_desc": "gbu",
    "sc_fran_desc": "franchise",
    "sc_cat_desc": "category",
    "sc_brnd_desc": "brand",
    "sales_franchise": "category || ' - ' || brand",
    "need_state_ds": "brand || ' NS'",
    "npi_line_flag": "npi_ind",
    "npi_ind": "CASE WHEN npi_ind THEN 'X' END",
}
HISTORY_ATTRIBUTES = {
    "ship_to_cust_nm": "ship_to_nm",
    "sold_to_cust_nm": "sold_to_nm",
    "matl_desc": "material_desc",
    "regn_globl_bu_desc": "gbu",
    "regn_fran_desc": "franchise",
    "regn_cat_desc": "category",
    "regn_brnd_desc": "brand",
    "dstn_chn_sts_cd": "dstn_chn_sts_cd || '-' || dstn_chn_sts_desc",
}


def add_dimension_attributes(
    lines: DataFrame, attributes: Mapping[str, str]
) -> DataFrame:
    """Apply one of the attribute mappings above to lines already joined to the product and customer dimensions."""
    return lines.withColumns(
        {name: expr(sql_expr) for name, sql_expr in attributes.items()}
    )


def with_factory_names(products: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``mfg_site_nm`` to the catalog, which is cheaper than looking it up for every order line."""
    factories = locations.selectExpr("plnt_cd AS mfg_plnt_cd", "plnt_nm AS mfg_site_nm")
    return products.join(factories, "mfg_plnt_cd", "left")


def site_attributes(locations: DataFrame) -> DataFrame:
    return locations.select("plnt_cd", "plnt_nm", "geo_ctry_nm")


def join_dimensions(
    lines: DataFrame,
    products: Lookup,
    customers: DataFrame,
    locations: DataFrame | None = None,
    *,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Left join lines to the product, customer and optional location dimensions. Unmatched keys yield nulls.

    Hot keys for all joins are detected in one pass, over the raw ``feed`` if the lines were derived from one.
    """
    dimensions = {"ship_to_num": customers, "material": products}
    if locations is not None:
        dimensions = {"plnt_cd": site_attributes(locations)} | dimensions
    return join_all_salted(lines, dimensions, feed)


def with_family(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``parent_code`` of each line's material; null if the catalog has none."""
    return join_salted(
        lines,
        products.selectExpr("material", "material_parent_cd AS parent_code"),
        ["material"],
    )


def product_families(
    products: DataFrame, attributes: tuple[str, ...] = FAMILY_ATTRIBUTES
) -> DataFrame:
    """Return one row per product family, taking the first non-null value of each attribute in material order."""
    agg_exprs = [
        expr(f"min_by({name}, nvl2({name}, material, NULL)) AS {name}")
        for name in attributes
    ]
    return (
        products.filter("material_parent_cd IS NOT NULL")
        .groupBy("material_parent_cd")
        .agg(*agg_exprs)
    )


def customer_groups(customers: DataFrame) -> DataFrame:
    """Return the distinct customer segments as ``customer_group``, the allocation table's column name."""
    return (
        customers.filter("cust_seg_cd IS NOT NULL")
        .selectExpr("cust_seg_cd AS customer_group")
        .distinct()
    )


def distribution_centres(locations: DataFrame) -> DataFrame:
    return locations.filter("is_distribution_center")


def manufacturing_sites(locations: DataFrame) -> DataFrame:
    """Return the manufacturing sites, falling back to all sites if none is flagged."""
    none_flagged = locations.agg(expr("count_if(is_manufacturing_site) = 0")).scalar()
    return locations.filter(col("is_manufacturing_site") | none_flagged)


def site_roles(locations: DataFrame) -> DataFrame:
    """Return one row per site (``dc``) and ``site_role``."""
    centres = distribution_centres(locations).selectExpr(
        "plnt_cd AS dc", "'distribution' AS site_role"
    )
    factories = manufacturing_sites(locations).selectExpr(
        "plnt_cd AS dc", "'manufacturing' AS site_role"
    )
    return centres.unionByName(factories)


def resolve_stock_sites(
    locations: DataFrame, site_codes: Sequence[str] | None = None
) -> list[str]:
    """The sites that get stock columns in the order book: the ``chosen`` ones, by default all distribution centres."""
    if site_codes is not None:
        return list(dict.fromkeys(site_codes))
    return sorted(
        row.plnt_cd
        for row in distribution_centres(locations).select("plnt_cd").collect()
    )


def lane_leads(locations: DataFrame) -> DataFrame:
    """Return the base lead time per lane, taking the minimum if a site lists a segment more than once."""
    lanes = locations.selectExpr("plnt_cd", "inline(lane_leads)")
    return lanes.groupBy("plnt_cd", "cust_seg_cd").agg(
        expr("min(lane_base_lead) AS lane_base_lead")
    )
