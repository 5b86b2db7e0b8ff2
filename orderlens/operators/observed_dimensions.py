"""Derive the product, customer and site dimensions from the attributes on order lines.

Lines can conflict because names change and extracts go stale, so each attribute takes its latest value. A map-side
aggregation first reduces the lines to the distinct attribute combinations of each dimension member. This prevents
skew from high-volume members, and only those combinations need to be unpivoted.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from orderlens.sources.layouts import DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT, Layout
from orderlens.sources.tables import union_all

# Attributes copied directly from order lines, mapped to their source columns in the history or the order book.
PRODUCT_IN_HISTORY = {
    "material_desc": "matl_desc",
    "gbu": "regn_globl_bu_desc",
    "franchise": "regn_fran_desc",
    "category": "regn_cat_desc",
    "brand": "regn_brnd_desc",
    "material_parent_cd": "NULL",
}
PRODUCT_IN_ORDER_BOOK = {
    "material_desc": "matl_shrt_desc",
    "gbu": "sc_gbu_desc",
    "franchise": "sc_fran_desc",
    "category": "sc_cat_desc",
    "brand": "sc_brnd_desc",
    "material_parent_cd": "matl_parnt_cd",
}
CUSTOMER_IN_HISTORY = {
    "ship_to_nm": "ship_to_cust_nm",
    "sold_to_nm": "sold_to_cust_nm",
    "key_cust_num": "key_cust_num",
    "key_cust_nm": "key_cust_nm",
    "cust_seg_cd": "cust_seg_cd",
    "geo_clus_cust_chnl_cd": "geo_clus_cust_chnl_cd",
}
SITE_IN_HISTORY = {"plnt_nm": "plnt_nm", "geo_ctry_nm": "geo_ctry_nm"}
NAMING_ATTRIBUTES = (*PRODUCT_IN_ORDER_BOOK, *CUSTOMER_IN_HISTORY, *SITE_IN_HISTORY)

# Additional product attributes. The history stores the channel status as "code-description".
_DETAILS_IN_HISTORY = {
    "dstn_chn_sts_cd": "substring_index(dstn_chn_sts_cd, '-', 1)",
    "status_label": "dstn_chn_sts_cd",
}
_DETAILS_IN_ORDER_BOOK = {
    "client_item_no": "client_item_no",
    "material_parent_desc": "matl_parnt_desc",
    "list_price": "list_price",
    "npi_ind": "npi_line_flag",
    "dstn_chn_sts_cd": "dstn_chn_sts_cd",
}


def _case_pack_sql(order_book: DataFrame) -> str:
    """Return SQL that infers eaches per case from a line's stock columns.

    Case quantities are rounded, so the largest is used to minimize the error.
    """
    columns = {name.lower() for name in order_book.columns}
    prefixes = sorted(
        name[:-3]
        for name in columns
        if name.endswith("_cs") and f"{name[:-3]}_ea" in columns
    )
    if not prefixes:
        return "NULL"
    candidates = map(
        "if(`{0}_cs` > 0 AND `{0}_ea` > 0, array(`{0}_cs`, `{0}_ea` / `{0}_cs`), NULL)".format,
        prefixes,
    )
    return f"try_cast(rint(array_max(array({', '.join(candidates)}))[1]) AS BIGINT)"


def _extract_attribute_observations(
    lines: DataFrame,
    layout: Layout,
    key_col: str,
    date_col: str,
    attributes: Mapping[str, str],
) -> DataFrame:
    """Unpivot lines into the string values observed per ``member`` and ``attribute``, with ``last_seen`` dates."""
    attribute_exprs = (
        f"CAST({source} AS STRING) AS {name}" for name, source in attributes.items()
    )
    projected = lines.filter(f"{key_col} IS NOT NULL").selectExpr(
        f"{key_col} AS member", f"{date_col} AS seen", *attribute_exprs
    )
    combinations = projected.groupBy("member", *attributes).agg(
        expr("max(seen) AS last_seen")
    )
    unpivoted = combinations.unpivot(
        ["member", "last_seen"], list(attributes), "attribute", "value"
    )
    return unpivoted.withColumn("table_name", lit(layout.name))


def get_latest_attribute_values(history: DataFrame, order_book: DataFrame) -> DataFrame:
    """Return the latest non-null ``value`` and ``distinct_values`` per ``table_name``, ``member`` and ``attribute``.

    Recency is based on the order date, with null dates treated as oldest. Ties are broken by the smallest value.
    """
    order_date_col = "ordr_matl_alloc_dt"
    order_book_attributes = (
        PRODUCT_IN_ORDER_BOOK
        | _DETAILS_IN_ORDER_BOOK
        | {"case_pack_size": _case_pack_sql(order_book)}
    )
    observations = [
        _extract_attribute_observations(
            history,
            DIM_PRODUCT,
            "material",
            order_date_col,
            PRODUCT_IN_HISTORY | _DETAILS_IN_HISTORY,
        ),
        _extract_attribute_observations(
            order_book, DIM_PRODUCT, "material", "created_on", order_book_attributes
        ),
        _extract_attribute_observations(
            history,
            DIM_CUSTOMER,
            "ship_to_cust_num",
            order_date_col,
            CUSTOMER_IN_HISTORY,
        ),
        _extract_attribute_observations(
            history, DIM_LOCATION, "plnt_cd", order_date_col, SITE_IN_HISTORY
        ),
    ]
    group_cols = ("table_name", "member", "attribute")
    distinct_values = (
        union_all(observations)
        .groupBy(*group_cols, "value")
        .agg(expr("max(last_seen) AS last_seen"))
    )
    sort_key_sql = "struct(last_seen IS NULL, -unix_date(last_seen), value)"
    return distinct_values.groupBy(*group_cols).agg(
        expr(f"min_by(value, nvl2(value, {sort_key_sql}, NULL)) AS value"),
        expr("count(value) AS distinct_values"),
    )


def build_dimension_tables(latest_values: DataFrame) -> dict[str, DataFrame]:
    """Build the three dimension tables, in their declared schemas, from the output of ``get_latest_attribute_values``.

    Unobserved attributes are null. Every site is marked as a distribution centre, since lines were shipped from it.
    """
    status_desc_sql = (
        "if(startswith(shown.status_label, shown.dstn_chn_sts_cd || '-'),"
        " substring(shown.status_label, length(shown.dstn_chn_sts_cd) + 2), NULL)"
    )

    def build_dimension(layout: Layout, **overrides: str) -> DataFrame:
        by_member = latest_values.filter(col("table_name") == layout.name).groupBy(
            "member"
        )
        attribute_maps = by_member.agg(
            expr("map_from_entries(collect_list(struct(attribute, value))) AS shown")
        )
        column_exprs = (
            {name: f"shown.{name}" for name in layout.columns}
            | {layout.columns[0]: "member"}
            | overrides
        )
        return attribute_maps.select(
            *(
                expr(column_exprs[name]).cast(data_type).alias(name)
                for name, data_type, _ in layout.fields
            )
        )

    return {
        DIM_PRODUCT.name: build_dimension(
            DIM_PRODUCT, dstn_chn_sts_desc=status_desc_sql
        ),
        DIM_CUSTOMER.name: build_dimension(DIM_CUSTOMER),
        DIM_LOCATION.name: build_dimension(
            DIM_LOCATION, is_distribution_center="true", lane_leads="NULL"
        ),
    }
