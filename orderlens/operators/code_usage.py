"""Compare the reference code lists with the codes and descriptions found in the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from orderlens.functions import codes
from orderlens.sources.tables import Tables, create_small_df, union_all

DOMAINS = {
    "order_type": codes.ORDER_TYPES,
    "cancel": codes.CANCELLATION_REASONS,
    "cut": codes.CUT_REASONS,
    "reject": codes.REJECTION_REASONS,
    "delivery_block": codes.DELIVERY_BLOCKS,
    "billing_block": codes.BILLING_BLOCKS,
    "credit_block": codes.CREDIT_BLOCKS,
    "allocation": codes.ALLOCATION_REASONS,
}

# Each table's coded columns, as (domain, code column, description column).
CODED_COLUMNS = {
    "historical": (
        ("order_type", "ordr_type_cd", "ordr_type_desc"),
        ("cancel", "cancelled_rsn_cd", "cancelled_rsn_desc"),
        ("cut", "cut_rsn_prim_cd", "cut_rsn_prim_desc"),
        ("cut", "cut_rsn_seco_cd", "cut_rsn_seco_desc"),
        ("reject", "rjctn_rsn_prim_cd", "rjctn_rsn_prim_desc"),
        ("reject", "rjctn_rsn_seco_cd", "rjctn_rsn_seco_desc"),
        ("delivery_block", "delv_hdr_blk_cd", "delv_hdr_blk_desc"),
    ),
    "shipments": (
        ("reject", "rj", "rejection_description"),
        ("delivery_block", "delivery_block_cd", "delivery_block_desc"),
        ("billing_block", "billing_block_cd", "billing_block_desc"),
        ("credit_block", "credit_block_cd", "credit_block_desc"),
    ),
    "allocation": (("allocation", "kc", "kc_desc"),),
}


def _explode_codes(df: DataFrame, name: str) -> DataFrame:
    struct_exprs = (
        "struct('{}' AS domain, {} AS code, {} AS wording)".format(*spec)
        for spec in CODED_COLUMNS[name]
    )
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").filter(
        "code IS NOT NULL"
    )


def code_reference(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize usage per domain and code, whether listed or observed, scanning each ``CODED_COLUMNS`` table once."""
    entries = [
        (domain, *entry)
        for domain, code_list in DOMAINS.items()
        for entry in code_list.descriptions.items()
    ]
    reference_codes = create_small_df(
        spark, entries, "domain string, code string, description string"
    )
    observed_codes = union_all(
        _explode_codes(tables[name], name) for name in CODED_COLUMNS
    )
    usage_counts = observed_codes.groupBy("domain", "code", "wording").agg(
        expr("count(*) AS times")
    )
    return (
        usage_counts.join(reference_codes, ["domain", "code"], "full")
        .groupBy(
            "domain", "code", isnotnull("description").alias("listed"), "description"
        )
        .agg(
            expr("coalesce(sum(times), 0) AS uses"),
            expr("min(struct(-times, wording)) FILTER (WHERE wording IS NOT NULL)")[
                "wording"
            ].alias("usual_wording"),
            expr(
                "coalesce(sum(times) FILTER (WHERE NOT wording <=> description), 0) AS differing_uses"
            ),
        )
    )
