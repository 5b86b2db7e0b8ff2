"""Assign unique display names: in key order, each row gets the first unused name of ``X``, ``X 2``, ``X 3``, ...

The rule looks sequential, but names collide in only two ways. Duplicates are ranked by key, so the i-th row named
``X`` would get suffix i. In addition, the first row whose original name is ``X 5`` *claims* a suffix in the sequence
for ``X``. Each claim makes exactly one name skip a number: if the claiming row comes first, ``X`` skips 5; if a row
named ``X`` reaches 5 first, ``X 5`` skips its own unsuffixed form. A row's suffix is its rank (the ``turn`` column)
plus its name's skips up to that rank. Both are running totals that never collect a frequent name into a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, regexp_extract, zeroifnull

from orderlens.functions.arrays import scan_array
from orderlens.operators.ranking import range_bucket_id, add_running_total
from orderlens.sources.workspace import Stage, truncate_lineage, staging

# Matches a base name, a space and a numeric suffix of 2 or more, without leading zeros.
_NUMBERED_NAME_PATTERN = r"(?s)\A(.*) ([2-9]|[1-9][0-9]{1,17})\z"

CHUNK_SIZE = 1_024


def assign_unique_names(
    df: DataFrame, key: str, name: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each row's ``key``, ``name`` and ``unique_name``. Keys must be unique, and null names stay null."""
    with staging(df.sparkSession, "names") as stage:
        names = stage(df.select(col(key).alias("key"), col(name).alias("name")))
        return truncate_lineage(
            _resolve_name_collisions(names, chunk_size, stage)
        ).toDF(key, name, "unique_name")


def _resolve_name_collisions(
    names: DataFrame, chunk_size: int, stage: Stage
) -> DataFrame:
    ranked = stage(_rank_name_holders(names.filter("name IS NOT NULL")))
    name_rows = ranked.filter("number IS NULL").selectExpr(
        "name", "turn", "key", "0L AS skips"
    )
    skips = _resolve_suffix_claims(
        ranked.filter("number IS NOT NULL"), chunk_size, stage
    )
    skips = skips.groupBy("name", "turn").agg(expr("count(*) AS skips"))

    events = name_rows.unionByName(skips, allowMissingColumns=True).withColumns(
        {"turn_range": expr(f"turn DIV {chunk_size}"), "is_holder": isnotnull("key")}
    )
    with_skip_totals = add_running_total(
        events,
        "skips",
        "skipped",
        by=["name"],
        blocks=["turn_range"],
        order=["turn", "is_holder"],
    )
    unique_name_sql = (
        "if(turn + skipped = 1, name, name || ' ' || (turn + skipped)) AS unique_name"
    )
    resolved = with_skip_totals.filter("is_holder").selectExpr(
        "key", "name", unique_name_sql
    )
    return resolved.unionByName(names.filter("name IS NULL"), allowMissingColumns=True)


def _rank_name_holders(names: DataFrame) -> DataFrame:
    """Rank the rows of each name by key as ``turn``, and add a row for each claim on a suffix ``number``.

    A claim's ``turn`` is the number of rows with its base name that precede it.
    """
    claims = (
        names.filter(col("name").rlike(_NUMBERED_NAME_PATTERN))
        .groupBy("name")
        .agg(expr("min(key) AS key"))
        .select(
            "key",
            regexp_extract("name", _NUMBERED_NAME_PATTERN, 1).alias("name"),
            regexp_extract("name", _NUMBERED_NAME_PATTERN, 2)
            .try_cast("bigint")
            .alias("number"),
        )
    )
    names_and_claims = names.unionByName(claims, allowMissingColumns=True).withColumns(
        {
            "turns": expr("if(number IS NULL, 1, 0)"),
            "key_range": range_bucket_id(names, "key"),
        }
    )
    names_and_claims = add_running_total(
        names_and_claims,
        "turns",
        "turn",
        by=["name"],
        blocks=["key_range"],
        order=["key"],
    )
    return names_and_claims.select("name", "key", "number", "turn")


def _resolve_suffix_claims(
    claims: DataFrame, chunk_size: int, stage: Stage
) -> DataFrame:
    """Return one row per claim, with the ``name`` that must skip a suffix and the rank (``turn``) at which it does.

    Claims are resolved in chunks of consecutive suffixes. Each chunk needs its name's prior skip count, which depends
    on earlier chunks and on the name's own base name. The dependency is acyclic, so fixed-point iteration converges
    to the exact result. It takes one pass unless suffixed names are themselves suffixed again.
    """
    chunks = claims.groupBy("name", expr(f"number DIV {chunk_size} AS chunk")).agg(
        expr("sort_array(collect_list(struct(number, turn))) AS claims"),
        expr("0L AS skipped_before"),
    )
    preceding_window = (
        Window.partitionBy("name")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    while True:
        skips = _find_skipped_suffixes(chunks)
        skip_counts = (
            skips.unionByName(chunks.select("name", "chunk"), allowMissingColumns=True)
            .groupBy("name", "chunk")
            .agg(expr("count(turn) AS skips"))
            .select(
                "name",
                "chunk",
                zeroifnull(F.sum("skips").over(preceding_window)).alias("recounted"),
            )
        )
        updated_chunks = stage(chunks.join(skip_counts, ["name", "chunk"]))
        chunks = updated_chunks.selectExpr(
            "name", "chunk", "claims", "recounted AS skipped_before"
        )
        if updated_chunks.filter("recounted != skipped_before").isEmpty():
            return _find_skipped_suffixes(chunks)


def _find_skipped_suffixes(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's claims in order. A skip of the unsuffixed name goes in chunk -1 so that it sorts first."""

    def accumulate_skips(acc: Column, claim: Column) -> Column:
        return acc + (claim["number"] - acc > claim["turn"]).cast("bigint")

    with_skip_totals = chunks.withColumn(
        "skipped", scan_array("claims", col("skipped_before"), accumulate_skips)
    )
    exploded_claims = with_skip_totals.selectExpr(
        "name",
        "chunk",
        "inline(arrays_zip(claims, slice(skipped, 1, size(claims)))) AS (claim, skipped)",
    )
    skip_sql = """if(claim.number - skipped > claim.turn,
                 named_struct('name', name, 'chunk', chunk, 'turn', claim.number - skipped),
                 named_struct('name', name || ' ' || claim.number, 'chunk', -1L, 'turn', 1L)) AS skip"""
    return exploded_claims.selectExpr(skip_sql).select("skip.*")
