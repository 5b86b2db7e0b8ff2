"""Data-quality rule types and functions to evaluate them against a table.

Rules are SQL predicates. A row passes only if the predicate evaluates to true, so a null result is a violation.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from orderlens.functions.digests import quoted
from orderlens.operators.lookups import (
    broadcast_if_small,
    materialize_for_join,
    look_up,
)
from orderlens.sources.tables import create_small_df, union_all
from orderlens.sources.workspace import truncate_lineage

HAS_ROWS = "has_rows"


@dataclass(frozen=True)
class Rule:
    """A row-level check defined by a SQL predicate.

    The predicate may reference columns from ``lookups``, which maps each join key to a table that is unique on it.
    A rule with lookups must list in ``reads`` any other columns it uses from the checked table. Rules may share a
    lookup.
    """

    name: str
    condition: str
    lookups: Mapping[str, DataFrame] = field(default_factory=dict)
    reads: tuple[str, ...] = ()

    @property
    def broken(self) -> str:
        return f"({self.condition}) IS NOT TRUE"

    @property
    def lookup_columns(self) -> list[str]:
        return [*self.lookups, *self.reads]

    def only_where(self, predicate: str) -> "Rule":
        """Return a copy of this rule that applies only to rows matching ``predicate``; all other rows pass."""
        return replace(
            self, condition=f"({predicate}) IS NOT TRUE OR ({self.condition})"
        )


@dataclass(frozen=True)
class UniformWithinGroup:
    """A check that ``column`` is constant within each ``keys`` group, treating null as a distinct value.

    Every row of a non-uniform group counts as a violation.
    """

    name: str
    keys: tuple[str, ...]
    column: str


Check = Rule | UniformWithinGroup


def known(name: str, **ref_tables: DataFrame) -> Rule:
    """Build a referential integrity rule: each named column's values must exist in its reference table.

    The reference table's first column is the key and must be unique. Its other columns are available to rules that
    share the lookup.
    """
    lookups = {
        column: ref_df.withColumnRenamed(ref_df.columns[0], column).withColumn(
            f"{name}_{column}", lit(True)
        )
        for column, ref_df in ref_tables.items()
    }
    return Rule(
        name, " AND ".join(f"{name}_{column}" for column in ref_tables), lookups
    )


def in_order(name: str, *columns: str, tolerance: float = 0.0) -> Rule:
    """Build a rule that each column is less than or equal to the next, within ``tolerance``."""
    tolerance_sql = f" + {tolerance}D" if tolerance else ""
    return Rule(
        name,
        " AND ".join(
            f"{lower} <= {upper}{tolerance_sql}" for lower, upper in pairwise(columns)
        ),
    )


def close_to(name: str, left: str, right: str, tolerance: float) -> Rule:
    """Build a rule that two numeric expressions differ by less than ``tolerance``."""
    return Rule(name, f"abs(({left}) - ({right})) < {tolerance}D")


def if_and_only_if(name: str, left: str, right: str) -> Rule:
    """Build a rule that two predicates are both true or both false, treating null as false."""
    return Rule(name, f"(({left}) IS TRUE) = (({right}) IS TRUE)")


def one_of(name: str, column: str, values: Iterable[str]) -> Rule:
    literals = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return Rule(name, f"{column} IN ({', '.join(literals)})")


def in_range(name: str, column: str, low: float, high: float | None = None) -> Rule:
    """Build a rule that ``column`` is at least ``low`` and, if given, at most ``high``."""
    return Rule(
        name,
        f"{column} >= {low}" if high is None else f"{column} BETWEEN {low} AND {high}",
    )


def cases_match_eaches(
    name: str, cases_col: str, eaches_col: str, pack_sizes: DataFrame, tolerance: float
) -> Rule:
    """Build a rule that cases equal eaches divided by the material's ``case_pack_size`` in ``pack_sizes``."""
    rule = close_to(
        name, cases_col, f"try_divide({eaches_col}, case_pack_size)", tolerance
    )
    return replace(
        rule, lookups={"material": pack_sizes}, reads=(cases_col, eaches_col)
    )


def _joined_columns(df: DataFrame, join_key: str, lookup: DataFrame) -> list[str]:
    """Return the lookup's non-key columns if it is already joined to ``df``, otherwise an empty list."""
    value_cols = [name for name in lookup.columns if name != join_key]
    return value_cols if set(value_cols) <= set(df.columns) else []


def with_lookups(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    for rule in rules:
        for join_key, lookup in rule.lookups.items():
            if not _joined_columns(df, join_key, lookup):
                df = df.join(
                    broadcast_if_small(lookup) if rule.reads else lookup,
                    join_key,
                    "left",
                )
    return df


def count_violations(
    df: DataFrame, checks: Sequence[Check], with_rows_read: bool = False
) -> DataFrame:
    """Return ``check_name``, ``violations`` and ``passed`` for each check, plus a row for ``has_rows``.

    All rules share one scan, which is pre-aggregated by the lookup keys so that the joins process distinct keys rather
    than every row. Rules with ``reads`` need row-level values, so their lookups are joined before the aggregation.
    ``with_rows_read`` adds a ``rows_read`` column, set on the ``has_rows`` row to the row count from the same scan.
    """
    rules = [check for check in checks if isinstance(check, Rule)]
    key_rules = {rule.name: rule for rule in rules if rule.lookups and not rule.reads}
    joined = with_lookups(df, [rule for rule in rules if rule.reads])
    lookups = [pair for rule in key_rules.values() for pair in rule.lookups.items()]
    keys = dict.fromkeys(
        key
        for column, lookup in lookups
        for key in _joined_columns(joined, column, lookup) or [column]
    )
    counts_by_key = joined.groupBy(*keys).agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"count_if({rule.broken}) AS {rule.name}")
            for rule in rules
            if rule.name not in key_rules
        ),
    )
    total_exprs = {HAS_ROWS: "if(sum(row_count) > 0, 0, 1)"} | {
        rule.name: (
            f"sum(row_count) FILTER (WHERE {rule.broken})"
            if rule.name in key_rules
            else f"sum({rule.name})"
        )
        for rule in rules
    }
    map_entries = ", ".join(
        f"'{name}', coalesce({expr}, 0L)" for name, expr in total_exprs.items()
    )
    totals = with_lookups(counts_by_key, rules).selectExpr(
        f"map({map_entries}) AS totals"
    )
    outcome_dfs = [totals.selectExpr("explode(totals) AS (check_name, violations)")]
    outcome_dfs += [
        _count_uniformity_violations(df, check)
        for check in checks
        if isinstance(check, UniformWithinGroup)
    ]
    outcomes = union_all(outcome_dfs).withColumn("passed", F.expr("violations = 0"))
    if not with_rows_read:
        return outcomes
    # Sum before the lookup joins, where a duplicate lookup key would double-count rows.
    row_count = counts_by_key.agg(zeroifnull(F.sum("row_count"))).scalar()
    return outcomes.withColumn(
        "rows_read", when(col("check_name") == HAS_ROWS, row_count)
    )


class CheckedWrite(NamedTuple):
    stored: DataFrame
    row_count: int
    outcomes: DataFrame


def write_and_count_violations(
    df: DataFrame,
    checks: Sequence[Check],
    write: Callable[[DataFrame], DataFrame],
    with_rows_read: bool = False,
) -> CheckedWrite:
    """Write ``df`` and return the stored table, its row count and the same results as ``count_violations``.

    ``write`` must return a DataFrame that reads the written table. Row-level violations are collected as observed
    metrics in the write stage, where Spark counts each partition once even if its task is retried. Only key-based
    checks run against the stored table, and they read only the columns they need.
    """
    row_rules = {
        check.name: check
        for check in checks
        if isinstance(check, Rule) and (check.reads or not check.lookups)
    }
    group_checks = [check for check in checks if isinstance(check, UniformWithinGroup)]
    observation = Observation()
    exprs = [
        F.expr(f"count_if({rule.broken}) AS {name}") for name, rule in row_rules.items()
    ]
    exprs += [
        F.expr(f"min({check.column}) <=> max({check.column}) AS {check.name}_is_flag")
        for check in group_checks
    ]
    observed_df = with_lookups(df, row_rules.values()).observe(
        observation, F.expr("count(*) AS row_count"), *exprs
    )
    stored_df = write(observed_df.select(*map(quoted, df.columns)))
    metrics = observation.get
    flag_checks = [check for check in group_checks if metrics[f"{check.name}_is_flag"]]
    key_checks = [
        check
        for check in checks
        if check.name not in row_rules and check not in flag_checks
    ]
    key_outcomes = count_violations(stored_df, key_checks, with_rows_read)
    schema = key_outcomes.drop("rows_read").schema
    outcomes = create_small_df(
        df.sparkSession,
        [(name, metrics[name], not metrics[name]) for name in row_rules],
        schema,
    )
    outcomes = union_all(
        [
            *(
                _count_flag_uniformity_violations(stored_df, check)
                for check in flag_checks
            ),
            outcomes.coalesce(1),
        ]
    )
    return CheckedWrite(
        stored_df,
        metrics["row_count"],
        key_outcomes.unionByName(outcomes, allowMissingColumns=True),
    )


def _count_flag_uniformity_violations(
    df: DataFrame, check: UniformWithinGroup
) -> DataFrame:
    """Count uniformity violations in a flag column (at most one distinct non-null value) without shuffling by value."""
    mixed_rows = F.expr(
        f"if(count({check.column}) IN (0, count(*)), 0, count(*)) AS mixed_rows"
    )
    groups = df.groupBy(*check.keys).agg(mixed_rows)
    outcome = groups.agg(
        lit(check.name).alias("check_name"),
        F.expr("coalesce(sum(mixed_rows), 0) AS violations"),
    )
    return outcome.withColumn("passed", F.expr("violations = 0"))


def _count_uniformity_violations(df: DataFrame, check: UniformWithinGroup) -> DataFrame:
    value_counts = df.groupBy(*check.keys, check.column).agg(
        F.expr("count(*) AS row_count")
    )
    groups = value_counts.groupBy(*check.keys).agg(
        F.expr("if(count(*) > 1, sum(row_count), 0) AS mixed_rows")
    )
    return groups.agg(
        lit(check.name).alias("check_name"),
        F.expr("coalesce(sum(mixed_rows), 0) AS violations"),
    )


def flag_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``broken_count`` and ``broken_checks``, the sorted, comma-separated names of the rules each row violates.

    One column-pruned scan finds the distinct keys for all lookups. Only the invalid keys (normally few) are joined
    back to the full-width table.
    """
    keys = truncate_lineage(
        df.select(
            *{column: None for rule in rules for column in rule.lookup_columns}
        ).distinct()
    )
    flagged_df = df
    violation_exprs = {rule.name: rule.broken for rule in rules}
    for rule in rules:
        if rule.lookups:
            join_key = struct(*rule.lookup_columns).alias("lookup_key")
            invalid_keys = with_lookups(
                keys.select(*rule.lookup_columns).distinct(), [rule]
            ).filter(rule.broken)
            invalid_keys = materialize_for_join(
                invalid_keys.select(join_key, F.expr(f"true AS breaks_{rule.name}"))
            )
            flagged_df = look_up(
                flagged_df.select("*", join_key), invalid_keys, ["lookup_key"]
            ).drop("lookup_key")
            violation_exprs[rule.name] = f"breaks_{rule.name} IS NOT NULL"
    count_sql = " + ".join(
        f"int({condition})" for condition in violation_exprs.values()
    )
    names_sql = ", ".join(
        f"if({violation_exprs[name]}, '{name}', NULL)"
        for name in sorted(violation_exprs)
    )
    violation_cols = F.expr(f"{count_sql} AS broken_count"), F.expr(
        f"concat_ws(',', {names_sql}) AS broken_checks"
    )
    return flagged_df.select(*df.columns, *violation_cols)
