"""Classify pages by URL using explicit rules, falling back to a weighted vocabulary when no rule matches.

The rules table can be any size and is joined on host suffixes using built-in Spark functions. A small table is
broadcast to avoid a shuffle; otherwise skewed hosts are salted. Only URLs that match no rule go through a single
Aho-Corasick pass, which finds all terms regardless of vocabulary size.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    size,
    split,
    startswith,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderlens.llm.columns import (
    BROADCAST_BYTES,
    ascii_lower,
    temp_column_name,
    with_struct_fields,
)
from orderlens.operators.lookups import (
    decoded_bytes,
    join_salted,
    materialize_with_metrics,
)
from orderlens.sources.tables import create_small_df

ALLOW, BLOCK = "allow", "block"
FINDINGS_SCHEMA = "strict_terms array<string>, soft_terms array<string>, soft_weight double, verdict string"

# Captures the host and path of a URL.
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Any one of these terms is enough to flag an adult, gambling, drug-selling or piracy site.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "milf",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are common on such sites, ad networks and link farms but also have legitimate uses, grouped by weight.
SOFT_TERMS = {
    1.5: (
        "adult",
        "bet",
        "bets",
        "betting",
        "escort",
        "jackpot",
        "nude",
        "payday",
        "pills",
        "sex",
        "slots",
        "spam",
    ),
    1.0: (
        "ads",
        "bonus",
        "cheap",
        "crack",
        "dating",
        "loans",
        "pharmacy",
        "poker",
        "replica",
        "torrent",
        "track",
    ),
    0.5: (
        "buy",
        "cash",
        "click",
        "deal",
        "farm",
        "free",
        "girls",
        "hot",
        "live",
        "prize",
        "promo",
        "win",
        "x",
    ),
}


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms and thresholds.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(
        default_factory=lambda: {
            term: weight for weight, terms in SOFT_TERMS.items() for term in terms
        }
    )
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


def read_vocabulary(
    terms_df: DataFrame, max_bytes: int = BROADCAST_BYTES, **thresholds: float
) -> Vocabulary:
    """Build a vocabulary from ``term``, ``is_strict`` and ``weight``. Duplicate terms use their most restrictive row.

    Every task builds the automaton, so a table whose measured size exceeds ``max_bytes`` raises ``ValueError``.
    """
    by_term = terms_df.where("term != ''").groupBy(lower("term").alias("term"))
    deduped_df = by_term.agg(
        expr("bool_or(is_strict) AS is_strict"), expr("double(max(weight)) AS weight")
    )
    if decoded_bytes(deduped_df) > max_bytes:
        raise ValueError(
            f"the terms take over {max_bytes} bytes; list whole sites as rules, or raise max_bytes"
        )
    rows = deduped_df.collect()
    soft_weights = {
        term: weight
        for term, is_strict, weight in rows
        if weight is not None and not is_strict
    }
    return Vocabulary(
        [term for term, is_strict, _ in rows if is_strict], soft_weights, **thresholds
    )


class _UrlClassifier:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._terms = ahocorasick.Automaton()
        for term, weight in {
            **vocabulary.soft,
            **dict.fromkeys(vocabulary.strict, math.inf),
        }.items():
            self._terms.add_word(term.lower(), (term.lower(), weight))
        self._terms.make_automaton()

    def _whole_terms(self, url: str) -> dict[str, float]:
        text = f" {unquote(url).lower()} "
        matches = self._terms.iter(text) if len(self._terms) else ()
        return {
            term: weight
            for end, (term, weight) in matches
            if not text[end - len(term)].isalpha()
            and not text[end + 1 : end + 2].isalpha()
        }

    def judge(self, url: str) -> tuple:
        terms = self._whole_terms(url) if url else {}
        strict = sorted(term for term, weight in terms.items() if weight == math.inf)
        soft = sorted(terms.keys() - strict)
        weight = math.fsum(terms[term] for term in soft)
        meets_thresholds = (
            len(soft) >= self._vocabulary.min_soft_terms
            and weight >= self._vocabulary.min_soft_weight
        )
        return strict, soft, weight, BLOCK if strict or meets_thresholds else ALLOW


def _with_longest_matching_rule(
    pages_df: DataFrame, rules_df: DataFrame, name: str
) -> DataFrame:
    """Add struct column ``name`` with the longest ``rule`` matching ``host`` and ``path``, and its ``verdict``.

    This runs one join per distinct host depth (number of domain labels) in the rules.
    """
    suffix_col = temp_column_name()
    rules_col = temp_column_name()
    valid_df = rules_df.select(
        ascii_lower(col("host")).alias("host"), "path", "verdict"
    ).dropna(subset=["host", "path"])
    precedence = f"length(host || path) AS length, verdict = '{BLOCK}' AS blocks"
    rule_struct = f"struct({precedence}, host || path AS rule, verdict, path)"
    rules_by_host, metrics = materialize_with_metrics(
        valid_df.groupBy(col("host").alias(suffix_col)).agg(
            expr(f"collect_set({rule_struct})").alias(rules_col)
        ),
        depths=collect_set(size(split(suffix_col, "[.]"))),
        malformed=count_if(
            exists(
                rules_col,
                lambda rule: ~rule["verdict"].isin(ALLOW, BLOCK).eqNullSafe(True),
            )
        ),
    )
    if metrics["malformed"]:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    pages_df = pages_df.withColumn(
        name, lit(None).cast(rules_by_host.rows.schema[rules_col].dataType.elementType)
    )
    best_match = array_max(
        F.filter(rules_col, lambda rule: startswith("path", rule["path"]))
    )
    for depth in sorted(metrics["depths"]):
        pages_df = pages_df.withColumn(suffix_col, substring_index("host", ".", -depth))
        pages_df = join_salted(
            pages_df,
            rules_by_host,
            [suffix_col],
            spread_by="url",
            max_bytes=BROADCAST_BYTES,
        )
        pages_df = pages_df.withColumn(name, greatest(name, best_match)).drop(
            suffix_col, rules_col
        )
    return pages_df


def classify_urls(
    pages_df: DataFrame,
    rules: DataFrame | Sequence[Rule] = (),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``strict_terms``, ``soft_terms``, ``soft_weight`` and ``verdict`` for ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; a null URL, or one without ``://``, has an empty host
    and path. The longest matching rule takes precedence, and block rules win ties. If no rule matches, the vocabulary
    applies. Terms match case-insensitively anywhere in the percent-decoded URL unless adjacent to a letter:
    ``casino777`` matches ``casino``, but ``essex`` does not match ``sex``. Each row is classified independently.

    ``rules`` may be a DataFrame of ``verdict``, ``host`` and ``path``; rules with a null host or path are ignored.
    Pages that match a rule have empty term lists.
    """
    vocabulary = vocabulary or Vocabulary()
    if not isinstance(rules, DataFrame):
        rules = create_small_df(
            pages_df.sparkSession, rules, "verdict string, host string, path string"
        ).coalesce(1)
    schema = StructType.fromDDL(FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = _UrlClassifier(vocabulary).judge
        for urls in batches:
            yield pa.array(list(map(classify, urls.to_pylist())), arrow_type)

    url = coalesce(make_valid_utf8("url"), lit(""))
    match_col = temp_column_name()
    host, path = (regexp_extract(url, HOST_PATH_PATTERN, group) for group in (1, 2))
    with_rule_df = _with_longest_matching_rule(
        pages_df.withColumns({"host": ascii_lower(host), "path": path}),
        rules,
        match_col,
    )
    classified_df = with_struct_fields(
        with_rule_df,
        classify_batches(when(isnull(match_col), url).otherwise("")),
        schema.names,
    )
    result_columns = {
        "rule": col(match_col)["rule"],
        "verdict": coalesce(col(match_col)["verdict"], "verdict"),
    }
    return classified_df.withColumns(result_columns).drop(match_col)
