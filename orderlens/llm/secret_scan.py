"""Detect credentials in text using only Spark's built-in functions; no Python runs on the executors.

Three regexes match well-known credential formats. In addition, every long token is scored by two first-order
character Markov models, one for random strings and one for ordinary identifiers, and is reported if the
log-likelihood ratio classifies it as random. Scanning is a single projection with no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from orderlens.llm.corpus import bounded_sample
from orderlens.session import parallelism

# A value assigned to a credential-like name; reported only if it has at least MIN_ASSIGNED_LENGTH characters.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_STRING_PATTERN = "[0-9a-f]{16,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}"

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")
PATTERN_KINDS = SECRET_KINDS[:3]

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Interpolation weights for the character-level, class-level and uniform transition probabilities.
CHARACTER_SHARE = 0.93
CLASS_SHARE = 0.06
UNIFORM_SHARE = 0.01
MIN_LOG_RATIO = 0.3

SAMPLE_DOCUMENTS = 500
SAMPLE_BYTES = 2 << 20
RANDOM_TOKENS, RANDOM_TOKEN_LENGTH = 16_000, 24

# Words common in code and configuration identifiers, regardless of the language of the surrounding text.
IDENTIFIER_WORDS = """
    access account action active adapter address alias api application argument array attribute auth backend base
    binary block buffer build bytes cache call change channel check class client close code column command config
    connection content context copy count create current custom data date debug default delete device directory
    display document download element enable encoding entry environment error event exception execute export factory
    feature field file filter flag folder format frame from function get global graph group handler hash header host
    http image import index info input instance integer interface internal item join json key label length library
    limit link list load local log manager map max member memory message method model module name network node null
    number object offset open option order output package page parameter parent parse path policy process profile
    project property proxy query queue range read record register remove request resource response result row schema
    search security server service session set size socket source stack start state storage stream string support
    switch symbol sync system table target task template test text thread time type unknown update url user utils
    value verify version view warning width window with worker wrapper write zone
""".split()

# SQL expressions that format a two-word phrase as an identifier in various naming conventions.
IDENTIFIER_STYLES = (
    "replace(phrase, ' ', '')",
    "replace(phrase, ' ', '_')",
    "replace(phrase, ' ', '-')",
    "replace(phrase, ' ', '/')",
    "replace(initcap(phrase), ' ', '')",
    "replace(upper(phrase), ' ', '_')",
    "concat(replace(phrase, ' ', '_'), '_', crc32(phrase) % 2100)",
    "concat(replace(phrase, ' ', '/'), '/', crc32(phrase) % 2100, '-', crc32(phrase) % 13)",
)

# Character sets used in secret keys.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters + string.digits,
    string.ascii_letters,
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly or inside a loop."""
    return transform(array(value), body)[0]


def _prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array in O(log n) rounds, doubling the stride each round."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        rounds = sequence(lit(0), length(F.bin(size(values))) - 1)
        return aggregate(
            transform(rounds, lambda exponent: F.pow(2, exponent).cast("int")),
            values,
            add_shifted,
        )

    return _let(numbers.cast("array<int>"), scan)


def _find_match_spans(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the code point spans of the leftmost non-overlapping matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def describe_match(match: Column) -> Column:
        return struct(
            length(match).alias("length"),
            (predicate(match) if predicate else lit(True)).alias("counts"),
        )

    def build_span(match: Column, end: Column) -> Column:
        start = end - match["length"]
        order = lit(SECRET_KINDS.index(kind))
        return when(
            match["counts"],
            struct(start.alias("start"), order.alias("order"), end.alias("end")),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + match["length"])
        )
        spans = array_compact(zip_with(matches, ends, build_span))
        return when(array_contains(matches["counts"], True), spans).otherwise(array())

    return _let(
        transform(regexp_extract_all(text, lit(pattern), 0), describe_match),
        locate_matches,
    )


def _transition_ids(token: Column) -> Column:
    """Return the character bigram ids of a token that contains only ``ALPHABET`` characters."""

    def encode_bigrams(char_ids: Column) -> Column:
        prev_ids, next_ids = (
            F.slice(char_ids, start, size(char_ids) - 1) for start in (1, 2)
        )
        return zip_with(
            prev_ids,
            next_ids,
            lambda prev_id, next_id: prev_id * len(ALPHABET) + next_id,
        )

    return _let(
        transform(split(token, ""), lambda char: position(char, lit(ALPHABET)) - 1),
        encode_bigrams,
    )


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random string vs. ordinary identifier) for each character transition, in nats."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition for a token of two or more ``ALPHABET`` characters."""
        lookup = split(
            lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        total = aggregate(
            _transition_ids(token),
            lit(0.0),
            lambda acc, bigram_id: acc + get(lookup, bigram_id),
        )
        return total / (length(token) - 1)

    def scan(self, docs: DataFrame, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
        """Add ``secrets``, an array of all findings (``kind``, ``start``, ``end``) in ``text``, ordered by start.

        Spans are zero-based, end-exclusive code point ranges covering the full match. Kinds are detected independently
        and may overlap, but a token that fully matches the access key or hex pattern is not reported as ``random``.
        A null text has no findings, and rows are scanned independently.
        """

        def has_long_value(match: Column) -> Column:
            return (
                length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
                >= MIN_ASSIGNED_LENGTH
            )

        def is_random(token: Column) -> Column:
            return ~token.rlike(f"^(?:{ACCESS_KEY_PATTERN}|{HEX_STRING_PATTERN})$") & (
                self.log_ratio(token) >= min_log_ratio
            )

        def to_finding(span: Column) -> Column:
            kind = lit(list(SECRET_KINDS))[span["order"]]
            return struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        text = coalesce(col("text"), lit(""))
        spans = concat(
            _find_match_spans(text, ASSIGNMENT_PATTERN, "assign", has_long_value),
            _find_match_spans(text, ACCESS_KEY_PATTERN, "access"),
            _find_match_spans(text, HEX_STRING_PATTERN, "hex"),
            _find_match_spans(text, LONG_TOKEN_PATTERN, "random", is_random),
        )
        return docs.withColumn("secrets", transform(sort_array(spans), to_finding))


def _transition_probabilities(counts: Counter[tuple[str, str]]) -> list[float]:
    """Estimate transition probabilities, smoothed by character class for unseen bigrams (e.g. in other languages)."""
    char_to_class = {char: members for members in CHARACTER_CLASSES for char in members}
    class_counts = Counter()
    for (prev, curr), count in counts.items():
        class_counts[char_to_class[prev], char_to_class[curr]] += count

    probabilities = []
    for prev in ALPHABET:
        total = sum(counts[prev, curr] for curr in ALPHABET)
        class_total = sum(
            class_counts[char_to_class[prev], members] for members in CHARACTER_CLASSES
        ) + len(ALPHABET)
        for curr in ALPHABET:
            class_prob = (
                class_counts[char_to_class[prev], char_to_class[curr]]
                / len(char_to_class[curr])
                + 1
            ) / class_total
            char_prob = (counts[prev, curr] + class_prob) / (total + 1)
            probabilities.append(
                CHARACTER_SHARE * char_prob
                + CLASS_SHARE * class_prob
                + UNIFORM_SHARE / len(ALPHABET)
            )
    return probabilities


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train a fixed-size model from the character transition counts of all ``samples`` (token, is_random).

    Rows with a null are ignored, and characters outside the alphabet act as delimiters. Raises ``ValueError`` if
    either class is missing, since the resulting model would detect nothing.
    """
    runs = regexp_extract_all("token", lit(f"[{ALPHABET}]{{2,}}"), 0)
    tokens = samples.select(
        col("is_random").cast("boolean"), explode(runs).alias("run")
    ).dropna()
    bigrams = tokens.select(
        "is_random", explode(_transition_ids(col("run"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram_id, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][
            ALPHABET[bigram_id // len(ALPHABET)], ALPHABET[bigram_id % len(ALPHABET)]
        ] = count
    if not all(counts.values()):
        raise ValueError("the samples must hold both random and ordinary tokens")
    random_probs, ordinary_probs = (
        _transition_probabilities(counts[label]) for label in (True, False)
    )
    return SecretModel(
        tuple(
            math.log(a / b) for a, b in zip(random_probs, ordinary_probs, strict=True)
        )
    )


def _generate_random_tokens(spark: SparkSession) -> DataFrame:
    """Generate deterministic pseudorandom tokens, sampling uniformly from each key alphabet in round-robin order."""
    alphabet = lit(list(KEY_ALPHABETS))[(col("id") % len(KEY_ALPHABETS)).cast("int")]
    char_expr = (
        "substring(alphabet, int(pmod(xxhash64(id, place), length(alphabet))) + 1, 1)"
    )
    ids = spark.range(RANDOM_TOKENS)
    token_expr = f"array_join(transform(sequence(1, {RANDOM_TOKEN_LENGTH}), place -> {char_expr}), '')"
    return ids.withColumn("alphabet", alphabet).selectExpr(
        f"{token_expr} AS token", "true AS is_random"
    )


def build_training_samples(
    docs: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Generate training samples (token, is_random) for an unlabelled corpus.

    Negative examples are word pairs formatted as identifiers: all pairs of ``IDENTIFIER_WORDS``, plus pairs from a
    bounded sample of ``docs`` to cover the corpus's languages. Positive examples are random strings generated
    independently of the corpus. Both classes are therefore present even if it is empty or uses a non-Latin script.
    """
    spark = docs.sparkSession
    sample = bounded_sample(docs, docs.select("doc_id"), max_documents, max_bytes)
    word_pairs = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z]{2,24} [a-z]{2,24}(?![^\s,.])"), 0
    )
    corpus_phrases = sample.repartition(parallelism(spark)).select(
        explode(word_pairs).alias("phrase")
    )
    words = f"split('{' '.join(IDENTIFIER_WORDS)}', ' ')"
    n_words = len(IDENTIFIER_WORDS)
    pair_ids = spark.range(n_words**2)
    code_phrases = pair_ids.selectExpr(
        f"{words}[int(id DIV {n_words})] || ' ' || {words}[int(id % {n_words})] AS phrase"
    )
    identifier_expr = f"elt(1 + pmod(hash(phrase), {len(IDENTIFIER_STYLES)}), {', '.join(IDENTIFIER_STYLES)})"
    return (
        corpus_phrases.union(code_phrases)
        .selectExpr(f"{identifier_expr} AS token", "false AS is_random")
        .union(_generate_random_tokens(spark))
    )
