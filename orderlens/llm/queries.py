"""Reports that each run one operator, with its production settings, over a full table in a corpus folder.

They return digests instead of texts, so that two runs or two implementations can be compared cheaply.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from orderlens.llm.bpe import Tokenizer, read_ranks
from orderlens.llm.columns import join_skewed
from orderlens.llm.corpus import read_corpus_table, repartition_to_cores
from orderlens.llm.decontamination import find_contamination
from orderlens.llm.importance import importance_resample
from orderlens.llm.language_id import train_language_model
from orderlens.llm.line_dedup import LineIndex
from orderlens.llm.packing import CAPACITY, pack
from orderlens.llm.quality import THRESHOLD, QualityModel, train_quality_model
from orderlens.llm.secret_scan import (
    PATTERN_KINDS,
    build_training_samples,
    train_secret_model,
)
from orderlens.llm.simhash import near_duplicate_groups
from orderlens.llm.substring_dedup import remove_duplicate_substrings
from orderlens.llm.token_pieces import read_tokenizer_definition, tokenize_into_pieces
from orderlens.llm.top_k import quantize, top_k_inner_products
from orderlens.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from orderlens.llm.vector_codes import quantize_embedding, train_codebooks
from orderlens.sources.folders import PathLike, join
from orderlens.sources.workspace import truncate_lineage

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Predicates for each classifier's holdout set, which is excluded from training and used to measure accuracy.
QUALITY_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 <=> 0"
LANGUAGE_HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 <=> 2"

QUERY_SAMPLE_INTERVAL = 100


def _read_documents(spark: SparkSession, folder: PathLike) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _sha256(column: Column | str, name: str) -> Column:
    return sha2(column, 256).alias(name)


def _count(column: Column | str, name: str) -> Column:
    return size(column).cast("long").alias(name)


def _tokenizer_path(tokenizer_dir: PathLike | None, name: str) -> str:
    return join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_multilingual_tokenizer(tokenizer_dir: PathLike | None = None) -> Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    return Tokenizer(read_ranks(_tokenizer_path(tokenizer_dir, VOCABULARY_FILE)))


def train_corpus_quality_model(spark: SparkSession, folder: PathLike) -> QualityModel:
    """Train the quality model on the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(~expr(QUALITY_HELD_OUT))
    return train_quality_model(_read_documents(spark, folder), labels)


def token_round_trip(
    spark: SparkSession, folder: PathLike, tokenizer_dir: PathLike | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = repartition_to_cores(_read_documents(spark, folder))
    tokens = load_multilingual_tokenizer(tokenizer_dir).encode(
        docs, ["n_tokens", "packed_ids", "decoded"]
    )
    digests = _sha256("packed_ids", "ids_sha256"), _sha256("decoded", "decoded_sha256")
    return tokens.select("doc_id", "n_tokens", *digests)


def benchmark_overlap(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarize the matching items."""
    overlap = find_contamination(
        repartition_to_cores(_read_documents(spark, folder)),
        read_corpus_table(spark, folder, "benchmark"),
    )
    item_columns = _count("item_ids", "n_items"), _sha256(
        array_join("item_ids", ","), "items_sha256"
    )
    return overlap.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def url_verdicts(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule, if any."""
    classified = classify_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = train_corpus_quality_model(spark, folder).score(
        repartition_to_cores(_read_documents(spark, folder))
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", expr(QUALITY_HELD_OUT).alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each document's predicted language, its probability and the holdout flag."""
    docs = repartition_to_cores(_read_documents(spark, folder)).withColumn(
        "held_out", expr(LANGUAGE_HELD_OUT)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def common_line_removal(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a digest of the cleaned text."""
    docs = repartition_to_cores(_read_documents(spark, folder))
    marked = LineIndex.empty(spark).insert(docs).mark(docs)
    return marked.select(
        "doc_id",
        "n_lines",
        _count("dropped_lines", "n_dropped"),
        _sha256("kept", "kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(repartition_to_cores(_read_documents(spark, folder)))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(
    spark: SparkSession, folder: PathLike, samples: DataFrame | None = None
) -> DataFrame:
    """Report suspected credentials per document: counts and a digest of the regex matches, plus all spans.

    The Markov models are trained on ``samples`` (token, is_random), which default to generated training samples.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = _read_documents(spark, folder)
    scanned = train_secret_model(
        build_training_samples(docs) if samples is None else samples
    ).scan(repartition_to_cores(docs))
    return scanned.select(
        "doc_id",
        *(_count(filter_by_kind(kind), f"n_{kind}") for kind in PATTERN_KINDS),
        _sha256(format_spans(filter_by_kind(*PATTERN_KINDS)), "base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_substring_removal(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return byte counts and a digest of each cleaned text."""
    deduplicated = remove_duplicate_substrings(_read_documents(spark, folder))
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    sizes = (length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed")
    return deduplicated.select(
        "doc_id", *sizes, _count("removed", "n_spans"), _sha256("kept", "kept_sha256")
    )


def best_inner_products(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, by inner product after quantization."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k_inner_products(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def benchmark_like_draw(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 25% sample."""
    resampled = importance_resample(
        repartition_to_cores(_read_documents(spark, folder)),
        read_corpus_table(spark, folder, "benchmark"),
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def packed_pieces(
    spark: SparkSession, folder: PathLike, tokenizer_dir: PathLike | None = None
) -> DataFrame:
    """Return each document piece's position in the 1,024-token training sequences, with a checksum of its ids."""
    definition = read_tokenizer_definition(
        _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER_FILE)
    )
    pieces = tokenize_into_pieces(
        repartition_to_cores(_read_documents(spark, folder)),
        definition,
        CAPACITY,
        END_OF_DOCUMENT_ID,
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CAPACITY)


def embedding_codes(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each embedding's 16-byte code and quantization error, its label's total error, and a codebook digest."""
    embeddings = repartition_to_cores(read_corpus_table(spark, folder, "embeddings"))
    vectors = embeddings.select(
        "vec_id", "label", quantize_embedding(col("embedding")).alias("vector")
    )
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct to make the join null-safe.
    encoded = truncate_lineage(
        codebooks.encode(vectors).select(
            "vec_id", "code", "error", struct("label").alias("label")
        )
    )
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return join_skewed(encoded, label_errors, "label", spread_by="vec_id").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )
