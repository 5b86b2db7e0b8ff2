"""Pretraining data pipeline: quality filtering, line and near-duplicate removal, decontamination, and tokenisation.

Each stage takes a session, the previous stage's output, and the corpus directory, which contains the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. Every
stage handles null ids and texts, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, struct, when

from orderlens.llm.columns import utf8_bytes
from orderlens.llm.corpus import read_corpus_table, repartition_to_cores
from orderlens.llm.decontamination import drop_contaminated
from orderlens.llm.line_dedup import LineIndex
from orderlens.llm.queries import (
    train_corpus_quality_model,
    load_multilingual_tokenizer,
)
from orderlens.llm.simhash import drop_near_duplicates
from orderlens.sources.folders import PathLike
from orderlens.sources.tables import resolve_output_folder, write_table
from orderlens.sources.workspace import scratch_folder


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: PathLike
) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is scored as empty."""
    return train_corpus_quality_model(spark, sf_dir).keep_good(
        repartition_to_cores(docs)
    )


def drop_common_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: PathLike
) -> DataFrame:
    """Remove lines that occur in ten or more distinct documents, then drop documents with blank or null text.

    Exact and near duplicates count as one document. Otherwise every line of a heavily duplicated document would be
    removed, and no intact copy would reach the next stage. ``n_chars`` is recomputed if present.
    """
    cleaned = LineIndex.empty(spark).insert(drop_near_duplicates(docs)).clean(docs)
    # Use explode instead of a filter, which would make Spark evaluate the cleaning expression twice.
    cleaned = cleaned.withColumn(
        "text", explode(when(col("text").rlike(r"\S"), array("text")))
    )
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: PathLike
) -> DataFrame:
    """Keep the first document of each SimHash near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: PathLike
) -> DataFrame:
    """Drop whole documents that overlap the benchmark, since the text around a question often contains its answer."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``token_ids`` and ``round_trip_ok`` (whether the ids decode to the text).

    Null text produces no tokens. Existing columns with those three names are overwritten; all others are preserved.
    """
    packed_df = docs.select(struct("*").alias("row"), "text")
    tokens = load_multilingual_tokenizer().encode(
        packed_df, ["n_tokens", "token_ids", "decoded"]
    )
    row = (
        col("row")
        .withField("n_tokens", col("n_tokens"))
        .withField("token_ids", col("token_ids"))
    )
    row = row.withField("round_trip_ok", col("decoded") == utf8_bytes()).dropFields(
        "text"
    )
    return tokens.select(row.alias("row")).select("row.*")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(
    spark: SparkSession, sf_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Run all stages on the corpus documents, write the result to the ``tokens`` table, and return it.

    Each stage's output is written to shared storage and read back, so an executor failure recomputes at most one
    stage's tasks. The intermediate tables are deleted at the end.
    """
    output_path = resolve_output_folder(spark, sf_dir, output_dir, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_folder(spark, "corpus-stages") as scratch_dir:
        for name, stage in cleaning_stages:
            docs = write_table(stage(spark, docs, sf_dir), scratch_dir, name)
        return write_table(last_stage(spark, docs, sf_dir), output_path, "tokens")
