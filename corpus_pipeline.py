"""Five-stage pipeline that turns raw documents into a plan of packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.llm.decontamination import find_contamination
from textmon.llm.documents import read_corpus_table
from textmon.llm.jaccard_join import JoinSettings, similarity_classes
from textmon.llm.line_dedup import deduplicate_lines
from textmon.llm.packing import plan_sequences
from textmon.llm.quality import WORD_PATTERN, QualityRules, apply_quality_rules
from textmon.llm.scratch import Scratch
from textmon.llm.tokens import Tokenizer
from textmon.sources.workspace import checkpoint


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents from blocked hosts or failing a quality rule, including null and empty texts."""
    return _unpack_passthrough_columns(
        apply_quality_rules(_pack_passthrough_columns(docs, "source")).filter("kept"),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop documents with too little text remaining.

    A document is dropped if its remaining text is too short for the quality rules, or is such a
    small fraction of the original that it was a near-duplicate of earlier documents. Documents with
    no lines removed are always kept, including null and empty ones. Duplicate rows count as one
    document and are kept or dropped together. ``n_chars`` is recomputed if present.
    """
    deduped_df = deduplicate_lines(
        _pack_passthrough_columns(docs, F.length("text").alias("chars_before"))
    )
    is_long_enough = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) >= QualityRules.min_words
    )
    has_enough_unique_text = F.length("text") > (1 - JoinSettings.threshold) * F.col(
        "chars_before"
    )
    should_keep = (F.col("n_removed_lines") == 0) | (
        has_enough_unique_text & is_long_enough
    )
    filtered_df = _unpack_passthrough_columns(deduped_df.filter(should_keep), docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the earliest document in each similarity class.

    Texts without words belong to no class and are always kept.
    """
    earliest_df = similarity_classes(_pack_passthrough_columns(docs)).filter("is_first")
    representatives_df = earliest_df.filter("class_size > 1").dropDuplicates(
        ["doc_id", "text"]
    )
    return _unpack_passthrough_columns(
        earliest_df.filter("class_size = 1").unionByName(representatives_df), docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item, or most of an entire item.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    contamination_df = find_contamination(
        _pack_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(
        contamination_df.filter("NOT contaminated AND containment = 0"), docs
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Empty texts are not assigned."""
    return plan_sequences(docs, Tokenizer(spark))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in STAGES:
            previous_df, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            scratch.discard(previous_df)
        return checkpoint(docs)


def _pack_passthrough_columns(
    docs: DataFrame, *required_cols: Column | str
) -> DataFrame:
    """Nest the non-text columns in a struct so an operator's output cannot overwrite them."""
    passthrough = F.struct("*").dropFields("text").alias("others")
    return docs.select("doc_id", "text", *required_cols, passthrough)


def _unpack_passthrough_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    passthrough = result_df["others"]
    return result_df.select(
        [
            name if name == "text" else passthrough[name].alias(name)
            for name in docs.columns
        ]
    )
