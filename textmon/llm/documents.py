"""Read corpus tables, build document keys and join results back to documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.operators.lookups import fits_broadcast
from textmon.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

KEY_FIELD = "key struct<doc_id: bigint, version: bigint>"
DOC_KEY_COLUMN = "own_key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def document_key(doc_id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a document's composite join and sort key. Unlike ``doc_id``, it is never null."""
    version = F.xxhash64(text_column).alias("version")
    return F.struct(F.col(doc_id_column).cast("bigint").alias("doc_id"), version)


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text`` to avoid column name collisions in downstream operators."""
    return docs_df.select(document_key().alias("key"), F.col("text").alias("text"))


def filter_by_membership(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` by the ``join_key`` values in the materialized ``lookup_df``."""
    return df.join(broadcast_if_small(lookup_df.select(join_key)), join_key, how)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size is small; otherwise let the join shuffle."""
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def join_results(
    docs_df: DataFrame, results_df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add ``columns`` to ``docs_df``, computed from ``doc.*``, ``found.*`` and ``DOC_KEY_COLUMN``.

    ``results_df`` (aliased as ``found``) must be materialized and have at most one row per ``key``.
    Its columns are null for unmatched documents. The key is computed before the join, so the text
    column can be pruned unless it is needed downstream.
    """
    keyed_df = docs_df.select(
        document_key().alias(DOC_KEY_COLUMN), F.struct("*").alias("doc")
    )
    lookup_df = broadcast_if_small(results_df).alias("found")
    joined_df = keyed_df.join(
        lookup_df, F.col(DOC_KEY_COLUMN) == F.col("found.key"), "left"
    )
    # Unpacking in the same step would let an input column's name shadow "doc" or "found".
    enriched_df = joined_df.select(
        "doc", *[column.alias(name) for name, column in columns.items()]
    )
    doc_columns = {
        name.lower(): F.col("doc")[name].alias(name) for name in docs_df.columns
    }
    return enriched_df.select(*{**doc_columns, **dict(zip(columns, columns))}.values())
