"""TF-IDF over word n-grams: vocabulary fitting and text vectorization."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from textmon.functions.statistics import safe_divide
from textmon.functions.term_batches import (
    TermMatrix,
    count_all_terms,
    count_known_terms,
    iter_text_slices,
)
from textmon.functions.text import ngrams, tokenize_words
from textmon.operators.lookups import skew_safe_join
from textmon.operators.ordering import add_row_numbers
from textmon.sources.workspace import checkpoint

MAX_BROADCAST_TERMS = 500_000
UNIGRAMS_AND_BIGRAMS = (1, 2)


@dataclass(frozen=True)
class TfidfSettings:
    """Vocabulary settings. ``min_docs`` is a document count; ``max_doc_share`` is a fraction."""

    max_terms: int = 10_000
    ngram_range: tuple[int, int] = UNIGRAMS_AND_BIGRAMS
    min_docs: int = 2
    max_doc_share: float = 0.95


def count_terms_per_batch(
    documents: DataFrame, text_col: str, ngram_range: tuple[int, int]
) -> DataFrame:
    """Return partial ``doc_freq`` and ``corpus_freq`` counts per ``term`` for each document batch."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                count_all_terms(texts, ngram_range)
                for texts in iter_text_slices(batch.column(0))
            )

    schema = "term string, doc_freq bigint, corpus_freq bigint"
    return documents.select(text_col).mapInArrow(count_terms, schema)


def fit_vectorizer(
    documents: DataFrame, text_col: str, settings: TfidfSettings = TfidfSettings()
) -> "Vectorizer":
    """Fit smoothed IDF for the most frequent terms within the document frequency limits.

    Frequency ties are broken by ascending term, so the vocabulary is deterministic.
    """
    n_documents = documents.count()
    doc_freq = F.col("doc_freq")
    eligible_terms = (
        count_terms_per_batch(documents, text_col, settings.ngram_range)
        .groupBy("term")
        .agg(
            F.sum("doc_freq").alias("doc_freq"),
            F.sum("corpus_freq").alias("corpus_freq"),
        )
        .filter(
            doc_freq.between(settings.min_docs, settings.max_doc_share * n_documents)
        )
        .withColumn("idf", F.log((1 + n_documents) / (1 + doc_freq)) + 1)
    )
    order_by = [-F.col("corpus_freq"), "term"]
    if settings.max_terms <= MAX_BROADCAST_TERMS:
        vocabulary = eligible_terms.orderBy(*order_by).limit(settings.max_terms)
    else:
        ranked = add_row_numbers(eligible_terms, [], order_by, "rank")
        vocabulary = ranked.filter(F.col("rank") <= settings.max_terms).drop("rank")
    return Vectorizer(vocabulary, settings.ngram_range)


class Vectorizer:
    """Computes L2-normalized TF-IDF weights from a vocabulary of ``term`` and ``idf``.

    A vocabulary of up to ``MAX_BROADCAST_TERMS`` terms is broadcast to avoid shuffling the texts.
    A larger one remains a DataFrame and is joined to the terms of each text instead.
    """

    def __init__(
        self, terms: DataFrame, ngram_range: tuple[int, int] = UNIGRAMS_AND_BIGRAMS
    ):
        self.ngram_range = tuple(ngram_range)
        self._source = terms.drop("term_index")
        head = self._source.limit(MAX_BROADCAST_TERMS + 1).toArrow()
        self._in_memory = (
            head.sort_by("term") if len(head) <= MAX_BROADCAST_TERMS else None
        )

    @cached_property
    def size(self) -> int:
        return self._source.count() if self._in_memory is None else len(self._in_memory)

    @cached_property
    def terms(self) -> DataFrame:
        """The vocabulary with a zero-based ``term_index`` assigned in code point order."""
        if self._in_memory is None:
            numbered = add_row_numbers(self._source, [], ["term"], "term_index")
            indexed = numbered.withColumn(
                "term_index", (F.col("term_index") - 1).cast("int")
            )
        else:
            indices = pa.array(np.arange(self.size, dtype=np.int32))
            table = self._in_memory.append_column("term_index", indices)
            indexed = self._source.sparkSession.createDataFrame(table).coalesce(1)
        return indexed.select("term", "term_index", *self._source.drop("term").columns)

    def vectors(
        self, documents: DataFrame, text_col: str, output_col: str = "features"
    ) -> DataFrame:
        """Add a sparse ML vector as ``output_col``. Texts with no known terms get a zero vector."""
        if self._in_memory is None:
            return self._vectors_by_join(documents, text_col, output_col)
        # Spark ML cannot fit on vectors of size 0.
        size = max(self.size, 1)

        def build_vectors(
            matrix: TermMatrix, weights: np.ndarray, _: pa.Table
        ) -> pa.Array:
            return _build_sparse_vectors(
                size, matrix.lists(matrix.term_index), matrix.lists(weights)
            )

        return documents.withColumn(
            output_col, self._per_text(text_col, build_vectors, VectorUDT())
        )

    def weights(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Return ``term_index``, ``occurrences`` and ``weight`` per document and known term.

        All columns except ``text_col`` are preserved and must together form a unique document key.
        """
        id_cols = [name for name in documents.columns if name != text_col]
        if self._in_memory is None:
            return self._weights_by_join(documents, text_col, id_cols)

        def build_entries(
            matrix: TermMatrix, weights: np.ndarray, _: pa.Table
        ) -> pa.Array:
            arrays = [matrix.term_index, matrix.occurrences, weights]
            field_names = ["term_index", "occurrences", "weight"]
            return matrix.lists(pa.StructArray.from_arrays(arrays, field_names))

        schema = "array<struct<term_index: int, occurrences: bigint, weight: double>>"
        weighted = documents.select(
            *id_cols, self._per_text(text_col, build_entries, schema).alias("entries")
        )
        # With a plain inline, Spark would evaluate the UDF a second time to filter out empty arrays.
        return weighted.select(*id_cols, F.inline_outer("entries")).filter(
            "term_index is not null"
        )

    def map_weights(
        self,
        documents: DataFrame,
        text_col: str,
        partition_fn: Callable[
            [Iterator[tuple[np.ndarray, np.ndarray]]], Iterator[pa.RecordBatch]
        ],
        schema: str,
    ) -> DataFrame:
        """Apply ``partition_fn`` to each partition's weights, passed as (index, weight) arrays."""
        if self._in_memory is None:
            weights_df = self.weights(documents, text_col).select(
                "term_index", "weight"
            )
            return weights_df.mapInArrow(
                lambda batches: partition_fn(
                    (b[0].to_numpy(), b[1].to_numpy()) for b in batches
                ),
                schema,
            )
        broadcast_terms = self._broadcast
        ngram_range = self.ngram_range

        def iter_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                for matrix, weights in _iter_weighted_slices(
                    batch.column(0), broadcast_terms.value, ngram_range
                ):
                    yield matrix.term_index, weights

        return documents.select(text_col).mapInArrow(
            lambda batches: partition_fn(iter_weights(batches)), schema
        )

    def dot(
        self, documents: DataFrame, text_col: str, coef_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: the dot product of the weights and the vocabulary's ``coef_col``."""
        if self._in_memory is None:
            return self._dot_by_join(documents, text_col, coef_col, output_col)

        def compute_dot_product(
            matrix: TermMatrix, weights: np.ndarray, terms: pa.Table
        ) -> pa.Array:
            return pa.array(
                matrix.sums(weights * terms[coef_col].to_numpy()[matrix.term_index])
            )

        return documents.withColumn(
            output_col, self._per_text(text_col, compute_dot_product, "double")
        )

    def with_term(self, df: DataFrame, column: str = "term") -> DataFrame:
        """Join a vocabulary column to ``df`` on ``term_index``."""
        lookup_df = self.terms.select("term_index", column)
        if self._in_memory is None:
            return skew_safe_join(df, lookup_df, ["term_index"], spread_by=df.columns)
        return df.join(F.broadcast(lookup_df), "term_index")

    def values(self, column: str) -> np.ndarray:
        """Return a vocabulary column as an array aligned with the feature vector indices."""
        if self._in_memory is None:
            indexed = self.terms.select("term_index", column).toArrow()
            return indexed.sort_by("term_index")[column].to_numpy()
        return self._in_memory[column].to_numpy() if self.size else np.zeros(1)

    def with_values(self, column: str, values: np.ndarray) -> "Vectorizer":
        """Return a copy with ``values``, in feature index order, added as a vocabulary column."""
        spark = self._source.sparkSession
        if self._in_memory is None:
            column_data = pa.table(
                {"term_index": np.arange(self.size, dtype=np.int32), column: values}
            )
            terms = self.terms.join(spark.createDataFrame(column_data), "term_index")
        else:
            column_data = pa.array(values[: self.size])
            terms = spark.createDataFrame(
                self._in_memory.append_column(column, column_data)
            )
        return Vectorizer(terms, self.ngram_range)

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self._source.sparkSession.sparkContext.broadcast(self._in_memory)

    def _per_text(
        self,
        text_col: str,
        output_fn: Callable[[TermMatrix, np.ndarray, pa.Table], pa.Array],
        return_type: DataType | str,
    ) -> Column:
        """Compute weights in an Arrow UDF and map them to one value per text with ``output_fn``."""
        broadcast_terms = self._broadcast
        ngram_range = self.ngram_range

        @F.arrow_udf(return_type)
        def transform_texts(texts: pa.Array) -> pa.Array:
            terms = broadcast_terms.value
            slices = _iter_weighted_slices(texts, terms, ngram_range)
            return pa.concat_arrays(
                [output_fn(matrix, weights, terms) for matrix, weights in slices]
            )

        return transform_texts(text_col)

    def _weights_by_join(
        self, documents: DataFrame, text_col: str, id_cols: list[str]
    ) -> DataFrame:
        term = F.explode(ngrams(tokenize_words(text_col), *self.ngram_range)).alias(
            "term"
        )
        known_terms = skew_safe_join(
            documents.select(*id_cols, term), self.terms, ["term"], spread_by=id_cols
        )
        counts = known_terms.groupBy(*id_cols, "term_index", "idf").agg(
            F.count("*").alias("occurrences")
        )
        tfidf = F.col("occurrences") * F.col("idf")
        l2_norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*id_cols)))
        weight = safe_divide(tfidf, l2_norm).alias("weight")
        return counts.select(*id_cols, "term_index", "occurrences", weight)

    def _dot_by_join(
        self, documents: DataFrame, text_col: str, coef_col: str, output_col: str
    ) -> DataFrame:
        def compute_dot_product(weights: DataFrame) -> DataFrame:
            by_text = self.with_term(weights, coef_col).groupBy("_digest")
            return by_text.agg(
                F.sum(F.col("weight") * F.col(coef_col)).alias(output_col)
            )

        joined = self._per_text_by_join(documents, text_col, compute_dot_product)
        return joined.select(
            *documents.columns, F.coalesce(output_col, F.lit(0.0)).alias(output_col)
        )

    def _vectors_by_join(
        self, documents: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        size = self.size

        @F.arrow_udf(VectorUDT())
        def build_vectors(indices: pa.Array, weights: pa.Array) -> pa.Array:
            return _build_sparse_vectors(size, indices, weights)

        sorted_entries = F.sort_array(
            F.collect_list(F.struct("term_index", "weight"))
        ).alias("_entries")
        joined = self._per_text_by_join(
            documents,
            text_col,
            lambda weights: weights.groupBy("_digest").agg(sorted_entries),
        )
        entries = F.coalesce("_entries", F.array())
        features = build_vectors(entries["term_index"], entries["weight"])
        return joined.select(*documents.columns, features.alias(output_col))

    def _per_text_by_join(
        self,
        documents: DataFrame,
        text_col: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Compute weights per distinct text, aggregate them by ``_digest`` and join the result back."""
        hashed = documents.withColumn("_digest", F.sha2(text_col, 256))
        weights = self.weights(hashed.select("_digest", text_col).distinct(), text_col)
        aggregated = checkpoint(aggregate_fn(weights))
        return skew_safe_join(
            hashed, aggregated, ["_digest"], spread_by=documents.columns, how="left"
        )


def _iter_weighted_slices(
    texts: pa.Array, terms: pa.Table, ngram_range: tuple[int, int]
) -> Iterator[tuple[TermMatrix, np.ndarray]]:
    known_terms = terms["term"].combine_chunks()
    idf = terms["idf"].to_numpy()
    for text_slice in iter_text_slices(texts):
        matrix = count_known_terms(text_slice, known_terms, ngram_range)
        yield matrix, matrix.unit_weights(idf)


def _build_sparse_vectors(size: int, indices: pa.Array, weights: pa.Array) -> pa.Array:
    vector_types = np.zeros(len(indices), np.int8)
    sizes = np.full(len(indices), size, np.int32)
    return pa.StructArray.from_arrays(
        [vector_types, sizes, indices, weights], VectorUDT.sqlType().names
    )


def explode_sparse_vector(features_col: str) -> Column:
    """Explode a sparse vector into one ``term_index`` and ``weight`` row per stored entry."""
    vector = F.unwrap_udt(features_col)
    return F.inline(
        F.arrays_zip(
            vector["indices"].alias("term_index"), vector["values"].alias("weight")
        )
    )
