"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language is modelled as a tree of contexts of up to ``order`` bytes, with next-byte counts.
A byte is encoded in the longest context in which it was observed, plus an escape cost for each
longer context (method C, with exclusion). The counts are not updated during encoding, and the
language with the shortest code length is predicted.

A *gram* is a context and its next byte, packed into an integer after a leading 1 bit.

Contexts are never pruned. The most frequent are broadcast, so they can be scored without a shuffle.
The rest stay in a DataFrame. Code length is a sum over the contexts at each byte, each contributing
a delta relative to its suffix, so the contribution of rare contexts can be added through a join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmon.functions.expressions import as_column, let
from textmon.llm.batches import Columns, map_text_chunks, make_text_udf, encode_utf8
from textmon.llm.documents import KEY_FIELD, join_results, select_keyed_texts
from textmon.llm.vectors import to_list_array
from textmon.llm.words import RaggedArray, sizes_to_offsets, find_sorted
from textmon.operators.lookups import skew_safe_join
from textmon.sources.workspace import checkpoint

UNDETERMINED_LANGUAGE = "und"
# About 50 MB of context trees. Affects only the query plan, never the results.
MAX_BROADCAST_GRAMS = 2_000_000

# Fallback alphabet for bytes unseen in any context: 256 byte values plus end-of-text.
_ALPHABET_SIZE = 257
_LEADING_BITS = 1 << 8 * np.arange(8)
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class PpmSettings:
    """``order`` is the maximum context length, in bytes."""

    order: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.order <= 6:
            raise ValueError("order must be from 0 to 6")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted PPM model. ``counts`` (``lang``, ``gram``, ``n``) can be saved and loaded as a table."""

    order: int
    counts: DataFrame

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` (its posterior under equal priors) and ``bits_per_byte``.

        Predictions depend only on ``text``. If it is null or has no letters, or the model has no
        languages, the result is ``und`` with a score of 0. Ties go to the language that sorts first.
        """
        common_counts, rare_counts = _split_by_frequency(self.counts)
        languages = sorted(
            lang for (lang,) in self.counts.select("lang").distinct().collect()
        )
        trees = [
            _build_lookup_tables(common_counts.filter(pc.field("lang") == lang))
            for lang in languages
        ]
        broadcast_trees = docs.sparkSession.sparkContext.broadcast(trees)
        order = self.order

        def score_texts(texts: pa.Array) -> pa.Array:
            return to_list_array(
                compute_code_lengths(texts, broadcast_trees.value, order).T
            )

        bits = make_text_udf(score_texts, "array<double>", _CHUNK_BYTES)("text")
        if rare_counts is not None:
            features = _extract_rare_features(
                docs, np.unique(common_counts["gram"].to_numpy() >> 8), order
            )
            rare_bits_by_doc = checkpoint(
                _sum_feature_bits(
                    features, _compute_feature_bits(rare_counts, self.counts)
                )
            )
            docs = join_results(
                docs, rare_bits_by_doc, {"bits_per_byte": F.col("found.bits")}
            )
            rare_bits = F.transform(
                F.lit(languages), lambda lang: F.col("bits_per_byte")[lang]
            )
            bits = F.zip_with(
                bits, rare_bits, lambda a, b: a + F.coalesce(b, F.lit(0.0))
            )

        is_classifiable = F.col("text").rlike(r"\p{L}") & F.lit(bool(languages))
        min_bits = F.array_min(bits)
        labels = F.lit(languages).cast("array<string>")
        predicted_lang = F.get(labels, F.array_position(bits, min_bits).cast("int") - 1)
        return docs.withColumns(
            {
                "lang_pred": F.when(is_classifiable, predicted_lang).otherwise(
                    UNDETERMINED_LANGUAGE
                ),
                "score": F.when(is_classifiable, let(bits, _max_posterior)).otherwise(
                    0.0
                ),
                "bits_per_byte": F.when(
                    is_classifiable, min_bits / F.octet_length("text")
                ),
            }
        )


def fit_language_model(
    labelled_docs: DataFrame, settings: PpmSettings = PpmSettings()
) -> LanguageModel:
    """Fit the context trees on ``text`` and ``lang``, ignoring rows where either is missing.

    Duplicate rows are each counted. Grams are aggregated map-side, so only counts are shuffled.
    """
    return LanguageModel(
        settings.order, checkpoint(_count_grams(labelled_docs, settings.order))
    )


def compute_code_lengths(texts: pa.Array, trees: list[tuple], order: int) -> np.ndarray:
    """Return code lengths in bits, with one row per tree and one column per text."""
    grams = _extract_longest_grams(texts, order)
    encoded = pa.array(grams.values).dictionary_encode()
    unique_grams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    return np.stack(
        [
            RaggedArray(
                _compute_gram_bits(unique_grams, *tree)[indices], grams.bounds
            ).sums()
            for tree in trees
        ]
    )


def _count_grams(labelled_docs: DataFrame, order: int) -> DataFrame:
    """Count the longest gram at each byte position, then derive the suffix counts from those."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        languages = batch["lang"].unique()
        texts_by_lang = [
            batch["text"].filter(pc.equal(batch["lang"], lang)) for lang in languages
        ]
        counts_by_lang = [
            pc.value_counts(_extract_longest_grams(texts, order).values)
            for texts in texts_by_lang
        ]
        grams, counts = pa.concat_arrays(counts_by_lang).flatten()
        lang_indices = np.repeat(
            np.arange(len(languages)),
            [len(lang_counts) for lang_counts in counts_by_lang],
        )
        return {"lang": languages.take(lang_indices), "longest": grams, "n": counts}

    valid_docs = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    partial_counts = map_text_chunks(
        valid_docs, count_batch, "lang string, longest bigint, n bigint", _CHUNK_BYTES
    )
    longest_counts = partial_counts.groupBy("lang", "longest").agg(
        F.sum("n").alias("n")
    )
    leading_bits = F.explode(F.lit(_LEADING_BITS[1 : order + 2].tolist()))
    suffixes = longest_counts.withColumn("lead", leading_bits).filter("lead <= longest")
    gram = F.col("lead") + F.col("longest") % F.col("lead")
    return suffixes.groupBy("lang", gram.alias("gram")).agg(F.sum("n").alias("n"))


def _split_by_frequency(counts: DataFrame) -> tuple[pa.Table, DataFrame | None]:
    """Split counts into common and rare contexts (if any), by total frequency across languages.

    A context is never more frequent than its suffix, so the common contexts still form trees. The
    root contexts, which have at most 256 grams each, are always treated as common.
    """
    if counts.count() <= MAX_BROADCAST_GRAMS:
        return counts.toArrow(), None
    frequency = F.sum("n").over(Window.partitionBy(F.shiftright("gram", 8)))
    binned = checkpoint(counts.withColumn("level", F.floor(4 * F.log2(frequency))))
    bin_sizes = sorted(binned.groupBy("level").count().collect(), reverse=True)
    n_broadcast_bins = np.searchsorted(
        np.cumsum([n for _, n in bin_sizes]), MAX_BROADCAST_GRAMS, "right"
    )
    is_rare = (F.col("level") <= bin_sizes[n_broadcast_bins].level) & (
        F.shiftright("gram", 8) > 1
    )
    return binned.filter(~is_rare).drop("level").toArrow(), binned.filter(is_rare).drop(
        "level"
    )


def _compute_feature_bits(rare_counts: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the code length delta per occurrence of each rare ``feature``, by language.

    A context, stored as a negative value, adds its escape cost. A gram cancels that escape cost
    and replaces the code length of its suffix with its own.
    """
    context_window = Window.partitionBy("lang", F.shiftright("gram", 8))
    n_distinct_bytes = F.count("*").over(context_window)
    denominator = F.sum("n").over(context_window) + n_distinct_bytes
    leading_bits_desc = _LEADING_BITS[:0:-1].tolist()
    leading_bit = F.coalesce(
        *[F.when(F.col("gram") >= bit, F.lit(bit >> 8)) for bit in leading_bits_desc]
    )
    gram_probs = rare_counts.withColumns(
        {
            "p": F.col("n") / denominator,
            "p_escape": n_distinct_bytes / denominator,
            "suffix": leading_bit + F.col("gram") % leading_bit,
        }
    )
    suffix_probs = counts.select("lang", "gram", F.col("n") / denominator).toDF(
        "lang", "suffix", "p_suffix"
    )
    joined = gram_probs.join(suffix_probs, ["lang", "suffix"], "left").fillna(
        {"p_suffix": 1 / _ALPHABET_SIZE}
    )
    escape_bits = -F.log2(
        F.col("p_escape") / (1 - F.sum(_to_decimal("p_suffix")).over(context_window))
    )
    with_escapes = joined.withColumns(
        {"escape": escape_bits, "first": F.min("gram").over(context_window)}
    )
    feature_bits = with_escapes.selectExpr(
        "lang",
        "stack(2, gram, log2(p_suffix / p) - escape, "
        "if(gram = first, -shiftright(gram, 8), NULL), escape) AS (feature, bits)",
    )
    by_feature = feature_bits.filter("feature IS NOT NULL").groupBy("feature")
    return by_feature.agg(F.collect_list(F.struct("lang", "bits")).alias("prices"))


def _extract_rare_features(
    docs: DataFrame, common_contexts: np.ndarray, order: int
) -> DataFrame:
    """Count each document's contexts that are not in ``common_contexts``, along with their grams."""
    broadcast_contexts = docs.sparkSession.sparkContext.broadcast(common_contexts)

    def count_features(batch: pa.RecordBatch) -> Columns:
        longest_grams = _extract_longest_grams(batch["text"], order)
        grams = longest_grams.values
        positions = np.arange(len(longest_grams.values))
        feature_tables = []
        for _ in range(order + 1):
            is_rare = (grams > 1) & ~find_sorted(broadcast_contexts.value, grams >> 8)[
                0
            ]
            grams = grams[is_rare]
            positions = positions[is_rare]
            rows = np.tile(longest_grams.owners(positions), 2)
            feature_tables.append(
                pa.table({"row": rows, "feature": np.r_[grams, -(grams >> 8)]})
            )
            grams = _back_off_grams(grams)
        groups = pa.concat_tables(feature_tables).group_by(
            ["row", "feature"], use_threads=False
        )
        rows, features, n = (
            c.to_numpy() for c in groups.aggregate([([], "count_all")]).columns
        )
        return {"key": batch["key"].take(rows), "feature": features, "n": n}

    return map_text_chunks(
        select_keyed_texts(docs),
        count_features,
        f"{KEY_FIELD}, feature bigint, n bigint",
    )


def _sum_feature_bits(features: DataFrame, feature_bits: DataFrame) -> DataFrame:
    """Return a map from language to the total ``bits`` added by rare features, for each ``key``."""
    distinct_features = checkpoint(features.distinct())
    joined = skew_safe_join(
        distinct_features, checkpoint(feature_bits), ["feature"], spread_by=["key"]
    )
    grouped = joined.select("key", "n", F.inline("prices")).groupBy("key", "lang")
    totals = grouped.agg(
        F.sum(_to_decimal(F.col("n") * F.col("bits"))).cast("double").alias("bits")
    )
    bits_by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "bits")))
    return totals.groupBy("key").agg(bits_by_lang.alias("bits"))


def _to_decimal(value: Column | str) -> Column:
    """Cast to decimal so that sums do not depend on row order."""
    return as_column(value).cast("decimal(38,22)")


def _max_posterior(bits: Column) -> Column:
    min_bits = F.array_repeat(F.array_min(bits), F.size(bits))
    odds = F.zip_with(
        min_bits, bits, lambda best_bits, lang_bits: F.pow(2.0, best_bits - lang_bits)
    )
    return 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)


def _extract_longest_grams(texts: pa.Array, order: int) -> RaggedArray:
    encoded = encode_utf8(texts)
    offsets = sizes_to_offsets([len(text) for text in encoded])
    byte_windows = np.ndarray(
        offsets[-1], ">i8", b"".join([bytes(7), *encoded]), strides=(1,)
    )
    grams = _suffix(byte_windows, _LEADING_BITS[order + 1])
    for context_length in range(order):
        positions = offsets[:-1][np.diff(offsets) > context_length] + context_length
        grams[positions] = _suffix(grams[positions], _LEADING_BITS[context_length + 1])
    return RaggedArray(grams, offsets)


def _suffix(grams: np.ndarray, leading_bit: np.ndarray) -> np.ndarray:
    return (grams & (leading_bit - 1)) | leading_bit


def _back_off_grams(grams: np.ndarray) -> np.ndarray:
    """Drop each gram's oldest context byte. A gram with no context becomes the empty gram, 1."""
    return _suffix(
        grams, _LEADING_BITS[np.searchsorted(_LEADING_BITS, grams, side="right") - 2]
    )


def _build_lookup_tables(counts: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the sorted grams with their code lengths, and the contexts with their escape costs.

    After an escape, bytes seen in the escaped context are excluded from the shorter one. This scales
    the remaining probabilities by a common factor, which is included in the escape cost.
    """
    counts = counts.sort_by("gram")
    grams = counts["gram"].to_numpy()
    n = counts["n"].to_numpy()
    contexts, starts, n_distinct_bytes = np.unique(
        grams >> 8, return_index=True, return_counts=True
    )
    denominator = np.add.reduceat(n, starts) + n_distinct_bytes
    known_grams = np.r_[1, grams]
    probability = np.r_[
        1 / _ALPHABET_SIZE, n / np.repeat(denominator, n_distinct_bytes)
    ]
    excluded_mass = np.add.reduceat(
        probability[np.searchsorted(known_grams, _back_off_grams(grams))], starts
    )
    return (
        known_grams,
        -np.log2(probability),
        contexts,
        -np.log2(n_distinct_bytes / denominator / (1 - excluded_mass)),
    )


def _compute_gram_bits(
    grams: np.ndarray,
    known_grams: np.ndarray,
    byte_bits: np.ndarray,
    contexts: np.ndarray,
    escape_bits: np.ndarray,
) -> np.ndarray:
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    while len(pending):
        is_known, indices = find_sorted(known_grams, grams)
        bits[pending[is_known]] += byte_bits[indices]
        grams = grams[~is_known]
        pending = pending[~is_known]
        needs_escape, indices = find_sorted(contexts, grams >> 8)
        bits[pending[needs_escape]] += escape_bits[indices]
        grams = _back_off_grams(grams)
    return bits
