"""Text drift detection using a Kolmogorov-Smirnov (KS) test on each term's TF-IDF weights.

The weights are sparse, since each text contains few of the terms. Only non-zero weights are stored;
a term's zero count is derived from the total number of texts.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmon.functions.statistics import ks_p_value, safe_divide
from textmon.operators import drift, weight_blocks
from textmon.operators.frames import union_by_name
from textmon.operators.lookups import fits_broadcast, skew_safe_join
from textmon.operators.ordering import add_running_totals
from textmon.operators.tfidf import Vectorizer
from textmon.operators.weight_blocks import WEIGHT_SCALE, quantize_weight
from textmon.operators.windows import CountWindow
from textmon.sources.bundles import Bundle
from textmon.sources.workspace import checkpoint


@dataclass(frozen=True)
class TextDriftSettings:
    significance: float = drift.SIGNIFICANCE
    min_sample_size: int = drift.MIN_SAMPLE_SIZE
    window_size: int = 500


def run_term_ks_tests(
    reference_df: DataFrame,
    current_df: DataFrame,
    n_reference: int,
    n_current: int,
    n_terms: int,
) -> DataFrame:
    """Run a two-sample KS test per term on two ``Vectorizer.weights`` outputs of any size.

    Returns ``term_index``, the term's document frequency on each side, ``distance`` (the KS
    statistic) and ``p_value``.
    """
    weights_by_side = dict(zip(drift.SIDES, (reference_df, current_df)))
    sample_sizes = dict(zip(drift.SIDES, (n_reference, n_current)))
    quantized_dfs = [
        df.select("term_index", quantize_weight(), F.lit(side).alias("side"))
        for side, df in weights_by_side.items()
    ]
    counts_df = (
        union_by_name(
            [*quantized_dfs, _cross_join_terms(reference_df.sparkSession, n_terms, [0])]
        )
        .groupBy("term_index", "value")
        .agg(
            *[
                F.count_if(F.col("side") == side).alias(f"n_{side}")
                for side in sample_sizes
            ]
        )
    )
    measures = {side: F.col(f"n_{side}") for side in sample_sizes}
    max_group_size = n_reference + n_current + 1
    cumulative_df = add_running_totals(
        counts_df, ["term_index"], ["value"], measures, largest_group=max_group_size
    )

    def compute_cdf(side: str) -> Column:
        n_zero = F.when(
            F.col("value") >= 0, sample_sizes[side] - F.col(f"{side}_total")
        )
        return F.try_divide(
            F.col(side) + n_zero.otherwise(0), F.lit(sample_sizes[side])
        )

    tests_df = cumulative_df.groupBy("term_index").agg(
        *[F.max(f"{side}_total").alias(f"{side}_docs") for side in sample_sizes],
        F.max(F.abs(compute_cdf("reference") - compute_cdf("current"))).alias(
            "distance"
        ),
    )
    p_value = ks_p_value("distance", F.lit(n_reference), F.lit(n_current))
    return tests_df.filter(F.col("distance").isNotNull()).withColumn("p_value", p_value)


def build_corpus_drift_reports(
    vectorizer: Vectorizer,
    reference_df: DataFrame,
    corpora: Mapping[str, DataFrame],
    settings: TextDriftSettings = TextDriftSettings(),
) -> DataFrame:
    """Build one drift report per named corpus from all its non-null ``text`` values, used as is."""

    def vectorize(texts_df: DataFrame) -> tuple[DataFrame, int]:
        with_ids_df = assign_text_ids(texts_df)
        return (
            vectorizer.weights(with_ids_df, "text").select("term_index", "weight"),
            with_ids_df.count(),
        )

    reference_weights_df, n_reference = vectorize(reference_df)
    reference_weights_df = checkpoint(reference_weights_df)
    has_reference = n_reference * vectorizer.size > 0
    reports = []
    for name, texts_df in corpora.items():
        current_weights_df, n_current = vectorize(texts_df)
        is_testable = F.lit(has_reference and n_current >= settings.min_sample_size)
        tests_df = run_term_ks_tests(
            reference_weights_df,
            current_weights_df,
            n_reference,
            n_current,
            vectorizer.size,
        )
        scores_df = tests_df.filter(is_testable).withColumnRenamed("distance", "score")
        summary_df = drift.summarise_tests(
            scores_df, [], settings.significance, vectorizer.size
        )
        reports.append(
            summary_df.select(
                F.lit(name).alias("corpus"),
                _report_status(is_testable, has_reference).alias("status"),
                F.lit(n_current * has_reference).cast("long").alias("sample_size"),
                F.when(is_testable, F.col("n_drifted")).alias("n_drifted"),
                *drift.SUMMARY_METRICS,
            )
        )
    return union_by_name(reports)


def assign_text_ids(texts_df: DataFrame) -> DataFrame:
    """Checkpoint the non-null ``text`` values with a unique id that distinguishes duplicates."""
    non_null_df = texts_df.filter(F.col("text").isNotNull())
    return checkpoint(
        non_null_df.select(F.monotonically_increasing_id().alias("text_id"), "text")
    )


@dataclass(frozen=True)
class TextReference:
    """Per-term weight distributions of a reference corpus, used to test small samples for drift.

    Weights are sorted once, when the reference is built. ``steps`` holds the blocks built by
    ``weight_blocks``, plus one row per term that has ``n_texts`` and no block. A sample weight is
    ranked by binary search within its block.

    ``settings`` is saved with the reference and is the default for checks that specify none.
    """

    vectorizer: Vectorizer
    steps: DataFrame
    n_texts: int
    settings: TextDriftSettings = TextDriftSettings()

    @classmethod
    def from_texts(cls, vectorizer: Vectorizer, texts_df: DataFrame) -> "TextReference":
        """Build a reference from ``texts_df``, which must have an id column and ``text``."""
        n_texts = texts_df.count()
        terms_df = _cross_join_terms(texts_df.sparkSession, vectorizer.size, [n_texts])
        sizes_df = terms_df.select(
            "term_index", F.col("value").cast("long").alias("n_texts")
        )
        blocks_df = weight_blocks.build_sorted_blocks(vectorizer, texts_df, n_texts)
        return cls(vectorizer, union_by_name([blocks_df, sizes_df]), n_texts)

    @classmethod
    def from_bundle(cls, bundle: Bundle) -> "TextReference":
        vectorizer = Vectorizer(
            bundle.tables["vocabulary"], bundle.settings["ngram_range"]
        )
        settings = TextDriftSettings(**bundle.settings.get("drift", {}))
        return cls(
            vectorizer,
            bundle.tables["term_steps"],
            bundle.settings["n_texts"],
            settings,
        )

    def bundle(self) -> Bundle:
        vocabulary_df = self.vectorizer.terms.select("term", "term_index", "idf")
        settings = {
            "n_texts": self.n_texts,
            "ngram_range": self.vectorizer.ngram_range,
            "drift": asdict(self.settings),
        }
        return Bundle({"vocabulary": vocabulary_df, "term_steps": self.steps}, settings)

    def answer_checks(
        self,
        checks_df: DataFrame,
        window: CountWindow,
        items_df: DataFrame,
        settings: TextDriftSettings,
    ) -> DataFrame:
        """Add a drift report to each row of ``window.checks``, using the counted items in its window."""

        def evaluate(buffers_df: DataFrame) -> DataFrame:
            window_items_df = window.items_in(buffers_df, items_df)
            members_df = checkpoint(
                window_items_df.select("window_id", "window_size", "request_id")
            )
            texts_df = items_df.join(members_df, "request_id", "left_semi")
            return self.reports(buffers_df, members_df, texts_df, "window_id", settings)

        return window.answer(checks_df, evaluate)

    def reports(
        self,
        samples_df: DataFrame,
        members_df: DataFrame,
        texts_df: DataFrame,
        sample_id: str,
        settings: TextDriftSettings,
    ) -> DataFrame:
        """Build one drift report per row of ``samples_df``.

        ``samples_df`` has the ``sample_id`` and ``window_size`` columns. ``members_df`` has the same
        two columns for each ``request_id`` in a sample, and ``texts_df`` has the ``text`` of each
        request. Each text is vectorized once, even if it belongs to multiple samples.
        """
        has_reference = self.n_texts > 0 and self.vectorizer.size > 0
        is_testable = F.lit(has_reference) & (
            F.col("window_size") >= settings.min_sample_size
        )
        sample_keys = [sample_id, "window_size"]
        testable_members_df = members_df.filter(is_testable).select(
            *sample_keys, "request_id"
        )
        ranked_df = (
            self._locate(texts_df)
            .join(testable_members_df, "request_id")
            .drop("request_id")
        )
        # A sample is only one window of texts, so its remaining steps can run in a single task.
        partitioned_df = union_by_name(
            [ranked_df, samples_df.filter(is_testable).select(*sample_keys)]
        ).repartition(sample_id)
        scores_df = _score_all_terms(
            _score_present_terms(self._with_shares(partitioned_df), sample_keys),
            self._terms,
            sample_keys,
        )
        summaries_df = self._summaries(scores_df, sample_keys, settings).drop(
            "window_size"
        )
        return samples_df.join(summaries_df, sample_id, "left").select(
            *samples_df.columns,
            _report_status(is_testable, has_reference).alias("status"),
            (F.col("window_size") * int(has_reference)).alias("sample_size"),
            (is_testable.cast("long") * self.vectorizer.size).alias("n_features"),
            F.coalesce("n_drifted", F.lit(0)).alias("n_drifted"),
            *drift.SUMMARY_METRICS,
        )

    @cached_property
    def _terms(self) -> DataFrame:
        """Per-term block index and CDF values below and at 0, computed once for all checks."""
        block = F.when(F.col("n").isNotNull(), F.struct("start", "n"))
        terms_df = self.steps.groupBy("term_index").agg(
            F.collect_list(block).alias("blocks"),
            F.sum(F.expr("if(start < 0, n, 0)")).alias("n_negative"),
            (self.n_texts - F.sum(F.expr("ifnull(n, 0)"))).alias("n_zero"),
        )
        cdf_at_zero = F.struct(
            *self._shares(F.col("n_negative"), F.col("n_zero"))
        ).alias("zero")
        return checkpoint(
            terms_df.select("term_index", "blocks", "n_zero", cdf_at_zero)
        )

    @cached_property
    def _has_few_terms(self) -> bool:
        return fits_broadcast(self._terms)

    def _with_term(self, df: DataFrame, spread_by: str, *columns: str) -> DataFrame:
        terms_df = self._terms.select("term_index", *columns)
        can_broadcast = self._has_few_terms
        return skew_safe_join(
            df,
            terms_df,
            ["term_index"],
            spread_by=[spread_by],
            how="left",
            small=can_broadcast,
        )

    def _locate(self, texts_df: DataFrame) -> DataFrame:
        """Return the texts' non-zero weights, each with its rank among the reference weights."""
        texts_df = checkpoint(texts_df.select("request_id", "text"))
        weights_df = self.vectorizer.weights(texts_df, "text")
        nonzero_df = weights_df.select(
            "request_id", "term_index", quantize_weight()
        ).filter("value != 0")
        block_start = F.expr("array_max(filter(blocks.start, first -> first <= value))")
        probes_df = self._with_term(nonzero_df, "request_id", "blocks").withColumn(
            "start", block_start
        )
        n_before = F.expr(
            "aggregate(blocks, 0L, (sum, b) -> sum + if(b.start < start, b.n, 0))"
        )
        blocks_df = self._with_term(
            self.steps.filter("n IS NOT NULL"), "start", "blocks"
        )
        blocks_df = blocks_df.withColumn("n_before", n_before)
        # Limit replication so the extra reference copies are no larger in total than the input texts.
        replication_factor = math.ceil(
            texts_df.count() / max(self.n_texts, weight_blocks.VALUES_PER_BLOCK)
        )
        return weight_blocks.compute_probe_ranks(
            blocks_df,
            probes_df.drop("blocks"),
            "request_id",
            max(replication_factor, 1),
        )

    def _with_shares(self, ranked_df: DataFrame) -> DataFrame:
        """Convert ranks to the CDF values ``below`` and ``at_most``, and add those at 0 as ``zero``."""
        joined_df = self._with_term(ranked_df, "value", "n_zero", "zero")
        cdf_cols = self._shares(
            F.expr("n_below + if(value > 0, n_zero, 0)"), F.col("n_equal")
        )
        return joined_df.select("*", *cdf_cols).drop("n_below", "n_equal", "n_zero")

    def _shares(self, n_below: Column, n_equal: Column) -> list[Column]:
        counts = {"below": n_below, "at_most": n_below + n_equal}
        return [
            safe_divide(count, F.lit(self.n_texts)).alias(name)
            for name, count in counts.items()
        ]

    def _summaries(
        self, scores_df: DataFrame, sample_keys: list[str], settings: TextDriftSettings
    ) -> DataFrame:
        """Compute each sample's summary metrics from KS distances weighted by ``n_terms``."""
        tests_df = scores_df.withColumn(
            "p", ks_p_value("score", F.lit(self.n_texts), "window_size")
        )
        p = F.col("p")
        n_terms = F.col("n_terms")
        vocab_size = max(self.vectorizer.size, 1)
        mean = F.sum(p * n_terms).over(Window.partitionBy(*sample_keys)) / vocab_size
        n_drifted = F.when(p < settings.significance / vocab_size, n_terms).otherwise(0)
        return (
            tests_df.withColumn("mean", mean)
            .groupBy(*sample_keys)
            .agg(
                F.sum(n_drifted).alias("n_drifted"),
                F.first("mean").alias("p_value"),
                F.min(p).alias("p_min"),
                F.percentile(p, 0.5, n_terms).alias("p_median"),
                F.sqrt(F.sum((p - F.col("mean")) ** 2 * n_terms) / vocab_size).alias(
                    "p_std"
                ),
                (F.sum(F.col("score") * n_terms) / vocab_size).alias("drift_score"),
            )
        )


def count_term_weights(steps_df: DataFrame) -> DataFrame:
    """Count the texts (``n``) per term and weight (``value``) in a reference's ``steps``."""
    term_cols = steps_df.drop("start", "n", "packed", "n_texts").columns
    nonzero_counts_df = weight_blocks.explode_blocks(
        steps_df.filter("n IS NOT NULL").select(*term_cols, "packed")
    )
    zero_counts_df = steps_df.groupBy(*term_cols).agg(
        F.expr("max(n_texts) - ifnull(sum(n), 0) AS n")
    )
    counts_df = union_by_name(
        [
            nonzero_counts_df,
            zero_counts_df.filter("n > 0").withColumn("value", F.lit(0)),
        ]
    )
    return counts_df.withColumn("value", F.col("value") / WEIGHT_SCALE)


def _score_present_terms(weights_df: DataFrame, sample_keys: list[str]) -> DataFrame:
    """Compute the KS distance (``score``) of each term that occurs in a sample."""
    test_keys = [*sample_keys, "term_index"]
    sample_size = F.col("window_size")
    # Rank negative weights from the bottom and positive ones from the top to avoid counting zeros.
    is_negative = F.col("value") < 0
    from_end = F.col("from_end")
    magnitude_window = Window.partitionBy(*test_keys, is_negative).orderBy(
        F.abs("value").desc()
    )
    rank = F.when(is_negative, from_end).otherwise(sample_size - from_end + 1)
    ranked_df = weights_df.withColumn("from_end", F.row_number().over(magnitude_window))
    gaps_df = ranked_df.withColumn(
        "gap", drift.cdf_gap_to_reference(rank - 1, rank, sample_size)
    )
    per_term_df = gaps_df.groupBy(*test_keys).agg(
        F.max("gap").alias("gap"),
        F.count_if(is_negative).alias("n_negative"),
        F.count_if(~is_negative).alias("n_positive"),
        *[F.first(f"zero.{name}").alias(name) for name in ("below", "at_most")],
    )
    gap_at_zero = drift.cdf_gap_to_reference(
        F.col("n_negative"), sample_size - F.col("n_positive"), sample_size
    )
    return per_term_df.withColumn("score", F.greatest("gap", gap_at_zero))


def _score_all_terms(
    present_scores_df: DataFrame, terms_df: DataFrame, sample_keys: list[str]
) -> DataFrame:
    """Count the terms (``n_terms``) at each distinct KS distance per sample, over the full vocabulary.

    An absent term's distance depends only on the reference. Every sample therefore starts from the
    same baseline counts, which treat all terms as absent, and applies +1/-1 deltas for the terms it
    contains.
    """
    absent_score = F.greatest("below", 1 - F.col("at_most")).alias("score")
    baseline_df = (
        terms_df.select("zero.*")
        .groupBy(absent_score)
        .agg(F.count("*").alias("n_terms"))
    )
    baseline_counts = baseline_df.agg(
        F.collect_list(F.struct("score", "n_terms"))
    ).scalar()
    one = F.lit(1).cast("long")
    term_deltas = F.array(
        F.struct("score", one.alias("n_terms")),
        F.struct(absent_score, (-one).alias("n_terms")),
    )
    sample_deltas = F.flatten(
        F.collect_list(F.when(F.col("term_index").isNotNull(), term_deltas))
    )
    deltas_df = present_scores_df.groupBy(*sample_keys).agg(
        sample_deltas.alias("moves")
    )
    deltas_df = deltas_df.withColumn("moves", F.concat(baseline_counts, "moves"))
    grouped_by_score = deltas_df.select(*sample_keys, F.inline("moves")).groupBy(
        *sample_keys, "score"
    )
    return grouped_by_score.agg(F.sum("n_terms").alias("n_terms")).filter("n_terms > 0")


def _report_status(is_testable: Column, has_reference: bool) -> Column:
    fallback_status = drift.INSUFFICIENT_DATA if has_reference else drift.ERROR
    return F.when(is_testable, drift.drift_status(F.col("n_drifted") > 0)).otherwise(
        fallback_status
    )


def _cross_join_terms(
    spark: SparkSession, n_terms: int, values: list[int]
) -> DataFrame:
    term_index = F.col("id").cast("int").alias("term_index")
    terms_df = spark.range(n_terms, numPartitions=1)
    return terms_df.select(term_index, F.explode(F.lit(values)).alias("value"))
