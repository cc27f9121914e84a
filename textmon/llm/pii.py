"""PII detection and redaction using gradient-boosted trees over candidate spans.

High-recall regexes generate candidate spans. Boosted trees score each on format and context, the
margin is calibrated to a probability on held-out examples, and each PII kind has its own threshold.
The fitted trees compile to one SQL expression, so scanning a corpus uses only built-in functions.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmon.functions.expressions import let
from textmon.llm.documents import join_results, document_key, select_keyed_texts
from textmon.llm.expressions import coalesce_empty_array
from textmon.llm.pii_candidates import (
    PII_KINDS,
    find_candidate_spans,
    build_span_features,
)
from textmon.llm.pii_examples import generate_synthetic_examples
from textmon.operators.ordering import top_n_rows
from textmon.sources.workspace import checkpoint

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class BoostingSettings:
    """Training settings for the span classifier.

    Training uses a hash sample of ``max_examples`` annotated texts, with a quarter held out for
    calibration. Threshold selection weights each false negative as ``miss_cost`` false positives.
    """

    max_examples: int = 8000
    n_trees: int = 16
    depth: int = 6
    step_size: float = 0.4
    miss_cost: float = 2.0
    seed: int = 42


@dataclass(frozen=True)
class SpanClassifier:
    """``probability`` is a SQL expression over span features; ``thresholds`` are per PII kind."""

    probability: str
    thresholds: Mapping[str, float]


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, which replaces the spans with tags like <EMAIL>.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``probability`` and
    ``proven``; spans are sorted by start and kind. Spans that pass format validation (``proven``)
    are always kept, even if they overlap. Any other span must meet its threshold, and is dropped
    if contained in another; for identical ranges, the most probable is kept. If ``classifier`` is
    omitted, one is fitted on synthetic examples generated from this corpus. Null or empty text has
    no spans and is returned unchanged.
    """
    if classifier is None:
        classifier = fit_span_classifier(
            generate_synthetic_examples(docs, BoostingSettings.max_examples)
        )
    candidates = find_candidate_spans(select_keyed_texts(docs)).withColumns(
        build_span_features()
    )
    # The explode blocks predicate pushdown, which would inline the features into every tree branch.
    probability = F.explode(F.array(F.expr(classifier.probability))).alias(
        "probability"
    )
    scored = candidates.select("key", "start", "end", "kind", "proven", probability)
    kind_thresholds = [
        F.when(F.col("kind") == k, t) for k, t in classifier.thresholds.items()
    ]
    threshold = F.coalesce(*kind_thresholds, F.lit(DEFAULT_THRESHOLD))
    accepted = scored.filter(F.col("proven") | (F.col("probability") >= threshold))

    rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))
    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), F.desc("proven"), F.desc("probability"), rank
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = accepted.withColumn("covered", F.coalesce(prev_max_end, F.lit(0)))
    span = F.struct("start", "end", "kind", "probability", "proven")
    redaction = F.when(
        F.col("end") > F.col("covered"), F.struct("start", "end", "covered", "kind")
    )
    by_document = with_coverage.filter("proven OR end > covered").groupBy("key")
    detections = by_document.agg(
        F.sort_array(F.collect_list(F.struct("start", rank, span.alias("span")))).alias(
            "spans"
        ),
        F.sort_array(F.collect_list(redaction)).alias("cuts"),
    )
    columns = {
        "pii_spans": coalesce_empty_array("found.spans.span"),
        "redacted_text": _redact_spans(F.col("doc.text"), F.col("found.cuts")),
    }
    return join_results(docs, checkpoint(detections), columns)


def fit_span_classifier(
    annotated: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> SpanClassifier:
    """Train on ``doc_id``, ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``)."""
    keyed_docs = annotated.select(document_key().alias("key"), "text", "spans")
    sample = checkpoint(
        top_n_rows(keyed_docs, [F.xxhash64("key")], settings.max_examples)
    )
    is_positive = F.exists(
        coalesce_empty_array("spans"),
        lambda span: F.struct(span["kind"], span["start"], span["end"])
        == F.struct("kind", "start", "end"),
    )
    features = build_span_features()
    candidates = (
        find_candidate_spans(sample)
        .join(sample.drop("text"), "key")
        .withColumns(features)
    )
    held_out = F.pmod(F.xxhash64("key", F.lit(settings.seed)), F.lit(4)) == 0
    # The sample is bounded, and one sorted partition makes training reproducible on any cluster.
    ordered = candidates.repartition(1).sortWithinPartitions(
        "key", "generator", "start"
    )
    examples = checkpoint(
        ordered.select(
            *features,
            "kind",
            is_positive.cast("double").alias("label"),
            held_out.alias("held_out"),
        )
    )
    if examples.select("label", "held_out").distinct().count() < 4:
        raise ValueError(
            "too few true and false candidate spans to fit and to calibrate on"
        )

    margin_sql = _fit_boosted_trees(
        examples.filter("NOT held_out"), list(features), settings
    )
    probability_sql = _calibrate(examples.filter("held_out"), margin_sql)
    scored = examples.filter("held_out").withColumn(
        "probability", F.expr(probability_sql)
    )
    return SpanClassifier(
        probability_sql, _select_thresholds(scored, settings.miss_cost)
    )


def _fit_boosted_trees(
    examples: DataFrame, features: list[str], settings: BoostingSettings
) -> str:
    """Fit gradient-boosted trees and return their margin as a SQL expression."""
    model = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        minInstancesPerNode=5,
        maxBins=64,
        seed=settings.seed,
    ).fit(
        examples.select("label", array_to_vector(F.array(*features)).alias("features"))
    )
    terms = [
        f"{weight}d * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), features)}"
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    return f"aggregate(array({', '.join(terms)}), 0d, (sum, term) -> sum + term)"


def _tree_to_sql(lines: Iterator[str], features: list[str]) -> str:
    """Recursively convert the next subtree of Spark's ``toDebugString`` output to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.split()[-1]}d"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left = _tree_to_sql(lines, features)
    _ = next(lines)
    right = _tree_to_sql(lines, features)
    return f"if({features[int(feature_index)]} <= {threshold}d, {left}, {right})"


def _calibrate(held_out: DataFrame, margin: str) -> str:
    """Fit Platt scaling and return a SQL expression that maps the margin to a probability."""
    margins = held_out.select(
        "label", array_to_vector(F.array(F.expr(margin))).alias("features")
    )
    model = LogisticRegression(regParam=1e-4, maxIter=25).fit(margins)
    return f"1 / (1 + exp(-({model.coefficients[0]}d * {margin} + {model.intercept}d)))"


def _select_thresholds(scored: DataFrame, miss_cost: float) -> dict[str, float]:
    """Grid-search the lowest-cost threshold per kind in 0.05 steps, breaking ties towards 0.5."""
    threshold = F.col("step") / 20
    is_positive = F.col("label") == 1
    grid = scored.select("kind", "label", "probability")
    grid = grid.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(19))))
    predicted = F.col("probability") >= threshold
    cost = F.count_if(predicted & ~is_positive) + miss_cost * F.count_if(
        ~predicted & is_positive
    )
    costs = grid.groupBy("kind", "step").agg(cost.alias("cost"))
    best_threshold = F.min_by(
        threshold, F.struct("cost", F.abs(F.col("step") - 10), "step")
    )
    return dict(costs.groupBy("kind").agg(best_threshold).collect())


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag for its PII kind.

    Uses a character array because element access is O(1), while substring cost grows with offset.
    """

    def rebuild_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.transform(F.sequence(start, end - 1), lambda i: characters[i])
            return F.when(start < end, F.array_join(segment, "")).otherwise("")

        def render_segment(span: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.concat(slice_text(span["covered"], span["start"]), tag)

        tail = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), tail)

    return F.when(spans.isNull(), text).otherwise(let(F.split(text, ""), rebuild_text))
