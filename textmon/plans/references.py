"""Reference datasets that the monitors use as baselines for live traffic."""

import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmon.functions.events import SENTIMENT_SERVICE
from textmon.functions.labels import DECISION_THRESHOLD
from textmon.functions.statistics import is_probability
from textmon.functions.text import clean_text
from textmon.operators import drift
from textmon.operators.corpora import REVIEWS, SPLITS, get_valid_rows
from textmon.operators.frames import union_by_name
from textmon.operators.monitors import OutputReference
from textmon.operators.ordering import top_n_rows
from textmon.operators.requests import extract_request_texts
from textmon.operators.sampling import SEED, sample_rows
from textmon.operators.text_drift import (
    TextDriftSettings,
    TextReference,
    assign_text_ids,
    count_term_weights,
)
from textmon.operators.tfidf import Vectorizer
from textmon.plans.inputs import (
    load_production_model,
    load_production_vectorizer,
    train_review_words,
)
from textmon.sources.bundles import Bundle, load_bundle, save_bundle
from textmon.sources.named_bundles import NamedBundleStore
from textmon.sources.tables import read_table
from textmon.sources.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

DETECTOR_PREFIX = "detector_"
FEATURE_COLUMNS = ("numeric_features", "category_features")


def monitoring_initialize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 1000,
    seed: int = SEED,
    settings: TextDriftSettings = TextDriftSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Save compact monitoring references, overwriting existing ones, and return the reviews used.

    ``features`` are the term weights of sampled training reviews, for text drift. ``predictions``
    are the probabilities of the first test reviews, for output drift. Pass the folder to the
    monitoring jobs as ``reference_dir``.
    """
    folder = resolve_output_folder(spark, out_dir, "references")
    model = load_production_model(spark, data_dir, model_dir)
    reviews = get_valid_rows(read_table(spark, data_dir, "reviews"), REVIEWS)
    train, test = (reviews.filter(F.col("split") == split) for split in SPLITS)
    samples_by_kind = {
        "features": sample_rows(train, "review_id", size, seed),
        "predictions": top_n_rows(test, ["review_id"], size, row_id="review_id"),
    }
    kind = F.col("reference_kind")
    position = F.row_number().over(Window.partitionBy(kind).orderBy("review_id"))
    indexed_reviews = union_by_name(
        df.select(F.lit(name).alias("reference_kind"), "review_id", "text")
        for name, df in samples_by_kind.items()
    ).select(kind, position.alias("position"), "review_id", "text")
    texts = checkpoint(
        indexed_reviews.withColumn("text", clean_text("text", model.cleaning))
    )

    train_sample = texts.filter(kind == "features")
    predictions = checkpoint(
        model.score_cleaned(texts.filter(kind == "predictions"), "text")
    )
    text_ref = TextReference.from_texts(
        model.vectorizer, train_sample.select("review_id", "text")
    )
    text_bundle = _with_detector_settings(text_ref.bundle(), settings)
    tables = {
        **text_bundle.tables,
        "reviews": union_by_name([train_sample, predictions]).drop("text"),
        "probabilities": predictions.select("probability"),
    }
    metadata = {
        **text_bundle.settings,
        "positive_ratio": OutputReference(predictions).positive_ratio,
    }
    save_bundle(spark, Bundle(tables, metadata), folder, replace=True)
    return load_references(spark, folder).tables["reviews"]


def monitoring_references_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_names: tuple[str, ...] = ("production", "candidate"),
) -> DataFrame:
    """Populate a store of named references and return summary statistics for each stored feature.

    ``texts`` is set from the training reviews, then overwritten with the live sentiment requests.
    Each ``detector_N`` is set to its reference rows, and ``predictions`` to the sentiment scores of
    each of ``model_names`` in turn. Use ``ReferenceStore`` to set references from other tables.
    """
    store = ReferenceStore(
        spark, resolve_output_folder(spark, out_dir, "reference-store")
    )
    vectorizer = load_production_vectorizer(spark, data_dir)
    live_texts = extract_request_texts(
        read_table(spark, data_dir, "api_requests"), SENTIMENT_SERVICE
    )
    for texts in (train_review_words(spark, data_dir), live_texts):
        store.set_drift_reference("texts", texts=texts, vectorizer=vectorizer)

    samples = read_named_samples(spark, data_dir)
    store.set_feature_references(samples.filter("side = 'reference'"), names=samples)

    scores = read_table(spark, data_dir, "holdout_scores").filter("task = 'sentiment'")
    for model_name in model_names:
        store.set_prediction_reference(
            "predictions", scores.filter(scores.model_name == model_name)
        )
    return store.describe()


class ReferenceStore:
    """A folder of named references. Setting a reference overwrites it atomically.

    The text, ratio and output checks take ``folder/name`` as their ``reference_dir``. The feature
    checks take the folder, and use ``detector_N`` for detector N. Checks use the detector type and
    settings saved with a reference unless the caller overrides them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._bundles = NamedBundleStore(spark, str(folder))

    def exists(self) -> bool:
        return self._bundles.exists()

    def set_drift_reference(
        self,
        name: str,
        texts: DataFrame | None = None,
        vectorizer: Vectorizer | None = None,
        features: DataFrame | None = None,
        detector_type: str = "ks",
        settings: TextDriftSettings = TextDriftSettings(),
    ) -> None:
        """Save a drift reference from ``features`` (``FEATURE_COLUMNS``), else ``texts`` (``text``).

        Text references have no categorical features, so their detector type is always ``ks``.
        """
        if features is not None:
            single_row_df = self._spark.range(1, numPartitions=1).select()
            bundle = Bundle(
                {"features": self._feature_rows(features), "names": single_row_df}, {}
            )
        elif texts is not None and vectorizer is not None:
            if detector_type == "chi2":
                log.warning("the text reference %s is tested by ks, not by chi2", name)
            texts_with_ids = assign_text_ids(texts)
            detector_type = "ks"
            bundle = TextReference.from_texts(vectorizer, texts_with_ids).bundle()
        else:
            raise ValueError(
                f"the reference {name} needs features, or texts and a vectorizer"
            )
        self._bundles.save_one(
            _with_detector_settings(bundle, settings, detector_type), name
        )

    def set_feature_references(
        self,
        features: DataFrame,
        names: DataFrame,
        detector_type: str = "tabular",
        settings: TextDriftSettings = TextDriftSettings(),
    ) -> None:
        """Bulk-save one reference per ``name`` in ``names`` from the matching ``features`` rows."""
        names = checkpoint(names.select("name").distinct())
        bundle = Bundle(
            {"features": self._feature_rows(features, "name"), "names": names}, {}
        )
        self._bundles.save(
            _with_detector_settings(bundle, settings, detector_type), names
        )

    def set_prediction_reference(self, name: str, probabilities: DataFrame) -> None:
        """Save a prediction reference from the ``probability`` values in [0, 1]."""
        valid_df = probabilities.select("probability").filter(
            is_probability("probability")
        )
        self._bundles.save_one(
            Bundle({"probabilities": valid_df}, {"threshold": DECISION_THRESHOLD}), name
        )

    def features(self) -> DataFrame:
        """Return ``name`` and the ``FEATURE_COLUMNS`` of all feature references."""
        tables = [bundle.tables.get("features") for bundle in self._bundles.load_all()]
        return self._feature_rows(
            union_by_name([self._no_features(), *filter(None, tables)]), "name"
        )

    def feature_settings(self) -> DataFrame:
        """Return ``name``, ``detector_type`` and ``significance`` of all feature references."""

        def with_settings(
            names: DataFrame, detector_type: str, significance: float
        ) -> DataFrame:
            settings = {
                "detector_type": detector_type,
                "significance": float(significance),
            }
            return names.select(
                "name", *[F.lit(value).alias(name) for name, value in settings.items()]
            )

        settings_dfs = [
            with_settings(
                tables["names"],
                settings["detector_type"],
                settings["drift"]["significance"],
            )
            for tables, settings in (
                (b.tables, b.settings) for b in self._bundles.load_all()
            )
            if "names" in tables
        ]
        return union_by_name([with_settings(self._no_features(), "", 0), *settings_dfs])

    def describe(self) -> DataFrame:
        """Return the count, non-zero count and range of each reference's numeric features."""
        reference_df = self.features().withColumn("side", F.lit("reference"))
        numeric_df = drift.explode_numeric_features(
            reference_df, ["name"], "numeric_features"
        )
        value_dfs = [
            numeric_df.select(
                "name", F.expr("string(feature_index) AS feature"), "value"
            )
        ]
        for tables in (bundle.tables for bundle in self._bundles.load_all()):
            if "term_steps" in tables:
                counts = count_term_weights(tables["term_steps"])
                counts_with_terms = counts.join(
                    tables["vocabulary"], ["name", "term_index"]
                )
                value_dfs.append(
                    counts_with_terms.selectExpr(
                        "name", "term AS feature", "value", "n"
                    )
                )
            if "probabilities" in tables:
                columns = ("name", "'probability' AS feature", "probability AS value")
                positive_expr = f"int(probability >= {DECISION_THRESHOLD}) AS positive"
                value_dfs.append(
                    tables["probabilities"].selectExpr(*columns, positive_expr)
                )
        schema_df = (
            value_dfs[0].limit(0).withColumns({"n": F.lit(1), "positive": F.lit(1)})
        )
        value_counts = union_by_name([*value_dfs, schema_df]).fillna({"n": 1})
        return value_counts.groupBy(
            F.col("name").alias("reference_name"), "feature"
        ).agg(
            F.sum("n").alias("n_values"),
            F.sum(F.expr("if(value = 0, 0, n)")).alias("n_nonzero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("positive").alias("positive_ratio"),
        )

    def _feature_rows(self, features: DataFrame, *extra_columns: str) -> DataFrame:
        """Select ``extra_columns`` and ``FEATURE_COLUMNS``; a missing feature column becomes null."""
        return union_by_name([features, self._no_features()]).select(
            *extra_columns, *FEATURE_COLUMNS
        )

    def _no_features(self) -> DataFrame:
        fields = zip(
            ("name", *FEATURE_COLUMNS), ("string", "array<double>", "array<string>")
        )
        columns = [
            F.lit(None).cast(data_type).alias(name) for name, data_type in fields
        ]
        return self._spark.range(0).select(columns).limit(0)


def load_references(spark: SparkSession, folder: str) -> Bundle | None:
    """Load a ``monitoring_initialize`` bundle or a store entry; warn and return None if missing."""
    store_dir, _, name = str(folder).rstrip("/").rpartition("/")
    bundle = load_bundle(spark, folder) or NamedBundleStore(
        spark, store_dir or "."
    ).load(name)
    if bundle is None:
        log.warning("no reference in %s", folder)
    return bundle


def text_reference(
    spark: SparkSession, data_dir: str, reference_dir: str | None = None
) -> TextReference:
    """Load the text reference from ``reference_dir``; if unset, use all cleaned training reviews."""
    if reference_dir is None:
        vectorizer = load_production_vectorizer(spark, data_dir)
        reference = TextReference.from_texts(
            vectorizer, train_review_words(spark, data_dir)
        )
        return replace(reference, steps=checkpoint(reference.steps))
    bundle = load_references(spark, reference_dir)
    if bundle is None or "term_steps" not in bundle.tables:
        empty_vocabulary = spark.createDataFrame([], "term string, idf double")
        empty_texts = spark.createDataFrame([], "review_id bigint, text string")
        return TextReference.from_texts(Vectorizer(empty_vocabulary), empty_texts)
    return TextReference.from_bundle(bundle)


def output_reference(
    spark: SparkSession, data_dir: str, reference_dir: str | None = None
) -> OutputReference:
    """Load the output reference from ``reference_dir``; if unset, use production holdout scores."""
    if reference_dir is None:
        scores = read_table(spark, data_dir, "holdout_scores")
        return OutputReference(
            scores.filter("task = 'sentiment' and model_name = 'production'")
        )
    bundle = load_references(spark, reference_dir)
    if bundle is None or "probabilities" not in bundle.tables:
        return OutputReference(spark.createDataFrame([], "probability double"))
    return OutputReference(bundle.tables["probabilities"])


def feature_samples(
    spark: SparkSession, tables_dir: str, reference_dir: str | None = None
) -> DataFrame:
    """Read ``feature_samples``, replacing its reference rows with those in ``reference_dir`` if set."""
    samples = read_table(spark, tables_dir, "feature_samples")
    if reference_dir is None:
        return samples
    reference_df = select_detector_rows(ReferenceStore(spark, reference_dir).features())
    current_df = samples.filter("side != 'reference'")
    return union_by_name(
        [current_df, reference_df.withColumn("side", F.lit("reference"))]
    )


def read_named_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``feature_samples`` and add ``name``, the reference store key of each row's detector."""
    name = F.concat(F.lit(DETECTOR_PREFIX), "detector_id")
    return read_table(spark, tables_dir, "feature_samples").withColumn("name", name)


def select_detector_rows(store_df: DataFrame) -> DataFrame:
    """Filter store rows to detector references, replacing ``name`` with the parsed ``detector_id``."""
    detector_id = F.regexp_extract(
        "name", f"^{DETECTOR_PREFIX}(-?[0-9]+)$", 1
    ).try_cast("bigint")
    return (
        store_df.withColumn("detector_id", detector_id)
        .filter("detector_id is not null")
        .drop("name")
    )


def _with_detector_settings(
    bundle: Bundle, settings: TextDriftSettings, detector_type: str = "ks"
) -> Bundle:
    overrides = {
        "detector_type": drift.normalize_detector_type(detector_type),
        "drift": asdict(settings),
    }
    return Bundle(bundle.tables, {**bundle.settings, **overrides})
