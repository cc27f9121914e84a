"""The sentiment model: logistic regression on TF-IDF weights."""

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.errors import ModelError
from textmon.functions.labels import DECISION_THRESHOLD, sentiment_name, serving_label
from textmon.functions.statistics import sigmoid
from textmon.functions.text import Cleaning, clean_text
from textmon.models.packages import load_package, save_package, resolve_text_column
from textmon.operators.tfidf import Vectorizer

INTERCEPT = "<intercept>"

# Every iteration is a Spark job, so each task needs enough rows to justify its scheduling overhead.
_MIN_ROWS_PER_TASK = 2_000


@dataclass(frozen=True)
class SentimentModel:
    """End-to-end model from raw text to a probability. Each term has a ``coefficient``."""

    vectorizer: Vectorizer
    intercept: float
    cleaning: Cleaning = Cleaning()
    threshold: float = DECISION_THRESHOLD

    @classmethod
    def from_terms(
        cls,
        terms: DataFrame,
        cleaning: Cleaning = Cleaning(),
        threshold: float = DECISION_THRESHOLD,
    ) -> "SentimentModel":
        """Build a model from (term, idf, coefficient) rows, which may include an intercept row."""
        is_intercept = F.col("term") == INTERCEPT
        intercept_row = terms.filter(is_intercept).select("coefficient").first()
        intercept = intercept_row.coefficient if intercept_row else 0.0
        return cls(
            Vectorizer(terms.filter(~is_intercept)), intercept, cleaning, threshold
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        package = load_package(spark, path, "sentiment")
        settings = package.settings
        return cls(
            Vectorizer(package.tables["terms"], settings["ngram_range"]),
            settings["intercept"],
            Cleaning(**settings["cleaning"]),
            settings["threshold"],
        )

    def save(self, path: str, force: bool = False) -> None:
        terms = self.vectorizer.terms.select("term", "term_index", "idf", "coefficient")
        settings = {
            "ngram_range": self.vectorizer.ngram_range,
            "intercept": self.intercept,
            "cleaning": asdict(self.cleaning),
            "threshold": self.threshold,
        }
        save_package(path, "sentiment", {"terms": terms}, settings, force)

    def coefficients(self) -> DataFrame:
        """Return each ``term`` and its ``coefficient``, plus one row for the intercept."""
        terms = self.vectorizer.terms.select("term", "coefficient")
        one_row = terms.sparkSession.range(1, numPartitions=1)
        return terms.union(one_row.select(F.lit(INTERCEPT), F.lit(self.intercept)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` that each raw text is positive, or null if the text is null."""
        text_col = resolve_text_column(df)
        cleaned = df.withColumn(
            "_clean", clean_text(text_col, self.cleaning.for_words())
        )
        scored = self.score_cleaned(cleaned, "_clean").drop("_clean")
        return scored.withColumn(
            "probability", F.when(F.col(text_col).isNotNull(), scored.probability)
        )

    def score_cleaned(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the ``probability`` for text that has already been cleaned."""
        with_dot_product = self.vectorizer.dot(df, text_col, "coefficient", "_sum")
        probability = sigmoid(F.col("_sum") + self.intercept)
        return with_dot_product.withColumn("probability", probability).drop("_sum")

    def score_vectors(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features``, built with this model's vocabulary, with their ``probability``."""
        coefficients = self.vectorizer.values("coefficient")
        return add_probability(vectors, coefficients, self.intercept).drop("features")

    def predict(self, df: DataFrame, label: str = "label") -> DataFrame:
        """Add the serving outputs: ``probability``, the class as ``label``, and ``sentiment``."""
        labelled = self.score(df).withColumn(
            label, serving_label("probability", self.threshold)
        )
        return labelled.withColumn("sentiment", sentiment_name(label))


def add_probability(
    vectors: DataFrame,
    coefficients: np.ndarray,
    intercept: float,
    features_col: str = "features",
    output_col: str = "probability",
) -> DataFrame:
    """Add the logistic regression probability for an ML vector column, without leaving the JVM."""
    weights = Vectors.dense(coefficients)
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol=features_col, outputCol="_products"
    )
    dot_product = F.aggregate(
        F.unwrap_udt("_products")["values"], F.lit(0.0), lambda a, b: a + b
    )
    products = scaler.transform(vectors)
    return products.withColumn(output_col, sigmoid(dot_product + intercept)).drop(
        "_products"
    )


@dataclass(frozen=True)
class RegressionSettings:
    """Hyperparameters for minimising ``penalty / 2 * |w|^2`` plus the log loss summed over rows.

    Training is deterministic; the seed is only recorded with the run for comparison with others.
    """

    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-4
    seed: int = 42


@dataclass(frozen=True)
class FittedRegression:
    """A fitted logistic regression.

    ``losses`` is the objective history, averaged over rows and starting from all-zero parameters.
    """

    coefficients: np.ndarray
    intercept: float
    n_rows: int
    losses: list[float]

    def as_model(
        self, vectorizer: Vectorizer, cleaning: Cleaning, threshold: float
    ) -> SentimentModel:
        """Build a model by attaching the coefficients to the vocabulary used for training."""
        weighted = vectorizer.with_values("coefficient", self.coefficients)
        return SentimentModel(weighted, self.intercept, cleaning, threshold)


def fit_regression(
    train_df: DataFrame, settings: RegressionSettings = RegressionSettings()
) -> FittedRegression:
    """Fit a logistic regression of ``label`` (0 or 1) on the unscaled ``features`` of all rows."""
    class_counts = dict(train_df.groupBy("label").count().collect())
    if set(class_counts) != {0, 1}:
        raise ModelError(
            f"training needs both classes, but found {sorted(class_counts)}"
        )
    n_rows = sum(class_counts.values())
    # Spark regularises the mean loss, not the sum. It also initialises the intercept to the log
    # odds of the classes, a step that does not count towards maxIter.
    estimator = LogisticRegression(
        regParam=settings.penalty / n_rows,
        standardization=False,
        maxIter=settings.max_iterations - 1,
        tol=settings.tolerance,
    )
    n_partitions = math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    fitted = estimator.fit(train_df.select("label", "features").coalesce(n_partitions))
    losses = fitted.summary.objectiveHistory
    if class_counts[0] != class_counts[1]:
        losses = [math.log(2), *losses]
    return FittedRegression(
        fitted.coefficients.toArray(), fitted.intercept, n_rows, losses
    )
