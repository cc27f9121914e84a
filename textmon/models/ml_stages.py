"""Spark ML stages for text cleaning, TF-IDF and logistic regression, and the sentiment pipeline.

The stages can be combined with built-in stages, tuned with Spark's validators, and saved and loaded
through ``PipelineModel``. A fitted pipeline supports both batch and streaming DataFrames, as long
as its vocabulary is small enough to be broadcast.
"""

from dataclasses import asdict
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.labels import SENTIMENT_NAMES, DECISION_THRESHOLD
from textmon.functions.text import Cleaning, clean_text
from textmon.models.sentiment import (
    RegressionSettings,
    SentimentModel,
    fit_regression,
    add_probability,
)
from textmon.operators.tfidf import TfidfSettings, Vectorizer, fit_vectorizer
from textmon.sources.workspace import checkpoint


def build_sentiment_pipeline(
    cleaning: Cleaning = Cleaning(),
    tfidf: TfidfSettings = TfidfSettings(),
    regression: RegressionSettings = RegressionSettings(),
    threshold: float = DECISION_THRESHOLD,
) -> Pipeline:
    """Build a pipeline to fit on raw ``text`` and ``label``.

    The fitted pipeline produces the same output as one from ``to_pipeline_model``.
    """
    vectorizer = Tfidf(
        maxTerms=tfidf.max_terms,
        ngramRange=tfidf.ngram_range,
        minDocs=tfidf.min_docs,
        maxDocShare=tfidf.max_doc_share,
    )
    classifier = PenalisedRegression(
        penalty=regression.penalty,
        maxIter=regression.max_iterations,
        tol=regression.tolerance,
    )
    cleaner = TextCleaner.of(cleaning.for_words())
    return Pipeline(
        stages=[cleaner, vectorizer, classifier, _build_prediction_stage(threshold)]
    )


def to_pipeline_model(model: SentimentModel) -> PipelineModel:
    """Convert a sentiment model to a ``PipelineModel`` that scores raw ``text``.

    The pipeline adds ``probability``, ``predicted`` and ``sentiment``, all null for null text.
    """
    vectorizer = model.vectorizer
    terms = model.vectorizer.terms
    coefficients = _coefficients_to_df(
        terms.sparkSession, vectorizer.values("coefficient")
    )
    stages = [
        TextCleaner.of(model.cleaning.for_words()),
        TfidfModel(terms.select("term", "idf"), ngramRange=vectorizer.ngram_range),
        PenalisedRegressionModel(coefficients, intercept=model.intercept),
        _build_prediction_stage(model.threshold),
    ]
    return PipelineModel(stages)


def param(name: str, converter: Any, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class KeywordArgsStage(
    HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for stages that accept their params as keyword arguments."""

    DEFAULTS: ClassVar[dict[str, Any]]

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**params)


class FittedStage(KeywordArgsStage, Model):
    """A stage that holds its learned values in ``table``, saved as Parquet alongside its params."""

    def __init__(self, table: DataFrame | None = None, **params: Any):
        super().__init__(**params)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _FittedStageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FittedStageReader(cls)


class _FittedStageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/data")


class _FittedStageReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/data")
        return stage


class TextCleaner(KeywordArgsStage, Transformer):
    """Transformer that applies ``clean_text`` to the input column."""

    steps = param(
        "steps", TypeConverters.toListString, "the fields of Cleaning that are on"
    )
    DEFAULTS = {
        "inputCol": "text",
        "outputCol": "clean_text",
        "steps": list(asdict(Cleaning())),
    }

    @classmethod
    def of(cls, cleaning: Cleaning) -> "TextCleaner":
        return cls(
            steps=[step for step, enabled in asdict(cleaning).items() if enabled]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        enabled_steps = dict.fromkeys(self.getOrDefault(self.steps), True)
        cleaning = Cleaning(
            **dict.fromkeys(self.DEFAULTS["steps"], False) | enabled_steps
        )
        return dataset.withColumn(
            self.getOutputCol(), clean_text(self.getInputCol(), cleaning)
        )


class _HasNgramRange(Params):
    ngramRange = param(
        "ngramRange", TypeConverters.toListInt, "fewest and most words of a term"
    )


class TfidfModel(FittedStage, _HasNgramRange):
    """Converts cleaned text to L2-normalised vectors using a table of ``term`` and ``idf``."""

    DEFAULTS = {
        "inputCol": "clean_text",
        "outputCol": "features",
        "ngramRange": TfidfSettings.ngram_range,
    }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectorizer = Vectorizer(self.table, self.getOrDefault(self.ngramRange))
        return vectorizer.vectors(dataset, self.getInputCol(), self.getOutputCol())


class Tfidf(KeywordArgsStage, Estimator, _HasNgramRange):
    """Estimator that fits a TF-IDF vocabulary with ``fit_vectorizer``."""

    maxTerms = param(
        "maxTerms", TypeConverters.toInt, "how many of the commonest terms to keep"
    )
    minDocs = param(
        "minDocs", TypeConverters.toInt, "the fewest documents that a term is in"
    )
    maxDocShare = param(
        "maxDocShare", TypeConverters.toFloat, "the largest share that it is in"
    )
    DEFAULTS = {
        **TfidfModel.DEFAULTS,
        "maxTerms": TfidfSettings.max_terms,
        "minDocs": TfidfSettings.min_docs,
        "maxDocShare": TfidfSettings.max_doc_share,
    }

    def _fit(self, dataset: DataFrame) -> TfidfModel:
        param_names = ("maxTerms", "ngramRange", "minDocs", "maxDocShare")
        settings = TfidfSettings(*map(self.getOrDefault, param_names))
        terms = fit_vectorizer(dataset, self.getInputCol(), settings).terms
        return self._copyValues(TfidfModel(terms.select("term", "idf")))


class PenalisedRegressionModel(FittedStage):
    """Predicts each vector's class 1 probability using a table of ``index`` and ``coefficient``."""

    intercept = param(
        "intercept", TypeConverters.toFloat, "the linear score of a zero vector"
    )
    DEFAULTS = {"inputCol": "features", "outputCol": "probability", "intercept": 0.0}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coefficients = self.table.toArrow().sort_by("index")["coefficient"].to_numpy()
        columns = (self.getInputCol(), self.getOutputCol())
        return add_probability(
            dataset, coefficients, self.getOrDefault(self.intercept), *columns
        )


class PenalisedRegression(KeywordArgsStage, Estimator, HasLabelCol, HasMaxIter, HasTol):
    """Logistic regression via ``fit_regression``; the L2 penalty is relative to the summed loss."""

    penalty = param(
        "penalty", TypeConverters.toFloat, "the factor of half the squared weights"
    )
    DEFAULTS = {
        "inputCol": "features",
        "outputCol": "probability",
        "penalty": RegressionSettings.penalty,
        "maxIter": RegressionSettings.max_iterations,
        "tol": RegressionSettings.tolerance,
    }

    def _fit(self, dataset: DataFrame) -> PenalisedRegressionModel:
        settings = RegressionSettings(
            *map(self.getOrDefault, ("penalty", "maxIter", "tol"))
        )
        label = F.col(self.getLabelCol()).cast("int")
        train_df = dataset.select(label, self.getInputCol()).toDF("label", "features")
        fitted = fit_regression(checkpoint(train_df), settings)
        coefficients = _coefficients_to_df(dataset.sparkSession, fitted.coefficients)
        return self._copyValues(
            PenalisedRegressionModel(coefficients, intercept=fitted.intercept)
        )


def _build_prediction_stage(threshold: float) -> SQLTransformer:
    statement = f"""
        SELECT *, int(probability >= {float(threshold)!r}D) AS predicted,
               elt(predicted + 1, '{SENTIMENT_NAMES[0]}', '{SENTIMENT_NAMES[1]}') AS sentiment
        FROM (SELECT * EXCEPT (clean_text, features, probability),
                     if(text IS NULL, NULL, probability) AS probability
              FROM __THIS__)
    """
    return SQLTransformer(statement=statement)


def _coefficients_to_df(spark: SparkSession, coefficients: np.ndarray) -> DataFrame:
    table = pa.table(
        {"index": np.arange(len(coefficients)), "coefficient": coefficients}
    )
    return spark.createDataFrame(table).coalesce(1)
