"""Text scoring with user-supplied models."""

import pkgutil
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.models.artifacts import distribute_folder
from textmon.models.packages import resolve_text_column

Predictor = Callable[[list[str]], Sequence[float]]


class TextModel(Protocol):
    """A picklable model that loads on an executor. For file-backed models, see ``FileModel``."""

    def load(self) -> Predictor:
        """Return a batch predictor that gives one probability per raw text. Called once per task."""


@dataclass(frozen=True)
class FileModel:
    """A model backed by files in ``folder``, which need not be accessible to the executors.

    ``read`` is called once per task with the executor's copy of the folder and returns the
    predictor. It can be a callable or a ``module:function`` string, and is pickled like any other
    function in a Spark job.
    """

    folder: str
    read: Callable[[Path], Predictor] | str


@dataclass(frozen=True)
class KeywordModel:
    """A rule-based placeholder model that returns a fixed probability based on keyword presence."""

    keywords: tuple[str, ...] = ("spam", "buy now")
    with_keyword: float = 0.95
    without_keyword: float = 0.15

    def load(self) -> Predictor:
        return lambda texts: [self._probability(text.lower()) for text in texts]

    def _probability(self, text: str) -> float:
        has_keyword = any(keyword in text for keyword in self.keywords)
        return self.with_keyword if has_keyword else self.without_keyword


def score_with(texts: DataFrame, model: TextModel | FileModel) -> DataFrame:
    """Add a ``probability`` column by scoring ``text`` (or the first column if absent) with ``model``.

    Null texts are not passed to the model and get a null probability. The job fails unless the
    model returns exactly one value in [0, 1] per text.
    """
    load_predictor = _make_predictor_loader(texts.sparkSession, model)

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_predictor()
        for batch in batches:
            is_null = batch.is_null().to_numpy(zero_copy_only=False)
            probabilities = np.zeros(len(batch))
            if not is_null.all():
                probabilities[~is_null] = _predict_and_validate(
                    predict, batch.drop_null().to_pylist()
                )
            yield pa.array(probabilities, mask=is_null)

    return texts.withColumn(
        "probability", score_batches(F.col(resolve_text_column(texts)).cast("string"))
    )


def _make_predictor_loader(
    spark: SparkSession, model: TextModel | FileModel
) -> Callable[[], Predictor]:
    if not isinstance(model, FileModel):
        return model.load
    read_model = (
        pkgutil.resolve_name(model.read) if isinstance(model.read, str) else model.read
    )
    artifacts = distribute_folder(spark, model.folder)
    return lambda: read_model(artifacts.local_path())


def _predict_and_validate(predict: Predictor, texts: list[str]) -> np.ndarray:
    probabilities = np.asarray(predict(texts), dtype=np.float64)
    if probabilities.shape != (len(texts),):
        raise ValueError(
            f"the model gave results of shape {probabilities.shape} for {len(texts)} texts"
        )
    if not np.all((probabilities >= 0) & (probabilities <= 1)):
        raise ValueError("the model gave a result that is no probability from 0 to 1")
    return probabilities
