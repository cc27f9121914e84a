"""Spark ML stages for sequence encoding and the spam networks, and the spam pipeline.

Like the sentiment stages, they work with Spark's tuning and persistence classes. A fitted pipeline
operates row by row, and so supports streaming, as long as its vocabulary and parameters are small
enough to be broadcast. A larger model looks up rare tokens with a join and is batch-only.
"""

from dataclasses import asdict, astuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmon.functions.labels import DECISION_THRESHOLD
from textmon.functions.text import Cleaning
from textmon.models.ml_stages import FittedStage, KeywordArgsStage, TextCleaner, param
from textmon.models.networks import NETWORKS, Network
from textmon.models.parameters import Parameters
from textmon.models.spam import SpamModel, score_sequences
from textmon.models.training import TrainingSettings, train
from textmon.operators.sequences import Encoder, SequenceSettings, build_vocabulary
from textmon.sources.workspace import checkpoint

# Param names for the fields of SequenceSettings and TrainingSettings, in field order.
_SEQUENCE_PARAMS = ("length", "minFrequency", "padToken", "unknownToken")
_TRAINING_PARAMS = (
    *(
        "network",
        "epochs",
        "batchSize",
        "learningRate",
        "embeddingSize",
        "hiddenSize",
        "dropout",
    ),
    *("rowsPerShard", "exchangesPerEpoch", "seed"),
)


def build_spam_pipeline(
    cleaning: Cleaning = Cleaning(),
    sequences: SequenceSettings = SequenceSettings(),
    training: TrainingSettings = TrainingSettings(),
    threshold: float = DECISION_THRESHOLD,
) -> Pipeline:
    """Build a pipeline to fit on ``message_id``, raw ``text`` and a ``label`` of 0 or 1."""
    encoder = TokenSequences(**_settings_to_params(_SEQUENCE_PARAMS, sequences))
    classifier = SequenceClassifier(**_settings_to_params(_TRAINING_PARAMS, training))
    return Pipeline(
        stages=[
            TextCleaner.of(cleaning),
            encoder,
            classifier,
            _build_prediction_stage(threshold),
        ]
    )


def to_spam_pipeline_model(model: SpamModel) -> PipelineModel:
    """Convert a spam model to a ``PipelineModel`` that scores raw ``text``.

    The pipeline adds ``probability`` and ``predicted``, both null for null text.
    """
    stages = [
        TextCleaner.of(model.cleaning),
        TokenSequencesModel(model.vocabulary, length=model.sequence_length),
        SequenceClassifierModel.of(model.network, model.parameters),
        _build_prediction_stage(model.threshold),
    ]
    return PipelineModel(stages)


def _settings_to_params(
    names: tuple[str, ...], settings: SequenceSettings | TrainingSettings
) -> dict:
    pairs = zip(names, astuple(settings), strict=True)
    return {name: value for name, value in pairs if value is not None}


class _HasIdCol(Params):
    idCol = param(
        "idCol", TypeConverters.toString, "whole numbers that order the train rows"
    )


class _HasLength(Params):
    length = param(
        "length", TypeConverters.toInt, "the tokens that a text is cut or padded to"
    )


class _HasNetwork(Params):
    network = param("network", TypeConverters.toString, f"one of {list(NETWORKS)}")


class TokenSequencesModel(FittedStage, _HasLength):
    """Encodes cleaned text as padded sequences using a table of ``token`` and ``token_id``.

    The output column's metadata carries ``vocabulary_size`` for downstream stages.
    """

    DEFAULTS = {
        "inputCol": "clean_text",
        "outputCol": "input_ids",
        "length": SequenceSettings.length,
    }

    _prepared_for: tuple[DataFrame, int] | None = None

    def _prepare(self) -> tuple[Encoder, int]:
        """Return the encoder and vocabulary size, cached across calls and copies of this stage."""
        cache_key = (self.table, self.getOrDefault(self.length))
        if self._prepared_for != cache_key:
            self._prepared, self._prepared_for = (
                Encoder(*cache_key),
                self.table.count(),
            ), cache_key
        return self._prepared

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder, vocab_size = self._prepare()
        packed = _pack_input_columns(dataset, self.getInputCol(), "text")
        if encoder.joins_rare_tokens:
            # The generated ids depend on row order, so checkpoint them before use.
            packed = checkpoint(
                packed.withColumn("row_id", F.monotonically_increasing_id())
            )
        encoded = encoder.encode(packed, "row_id", "text")
        return _unpack_input_columns(
            encoded, "input_ids", self.getOutputCol(), vocabulary_size=vocab_size
        )


class TokenSequences(KeywordArgsStage, Estimator, _HasIdCol, _HasLength):
    """Estimator that assigns token ids with ``build_vocabulary``."""

    minFrequency = param(
        "minFrequency", TypeConverters.toInt, "how often a kept token occurs"
    )
    padToken = param("padToken", TypeConverters.toString, "the name of the padding")
    unknownToken = param(
        "unknownToken", TypeConverters.toString, "the name of unknown tokens"
    )
    DEFAULTS = {
        **TokenSequencesModel.DEFAULTS,
        **_settings_to_params(_SEQUENCE_PARAMS, SequenceSettings()),
        "idCol": "message_id",
    }

    def _fit(self, dataset: DataFrame) -> TokenSequencesModel:
        settings = SequenceSettings(*map(self.getOrDefault, _SEQUENCE_PARAMS))
        texts = dataset.select(self.getOrDefault(self.idCol), self.getInputCol())
        vocabulary = build_vocabulary(
            texts.toDF("row_id", "text"), "row_id", "text", settings
        )
        return self._copyValues(TokenSequencesModel(checkpoint(vocabulary)))


class SequenceClassifierModel(FittedStage, _HasNetwork):
    """Predicts each sequence's class 1 probability.

    Its table holds the ``values`` for each ``token_id``. The dense parameter rows come first, with
    negative ids.
    """

    shape = param("shape", TypeConverters.identity, "the sizes of the network, by name")
    DEFAULTS = {
        "inputCol": "input_ids",
        "outputCol": "probability",
        "network": "bag",
        "shape": {},
    }

    @classmethod
    def of(cls, network: Network, parameters: Parameters) -> "SequenceClassifierModel":
        return cls(parameters.rows, network=network.kind, shape=asdict(network))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network = NETWORKS[self.getOrDefault(self.network)](
            **self.getOrDefault(self.shape)
        )
        parameters = Parameters.from_rows(self.table)
        packed = _pack_input_columns(dataset, self.getInputCol(), "input_ids")
        scored = score_sequences(packed, network, parameters)
        return _unpack_input_columns(scored, "probability", self.getOutputCol())


class SequenceClassifier(
    KeywordArgsStage, Estimator, _HasIdCol, _HasNetwork, HasLabelCol, HasSeed
):
    """Fits a network with ``train`` and keeps its best epoch. See ``TrainingSettings``."""

    epochs = param("epochs", TypeConverters.toInt, "the passes over the train rows")
    batchSize = param(
        "batchSize", TypeConverters.toInt, "the rows of one optimiser step"
    )
    learningRate = param(
        "learningRate", TypeConverters.toFloat, "if unset, that of the network"
    )
    embeddingSize = param(
        "embeddingSize", TypeConverters.toInt, "the LSTM's numbers per token"
    )
    hiddenSize = param(
        "hiddenSize", TypeConverters.toInt, "the size of the LSTM's state"
    )
    dropout = param(
        "dropout", TypeConverters.toFloat, "the share of that state to drop"
    )
    rowsPerShard = param(
        "rowsPerShard", TypeConverters.toInt, "a task's rows between exchanges"
    )
    exchangesPerEpoch = param(
        "exchangesPerEpoch", TypeConverters.toInt, "if unset, by the rows"
    )
    DEFAULTS = {
        "inputCol": "input_ids",
        "outputCol": "probability",
        "idCol": "message_id",
        **_settings_to_params(_TRAINING_PARAMS, TrainingSettings()),
    }

    def _fit(self, dataset: DataFrame) -> SequenceClassifierModel:
        params = {key.name: value for key, value in self.extractParamMap().items()}
        settings = TrainingSettings(*map(params.get, _TRAINING_PARAMS))
        label = F.col(self.getLabelCol()).cast("float")
        train_df = dataset.select(params["idCol"], self.getInputCol(), label)
        train_df = checkpoint(train_df.toDF("row_id", "input_ids", "label"))
        result = train(
            train_df,
            "row_id",
            _get_vocabulary_size(dataset, self.getInputCol()),
            settings,
        )
        model = SequenceClassifierModel.of(settings.build_network(), result.parameters)
        return self._copyValues(model)


def _get_vocabulary_size(dataset: DataFrame, sequence_col: str) -> int:
    size = dataset.schema[sequence_col].metadata.get("vocabulary_size")
    if size is None:
        raise ValueError(
            f"the column {sequence_col} has no vocabulary_size in its metadata"
        )
    return size


def _pack_input_columns(dataset: DataFrame, input_col: str, alias: str) -> DataFrame:
    """Pack the caller's columns into a struct to avoid name collisions with operator columns."""
    return dataset.select(F.struct("*").alias("row"), F.col(input_col).alias(alias))


def _unpack_input_columns(
    df: DataFrame, result_col: str, alias: str, **metadata: int
) -> DataFrame:
    fields = [field for field in df.schema["row"].dataType if field.name != alias]
    cols = [
        F.col("row")[field.name].alias(field.name, metadata=field.metadata)
        for field in fields
    ]
    return df.select(*cols, F.col(result_col).alias(alias, metadata=metadata))


def _build_prediction_stage(threshold: float) -> SQLTransformer:
    statement = f"""
        SELECT *, int(probability >= {float(threshold)!r}D) AS predicted
        FROM (SELECT * EXCEPT (clean_text, input_ids, probability),
                     if(text IS NULL, NULL, probability) AS probability
              FROM __THIS__)
    """
    return SQLTransformer(statement=statement)
