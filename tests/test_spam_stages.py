import pytest
from textmon.functions.text import Cleaning
from textmon.models.spam_stages import (
    SequenceClassifier,
    TokenSequences,
)
from textmon.sources.tables import read_table

PREDICTION_COLUMNS = ("message_id", "probability", "predicted")


def test_token_sequences_encode_text_with_custom_column_names(spark):
    df = spark.createDataFrame(
        [(1, "b a b c"), (2, "a b"), (3, None)], "n int, body string"
    )
    stage = TokenSequences(
        idCol="n", inputCol="body", outputCol="ids", length=4, minFrequency=2
    )
    encoded_df = stage.fit(df).transform(df)
    assert [row.ids for row in sorted(encoded_df.collect())] == [
        [2, 3, 2, 1],
        [3, 2, 0, 0],
        [0] * 4,
    ]
    assert encoded_df.schema["ids"].metadata == {"vocabulary_size": 4}


def test_classifier_rejects_sequences_without_vocabulary_size(spark):
    df = spark.sql("SELECT 1 AS message_id, array(2L, 0L) AS input_ids, 1 AS label")
    with pytest.raises(ValueError, match="vocabulary_size"):
        SequenceClassifier().fit(df)
