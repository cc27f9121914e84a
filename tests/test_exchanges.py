"""Tests that training keeps model parameters on the executors, regardless of partitioning."""

import numpy as np
import pyarrow as pa
import pytest
from textmon.models import spam_stages

N_TOKENS = 3000


@pytest.fixture
def sequences(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    input_ids = rng.integers(2, 2000, (400, 8)) + 1000 * labels[:, None]
    table = pa.table(
        {"id": range(400), "input_ids": list(input_ids), "label": np.float32(labels)}
    )
    return spark.createDataFrame(table).withMetadata(
        "input_ids", {"vocabulary_size": N_TOKENS}
    )


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the row count of each Arrow table collected to the driver."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        row_counts.append(len(table))
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return row_counts


def test_fit_collects_only_bias_regardless_of_exchange_count(sequences, fetched):
    spam_stages.SequenceClassifier(idCol="id", epochs=1, exchangesPerEpoch=4).fit(
        sequences
    )
    assert sum(fetched) == 1


def test_scoring_collects_each_parameter_row_once(sequences, fetched):
    model = spam_stages.SequenceClassifier(idCol="id", epochs=2).fit(sequences)
    assert (
        model.transform(sequences).filter("probability BETWEEN 0 AND 1").count() == 400
    )
    assert [n_rows for n_rows in fetched if n_rows > 1] == [N_TOKENS]
