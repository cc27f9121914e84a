"""Tests for data transfer between the driver, the JVM and Python during text encoding and scoring."""

import numpy as np
import pytest
from textmon.models.spam_stages import TokenSequencesModel

N_TOKENS = 30_000


@pytest.fixture
def vocabulary(spark):
    return spark.range(N_TOKENS).selectExpr(
        "concat('wörd', id) AS token", "id AS token_id"
    )


@pytest.fixture
def texts(spark):
    rows = [(0, "wörd7 new wörd29999 wörd2"), (1, "wörd5"), (2, ""), (3, None)]
    return spark.createDataFrame(rows, "id bigint, text string")


@pytest.fixture
def fetched_bytes(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def collect_input_ids(encoded_df):
    return [row.input_ids for row in sorted(encoded_df.collect())]


def test_vocabulary_is_collected_once_across_stage_copies(
    vocabulary, texts, fetched_bytes
):
    stage = TokenSequencesModel(vocabulary, inputCol="text", length=2)
    for get_stage in (lambda: stage, stage.copy):
        assert collect_input_ids(get_stage().transform(texts)) == [
            [7, 1],
            [5, 0],
            [0, 0],
            [0, 0],
        ]
    assert len(fetched_bytes) == 1
    assert collect_input_ids(stage.transform(texts, {stage.length: 1})) == [
        [7],
        [5],
        [0],
        [0],
    ]
