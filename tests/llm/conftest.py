import pytest

from tests.llm.support import create_documents_df, generate_text
from textmon.llm.pii import BoostingSettings, fit_span_classifier
from textmon.llm.pii_examples import generate_synthetic_examples
from textmon.llm.scratch import Scratch
from textmon.llm.tokens import Tokenizer


@pytest.fixture(scope="session")
def span_classifier(spark):
    corpus_df = create_documents_df(
        spark, [generate_text(seed, 40) for seed in range(50)]
    )
    return fit_span_classifier(
        generate_synthetic_examples(corpus_df, BoostingSettings.max_examples)
    )


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Shrink blocks so a few dozen texts span several, simulating a huge near-duplicate group."""
    monkeypatch.setattr("textmon.llm.tiles.BLOCK_TEXTS", 8)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Return a function that gets the physical plans of a result and all scratch tables so far."""
    original_table = Scratch.table

    def explain_and_write_table(scratch, df):
        df.explain()
        return original_table(scratch, df)

    def get_plans(result_df):
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(Scratch, "table", explain_and_write_table)
    return get_plans
