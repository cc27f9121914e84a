import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.tables import collect_rows, read_table_rows, write_table
from textmon.errors import StageError
from textmon.functions.text import Cleaning
from textmon.models.sentiment import SentimentModel
from textmon.plans import sentiment
from textmon.plans.stages import Stage, StageSwitches, fingerprint_files, run_stages

STAGE_NAMES = ["prepare", "features", "train", "evaluate"]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs four stub stages and returns the names of those that started."""

    def run_once(source="input", parameters=None, interrupt_at=None, **switches):
        started_stages = []

        def make_stage(name):
            def execute():
                started_stages.append(name)
                if name == interrupt_at:
                    raise InterruptedError

            return Stage(name, (parameters or {}).get(name), execute)

        run_stages(
            spark,
            str(tmp_path),
            source,
            list(map(make_stage, STAGE_NAMES)),
            StageSwitches(**switches),
        )
        return started_stages

    return run_once


def test_only_changed_and_downstream_stages_rerun(run):
    assert run() == STAGE_NAMES
    assert run() == []
    assert run(parameters={"train": 2}) == ["train", "evaluate"]
    assert run(source="other input", parameters={"train": 2}) == STAGE_NAMES


def test_interrupted_stage_reruns_even_with_original_parameters(run):
    run()
    with pytest.raises(InterruptedError):
        run(parameters={"features": 2}, interrupt_at="features")
    assert run() == ["features"]


def test_switches_skip_disabled_stages(run):
    with pytest.raises(StageError, match="features"):
        run(prepare=False)
    assert run(train=False, evaluate=False) == ["prepare", "features"]
    assert run(source="ignored while prepare is off", prepare=False) == [
        "train",
        "evaluate",
    ]


def test_disabled_stage_becomes_stale_when_input_changes(run):
    run(evaluate=False)
    with pytest.raises(StageError, match="evaluate"):
        run(source="other input", train=False)


@pytest.mark.parametrize(
    ("job", "table"),
    [(sentiment.sentiment_end_to_end, "reviews")],
)
def test_new_features_are_never_scored_with_stale_model(
    spark, odd_dir, tmp_path, job, table
):
    output_dir = f"{tmp_path}/out"
    job(spark, odd_dir, output_dir)
    write_table(tmp_path, table, read_table_rows(odd_dir, table)[::2])
    with pytest.raises(StageError):
        job(spark, str(tmp_path), output_dir, switches=StageSwitches(train=False))
    result_df = job(
        spark,
        str(tmp_path),
        output_dir,
        switches=StageSwitches(train=False, evaluate=False),
    )
    assert result_df.isEmpty()


def list_part_files(directory):
    return sorted(directory.rglob("part-*"))


def test_sentiment_stages_can_run_individually(spark, odd_dir, tmp_path):
    sentiment.reviews_tfidf_features(spark, odd_dir, str(tmp_path))
    feature_files = list_part_files(tmp_path / "features")
    sentiment.sentiment_train(spark, odd_dir, str(tmp_path))
    model_files = list_part_files(tmp_path / "model")
    assert not sentiment.sentiment_end_to_end(spark, odd_dir, str(tmp_path)).isEmpty()
    assert (
        list_part_files(tmp_path / "features"),
        list_part_files(tmp_path / "model"),
    ) == (feature_files, model_files)
    assert {path.parent.name for path in feature_files} == {"split=train", "split=test"}


def test_sentiment_stages_resume_from_upstream_output(spark, odd_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "train").write_text("text,label\n" + "Good film,1\nBad film,0\n" * 2)
    (raw_dir / "test").write_text("text,label\nGood,1\n")
    cased_cleaning = Cleaning(lowercase=False)
    sentiment.reviews_prepare(spark, odd_dir, output_dir, cased_cleaning, str(raw_dir))
    sentiment.reviews_tfidf_features(spark, odd_dir, output_dir)
    assert spark.read.parquet(f"{output_dir}/features").count() == 5

    vocabulary_dir = f"{tmp_path}/saved"
    spark.createDataFrame([("Good", 1.0)], "term string, idf double").write.parquet(
        vocabulary_dir
    )
    sentiment.reviews_tfidf_features(
        spark, odd_dir, output_dir, vocabulary_dir=vocabulary_dir
    )
    feature_files = list_part_files(tmp_path / "out/features")
    coefficients = dict(
        collect_rows(sentiment.sentiment_train(spark, odd_dir, output_dir))
    )
    assert coefficients.keys() == {"Good", "<intercept>"} and coefficients["Good"] > 0
    assert list_part_files(tmp_path / "out/features") == feature_files
    assert SentimentModel.load(spark, f"{output_dir}/model").cleaning == cased_cleaning

    (raw_dir / "test").write_text("text,label\nGood,1\nBad,0\n")
    assert (
        dict(collect_rows(sentiment.sentiment_train(spark, odd_dir, output_dir))).keys()
        == coefficients.keys()
    )
    assert spark.read.parquet(f"{output_dir}/features").count() == 6


def test_rejects_output_dir_prepared_from_different_table(spark, odd_dir, tmp_path):
    write_table(tmp_path, "reviews", [(1, "train", "a", 0)])
    sentiment.reviews_prepare(spark, str(tmp_path), f"{tmp_path}/out")
    with pytest.raises(StageError, match="was prepared from"):
        sentiment.sentiment_train(spark, odd_dir, f"{tmp_path}/out")


def test_new_file_changes_fingerprint(spark, tmp_path):
    write_table(tmp_path, "reviews", [(1, "train", "a", 0)])
    original_fingerprint = fingerprint_files(spark, str(tmp_path))
    assert fingerprint_files(spark, str(tmp_path)) == original_fingerprint
    write_table(tmp_path, "reviews", [(2, "train", "b", 1)])
    assert fingerprint_files(spark, str(tmp_path)) != original_fingerprint
