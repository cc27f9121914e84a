import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes

from tests.support.brute_force import PackagedModel
from tests.support.streams import write_input_batches, make_out_of_order_batches
from tests.support.tables import assert_rows_equal, collect_rows, read_table_rows
from textmon.models.ml_stages import TextCleaner, Tfidf, build_sentiment_pipeline
from textmon.operators.corpora import REVIEWS, get_valid_rows
from textmon.plans import ml_pipelines, sentiment
from textmon.sources.tables import read_table, stream_table

PREDICTION_COLUMNS = ("review_id", "probability", "predicted", "sentiment")


def expected_predictions(data_dir):
    model = PackagedModel(data_dir)
    return [
        (row.review_id, *([None] * 3 if row.text is None else model.answer(row.text)))
        for row in read_table_rows(data_dir, "reviews")
    ]


def test_loaded_pipeline_scores_match_in_batch_and_streaming(
    spark, data_dir, tmp_path, out
):
    expected = expected_predictions(data_dir)
    scored_df = ml_pipelines.sentiment_pipeline_score(spark, data_dir, str(out))
    assert scored_df.dtypes == sentiment.sentiment_batch_score(spark, data_dir).dtypes
    assert_rows_equal(scored_df, expected)
    with pytest.raises(FileExistsError):
        ml_pipelines.sentiment_pipeline_score(spark, data_dir, str(out))

    write_input_batches(tmp_path, *make_out_of_order_batches(data_dir, "reviews"))
    stream_df = stream_table(spark, tmp_path, "reviews", maxFilesPerTrigger=2)
    writer = PipelineModel.load(f"{out}/pipeline").transform(stream_df).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{out}/checkpoint"
    )
    writer.start(f"{out}/streamed").awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{out}/streamed").select(*PREDICTION_COLUMNS), expected
    )


def test_pipeline_fit_matches_train_stage(spark, odd_dir, out):
    sentiment.sentiment_train(spark, odd_dir, str(out))
    expected_df = sentiment.sentiment_batch_score(
        spark, odd_dir, model_dir=f"{out}/model"
    )
    build_sentiment_pipeline().save(f"{out}/unfitted")
    reviews_df = read_table(spark, odd_dir, "reviews")
    train_df = get_valid_rows(reviews_df, REVIEWS).filter("split = 'train'")
    scored_df = Pipeline.load(f"{out}/unfitted").fit(train_df).transform(reviews_df)
    expected = dict(collect_rows(expected_df.select(*PREDICTION_COLUMNS[:2]).dropna()))
    assert dict(
        collect_rows(scored_df.select(*PREDICTION_COLUMNS[:2]).dropna())
    ) == pytest.approx(expected, abs=1e-3)


def test_stages_compose_with_spark_ml_using_custom_column_names(spark, out):
    rows = [
        ("<b>FINE</b> day", 1),
        ("fine &amp; dandy", 1),
        ("poor day", 0),
        ("POOR show", 0),
    ]
    texts_df = spark.createDataFrame(rows, "body string, label int")
    stages = [
        TextCleaner(inputCol="body", outputCol="lower", steps=["lowercase"]),
        Tfidf(inputCol="lower", outputCol="weights", ngramRange=[1, 1], maxTerms=3),
        NaiveBayes(featuresCol="weights"),
    ]
    Pipeline(stages=stages).fit(texts_df).save(str(out))
    loaded_model = PipelineModel.load(str(out))
    assert_rows_equal(
        loaded_model.stages[1].table.select("term"), [("day",), ("fine",), ("poor",)]
    )
    expected = [(body.lower(), float(label)) for body, label in rows]
    assert_rows_equal(
        loaded_model.transform(texts_df).select("lower", "prediction"), expected
    )


def test_cross_validation_selects_and_saves_best_model(spark, sample_dir, out):
    param_grid = {"penalties": [1], "vocabulary_sizes": [3, 2000], "n_folds": 2}
    small_vocab, large_vocab = sorted(
        collect_rows(
            ml_pipelines.sentiment_cross_validation(
                spark, sample_dir, str(out), **param_grid
            )
        )
    )
    assert (
        large_vocab.is_best
        and not small_vocab.is_best
        and large_vocab.mean_auc > small_vocab.mean_auc + 0.1
    )
    best_model = PipelineModel.load(f"{out}/pipeline")
    test_df = get_valid_rows(read_table(spark, sample_dir, "reviews"), REVIEWS).filter(
        "split = 'test'"
    )
    assert best_model.stages[1].table.count() == 2000
    assert (
        best_model.transform(test_df)
        .selectExpr("avg(int(predicted = label))")
        .first()[0]
        > 0.65
    )
