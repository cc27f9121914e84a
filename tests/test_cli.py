import json

import pytest

from textmon import cli
from textmon.jobs import discover_jobs, build_job_arguments
from textmon.operators.alert_rules import AlertRule
from textmon.operators.logs import Selector
from textmon.operators.tfidf import TfidfSettings
from textmon.plans import alerts, sentiment
from textmon.streaming.released import model_hot_swap_stream


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_overrides_are_merged_with_job_defaults():
    overrides = {"settings": {"tfidf": {"ngram_range": [1, 3]}}}
    settings = build_job_arguments(sentiment.sentiment_baseline_model, overrides)[
        "settings"
    ]
    assert settings.tfidf == TfidfSettings(ngram_range=(1, 3))
    assert settings.cleaning == sentiment.LOWERCASE_ONLY


def test_parses_alert_rules_from_config():
    config = {
        "rules": [
            {"name": "a", "selector": {"contains": {"line": "ERROR"}}, "minutes": 2}
        ]
    }
    rules = build_job_arguments(alerts.monitoring_alert_rules, config)["rules"]
    assert rules == (AlertRule("a", Selector(contains={"line": "ERROR"}), 2),)


def test_rejects_unknown_setting(command, capsys):
    with pytest.raises(SystemExit):
        command("sentiment_train", "anywhere", "--set", "settings.tfidf.max_features=5")
    assert "max_features" in capsys.readouterr().err


def test_help_describes_every_job(command, capsys):
    with pytest.raises(SystemExit):
        command("--help")
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_ingests_landing_files_end_to_end(spark, command, tmp_path):
    (tmp_path / "landing/sms_dump").mkdir(parents=True)
    (tmp_path / "landing/sms_dump/a.tsv").write_text("ham\thello\n" * 4 + "nonsense\n")
    (tmp_path / "config.json").write_text(json.dumps({"test_share": 0.5}))
    command("land_text_files", tmp_path, "--set", f"landing_dir={tmp_path}/landing")
    result_path = f"{tmp_path}/result"
    command(
        "spam_dump_ingest",
        tmp_path,
        "--config",
        tmp_path / "config.json",
        "--result",
        result_path,
    )
    splits = [row.split for row in spark.read.parquet(result_path).collect()]
    assert sorted(splits) == ["test", "test", "train", "train"]
