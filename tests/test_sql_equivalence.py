"""Tests that every batch job expressible in SQL matches its equivalent DuckDB query."""

import pytest

from tests.support.tables import assert_matches_sql
from textmon.plans import (
    alerts,
    alerts_sql,
    corpus,
    corpus_sql,
    dashboards,
    dashboards_sql,
    evaluation,
    evaluation_sql,
    health,
    health_sql,
    log_queries,
    log_queries_sql,
    monitoring,
    monitoring_sql,
    releases,
    releases_sql,
)

JOBS_WITH_SQL = [
    pytest.param(getattr(job_module, name.lower()), sql, id=name.lower())
    for job_module, sql_module in (
        (corpus, corpus_sql),
        (evaluation, evaluation_sql),
        (monitoring, monitoring_sql),
        (dashboards, dashboards_sql),
        (log_queries, log_queries_sql),
        (alerts, alerts_sql),
        (health, health_sql),
        (releases, releases_sql),
    )
    for name, sql in vars(sql_module).items()
    if name.isupper() and name[0] != "_" and hasattr(job_module, name.lower())
]


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_job_matches_sql_on_empty_input(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), empty_dir, sql)
