"""Every job with a SQL statement returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from tests.oracle import connect, rows_of, sql_rows
from trip_analytics.plans import analysis, dashboards, fares, gold, learning, loading, pipeline, quality, reports, zones


def _pairs():
    for module in (reports, dashboards, quality, gold, loading, zones, pipeline, analysis, learning, fares):
        for name in dir(module):
            if not name.endswith("_SQL"):
                continue
            job = getattr(module, name[: -len("_SQL")].lower(), None)
            if callable(job) and job.__module__ == module.__name__:
                yield pytest.param(job, getattr(module, name), id=job.__name__)


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def con(sf_dir):
    return connect(sf_dir)


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_sql(spark, sf_dir, con, job, sql):
    got_cols, got = rows_of(job(spark, sf_dir))
    want_cols, want = sql_rows(con, sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
