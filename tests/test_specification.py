"""Compare every job that can be expressed in SQL with its reference query, using edge-case data."""

from functools import partial

import pytest

from castgauge.cli import discover_jobs
from tests.support import (
    LARGE_DATA_CONF,
    STATEMENTS,
    assert_same_rows,
    expected_rows,
    rows_of,
    session_settings,
)

JOBS = discover_jobs(["castgauge_examples.metrics"])


def compare(spark, data_dir, job):
    expected = expected_rows(job, data_dir)
    assert expected
    assert_same_rows(rows_of(JOBS[job](spark, data_dir)), expected)


@pytest.fixture(scope="module")
def as_if_huge(spark):
    session = spark.newSession()
    with session_settings(session, LARGE_DATA_CONF):
        yield session


@pytest.mark.parametrize("job", [name for name in STATEMENTS if name in JOBS])
def test_job_matches_reference_sql(spark, rough_dir, side_by_side, job):
    side_by_side(partial(compare, spark, rough_dir))


def test_benchmark_run_matches_reference_sql(spark, rough_dir):
    results = JOBS["run_benchmark"](spark, rough_dir)
    assert_same_rows(
        rows_of(results.drop("inference_time_s")),
        expected_rows("seasonal_naive_scores", rough_dir),
    )
    assert results.filter(
        "inference_time_s IS NULL OR (status = 'ok' AND inference_time_s <= 0)"
    ).isEmpty()
