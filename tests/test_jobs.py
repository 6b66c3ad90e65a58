"""End-to-end tests for every job, against its reference SQL where available and on empty inputs."""

import re
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from trackmart.cli import discover_jobs
from trackmart.sql_text import has_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


def documented_columns(job_name: str) -> str:
    docs = " ".join(
        (Path(__file__).parents[1] / "docs" / "jobs.md")
        .read_text(encoding="utf-8")
        .split()
    )
    columns = re.search(rf"### {job_name} .*?Returns: `(.*?)`", docs)[1]
    return columns.replace("TRACK", re.search("TRACK: `(.*?)`", docs)[1])


@pytest.fixture(scope="module")
def foreign_session(spark):
    """Return a session with a fractional-hour UTC offset and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, medium_data, name):
    assert_matches_sql(JOBS[name](spark, medium_data), name, medium_data)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases(foreign_session, awkward_data, name):
    assert_matches_sql(JOBS[name](foreign_session, awkward_data), name, awkward_data)


@pytest.mark.parametrize("name", JOBS)
def test_matches_documented_schema_and_handles_empty_inputs(spark, empty_data, name):
    result_df = JOBS[name](spark, empty_data)
    assert ", ".join(map(" ".join, result_df.dtypes)) == documented_columns(name)
    if has_sql(name):
        assert_matches_sql(result_df, name, empty_data)
    else:
        assert result_df.isEmpty()
