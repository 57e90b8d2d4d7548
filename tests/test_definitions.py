"""Tests that jobs match their SQL definitions, where one exists, and that every job handles empty tables."""

import re
from pathlib import Path

import pytest

from classreel import definitions
from classreel.jobs import JOBS
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name in JOBS if name in definitions.names()]
JOB_GUIDE = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")


def assert_matches_sql_definition(spark, folder, name):
    expected = run_sql(folder, definitions.build_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, folder), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql_definition(spark, sample_dir, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_dir, large_table_plans, name
):
    assert_matches_sql_definition(spark, awkward_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_documented_schema_on_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    assert len(result.collect()) == (5 if name == "export_integrity_report" else 0)
    documented_schema = re.search(
        rf"^### {name}\n.*?^Result: (.*?)$", JOB_GUIDE, re.MULTILINE | re.DOTALL
    )[1]
    assert result.dtypes == re.findall(r"`(\S+) (\S+)`", documented_schema)
