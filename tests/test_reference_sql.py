"""Every job with a reference SQL statement returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from oracle import compare, duckdb_rows
from roadlens.plans.catalog import JOBS
from roadlens.plans.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    expected = duckdb_rows(root, SQL[name])
    got = JOBS[name](spark, root)
    n_got, n_want, diffs = compare(got, expected)
    assert n_got == n_want and not diffs, (n_got, n_want, diffs)


def test_every_reference_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize(
    "name",
    [ "hourly_speed_profile", "region_daily_volume", "weather_history_by_city"],
)
def test_results_do_not_depend_on_the_session_zone(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    expected = duckdb_rows(root, SQL[name])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = JOBS[name](spark, root)
        n_got, n_want, diffs = compare(got, expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert n_got == n_want and not diffs, (n_got, n_want, diffs)
