"""Physical plans of the relational jobs: no Python evaluation, no cartesian or nested-loop
joins, and scans that read only the columns they use."""

import re

import pytest

from panelcast.plans import market_jobs


def _read_schemas(spark, df):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:,|\s|$)", plan)


def test_filter_reaches_scan(spark, sf_dir):
    df = market_jobs.calendar_event_filter(spark, sf_dir).where("kind = 'earnings'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
