"""The refreshed panel equals a full rebuild, and reports what changed."""

import datetime as dt

import pytest

from panelcast.plans.panel_jobs import feature_table
from panelcast.plans.panel_store import PanelStore, landed_before
from panelcast.session import new_work_path
from panelcast.sources.tables import read_table

TABLES = ["price_sheet", "price_bars", "instruments", "observations", "series_catalog", "scores", "weather_readings"]


def rows(panel):
    return {(r["month_end"], r["feature"]): (r["value"] and round(r["value"], 9), r["target"]) for r in panel.collect()}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_refresh_equals_a_rebuild(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    tables = {name: read_table(spark, base, name) for name in TABLES}
    before, new = landed_before(tables, dt.date(2024, 1, 1))
    store = PanelStore(spark, new_work_path(spark, "store"), buckets=4)
    store.build(before)
    old = rows(store.panel())
    report = store.refresh(tables, new)
    current = rows(feature_table(spark, base))
    assert rows(store.panel()) == current == rows(report)
    expected = {k: "added" if k not in old else "same" if old[k] == v else "changed" for k, v in current.items()}
    assert {(r["month_end"], r["feature"]): r["status"] for r in report.collect()} == expected
    assert set(expected.values()) >= {"added", "same"}
    if which == "sf":
        again = store.refresh(tables, {})
        assert {r["status"] for r in again.select("status").distinct().collect()} == {"same"} and rows(store.panel()) == current
