"""Plan shapes: native execution, pre-shuffle limits, pruned scans."""

from __future__ import annotations

import pytest

from schoolgrid import queries as Q
from schoolgrid.operators import dedupe, matching, reports
from schoolgrid.plans import jobs
from schoolgrid.session import materialize

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Plans as the queries run them, before any of their steps is written.
STEPS = {
    "clean": lambda t: t.clean(),
    "sector tables": lambda t: t.locations(),
    "lifetimes": lambda t: t.lifetimes(),
    "exact match": lambda t: matching.match_exact(t.locations(), t.lookup()),
    "similar addresses": lambda t: matching.fuzzy_best(matching.location_keys(t.locations()), t.lookup()),
    "audit": lambda t: reports.audit_cells(t.register(), t.book()),
}


@pytest.mark.parametrize("step", STEPS)
def test_steps_stay_native(spark, small_dir, step):
    text = plan(STEPS[step](Q.Inputs(spark, small_dir)))
    assert "org_register.parquet" in text
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["geocode_with_provider", "geocode_gazetteer", "late_changes"])
def test_queries_stay_native(spark, small_dir, name):
    text = plan(getattr(Q, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_latest_per_address_limits_before_the_shuffle(spark, small_dir):
    t = Q.Inputs(spark, small_dir)
    text = plan(dedupe.sector_locations(t.clean(), t.book()))
    assert "WindowGroupLimit" in text and "Partial" in text
    partial = text.index("Partial")
    assert text.index("Exchange hashpartitioning(education_sector") < partial


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(Q.build_address(spark, small_dir))
    read_schema = text[text.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "naam_volledig" not in read_schema and "internetadres" not in read_schema
    assert "naam_straat_vest" in read_schema


def test_points_without_coordinates_are_made_without_a_join(spark, small_dir):
    t = Q.Inputs(spark, small_dir)
    points = jobs.refine(materialize(t.locations()), t.book(), None, Q.AS_OF)
    assert "Exchange hashpartitioning" not in plan(points)
    assert points.where("latitude IS NULL AND longitude IS NULL").count() == t.locations().count()


def test_dates_are_cast_without_a_date_pattern(spark, small_dir):
    text = plan(Q.Inputs(spark, small_dir).clean())
    assert "gettimestamp" not in text.lower() and "as date" in text.lower()
