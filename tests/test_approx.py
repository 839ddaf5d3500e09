"""Sketch-based estimates against exact computations over the same rows."""

from __future__ import annotations

import os

import pytest
from conftest import DATA_ROOT
from pyspark.sql import functions as F

from schoolgrid import queries as Q


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_institution_estimate(spark, folder):
    data_dir = os.path.join(DATA_ROOT, folder)
    est = {r.education_sector: r.institutions_estimate
           for r in Q.approx_distinct_institutions(spark, data_dir).collect()}
    locs = Q.Inputs(spark, data_dir).locations()
    exact = {r.education_sector: r.n for r in
             locs.groupBy("education_sector").agg(F.countDistinct("nr_administratie").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for sector, n in exact.items():
        if n < 100:
            assert round(est[sector]) == n
        else:
            assert abs(est[sector] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartile_rank_bounds(spark, folder):
    data_dir = os.path.join(DATA_ROOT, folder)
    got = {r.education_sector: (r.p25, r.p50, r.p75)
           for r in Q.approx_operation_years_quantiles(spark, data_dir).collect()}
    values = {}
    for r in Q.Inputs(spark, data_dir).lifetimes().where(F.col("years_of_operation").isNotNull()).collect():
        values.setdefault(r.education_sector, []).append(r.years_of_operation)
    assert got.keys() == values.keys()
    for sector, vals in values.items():
        n = len(vals)
        for q, v in zip((0.25, 0.5, 0.75), got[sector]):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            above = sum(1 for x in vals if x > v)
            assert below <= q * n + 0.01 * n
            assert above <= (1 - q) * n + 0.01 * n
