"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck_rows, spark_rows
from conftest import DATA_ROOT

from schoolgrid import queries as Q
from schoolgrid.reference_sql import ORACLES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(DATA_ROOT, folder)
    result = diff(spark_rows(getattr(Q, name)(spark, data_dir)), duck_rows(ORACLES[name], data_dir))
    assert result == ""
