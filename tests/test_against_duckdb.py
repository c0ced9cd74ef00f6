"""Every query whose result DuckDB can state is compared row for row with it."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from pumpline.plans.duckdb_sql import STATEMENTS
from registry import query

SMALL = sorted(STATEMENTS)
# The heaviest statements run once more on the ten-times larger tables.
LARGER = ["interpolated_readings", "daily_chunks", "sensor_coverage", "readings_grid", "stoppages_in_runs"]


@pytest.mark.parametrize("name", SMALL)
def test_small_tables(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    assert_same_rows(query(name)(spark, folder), STATEMENTS[name], folder)


@pytest.mark.parametrize("name", SMALL)
def test_odd_tables(spark, data_root, name):
    """Tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(query(name)(spark, folder), STATEMENTS[name], folder)


@pytest.mark.parametrize("name", LARGER)
def test_larger_tables(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    assert_same_rows(query(name)(spark, folder), STATEMENTS[name], folder)
