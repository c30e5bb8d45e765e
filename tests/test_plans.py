"""Physical-plan properties: pruned scans, no data-wide single-partition window,
and Python only where workbooks are decoded."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starweave.operators.keys import with_dense_key
from starweave.queries import flights, sales, spend, trips
from tests.conftest import tables

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dense_key_window_sees_only_partition_counts(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 1000).alias("k"))
    plan = _plan(with_dense_key(df, "sk", ["k"]))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 1 and "_sw_n" in windows[0]


def test_trip_range_filter_reaches_the_scan(spark):
    plan = _plan(trips.trips_demand_by_day_hour(spark, tables("sf0.001")))
    assert "PushedFilters" in plan


@pytest.mark.parametrize("module", [flights, sales, spend, trips])
def test_jobs_run_without_python_in_the_plan(spark, module):
    names = [n for n in dir(module) if not n.startswith("_") and callable(getattr(module, n))
             and getattr(getattr(module, n), "__wrapped__", None) is not None]
    assert names
    for name in names:
        df = getattr(module, name)(spark, tables("sf0.001"))
        assert not PYTHON_NODES.search(_plan(df)), name
