"""Audits of stored keys, published tables, run exports, dated versions and pairs of products."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starweave.operators.baskets import pair_strength
from starweave.operators.history import daily_value, dated_versions
from starweave.operators.quality import key_audit
from starweave.plans.flights import export_run, read_runs
from starweave.queries import sales, warehouse
from starweave.session import job_dir
from starweave.sources.catalog import publish_checked
from starweave.sources.files import table_path
from starweave.plans import flights as fl
from starweave.plans import sales as sl
from tests.conftest import tables


def test_a_removed_member_shows_as_orphans(spark):
    base = tables("sf0.001")
    flights = fl.current_star(spark, table_path(base, "flight_records"), job_dir(spark, "flights_star", base))
    stored = sl.current_star(spark, [table_path(base, t) for t in sl.SOURCE_TABLES], job_dir(spark, "sales_star", base))
    sound = {(r.star, r.key_column): r for r in warehouse.warehouse_key_audit(spark, base).collect()}
    assert len(sound) == 8 and all(r.null_keys == r.orphan_rows == 0 for r in sound.values())
    assert sound["sales", "date_sk"].members == stored.calendar.count()
    gone = stored.fact.groupBy("customer_sk").count().orderBy(F.desc("count")).first()
    stored.customer = stored.customer.where(F.col("customer_sk") != gone.customer_sk)
    audit = {(r.star, r.key_column): r for r in warehouse.audit_stars(flights, stored).collect()}
    found = audit["sales", "customer_sk"]
    assert found.orphan_rows == gone["count"] and found.members == sound["sales", "customer_sk"].members - 1
    del audit["sales", "customer_sk"], sound["sales", "customer_sk"]
    assert audit == sound


def test_audit_counts_nulls_unused_members_and_empty_tables(spark):
    fact = spark.createDataFrame([(1, 1), (1, None), (9, 2), (None, 2)], "a int, b int")
    dim = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    found = {r[0]: tuple(r)[1:] for r in key_audit(fact, {"a": (dim, "k"), "b": (dim, "k")}).collect()}
    assert found == {"a": (4, 1, 1, 3, 2), "b": (4, 1, 0, 3, 1)}
    assert [tuple(r) for r in key_audit(fact.limit(0), {"a": (dim.limit(0), "k")}).collect()] == [("a", 0, 0, 0, 0, 0)]


def test_tables_are_published_only_when_required_columns_are_filled(spark, scratch):
    found = {(r.table_name, r.column_name): r for r in sales.sales_warehouse_tables(spark, tables("sf0.001")).collect()}
    assert len(found) == 23 and not any(r.missing_values for r in found.values() if r.required)
    assert found["fact_sales", "net_amount"].data_type == "decimal(18,2)" and found["dim_calendar", "full_date"].position == 2
    assert found["fact_sales", "sale_sk"].table_rows == spark.table("sales_warehouse.fact_sales").count()
    spark.createDataFrame([(1, "x"), (2, None)], "id int, name string").write.parquet(f"{scratch}/good")
    publish_checked(spark, "checked_tables", {"t": f"{scratch}/good"}, {"id"})
    spark.createDataFrame([(None, "x")], "id int, name string").write.parquet(f"{scratch}/bad")
    with pytest.raises(ValueError, match="t.id is required and has 1 nulls"):
        publish_checked(spark, "checked_tables", {"t": f"{scratch}/bad"}, {"id"})
    assert spark.table("checked_tables.t").count() == 2


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_a_run_replaces_only_its_own_stamp(spark, scratch, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for day, value in (("2025-02-01T05:30:00Z", 1), ("2025-02-01T00:15:00-06:00", 2), ("2025-02-01T05:30:00Z", 3)):
            export_run(spark.range(2).select(F.lit(value).alias("v")), scratch, F.to_timestamp(F.lit(day)))
        found = {tuple(r) for r in read_runs(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {("20250201T053000Z", "2025-02-01T05:30:00+00:00", 3), ("20250201T061500Z", "2025-02-01T06:15:00+00:00", 2)}


def test_equal_days_form_one_version(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("a", day(1), "x"), ("a", day(2), "y"), ("a", day(2), "x"), ("a", day(2), "y"), ("a", day(9), "y"), ("a", day(10), "y"),
            ("a", day(10), "X"), ("a", day(12), "x"), ("a", None, "x"), (None, day(1), "x"), ("b", day(3), None)]
    found = dated_versions(daily_value(spark.createDataFrame(rows, "k string, d date, v string"), "k", "d", "v"), "k", "d", "v")
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, "x", day(1), day(1)), ("a", 2, "y", day(2), day(9)), ("a", 3, "X", day(10), day(11)), ("a", 4, "x", day(12), None)]


def test_large_baskets_are_split_without_losing_pairs(spark):
    items = spark.createDataFrame([(b, f"p{i:02}") for b in (1, 2) for i in range(20 * b)] + [(3, "p00"), (3, "p00"), (None, "p01"), (4, None)], "b int, p string")
    small, large = (sorted(map(tuple, pair_strength(items, "b", "p", part=part).collect())) for part in (3, 1000))
    assert small == large and len(small) == 40 * 39 // 2
    assert small[0] == ("p00", "p01", 2, 2 / 3, 1.0, 2 * 3 / (3 * 2))
