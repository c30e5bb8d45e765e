"""Laws of the two star loads: audits add up, keys are dense and resolve,
subtotals equal their children, reruns write the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starweave.operators.quality import require_foreign_keys
from starweave.plans import flights as fl
from starweave.plans import sales as sl
from starweave.queries import sales
from starweave.sources import manifest
from starweave.sources.files import read_table
from tests.conftest import tables


def test_flight_star_laws(spark, scratch):
    raw = fl.read_flight_records(spark, tables())
    stored = fl.load_star(spark, raw, scratch)
    audit = stored["load_audit"].first()
    assert audit.rows_read == audit.rows_loaded + audit.rows_skipped
    assert audit.rows_skipped == audit.skipped_bad_date + audit.skipped_missing_field + audit.skipped_insert_error
    fact = stored["fact_flights"]
    assert fact.count() == audit.rows_loaded
    assert sorted(r[0] for r in fact.select("flight_sk").collect()) == list(range(1, audit.rows_loaded + 1))
    for fk, dim, pk in [("passenger_sk", "dim_passenger", "passenger_sk"), ("airline_sk", "dim_airline", "airline_sk"),
                        ("origin_airport_sk", "dim_airport", "airport_sk"),
                        ("destination_airport_sk", "dim_airport", "airport_sk"), ("date_sk", "dim_date", "date_sk")]:
        keys = stored[dim].select(F.col(pk).alias(fk))
        assert fact.join(keys, fk, "left_anti").count() == 0, fk
    before = sorted(tuple(r) for r in fact.collect())
    again = fl.load_star(spark, raw, scratch)["fact_flights"]
    assert sorted(tuple(r) for r in again.collect()) == before


def test_flight_dimensions_do_not_depend_on_layout(spark):
    raw = fl.read_flight_records(spark, tables())
    a = fl.build_star(raw).airport
    b = fl.build_star(raw.repartition(7)).airport
    assert a.exceptAll(b).count() == 0


def test_sales_star_laws(spark, scratch):
    db, wb = sl.read_sources(spark, tables())
    stored = sl.load_star(spark, db, wb, scratch)
    fact = stored["fact_sales"]
    star = sl.build_star(spark, db, wb)
    rec = sl.reconcile_totals(star.union, fact, stored["rejected_lines"]).first()
    assert rec.difference == 0 and rec.source_rows == rec.loaded_rows + rec.rejected_rows
    assert fact.count() == rec.loaded_rows
    largest = fact.orderBy(F.desc("net_amount")).first().sale_sk
    lost = fact.where(F.col("sale_sk") != largest)
    assert sl.reconcile_totals(star.union, lost, stored["rejected_lines"]).first().difference != 0
    assert stored["rejected_lines"].count() == rec.rejected_rows
    joined = sl.star_join(fact, stored["dim_calendar"], stored["dim_customer"], stored["dim_product"])
    assert joined.count() == fact.count()
    before = sorted(tuple(r) for r in fact.collect())
    again = sl.load_star(spark, db, wb, scratch)["fact_sales"]
    assert sorted(tuple(r) for r in again.collect()) == before


def test_a_missing_member_stops_the_load(spark):
    db, wb = sl.read_sources(spark, tables("sf0.001"))
    star = sl.build_star(spark, db, wb)
    gone = star.accepted.first().customer_id
    lacking = sl.SalesStar(spark, star.union, {"customer": star.customer.where(F.col("customer_id") != gone)})
    with pytest.raises(Exception, match="no customer_sk for customer_id"):
        sl.fact_table(lacking).collect()
    flights = fl.build_star(fl.read_flight_records(spark, tables("sf0.001")))
    gone = flights.loaded.first().destination_airport
    lacking = fl.FlightStar(flights.tagged, {"airport": flights.airport.where(F.col("airport_code") != gone)})
    with pytest.raises(Exception, match="no (origin|destination)_airport_sk"):
        fl.fact_table(lacking).collect()


def test_an_orphan_key_is_reported(spark):
    fact = spark.createDataFrame([(1, 5), (2, 5), (2, None)], "a int, b int")
    dim = spark.createDataFrame([(1,), (5,)], "k int")
    require_foreign_keys(fact.where("b is not null"), {"b": (dim, "k")})
    with pytest.raises(ValueError, match="a 2 has no dimension row"):
        require_foreign_keys(fact.where("b is not null"), {"b": (dim, "k"), "a": (dim, "k")})


def test_rollup_children_sum_to_parents(spark):
    db, wb = sl.read_sources(spark, tables())
    rows = sl.cube_rows(sl.build_star(spark, db, wb))
    cal = sl.rollup_calendar(rows)
    months = cal.where("grouping_id = 1").select("year", "month_name", F.col("total_net_amount").alias("parent"))
    days = cal.where("grouping_id = 0").groupBy("year", "month_name").agg(F.sum("total_net_amount").alias("kids"))
    assert months.join(days, ["year", "month_name"]).where("parent != kids").count() == 0
    total = cal.where("grouping_id = 7").first().total_net_amount
    assert total == sl.cube_totals(rows).first().total_net_amount
    drill = sl.drill_down_month(rows).agg(F.sum("total_net_amount")).first()[0]
    march = cal.where("grouping_id = 1 AND year = 2024 AND month_name = 'March'").first()
    assert drill == march.total_net_amount
    prod = sl.rollup_product(rows)
    assert prod.where("grouping_id = 7").first().total_quantity == total_quantity(rows)


def total_quantity(rows):
    return rows.agg(F.sum("quantity")).first()[0]


def test_calendar_insert_is_idempotent(spark, scratch):
    db, wb = sl.read_sources(spark, tables())
    union = sl.sources_union(db, wb)
    path = os.path.join(scratch, "calendar")
    sl.store_calendar(spark, path)
    first = sl.insert_missing_dates(spark, union, path).count()
    second = sl.insert_missing_dates(spark, union, path).count()
    assert first == second >= 4018


def test_jobs_run_on_odd_rows(spark):
    odd = tables("odd")
    raw = read_table(spark, odd, "flight_records")
    audit = fl.load_audit(fl.tag_skip_reason(fl.clean_flights(raw))).first()
    assert audit.rows_read == raw.count()
    db, wb = sl.read_sources(spark, odd)
    star = sl.build_star(spark, db, wb)
    assert sl.reconcile_totals(star.union, star.accepted, star.rejected).first().difference == 0


def test_a_stopped_load_leaves_the_stored_star_in_use(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/out"
    spark.range(3).write.parquet(source)
    first = manifest.current_folder(spark, out, [source], 1, lambda folder: spark.range(5).write.parquet(folder))

    def stops(folder):
        spark.range(1).write.parquet(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        manifest.current_folder(spark, out, [source], 1, stops, force=True)
    assert manifest.current_folder(spark, out, [source], 1, stops) == first and spark.read.parquet(first).count() == 5
    with pytest.raises(RuntimeError):  # other cleaning rules
        manifest.current_folder(spark, out, [source], 2, stops)
    spark.range(9).write.mode("append").parquet(first)
    with pytest.raises(RuntimeError):  # the stored files are not those of the load
        manifest.current_folder(spark, out, [source], 1, stops)


def test_monthly_net_by_segment_equals_the_joined_star(spark):
    found = {tuple(r) for r in sales.sales_monthly_net_by_segment(spark, tables()).collect()}
    joined = sales.sales_star_join(spark, tables()).groupBy("customer_segment", "year", "month").agg(F.sum("net_amount"))
    by_month = {(r[0], r[1], r[2]): r[3] for r in joined.collect()}
    assert {r[:3]: r[3] for r in found} == by_month
