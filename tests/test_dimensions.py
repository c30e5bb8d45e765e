"""Dense keys, dimension builders, lookups and the audit, on rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from starweave.operators.dimensions import calendar_dimension, first_seen_dimension, shared_dimension
from starweave.operators.joins import lookup_surrogate_key
from starweave.operators.keys import with_dense_key
from starweave.plans import flights as fl


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_keys_match_a_global_row_number(spark, partitions):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 500), rnd.choice(["a", "b", None])) for _ in range(3000)]
    rows += rows[:40]  # exact repeats tie harmlessly
    df = spark.createDataFrame(rows, "k int, s string").repartition(partitions)
    got = with_dense_key(df, "sk", [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first()],
                         num_partitions=partitions)
    keys = sorted(r["sk"] for r in got.collect())
    assert keys == list(range(1, len(rows) + 1))
    expected = df.withColumn("sk", F.row_number().over(
        Window.orderBy(F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first())))
    assert got.select("k", "s", "sk").exceptAll(expected.select("k", "s", "sk")).count() == 0


def test_first_seen_member_keeps_null_attribute(spark):
    df = spark.createDataFrame([(1, "AA", None), (2, "AA", "Alpha"), (3, "BB", "Beta")],
                               "record_id long, airline_code string, airline_name string")
    dim = first_seen_dimension(df, "airline_code", ["airline_name"], "record_id", "airline_sk")
    assert sorted(tuple(r) for r in dim.collect()) == [(1, "AA", None), (2, "BB", "Beta")]


def test_shared_dimension_numbers_origin_before_destination(spark):
    df = spark.createDataFrame([(1, "B", "A"), (2, "A", "C")], "record_id long, o string, d string")
    dim = shared_dimension(df, ["o", "d"], "record_id", "sk", "code")
    assert sorted(tuple(r) for r in dim.collect()) == [(1, "B"), (2, "A"), (3, "C")]




def test_calendar_row_count(spark):
    cal = calendar_dimension(spark, dt.date(2020, 1, 1), dt.date(2030, 12, 31))
    assert cal.count() == 4018
    feb29 = cal.where("full_date = date'2024-02-29'").first()
    assert (feb29.date_sk, feb29.month_name, feb29.day) == (20240229, "February", 29)


def test_lookup_takes_lowest_key_and_fails_on_miss(spark):
    dim = spark.createDataFrame([(4, "K"), (7, "K"), (9, "Z")], "sk int, bk string")
    rows = spark.createDataFrame([("K",), ("K",)], "bk string")
    got = lookup_surrogate_key(rows, dim, "bk", "sk").collect()
    assert [r["sk"] for r in got] == [4, 4]
    missing = spark.createDataFrame([("Q",)], "bk string")
    with pytest.raises(PySparkException):
        lookup_surrogate_key(missing, dim, "bk", "sk").collect()


def test_first_skip_reason_wins(spark):
    # Made-up flight row with both an unreadable date and no passenger.
    raw = spark.createDataFrame(
        [(1, "XX1", "Air", "not a date", None, "AAA", "BBB")],
        "record_id long, airline_code string, airline_name string, departure_datetime string, "
        "passenger_id string, origin_airport string, destination_airport string")
    for c in set(fl.TEXT_COLUMNS) - set(raw.columns):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    for c in ["duration_min", "delay_min", "passenger_age", "bags_total", "bags_checked"]:
        raw = raw.withColumn(c, F.lit(None).cast("int"))
    raw = raw.withColumn("ticket_price_usd_est", F.lit(None).cast("double"))
    audit = fl.load_audit(fl.tag_skip_reason(fl.clean_flights(raw))).first()
    assert (audit.rows_read, audit.skipped_bad_date, audit.skipped_missing_field, audit.rows_skipped) == (1, 1, 0, 1)
