"""Edge cases of the column helpers, on small rows built here (odd ones included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starweave.functions import (
    normalize_null_tokens, parse_count_with_suffix, parse_decimal_comma, parse_price_text,
    parse_timestamp, round_half_up_cents, strip_spaces, title_case_words,
)
from starweave.operators.clean import impute_mean, recode_values
from starweave.plans.flights import DATETIME_FORMATS, GENDER_CODES, punctuality_band
from starweave.plans.trips import in_range


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_strip_and_title_case(spark):
    got = _one(spark, ["\tana-maría o'neil ", None, "  "], lambda c: title_case_words(strip_spaces(c)))
    assert got == ["Ana-María O'Neil", None, ""]


def test_decimal_comma(spark):
    got = _one(spark, ["12,5", "1,234.56", "nan", "12d", " 7 ", None, "Infinity", "-3,25"], parse_decimal_comma)
    assert got == [12.5, None, None, None, 7.0, None, None, -3.25]


def test_price_and_review_counts(spark):
    assert _one(spark, ["$3,030.50", "₹ 757", "Currently unavailable", None, "1.2.3"], parse_price_text) == [
        Decimal("3030.50"), Decimal("757.00"), None, None, None]
    assert _one(spark, ["1.1K", "87", "1,234", "2k", "", None, "abc", "K"], parse_count_with_suffix) == [
        1100, 87, 1234, 2000, None, None, None, None]


def test_two_datetime_layouts(spark):
    got = _one(spark, ["03/04/2024 10:05", "03-04-2024 12:05 AM", "03-04-2024 01:05 pm",
                       "31/02/2024 10:05", "TBD", None],
               lambda c: parse_timestamp(c, DATETIME_FORMATS))
    assert got == [dt.datetime(2024, 4, 3, 10, 5), dt.datetime(2024, 3, 4, 0, 5), dt.datetime(2024, 3, 4, 13, 5),
                   None, None, None]


def test_null_tokens(spark):
    assert _one(spark, [" NaN ", "None", "", "Nancy", "\t"], normalize_null_tokens) == [None, None, None, "Nancy", None]


def test_gender_recode(spark):
    df = spark.createDataFrame([(" m ",), ("Femenino",), ("x",), (None,)], "g string")
    got = [r[0] for r in recode_values(df, "g", GENDER_CODES).collect()]
    assert got == ["MASCULINO", "FEMENINO", "X", None]


def test_mean_imputation_truncates(spark):
    df = spark.createDataFrame([(1, 20), (2, 25), (3, None)], "id int, age int")
    got = sorted(tuple(r) for r in impute_mean(df, "age", as_type="int").collect())
    assert got == [(1, 20), (2, 25), (3, 22)]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, age int")
    assert [r[1] for r in impute_mean(df, "age", as_type="int").collect()] == [None, None]


def test_punctuality_band_bounds(spark):
    got = _one(spark, [None, 15.0, 15.01, 30.0, 30.01], punctuality_band, "d double")
    assert got == [None, 1, 2, 2, 3]


def test_cents_round_half_up(spark):
    got = _one(spark, [2.675, 1.005, float("nan"), None, -2.675], round_half_up_cents, "d double")
    assert got == [Decimal("2.68"), Decimal("1.01"), None, None, Decimal("-2.68")]


def test_range_upper_bound_is_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 12, 31, 0, 0, 0),), (dt.datetime(2022, 12, 31, 0, 0, 1),),
                                (dt.datetime(2021, 12, 31, 23, 59, 59),)], "pickup_datetime timestamp_ntz")
    assert [r[0] for r in in_range(df).collect()] == [dt.datetime(2022, 12, 31)]


def test_single_digit_dates_and_utc_stamps(spark):
    from starweave.functions.dates import utc_stamp_text
    from starweave.plans.flights import DATETIME_FORMATS

    rows = spark.createDataFrame([("3/4/2024 9:05",), ("03/04/2024 09:05",), ("4-3-2024 9:05 AM",)], "t string")
    parsed = F.coalesce(*(F.try_to_timestamp("t", F.lit(f)) for f in DATETIME_FORMATS))
    assert {str(r[0]) for r in rows.select(F.date_format(parsed, "yyyy-MM-dd HH:mm")).collect()} == {"2024-04-03 09:05"}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamp = spark.range(1).select(utc_stamp_text(F.timestamp_seconds(F.lit(0)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert stamp == "1970-01-01T00:00:00Z"
