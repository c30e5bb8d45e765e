"""Dimension builders: first-seen members, shared role dimensions, sorted
distinct members, observed dates and a generated calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import date_key, month_name, weekday_name
from starweave.operators.keys import with_dense_key


def first_seen_dimension(rows: DataFrame, key: str, attributes: list[str], order: str,
                         sk: str, sk_type: str = "int") -> DataFrame:
    """One member per business key; the attributes of its earliest row win.

    Members are numbered 1..n by the order of their earliest row.  The
    aggregate is partial-then-final, so a key that holds a third of all rows is
    reduced on the map side and never gathered in one task.
    """
    picked = (rows.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.min(order).alias("_sw_first"),
                   F.min_by(F.struct(*attributes), F.col(order)).alias("_sw_attrs")))
    numbered = with_dense_key(picked, sk, ["_sw_first"], key_type=sk_type)
    return numbered.select(sk, key, *[F.col(f"_sw_attrs.{a}").alias(a) for a in attributes])


def shared_dimension(rows: DataFrame, columns: list[str], order: str, sk: str, code: str,
                     sk_type: str = "int") -> DataFrame:
    """One dimension fed by several columns (e.g. origin and destination).

    Rows are walked by ``order`` and, within a row, in the order of
    ``columns``; members are numbered by first appearance.
    """
    exploded = rows.select(order, F.posexplode(F.array(*columns)).alias("_sw_pos", code))
    firsts = (exploded.where(F.col(code).isNotNull())
              .groupBy(code)
              .agg(F.min(F.struct(F.col(order).alias("o"), F.col("_sw_pos").alias("p"))).alias("_sw_first")))
    numbered = with_dense_key(firsts, sk, [F.col("_sw_first.o").asc(), F.col("_sw_first.p").asc()],
                              key_type=sk_type)
    return numbered.select(sk, code)


def sorted_distinct_dimension(rows: DataFrame, columns: list[str], sk: str,
                              required: str | None = None, sk_type: str = "int") -> DataFrame:
    """Distinct combinations of ``columns``, numbered in ascending sorted order.

    Strings compare by code point and nulls sort first.  One business key can
    therefore have several members when its attributes vary.
    """
    src = rows.where(F.col(required).isNotNull()) if required else rows
    distinct = src.select(*columns).distinct()
    numbered = with_dense_key(distinct, sk, [F.col(c).asc_nulls_first() for c in columns],
                              key_type=sk_type)
    return numbered.select(sk, *columns)


def observed_dates_dimension(rows: DataFrame, ts: str | Column) -> DataFrame:
    """One row per calendar date that occurs in ``ts``, keyed ``yyyymmdd``."""
    tcol = F.col(ts) if isinstance(ts, str) else ts
    dates = rows.select(F.to_date(tcol).alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    return dates.select(
        date_key("full_date").alias("date_sk"), "full_date",
        F.year("full_date").cast("int").alias("year"), F.month("full_date").cast("int").alias("month"),
        F.dayofmonth("full_date").cast("int").alias("day"), weekday_name("full_date").alias("weekday"))


def calendar_rows(dates: DataFrame, column: str = "full_date") -> DataFrame:
    """Calendar attributes for a column of dates: key, date, year, month, month name, day."""
    d = F.col(column)
    return dates.select(
        date_key(d).alias("date_sk"), d.alias("full_date"), F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"), month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day"))


def calendar_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, generated in parallel."""
    days = (end - start).days + 1
    ids = spark.range(0, days)
    dates = ids.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    return calendar_rows(dates)


def missing_calendar_rows(calendar: DataFrame, dates: DataFrame, column: str) -> DataFrame:
    """Calendar rows for the distinct non-null ``dates`` the calendar lacks."""
    wanted = (dates.select(F.col(column).alias("full_date"))
              .where(F.col("full_date").isNotNull()).distinct())
    absent = wanted.join(calendar.select("full_date"), "full_date", "left_anti")
    return calendar_rows(absent)
