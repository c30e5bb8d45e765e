"""Dated versions of an attribute: runs of days with the same value become periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_value(rows: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """The most frequent ``value`` of each key and day; ties go to the smallest.  Nulls don't take part."""
    counts = rows.dropna(subset=[key, day, value]).groupBy(key, day, value).agg(F.count("*").alias("_sw_n"))
    return counts.groupBy(key, day).agg(F.min_by(value, F.struct(-F.col("_sw_n"), F.col(value))).alias(value))


def dated_versions(daily: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """One row per period in which a key's ``value`` stays the same, however far apart its days are.

    ``daily`` has one row per key and day, so a window holds a key's days and
    never its rows.  ``version`` counts a key's periods from 1; ``valid_to`` is
    the day before the next period, null for the latest.
    """
    by_day = Window.partitionBy(key).orderBy(day)
    changes = daily.withColumn("_sw_before", F.lag(value).over(by_day)).where(
        F.col("_sw_before").isNull() | (F.col("_sw_before") != F.col(value)))
    return changes.select(key, F.row_number().over(by_day).alias("version"), value, F.col(day).alias("valid_from"),
                          F.date_sub(F.lead(day).over(by_day), 1).alias("valid_to"))
