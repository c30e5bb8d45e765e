"""Taxi trips: a day-split stored table, pruned scans, demand and backfill.

The year's trips are kept between two inclusive instants and stored with one
folder per pickup day; inside a day the rows are ordered by pickup and
dropoff zone, so Parquet min/max statistics skip row groups for zone
filters.  Reading one day touches only that day's folder.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.sources import manifest
from starweave.sources.files import read_table

# Kept pickup range, both ends inclusive.  The upper bound is midnight, so the
# rest of 31 December falls out, as do rows with wrong clocks.
RANGE_START = dt.datetime(2022, 1, 1, 0, 0, 0)
RANGE_END = dt.datetime(2022, 12, 31, 0, 0, 0)

DAY_COLUMN = "pickup_day"
CLUSTER_COLUMNS = ["pickup_location_id", "dropoff_location_id"]
FILE_COLUMNS = ["data_file_year", "data_file_month"]


def read_taxi_trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_trips")


def in_range(raw: DataFrame, start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END) -> DataFrame:
    """Trips whose pickup lies in [start, end], with their pickup day.

    The bounds are literals of the column's own type, so the filter reaches
    the Parquet scan as a pushed predicate.
    """
    ts = F.col("pickup_datetime")
    # Text, not an instant: an instant would shift with the machine's time zone.
    lo, hi = (F.lit(str(bound)).cast("timestamp_ntz") for bound in (start, end))
    return raw.where((ts >= lo) & (ts <= hi)).withColumn(DAY_COLUMN, F.to_date(ts))


def clustered(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lay rows out by day, then pickup and dropoff zone.

    Range partitioning on all three keys spreads one hot zone of one day over
    several tasks instead of one, and each task writes its days in order.
    Without ``partitions`` adaptive execution sizes the ranges from the data.
    """
    # The input position ends the range key, so even one group of identical
    # rows is cut across writers; rows stay ordered by day and zones.
    keys = [DAY_COLUMN, *CLUSTER_COLUMNS, "_sw_tie"]
    source = df.withColumn("_sw_tie", F.monotonically_increasing_id())
    ranged = source.repartitionByRange(partitions, *keys) if partitions else source.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys).drop("_sw_tie")


def store_partitioned(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace the stored table: one folder per pickup day, rows clustered by zone."""
    (clustered(df, partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(DAY_COLUMN).parquet(path))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """One pickup day of the stored table; only that day's folder is listed and read.

    The day folder is opened directly (with the table root as base path, so
    ``pickup_day`` is still a column): no other day folder is even listed,
    which matters on object stores holding years of days.  A day with no
    folder gives no rows.
    """
    folder = f"{path.rstrip('/')}/{DAY_COLUMN}={day.isoformat()}"
    try:
        rows = spark.read.option("basePath", path).parquet(folder)
    except Exception as err:  # no trips that day
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return read_stored(spark, path).where(F.lit(False))
    return rows.where(F.col(DAY_COLUMN) == F.lit(day))


def scan_cost(spark: SparkSession, raw_path: str, table_path: str, day: dt.date) -> DataFrame:
    """Files and bytes one day's read touches in the raw file and the day-split table.

    The raw layout has no day folders, so a day filter still opens every file;
    the day-split read opens one folder.  File lengths come from the file
    listing alone (the content column is never read).
    """
    raw = (spark.read.format("binaryFile").load(raw_path)
           .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
           .select(F.lit("raw").alias("layout"), "files", "bytes"))
    folder = f"{table_path.rstrip('/')}/{DAY_COLUMN}={day.isoformat()}"
    try:
        day_files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    except Exception as err:  # no folder: the read touches nothing
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        day_files = spark.createDataFrame([], "length long")
    split = (day_files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
             .select(F.lit("day_split").alias("layout"), "files", "bytes"))
    out = raw.unionByName(split)
    return out.select(F.lit(day).alias("pickup_day"), "layout", F.col("files").cast("bigint"),
                      F.col("bytes").cast("bigint"))


def demand_by_day_hour(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and hour (peak demand)."""
    return trips.groupBy(F.to_date("pickup_datetime").alias("trip_date"),
                         F.hour("pickup_datetime").cast("int").alias("trip_hour")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue"))


def file_label(year: int | None, month: int | None) -> str:
    return f"{year or 0:04d}-{month or 0:02d}"


def backfill(spark: SparkSession, raw: DataFrame, table_path: str, progress_path: str,
             start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END,
             stop_after: int | None = None) -> DataFrame:
    """Load trip files one at a time, in file order, into the day-split table.

    Here each source file is one ``(data_file_year, data_file_month)`` group
    of a single table, and a checksum of its rows names its version;
    ``backfill_paths`` does the same for files that sit at their own paths (so
    each load reads only its file).  Returns trips per pickup day of these
    files' present versions.
    """
    rows = F.xxhash64(*raw.columns).cast("decimal(20,0)")
    files = raw.groupBy(*FILE_COLUMNS).agg(F.count("*"), F.sum(rows)).orderBy(*FILE_COLUMNS).collect()
    plan = [(f"{file_label(y, m)}-{count}-{total}", (lambda y=y, m=m: file_rows(raw, y, m))) for y, m, count, total in files]
    return _load_in_order(spark, plan, table_path, progress_path, start, end, stop_after)


def backfill_paths(spark: SparkSession, paths: list[tuple[str, str]], table_path: str,
                   progress_path: str, start: dt.datetime = RANGE_START,
                   end: dt.datetime = RANGE_END, stop_after: int | None = None) -> DataFrame:
    """Load ``(label, path)`` trip files in the given order into the day-split table.

    A file's version is named by its listing: number of files, bytes and latest change.
    """
    def version(label: str, path: str) -> str:
        return f"{label}-{zlib.crc32(repr(manifest.seen(spark, [path])).encode()):08x}"

    plan = [(version(label, path), (lambda path=path: spark.read.parquet(path))) for label, path in paths]
    return _load_in_order(spark, plan, table_path, progress_path, start, end, stop_after)


def _finished(spark: SparkSession, progress_path: str) -> set[str]:
    try:
        return {r[0] for r in spark.read.parquet(progress_path).select("source_file").collect()}
    except Exception as err:  # no progress table yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return set()


def _load_in_order(spark: SparkSession, plan, table_path: str, progress_path: str,
                   start: dt.datetime, end: dt.datetime, stop_after: int | None) -> DataFrame:
    """Each file's kept rows go to their pickup-day folders under a sub-folder
    named for the file's version, written with dynamic partition overwrite: a
    load that was stopped midway is replaced by its repetition.  After a file
    is written its version is appended to the progress table; a restarted load
    skips finished versions and resumes at the first unfinished one.  A
    corrected file is a new version, and rows of earlier ones are no longer
    read.  ``stop_after`` loads at most that many files in this call.  The list
    of files and the progress table are file metadata (one row per file), not data.
    """
    done = _finished(spark, progress_path)
    loaded = 0
    for label, read in plan:
        if label in done:
            continue
        if stop_after is not None and loaded >= stop_after:
            break
        load_source(read(), label, table_path, start, end)
        spark.createDataFrame([(label,)], "source_file string").write.mode("append").parquet(progress_path)
        done.add(label)
        loaded += 1
    return day_counts(spark, table_path, [label for label, _ in plan if label in done])


def load_source(rows: DataFrame, label: str, table_path: str,
                start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END) -> None:
    """(Re)load the kept rows of one version of a source file, replacing only that version's rows."""
    kept = in_range(rows, start, end).withColumn("source_file", F.lit(label))
    (clustered(kept).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY_COLUMN, "source_file").parquet(table_path))


def file_rows(raw: DataFrame, year: int | None, month: int | None) -> DataFrame:
    """The rows of one ``(year, month)`` file of a single trip table."""
    return raw.where(F.col("data_file_year").eqNullSafe(F.lit(year)) & F.col("data_file_month").eqNullSafe(F.lit(month)))


def day_counts(spark: SparkSession, table_path: str, versions: list[str]) -> DataFrame:
    """Trips per pickup day over the given file versions."""
    table = spark.read.parquet(table_path).where(F.col("source_file").isin(versions))
    return table.groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias("trips"))


#: Raise this when the kept range or the layout changes, so the table is stored again.
LAYOUT_VERSION = 1


def current_table(spark: SparkSession, raw_path: str, out_dir: str, partitions: int | None = None, force: bool = False) -> str:
    """The folder below ``out_dir`` with the day-split table of this exact source, stored first when needed.

    Every load writes a folder of its own and names it last, so a load that
    stops leaves the earlier table in use.  ``force`` stores it again regardless.
    """
    def load(folder: str) -> None:
        store_partitioned(in_range(spark.read.parquet(raw_path)), folder, partitions)

    return manifest.current_folder(spark, out_dir, [raw_path], LAYOUT_VERSION, load, force)


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Demand by hour of day over the whole table: trips, revenue, mean amount and
    the hour's share of all trips (the daily peak pattern behind the demand view)."""
    total = trips.agg(F.count(F.lit(1))).scalar()
    by_hour = trips.groupBy(F.hour("pickup_datetime").cast("int").alias("trip_hour")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("mean_amount"))
    return by_hour.withColumn("trip_share", F.col("total_trips") / total)


# Days before the forecast day whose trips the forecast averages.
FORECAST_LAGS = [7, 14, 21, 28]


def zone_demand_forecast(trips: DataFrame, start: dt.date, end: dt.date, known_until: dt.date) -> DataFrame:
    """Forecast and actual trips of every pickup zone on every day from ``start`` to ``end``.

    The forecast is the mean of the same weekday's trips in the last four weeks.
    Trips are counted per zone and day first; each count is then passed on to
    the days whose forecast it enters, so no row looks at later days.  After
    ``known_until`` the actual trips are null.
    """
    zone, day = F.col("pickup_location_id"), F.col("trip_date")
    counts = trips.groupBy("pickup_location_id", F.to_date("pickup_datetime").alias("trip_date")).agg(F.count("*").alias("trips"))
    # Day 0 is the day itself; every zone also gets each day once with no trips, so that days without trips exist.
    passed_on = counts.select(zone, F.col("trips"), F.explode(F.array(*map(F.lit, [0, *FORECAST_LAGS]))).alias("lag"), day).select(
        zone, F.date_add(day, F.col("lag")).alias("trip_date"), "lag", "trips")
    grid = counts.select(zone).distinct().select(
        zone, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("trip_date"), F.lit(0).alias("lag"), F.lit(0).cast("bigint").alias("trips"))
    summed = passed_on.where(day.between(F.lit(start), F.lit(end))).unionByName(grid).groupBy("pickup_location_id", "trip_date").agg(
        (F.sum(F.when(F.col("lag") > 0, F.col("trips")).otherwise(0)) / len(FORECAST_LAGS)).alias("forecast_trips"),
        F.sum(F.when(F.col("lag") == 0, F.col("trips"))).alias("found"))
    actual = F.when(day <= F.lit(known_until), F.col("found"))
    return summed.select(zone, day, "forecast_trips", actual.alias("actual_trips"), F.abs(actual - F.col("forecast_trips")).alias("absolute_error"))


def fleet_peak(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The most trips under way at once on every day, when that starts, and the hours driven.

    A trip is under way from its pickup to just before its drop-off, over
    midnight too.  Starts and ends are summed per instant before the running
    total, which each day begins anew with the trips that midnight finds under
    way; so a window holds the instants of one day.
    """
    distinct = trips.select([c for c in trips.columns if c != DAY_COLUMN]).distinct()
    first, last = F.lit(start), F.lit(end)
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    lasting = distinct.where(dropoff > pickup).groupBy("pickup_datetime", "dropoff_datetime").agg(F.count("*").alias("trips"))
    # A trip ends before the instant of its drop-off, so one that ends at midnight has no part in the new day.
    final = F.to_date(dropoff - F.expr("interval 1 microsecond"))
    days = F.explode(F.sequence(F.greatest(F.to_date(pickup), first), F.least(final, last))).alias("trip_date")
    parts = lasting.where((F.to_date(pickup) <= last) & (final >= first)).select("pickup_datetime", "dropoff_datetime", "trips", days)
    midnight = lambda date: date.cast("timestamp_ntz")
    parts = parts.select("trip_date", "trips", F.greatest(pickup, midnight(F.col("trip_date"))).alias("begins"),
                         F.least(dropoff, midnight(F.date_add("trip_date", 1))).alias("ends"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("begins"), F.col("ends")) / 1e6
    events = parts.select("trip_date", F.inline(F.array(
        F.struct(F.col("begins").alias("at"), F.col("trips").alias("change"), (seconds * F.col("trips")).alias("seconds")),
        F.struct(F.col("ends").alias("at"), (-F.col("trips")).alias("change"), F.lit(0.0).alias("seconds")))))
    instants = events.groupBy("trip_date", "at").agg(F.sum("change").alias("change"), F.sum("seconds").alias("seconds"))
    running = F.sum("change").over(Window.partitionBy("trip_date").orderBy("at"))
    peaks = instants.withColumn("under_way", running).groupBy("trip_date").agg(
        F.max("under_way").alias("peak_trips"), F.min_by("at", F.struct(-F.col("under_way"), F.col("at"))).alias("peak_start"),
        (F.sum("seconds") / 3600).alias("busy_hours"))
    every_day = trips.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("trip_date"))
    return every_day.join(peaks, "trip_date", "left").select(
        "trip_date", F.coalesce("peak_trips", F.lit(0)).cast("bigint").alias("peak_trips"), "peak_start", F.coalesce("busy_hours", F.lit(0.0)).alias("busy_hours"))


def file_check(raw: DataFrame, start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END) -> DataFrame:
    """Rows of each monthly file that distort demand or revenue, by kind.

    Equal rows are first merged with their number, so a file's rows are never
    gathered; -0 and 0 are equal, as are NaN and NaN.
    """
    same = raw.groupBy(*raw.columns).agg(F.count("*").alias("_sw_n"))
    pickup, n = F.col("pickup_datetime"), F.col("_sw_n")
    lo, hi = (F.lit(str(bound)).cast("timestamp_ntz") for bound in (start, end))
    kinds = {
        "outside_range": ~pickup.between(lo, hi),
        "other_month": (F.year(pickup) != F.col("data_file_year")) | (F.month(pickup) != F.col("data_file_month")),
        "backwards": F.col("dropoff_datetime") < pickup,
        "no_distance": F.col("trip_distance") <= 0,
        "refunds": F.col("total_amount") < 0,
    }
    return same.groupBy(*FILE_COLUMNS).agg(
        F.sum(n).alias("trips"), (F.sum(n) - F.count("*")).alias("repeated_trips"),
        *[F.sum(F.when(fits, n).otherwise(0)).alias(name) for name, fits in kinds.items()])
