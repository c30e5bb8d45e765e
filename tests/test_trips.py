"""Trip table layout, pruned scans, the resumable backfill and the demand stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starweave.plans import trips as tp
from starweave.streaming.demand import catch_up, hourly_demand
from tests.conftest import tables


def _same(a, b, cols):
    key = [c for c in cols]
    return a.select(*key).exceptAll(b.select(*key)).count() == 0 and b.select(*key).exceptAll(a.select(*key)).count() == 0


def test_day_scan_reads_one_folder(spark, scratch):
    raw = tp.read_taxi_trips(spark, tables())
    path = os.path.join(scratch, "trips")
    tp.store_partitioned(tp.in_range(raw), path)
    day = tp.read_day(spark, path, dt.date(2022, 1, 15))
    assert day.inputFiles() and all("/pickup_day=2022-01-15/" in f for f in day.inputFiles())
    assert tp.read_day(spark, path, dt.date(2023, 6, 1)).count() == 0
    pruned = tp.read_stored(spark, path).where(F.col("pickup_day") == dt.date(2022, 1, 15))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_day" in plan and "2022-01-15" in plan
    expected = tp.in_range(raw).where(F.col("pickup_day") == dt.date(2022, 1, 15))
    assert _same(day, expected, raw.columns + ["pickup_day"])
    cost = {r.layout: r for r in tp.scan_cost(spark, os.path.join(tables(), "taxi_trips.parquet"), path,
                                              dt.date(2022, 1, 15)).collect()}
    assert cost["day_split"].bytes < cost["raw"].bytes


def test_layout_is_sorted_by_zone_within_day(spark, scratch):
    raw = tp.read_taxi_trips(spark, tables())
    path = os.path.join(scratch, "trips")
    tp.store_partitioned(tp.in_range(raw), path)
    folder = os.path.join(path, "pickup_day=2022-01-15")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            rows = spark.read.parquet(os.path.join(folder, name)).select(*tp.CLUSTER_COLUMNS).collect()
            keys = [tuple(r) for r in rows]
            assert keys == sorted(keys)


def test_backfill_resumes_and_never_doubles(spark, scratch):
    raw = tp.read_taxi_trips(spark, tables())
    table, progress = os.path.join(scratch, "table"), os.path.join(scratch, "progress")
    tp.backfill(spark, raw, table, progress, stop_after=3)
    expected = sorted(tuple(r) for r in tp.in_range(raw).groupBy("pickup_day").agg(
        F.count(F.lit(1)).alias("trips")).collect())
    resumed = sorted(tuple(r) for r in tp.backfill(spark, raw, table, progress).collect())
    assert resumed == expected
    versions = [r[0] for r in spark.read.parquet(progress).collect()]
    may = next(v for v in versions if v.startswith("2022-05-"))
    tp.load_source(tp.file_rows(raw, 2022, 5), may, table)  # a repeated file replaces its own rows
    assert sorted(tuple(r) for r in tp.day_counts(spark, table, versions).collect()) == expected


def test_backfill_follows_corrected_and_removed_files(spark, scratch):
    raw = tp.read_taxi_trips(spark, tables("sf0.001"))
    table, progress = os.path.join(scratch, "table"), os.path.join(scratch, "progress")
    tp.backfill(spark, raw, table, progress)
    # May loses its later days, June is gone.
    corrected = raw.where("data_file_month <> 6 and (data_file_month <> 5 or day(pickup_datetime) < 10)")
    for source in (corrected, raw):
        found = sorted(tuple(r) for r in tp.backfill(spark, source, table, progress).collect())
        assert found == sorted(tuple(r) for r in tp.in_range(source).groupBy("pickup_day").count().collect())


def test_stream_restart_counts_each_file_once(spark, scratch):
    raw = tp.read_taxi_trips(spark, tables())
    landing = os.path.join(scratch, "landing")
    months = sorted(tuple(r) for r in raw.select("data_file_year", "data_file_month").distinct().collect())
    half = len(months) // 2

    def stage(chunk):
        for y, m in chunk:
            raw.where((F.col("data_file_year") == y) & (F.col("data_file_month") == m)).coalesce(1) \
               .write.parquet(f"{landing}/{y:04d}-{m:02d}")

    stage(months[:half])
    args = (spark, f"{landing}/*/*.parquet", raw.schema, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    catch_up(*args, files_per_batch=2)
    stage(months[half:])
    final = catch_up(*args, files_per_batch=2)
    batch = hourly_demand(raw)
    joined = final.join(batch, ["trip_date", "trip_hour"], "full_outer")
    assert joined.count() == batch.count() == final.count()
    diff = final.alias("s").join(batch.alias("b"), ["trip_date", "trip_hour"]).where(
        (F.col("s.total_trips") != F.col("b.total_trips"))
        | (F.abs(F.col("s.total_revenue") - F.col("b.total_revenue")) > 1e-6))
    assert diff.count() == 0


def test_scan_cost_matches_the_file_listing(spark, scratch):
    raw_path = os.path.join(tables(), "taxi_trips.parquet")
    path = os.path.join(scratch, "trips")
    tp.store_partitioned(tp.in_range(spark.read.parquet(raw_path)), path)
    cost = {r.layout: r for r in tp.scan_cost(spark, raw_path, path, dt.date(2022, 1, 15)).collect()}
    folder = os.path.join(path, "pickup_day=2022-01-15")
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert cost["day_split"].files == len(files)
    assert cost["day_split"].bytes == sum(os.path.getsize(os.path.join(folder, f)) for f in files)
    raw_files = [raw_path] if os.path.isfile(raw_path) else [
        os.path.join(raw_path, f) for f in os.listdir(raw_path) if f.endswith(".parquet")]
    assert cost["raw"].files == len(raw_files)
    assert cost["raw"].bytes == sum(os.path.getsize(f) for f in raw_files)


def test_whole_trip_job_publishes_views(spark):
    from starweave.queries.trips import trips_models_end_to_end
    metrics = {(r.model, r.metric): r.value for r in trips_models_end_to_end(spark, tables()).collect()}
    assert len(metrics) == 11 and 0.5 <= metrics[("payment", "roc_auc")] <= 1
    assert spark.table("fare_predictions").count() == 1000
    assert spark.table("payment_predictions").count() == 1000
    assert spark.table("trip_demand").count() > 0


def test_backfill_from_separate_files(spark, scratch):
    raw = tp.read_taxi_trips(spark, tables())
    months = sorted(tuple(r) for r in raw.select("data_file_year", "data_file_month").distinct().collect())
    paths = []
    for y, m in months:
        path = os.path.join(scratch, "in", f"{y:04d}-{m:02d}")
        raw.where((F.col("data_file_year") == y) & (F.col("data_file_month") == m)).write.parquet(path)
        paths.append((f"{y:04d}-{m:02d}", path))
    table, progress = os.path.join(scratch, "table"), os.path.join(scratch, "progress")
    tp.backfill_paths(spark, paths, table, progress, stop_after=2)
    got = sorted(tuple(r) for r in tp.backfill_paths(spark, paths, table, progress).collect())
    expected = sorted(tuple(r) for r in tp.in_range(raw).groupBy("pickup_day").agg(
        F.count(F.lit(1)).alias("trips")).collect())
    assert got == expected


def test_a_stopped_reload_leaves_the_trip_table_in_use(spark, scratch, monkeypatch):
    raw, out = os.path.join(tables("sf0.001"), "taxi_trips.parquet"), f"{scratch}/trips"
    first = tp.current_table(spark, raw, out)
    rows = tp.read_stored(spark, first).count()

    def stops(df, path, partitions=None):
        df.limit(5).write.parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tp, "store_partitioned", stops)
        with pytest.raises(RuntimeError):
            tp.current_table(spark, raw, out, force=True)
        assert tp.current_table(spark, raw, out) == first and tp.read_stored(spark, first).count() == rows
    again = tp.current_table(spark, raw, out, force=True)
    assert again != first and tp.read_stored(spark, first).count() == tp.read_stored(spark, again).count() == rows
