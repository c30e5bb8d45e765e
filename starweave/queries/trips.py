"""Taxi trip jobs over the ``taxi_trips`` table of a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.queries import job
from starweave.operators.stage import materialize
from starweave.plans import models as md
from starweave.plans import trips as tp
from starweave.session import job_dir
from starweave.sources import manifest
from starweave.sources.files import count_rows, table_path

SCAN_DAY = dt.date(2022, 1, 15)
#: The last day of which the stored table holds all trips.
LAST_WHOLE_DAY = dt.date(2022, 12, 30)


def _raw_path(base: str) -> str:
    return table_path(base, "taxi_trips")


def _folder(spark: SparkSession, base: str, force: bool = False) -> str:
    return tp.current_table(spark, _raw_path(base), job_dir(spark, "trips_by_day", base), force=force)


def _stored(spark: SparkSession, base: str) -> DataFrame:
    return tp.read_stored(spark, _folder(spark, base))


@job
def trips_partitioned_load(spark: SparkSession, base: str) -> DataFrame:
    """Store the kept trips with one folder per pickup day, clustered by zone; returns the table."""
    return tp.read_stored(spark, _folder(spark, base, force=True))


@job
def trips_day_scan(spark: SparkSession, base: str) -> DataFrame:
    """The trips of 2022-01-15 read from that day's folder only."""
    return tp.read_day(spark, _folder(spark, base), SCAN_DAY)


@job
def trips_scan_cost(spark: SparkSession, base: str) -> DataFrame:
    """Files and bytes a one-day read touches in the raw file and in the day-split table."""
    return tp.scan_cost(spark, _raw_path(base), _folder(spark, base), SCAN_DAY)


@job
def trips_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the stored trip table."""
    return count_rows(_stored(spark, base))


@job
def trips_demand_by_day_hour(spark: SparkSession, base: str) -> DataFrame:
    """Trips and revenue per pickup date and hour."""
    return tp.demand_by_day_hour(_stored(spark, base))


@job
def trips_partition_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Load trip files one at a time into the day-split table (resumable); trips per day after the
    load.
    """
    root = job_dir(spark, "trips_backfill", base)
    return tp.backfill(spark, tp.read_taxi_trips(spark, base), f"{root}/table", f"{root}/progress")


@job
def fare_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Autumn trips with plausible amounts as fare-model rows, November marked for evaluation."""
    return md.fare_training_set(_stored(spark, base))


@job
def payment_training_set(spark: SparkSession, base: str) -> DataFrame:
    """The same autumn rows labelled with card payment."""
    return md.payment_training_set(_stored(spark, base))


def _current_model(spark: SparkSession, base: str, name: str, train, training: DataFrame | None,
                   force: bool):
    """The stored model for this source, trained (and stored) first when needed.

    Scoring and evaluation jobs reuse a model that was trained on the current
    trip files.  A training that stops leaves the earlier model in use.
    """
    def load(folder: str) -> None:
        train(training if training is not None else _training_rows(spark, base, name), folder)

    return md.load_model(manifest.current_folder(spark, job_dir(spark, name, base), [_raw_path(base)], tp.LAYOUT_VERSION, load, force))


def _training_rows(spark: SparkSession, base: str, name: str) -> DataFrame:
    build = md.fare_training_set if name == "fare_model" else md.payment_training_set
    return materialize(build(_stored(spark, base)), f"{name}-training")


def _fare_model(spark: SparkSession, base: str, training: DataFrame | None = None, force: bool = False):
    return _current_model(spark, base, "fare_model", md.train_fare_model, training, force)


def _payment_model(spark: SparkSession, base: str, training: DataFrame | None = None, force: bool = False):
    return _current_model(spark, base, "payment_model", md.train_payment_model, training, force)


@job
def fare_model_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store the fare model; training and evaluation row counts with the evaluation R²."""
    training = _training_rows(spark, base, "fare_model")
    model = _fare_model(spark, base, training, force=True)
    r2 = md.fare_metrics(md.predict_fare(model, training.where(F.col("is_eval")))).select("r2_score").scalar()
    return training.agg(F.count_if(~F.col("is_eval")).alias("training_rows"),
                        F.count_if(F.col("is_eval")).alias("eval_rows"), r2.alias("r2_eval"))


@job
def payment_model_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store the card-payment model; row counts with the evaluation ROC AUC."""
    training = _training_rows(spark, base, "payment_model")
    model = _payment_model(spark, base, training, force=True)
    auc = md.roc_auc(md.predict_payment(model, training.where(F.col("is_eval"))),
                     "is_credit_card", "probability")
    counts = training.agg(F.count_if(~F.col("is_eval")).alias("training_rows"),
                          F.count_if(F.col("is_eval")).alias("eval_rows"))
    return counts.withColumn("roc_auc_eval", F.lit(auc).cast("double"))


@job
def fare_model_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Fare-model errors on November: MAE, MSE, median absolute error, R², explained variance."""
    model = _fare_model(spark, base)
    training = md.fare_training_set(_stored(spark, base))
    return md.fare_metrics(md.predict_fare(model, training.where(F.col("is_eval"))))


@job
def payment_model_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Card-payment model on November: accuracy, precision, recall, F1, log loss, ROC AUC."""
    model = _payment_model(spark, base)
    training = md.payment_training_set(_stored(spark, base))
    return md.payment_metrics(md.predict_payment(model, training.where(F.col("is_eval"))))


@job
def fare_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The first 1,000 November trips scored by the fare model."""
    model = _fare_model(spark, base)
    return md.fare_predictions(model, md.scoring_rows(_stored(spark, base)))


@job
def payment_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The first 1,000 November trips scored by the card-payment model."""
    model = _payment_model(spark, base)
    return md.payment_predictions(model, md.scoring_rows(_stored(spark, base)))


@job
def trips_models_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """The whole trip job: store the day-split table, publish the demand view,
    train, evaluate and apply both models, publish the prediction views.

    Returns the evaluation metrics of both models as (model, metric, value).
    Published temporary views: ``trip_demand``, ``fare_predictions``,
    ``payment_predictions``.
    """
    stored = _stored(spark, base)
    tp.demand_by_day_hour(stored).createOrReplaceTempView("trip_demand")
    fare_rows = _training_rows(spark, base, "fare_model")
    pay_rows = _training_rows(spark, base, "payment_model")
    fare = _fare_model(spark, base, fare_rows, force=True)
    pay = _payment_model(spark, base, pay_rows, force=True)
    fare_eval = md.fare_metrics(md.predict_fare(fare, fare_rows.where(F.col("is_eval"))))
    pay_eval = md.payment_metrics(md.predict_payment(pay, pay_rows.where(F.col("is_eval"))))
    scoring = md.scoring_rows(stored)
    md.fare_predictions(fare, scoring).createOrReplaceTempView("fare_predictions")
    md.payment_predictions(pay, scoring).createOrReplaceTempView("payment_predictions")
    fare_long = fare_eval.unpivot([], fare_eval.columns, "metric", "value").withColumn("model", F.lit("fare"))
    pay_long = pay_eval.unpivot([], pay_eval.columns, "metric", "value").withColumn("model", F.lit("payment"))
    return fare_long.unionByName(pay_long).select("model", "metric", F.col("value").cast("double"))


@job
def trips_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Trips, revenue, mean amount and share of all trips per hour of day."""
    return tp.hourly_profile(_stored(spark, base))


@job
def trips_zone_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily trips per pickup zone forecast from the last four weeks, beside the trips that came."""
    # The first day with four weeks of trips before it, the last one with a forecast, and the last whole day stored.
    return tp.zone_demand_forecast(_stored(spark, base), dt.date(2022, 1, 29), dt.date(2023, 1, 6), LAST_WHOLE_DAY)


@job
def trips_fleet_peak(spark: SparkSession, base: str) -> DataFrame:
    """The most taxis under way at once on each day and when; equal rows are one trip."""
    return tp.fleet_peak(_stored(spark, base), tp.RANGE_START.date(), LAST_WHOLE_DAY)


@job
def trips_file_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each monthly trip file that would distort demand or revenue, by kind."""
    return tp.file_check(tp.read_taxi_trips(spark, base))
