"""Both trip models against brute-force fits computed here with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.plans import models as md
from starweave.plans import trips as tp
from tests.conftest import tables


@pytest.fixture(scope="module")
def kept(spark):
    return tp.in_range(tp.read_taxi_trips(spark, tables())).cache()


def _design(pdf, numeric, zones, levels):
    cols = [np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in numeric]
    for z in zones:
        cols += [(pdf[z].to_numpy() == v).astype(float) for v in levels[z]]
    return np.column_stack(cols)


def test_fare_model_is_the_exact_least_squares_fit(spark, kept):
    training = md.fare_training_set(kept)
    model = md.train_fare_model(training)
    pdf = training.toPandas()
    train, test = pdf[~pdf.is_eval], pdf[pdf.is_eval]
    levels = {z: sorted(train[z].unique()) for z in md.FARE_ZONES}
    beta, *_ = np.linalg.lstsq(_design(train, md.FARE_NUMERIC, md.FARE_ZONES, levels),
                               train.total_amount.to_numpy(), rcond=None)
    seen = test[test.pickup_location_id.isin(levels["pickup_location_id"])
                & test.dropoff_location_id.isin(levels["dropoff_location_id"])]
    expected = _design(seen, md.FARE_NUMERIC, md.FARE_ZONES, levels) @ beta
    scored = md.predict_fare(model, spark.createDataFrame(seen)).select("predicted_amount").toPandas()
    got = scored.predicted_amount.to_numpy()
    assert np.allclose(got, expected, rtol=0.05, atol=0.5)


def test_one_feature_slope_matches_sql(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    df = spark.createDataFrame([(float(x), 3.0 + 2.5 * x + (x % 3) * 0.1) for x in range(50)], "x double, y double")
    fit = LinearRegression(featuresCol="f", labelCol="y", solver="normal", regParam=0.0).fit(
        VectorAssembler(inputCols=["x"], outputCol="f").transform(df))
    slope, intercept = df.agg(F.regr_slope("y", "x"), F.regr_intercept("y", "x")).first()
    assert fit.coefficients[0] == pytest.approx(slope, rel=1e-9)
    assert fit.intercept == pytest.approx(intercept, rel=1e-9)


def _irls(x, y, iterations=25):
    beta = np.zeros(x.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-x @ beta))
        w = np.clip(p * (1 - p), 1e-12, None)
        z = x @ beta + (y - p) / w
        beta = np.linalg.pinv(x.T @ (x * w[:, None])) @ (x.T @ (w * z))
    return beta


def test_payment_model_matches_maximum_likelihood(spark, kept):
    training = md.payment_training_set(kept)
    model = md.train_payment_model(training)
    pdf = training.toPandas()
    train, test = pdf[~pdf.is_eval], pdf[pdf.is_eval]
    levels = {"pickup_location_id": sorted(train.pickup_location_id.unique())}
    x = _design(train, md.PAYMENT_NUMERIC, md.PAYMENT_ZONES, levels)
    beta = _irls(x, train.is_credit_card.to_numpy(dtype=float), iterations=50)
    seen = test[test.pickup_location_id.isin(levels["pickup_location_id"])]
    expected = 1 / (1 + np.exp(-np.clip(_design(seen, md.PAYMENT_NUMERIC, md.PAYMENT_ZONES, levels) @ beta, -500, 500)))
    got = md.predict_payment(model, spark.createDataFrame(seen)).select("probability").toPandas().probability
    assert np.abs(got.to_numpy() - expected).max() < 0.05


def test_metrics_follow_their_definitions(spark):
    rows = [(1, 0.9), (1, 0.6), (0, 0.6), (0, 0.2), (1, 0.4)]
    scored = spark.createDataFrame(rows, "is_credit_card int, probability double")
    m = md.payment_metrics(scored).first()
    assert m.accuracy == pytest.approx(3 / 5)
    assert m.precision == pytest.approx(2 / 3) and m.recall == pytest.approx(2 / 3)
    # positives 0.9, 0.6, 0.4 against negatives 0.6, 0.2: 4 wins and one tie of six pairs
    assert m.roc_auc == pytest.approx(4.5 / 6)
    expected_loss = -np.mean(np.log([0.9, 0.6, 1 - 0.6, 1 - 0.2, 0.4]))
    assert m.log_loss == pytest.approx(expected_loss)
    fare = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0)], "total_amount double, predicted_amount double")
    f = md.fare_metrics(fare).first()
    assert f.mean_absolute_error == pytest.approx(7 / 3) and f.mean_squared_error == pytest.approx(17 / 3)
    assert f.median_absolute_error == pytest.approx(2.0)
    assert f.r2_score == pytest.approx(1 - 17 / 200)


def test_stored_models_score_like_the_fitted_ones(spark, kept, scratch):
    import os
    training = md.fare_training_set(kept)
    fitted = md.train_fare_model(training, os.path.join(scratch, "fare"))
    loaded = md.load_model(os.path.join(scratch, "fare"))
    rows = md.scoring_rows(kept)
    a = md.fare_predictions(fitted, rows).orderBy("pickup_datetime", "actual_amount", "predicted_amount").collect()
    b = md.fare_predictions(loaded, rows).orderBy("pickup_datetime", "actual_amount", "predicted_amount").collect()
    assert [r.predicted_amount for r in a] == pytest.approx([r.predicted_amount for r in b])
    pay = md.payment_training_set(kept)
    fitted = md.train_payment_model(pay, os.path.join(scratch, "payment"))
    again = md.train_payment_model(pay, os.path.join(scratch, "payment"))  # replaces the stored one
    loaded = md.load_model(os.path.join(scratch, "payment"))
    p1 = md.payment_predictions(again, rows).orderBy("pickup_datetime", "probability").select("probability").collect()
    p2 = md.payment_predictions(loaded, rows).orderBy("pickup_datetime", "probability").select("probability").collect()
    assert [r[0] for r in p1] == pytest.approx([r[0] for r in p2])
    assert fitted is not None


def test_metrics_of_no_rows_are_null(spark):
    scored = spark.createDataFrame([], "is_credit_card int, probability double, total_amount double, predicted_amount double")
    assert set(md.payment_metrics(scored).first()) == set(md.fare_metrics(scored).first()) == {None}


def test_unseen_zones_and_missing_distances_score_as_stated(spark):
    # Made-up trips: 3 plus 2 a mile, and 4 more from zone 2; zone 1 is the most frequent.
    columns = "total_amount double, trip_distance double, pickup_location_id int, dropoff_location_id int, pickup_hour int, pickup_day int, is_eval boolean"
    trips = [(3 + 2.0 * d + 4 * (zone == 2), float(d), zone, 7, d % 24, d % 7 + 1, False) for d in range(1, 41) for zone in (1, 1, 2)]
    model = md.train_fare_model(spark.createDataFrame(trips, columns))
    new = [(0.0, 10.0, 1, 7, 5, 3, True), (0.0, 10.0, 2, 7, 5, 3, True), (0.0, 10.0, 99, 88, 5, 3, True), (0.0, None, 99, 7, 5, 3, True)]
    scored = md.predict_fare(model, spark.createDataFrame(new, columns)).select("predicted_amount").collect()
    assert [r.predicted_amount for r in scored] == pytest.approx([23, 27, 23, 44])
