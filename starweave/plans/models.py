"""Trip models: a linear fare model and a logistic card-payment model.

Both train on September and October trips and are evaluated on November.
Zones are categories: each is one-hot encoded with the most frequent training
zone as the baseline, so the design has full rank and the unpenalised fits
are exact.  A zone never seen in training encodes like the baseline and
contributes nothing.  Encoders and the imputer are fitted on training rows
only; the whole pipeline is stored and reloaded for scoring.

* The fare model is ordinary least squares solved from the normal equations
  (one distributed pass; iterations do not apply).
* The payment model is maximum-likelihood logistic regression solved by
  iteratively reweighted least squares, at most 10 passes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUTUMN_MONTHS = [9, 10, 11]
EVAL_MONTH = 11
AMOUNT_RANGE = (1, 300)
MAX_ITERATIONS = 10
SCORED_ROWS = 1000

FARE_NUMERIC = ["trip_distance", "pickup_hour", "pickup_day"]
FARE_ZONES = ["pickup_location_id", "dropoff_location_id"]
PAYMENT_NUMERIC = ["total_amount", "trip_distance", "pickup_hour"]
PAYMENT_ZONES = ["pickup_location_id"]

SCORING_ORDER = ["pickup_datetime", "total_amount", "trip_distance", "pickup_location_id",
                 "dropoff_location_id"]


def with_time_features(trips: DataFrame) -> DataFrame:
    """Hour 0..23, weekday (Sunday = 1 .. Saturday = 7) and the evaluation flag."""
    ts = F.col("pickup_datetime")
    return trips.withColumns({
        "pickup_hour": F.hour(ts).cast("int"),
        "pickup_day": F.dayofweek(ts).cast("int"),
        "is_eval": F.month(ts) == EVAL_MONTH,
    })


def _months(trips: DataFrame, months: list[int]) -> DataFrame:
    """Trips picked up in ``months``; on the day-split table the same test on the
    day column prunes whole day folders before any file is opened."""
    rows = trips.where(F.month("pickup_datetime").isin(*months))
    if "pickup_day" in trips.columns:
        rows = rows.where(F.month("pickup_day").isin(*months))
    return rows


def autumn_rows(trips: DataFrame) -> DataFrame:
    """Autumn trips with a plausible amount and a positive distance."""
    lo, hi = AMOUNT_RANGE
    return _months(trips, AUTUMN_MONTHS).where(
        F.col("total_amount").between(lo, hi) & (F.col("trip_distance") > 0))


def fare_training_set(trips: DataFrame) -> DataFrame:
    rows = with_time_features(autumn_rows(trips))
    return rows.select("total_amount", "trip_distance", "pickup_location_id", "dropoff_location_id",
                       "pickup_hour", "pickup_day", "is_eval")


def is_credit_card(payment_type) -> F.Column:
    return F.when(F.col(payment_type).cast("string") == "1", 1).otherwise(0).cast("int")


def payment_training_set(trips: DataFrame) -> DataFrame:
    rows = with_time_features(autumn_rows(trips))
    return rows.select(is_credit_card("payment_type").alias("is_credit_card"), "total_amount",
                       "trip_distance", "pickup_location_id", "pickup_hour", "is_eval")


def _encoders(train: DataFrame, zones: list[str]) -> tuple[list, list[str]]:
    """Fitted zone indexers plus baseline-coded one-hot stages (fit on ``train``)."""
    indexers = [StringIndexer(inputCol=z, outputCol=f"{z}_idx", handleInvalid="keep",
                              stringOrderType="frequencyDesc") for z in zones]
    fitted = Pipeline(stages=indexers).fit(train).stages
    stages, outputs = list(fitted), []
    for z, model in zip(zones, fitted):
        seen = len(model.labels)
        if seen < 2:
            continue
        stages.append(OneHotEncoder(inputCol=f"{z}_idx", outputCol=f"{z}_all", dropLast=True,
                                    handleInvalid="keep"))
        # Drop position 0, the most frequent zone, which becomes the baseline.
        stages.append(VectorSlicer(inputCol=f"{z}_all", outputCol=f"{z}_vec",
                                   indices=list(range(1, seen))))
        outputs.append(f"{z}_vec")
    return stages, outputs


def _feature_stages(train: DataFrame, numeric: list[str], zones: list[str]) -> list:
    zone_stages, zone_vectors = _encoders(train, zones)
    imputer = Imputer(inputCols=numeric, outputCols=[f"{c}_num" for c in numeric], strategy="mean")
    assembler = VectorAssembler(inputCols=[f"{c}_num" for c in numeric] + zone_vectors,
                                outputCol="features")
    return zone_stages + [imputer, assembler]


def _double_numeric(df: DataFrame, numeric: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in numeric})


def load_model(path: str) -> PipelineModel:
    """A stored model pipeline (feature stages and the fitted model)."""
    return PipelineModel.load(path)


def train_fare_model(training: DataFrame, path: str | None = None) -> PipelineModel:
    """Least squares of total amount on distance, hour, weekday and both zones.

    With ``path`` the fitted pipeline is stored there, replacing any earlier one.
    """
    train = _double_numeric(training.where(~F.col("is_eval")), FARE_NUMERIC)
    lr = LinearRegression(featuresCol="features", labelCol="total_amount",
                          predictionCol="predicted_amount", solver="normal", regParam=0.0,
                          elasticNetParam=0.0, maxIter=MAX_ITERATIONS, fitIntercept=True)
    model = Pipeline(stages=_feature_stages(train, FARE_NUMERIC, FARE_ZONES) + [lr]).fit(train)
    if path:
        model.write().overwrite().save(path)
    return model


def train_payment_model(training: DataFrame, path: str | None = None) -> PipelineModel:
    """Logistic model of card payment on amount, distance, hour and pickup zone."""
    train = _double_numeric(training.where(~F.col("is_eval")), PAYMENT_NUMERIC).withColumn(
        "label", F.col("is_credit_card").cast("double"))
    glm = GeneralizedLinearRegression(featuresCol="features", labelCol="label",
                                      predictionCol="probability", family="binomial", link="logit",
                                      regParam=0.0, maxIter=MAX_ITERATIONS, fitIntercept=True)
    model = Pipeline(stages=_feature_stages(train, PAYMENT_NUMERIC, PAYMENT_ZONES) + [glm]).fit(train)
    if path:
        model.write().overwrite().save(path)
    return model


def predict_fare(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(_double_numeric(rows, FARE_NUMERIC))


def predict_payment(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(_double_numeric(rows, PAYMENT_NUMERIC))


def fare_metrics(scored: DataFrame) -> DataFrame:
    """MAE, MSE, median absolute error, R² and explained variance (population)."""
    y, p = F.col("total_amount"), F.col("predicted_amount")
    err = y - p
    stats = scored.agg(
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err * err).alias("mean_squared_error"),
        F.percentile_approx(F.abs(err), 0.5, 1_000_000).alias("_median_ae"),
        F.sum(err * err).alias("_sse"),
        (F.sum(y * y) - F.sum(y) * F.sum(y) / F.count(F.lit(1))).alias("_sst"),
        F.var_pop(err).alias("_var_err"), F.var_pop(y).alias("_var_y"))
    return stats.select(
        "mean_absolute_error", "mean_squared_error",
        F.col("_median_ae").cast("double").alias("median_absolute_error"),
        (1 - F.try_divide("_sse", "_sst")).alias("r2_score"),
        (1 - F.try_divide("_var_err", "_var_y")).alias("explained_variance"))


def roc_auc(scored: DataFrame, label: str, score: str) -> float | None:
    """Exact area under the ROC curve (no binning; tied scores count half); none without rows."""
    if scored.isEmpty():
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                            F.col(label).cast("double").alias(label)))


def payment_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1, log loss and ROC AUC with class 1 positive."""
    q = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("is_credit_card")
    pred = (F.col("probability") >= 0.5).cast("int")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((pred == 1) & (y == 1)).alias("tp"),
        F.count_if((pred == 1) & (y == 0)).alias("fp"),
        F.count_if((pred == 0) & (y == 1)).alias("fn"),
        F.count_if(pred == y).alias("hit"),
        F.avg(F.when(y == 1, -F.log(q)).otherwise(-F.log(1 - q))).alias("log_loss"))
    auc = roc_auc(scored, "is_credit_card", "probability")
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    return stats.select(
        F.try_divide("hit", "n").alias("accuracy"), precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1_score"),
        "log_loss", F.lit(auc).cast("double").alias("roc_auc"))


def scoring_rows(trips: DataFrame, n: int = SCORED_ROWS) -> DataFrame:
    """The first ``n`` November trips by time, then amount, distance and zones.

    No amount or distance filter: outliers and unseen zones are scored too.
    """
    november = with_time_features(_months(trips, [EVAL_MONTH]))
    return november.orderBy(*SCORING_ORDER).limit(n)


def fare_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = predict_fare(model, rows)
    return scored.select("pickup_datetime", F.col("total_amount").alias("actual_amount"),
                         "predicted_amount",
                         F.abs(F.col("total_amount") - F.col("predicted_amount")).alias("absolute_error"))


def payment_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = predict_payment(model, rows)
    return scored.select("pickup_datetime", "payment_type",
                         (F.col("probability") >= 0.5).cast("int").alias("predicted_class"),
                         F.col("probability").cast("double").alias("probability"))
