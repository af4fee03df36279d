"""Models learned from the readings with Spark ML: a speed forecast, a threshold
classifier, and clusters of segments by the shape of their daily profile.

Training, scoring and evaluation all run as distributed Spark ML stages; the
driver only receives fitted coefficients and the final metrics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.readings import (
    distinct_readings,
    keyed,
    timed_segment_readings,
    with_baseline,
    with_observed_at,
)
from roadpulse.schemas import WEEK_SPEED_COLUMNS
from roadpulse.session import job_dir
from roadpulse.sources.tables import readings as load_readings

SPLIT_AT = dt.datetime(2024, 3, 1)
"""Readings observed before this time train a model; the rest test it."""


def _featured(readings: DataFrame) -> DataFrame:
    df = keyed(readings, ["reading_id", "observed_text", "speed", "speed_pct", *WEEK_SPEED_COLUMNS])
    df = with_observed_at(distinct_readings(df)).where(F.col("observed_at").isNotNull())
    return df.withColumn("hour", F.hour("observed_at")).withColumn("weekday", F.dayofweek("observed_at") - 1).withColumn(
        "is_train", F.col("observed_at") < F.lit(SPLIT_AT).cast("timestamp_ntz"))


def _time_encoder() -> OneHotEncoder:
    return OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep")


def train_speed_forecast(readings: DataFrame, model_path: str, predictions_path: str) -> tuple[DataFrame, int]:
    """Fit a linear model of current speed on the weekly speeds, hour and weekday.

    Saves the fitted pipeline and the test predictions (one row per reading);
    returns the predictions read back and the number of training rows.
    """
    df = _featured(readings).where(F.col("speed").isNotNull())
    for c in WEEK_SPEED_COLUMNS:
        df = df.where(F.col(c).isNotNull())
    df = with_baseline(df)
    train, test = df.where("is_train"), df.where("NOT is_train")
    pipeline = Pipeline(stages=[
        _time_encoder(),
        VectorAssembler(inputCols=[*WEEK_SPEED_COLUMNS, "hour_vec", "weekday_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="speed", regParam=0.0),
    ])
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(test).select("reading_id", "speed", "baseline_speed", "prediction")
    scored.write.mode("overwrite").parquet(predictions_path)
    spark = readings.sparkSession
    return spark.read.parquet(predictions_path), train.count()


def speed_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the speed forecast against the plain 12-week mean."""
    base = job_dir(spark, "speed_forecast", fresh=True)
    preds, train_rows = train_speed_forecast(load_readings(spark, tables_dir), f"{base}/model", f"{base}/predictions")
    return preds.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("speed")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("baseline_speed") - F.col("speed")) ** 2)).alias("baseline_rmse"),
    )


def train_threshold_classifier(readings: DataFrame, model_path: str, scores_path: str) -> tuple[DataFrame, int]:
    """Fit a logistic model of ``speed_pct >= 50`` on hour, weekday and weekly speeds.

    Missing weekly speeds are filled with training means (fitted as part of
    the pipeline) and flagged, so NULLs are allowed.  Saves the pipeline and
    the test scores per reading.
    """
    df = _featured(readings).where(F.col("speed_pct").isNotNull())
    df = df.withColumn("label", (F.col("speed_pct") >= 50).cast("double"))
    flags = [f"{c}_missing" for c in WEEK_SPEED_COLUMNS]
    for c, f in zip(WEEK_SPEED_COLUMNS, flags):
        df = df.withColumn(f, F.col(c).isNull().cast("double"))
    filled = [f"{c}_filled" for c in WEEK_SPEED_COLUMNS]
    train, test = df.where("is_train"), df.where("NOT is_train")
    pipeline = Pipeline(stages=[
        Imputer(inputCols=WEEK_SPEED_COLUMNS, outputCols=filled, strategy="mean"),
        _time_encoder(),
        VectorAssembler(inputCols=[*filled, *flags, "hour_vec", "weekday_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
    ])
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(test).select(
        "reading_id", "label", vector_to_array("probability")[1].alias("score"))
    scored.write.mode("overwrite").parquet(scores_path)
    spark = readings.sparkSession
    return spark.read.parquet(scores_path), train.count()


def threshold_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality (area under the ROC curve) of the threshold classifier."""
    base = job_dir(spark, "threshold_classifier", fresh=True)
    scores, train_rows = train_threshold_classifier(load_readings(spark, tables_dir), f"{base}/model", f"{base}/scores")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scores)
    return scores.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.avg("label").alias("test_positive_share"),
        F.lit(float(auc)).alias("auc"),
    )


def segment_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster segments by the shape of their 24-hour speed-percentage profile.

    Each segment's hourly means are centred on its own mean (hours without
    readings take that mean), so clusters group daily shapes rather than
    levels.  Output: segment, cluster, readings, and the distance to the
    cluster centre.
    """
    df = timed_segment_readings(load_readings(spark, tables_dir).where(F.col("speed_pct").isNotNull()), ["speed_pct"])
    df = df.withColumn("hour", F.hour("observed_at"))
    wide = df.groupBy("segment").pivot("hour", list(range(24))).agg(F.avg("speed_pct"))
    totals = df.groupBy("segment").agg(F.count("*").alias("readings"), F.avg("speed_pct").alias("level"))
    wide = wide.join(totals, "segment")
    hours = [F.coalesce(F.col(str(h)), F.col("level")) - F.col("level") for h in range(24)]
    shaped = wide.select("segment", "readings", *[h.alias(f"h{i:02d}") for i, h in enumerate(hours)])
    assembler = VectorAssembler(inputCols=[f"h{i:02d}" for i in range(24)], outputCol="features")
    vectors = assembler.transform(shaped)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    model.write().overwrite().save(f"{job_dir(spark, 'profile_clusters', fresh=True)}/model")
    centres = model.clusterCenters()
    out = model.transform(vectors)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    dist = F.sqrt(F.aggregate(
        F.zip_with(vector_to_array("features"), F.element_at(centre_col, F.col("cluster") + 1),
                   lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return out.select("segment", F.col("cluster").cast("int"), "readings", dist.alias("distance"))
