"""Learning jobs over the fact: zone clusters, fare and tip models, zone demand forecasts.

The two model jobs save the fitted pipeline and write their held-out
predictions under a fresh folder of the shared storage (or ``out_dir``), then
report metrics computed from the written predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.operators import forecast, models, zone_profiles
from trip_analytics.plans.common import load_fact
from trip_analytics.sources.storage import new_work_dir

_PREDICTION_KEYS = ("provider_name", "pickup_datetime", "pu_location_id", "do_location_id", "_source_month")


def pickup_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six k-means clusters of pickup zones by their hour-of-day demand profile."""
    return zone_profiles.cluster_profiles(zone_profiles.hour_profiles(load_fact(spark, data_dir)))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's pickups per zone from a six-month trend, with a one-month backtest."""
    return forecast.zone_demand_forecast(load_fact(spark, data_dir))


def fare_estimate_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the fare model on the training months; one row of held-out error against the mean-fare baseline."""
    out = out_dir or new_work_dir(spark, "fare-model")
    train, test = models.split_months(models.fare_rows(load_fact(spark, data_dir)))
    fitted = models.fare_pipeline().fit(train)
    fitted.write().overwrite().save(f"{out}/model")
    fitted.transform(test).select(*_PREDICTION_KEYS, "base_passenger_fare", "prediction").write.mode(
        "overwrite"
    ).parquet(f"{out}/test_predictions")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("base_passenger_fare").alias("mean")).first()
    mean_fare = stats["mean"] if stats["mean"] is not None else 0.0
    written = spark.read.parquet(f"{out}/test_predictions")
    fare = F.col("base_passenger_fare")
    return written.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((fare - F.lit(mean_fare)) ** 2)).alias("baseline_rmse"),
        F.sqrt(F.avg((fare - F.col("prediction")) ** 2)).alias("model_rmse"),
    ).select(F.lit(stats["n"]).cast("bigint").alias("train_rows"), "test_rows", "baseline_rmse", "model_rmse")


def tip_likelihood_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the tip model on the training months; one row of held-out positive rate and exact AUC."""
    out = out_dir or new_work_dir(spark, "tip-model")
    train, test = models.split_months(models.tip_rows(load_fact(spark, data_dir)))
    fitted = models.tip_pipeline().fit(train)
    fitted.write().overwrite().save(f"{out}/model")
    models.positive_score(fitted.transform(test)).select(*_PREDICTION_KEYS, "label", "score").write.mode(
        "overwrite"
    ).parquet(f"{out}/test_scores")
    train_rows = train.count()
    written = spark.read.parquet(f"{out}/test_scores")
    auc = models.exact_auc(written).first()["auc"]
    return written.agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("positive_rate")
    ).select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        "test_rows",
        "positive_rate",
        F.lit(auc).cast("double").alias("auc"),
    )
