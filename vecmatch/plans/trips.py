"""Taxi-trip jobs: validation, time features, window features, the fare model and its metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.functions import timeutil as TU
from vecmatch.operators import models as M
from vecmatch.operators import temporal as TP
from vecmatch.operators.prep import stamp_predictions
from vecmatch.plans.catalog import Inputs
from vecmatch.sources import model_store
from vecmatch.sources.storage import new_work_dir
from vecmatch.sources.tables import save_table


def trip_valid_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with no missing value, a fare in (0, 1000) and a distance in (0, 400)."""
    return TP.valid_trips(Inputs(spark, data_dir).taxi_trips())


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup weekday and hour (UTC) and duration in minutes for every trip row."""
    return TP.trip_time_features(Inputs(spark, data_dir).taxi_trips())


def pickup_window_features(spark: SparkSession, data_dir: str, ts_column: str = "tpep_pickup_datetime",
                           start: str | None = None, end: str | None = None) -> DataFrame:
    """Mean fare and trip count per pickup zip, 1-hour windows sliding by 15 minutes."""
    return TP.pickup_window_features(Inputs(spark, data_dir).taxi_trips(), ts_column, start, end)


def dropoff_window_features(spark: SparkSession, data_dir: str, ts_column: str = "tpep_pickup_datetime",
                            start: str | None = None, end: str | None = None) -> DataFrame:
    """Trip count per dropoff zip over 30-minute windows, with month and New York weekend flag."""
    return TP.dropoff_window_features(Inputs(spark, data_dir).taxi_trips(), ts_column, start, end)


def trip_pickup_feature_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the latest pickup-zip window features ending at or before its pickup."""
    trips = Inputs(spark, data_dir).taxi_trips()
    return _asof(trips, TP.pickup_window_features(trips))


def _asof(trips: DataFrame, feats: DataFrame) -> DataFrame:
    right = feats.select(
        F.col("zip").alias("pickup_zip"),
        F.col("tpep_pickup_datetime").alias("window_end"),
        "mean_fare_window_1h_pickup_zip",
        "count_trips_window_1h_pickup_zip",
    )
    return TP.asof_join(
        trips, right, key="pickup_zip", left_ts="tpep_pickup_datetime", right_ts="window_end",
        payload=["mean_fare_window_1h_pickup_zip", "count_trips_window_1h_pickup_zip"],
    )


def trip_feature_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips joined to pickup features at the next quarter hour and dropoff features at the next half hour."""
    trips = Inputs(spark, data_dir).taxi_trips()
    valid = TP.valid_trips(trips).select(
        "trip_id", "trip_distance", "pickup_zip", "dropoff_zip", "fare_amount",
        TU.ceil_to_minutes(F.col("tpep_pickup_datetime"), 15).alias("pickup_key"),
        TU.ceil_to_minutes(F.col("tpep_dropoff_datetime"), 30).alias("dropoff_key"),
    )
    pick = TP.pickup_window_features(trips).select(
        F.col("zip").alias("pickup_zip"), F.col("tpep_pickup_datetime").alias("pickup_key"),
        "mean_fare_window_1h_pickup_zip", "count_trips_window_1h_pickup_zip",
    )
    drop = TP.dropoff_window_features(trips, "tpep_dropoff_datetime").select(
        F.col("zip").alias("dropoff_zip"), F.col("tpep_dropoff_datetime").alias("dropoff_key"),
        "count_trips_window_30m_dropoff_zip", "dropoff_is_weekend",
    )
    out = valid.join(pick, ["pickup_zip", "pickup_key"], "left").join(drop, ["dropoff_zip", "dropoff_key"], "left")
    return out.select(
        "trip_id", "trip_distance", "pickup_zip", "dropoff_zip", "pickup_key", "dropoff_key",
        "mean_fare_window_1h_pickup_zip", "count_trips_window_1h_pickup_zip",
        "count_trips_window_30m_dropoff_zip", "dropoff_is_weekend", "fare_amount",
    )


def _valid_and_state(spark: SparkSession, data_dir: str):
    valid = TP.valid_trips(Inputs(spark, data_dir).taxi_trips())
    return valid, M.fit_trip_features(valid)


def trip_hour_weekday_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and weekday indicators over the categories seen in the valid trips."""
    valid, state = _valid_and_state(spark, data_dir)
    return M.trip_one_hot(valid, state)


def trip_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and duration standardised by mean and population deviation."""
    valid, state = _valid_and_state(spark, data_dir)
    return M.trip_standard_scale(valid, state)


def trip_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model's feature array per valid trip, with the label."""
    valid, state = _valid_and_state(spark, data_dir)
    return M.trip_feature_matrix(valid, state)


def train_fare_model(spark: SparkSession, data_dir: str, model_root: str | None = None, version: int = 1) -> tuple[M.LinearFareModel, str]:
    """Fit the linear fare model on valid trips and save it with its preprocessing state."""
    valid = TP.valid_trips(Inputs(spark, data_dir).taxi_trips())
    model = M.fit_linear_fare_model(valid)
    root = model_root or new_work_dir(spark, "fare-model")
    model_store.save_json_model(spark, root, version, "linear_fare_model", model.to_json())
    return model, root


def fare_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the fitted fare model, one row per feature plus the intercept."""
    model, _ = train_fare_model(spark, data_dir)
    return model.weights_table(spark)


def fare_batch_prediction(spark: SparkSession, data_dir: str, model_version: int = 1,
                          inference_time: str = "2024-01-01 00:00:00") -> DataFrame:
    """Score every trip with the saved fare model and overwrite the predictions table."""
    _, root = train_fare_model(spark, data_dir, version=model_version)
    model = M.LinearFareModel.from_json(model_store.load_json_model(spark, root, model_version, "linear_fare_model"))
    scored = stamp_predictions(M.predict_trips(Inputs(spark, data_dir).taxi_trips(), model), model_version, inference_time)
    out = new_work_dir(spark, "fare-predictions")
    return save_table(scored, "fares", "fare_predictions", f"{out}/fare_predictions", database_location=f"{out}/db")


def fare_weighted_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-prediction weighted MSE per model version."""
    rows = M.usable_scores(Inputs(spark, data_dir).fare_scores())
    return rows.groupBy("model_version").agg(*M.weighted_mse_columns(F.col("prediction"), F.col("target")))


def fare_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard regression metrics per model version."""
    return M.regression_metrics(M.usable_scores(Inputs(spark, data_dir).fare_scores()))


# Default validation rules: the candidate may not be more than 5% worse than the baseline
# on the error metrics, and must explain at least as much variance within 0.05.
DEFAULT_RULES = [
    M.MetricRule("root_mean_squared_error", higher_is_better=False, relative_change=0.05),
    M.MetricRule("mean_absolute_error", higher_is_better=False, relative_change=0.05),
    M.MetricRule("r2_score", higher_is_better=True, absolute_change=-0.05),
    M.MetricRule("weighted_mean_squared_error", higher_is_better=False, relative_change=0.05),
]


def model_validation_job(spark: SparkSession, data_dir: str, candidate: int = 2, baseline: int = 1,
                         rules: list[M.MetricRule] | None = None, mode: str = "dry_run") -> DataFrame:
    """Compare candidate and baseline metrics per rule; ``enabled`` fails the run on a failed rule."""
    if mode not in ("enabled", "dry_run", "disabled"):
        raise ValueError("mode must be enabled, dry_run or disabled")
    rows = M.usable_scores(Inputs(spark, data_dir).fare_scores())
    result = M.validate_metrics(M.regression_metrics(rows), candidate, baseline, rules or DEFAULT_RULES)
    if mode == "disabled":
        return result.limit(0)
    if mode == "enabled":
        out = new_work_dir(spark, "model-validation")
        result.write.parquet(out)
        written = spark.read.parquet(out)
        failed = written.where(~F.col("passed")).select("metric").collect()
        if failed:
            raise RuntimeError(f"model validation failed for: {[r[0] for r in failed]}")
        return written
    return result


def match_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification metrics of the similarity model against human verdicts, per model version."""
    return M.classifier_metrics(Inputs(spark, data_dir).match_judgments())
