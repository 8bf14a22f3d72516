"""Linear fare models over any range of days, fitted from stored sums instead of the trips themselves.

Least squares needs only counts, sums and sums of products. Hour and weekday are indicators, so sums
per hour and weekday hold all that a fit needs: at most 168 small rows for each day of received trips,
however many trips there are. Days are added by adding rows and taken back by leaving them out, which
is exact, unlike a subtraction.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecmatch.functions import timeutil as TU
from vecmatch.operators.models import LinearFareModel, TripFeatureState
from vecmatch.operators.temporal import trip_time_features

_CELL = ["pickup_hour", "pickup_dow"]
# sums kept for each hour and weekday, as SQL over a trip's time features
_SUMS = {
    "n": "count(1)",
    "distance": "sum(trip_distance)",
    "duration": "sum(trip_duration)",
    "fare": "sum(fare_amount)",
    "distance_distance": "sum(trip_distance * trip_distance)",
    "distance_duration": "sum(trip_distance * trip_duration)",
    "duration_duration": "sum(trip_duration * trip_duration)",
    "distance_fare": "sum(trip_distance * fare_amount)",
    "duration_fare": "sum(trip_duration * fare_amount)",
}
_MODEL = (
    "day date, n_train long, mean_fare double, intercept double, hour_effects array<double>, "
    "dow_effects array<double>, per_mile double, per_minute double"
)


def daily_fare_sums(valid: DataFrame) -> DataFrame:
    """``received, cells``: one row for each UTC day on which trips were received.

    ``valid`` are trips without missing values. Merged by ``received`` into a keyed table, a day that is
    summed again replaces its earlier sums.
    """
    timed = trip_time_features(valid).withColumn("received", TU.utc_date(F.col("received_at")))
    cells = timed.groupBy("received", *_CELL).agg(*[F.expr(of).alias(name) for name, of in _SUMS.items()])
    return cells.groupBy("received").agg(F.collect_list(F.struct(*_CELL, *_SUMS)).alias("cells"))


def _added(cells: DataFrame, *by: str) -> DataFrame:
    return cells.groupBy(*by, *_CELL).agg(*[F.sum(name).alias(name) for name in _SUMS])


def solve(cells: pd.DataFrame, reg_param: float = 1e-4) -> LinearFareModel:
    """The model with the least ``mean((fare - b - w.x)^2) / 2 + reg_param |w|^2 / 2``.

    ``cells`` has a row for each hour and weekday with trips. Distance and duration are standardised by
    the mean and population deviation of the same trips; a deviation of zero counts as one.
    """
    n = cells["n"].to_numpy(float)
    mean = {name: cells[name].sum() / n.sum() for name in _SUMS if name != "n"}
    names = ("distance", "duration")
    spread = {}
    for name in names:
        variance = mean[f"{name}_{name}"] - mean[name] ** 2
        # what is left of equal values after rounding is no spread
        spread[name] = float(np.sqrt(variance)) if variance > 1e-13 * mean[f"{name}_{name}"] else 0.0
    sd = {name: spread[name] or np.inf for name in names}  # so that a column without spread is all zeros

    hours, dows = (sorted(int(v) for v in cells[c].unique()) for c in _CELL)
    shown = np.hstack([cells[c].to_numpy()[:, None] == np.array(seen) for c, seen in zip(_CELL, (hours, dows), strict=True)]).astype(float)
    scaled = np.column_stack([(cells[name] - mean[name] * n) / sd[name] for name in names])
    both = (mean["distance_duration"] - mean["distance"] * mean["duration"]) / (sd["distance"] * sd["duration"])
    squares = np.array([[(spread["distance"] / sd["distance"]) ** 2, both], [both, (spread["duration"] / sd["duration"]) ** 2]])
    mixed = shown.T @ scaled / n.sum()
    share = np.concatenate([shown.T @ n / n.sum(), [0.0, 0.0]])
    products = np.block([[shown.T @ (shown * n[:, None]) / n.sum(), mixed], [mixed.T, squares]])
    with_fare = np.concatenate([
        shown.T @ (cells["fare"].to_numpy() - mean["fare"] * n) / n.sum(),
        [(mean[f"{name}_fare"] - mean[name] * mean["fare"]) / sd[name] for name in names],
    ])
    weights = np.linalg.solve(products - np.outer(share, share) + reg_param * np.eye(len(share)), with_fare)
    state = TripFeatureState(hours, dows, float(mean["distance"]), spread["distance"] or 1.0, float(mean["duration"]), spread["duration"] or 1.0)
    return LinearFareModel(state, float(mean["fare"] - share @ weights), [float(w) for w in weights])


def fit_from_sums(sums: DataFrame, reg_param: float = 1e-4) -> LinearFareModel:
    """The fare model of all trips behind ``sums``, rows of :func:`daily_fare_sums`."""
    cells = _added(sums.select(F.inline("cells"))).toPandas()  # at most 24 x 7 rows
    if cells.empty:
        raise ValueError("there are no trips to fit a fare model on")
    return solve(cells, reg_param)


def daily_models(sums: DataFrame, window_days: int = 28, reg_param: float = 1e-4) -> DataFrame:
    """For each day, the model of the trips received on the ``window_days`` days before it.

    Days without such trips have no row. An hour or weekday that no such trip has is null among the effects.
    """
    if window_days < 1:
        raise ValueError("a model needs at least one day of trips")

    def fit(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        model = solve(cells, reg_param)
        state = model.state
        effects = iter(model.weights)
        by_hour, by_dow = ({c: next(effects) for c in seen} for seen in (state.hour_categories, state.dow_categories))
        per_mile, per_minute = next(effects) / state.distance_sd, next(effects) / state.duration_sd
        n = int(cells["n"].sum())
        return pd.DataFrame([{
            "day": key[0], "n_train": n, "mean_fare": cells["fare"].sum() / n,
            "intercept": model.intercept - per_mile * state.distance_mean - per_minute * state.duration_mean,
            "hour_effects": [by_hour.get(h) for h in range(24)], "dow_effects": [by_dow.get(d) for d in range(7)],
            "per_mile": per_mile, "per_minute": per_minute,
        }])

    used = F.explode(F.sequence(F.date_add("received", 1), F.date_add("received", window_days))).alias("day")
    cells = sums.select(used, "cells").select("day", F.inline("cells"))
    return _added(cells, "day").groupBy("day").applyInPandas(fit, _MODEL)


def _predicted() -> Column:
    hour, dow = F.get("hour_effects", F.col("pickup_hour")), F.get("dow_effects", F.col("pickup_dow"))
    return F.col("intercept") + hour + dow + F.col("per_mile") * F.col("trip_distance") + F.col("per_minute") * F.col("trip_duration")


def score_by_day(valid: DataFrame, models: DataFrame) -> DataFrame:
    """Errors of each day's model on the trips picked up that day, beside those of the mean fare.

    One row for each UTC day with a pickup. Trips at an hour or weekday unknown to the model are not scored.
    """
    trips = trip_time_features(valid.withColumn("day", TU.utc_date(F.col("tpep_pickup_datetime"))))
    scored = trips.join(models, "day", "left").withColumn("predicted", _predicted())
    error = F.col("fare_amount") - F.col("predicted")
    plain = F.when(F.col("predicted").isNotNull(), F.col("fare_amount") - F.col("mean_fare"))
    return scored.groupBy("day", F.coalesce("n_train", F.lit(0)).alias("n_train")).agg(
        F.count("predicted").alias("n_scored"), F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"), F.sqrt(F.avg(plain * plain)).alias("baseline_rmse"),
    )
