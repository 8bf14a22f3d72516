"""Fare models from stored daily sums equal a fit on the trips themselves."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vecmatch.operators import fare_sums
from vecmatch.operators.temporal import valid_trips
from vecmatch.plans import evaluation
from vecmatch.plans.catalog import Inputs


def _fit(train, reg=1e-4):
    """Ridge regression over the trips, one row each: a function of other trips."""
    hours, dows = sorted(train["hour"].unique()), sorted(train["dow"].unique())
    center = train[["trip_distance", "minutes"]].mean()
    spread = train[["trip_distance", "minutes"]].std(ddof=0).replace(0.0, 1.0)

    def features(rows):
        shown = [(rows["hour"] == h).astype(float) for h in hours] + [(rows["dow"] == d).astype(float) for d in dows]
        return np.column_stack([*shown, (rows[["trip_distance", "minutes"]] - center) / spread])

    x, y = features(train), train["fare_amount"].to_numpy()
    moved = x - x.mean(0)
    w = np.linalg.solve(moved.T @ moved / len(x) + reg * np.eye(x.shape[1]), moved.T @ (y - y.mean()) / len(x))
    def known(rows):
        return rows["hour"].isin(hours) & rows["dow"].isin(dows)

    return w, y.mean() - x.mean(0) @ w, lambda rows: features(rows) @ w + y.mean() - x.mean(0) @ w, known


def _pandas(trips):
    rows = trips.toPandas()
    pickup = rows["tpep_pickup_datetime"]
    return rows.assign(day=pickup.dt.date, hour=pickup.dt.hour, dow=pickup.dt.dayofweek,
                       minutes=(rows["tpep_dropoff_datetime"] - pickup).dt.total_seconds() / 60)


@pytest.mark.parametrize("window", [28, 2])
def test_each_day_is_scored_by_the_model_of_the_days_before(spark, sf001, window):
    rows = _pandas(valid_trips(Inputs(spark, sf001).taxi_trips()))
    found = {r["day"]: r for r in evaluation.fare_model_walk_forward(spark, sf001, window).collect()}
    assert found.keys() == set(rows["day"])
    skipped = 0
    for day, test in rows.groupby("day"):
        start = pd.Timestamp(day)
        train = rows[(rows["received_at"] >= start - timedelta(days=window)) & (rows["received_at"] < start)]
        got = found[day]
        assert got["n_train"] == len(train)
        if len(train):
            _, _, predict, known = _fit(train)
            skipped += (~known(test)).sum()
            test = test[known(test)]
        if not len(train) or not len(test):
            assert tuple(got)[2:] == (0, None, None, None)
            continue
        error, plain = test["fare_amount"] - predict(test), test["fare_amount"] - train["fare_amount"].mean()
        want = [len(test), error.abs().mean(), (error**2).mean() ** 0.5, (plain**2).mean() ** 0.5]
        assert list(got)[2:] == pytest.approx(want, rel=1e-6)
    assert window == 28 or skipped


def test_equal_trips_and_no_trips(spark, sf001):
    one = valid_trips(Inputs(spark, sf001).taxi_trips()).limit(1)
    same = one.withColumn("trip_distance", F.lit(0.1)).crossJoin(spark.range(7)).drop("id")
    model = fare_sums.fit_from_sums(fare_sums.daily_fare_sums(same))
    assert (model.state.distance_sd, model.state.duration_sd) == (1.0, 1.0)
    assert model.weights == pytest.approx([0.0] * 4, abs=1e-9)
    nothing = fare_sums.daily_fare_sums(one.where("false"))
    assert fare_sums.daily_models(nothing).count() == 0
    with pytest.raises(ValueError, match="no trips"):
        fare_sums.fit_from_sums(nothing)
