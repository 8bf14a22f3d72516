"""Window features, the as-of lookup and trip filters."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vecmatch.operators import temporal as TP

SCHEMA = ("trip_id bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
          "fare_amount double, pickup_zip bigint, dropoff_zip bigint, received_at timestamp")


def _trip(spark, pickup, zip_=94400, fare=100.0, trip_id=1):
    return spark.createDataFrame([(trip_id, pickup, pickup, 2.0, fare, zip_, zip_, pickup)], SCHEMA)


def test_pickup_single_trip_gives_four_windows(spark):
    df = _trip(spark, dt.datetime(2022, 1, 12))
    out = TP.pickup_window_features(df, "tpep_pickup_datetime", "2022-01-01", "2022-01-15").orderBy("tpep_pickup_datetime").collect()
    assert [r["tpep_pickup_datetime"].strftime("%H:%M") for r in out] == ["00:15", "00:30", "00:45", "01:00"]
    assert all(r["yyyy_mm"] == "2022-01" and r["mean_fare_window_1h_pickup_zip"] == 100.0
               and r["count_trips_window_1h_pickup_zip"] == 1 for r in out)


def test_dropoff_weekend_uses_new_york_time(spark):
    # Monday 00:00 UTC is still Sunday evening in New York
    df = _trip(spark, dt.datetime(2022, 1, 10))
    out = TP.dropoff_window_features(df, "tpep_pickup_datetime", "2022-01-01", "2022-01-15").collect()
    assert len(out) == 1
    r = out[0]
    assert r["tpep_pickup_datetime"] == dt.datetime(2022, 1, 10, 0, 30) and r["dropoff_is_weekend"] == 1
    assert r["yyyy_mm"] == "2022-01"


def test_month_of_window_end_at_month_boundary(spark):
    df = _trip(spark, dt.datetime(2023, 1, 31, 23, 50))
    out = {r["tpep_pickup_datetime"]: r["yyyy_mm"] for r in TP.pickup_window_features(df).collect()}
    # the month comes from the window end, so all four windows of a trip at 23:50 are February's
    assert out == {dt.datetime(2023, 2, 1, 0, m): "2023-02" for m in (0, 15, 30, 45)}


def test_nan_fare_excluded_from_mean_but_counted(spark):
    rows = [(1, dt.datetime(2023, 3, 1, 10, 5), None, 1.0, float("nan"), 5, 5, None),
            (2, dt.datetime(2023, 3, 1, 10, 6), None, 1.0, 10.0, 5, 5, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    r = TP.pickup_window_features(df).where(F.col("tpep_pickup_datetime") == dt.datetime(2023, 3, 1, 10, 15)).first()
    assert r["count_trips_window_1h_pickup_zip"] == 2 and r["mean_fare_window_1h_pickup_zip"] == 10.0


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2023, 1, 1)
    left = [(i, rnd.choice([1, 2, None]), t0 + dt.timedelta(minutes=rnd.randint(0, 600))) for i in range(200)]
    right = [(rnd.choice([1, 2]), t0 + dt.timedelta(minutes=15 * rnd.randint(0, 40)), float(i)) for i in range(30)]
    right = list({(k, t): (k, t, v) for k, t, v in right}.values())
    L = spark.createDataFrame(left, "id int, k int, t timestamp")
    R = spark.createDataFrame(right, "k int, rt timestamp, v double")
    got = {r["id"]: (r["feature_ts"], r["v"]) for r in TP.asof_join(L, R, "k", "t", "rt", ["v"], bucket_minutes=60).collect()}
    for i, k, t in left:
        cands = [(rt, v) for kk, rt, v in right if kk == k and k is not None and rt <= t]
        want = max(cands) if cands else (None, None)
        assert got[i] == want, (i, k, t)
        if got[i][0] is not None:
            assert got[i][0] <= t


def test_valid_trips_and_reasons(spark):
    now = dt.datetime(2023, 5, 1)
    rows = [
        (1, now, now, 1.0, 10.0, 1, 1, now),
        (2, now, now, float("nan"), 10.0, 1, 1, now),
        (3, now, now, 1.0, 1000.0, 1, 1, now),
        (4, now, now, 400.0, 10.0, 1, 1, now),
        (5, now, now, 1.0, 10.0, None, 1, now),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r["trip_id"] for r in TP.valid_trips(df).collect()] == [1]
    reasons = {r["trip_id"]: r["reason"] for r in df.select("trip_id", TP.trip_rejection_reason().alias("reason")).collect()}
    assert reasons == {1: None, 2: "null_value", 3: "fare_out_of_range", 4: "distance_out_of_range", 5: "null_value"}


def test_trip_time_features_utc(spark):
    p = dt.datetime(2023, 3, 12, 6, 30)  # a Sunday in UTC, the day New York moves its clocks
    df = spark.createDataFrame([(1, p, p - dt.timedelta(minutes=3), 1.0, 5.0, 1, 1, p)], SCHEMA)
    r = TP.trip_time_features(df).first()
    assert (r["pickup_dow"], r["pickup_hour"], r["trip_duration"]) == (6, 6, -3.0)
    assert "tpep_pickup_datetime" not in TP.trip_time_features(df).columns


def test_dedup_keep_last_and_lookups(spark):
    from vecmatch.operators.prep import dedup_keep_last
    from vecmatch.sources.feature_lookup import FeatureLookup, create_training_set

    t0 = dt.datetime(2024, 1, 1)
    ev = spark.createDataFrame(
        [(1, 10, t0, 1.0), (2, 10, t0, 2.0), (3, 10, t0 - dt.timedelta(hours=1), 9.0), (4, 11, t0, 5.0)],
        "event_id int, user_id int, ts timestamp, value double")
    last = {r["user_id"]: (r["event_id"], r["value"]) for r in dedup_keep_last(ev, ["user_id"], ["ts", "event_id"]).collect()}
    assert last == {10: (2, 2.0), 11: (4, 5.0)}

    rows = spark.createDataFrame([(10, t0), (12, t0)], "user_id int, at timestamp")
    feats = spark.createDataFrame([(10, 3.5, t0 - dt.timedelta(minutes=5)), (10, 7.0, t0 + dt.timedelta(minutes=5))],
                                  "user_id int, f double, ts timestamp")
    plain = create_training_set(rows, [FeatureLookup(feats.dropDuplicates(["user_id"]).select("user_id", "f"), ["f"], "user_id")])
    assert {r["user_id"] for r in plain.collect()} == {10, 12}
    asof = create_training_set(rows, [FeatureLookup(feats, ["f"], "user_id", timestamp_key="at", table_timestamp="ts")])
    assert {r["user_id"]: r["f"] for r in asof.collect()} == {10: 3.5, 12: None}


def test_fields_do_not_depend_on_session_zone(spark):
    # 2023-11-05 05:30 and 06:30 UTC are 01:30 EDT and 01:30 EST: the New York wall clock repeats
    rows = [(1, dt.datetime(2023, 11, 5, 5, 30), dt.datetime(2023, 11, 5, 5, 40), 1.0, 5.0, 1, 1, None),
            (2, dt.datetime(2023, 11, 5, 6, 30), dt.datetime(2023, 11, 5, 6, 40), 1.0, 5.0, 1, 1, None),
            (3, dt.datetime(2023, 3, 12, 4, 59), dt.datetime(2023, 3, 12, 5, 1), 1.0, 5.0, 1, 1, None)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            df = spark.createDataFrame(rows, SCHEMA)
            spark.conf.set("spark.sql.session.timeZone", zone)
            feats = TP.trip_time_features(df).select("trip_id", "pickup_dow", "pickup_hour", "trip_duration")
            drop = TP.dropoff_window_features(df).select("zip", F.unix_micros("tpep_pickup_datetime"), "yyyy_mm",
                                                         "dropoff_is_weekend")
            results.append((sorted(map(tuple, feats.collect())), sorted(map(tuple, drop.collect()))))
        assert results[0] == results[1] == results[2]
        assert [r[2] for r in results[0][0]] == [5, 6, 4]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
