"""Trip time features, sliding and tumbling window aggregates, and the as-of lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecmatch.functions import timeutil as TU

TRIP_COLUMNS = [
    "trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
    "fare_amount", "pickup_zip", "dropoff_zip", "received_at",
]


def valid_trips(trips: DataFrame, max_fare: float = 1000.0, max_distance: float = 400.0) -> DataFrame:
    """Complete, plausible trips: no null or NaN, ``0 < fare < max_fare``, ``0 < distance < max_distance``."""
    return trips.na.drop(how="any").where(
        (F.col("fare_amount") > 0) & (F.col("fare_amount") < max_fare)
        & (F.col("trip_distance") > 0) & (F.col("trip_distance") < max_distance)
    )


def trip_rejection_reason(max_fare: float = 1000.0, max_distance: float = 400.0):
    """First failing check of :func:`valid_trips` for a trip row, or null when it passes."""
    any_missing = None
    for c in TRIP_COLUMNS:
        miss = F.col(c).isNull()
        if c in ("trip_distance", "fare_amount"):
            miss = miss | F.isnan(F.col(c))
        any_missing = miss if any_missing is None else any_missing | miss
    fare_ok = (F.col("fare_amount") > 0) & (F.col("fare_amount") < max_fare)
    dist_ok = (F.col("trip_distance") > 0) & (F.col("trip_distance") < max_distance)
    return (
        F.when(any_missing, F.lit("null_value"))
        .when(~fare_ok, F.lit("fare_out_of_range"))
        .when(~dist_ok, F.lit("distance_out_of_range"))
    )


def filter_time_range(df: DataFrame, ts_column: str, start: str | None, end: str | None) -> DataFrame:
    """``start <= ts < end`` with bounds read as UTC; an absent or empty bound (or column) is not applied."""
    if not ts_column:
        return df
    if start:
        df = df.where(F.col(ts_column) >= TU.utc_instant(start))
    if end:
        df = df.where(F.col(ts_column) < TU.utc_instant(end))
    return df


def trip_time_features(trips: DataFrame) -> DataFrame:
    """Pickup weekday (Monday = 0) and hour in UTC and the duration in minutes; timestamps dropped."""
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return trips.withColumns({
        "pickup_dow": TU.weekday_utc(pick).cast("int"),
        "pickup_hour": TU.hour_utc(pick).cast("int"),
        "trip_duration": TU.minutes_between(pick, drop),
    }).drop("tpep_pickup_datetime", "tpep_dropoff_datetime")


def pickup_window_features(
    trips: DataFrame,
    ts_column: str = "tpep_pickup_datetime",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Mean fare and trip count per pickup zip over 1-hour windows sliding by 15 minutes.

    Windows are labelled by their end (UTC-aligned); each row falls in four windows. The
    aggregate is partial, so a zip holding a large share of trips is combined map-side.
    """
    rows = filter_time_range(trips, ts_column, start, end)
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    agg = rows.groupBy(F.col("pickup_zip").alias("zip"), F.window(ts_column, "1 hour", "15 minutes").alias("w")).agg(
        F.avg(fare).cast("float").alias("mean_fare_window_1h_pickup_zip"),
        F.count(F.lit(1)).cast("int").alias("count_trips_window_1h_pickup_zip"),
    )
    end_ts = F.col("w.end")
    return agg.select(
        "zip",
        end_ts.alias(ts_column),
        TU.month_id(end_ts).alias("yyyy_mm"),
        "mean_fare_window_1h_pickup_zip",
        "count_trips_window_1h_pickup_zip",
    )


def dropoff_window_features(
    trips: DataFrame,
    ts_column: str = "tpep_pickup_datetime",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Trip count per dropoff zip over 30-minute tumbling windows, with month and New York weekend flag."""
    rows = filter_time_range(trips, ts_column, start, end)
    agg = rows.groupBy(F.col("dropoff_zip").alias("zip"), F.window(ts_column, "30 minutes").alias("w")).agg(
        F.count(F.lit(1)).cast("int").alias("count_trips_window_30m_dropoff_zip")
    )
    end_ts = F.col("w.end")
    return agg.select(
        "zip",
        end_ts.alias(ts_column),
        TU.month_id(end_ts).alias("yyyy_mm"),
        "count_trips_window_30m_dropoff_zip",
        TU.is_weekend_in(end_ts, "America/New_York").alias("dropoff_is_weekend"),
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    payload: list[str],
    bucket_minutes: int = 60,
) -> DataFrame:
    """For every left row, the right row with the same key and the latest ``right_ts <= left_ts``.

    Adds ``right_ts`` (as ``feature_ts``) and the ``payload`` columns, null when nothing matches.

    Work is partitioned by (key, time bucket), never by key alone, so a key holding a large
    share of rows is spread over many tasks:

    1. distinct (key, left time) probes and the right rows are unioned and ordered inside each
       (key, bucket); the last right row at or before each probe is carried forward;
    2. probes without a right row in their own bucket take the latest right row of an earlier
       bucket, from a per-(key, bucket) summary that grows with the time span, not the rows;
    3. the answers join back to the left rows on (key, left time).
    """
    bucket_us = bucket_minutes * TU.MICROS_PER_MINUTE

    def bucket_of(c):
        return F.floor(F.unix_micros(c) / F.lit(bucket_us))

    feat_struct = F.struct(F.col("_rts").alias("feature_ts"), *[F.col(p) for p in payload])
    r = right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_ts).alias("_rts"), *payload
    ).withColumn("_b", bucket_of(F.col("_rts")))
    probes = left.where(F.col(key).isNotNull() & F.col(left_ts).isNotNull()).select(
        F.col(key).alias("_k"), F.col(left_ts).alias("_lts")
    ).distinct().withColumn("_b", bucket_of(F.col("_lts")))

    feat_type = r.select(feat_struct.alias("f")).schema["f"].dataType
    u = r.select("_k", "_b", F.col("_rts").alias("_t"), F.lit(0).alias("_side"), feat_struct.alias("_f")).unionByName(
        probes.select("_k", "_b", F.col("_lts").alias("_t"), F.lit(1).alias("_side"), F.lit(None).cast(feat_type).alias("_f"))
    )
    w = Window.partitionBy("_k", "_b").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = u.withColumn("_hit", F.last("_f", ignorenulls=True).over(w)).where(F.col("_side") == 1)

    summary = r.groupBy("_k", "_b").agg(F.max_by(feat_struct, F.col("_rts")).alias("_f"))
    need = inside.where(F.col("_hit").isNull()).select("_k", "_b").distinct()
    # a probe's own bucket sorts its summary after the probe, so only earlier buckets count
    s = need.select("_k", "_b", F.lit(0).alias("_side"), F.lit(None).cast(feat_type).alias("_f")).unionByName(
        summary.select("_k", "_b", F.lit(1).alias("_side"), "_f")
    )
    wb = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, -1)
    earlier = s.withColumn("_prev", F.last("_f", ignorenulls=True).over(wb)).where(F.col("_side") == 0).select(
        "_k", "_b", "_prev"
    )
    answers = inside.join(earlier, ["_k", "_b"], "left").select(
        "_k", F.col("_t").alias("_lts"), F.coalesce("_hit", "_prev").alias("_ans")
    )
    joined = left.join(
        answers,
        (left[key] == answers["_k"]) & (left[left_ts] == answers["_lts"]),
        "left",
    )
    return joined.select(
        *[left[c] for c in left.columns],
        F.col("_ans.feature_ts").alias("feature_ts"),
        *[F.col(f"_ans.{p}").alias(p) for p in payload],
    )
