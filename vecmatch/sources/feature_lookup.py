"""Feature lookups: attach named features from keyed tables to rows by key.

``create_training_set(df, lookups)`` left-joins each lookup's features on its key (null when
absent); a lookup with ``timestamp_key`` takes the latest feature row at or before the row's
time instead (an as-of join that never reads the future).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from vecmatch.operators.temporal import asof_join


@dataclass(frozen=True)
class FeatureLookup:
    """Features ``feature_names`` of ``table`` joined on ``lookup_key`` (row column = table column)."""

    table: DataFrame
    feature_names: list[str]
    lookup_key: str
    timestamp_key: str | None = None
    table_timestamp: str | None = None
    rename: dict[str, str] = field(default_factory=dict)


def create_training_set(df: DataFrame, lookups: list[FeatureLookup], exclude_columns: list[str] | None = None) -> DataFrame:
    out = df
    for lk in lookups:
        if lk.timestamp_key:
            ts = lk.table_timestamp or lk.timestamp_key
            right = lk.table.select(lk.lookup_key, ts, *lk.feature_names)
            if ts == lk.timestamp_key:
                right = right.withColumnRenamed(ts, "_feature_ts")
                ts = "_feature_ts"
            out = asof_join(out, right, lk.lookup_key, lk.timestamp_key, ts, lk.feature_names).drop("feature_ts")
        else:
            out = out.join(lk.table.select(lk.lookup_key, *lk.feature_names), lk.lookup_key, "left")
        for old, new in lk.rename.items():
            out = out.withColumnRenamed(old, new)
    return out.drop(*(exclude_columns or []))
