"""Sessionization: split each user's activity into sessions at inactivity gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import EPOCH, seconds_between, timestamp_literal
from feedloom.operators.skew import with_preceding_aggregate
from feedloom.sources.scratch import materialize

SESSION_GAP_SECONDS = 1800
_TIME_BUCKETS_PER_SLICE = 4096


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per user session with `started_at`, `ended_at` and counts of `actions` and `clicks` (or reads).

    A session ends after more than `gap_seconds` of inactivity. Such a gap cannot fit inside a time bucket
    of that length, so events are pre-aggregated by bucket before the shuffle, however active a user is.
    """
    time_bucket = F.floor(
        seconds_between(timestamp_literal(EPOCH), F.col("action_time")) / gap_seconds
    ).alias("spell")
    buckets = events.groupBy("user_id", time_bucket).agg(
        F.min("action_time").alias("first"),
        F.max("action_time").alias("last"),
        F.count("*").alias("actions"),
        F.count_if("clicked").alias("clicks"),
    )
    idle_seconds = seconds_between(F.col("last_before"), F.col("first"))
    session_start = F.when(
        idle_seconds.isNull() | (idle_seconds > gap_seconds), F.col("first")
    )
    with_starts = _with_preceding_max(
        _with_preceding_max(buckets, "last").withColumn("opens", session_start), "opens"
    )
    return with_starts.groupBy(
        "user_id", F.coalesce("opens", "opens_before").alias("started_at")
    ).agg(
        F.max("last").alias("ended_at"),
        F.sum("actions").alias("actions"),
        F.sum("clicks").alias("clicks"),
    )


def _with_preceding_max(buckets: DataFrame, time_col: str) -> DataFrame:
    slice_by = F.floor(F.col("spell") / _TIME_BUCKETS_PER_SLICE)
    return with_preceding_aggregate(
        materialize(buckets),
        ["user_id"],
        ["spell"],
        "max",
        F.col(time_col),
        f"{time_col}_before",
        slice_by,
    )
