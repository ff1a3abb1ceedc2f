"""A/B experiments: arm configuration, user assignment and per-arm metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.sources.scratch import materialize

# Numeric id of each recall source.
RECALL_SOURCE_IDS = {"als": 100, "content": 101, "online": 102, "new": 103, "hot": 104}

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class Arm:
    """An experiment arm, defined by its user hash buckets, recall sources and ranker."""

    name: str
    buckets: str
    sources: Sequence[int]
    ranker: str = "linear"


ARMS = (
    Arm("Algo-1", "0123456789abcd", (100, 101, 102, 103, 104)),
    Arm("Algo-2", "ef", (100, 101, 102, 103, 104)),
)


def hash_bucket(user_id: Column) -> Column:
    """Return the first hex digit of the MD5 hash of the user id's decimal string."""
    return F.substring(F.md5(user_id.cast("string")), 1, 1)


def assign_arm(user_id: Column, arms: Sequence[Arm] = ARMS) -> Column:
    """Return the name of the user's arm, assigned deterministically from the user id."""
    if sorted("".join(arm.buckets for arm in arms)) != list("0123456789abcdef"):
        raise ValueError("the arms must take each of the buckets 0 to f exactly once")
    map_args = [
        F.lit(item)
        for arm in arms
        for bucket in arm.buckets
        for item in (bucket, arm.name)
    ]
    return F.create_map(*map_args)[hash_bucket(user_id)]


def get_arm_ranker(arm_name: Column, arms: Sequence[Arm] = ARMS) -> Column:
    """Return the ranker name for the given arm."""
    return F.create_map(
        *(F.lit(item) for arm in arms for item in (arm.name, arm.ranker))
    )[arm_name]


def uses_source(
    arm_name: Column, source_id: Column, arms: Sequence[Arm] = ARMS
) -> Column:
    """Return whether the arm uses the given recall source."""
    map_args = [
        item
        for arm in arms
        for item in (F.lit(arm.name), F.lit(list(arm.sources)).cast("array<int>"))
    ]
    return F.array_contains(F.create_map(*map_args)[arm_name], source_id)


def _logged_arm() -> Column:
    return F.coalesce(F.nullif("algorithm_combine", F.lit("")), F.lit("unknown")).alias(
        "algo"
    )


def click_report(events: DataFrame) -> DataFrame:
    """Report click rate, distinct users and distinct pairs shown, clicked, collected and shared per day and logged arm."""
    flags = ("clicked", "collected", "shared")
    day = F.col("action_time").cast("date").alias("action_day")
    pairs = events.groupBy(day, _logged_arm(), "user_id", "article_id").agg(
        *(F.max(flag).alias(flag) for flag in flags)
    )
    report = pairs.groupBy("action_day", "algo").agg(
        F.count_distinct("user_id").alias("users"),
        F.count("*").alias("shown"),
        *(F.count_if(flag).alias(flag) for flag in flags),
    )
    return report.withColumn("click_rate", F.col("clicked") / F.col("shown"))


def click_significance(events: DataFrame, control_arm: str = ARMS[0].name) -> DataFrame:
    """Compute each logged arm's click rate, standard error, difference from the control and z-score.

    The randomisation unit is the user, not the impression, so the standard error is that of a ratio of sums
    over users (the delta method). It is null for an arm with one user. The difference and z-score are null
    for the control, and for all arms if the control is missing.
    """
    pairs = events.groupBy(_logged_arm(), "user_id", "article_id").agg(
        F.max("clicked").alias("clicked")
    )
    user_stats = pairs.groupBy("algo", "user_id").agg(
        F.count("*").alias("seen"), F.count_if("clicked").alias("opened")
    )
    rate = F.sum("opened") / F.sum("seen")
    variance = (
        F.var_samp("opened")
        - 2 * rate * F.covar_samp("opened", "seen")
        + rate * rate * F.var_samp("seen")
    )
    arm_stats = user_stats.groupBy("algo").agg(
        F.count("*").alias("users"),
        F.sum("seen").alias("shown"),
        F.sum("opened").alias("clicked"),
        rate.alias("click_rate"),
        (F.sqrt(F.abs(variance) * F.count("*")) / F.sum("seen")).alias(
            "standard_error"
        ),
    )
    arm_stats = materialize(arm_stats)
    control_stats = arm_stats.filter(F.col("algo") == control_arm).select(
        "click_rate", "standard_error"
    ).first() or (None, None)
    control_rate, control_stderr = (
        F.lit(value).cast("double") for value in control_stats
    )
    difference = F.when(
        F.col("algo") != control_arm, F.col("click_rate") - control_rate
    )
    z_score = F.try_divide(difference, F.hypot("standard_error", control_stderr))
    return arm_stats.withColumns({"difference": difference, "z_score": z_score})


def reach(events: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct user and article counts per logged arm and channel.

    Only fixed-size HyperLogLog sketches are shuffled, regardless of the size of the log.
    """

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    return (
        events.filter(F.col("channel_id").isNotNull())
        .groupBy(_logged_arm(), "channel_id")
        .agg(
            F.count("*").alias("row_count"),
            estimate_distinct("user_id").alias("users"),
            estimate_distinct("article_id").alias("articles"),
        )
    )
