"""User profiles: time-decayed interest in topics, gender and age."""

from collections.abc import Iterator
from datetime import date, datetime
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import seconds_between, timestamp_literal
from feedloom.operators.skew import lookup_join, split_hot_keys
from feedloom.session import shuffle_partitions

# Interest score weights for each behaviour flag and for read time.
ACTION_WEIGHTS = {"collected": 2, "shared": 3, "clicked": 5}
SHORT_READ_WEIGHT = 1
LONG_READ_WEIGHT = 2
LONG_READ_MILLIS = 1000

LABEL_KEY = ("user_id", "channel_id", "topic")


def decayed_interest_score(as_of: datetime) -> Column:
    """Return a behaviour row's interest score, divided by 1 + ln(1 + its age in whole days)."""
    read_weight = F.when(
        F.col("read_time") > LONG_READ_MILLIS, LONG_READ_WEIGHT
    ).otherwise(SHORT_READ_WEIGHT)
    base_score = sum(
        (F.col(flag).cast("int") * weight for flag, weight in ACTION_WEIGHTS.items()),
        read_weight,
    )
    age_days = F.floor(
        seconds_between(F.col("action_time"), timestamp_literal(as_of)) / 86_400
    )
    return base_score / (F.log(F.greatest(age_days, F.lit(0)) + 1) + 1)


def latest_label_weights(
    behaviour: DataFrame, profiles: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the weight of the latest article interaction per user, channel and topic.

    For non-skewed users, interactions are sorted newest first and each topic's first occurrence is kept.
    This avoids sorting the much larger set of exploded topic rows.
    """
    regular, *skewed = _with_topics(behaviour, profiles, as_of)
    sort_cols = ("action_time", "article_id", "weight")
    newest_first = regular.sortWithinPartitions(
        "channel_id", "user_id", *map(F.desc, sort_cols)
    )
    schema = "user_id bigint, channel_id bigint, topic string, article_id bigint, weight double"
    latest = (
        _aggregate_by_label(df, F.max(F.struct(*sort_cols)).alias("latest"))
        for df in skewed
    )
    skewed_weights = (
        df.select(*LABEL_KEY, "latest.article_id", "latest.weight") for df in latest
    )
    return reduce(
        DataFrame.union,
        skewed_weights,
        newest_first.mapInArrow(_first_per_label, schema),
    )


def total_label_weights(
    behaviour: DataFrame, profiles: DataFrame, as_of: datetime
) -> DataFrame:
    """Count article interactions and sum their weights per user, channel and topic."""
    totals = F.count("*").alias("articles"), F.sum("weight").alias("weight")
    return reduce(
        DataFrame.union,
        (
            _aggregate_by_label(df, *totals)
            for df in _with_topics(behaviour, profiles, as_of)
        ),
    )


def _with_topics(
    behaviour: DataFrame, profiles: DataFrame, as_of: datetime
) -> list[DataFrame]:
    """Join weighted interactions with the article's `topics` and its own channel, not the viewed channel.

    An article has up to 20 topics, so non-skewed users are repartitioned before topics are exploded.
    Users with too many rows for one task follow in a separate DataFrame, to be aggregated map-side.
    """
    weighted = behaviour.select(
        "user_id",
        "article_id",
        "action_time",
        decayed_interest_score(as_of).alias("weight"),
    )
    topics = profiles.filter(F.col("channel_id").isNotNull()).select(
        "article_id", "channel_id", "topics"
    )
    regular, *skewed = (
        lookup_join(df, topics, ["article_id"])
        for df in split_hot_keys(weighted, ["user_id"])
    )
    # Range partitioning keeps a channel in few partitions, so repeated topics compress well in shuffles and storage.
    return [
        regular.repartitionByRange(
            shuffle_partitions(behaviour.sparkSession), "channel_id", "user_id"
        ),
        *skewed,
    ]


def _aggregate_by_label(df: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        df.withColumn("topic", F.explode("topics")).groupBy(*LABEL_KEY).agg(*aggregates)
    )


def _first_per_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_user(batches):
        parent_indices = pc.list_parent_indices(table["topics"])
        labels = table.select(["user_id", "channel_id"]).take(parent_indices)
        labels = labels.append_column(
            "topic", pc.list_flatten(table["topics"])
        ).append_column("source", parent_indices)
        first_rows = labels.group_by(list(LABEL_KEY), use_threads=False).aggregate(
            [("source", "min")]
        )
        for name in ("article_id", "weight"):
            first_rows = first_rows.append_column(
                name, table[name].take(first_rows["source_min"])
            )
        yield from first_rows.sort_by("source_min").drop_columns(
            "source_min"
        ).to_batches()


def _rebatch_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables split only at user boundaries."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        boundaries = (
            np.flatnonzero(np.diff(batch["user_id"].fill_null(0).to_numpy())) + 1
        )
        if len(boundaries):
            yield pa.Table.from_batches(
                [*buffered, batch.slice(0, boundaries[-1])]
            ).combine_chunks()
            buffered, batch = [], batch.slice(boundaries[-1])
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def basic_info(users: DataFrame, today: date) -> DataFrame:
    """Return each user's gender and age in completed years; age is 0 if the birthday is unknown."""
    birthday = F.col("birthday")
    before_birthday = (
        F.month(birthday) * 100 + F.day(birthday) > today.month * 100 + today.day
    )
    age = today.year - F.year(birthday) - before_birthday.cast("int")
    return users.select("user_id", "gender", F.zeroifnull(age).alias("age"))


def profile_entries(labels: DataFrame, demographics: DataFrame) -> DataFrame:
    """Convert topic weights and demographics to (user, entry, value) rows for loading into a key-value store."""
    topics = labels.select(
        "user_id",
        F.concat_ws(
            ":", F.lit("partial"), F.col("channel_id").cast("string"), "topic"
        ).alias("entry"),
        F.col("weight").alias("entry_value"),
    )
    demographic_cols = [
        F.col(name).cast("double").alias(f"basic:{name}") for name in ("gender", "age")
    ]
    return topics.unionByName(
        demographics.unpivot("user_id", demographic_cols, "entry", "entry_value")
    )
