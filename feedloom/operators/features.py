"""Ranking features: the user and article feature stores, and the 121 input features of the click models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import timestamp_literal
from feedloom.functions.vectors import top_k_values, is_vector, total, zeros
from feedloom.operators.lists import FEED_KEY
from feedloom.operators.profiles import WORD_VECTOR_SIZE
from feedloom.operators.skew import lookup_join, top_k

# User features are 10 topic weights; article features are the channel, 10 keyword weights and the article vector.
NUM_TOP_WEIGHTS = 10
NUM_ARTICLE_FEATURES = 1 + NUM_TOP_WEIGHTS + WORD_VECTOR_SIZE

# Model input layout: the article's channel at index 0, followed by these groups.
FEATURE_GROUPS = {
    "vector": slice(1, 101),
    "user": slice(101, 111),
    "article": slice(111, 121),
}
NUM_FEATURES = 121
NUM_CHANNELS = 25


def build_user_features(topic_weights: DataFrame) -> DataFrame:
    """Build a feature vector from the top topic weights for each user and channel."""
    top_weights = top_k(
        topic_weights.select(*FEED_KEY, "weight"),
        FEED_KEY,
        [F.desc("weight")],
        NUM_TOP_WEIGHTS,
    )
    return top_weights.groupBy(*FEED_KEY).agg(
        top_k_values(F.collect_list("weight"), NUM_TOP_WEIGHTS).alias("features")
    )


def build_article_features(profiles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Concatenate the channel, top keyword weights and vector of each article that has a vector."""
    weights = profiles.select(
        "article_id",
        top_k_values(F.map_values("keywords"), NUM_TOP_WEIGHTS).alias("weights"),
    )
    features = F.concat(
        F.array(F.col("channel_id").cast("double")), "weights", "article_vector"
    )
    return vectors.join(weights, "article_id").select(
        "article_id", features.alias("features")
    )


def valid_user_features(store: DataFrame) -> DataFrame:
    """Return the valid rows of the user feature store, with `features` renamed to `user_features`."""
    valid_rows = store.filter(is_vector(F.col("features"), NUM_TOP_WEIGHTS))
    return valid_rows.select(*FEED_KEY, F.col("features").alias("user_features"))


def valid_article_features(store: DataFrame) -> DataFrame:
    """Return the valid rows of the article feature store, with `features` renamed to `article_features`."""
    valid_rows = store.filter(is_vector(F.col("features"), NUM_ARTICLE_FEATURES))
    return valid_rows.select("article_id", F.col("features").alias("article_features"))


def with_features(
    df: DataFrame, user_store: DataFrame, article_store: DataFrame
) -> DataFrame:
    """Add `article_known` and `features`, zero-filling unknown articles and dropping unknown users."""
    with_user = lookup_join(df, valid_user_features(user_store), FEED_KEY)
    # Join the wide article features last to avoid shuffling them once per row. A sort-merge join
    # also keeps each article's rows adjacent, so the repeated values compress well on write.
    joined = lookup_join(
        with_user,
        valid_article_features(article_store).hint("merge"),
        ["article_id"],
        "left",
    )
    channel, weights, vector = _split_article_features(
        F.coalesce("article_features", zeros(NUM_ARTICLE_FEATURES))
    )
    return joined.select(
        *df.columns,
        F.col("article_features").isNotNull().alias("article_known"),
        F.concat(channel, vector, "user_features", weights).alias("features"),
    )


def aggregate_user_features(user_store: DataFrame) -> DataFrame:
    """Return the feature sum and mean for each valid row of the user feature store."""
    return valid_user_features(user_store).select(
        *FEED_KEY, *_sum_and_mean("user", F.col("user_features"))
    )


def aggregate_article_features(article_store: DataFrame) -> DataFrame:
    """Return each valid article's `article_channel`, and the sums and means of its vector and keyword weights."""
    channel, weights, vector = _split_article_features(F.col("article_features"))
    return valid_article_features(article_store).select(
        "article_id",
        channel[0].try_cast("bigint").alias("article_channel"),
        *_sum_and_mean("vector", vector),
        *_sum_and_mean("article", weights),
    )


def with_feature_groups(
    df: DataFrame, user_store: DataFrame, article_store: DataFrame
) -> DataFrame:
    """Add `article_channel` and each feature group's sum and mean, as a compact alternative to `with_features`.

    Each group comes from a single store, so it is aggregated once before the join rather than per joined row.
    """
    feature_cols = [
        "article_channel",
        *(
            f"{group}_{aggregation}"
            for group in FEATURE_GROUPS
            for aggregation in ("sum", "mean")
        ),
    ]
    with_user = lookup_join(df, aggregate_user_features(user_store), FEED_KEY)
    joined = lookup_join(
        with_user, aggregate_article_features(article_store), ["article_id"], "left"
    )
    return joined.select(*df.columns, *feature_cols).fillna(0, feature_cols)


def _split_article_features(features: Column) -> tuple[Column, Column, Column]:
    """Split stored article features into three arrays: channel, keyword weights and vector."""
    return (
        F.slice(features, 1, 1),
        F.slice(features, 2, NUM_TOP_WEIGHTS),
        F.slice(features, 2 + NUM_TOP_WEIGHTS, WORD_VECTOR_SIZE),
    )


def _sum_and_mean(group: str, values: Column) -> list[Column]:
    mean = total(values) / F.size(values)
    return [
        F.round(total(values), 6).alias(f"{group}_sum"),
        F.round(mean, 6).alias(f"{group}_mean"),
    ]


def label_behaviour(behaviour: DataFrame, holdout_start: datetime) -> DataFrame:
    """Label behaviour by click and flag a holdout set. The split is time-based because models score future data."""
    return behaviour.select(
        *FEED_KEY,
        "article_id",
        F.col("action_time").cast("date").alias("sample_day"),
        F.col("clicked").cast("int").alias("label"),
        (F.col("action_time") >= timestamp_literal(holdout_start)).alias("held_out"),
    )
