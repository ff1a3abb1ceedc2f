"""Non-personalized lists of hot and new articles per channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parsing import parse_id, parse_time
from feedloom.functions.times import truncate_to_hour
from feedloom.operators.skew import with_row_number, top_k

# Actions excluded from popularity scores. All other actions count, including unknown ones.
PASSIVE_ACTIONS = ("exposure", "read")
HOT_LIST_SIZE = 50


def _active_events(events: DataFrame) -> DataFrame:
    active = events.filter(~F.col("param.action").isin(*PASSIVE_ACTIONS))
    parsed = active.select(
        "action_time",
        "channel_id",
        parse_id(F.col("param.article_id")).alias("article_id"),
    )
    return parsed.dropna(subset=["channel_id", "article_id"])


def _sorted_set_order(score_col: str) -> list[Column]:
    """Return sort keys matching a sorted-set store: score, then id as a string, both descending."""
    return [F.desc(score_col), F.col("article_id").cast("string").desc()]


def hot_scores(events: DataFrame) -> DataFrame:
    """Count active events per viewed channel and article."""
    return (
        _active_events(events)
        .groupBy("channel_id", "article_id")
        .agg(F.count("*").alias("score"))
    )


def hourly_hot_scores(events: DataFrame) -> DataFrame:
    """Compute hot scores per hour of client event time, dropping events without a valid timestamp."""
    hourly_events = _active_events(events).withColumn(
        "hour_start", truncate_to_hour(parse_time(F.col("action_time")))
    )
    return (
        hourly_events.filter(F.col("hour_start").isNotNull())
        .groupBy("hour_start", "channel_id", "article_id")
        .agg(F.count("*").alias("score"))
    )


def rank_hot_articles(scores: DataFrame, limit: int = HOT_LIST_SIZE) -> DataFrame:
    """Return the top `limit` articles per channel, ranked by score."""
    return top_k(scores, ["channel_id"], _sorted_set_order("score"), limit)


def latest_announcements(announcements: DataFrame) -> DataFrame:
    """Return the latest announcement per channel and article."""
    return announcements.groupBy("channel_id", "article_id").agg(
        F.max("announced_at").alias("announced_at")
    )


def rank_new_articles(articles: DataFrame) -> DataFrame:
    """Rank all new articles within each channel, most recent first."""
    ranked = with_row_number(
        articles, ["channel_id"], _sorted_set_order("announced_at"), "rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))
