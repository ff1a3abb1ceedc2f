"""Parsers for topic messages. All functions support both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parsing import parse_id, parse_json_object
from feedloom.sources.topics import CLICK_TOPIC, NEW_ARTICLE_TOPIC

# Schema of a click message's JSON payload.
_CLICK_FIELDS = (
    "actionTime string, readTime string, channelId bigint, "
    "param struct<action string, userId string, articleId string, algorithmCombine string>"
)


def parse_click_events(messages: DataFrame) -> DataFrame:
    """Decode all click topic messages and add their arrival date as `dt`."""
    clicks = messages.filter(F.col("topic") == CLICK_TOPIC).drop("topic")
    return decode_clicks(clicks.withColumn("dt", F.col("arrived_at").cast("date")))


def decode_clicks(df: DataFrame) -> DataFrame:
    """Parse `payload` into the action log columns; their values are null when `parsed` is false."""
    # The explode blocks predicate pushdown, which would repeat the JSON parsing for downstream filters.
    event = F.explode(F.array(parse_json_object(F.col("payload"), _CLICK_FIELDS)))
    return df.withColumn("event", event).select(
        *df.columns,
        F.col("event").isNotNull().alias("parsed"),
        F.col("event.actionTime").alias("action_time"),
        F.col("event.readTime").alias("read_time"),
        F.col("event.channelId").alias("channel_id"),
        F.struct(
            F.col("event.param.articleId").alias("article_id"),
            F.col("event.param.algorithmCombine").alias("algorithm_combine"),
            F.col("event.param.action").alias("action"),
            F.col("event.param.userId").alias("user_id"),
        ).alias("param"),
    )


def parse_announcements(messages: DataFrame) -> DataFrame:
    """Parse `channel,article` messages from the new article topic, dropping malformed ones."""
    fields = F.split("payload", ",")
    announcements = messages.filter(
        (F.col("topic") == NEW_ARTICLE_TOPIC) & (F.size(fields) == 2)
    )
    return announcements.select(
        parse_id(F.get(fields, 0)).alias("channel_id"),
        parse_id(F.get(fields, 1)).alias("article_id"),
        F.col("arrived_at").alias("announced_at"),
    ).dropna()
