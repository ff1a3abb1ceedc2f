"""Assemble and tokenise the text of published articles."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import STOP_WORDS, is_word, extract_letter_runs, strip_tags
from feedloom.functions.times import timestamp_literal
from feedloom.operators.skew import lookup_join

# The status of an article that has passed review.
STATUS_PUBLISHED = 2


def merge_articles(
    metadata: DataFrame, content: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return one row per published article with a body; `sentence` concatenates channel name, title and body."""
    published = content.join(
        metadata.filter(F.col("status") == STATUS_PUBLISHED), "article_id"
    )
    return lookup_join(published, channels, ["channel_id"], "left").select(
        "article_id",
        "channel_id",
        "channel_name",
        "title",
        "content",
        F.concat_ws(",", "channel_name", "title", "content").alias("sentence"),
        "review_time",
    )


def append_passages(articles: DataFrame, passages: DataFrame) -> DataFrame:
    """Append each merged article's Han-script passage, if any, to its `sentence`."""
    joined = articles.join(passages, "article_id", "left")
    return joined.withColumn("sentence", F.concat_ws(",", "sentence", "passage")).drop(
        "passage"
    )


def filter_reviewed_before(articles: DataFrame, end: datetime) -> DataFrame:
    """Return articles reviewed before `end`. Articles with a null review time are always excluded."""
    return articles.filter(F.col("review_time") < timestamp_literal(end))


def filter_reviewed_between(
    articles: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return articles reviewed between `start` (inclusive) and `end` (exclusive)."""
    return filter_reviewed_before(articles, end).filter(
        F.col("review_time") >= timestamp_literal(start)
    )


def tokenize(articles: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Split each article into `tokens`: its letter sequences in order, with non-words replaced by null.

    The nulls preserve the distances between words, which TextRank depends on.
    """
    raw_tokens = extract_letter_runs(strip_tags(F.col("sentence")))
    tokens = F.transform(
        raw_tokens, lambda token: F.when(is_word(token, stop_words), token)
    )
    return articles.select("article_id", "channel_id", tokens.alias("tokens"))


def collect_article_words(tokens: DataFrame) -> DataFrame:
    """Return each article's non-null tokens as `words`, preserving order and duplicates."""
    return tokens.select(
        "article_id", "channel_id", F.array_compact("tokens").alias("words")
    )
