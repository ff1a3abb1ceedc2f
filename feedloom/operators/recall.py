"""Personalized recall: candidate generation from similar articles and filtering against history.

Candidates are rows of (user_id, channel_id, article_id).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parsing import parse_id
from feedloom.functions.times import epoch_millis
from feedloom.operators import lists
from feedloom.operators.lists import FEED_KEY
from feedloom.operators.skew import lookup_join, top_k

# Number of neighbours recalled per clicked article (batch job) and per action (streaming job).
CONTENT_NEIGHBOURS = 10
ONLINE_NEIGHBOURS = 20
# Actions that trigger recall in the streaming job.
ONLINE_ACTIONS = ("click", "collect", "share")

CANDIDATE_KEY = (*FEED_KEY, "article_id")


def neighbour_candidates(
    interactions: DataFrame, similar: DataFrame, k: int
) -> DataFrame:
    """Generate candidates from the `k` nearest stored neighbours of each article a user engaged with in a channel."""
    neighbours = top_k(similar, ["article_id"], ["distance", "similar_id"], k).select(
        "article_id", "similar_id"
    )
    candidates = lookup_join(interactions, neighbours, ["article_id"])
    return candidates.select(
        *FEED_KEY, F.col("similar_id").alias("article_id")
    ).distinct()


def content_candidates(
    behaviour: DataFrame, similar: DataFrame, k: int = CONTENT_NEIGHBOURS
) -> DataFrame:
    """Generate candidates from each clicked article's neighbours, in the channel where it was viewed."""
    clicked = behaviour.filter(F.col("clicked") & F.col("channel_id").isNotNull())
    return neighbour_candidates(clicked.select(*CANDIDATE_KEY), similar, k)


def liked_articles(events: DataFrame) -> DataFrame:
    """Extract the user, channel, article and arrival time from valid click, collect and share events."""
    interactions = events.filter(F.col("param.action").isin(*ONLINE_ACTIONS)).select(
        parse_id(F.col("param.user_id")).alias("user_id"),
        "channel_id",
        parse_id(F.col("param.article_id")).alias("article_id"),
        "arrived_at",
    )
    return interactions.dropna()


def in_article_channel(candidates: DataFrame, articles: DataFrame) -> DataFrame:
    """Reassign candidates to their article's channel, dropping articles without one."""
    channels = articles.select("article_id", "channel_id").filter(
        F.col("channel_id").isNotNull()
    )
    return lookup_join(candidates.drop("channel_id"), channels, ["article_id"])


def exclude_recalled(
    candidates: DataFrame, store: DataFrame, skip_oldest: bool = False
) -> DataFrame:
    """Filter out candidates found in any version of the user's recall history for the channel.

    With `skip_oldest`, each history's first version is ignored, so its articles may be recalled again.
    """
    history = lists.filter_by_kind(store, lists.RECALL_HISTORY)
    if skip_oldest:
        oldest = history.groupBy(*FEED_KEY).agg(F.min("version_ts").alias("version_ts"))
        history = history.join(oldest, [*FEED_KEY, "version_ts"], "left_anti")
    recalled = (
        lists.explode_articles(history, lists.RECALL_HISTORY)
        .select(*CANDIDATE_KEY)
        .distinct()
    )
    return candidates.join(recalled, list(CANDIDATE_KEY), "left_anti")


def served_articles(store: DataFrame) -> DataFrame:
    """Return the distinct articles served per user and channel."""
    return (
        lists.explode_articles(store, lists.SERVED_HISTORY)
        .select(*CANDIDATE_KEY)
        .distinct()
    )


def exclude_served(candidates: DataFrame, served: DataFrame) -> DataFrame:
    """Filter out candidates already served to the user in the same channel or on the front page."""
    served_keys = served.select(
        *(F.col(name).alias(f"served_{name}") for name in CANDIDATE_KEY)
    )
    same_user_article = (F.col("user_id") == F.col("served_user_id")) & (
        F.col("article_id") == F.col("served_article_id")
    )
    channel_matches = F.col("served_channel_id").isin(
        F.col("channel_id"), lists.FRONT_PAGE_CHANNEL
    )
    return candidates.join(
        served_keys, same_user_article & channel_matches, "left_anti"
    )


def unserved_candidates(store: DataFrame) -> DataFrame:
    """Return all stored personalized candidates that have not been served yet."""
    stored = (
        lists.explode_articles(store, *lists.RECALL_KINDS)
        .select(*CANDIDATE_KEY)
        .distinct()
    )
    return exclude_served(stored, served_articles(store))


def build_recall_versions(
    candidates: DataFrame, kind: str, timestamp: int, store: DataFrame
) -> DataFrame:
    """Convert new, distinct candidates to one `kind` version and one recall history version per user and channel."""
    versions = lists.to_versions(
        lists.collect_article_ids(candidates, FEED_KEY), kind, F.lit(timestamp)
    )
    with_history = versions.withColumn(
        "list_kind", F.explode(F.lit([kind, lists.RECALL_HISTORY]))
    )
    return lists.with_unused_timestamp(
        with_history, lists.filter_by_kind(store, kind, lists.RECALL_HISTORY), timestamp
    )


def hit_rates(store: DataFrame, behaviour_events: DataFrame) -> DataFrame:
    """Compute the fraction of candidates clicked after being recalled, per recall source and channel."""
    recalled = (
        lists.explode_articles(store, *lists.RECALL_KINDS)
        .groupBy("list_kind", *CANDIDATE_KEY)
        .agg(F.min("version_ts").alias("recalled_at"))
    )
    clicks = (
        behaviour_events.filter("clicked")
        .groupBy("user_id", "article_id")
        .agg(epoch_millis(F.max("action_time")).alias("clicked_at"))
    )
    return (
        recalled.join(clicks, ["user_id", "article_id"], "left")
        .groupBy("list_kind", "channel_id")
        .agg(
            F.count("*").alias("recalled"),
            F.count_distinct("article_id").alias("articles"),
            F.count_if(F.col("clicked_at") > F.col("recalled_at")).alias("hits"),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("recalled"))
    )
