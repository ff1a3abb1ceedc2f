"""Versioned article lists per user and channel: recalled candidates, histories and feed queues.

A store has one row per version: (user_id, channel_id, list_kind, version_ts, article_list), with
the list serialized as a string. Set operations use one row per article to distribute skewed users
across tasks; ids are collected into an array only when the output requires one.

The string format doesn't support negative ids. A version containing any omits them from the string
and stores its full list in an extra column, `signed_ids`, which is otherwise null or missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parsing import (
    format_id_list,
    empty_id_array,
    parse_id,
    parse_id_list,
    parse_time,
)
from feedloom.functions.times import epoch_millis
from feedloom.operators.skew import (
    lookup_join,
    with_row_number,
    with_preceding_aggregate,
)

# Kinds whose versions accumulate: recalled candidates, recall history and served pages.
ALS, CONTENT, ONLINE = RECALL_KINDS = ("als", "content", "online")
RECALL_HISTORY = "history_recall"
SERVED_HISTORY = "history_recommend"
# Kinds where only the latest version applies: articles queued for upcoming pages.
CACHE = "cache"
WAITING = "wait_recommend"

# The channel id under which the front page is stored.
FRONT_PAGE_CHANNEL = 0

FEED_KEY = ("user_id", "channel_id")
LIST_KEY = (*FEED_KEY, "list_kind")


def raw_list_content(store: DataFrame) -> Column:
    """Return a struct of a version's unparsed `article_list` and its `signed_ids`."""
    signed_ids = (
        F.col("signed_ids")
        if "signed_ids" in store.columns
        else F.lit(None).cast("array<bigint>")
    )
    return F.struct("article_list", signed_ids.alias("signed_ids"))


def entries(content: Column) -> Column:
    """Parse a `raw_list_content` struct into ids, preserving order and duplicates; null if malformed."""
    return F.coalesce(content["signed_ids"], parse_id_list(content["article_list"]))


def article_ids(content: Column) -> Column:
    """Parse a `raw_list_content` struct into deduplicated ids, preserving order; empty if malformed."""
    return F.array_distinct(F.coalesce(entries(content), empty_id_array())).alias(
        "article_ids"
    )


def filter_by_kind(store: DataFrame, *kinds: str) -> DataFrame:
    """Return the versions of the given list kinds."""
    return store.filter(F.col("list_kind").isin(*kinds))


def filter_by_users(store: DataFrame, users: DataFrame) -> DataFrame:
    """Return the versions whose `user_id` appears in `users`."""
    return lookup_join(
        store, users.select("user_id").distinct(), ["user_id"], "left_semi"
    )


def explode_articles(store: DataFrame, *kinds: str) -> DataFrame:
    """Explode versions of the given kinds into one row per list entry."""
    article_id = F.explode(entries(raw_list_content(store))).alias("article_id")
    return filter_by_kind(store, *kinds).select(*LIST_KEY, "version_ts", article_id)


def collect_distinct_article_ids(articles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect distinct `article_ids` per key in ascending order, deduplicating before the shuffle by key."""
    return collect_article_ids(articles.select(*keys, "article_id").distinct(), keys)


def collect_article_ids(articles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `collect_distinct_article_ids`, for rows that are already deduplicated."""
    return articles.groupBy(*keys).agg(
        F.sort_array(F.collect_list("article_id")).alias("article_ids")
    )


def latest_versions(store: DataFrame) -> DataFrame:
    """Return each list's latest version and its version count."""
    latest = store.groupBy(*LIST_KEY).agg(
        F.max("version_ts").alias("version_ts"),
        F.max_by(raw_list_content(store), "version_ts").alias("content"),
        F.count("*").alias("versions"),
    )
    well_formed = entries(F.col("content")).isNotNull().alias("well_formed")
    return latest.select(
        *LIST_KEY, "version_ts", article_ids(F.col("content")), well_formed, "versions"
    )


def versions_before(store: DataFrame, cutoff_ts: int) -> DataFrame:
    """Return all versions older than `cutoff_ts`, numbered newest first within each list."""
    version_ts = F.col("version_ts")
    numbered = with_row_number(
        store.filter(version_ts < cutoff_ts),
        LIST_KEY,
        [version_ts.desc()],
        "version_no",
    )
    return numbered.select(
        *LIST_KEY,
        "version_ts",
        F.col("version_no").cast("int"),
        article_ids(raw_list_content(store)),
    )


def union_of_versions(store: DataFrame, *kinds: str) -> DataFrame:
    """Collect the distinct articles across all versions of each list. Empty lists are preserved."""
    article_id = F.explode_outer(entries(raw_list_content(store))).alias("article_id")
    return collect_distinct_article_ids(
        filter_by_kind(store, *kinds).select(*LIST_KEY, article_id), LIST_KEY
    )


def version_counts(store: DataFrame) -> DataFrame:
    """Return the version count and latest timestamp per list."""
    return store.groupBy(*LIST_KEY).agg(
        F.count("*").alias("versions"), F.max("version_ts").alias("newest_ts")
    )


def as_of(requests: DataFrame, store: DataFrame, kind: str) -> DataFrame:
    """Join each request to the latest version for its user and channel as of its `time_stamp`.

    Adds `version_ts`, `content` and `previous_ts` (the preceding version's timestamp), each null
    if there is no such version. Versions and requests are unioned into one timeline, because a
    direct join would produce the Cartesian product of a skewed user's requests and versions.
    """
    timestamp = F.col("time_stamp")
    versions = filter_by_kind(store, kind).select(
        *FEED_KEY,
        F.col("version_ts").alias("time_stamp"),
        raw_list_content(store).alias("content"),
    )
    distinct_timestamps = (
        versions.unionByName(
            requests.select(*FEED_KEY, timestamp), allowMissingColumns=True
        )
        .groupBy(*FEED_KEY, timestamp)
        .agg(F.bool_or(F.col("content").isNotNull()).alias("is_version"))
    )
    version_ts = F.when(F.col("is_version"), timestamp)
    timeline = with_preceding_aggregate(
        distinct_timestamps, FEED_KEY, [timestamp], "max", version_ts, "previous_ts"
    )
    effective = timeline.select(
        *FEED_KEY, timestamp, F.coalesce(version_ts, "previous_ts").alias("version_ts")
    )
    pages = versions.join(timeline, [*FEED_KEY, "time_stamp"]).select(
        *FEED_KEY, timestamp.alias("version_ts"), "content", "previous_ts"
    )
    return lookup_join(
        lookup_join(requests, effective, [*FEED_KEY, "time_stamp"]),
        pages,
        [*FEED_KEY, "version_ts"],
        "left",
    )


def to_versions(
    df: DataFrame, kind: str, timestamp: Column, ids_col: str = "article_ids"
) -> DataFrame:
    """Convert id arrays per user and channel to the list store schema."""
    has_negative = F.array_min(ids_col) < 0
    unsigned_ids = F.when(
        has_negative, F.filter(ids_col, lambda article_id: article_id >= 0)
    ).otherwise(F.col(ids_col))
    return df.select(
        *FEED_KEY,
        F.lit(kind).alias("list_kind"),
        timestamp.cast("bigint").alias("version_ts"),
        format_id_list(unsigned_ids).alias("article_list"),
        F.when(has_negative, F.col(ids_col)).alias("signed_ids"),
    )


def with_unused_timestamp(
    versions: DataFrame, store: DataFrame, min_ts: int
) -> DataFrame:
    """Assign new versions (one per list) the first unused timestamp at or after `min_ts`, to avoid overwrites."""
    existing = store.filter(F.col("version_ts") >= min_ts).select(
        *LIST_KEY, "version_ts"
    )
    gaps = existing.withColumn("version_ts", F.try_add("version_ts", F.lit(1))).join(
        existing, existing.columns, "left_anti"
    )
    next_available = (
        gaps.groupBy(*LIST_KEY)
        .agg(F.min("version_ts").alias("free"))
        .join(
            existing.filter(F.col("version_ts") == min_ts), list(LIST_KEY), "left_semi"
        )
    )
    joined = versions.join(next_available, list(LIST_KEY), "left")
    return joined.withColumn("version_ts", F.coalesce("free", F.lit(min_ts))).drop(
        "free"
    )


def with_newest_timestamp(versions: DataFrame, store: DataFrame) -> DataFrame:
    """Ensure new versions (one per list) are timestamped after the stored ones, even future-dated ones."""
    latest = version_counts(store).select(*LIST_KEY, "newest_ts")
    timestamp = F.greatest("version_ts", "newest_ts", F.try_add("newest_ts", F.lit(1)))
    return (
        versions.join(latest, list(LIST_KEY), "left")
        .withColumn("version_ts", timestamp)
        .drop("newest_ts")
    )


def exposures_to_versions(events: DataFrame) -> DataFrame:
    """Convert valid exposure events to served history versions, keeping the last arrival per feed and timestamp."""
    exposures = events.filter(F.col("param.action") == "exposure").select(
        parse_id(F.col("param.user_id")).alias("user_id"),
        "channel_id",
        epoch_millis(parse_time(F.col("action_time"))).alias("version_ts"),
        parse_id_list(F.col("param.article_id")).alias("article_ids"),
        F.struct("arrived_at", "message_id").alias("delivery"),
    )
    pages = (
        exposures.dropna()
        .groupBy(*FEED_KEY, "version_ts")
        .agg(F.max_by("article_ids", "delivery").alias("article_ids"))
    )
    return to_versions(pages, SERVED_HISTORY, F.col("version_ts"))


def drop_lists(store: DataFrame, feeds: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Filter out all versions of the given kinds for the users and channels in `feeds`."""
    keys_to_drop = (
        feeds.select(*FEED_KEY)
        .distinct()
        .withColumn("list_kind", F.explode(F.lit(list(kinds))))
    )
    return lookup_join(store, keys_to_drop, LIST_KEY, "left_anti")
