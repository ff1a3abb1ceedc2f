"""Batch processing of feed requests, each evaluated independently against the same list store.

A request with a timestamp later than the last served page refreshes the feed from the cache, falling
back to the waiting list, then to recall and ranking. Other requests paginate through served history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parsing import empty_id_array, parse_id
from feedloom.functions.tracking import article_params, exposure_param
from feedloom.operators import lists
from feedloom.operators.candidates import Recommender
from feedloom.operators.experiments import ARMS, Arm, assign_arm, get_arm_ranker
from feedloom.operators.lists import FEED_KEY
from feedloom.operators.ranking import RANKED_PER_FEED
from feedloom.operators.skew import lookup_join
from feedloom.sources.scratch import materialize

# Maximum number of articles moved from the waiting list into an empty cache.
CACHE_SIZE = 100

# Request modes, followed by the sources of a refreshed page.
REFRESH, HISTORY = "refresh", "history"
FROM_CACHE = "cache"
FROM_WAITING = "wait"
FROM_RECALL = "recall"


def _is_valid() -> Column:
    has_required = (
        F.col("channel_id").isNotNull()
        & F.col("time_stamp").isNotNull()
        & F.col("article_num").isNotNull()
    )
    return (
        has_required
        & (F.col("article_num") >= 1)
        & parse_id(F.col("user_id")).isNotNull()
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return valid feed requests, with `user_id` parsed as a number."""
    valid = requests.filter((F.col("rpc") == "feed") & _is_valid())
    return valid.withColumn("user_id", parse_id(F.col("user_id"))).drop(
        "rpc", "article_id"
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return malformed feed requests and requests with an unknown RPC, unchanged."""
    return requests.filter(
        F.when(F.col("rpc") == "feed", ~_is_valid()).otherwise(
            ~F.col("rpc").eqNullSafe("similar")
        )
    )


def with_last_timestamp(df: DataFrame, store: DataFrame) -> DataFrame:
    """Add `last_stamp`, the timestamp of the feed's latest served page, or 0 if there is none."""
    latest = (
        lists.filter_by_kind(store, lists.SERVED_HISTORY)
        .groupBy(*FEED_KEY)
        .agg(F.max("version_ts").alias("last_stamp"))
    )
    return lookup_join(df, latest, FEED_KEY, "left").withColumn(
        "last_stamp", F.zeroifnull("last_stamp")
    )


def with_mode(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Add `last_stamp` and `mode` to valid requests."""
    mode = F.when(F.col("last_stamp") < F.col("time_stamp"), REFRESH).otherwise(HISTORY)
    return with_last_timestamp(requests, store).withColumn("mode", mode)


def filter_by_mode(requests: DataFrame, mode: str) -> DataFrame:
    """Return the requests with the given mode."""
    return requests.filter(F.col("mode") == mode)


def with_history_pages(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Add the latest page served at or before each request's timestamp, and the cursor to the next older page."""
    return lists.as_of(requests, store, lists.SERVED_HISTORY).select(
        *requests.columns,
        F.lit(HISTORY).alias("source"),
        F.col("version_ts").alias("page_stamp"),
        lists.article_ids(F.col("content")),
        F.zeroifnull("previous_ts").alias("next_stamp"),
    )


def with_queues(df: DataFrame, store: DataFrame) -> DataFrame:
    """Add the feed's current `cache` and `waiting` lists, defaulting to empty arrays."""
    kinds = {"cache": lists.CACHE, "waiting": lists.WAITING}
    latest = (
        lists.filter_by_kind(store, *kinds.values())
        .groupBy(*FEED_KEY)
        .agg(
            *(
                F.max_by(
                    lists.raw_list_content(store),
                    F.when(F.col("list_kind") == kind, F.col("version_ts")),
                ).alias(name)
                for name, kind in kinds.items()
            )
        )
    )
    queues = latest.select(
        *FEED_KEY, *(lists.article_ids(F.col(name)).alias(name) for name in kinds)
    )
    return lookup_join(df, queues, FEED_KEY, "left").withColumns(
        {name: F.coalesce(name, empty_id_array()) for name in kinds}
    )


def split_list(articles: Column, count: Column) -> tuple[Column, Column]:
    """Split an array into its first `count` articles and the remainder."""
    head_size = F.least(count, F.size(articles))
    return F.slice(articles, 1, head_size), F.slice(
        articles, head_size + 1, F.size(articles)
    )


def serve_page(refreshes: DataFrame, ranked: Column) -> DataFrame:
    """Build pages for refresh requests joined with their queues, using `ranked` if both queues are empty.

    Adds `source`, the page's `article_ids`, and the updated queues `cache_left` and `waiting_left`.
    """
    has_cache = F.size("cache") > 0
    has_waiting = F.size("waiting") > 0
    refill, still_waiting = split_list(F.col("waiting"), F.lit(CACHE_SIZE))
    available = (
        F.when(has_cache, F.col("cache"))
        .when(has_waiting, refill)
        .otherwise(F.coalesce(ranked, empty_id_array()))
    )
    page, remaining = split_list(F.col("stock"), F.col("article_num"))
    page_cols = {
        "source": F.when(has_cache, FROM_CACHE)
        .when(has_waiting, FROM_WAITING)
        .otherwise(FROM_RECALL),
        "article_ids": page,
        "cache_left": F.when(has_cache | has_waiting, remaining).otherwise(
            empty_id_array()
        ),
        "waiting_left": F.when(has_cache, F.col("waiting"))
        .when(has_waiting, still_waiting)
        .otherwise(remaining),
    }
    return (
        refreshes.withColumn("stock", available)
        .withColumns(page_cols)
        .drop("stock", "cache", "waiting")
    )


def with_ranking(
    df: DataFrame, feeds: DataFrame, store: DataFrame, recommender: Recommender
) -> DataFrame:
    """Add the top candidates as `ranked` to rows matching `feeds`; other rows get an empty array."""
    depth_cols = [
        F.lit(RANKED_PER_FEED).alias("depth"),
        *({"unscored_depth"} & set(feeds.columns)),
    ]
    feeds_to_rank = feeds.select(*FEED_KEY, *depth_cols).distinct()
    joined = lookup_join(
        df, recommender.rank(feeds_to_rank, store).drop("scored"), FEED_KEY, "left"
    )
    return joined.withColumn("ranked", F.coalesce("ranked", empty_id_array()))


def answer_requests(
    requests: DataFrame, store: DataFrame, recommender: Recommender, queues: bool = True
) -> DataFrame:
    """Build a response to each valid request. If `queues` is true, refreshes include their updated queues.

    Otherwise, a feed that can't be scored only needs enough candidates for its largest requested page.
    """
    classified = materialize(with_mode(requests, store))
    refreshes = filter_by_mode(classified, REFRESH)
    # Aggregate the lists per feed and join them to requests last, to avoid shuffling a copy per request.
    feeds = refreshes.groupBy(*FEED_KEY).agg(
        F.max("article_num").alias("unscored_depth")
    )
    feeds = materialize(
        with_queues(feeds.drop("unscored_depth") if queues else feeds, store)
    )
    empty_feeds = feeds.filter((F.size("cache") == 0) & (F.size("waiting") == 0))
    ranked_feeds = with_ranking(feeds, empty_feeds, store, recommender)
    served = serve_page(
        lookup_join(refreshes, ranked_feeds, FEED_KEY, "left"), F.col("ranked")
    )

    response_cols = [*requests.columns, "source", "article_ids", "next_stamp"]
    queue_cols = ["cache_left", "waiting_left"] if queues else []
    refresh_responses = served.withColumnRenamed("last_stamp", "next_stamp").select(
        *response_cols, *queue_cols
    )
    history_responses = with_history_pages(
        filter_by_mode(classified, HISTORY), store
    ).select(response_cols)
    return refresh_responses.unionByName(history_responses, allowMissingColumns=True)


def build_served_versions(responses: DataFrame) -> DataFrame:
    """Convert non-empty refreshed pages to served history versions, keeping the latest of any retries."""
    refreshed = responses.filter(
        (F.col("source") != HISTORY) & (F.size("article_ids") > 0)
    )
    pages = refreshed.groupBy(*FEED_KEY, "time_stamp").agg(
        F.max_by("article_ids", F.struct("received_at", "request_id")).alias(
            "article_ids"
        )
    )
    return lists.to_versions(pages, lists.SERVED_HISTORY, F.col("time_stamp"))


def build_queue_versions(responses: DataFrame, store: DataFrame) -> DataFrame:
    """Convert updated queues, at most one pair per feed, to versions that supersede the stored ones."""
    updated = responses.filter(F.col("cache_left").isNotNull())
    cache = lists.to_versions(updated, lists.CACHE, F.col("time_stamp"), "cache_left")
    waiting = lists.to_versions(
        updated, lists.WAITING, F.col("time_stamp"), "waiting_left"
    )
    stored = lists.filter_by_users(
        lists.filter_by_kind(store, lists.CACHE, lists.WAITING), responses
    )
    return lists.with_newest_timestamp(cache.unionByName(waiting), stored)


def build_article_tracking(
    responses: DataFrame, arms: Sequence[Arm] = ARMS
) -> DataFrame:
    """Return one row per request and page `slot`, with the article's tracking parameters."""
    user_id = F.col("user_id")
    article_id = F.col("article_id")
    with_arm = responses.withColumn("algo", assign_arm(user_id, arms))
    exploded = with_arm.select(
        "request_id",
        user_id,
        "algo",
        F.posexplode("article_ids").alias("place", "article_id"),
    )
    slot = (F.col("place") + 1).alias("slot")
    return exploded.select(
        "request_id",
        slot,
        article_id,
        *article_params(user_id, article_id, F.col("algo")),
    )


def with_tracking(responses: DataFrame, arms: Sequence[Arm] = ARMS) -> DataFrame:
    """Add `algo`, its `ranker`, the page's `exposure` parameter, and per-article parameters in `recommends`.

    History pages have an empty `exposure` because they were already reported when first shown.
    """
    user_id, algo = F.col("user_id"), F.col("algo")
    exposure = F.when(F.col("source") == HISTORY, "").otherwise(
        exposure_param(user_id, F.col("article_ids"), algo)
    )
    recommendations = F.transform(
        "article_ids",
        lambda article_id: F.struct(
            article_id.alias("article_id"), *article_params(user_id, article_id, algo)
        ),
    )
    tracking_cols = {
        "ranker": get_arm_ranker(algo, arms),
        "exposure": exposure,
        "recommends": recommendations,
    }
    return responses.withColumn("algo", assign_arm(user_id, arms)).withColumns(
        tracking_cols
    )
