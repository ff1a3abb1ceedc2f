"""Feed serving queries, from request routing to tracking parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import candidates, feed
from feedloom.plans import serving as jobs
from feedloom.plans.stores import import_tables
from feedloom.queries.parameters import (
    FIXED_MODEL,
    RANKING_EXPERIMENT,
    fixed_wide_deep_model,
)
from feedloom.queries.shared import fixed_recommender, new_and_hot_articles
from feedloom.session import run_concurrently
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.scratch import materialize
from feedloom.sources.warehouse import Warehouse


def _requests_with_mode(inputs: Inputs) -> DataFrame:
    return feed.with_mode(
        feed.valid_requests(inputs.read("serve_requests")), inputs.read("list_store")
    )


def _serve_and_read_responses(inputs: Inputs, in_order: bool) -> DataFrame:
    warehouse = Warehouse.temporary(inputs.spark)
    import_tables(inputs, warehouse, tables.LIST_STORE)
    jobs.serve_feed_requests(
        inputs.read("serve_requests"),
        fixed_recommender(inputs),
        warehouse,
        "requests",
        in_order,
    )
    return warehouse[tables.FEED_RESPONSES].read()


def feed_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each valid feed request as a refresh or a history (pagination) request."""
    return _requests_with_mode(Inputs(spark, folder)).select(
        "request_id", "user_id", "channel_id", "last_stamp", "mode"
    )


def feed_history_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page as of each history request's timestamp, and the preceding page's timestamp."""
    inputs = Inputs(spark, folder)
    pages = feed.with_history_pages(
        feed.filter_by_mode(_requests_with_mode(inputs), feed.HISTORY),
        inputs.read("list_store"),
    )
    return pages.select("request_id", "page_stamp", "article_ids", "next_stamp")


def feed_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unserved candidates of each refreshed feed, with their recall sources."""
    inputs = Inputs(spark, folder)
    refresh_requests = feed.filter_by_mode(_requests_with_mode(inputs), feed.REFRESH)
    return candidates.merge_candidates(
        refresh_requests, inputs.read("list_store"), new_and_hot_articles(inputs)
    )


def feed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each refresh request's ranked candidates into the page to serve and the waiting list."""
    inputs = Inputs(spark, folder)
    refresh_requests = materialize(
        feed.filter_by_mode(_requests_with_mode(inputs), feed.REFRESH)
    )
    ranked_df = feed.with_ranking(
        refresh_requests,
        refresh_requests,
        inputs.read("list_store"),
        fixed_recommender(inputs),
    )
    served_ids, waiting_ids = feed.split_list(F.col("ranked"), F.col("article_num"))
    return ranked_df.select(
        "request_id", served_ids.alias("served"), waiting_ids.alias("waiting")
    )


def cache_refill(spark: SparkSession, folder: str) -> DataFrame:
    """Return refresh requests that can be served from the cache or waiting list, with the remaining queues."""
    inputs = Inputs(spark, folder)
    refresh_requests = feed.with_queues(
        feed.filter_by_mode(_requests_with_mode(inputs), feed.REFRESH),
        inputs.read("list_store"),
    )
    served_df = feed.serve_page(refresh_requests, F.lit(None)).filter(
        F.col("source") != feed.FROM_RECALL
    )
    return served_df.select(
        "request_id",
        "source",
        F.col("article_ids").alias("served"),
        "cache_left",
        "waiting_left",
    )


def feed_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Serve each feed request independently, and return the stored responses."""
    responses = _serve_and_read_responses(Inputs(spark, folder), in_order=False)
    return responses.select(
        "request_id", "algo", "source", "article_ids", "next_stamp", "exposure"
    )


def tracking_params(spark: SparkSession, folder: str) -> DataFrame:
    """Return the click, collect, share and read tracking parameters for each article in each response."""
    inputs = Inputs(spark, folder)
    requests = feed.valid_requests(inputs.read("serve_requests"))
    pages = feed.answer_requests(
        requests, inputs.read("list_store"), fixed_recommender(inputs), queues=False
    )
    return feed.build_article_tracking(pages)


def feed_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each user's feed requests in order, and return the stored responses."""
    responses = _serve_and_read_responses(Inputs(spark, folder), in_order=True)
    return responses.select("request_id", "source", "article_ids", "next_stamp")
