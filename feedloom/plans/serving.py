"""Serving jobs, which process a batch of requests and persist the responses and state changes.

Each batch is identified by a label. Its responses are written first and the list store is updated from
them, so the two stay consistent after a failure and retry, even if the model has changed in between.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parsing import empty_id_array
from feedloom.operators import feed
from feedloom.operators.candidates import Recommender, get_shared_candidates
from feedloom.operators.experiments import ARMS, Arm
from feedloom.operators.ranking import Scores, build_scores
from feedloom.operators.replay import replay
from feedloom.operators.similarity import answer_similar_requests
from feedloom.operators.skew import make_key_filter
from feedloom.plans.training import RANKERS, load_ranker
from feedloom.session import run_concurrently
from feedloom.sources import tables
from feedloom.sources.warehouse import TableSpec, Warehouse


def current_recommender(
    warehouse: Warehouse, arms: Sequence[Arm] = ARMS
) -> Recommender:
    """Build a recommender from the stored hot and new articles, the features, and each arm's saved model."""
    shared_candidates = get_shared_candidates(
        warehouse[tables.NEW_ARTICLES].read(), warehouse[tables.HOT_SCORES].read()
    )
    return Recommender(shared_candidates, load_rankers(warehouse, arms), arms)


def load_rankers(warehouse: Warehouse, arms: Sequence[Arm]) -> dict[str, Scores]:
    """Apply each arm's model to the stored features. Article scores are cached per model and feature version."""
    user_features = warehouse[tables.USER_FEATURES]
    article_features = warehouse[tables.ARTICLE_FEATURES]

    def prepare_scores(name: str) -> Scores:
        version = f"{warehouse[RANKERS[name]].version()}-{article_features.version()}"
        scores = build_scores(
            load_ranker(warehouse, name), user_features.read(), article_features.read()
        )
        cache_table = warehouse[
            TableSpec(
                f"article_scores/{name}", scores.articles.schema.toNullable().toDDL()
            )
        ]
        return replace(scores, articles=cache_table.replace(scores.articles, version))

    return {name: prepare_scores(name) for name in {arm.ranker for arm in arms}}


def serve_requests(
    requests: DataFrame,
    recommender: Recommender,
    warehouse: Warehouse,
    label: str,
    in_order: bool = True,
) -> None:
    """Write exactly one outcome per request: a feed, similar articles, or a rejection."""
    run_concurrently(
        warehouse.spark,
        lambda: serve_feed_requests(requests, recommender, warehouse, label, in_order),
        lambda: serve_similar(requests, warehouse, label),
    )


def serve_feed_requests(
    requests: DataFrame,
    recommender: Recommender,
    warehouse: Warehouse,
    label: str,
    in_order: bool = True,
) -> None:
    """Serve feed requests, quarantine invalid ones, and append the new pages to the served history.

    With `in_order`, each request sees the effects of earlier ones, and the final queues are also persisted.
    Otherwise all requests read the same snapshot, and the resulting queues appear only in the responses.
    """
    list_table = warehouse[tables.LIST_STORE]
    if list_table.has(label):
        return
    valid_df = feed.valid_requests(requests)
    filter_to_batch_users = make_key_filter(valid_df, "user_id")
    store = filter_to_batch_users(list_table.read())
    rankers = {
        name: replace(scores, users=filter_to_batch_users(scores.users))
        for name, scores in recommender.rankers.items()
    }
    raw_responses = (replay if in_order else feed.answer_requests)(
        valid_df, store, replace(recommender, rankers=rankers)
    )
    responses, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse[tables.FEED_RESPONSES].append(
            feed.with_tracking(raw_responses, recommender.arms), label
        ),
        lambda: warehouse[tables.INVALID_REQUESTS].append(
            feed.invalid_requests(requests), label
        ),
    )
    pages = feed.build_served_versions(responses)
    list_table.append(
        (
            pages.unionByName(feed.build_queue_versions(responses, store))
            if in_order
            else pages
        ),
        label,
    )


def serve_similar(requests: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Serve similar-article requests from the precomputed nearest neighbours."""
    similar_df = (
        warehouse[tables.ARTICLE_SIMILAR]
        .read()
        .transform(make_key_filter(requests, "article_id"))
    )
    warehouse[tables.SIMILAR_RESPONSES].append(
        answer_similar_requests(requests, similar_df), label
    )


def request_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each request's response `source`, article IDs and, for feeds, the next page's timestamp."""
    feed_df = (
        warehouse[tables.FEED_RESPONSES]
        .read()
        .select("request_id", "source", "article_ids", "next_stamp")
    )
    similar_df = (
        warehouse[tables.SIMILAR_RESPONSES]
        .read()
        .select("request_id", F.lit("similar"), "similar_ids")
    )
    rejected_df = (
        warehouse[tables.INVALID_REQUESTS]
        .read()
        .select("request_id", F.lit("rejected"), empty_id_array())
    )
    return feed_df.union(
        similar_df.union(rejected_df).withColumn("next_stamp", F.lit(None))
    )


def feed_summary(warehouse: Warehouse) -> DataFrame:
    """Return the request count, served article count and current state of each requested feed."""
    num_served = F.when(
        F.col("source") != feed.HISTORY, F.size("article_ids")
    ).otherwise(0)
    responses = warehouse[tables.FEED_RESPONSES].read()
    store = warehouse[tables.LIST_STORE].read()
    feed_counts = responses.groupBy("user_id", "channel_id").agg(
        F.count("*").alias("requests"), F.sum(num_served).alias("articles_served")
    )
    feed_state = feed.with_queues(feed.with_last_timestamp(feed_counts, store), store)
    return feed_state.withColumnsRenamed(
        {"cache": "cache_left", "waiting": "waiting_left"}
    )
