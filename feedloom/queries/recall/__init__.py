"""Queries for candidate generation (recall) and its evaluation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import behaviour, lists, messages, popularity, recall
from feedloom.plans import recall as jobs
from feedloom.plans.cycle import run_cycle
from feedloom.plans.stores import import_tables
from feedloom.plans.users import rebuild_behaviour
from feedloom.queries.parameters import HELD_OUT_FROM, PROFILE_DAY, RUN_TIME
from feedloom.queries.shared import store_earlier_articles, store_log_and_earlier_days
from feedloom.queries.users import user_article_behaviour
from feedloom.session import run_concurrently
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.warehouse import TableSpec, Warehouse


def _warehouse_with_behaviour(inputs: Inputs, *table_specs: TableSpec) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    run_concurrently(
        inputs.spark,
        lambda: rebuild_behaviour(inputs.read("user_action"), warehouse),
        lambda: import_tables(inputs, warehouse, *table_specs),
    )
    return warehouse


def id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Save dense indices for all users and articles in the behaviour data."""
    return jobs.save_id_index(
        user_article_behaviour(spark, folder), Warehouse.temporary(spark)
    )


def als_recall_update(spark: SparkSession, folder: str) -> DataFrame:
    """Store each user's new ALS candidates and return them with their scores."""
    inputs = Inputs(spark, folder)
    warehouse = _warehouse_with_behaviour(inputs, tables.LIST_STORE)
    return jobs.update_als_recall(
        inputs.read("news_article_basic"), warehouse, RUN_TIME
    )


def als_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the holdout set with an ALS model trained only on earlier behaviour."""
    return jobs.evaluate_als(
        _warehouse_with_behaviour(Inputs(spark, folder)), HELD_OUT_FROM
    )


def content_recall_update(spark: SparkSession, folder: str) -> DataFrame:
    """Store the neighbours of clicked articles, excluding those already recalled, and return the new lists."""
    warehouse = _warehouse_with_behaviour(
        Inputs(spark, folder), tables.LIST_STORE, tables.ARTICLE_SIMILAR
    )
    versions = jobs.update_content_recall(warehouse, RUN_TIME)
    return versions.select(
        *lists.FEED_KEY, lists.article_ids(lists.raw_list_content(versions))
    )


def content_recall_skip_oldest(spark: SparkSession, folder: str) -> DataFrame:
    """Return content-based candidates not in the recall history, ignoring each history's oldest version."""
    inputs = Inputs(spark, folder)
    candidates = recall.content_candidates(
        user_article_behaviour(spark, folder), inputs.read("article_similar")
    )
    return recall.exclude_recalled(
        candidates, inputs.read("list_store"), skip_oldest=True
    )


def recall_update(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled recall job and return all candidates it stored."""
    inputs = Inputs(spark, folder)
    warehouse = _warehouse_with_behaviour(
        inputs, tables.LIST_STORE, tables.ARTICLE_SIMILAR
    )
    return jobs.update_recall(inputs.read("news_article_basic"), warehouse, RUN_TIME)


def offline_update_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run all offline jobs on a warehouse that is one hour behind and return row counts for the main tables."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: store_earlier_articles(inputs, warehouse),
        lambda: store_log_and_earlier_days(inputs, warehouse, PROFILE_DAY),
        lambda: import_tables(
            inputs, warehouse, tables.LIST_STORE, tables.ARTICLE_SIMILAR
        ),
    )
    run_cycle(inputs, inputs.read("word_vectors"), warehouse, RUN_TIME)
    specs = (
        tables.ARTICLE_DATA,
        tables.ARTICLE_PROFILE,
        tables.ARTICLE_VECTOR,
        tables.BEHAVIOUR,
        tables.USER_LABELS,
    )
    row_counts = (
        warehouse[spec]
        .read()
        .agg(F.lit(spec.name).alias("table_name"), F.count("*").alias("row_count"))
        for spec in specs
    )
    return reduce(DataFrame.unionByName, row_counts)


def recall_channel_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Regroup each user's ALS candidates by the article's current channel."""
    inputs = Inputs(spark, folder)
    candidates = lists.explode_articles(inputs.read("list_store"), lists.ALS)
    return lists.collect_distinct_article_ids(
        recall.in_article_channel(candidates, inputs.read("news_article_basic")),
        lists.FEED_KEY,
    )


def recall_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit rates per recall source and channel. A hit is a candidate clicked after it was stored."""
    inputs = Inputs(spark, folder)
    return recall.hit_rates(
        inputs.read("list_store"),
        behaviour.parse_behaviour_events(inputs.read("user_action")),
    )


def hot_top50(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's 50 most popular articles from the click topic."""
    events = messages.parse_click_events(Inputs(spark, folder).read("topic_messages"))
    return popularity.rank_hot_articles(popularity.hot_scores(events))


def hot_top50_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the hot article lists from the full action log to recover from data loss.

    Approximate counts would suffice, but each task shuffles only one count per article, which costs
    about as much as a frequent-items sketch, so exact counts are used.
    """
    return popularity.rank_hot_articles(
        popularity.hot_scores(Inputs(spark, folder).read("user_action"))
    )


def new_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all new articles in each channel by announcement time, latest first."""
    announcements = messages.parse_announcements(
        Inputs(spark, folder).read("topic_messages")
    )
    return popularity.rank_new_articles(popularity.latest_announcements(announcements))
