"""Queries that run a stream over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators import lists
from feedloom.operators.recall import CANDIDATE_KEY
from feedloom.plans.serving import feed_summary, request_outcomes
from feedloom.plans.stores import import_tables
from feedloom.plans.users import rebuild_behaviour
from feedloom.queries.shared import fixed_recommender, run_online_training
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.log import ActionLog
from feedloom.sources.warehouse import TableSpec, Warehouse
from feedloom.streaming import clicks, popularity, recall, serving


def _consume_topics(
    inputs: Inputs,
    start_query: Callable[..., StreamingQuery],
    warehouse: Warehouse | None = None,
) -> Warehouse:
    warehouse = warehouse or Warehouse.temporary(inputs.spark)
    start_query(
        inputs.stream("topic_messages"), warehouse, interval=None
    ).awaitTermination()
    return warehouse


def click_log_collect_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the click topic into the daily log and return all stored messages, parsed and unparsed."""
    warehouse = _consume_topics(Inputs(spark, folder), clicks.collect_log)
    parsed_df = ActionLog(warehouse).read().withColumn("parsed", F.lit(True))
    unparsed_df = (
        warehouse[tables.UNPARSED_MESSAGES].read().withColumn("parsed", F.lit(False))
    )
    param_fields = [
        f"param.{name}"
        for name in ("action", "user_id", "article_id", "algorithm_combine")
    ]
    return parsed_df.unionByName(unparsed_df, allowMissingColumns=True).select(
        "message_id",
        "dt",
        "parsed",
        "action_time",
        "read_time",
        "channel_id",
        *param_fields,
    )


def click_dedupe_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate click messages by payload."""
    return _consume_topics(Inputs(spark, folder), clicks.deduplicate)[
        tables.UNIQUE_CLICKS
    ].read()


def behaviour_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build the behaviour table from the log, upsert events from the click topic and return the table."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    rebuild_behaviour(inputs.read("user_action"), warehouse)
    return _consume_topics(inputs, clicks.upsert_behaviour, warehouse)[
        tables.BEHAVIOUR
    ].read()


def hot_articles_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running popularity score per channel and article."""
    return _consume_topics(Inputs(spark, folder), popularity.track_hot)[
        tables.HOT_SCORES
    ].read()


def hot_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return popularity scores per event-time hour, channel and article."""
    return _consume_topics(Inputs(spark, folder), popularity.track_hourly_hot)[
        tables.HOURLY_HOT_SCORES
    ].read()


def new_articles_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's new articles with their latest announcement time."""
    return _consume_topics(Inputs(spark, folder), popularity.track_new)[
        tables.NEW_ARTICLES
    ].read()


def online_recall_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run online recall on the click topic and return the candidates added to the list store."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    import_tables(inputs, warehouse, tables.LIST_STORE, tables.ARTICLE_SIMILAR)
    before_df = warehouse[tables.LIST_STORE].read()
    after_df = _consume_topics(inputs, recall.recall_online, warehouse)[
        tables.LIST_STORE
    ].read()
    added_df = after_df.join(before_df, list(tables.LIST_STORE.key), "left_anti")
    return lists.explode_articles(added_df, lists.ONLINE).select(*CANDIDATE_KEY)


def _consume_requests(inputs: Inputs, *table_specs: TableSpec) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    recommender = fixed_recommender(inputs)
    import_tables(inputs, warehouse, *table_specs)
    serving.run_service(
        inputs.stream("serve_requests"), warehouse, None, lambda _: recommender
    ).awaitTermination()
    return warehouse


def feed_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the feed requests as a stream and return each feed's final state."""
    return feed_summary(_consume_requests(Inputs(spark, folder), tables.LIST_STORE))


def request_service_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full service on the request stream and return each request's feed, similar articles or rejection."""
    return request_outcomes(
        _consume_requests(
            Inputs(spark, folder), tables.LIST_STORE, tables.ARTICLE_SIMILAR
        )
    )


def ctr_online_train_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each sample's click probability with the model trained on all earlier days."""
    return run_online_training(Inputs(spark, folder))[tables.ONLINE_PREDICTIONS].read()
