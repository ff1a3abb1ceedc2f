"""Queries on the action log and the user profiles."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import behaviour, interests, sessions
from feedloom.plans import users as jobs
from feedloom.queries.parameters import AS_OF, MERGE_DAY, PROFILE_DAY
from feedloom.queries.shared import (
    corpus_profiles,
    store_log_and_earlier_days,
    materialize_tokens,
)
from feedloom.session import run_concurrently
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.warehouse import Warehouse


def _store_profiles(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    return warehouse[tables.ARTICLE_PROFILE].replace(
        corpus_profiles(materialize_tokens(inputs))
    )


def _behaviour_and_profiles(spark: SparkSession, folder: str) -> list[DataFrame]:
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    return run_concurrently(
        spark,
        lambda: jobs.rebuild_behaviour(inputs.read("user_action"), warehouse),
        lambda: _store_profiles(inputs, warehouse),
    )


def behaviour_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid log records into one typed row per event and article."""
    return behaviour.parse_behaviour_events(Inputs(spark, folder).read("user_action"))


def action_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid log rows and count valid, invalid and late rows per day."""
    return jobs.audit_log(
        Inputs(spark, folder).read("user_action"), Warehouse.temporary(spark)
    )


def user_article_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the full action log into one row per user and article."""
    return behaviour.aggregate_user_article_behaviour(
        Inputs(spark, folder).read("user_action")
    )


def behaviour_by_text_read_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate behaviour with read times compared as strings, to reconcile with tables that store them that way."""
    return behaviour.aggregate_user_article_behaviour(
        Inputs(spark, folder).read("user_action"), read_time_as_text=True
    )


def reading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap, reporting actions and clicks per session."""
    return sessions.sessionize(behaviour_rows(spark, folder))


def daily_behaviour_update(spark: SparkSession, folder: str) -> DataFrame:
    """Merge one day's log into the behaviour table built from earlier days."""
    warehouse = Warehouse.temporary(spark)
    store_log_and_earlier_days(Inputs(spark, folder), warehouse, MERGE_DAY)
    jobs.merge_day(warehouse, MERGE_DAY)
    return warehouse[tables.BEHAVIOUR].read()


def label_weights_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time-decayed interest weights from the latest action per user and topic."""
    return interests.latest_label_weights(
        *_behaviour_and_profiles(spark, folder), AS_OF
    )


def label_weights_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time-decayed interest weights per user and topic, summed over articles."""
    return interests.total_label_weights(*_behaviour_and_profiles(spark, folder), AS_OF)


def user_basic_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered user's gender and age."""
    return interests.basic_info(
        Inputs(spark, folder).read("user_profile"), AS_OF.date()
    )


def user_profile_update(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled user profile job and return the profile store as one row per user and entry."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: store_log_and_earlier_days(inputs, warehouse, PROFILE_DAY),
        lambda: _store_profiles(inputs, warehouse),
    )
    jobs.update_profiles(inputs.read("user_profile"), warehouse, PROFILE_DAY, AS_OF)
    return interests.profile_entries(
        warehouse[tables.USER_LABELS].read(), warehouse[tables.USER_INFO].read()
    )
