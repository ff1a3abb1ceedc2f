"""User jobs: merge daily action log partitions and refresh the user profiles."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import behaviour, interests
from feedloom.session import run_concurrently
from feedloom.sources import tables
from feedloom.sources.log import ActionLog
from feedloom.sources.warehouse import COMMITS_BEFORE_COMPACTING, Warehouse


def rebuild_behaviour(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the behaviour table with user-article aggregates of `log`."""
    return warehouse[tables.BEHAVIOUR].replace(
        behaviour.aggregate_user_article_behaviour(log)
    )


def audit_log(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with the log's invalid rows, and return daily audit counts."""
    return behaviour.audit(
        log,
        warehouse[tables.REJECTED_ACTIONS].replace(behaviour.get_rejected_rows(log)),
    )


def merge_day(warehouse: Warehouse, day: date, max_commits: int = 1) -> bool:
    """Merge one day's log into the behaviour table. Return False without writing if the log is empty.

    Only that day's partition is read, and the job is safe to rerun while events are still arriving.
    It writes only that day's user-article pairs, and compacts the table once it has more than `max_commits`
    commits or more pending changes than readers can apply without a shuffle.
    """
    log = ActionLog(warehouse).day(day).read()
    if log.isEmpty():
        return False
    quarantine_table = warehouse[tables.REJECTED_ACTIONS]
    rejected_df = behaviour.get_rejected_rows(log.drop("message_id"))
    if quarantine_table.exists():
        rejected_df = rejected_df.exceptAll(
            quarantine_table.read().filter(F.col("dt") == day)
        )
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_table.append(rejected_df),
        lambda: warehouse[tables.BEHAVIOUR].append(
            behaviour.aggregate_user_article_behaviour(log)
        ),
    )
    behaviour_table = warehouse[tables.BEHAVIOUR]
    behaviour_table.compact(1 if behaviour_table.has_many_changes() else max_commits)
    return True


def update_profiles(
    users: DataFrame, warehouse: Warehouse, day: date, as_of: datetime
) -> None:
    """Merge the day's log, then upsert topic weights, gender and age. No-op if the log is empty."""
    if not merge_day(warehouse, day, COMMITS_BEFORE_COMPACTING):
        return
    label_weights = interests.latest_label_weights(
        warehouse[tables.BEHAVIOUR].read(),
        warehouse[tables.ARTICLE_PROFILE].read(),
        as_of,
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[tables.USER_LABELS].merge(label_weights),
        lambda: warehouse[tables.USER_INFO].merge(
            interests.basic_info(users, as_of.date())
        ),
    )
