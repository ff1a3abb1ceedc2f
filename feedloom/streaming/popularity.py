"""Streaming jobs that maintain the hot and new articles for each channel."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators import popularity
from feedloom.operators.messages import parse_announcements, parse_click_events
from feedloom.sources import tables
from feedloom.sources.warehouse import COMMITS_BEFORE_COMPACTING, Table, Warehouse
from feedloom.streaming.runner import BATCH_SECONDS, start_stream


def track_hot(
    messages: DataFrame, warehouse: Warehouse, interval: int | None = BATCH_SECONDS
) -> StreamingQuery:
    """Maintain running scores in the state store and upsert the rows updated by each batch."""
    scores_df = popularity.hot_scores(parse_click_events(messages))
    return start_stream(
        "hot",
        scores_df,
        partial(_upsert, warehouse[tables.HOT_SCORES]),
        warehouse,
        interval,
        "update",
    )


def track_new(
    messages: DataFrame, warehouse: Warehouse, interval: int | None = BATCH_SECONDS
) -> StreamingQuery:
    """Track each article's latest announcement in the state store and upsert the rows updated by each batch."""
    latest_df = popularity.latest_announcements(parse_announcements(messages))
    return start_stream(
        "new",
        latest_df,
        partial(_upsert, warehouse[tables.NEW_ARTICLES]),
        warehouse,
        interval,
        "update",
    )


def track_hourly_hot(
    messages: DataFrame, warehouse: Warehouse, interval: int | None = BATCH_SECONDS
) -> StreamingQuery:
    """Aggregate hourly counts by event time, including arbitrarily late events.

    A watermark would drop late events, and without one the state would grow unbounded. The stream
    is therefore stateless: each batch appends partial counts, which the table sums.
    """

    def append_counts(batch_df: DataFrame, label: str) -> None:
        warehouse[tables.HOURLY_HOT_SCORES].append(
            popularity.hourly_hot_scores(batch_df), label
        )

    events_df = parse_click_events(messages).select(
        "action_time", "channel_id", "param"
    )
    return start_stream("hourly_hot", events_df, append_counts, warehouse, interval)


def _upsert(table: Table, rows: DataFrame, label: str) -> None:
    table.append(rows, label)
    table.compact(beyond=COMMITS_BEFORE_COMPACTING)
