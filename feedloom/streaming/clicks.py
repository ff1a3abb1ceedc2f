"""Streaming jobs that ingest, upsert and deduplicate events from the click topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.behaviour import (
    get_rejected_rows,
    aggregate_user_article_behaviour,
)
from feedloom.operators.messages import parse_click_events
from feedloom.operators.skew import NUM_SALTS
from feedloom.plans.stores import ingest_events
from feedloom.sources import tables
from feedloom.sources.topics import CLICK_TOPIC
from feedloom.sources.warehouse import Warehouse
from feedloom.streaming.runner import BATCH_SECONDS, start_stream


def collect_log(
    messages: DataFrame, warehouse: Warehouse, interval: int | None = BATCH_SECONDS
) -> StreamingQuery:
    """Ingest click messages into the log, partitioned by arrival date. Malformed JSON is quarantined."""

    def ingest_batch(events_df: DataFrame, label: str) -> None:
        ingest_events(events_df, warehouse, label)

    return start_stream(
        "click_log",
        parse_click_events(messages),
        ingest_batch,
        warehouse,
        interval,
        by=["dt"],
    )


def upsert_behaviour(
    messages: DataFrame, warehouse: Warehouse, interval: int | None = BATCH_SECONDS
) -> StreamingQuery:
    """Upsert valid events into the behaviour table and quarantine invalid ones.

    Each batch writes only its own user-article pairs. Conflicts resolve to the max, so events can be arbitrarily late.
    """

    def upsert_batch(events_df: DataFrame, label: str) -> None:
        warehouse[tables.REJECTED_EVENTS].append(get_rejected_rows(events_df), label)
        warehouse[tables.BEHAVIOUR].append(
            aggregate_user_article_behaviour(events_df), label
        )

    return start_stream(
        "behaviour", parse_click_events(messages), upsert_batch, warehouse, interval
    )


def deduplicate(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: int | None = BATCH_SECONDS,
    horizon: str | None = None,
) -> StreamingQuery:
    """Deduplicate click messages by payload.

    The state store holds digests rather than payloads. State never expires unless `horizon`
    (e.g. "7 days") sets a watermark delay bounding how far apart duplicates can arrive. A first pass
    deduplicates on a salted key so that a hot payload doesn't end up in a single task.
    """
    clicks_df = messages.filter(
        (F.col("topic") == CLICK_TOPIC) & F.col("payload").isNotNull()
    ).withColumns(
        {
            "digest": F.unhex(F.sha2("payload", 256)),
            "salt": F.pmod(F.hash("message_id"), NUM_SALTS),
        }
    )
    if horizon:
        clicks_df = clicks_df.withColumn(
            "seen_at", F.col("arrived_at").cast("timestamp")
        ).withWatermark("seen_at", horizon)
    for key_cols in (["digest", "salt"], ["digest"]):
        clicks_df = (
            clicks_df.dropDuplicatesWithinWatermark(key_cols)
            if horizon
            else clicks_df.dropDuplicates(key_cols)
        )
    return start_stream(
        "unique_clicks",
        clicks_df,
        warehouse[tables.UNIQUE_CLICKS].append,
        warehouse,
        interval,
    )
