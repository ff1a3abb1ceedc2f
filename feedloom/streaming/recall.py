"""Streaming job that generates recall candidates from positive user interactions within a minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.times import epoch_millis
from feedloom.operators import lists, recall
from feedloom.operators.messages import parse_click_events
from feedloom.operators.skew import make_key_filter
from feedloom.sources import tables
from feedloom.sources.warehouse import Warehouse
from feedloom.streaming.runner import BATCH_SECONDS, start_stream


def recall_online(
    messages: DataFrame, warehouse: Warehouse, interval: int | None = BATCH_SECONDS
) -> StreamingQuery:
    """Recall the nearest neighbours of each clicked, collected or shared article, excluding those already recalled.

    The similarity and history tables are reloaded for each batch to pick up writes from earlier
    batches and scheduled jobs. The scans are filtered to the batch's articles and users.
    """

    def recall_batch(batch_df: DataFrame, label: str) -> None:
        version_ts = batch_df.agg(epoch_millis(F.max("arrived_at"))).first()[0]
        if version_ts is None:
            return
        similar_df = (
            warehouse[tables.ARTICLE_SIMILAR]
            .read()
            .transform(make_key_filter(batch_df, "article_id"))
        )
        candidates_df = recall.neighbour_candidates(
            batch_df.drop("arrived_at").distinct(), similar_df, recall.ONLINE_NEIGHBOURS
        )
        store_df = (
            warehouse[tables.LIST_STORE]
            .read()
            .transform(make_key_filter(batch_df, "user_id"))
        )
        new_df = recall.exclude_recalled(candidates_df, store_df)
        warehouse[tables.LIST_STORE].append(
            recall.build_recall_versions(new_df, lists.ONLINE, version_ts, store_df),
            label,
        )

    likes_df = recall.liked_articles(parse_click_events(messages))
    return start_stream("online_recall", likes_df, recall_batch, warehouse, interval)
