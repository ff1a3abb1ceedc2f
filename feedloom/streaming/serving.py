"""Streaming job that serves feed and similar-article requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.candidates import Recommender
from feedloom.plans.serving import current_recommender, serve_requests
from feedloom.sources.warehouse import Warehouse
from feedloom.streaming.runner import BATCH_SECONDS, start_stream


def run_service(
    requests_df: DataFrame,
    warehouse: Warehouse,
    interval: int | None = BATCH_SECONDS,
    recommender_factory: Callable[[Warehouse], Recommender] = current_recommender,
) -> StreamingQuery:
    """Serve or reject each request exactly once, processing feed requests in order.

    Batches must arrive in order, but rows within a batch can be unordered. Histories and queues are
    kept in the list store rather than Spark's state store because the recall jobs share them.
    `recommender_factory` is called for each batch to pick up new models and lists.
    """

    def serve_batch(batch_df: DataFrame, label: str) -> None:
        serve_requests(batch_df, recommender_factory(warehouse), warehouse, label)

    return start_stream("feeds", requests_df, serve_batch, warehouse, interval)
