"""Run streaming queries that write micro-batches to the warehouse with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.sources.scratch import materialize, scratch_scope
from feedloom.sources.warehouse import Warehouse

BATCH_SECONDS = 60


def start_stream(
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    warehouse: Warehouse,
    interval: int | None,
    output_mode: str = "append",
    by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that triggers every `interval` seconds, or processes the available data and stops if None.

    Spark replays an incomplete batch from the checkpoint with the same rows. `write_batch` receives
    them with a label that is stable across retries, which makes labelled writes idempotent. Filters
    on the `by` columns read only the matching partitions of the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, which keeps labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            # Materialize the batch once, which commits its state even if every write is skipped.
            write_batch(
                materialize(batch_df, warehouse.spark, by),
                f"{name}-{query_id[:8]}-{batch_id}",
            )

    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval} seconds"}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint_folder(name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
