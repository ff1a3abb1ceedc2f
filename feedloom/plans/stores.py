"""Table maintenance: imports and bulk updates to the list store."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import date_literal
from feedloom.operators import feed, lists, messages
from feedloom.session import run_concurrently
from feedloom.sources import files, tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.log import ActionLog
from feedloom.sources.scratch import materialize
from feedloom.sources.warehouse import TableSpec, Warehouse

# Warehouse tables that are seeded from the source table of the same name.
IMPORTED_TABLES = (
    tables.LIST_STORE,
    tables.ARTICLE_SIMILAR,
    tables.WORD_VECTORS,
    tables.USER_FEATURES,
    tables.ARTICLE_FEATURES,
)
# Logs spanning up to this many days are scanned once per date. Longer logs are first staged, partitioned by date.
DAYS_SCANNED_APART = 31


def import_tables(inputs: Inputs, warehouse: Warehouse, *specs: TableSpec) -> None:
    """Idempotently copy source tables into the warehouse. Jobs never write to the sources."""
    import_tasks = (
        partial(warehouse[spec].append, inputs.read(spec.name), "import")
        for spec in specs
    )
    run_concurrently(warehouse.spark, *import_tasks)


def import_log(inputs: Inputs, warehouse: Warehouse) -> None:
    """Copy the source log into the warehouse's date partitions, importing each date only once."""
    log = inputs.read("user_action")
    needs_staging = log.select("dt").distinct().count() > DAYS_SCANNED_APART
    ActionLog(warehouse).append(
        materialize(log, by=["dt"]) if needs_staging else log, "import"
    )


def ingest_events(events: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Append decoded click events to the log, and quarantine messages that are not JSON objects."""
    run_concurrently(
        warehouse.spark,
        lambda: ActionLog(warehouse).append(events.filter("parsed"), label),
        lambda: warehouse[tables.UNPARSED_MESSAGES].append(
            events.filter(~F.col("parsed")), label
        ),
    )


def import_json_days(raw_log: str, days: Iterable[date], warehouse: Warehouse) -> None:
    """Import click events for `days` into the log, each date only once. Empty dates are skipped.

    The raw log has one directory of JSON Lines files per date, named `2024-01-31` or `dt=2024-01-31`.
    Blank lines are ignored, and other lines that are not JSON objects are quarantined.
    """
    spark = warehouse.spark

    def import_day(day: date) -> None:
        partition_paths = [
            path
            for path in (f"{raw_log}/{day}", f"{raw_log}/dt={day}")
            if files.exists(spark, path)
        ]
        if partition_paths:
            lines = spark.read.text(partition_paths, recursiveFileLookup=True).filter(
                F.col("value").rlike(r"\S")
            )
            payloads = lines.select(
                F.col("value").alias("payload"), date_literal(day).alias("dt")
            )
            if not (events := materialize(messages.decode_clicks(payloads))).isEmpty():
                ingest_events(events, warehouse, f"json-{day}")

    run_concurrently(spark, *(partial(import_day, day) for day in set(days)))


def upsert_exposures(topic_messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert client-reported exposures into the served history, and return the upserted rows."""
    return warehouse[tables.LIST_STORE].append(
        lists.exposures_to_versions(messages.parse_click_events(topic_messages))
    )


def clear_consumed_recall(requests: DataFrame, warehouse: Warehouse) -> None:
    """Rewrite the list store to delete the recall lists of the feeds that these requests refresh."""

    def drop_consumed_lists(store: DataFrame) -> DataFrame:
        refresh_requests = feed.filter_by_mode(
            feed.with_mode(feed.valid_requests(requests), store), feed.REFRESH
        )
        return lists.drop_lists(store, refresh_requests, lists.RECALL_KINDS)

    warehouse[tables.LIST_STORE].rewrite(drop_consumed_lists)
