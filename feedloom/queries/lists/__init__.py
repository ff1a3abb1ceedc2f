"""Queries that read and update the versioned list store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import lists, recall
from feedloom.plans import stores as jobs
from feedloom.queries.parameters import VERSION_CUTOFF
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.warehouse import Warehouse


def store_latest_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each list as article IDs."""
    return lists.latest_versions(Inputs(spark, folder).read("list_store"))


def store_versions_before(spark: SparkSession, folder: str) -> DataFrame:
    """Return all list versions before the cutoff timestamp, ranked newest first."""
    return lists.versions_before(
        Inputs(spark, folder).read("list_store"), VERSION_CUTOFF
    )


def store_put_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert client-reported exposures, and return the full served history."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    jobs.import_tables(inputs, warehouse, tables.LIST_STORE)
    join_keys = [*lists.FEED_KEY, "version_ts"]
    upserted_df = jobs.upsert_exposures(
        inputs.read("topic_messages"), warehouse
    ).select(*join_keys, F.lit(True).alias("put"))
    history = lists.filter_by_kind(
        warehouse[tables.LIST_STORE].read(), lists.SERVED_HISTORY
    )
    is_upserted = F.isnotnull("put").alias("written")
    return history.join(upserted_df, join_keys, "left").select(
        *join_keys, lists.article_ids(lists.raw_list_content(history)), is_upserted
    )


def store_delete_consumed(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the recall lists of refreshed feeds, and count the remaining versions."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    jobs.import_tables(inputs, warehouse, tables.LIST_STORE)
    jobs.clear_consumed_recall(inputs.read("serve_requests"), warehouse)
    return lists.version_counts(warehouse[tables.LIST_STORE].read())


def recall_union_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated union of all versions of each recall list."""
    return lists.union_of_versions(
        Inputs(spark, folder).read("list_store"), *lists.RECALL_KINDS
    )


def recall_minus_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored personalized candidates that have not been served yet."""
    return recall.unserved_candidates(Inputs(spark, folder).read("list_store"))
