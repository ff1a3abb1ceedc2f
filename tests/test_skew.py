"""Tests that the skew helpers match standard windows and joins while spreading hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedloom.operators import skew
from tests.support import configured, make_df, collect_sorted_rows

# AQE would otherwise coalesce small data into one partition, leaving aggregation across slices untested.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark, num_rows):
    """Return a DataFrame in which a third of the rows have key 0."""
    ids_df = spark.range(0, num_rows, 1, 8)
    return ids_df.selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) % 99999 AS value"
    )


@pytest.mark.parametrize("how", ["sum", "min", "max"])
@pytest.mark.parametrize("given_slices", [False, True])
def test_preceding_aggregate_matches_window_function(spark, how, given_slices):
    df = make_skewed_df(spark, 3000)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_agg = getattr(F, how)("value").over(preceding_window)
    with configured(spark, NO_COALESCE_CONF):
        slice_by = -F.floor(F.col("id") / 100) if given_slices else None
        actual = collect_sorted_rows(
            skew.with_preceding_aggregate(
                df, ["key"], [F.desc("id")], how, F.col("value"), "before", slice_by
            )
        )
    assert actual == collect_sorted_rows(
        df.withColumn(
            "before", F.zeroifnull(window_agg) if how == "sum" else window_agg
        )
    )


def test_row_number_is_global_without_partition_key(spark):
    with configured(spark, NO_COALESCE_CONF):
        numbered = collect_sorted_rows(
            skew.with_row_number(make_skewed_df(spark, 3000), [], ["value", "id"], "n"),
            "value",
            "id",
            "n",
        )
    assert [number for _, _, number in numbered] == list(range(1, 3001))


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_window_function(spark, k):
    df = make_skewed_df(spark, 6000)
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert collect_sorted_rows(
        skew.top_k(df, ["key"], ["value", "id"], k)
    ) == collect_sorted_rows(ranked_df.where(F.col("rank") <= k))


def test_collect_smallest_distinct_applies_per_group_limit(spark):
    limits = {"few": 3, "all": None, "none": 0, "huge": 2**40}
    records = [
        (key, limit, item % 1000)
        for key, limit in limits.items()
        for item in range(2000, 0, -1)
    ]
    result_df = skew.collect_smallest_distinct(
        make_df(spark, records, "key string, n bigint, item int"),
        ["key"],
        F.col("item"),
        "n",
    )
    assert collect_sorted_rows(result_df) == [
        ("all", list(range(1000))),
        ("few", [0, 1, 2]),
        ("huge", list(range(1000))),
    ]


def test_lookup_join_splits_hot_key_when_chained_with_aggregations_and_joins(spark):
    df = make_skewed_df(spark, 90_000)
    with configured(spark, SKEW_JOIN_CONF):
        first_join_df = skew.lookup_join(df, df.groupBy("key").count(), ["key"], "left")
        first_join_df = first_join_df.withColumn("one", F.spark_partition_id())
        second_join_df = skew.lookup_join(
            first_join_df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
        )
        result_pdf = second_join_df.withColumn("two", F.spark_partition_id()).toPandas()
    assert len(result_pdf) == 90_000
    assert (
        max(
            result_pdf[partition_col].value_counts().max()
            for partition_col in ("one", "two")
        )
        < 9_000
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew.lookup_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )
