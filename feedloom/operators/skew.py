"""Joins, top-k selection and running aggregates that stay parallel under data skew.

A guest account, a front-page story or the largest channel can each make up a third of a table. A plain
window or join on such a hot key would send all of its rows to one task; these helpers avoid that.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.sources.scratch import materialize

# Number of salt buckets a group is split into before its limit is applied.
NUM_SALTS = 256
# A key with more rows than this is hot.
HOT_ROWS = 10_000
# Maximum number of keys pushed down to a scan as a filter.
PUSHED_KEYS = 10_000


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits skewed
    partitions, but only when the join shares its shuffles with no upstream or downstream operator.
    An extra join key, specific to this table, guarantees that.
    """
    if any(df.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    routing_key = F.hash(F.lit(",".join(table.columns)), *keys)
    joined = df.withColumn("_route", routing_key).join(
        table.withColumn("_route", routing_key), [*keys, "_route"], how
    )
    return joined.drop("_route")


def make_key_filter(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters large tables to the bigint keys of a small `df`, such as a micro-batch.

    The keys are pushed down to the scan, which skips most of a table clustered by that key.
    Falls back to a semi join when there are too many keys to push down.
    """
    keys = df.select(key).dropna().distinct()
    key_values = keys.limit(PUSHED_KEYS + 1).toArrow()[key].to_pylist()
    if len(key_values) > PUSHED_KEYS:
        return lambda table: lookup_join(table, keys, [key], "left_semi").select(
            table.columns
        )
    return lambda table: table.filter(
        f"{key} IN ({', '.join(f'{value}L' for value in key_values) or 'NULL'})"
    )


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Split a materialized DataFrame into rows whose key fits in one task, followed by hot-key rows, if any."""
    hot_keys = materialize(df.groupBy(*keys).count().filter(F.col("count") > HOT_ROWS))
    return (
        [df]
        if hot_keys.isEmpty()
        else [
            lookup_join(df, hot_keys, keys, how) for how in ("left_anti", "left_semi")
        ]
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first k rows of each group, with a 1-based `rank`.

    Spark limits each input partition to k rows per group before the shuffle. If k is too large for
    that optimization, row numbers are computed in slices instead.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_row_number(df, keys, order, "rank")
    else:
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def collect_smallest_distinct(
    df: DataFrame, keys: Sequence[str], item: Column, limit_col: str
) -> DataFrame:
    """Collect each group's smallest distinct values of `item` into an ascending `items` array.

    `limit_col` holds the number of values to keep per group; null means all. Groups are salted and
    limited per bucket first, so a task collects at most `NUM_SALTS` times the limit for a group.
    """
    limit = F.least(F.col(limit_col), F.lit(2**31 - 1)).cast("int")
    items = df.select(*keys, limit.alias("_wanted"), item.alias("_item"))
    salted_window = Window.partitionBy(
        *keys, F.pmod(F.hash("_item"), NUM_SALTS)
    ).orderBy("_item")
    limited = items.withColumn("_place", F.dense_rank().over(salted_window)).filter(
        "_place <= _wanted"
    )
    collected = limited.groupBy(*keys, "_wanted").agg(
        F.sort_array(F.collect_set("_item")).alias("items")
    )
    return collected.select(*keys, F.slice("items", 1, F.col("_wanted")).alias("items"))


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_type: Literal["sum", "min", "max"],
    value: Column,
    name: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add column `name` with the sum, min or max of `value` over the preceding rows of the same group.

    The ordered rows are split into slices. Each slice's window result is combined with the aggregate
    of the preceding slices, so a task holds one slice or one row per slice, never a whole group.

    `slice_by` must be non-decreasing in `order`, with a bounded number of a group's rows per value. If
    omitted, Spark's sampled range partitioning is used, which costs a write. Keys must not be null.
    """
    agg_func = {"sum": F.sum, "min": F.min, "max": F.max}[agg_type]
    if slice_by is None:
        partitioned = df.repartitionByRange(*keys, *order)
        sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    else:
        sliced = df.withColumn("_slice", slice_by)

    def preceding_window(partition_by: Sequence[str], order_by: Sequence[Column | str]):
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_keys = [*keys, "_slice"]
    prefix_aggregates = (
        sliced.groupBy(*slice_keys)
        .agg(agg_func(value).alias("_own"))
        .select(
            *slice_keys,
            agg_func("_own").over(preceding_window(keys, ["_slice"])).alias("_carried"),
        )
    )
    joined = sliced.withColumn(
        "_near", agg_func(value).over(preceding_window(slice_keys, order))
    ).join(prefix_aggregates, slice_keys)
    if agg_type == "sum":
        result = F.zeroifnull("_carried") + F.zeroifnull("_near")
    else:
        result = (F.least if agg_type == "min" else F.greatest)("_carried", "_near")
    return joined.select(*df.columns, result.alias(name))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group, however large the group is."""
    counted = with_preceding_aggregate(df, keys, order, "sum", F.lit(1), name, slice_by)
    return counted.withColumn(name, F.col(name) + 1)
