"""Processing windows for the hourly jobs, as DataFrames with an `hour_start` column."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import HOUR, truncate_to_hour, timestamp_literal
from feedloom.operators.articles import filter_reviewed_between
from feedloom.sources.warehouse import Table


def hours_between(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Return one row per full hour from `start` to `end`."""
    offsets = spark.range(max((end - start) // HOUR, 0), numPartitions=1)
    return offsets.select(
        (
            timestamp_literal(start) + F.make_dt_interval(hours=F.col("id").cast("int"))
        ).alias("hour_start")
    )


def unfinished_hours(
    progress_table: Table, start: datetime, end: datetime
) -> DataFrame:
    """Return the full hours from `start` to `end` that are not yet recorded in `progress_table`."""
    return hours_between(progress_table.spark, start, end).join(
        progress_table.read(), "hour_start", "left_anti"
    )


def with_review_hour(articles: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to articles reviewed from `start` to `end`, and add the review hour as `hour_start`."""
    return filter_reviewed_between(articles, start, end).withColumn(
        "hour_start", truncate_to_hour(F.col("review_time"))
    )
