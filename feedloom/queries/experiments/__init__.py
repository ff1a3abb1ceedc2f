"""A/B experiment queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import experiments
from feedloom.queries.users import behaviour_rows
from feedloom.sources.inputs import Inputs


def ab_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered user's hash bucket and experiment arm."""
    users = Inputs(spark, folder).read("user_profile")
    user_id = F.col("user_id")
    return users.select(
        user_id,
        experiments.hash_bucket(user_id).alias("bucket"),
        experiments.assign_arm(user_id).alias("algo"),
    )


def ab_click_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report reach, clicks, collects (bookmarks) and shares per day and arm."""
    return experiments.click_report(behaviour_rows(spark, folder))


def ab_click_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each arm's click-through rate differs significantly from the control (first) arm's."""
    return experiments.click_significance(behaviour_rows(spark, folder))


def ab_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct user and article counts per arm and channel."""
    return experiments.reach(behaviour_rows(spark, folder))
