"""Ranking queries: features, samples, click models and ranked candidates."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import features, ranking
from feedloom.operators.click_model import LinearModel
from feedloom.operators.profiles import article_vectors
from feedloom.plans.stores import import_tables
from feedloom.queries.lists import recall_minus_history
from feedloom.queries.parameters import FIXED_MODEL
from feedloom.queries.shared import (
    build_all_samples,
    corpus_profiles,
    read_feature_stores,
    labelled_behaviour,
    materialize_tokens,
    run_online_training,
)
from feedloom.queries.users import label_weights_latest
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.scratch import materialize
from feedloom.sources.warehouse import Warehouse


def _compact_samples(inputs: Inputs) -> DataFrame:
    return features.with_feature_groups(
        labelled_behaviour(inputs), *read_feature_stores(inputs)
    )


def ctr_candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 121 features of each unserved candidate."""
    return features.with_features(
        recall_minus_history(spark, folder), *read_feature_stores(Inputs(spark, folder))
    )


def ctr_feature_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's channel and the sums and means of its three feature groups."""
    return _compact_samples(Inputs(spark, folder)).drop(
        "channel_id", "sample_day", "held_out"
    )
