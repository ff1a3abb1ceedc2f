"""Queries for word embeddings, article vectors and nearest neighbours."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import last_full_hour
from feedloom.functions.vectors import is_vector
from feedloom.operators import profiles
from feedloom.operators.centroids import compute_centroids
from feedloom.plans import articles as article_jobs
from feedloom.plans.stores import import_tables
from feedloom.queries.parameters import OUTAGE_END, OUTAGE_START, RUN_TIME
from feedloom.queries.shared import (
    corpus_profiles,
    store_earlier_articles,
    materialize_tokens,
)
from feedloom.session import run_concurrently
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.scratch import materialize
from feedloom.sources.warehouse import Warehouse

EMBEDDING_SIZE = 64


def _build_article_vectors(inputs: Inputs) -> DataFrame:
    return materialize(
        profiles.article_vectors(
            corpus_profiles(materialize_tokens(inputs)), inputs.read("word_vectors")
        )
    )


def _warehouse_as_of(inputs: Inputs, cutoff: datetime) -> Warehouse:
    """Create a warehouse with the stored similarity pairs, plus the articles and vectors from before `cutoff`."""
    warehouse = Warehouse.temporary(inputs.spark)
    run_concurrently(
        inputs.spark,
        lambda: store_earlier_articles(inputs, warehouse, cutoff),
        lambda: import_tables(inputs, warehouse, tables.ARTICLE_SIMILAR),
    )
    return warehouse


def _read_embeddings(inputs: Inputs) -> DataFrame:
    valid_df = inputs.read("embeddings").filter(
        F.col("label").isNotNull() & is_vector(F.col("embedding"), EMBEDDING_SIZE)
    )
    return valid_df.selectExpr(
        "label::bigint AS group", "vec_id AS id", "embedding::array<double> AS vector"
    )


def embedding_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean embedding for each label."""
    centroids = compute_centroids(
        _read_embeddings(Inputs(spark, folder)), ["group"], "vector", EMBEDDING_SIZE
    )
    return centroids.selectExpr("group::int AS label", "members", "centroid")
