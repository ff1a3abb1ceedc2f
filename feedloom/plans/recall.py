"""Recall (candidate generation) jobs, which write new candidates per user and channel.

Each job writes its lists and their recall history entries in one atomic commit, so a failure cannot
leave them inconsistent. A retry with the same run time detects the commit and appends nothing.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import timestamp_literal, to_epoch_millis
from feedloom.operators import lists, recall
from feedloom.operators.collaborative import (
    NUM_BLOCKS,
    CANDIDATES_PER_USER,
    fit_als,
    build_id_index,
)
from feedloom.operators.metrics import click_metrics
from feedloom.session import create_local_df
from feedloom.sources import tables
from feedloom.sources.scratch import materialize
from feedloom.sources.warehouse import Warehouse


def save_id_index(behaviour: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the mapping between IDs and the dense indices used for matrix factorization."""
    return warehouse[tables.ID_INDEX].replace(build_id_index(behaviour))


def store_candidates(
    candidates: DataFrame, kind: str, version_ts: int, warehouse: Warehouse, label: str
) -> DataFrame:
    """Append new candidates as lists of `kind` and as recall history. Return the lists of `kind`."""
    list_table = warehouse[tables.LIST_STORE]
    return lists.filter_by_kind(
        list_table.append(
            recall.build_recall_versions(
                candidates, kind, version_ts, list_table.read()
            ),
            label,
        ),
        kind,
    )


def update_als_recall(
    articles: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    top_k: int = CANDIDATES_PER_USER,
    blocks: int = NUM_BLOCKS,
) -> DataFrame:
    """Recall each user's top articles with ALS collaborative filtering, and return the scored candidates."""
    version_ts = to_epoch_millis(run_time)
    label = f"als-{version_ts}"
    candidates_table = warehouse[tables.ALS_CANDIDATES]
    if not candidates_table.has(label):
        behaviour = warehouse[tables.BEHAVIOUR].read()
        recommendations = fit_als(
            behaviour, save_id_index(behaviour, warehouse), blocks
        ).best_articles(top_k)
        # Top articles overlap heavily across users, so this subset can be broadcast even when the full table can't.
        recommended_articles = articles.join(
            recommendations.select("article_id").distinct(), "article_id", "left_semi"
        )
        candidates = recall.in_article_channel(
            recommendations,
            materialize(recommended_articles.select("article_id", "channel_id")),
        )
        candidates_table.replace(
            recall.exclude_recalled(candidates, warehouse[tables.LIST_STORE].read()),
            label,
        )
    store_candidates(candidates_table.read(), lists.ALS, version_ts, warehouse, label)
    return candidates_table.read()


def update_content_recall(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Recall the nearest neighbours of every clicked article, and return the new list versions."""
    version_ts = to_epoch_millis(run_time)
    candidates = recall.content_candidates(
        warehouse[tables.BEHAVIOUR].read(), warehouse[tables.ARTICLE_SIMILAR].read()
    )
    new_candidates = recall.exclude_recalled(
        candidates, warehouse[tables.LIST_STORE].read()
    )
    return store_candidates(
        new_candidates, lists.CONTENT, version_ts, warehouse, f"content-{version_ts}"
    )


def update_recall(
    articles: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    top_k: int = CANDIDATES_PER_USER,
    blocks: int = NUM_BLOCKS,
) -> DataFrame:
    """Run ALS recall, then content-based recall against the updated recall history."""
    als_candidates = update_als_recall(articles, warehouse, run_time, top_k, blocks)
    content_candidates = lists.explode_articles(
        update_content_recall(warehouse, run_time), lists.CONTENT
    )
    return als_candidates.select(
        *recall.CANDIDATE_KEY, F.lit(lists.ALS).alias("list_kind"), "score"
    ).unionByName(content_candidates.drop("version_ts"), allowMissingColumns=True)


def evaluate_als(
    warehouse: Warehouse, holdout_start: datetime, blocks: int = NUM_BLOCKS
) -> DataFrame:
    """Evaluate ALS on a time-based train/test split, save the AUC and return the scored rows."""
    behaviour = warehouse[tables.BEHAVIOUR].read()
    is_train = F.col("action_time") < timestamp_literal(holdout_start)
    test_df = behaviour.filter(~is_train).select(
        "user_id", "article_id", F.col("clicked").cast("int").alias("label")
    )
    predictions = materialize(
        fit_als(behaviour.filter(is_train), blocks=blocks).predict(test_df)
    )
    scored_df = predictions.filter(F.col("score").isNotNull())

    metrics = click_metrics(scored_df.withColumnRenamed("score", "margin"), []).first()
    num_scored = metrics["samples"] or 0
    summary = {
        "scored": num_scored,
        "unscored": predictions.count() - num_scored,
        "auc": metrics["auc"],
    }
    warehouse[tables.ALS_METRICS].replace(
        create_local_df(warehouse.spark, [summary], tables.ALS_METRICS.schema)
    )
    return scored_df
