"""Orchestration of the offline jobs as a single restartable cycle."""

from datetime import datetime

from pyspark.sql import DataFrame

from feedloom.functions.times import last_full_hour, to_epoch_millis
from feedloom.operators.articles import tokenize
from feedloom.operators.collaborative import NUM_BLOCKS
from feedloom.plans import articles, recall, similarity, users
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.scratch import scratch_scope
from feedloom.sources.warehouse import COMMITS_BEFORE_COMPACTING, Warehouse


def run_cycle(
    inputs: Inputs,
    word_vectors: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    tokenizer: articles.Tokenizer = tokenize,
    als_blocks: int = NUM_BLOCKS,
) -> list[str]:
    """Run the article, similarity, user and recall jobs, and return the names of those that ran.

    Each job reads the output of its upstream jobs. Completed jobs get a marker keyed by run time
    and are skipped on restart; an interrupted job is safe to retry. The user job processes the date
    of the last full hour, with the end of that hour as its as-of time. Finally, the tables that the
    streams read in every micro-batch are compacted if they exceed the commit threshold.
    """
    start, end = last_full_hour(run_time)
    articles_df = inputs.read("news_article_basic")
    jobs = {
        "articles": lambda: articles.update_last_hour(
            inputs, warehouse, run_time, tokenizer
        ),
        "similar": lambda: similarity.update_last_hour(
            word_vectors, warehouse, run_time
        ),
        "users": lambda: users.update_profiles(
            inputs.read("user_profile"), warehouse, start.date(), end
        ),
        "recall": lambda: recall.update_recall(
            articles_df, warehouse, run_time, blocks=als_blocks
        ),
    }
    executed_jobs = []
    for name, job in jobs.items():
        marker = f"cycle-{to_epoch_millis(run_time)}-{name}"
        if not warehouse.is_finished(marker):
            with scratch_scope():
                job()
            warehouse.mark_finished(marker)
            executed_jobs.append(name)
    for spec in (tables.LIST_STORE, tables.ARTICLE_SIMILAR):
        warehouse[spec].compact(COMMITS_BEFORE_COMPACTING)
    return executed_jobs
