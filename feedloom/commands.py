"""Job entry points. Each command's parameters map to its command-line options."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from feedloom.operators.articles import tokenize
from feedloom.operators.experiments import Arm
from feedloom.operators.recall import unserved_candidates
from feedloom.plans import (
    articles,
    recall,
    serving,
    similarity,
    stores,
    training,
    users,
)
from feedloom.plans.cycle import run_cycle
from feedloom.queries.catalog import discover_queries
from feedloom.sources import models, tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.log import ActionLog
from feedloom.sources.scratch import materialize
from feedloom.sources.topics import read_kafka_messages
from feedloom.sources.warehouse import Table, TableSpec, Warehouse
from feedloom.streaming import clicks, popularity
from feedloom.streaming.recall import recall_online
from feedloom.streaming.serving import run_service
from feedloom.streaming.training import train_online

TABLES = {
    spec.name: spec for spec in vars(tables).values() if isinstance(spec, TableSpec)
}
RECIPES = {
    recipe.saved_in.name: recipe
    for recipe in (training.FULL, training.GROUPED, training.WIDE_DEEP)
}
TOPIC_STREAMS = {
    "log": clicks.collect_log,
    "behaviour": clicks.upsert_behaviour,
    "unique-clicks": clicks.deduplicate,
    "hot": popularity.track_hot,
    "hourly-hot": popularity.track_hourly_hot,
    "new": popularity.track_new,
    "recall": recall_online,
}


def import_stores(inputs: Inputs, warehouse: Warehouse) -> None:
    """Run a one-time import of the action log, stores and word vectors into the warehouse."""
    stores.import_log(inputs, warehouse)
    stores.import_tables(inputs, warehouse, *stores.IMPORTED_TABLES)


def import_json_log(warehouse: Warehouse, raw_log: str, days: list[date]) -> None:
    """Ingest click events for the given days from JSON Lines directories into the action log."""
    stores.import_json_days(raw_log, days, warehouse)


def import_models(
    warehouse: Warehouse,
    tfidf: list[str] | None,
    logistic_regression: str | None,
    word2vec: list[list[str]] | None,
) -> None:
    """Import a vocabulary, click model or Word2Vec models saved by Spark ML."""
    if tfidf:
        articles.save_vocabulary(
            models.read_spark_ml_vocabulary(warehouse.spark, *tfidf), warehouse
        )
    if logistic_regression:
        models.save_model(
            warehouse[tables.CLICK_MODEL],
            models.read_spark_ml_click_model(logistic_regression),
        )
    if word2vec:
        paths = {int(channel): path for channel, path in word2vec}
        warehouse[tables.WORD_VECTORS].replace(
            models.read_spark_ml_word_vectors(warehouse.spark, paths)
        )


def build_articles(inputs: Inputs, warehouse: Warehouse, segmented: str | None) -> None:
    """Build the vocabulary, keywords and profiles for all published articles."""
    articles.rebuild_profiles(
        articles.published_articles(inputs), warehouse, _tokenizer(inputs, segmented)
    )


def update_articles(
    inputs: Inputs, warehouse: Warehouse, run_time: datetime, segmented: str | None
) -> None:
    """Build profiles for articles from the last full hour."""
    articles.update_last_hour(
        inputs, warehouse, run_time, _tokenizer(inputs, segmented)
    )


def catch_up_articles(
    inputs: Inputs,
    warehouse: Warehouse,
    since: datetime,
    run_time: datetime,
    segmented: str | None,
) -> None:
    """Backfill article profiles for all missed hours."""
    articles.catch_up(inputs, warehouse, since, run_time, _tokenizer(inputs, segmented))


def train_word_models(
    inputs: Inputs, warehouse: Warehouse, segmented: str | None
) -> None:
    """Train per-channel word vectors on the stored articles."""
    tokens = materialize(
        _tokenizer(inputs, segmented)(warehouse[tables.ARTICLE_DATA].read())
    )
    similarity.train_word_models(tokens, inputs.read("news_channel"), warehouse)


def build_similar(warehouse: Warehouse, approximate: bool) -> None:
    """Rebuild all article vectors, similar pairs and related-article lists."""
    profiles = warehouse[tables.ARTICLE_PROFILE].read()
    word_vectors = warehouse[tables.WORD_VECTORS].read()
    similarity.rebuild_vectors(profiles, word_vectors, warehouse)
    similarity.refresh_similar_pairs(warehouse, approximate)
    similarity.rebuild_related_articles(warehouse, approximate)


def update_similar(warehouse: Warehouse, run_time: datetime) -> None:
    """Add vectors and similar pairs for articles from the last full hour."""
    similarity.update_last_hour(
        warehouse[tables.WORD_VECTORS].read(), warehouse, run_time
    )


def catch_up_similar(warehouse: Warehouse, since: datetime, run_time: datetime) -> None:
    """Backfill article vectors and similar pairs for all missed hours."""
    similarity.catch_up(
        warehouse[tables.WORD_VECTORS].read(), warehouse, since, run_time
    )


def build_behaviour(warehouse: Warehouse) -> None:
    """Rebuild the behaviour and quarantine tables from the full action log."""
    log = ActionLog(warehouse).read()
    users.rebuild_behaviour(log, warehouse)
    users.audit_log(log, warehouse)


def merge_day(warehouse: Warehouse, day: date) -> None:
    """Merge one day's log into the behaviour table."""
    users.merge_day(warehouse, day)


def update_users(
    inputs: Inputs, warehouse: Warehouse, day: date, as_of: datetime
) -> None:
    """Merge one day's log, then update user profiles with topic weights, gender and age."""
    users.update_profiles(inputs.read("user_profile"), warehouse, day, as_of)


def update_recall(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    candidates: int,
    als_blocks: int,
) -> None:
    """Generate and store new collaborative filtering and content-based candidates."""
    recall.update_recall(
        inputs.read("news_article_basic"), warehouse, run_time, candidates, als_blocks
    )


def evaluate_recall(
    warehouse: Warehouse, held_out_from: datetime, als_blocks: int
) -> None:
    """Evaluate the ALS model on a holdout set of the latest behaviour."""
    recall.evaluate_als(warehouse, held_out_from, als_blocks)


def cycle(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    segmented: str | None,
    als_blocks: int,
) -> None:
    """Run the article, similarity, user and recall jobs, skipping completed jobs on restart."""
    word_vectors = warehouse[tables.WORD_VECTORS].read()
    run_cycle(
        inputs,
        word_vectors,
        warehouse,
        run_time,
        _tokenizer(inputs, segmented),
        als_blocks,
    )


def refresh_features(warehouse: Warehouse) -> None:
    """Recompute the user and article ranking features."""
    training.refresh_user_features(warehouse[tables.USER_LABELS].read(), warehouse)
    profiles = warehouse[tables.ARTICLE_PROFILE].read()
    vectors = warehouse[tables.ARTICLE_VECTOR].read()
    training.refresh_article_features(profiles, vectors, warehouse)


def build_samples(warehouse: Warehouse, held_out_from: datetime) -> None:
    """Rebuild the click samples."""
    training.rebuild_samples(warehouse, held_out_from)


def train(warehouse: Warehouse, model: str, shards: int) -> None:
    """Train, save and evaluate a click model on the stored samples."""
    recipe = RECIPES[model]
    if recipe == training.WIDE_DEEP:
        recipe = replace(recipe, fit=partial(recipe.fit, shards=shards))
    training.train_and_evaluate(recipe, warehouse)


def score_candidates(warehouse: Warehouse, ranker: str) -> None:
    """Score all unserved candidates with a saved click model."""
    candidates = unserved_candidates(warehouse[tables.LIST_STORE].read())
    features = (
        warehouse[tables.USER_FEATURES].read(),
        warehouse[tables.ARTICLE_FEATURES].read(),
    )
    training.score_candidates(candidates, *features, warehouse, ranker)


def serve(
    inputs: Inputs,
    warehouse: Warehouse,
    label: str,
    independently: bool,
    arms: Sequence[Arm],
) -> None:
    """Serve all feed and similar-article requests."""
    recommender = serving.current_recommender(warehouse, arms)
    serving.serve_requests(
        inputs.read("serve_requests"),
        recommender,
        warehouse,
        label,
        in_order=not independently,
    )


def record_shown_pages(inputs: Inputs, warehouse: Warehouse) -> None:
    """Upsert client-reported page exposures into the served history."""
    stores.upsert_exposures(inputs.read("topic_messages"), warehouse)


def clear_consumed_recall(inputs: Inputs, warehouse: Warehouse) -> None:
    """Clear the recall lists for feeds refreshed by the requests."""
    stores.clear_consumed_recall(inputs.read("serve_requests"), warehouse)


def stream_topics(
    inputs: Inputs, warehouse: Warehouse, into: str, interval: int, kafka: str | None
) -> None:
    """Run the selected streaming job on the message topics."""
    messages = (
        read_kafka_messages(inputs.spark, kafka)
        if kafka
        else inputs.stream("topic_messages")
    )
    TOPIC_STREAMS[into](messages, warehouse, interval or None).awaitTermination()


def stream_requests(
    inputs: Inputs, warehouse: Warehouse, interval: int, arms: Sequence[Arm]
) -> None:
    """Serve feed and similar-article requests as they arrive."""
    recommender_factory = partial(serving.current_recommender, arms=arms)
    run_service(
        inputs.stream("serve_requests"),
        warehouse,
        interval or None,
        recommender_factory,
    ).awaitTermination()


def stream_training(warehouse: Warehouse, samples: str, interval: int) -> None:
    """Update the online click model as daily sample batches arrive."""
    sample_stream = warehouse.spark.readStream.schema(tables.SAMPLES.schema).parquet(
        samples
    )
    train_online(sample_stream, warehouse, interval or None).awaitTermination()


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact a table's appends into a single commit and print the superseded directories."""
    _compact(warehouse[TABLES[table]])


def compact_log(warehouse: Warehouse, day: date) -> None:
    """Compact a completed day of the log into a single commit and print the superseded directories."""
    _compact(ActionLog(warehouse).day(day))


def query(inputs: Inputs, name: str, output: str | None) -> None:
    """Run a named query on a directory of source tables, and write the result or show its first rows."""
    result = discover_queries()[name](inputs.spark, inputs.location)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _compact(table: Table) -> None:
    table.compact()
    for folder in table.superseded_folders():
        print(folder)


def _tokenizer(inputs: Inputs, segmented: str | None) -> articles.Tokenizer:
    return (
        articles.build_segmenter(inputs, keep_unknown=segmented == "with-names")
        if segmented
        else tokenize
    )
