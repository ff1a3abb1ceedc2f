"""Article jobs: full profile rebuilds and hourly incremental updates using the saved vocabulary."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import floor_to_hour, last_full_hour
from feedloom.operators import segmentation
from feedloom.operators.articles import (
    STATUS_PUBLISHED,
    merge_articles,
    tokenize,
    append_passages,
)
from feedloom.operators.profiles import build_profiles, keyword_weights
from feedloom.operators.skew import lookup_join
from feedloom.operators.textrank import textrank_keywords
from feedloom.operators.tfidf import fit_vocabulary, tfidf_keywords, with_word_index
from feedloom.plans.hours import hours_between, unfinished_hours, with_review_hour
from feedloom.session import run_concurrently
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.scratch import materialize
from feedloom.sources.warehouse import TableSpec, Warehouse

Tokenizer = Callable[[DataFrame], DataFrame]

# Text processing is expensive per byte, so repartition a corpus below this threshold across all cores.
_TEXT_BYTES_PER_CORE = 32 << 20


def published_articles(inputs: Inputs, subset_df: DataFrame | None = None) -> DataFrame:
    """Return one merged row per published article, optionally limited to the article rows in `subset_df`."""
    basic_df = inputs.read("news_article_basic") if subset_df is None else subset_df
    merged_df = merge_articles(
        basic_df, inputs.read("news_article_content"), inputs.read("news_channel")
    )
    if inputs.is_smaller("news_article_content", _TEXT_BYTES_PER_CORE):
        return merged_df.repartition(
            inputs.spark.sparkContext.defaultParallelism, "article_id"
        )
    return merged_df


def build_segmenter(inputs: Inputs, keep_unknown: bool = True) -> Tokenizer:
    """Build a Chinese tokenizer from the dictionary, user dictionary and stop word source tables.

    The tokenizer appends each article's Chinese passage to its body before segmenting.
    """
    base_dictionary, user_dictionary = (
        segmentation.parse_dictionary(inputs.read(f"{kind}_dictionary"))
        for kind in ("segment", "user")
    )
    dictionary = materialize(
        segmentation.with_user_terms(base_dictionary, user_dictionary)
    )
    stop_words = segmentation.collect_stop_words(inputs.read("stop_words"))
    passages = inputs.read("news_article_passage")
    return lambda texts: segmentation.segment(
        append_passages(texts, passages), dictionary, stop_words, keep_unknown
    )


def refit_vocabulary(tokens: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit and save the vocabulary used for scoring by downstream jobs, and return the saved copy."""
    return save_vocabulary(with_word_index(fit_vocabulary(tokens)), warehouse)


def save_vocabulary(vocabulary: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the vocabulary and keyword IDF tables."""
    saved_df = warehouse[tables.VOCABULARY].replace(vocabulary)
    warehouse[tables.IDF_KEYWORDS].replace(saved_df)
    return saved_df


def rebuild_profiles(
    articles: DataFrame, warehouse: Warehouse, tokenizer: Tokenizer = tokenize
) -> DataFrame:
    """Overwrite the merged articles, the vocabulary, both keyword tables and the profiles."""
    tokens = materialize(tokenizer(warehouse[tables.ARTICLE_DATA].replace(articles)))

    def rebuild_tfidf_keywords() -> DataFrame:
        refit_vocabulary(tokens, warehouse)
        return warehouse[tables.TFIDF_KEYWORDS].replace(
            tfidf_keywords(tokens, _load_vocabulary(warehouse))
        )

    def rebuild_textrank_keywords() -> DataFrame:
        return warehouse[tables.TEXTRANK_KEYWORDS].replace(textrank_keywords(tokens))

    tfidf, textrank = run_concurrently(
        warehouse.spark, rebuild_tfidf_keywords, rebuild_textrank_keywords
    )
    weights = keyword_weights(textrank, _load_vocabulary(warehouse))
    return warehouse[tables.ARTICLE_PROFILE].replace(build_profiles(weights, tfidf))


def update_last_hour(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    tokenizer: Tokenizer = tokenize,
) -> None:
    """Build article profiles for the last full hour. No-op if the hour is empty or already processed."""
    start, end = last_full_hour(run_time)
    hours = unfinished_hours(warehouse[tables.FINISHED_HOURS], start, end)
    if _add_profiles(
        inputs, _read_reviewed_articles(inputs, hours, start, end), warehouse, tokenizer
    ):
        warehouse[tables.FINISHED_HOURS].append(hours)


def catch_up(
    inputs: Inputs,
    warehouse: Warehouse,
    since: datetime,
    run_time: datetime,
    tokenizer: Tokenizer = tokenize,
) -> DataFrame:
    """Backfill profiles for unprocessed full hours from `since`, and return stored row counts per hour.

    All hours share one vocabulary, so they are processed in a single pass regardless of outage length.
    """
    start = floor_to_hour(since)
    end = floor_to_hour(run_time)
    hours = unfinished_hours(warehouse[tables.FINISHED_HOURS], start, end)
    _add_profiles(
        inputs, _read_reviewed_articles(inputs, hours, start, end), warehouse, tokenizer
    )
    warehouse[tables.FINISHED_HOURS].append(hours)

    profiled_df = (
        warehouse[tables.ARTICLE_PROFILE]
        .read()
        .select("article_id", F.lit(True).alias("profiled"))
    )
    counts = (
        with_review_hour(warehouse[tables.ARTICLE_DATA].read(), start, end)
        .join(profiled_df, "article_id", "left")
        .groupBy("hour_start")
        .agg(F.count("*").alias("articles"), F.count("profiled").alias("profiles"))
    )
    return (
        hours_between(warehouse.spark, start, end)
        .join(counts, "hour_start", "left")
        .fillna(0)
    )


def materialize_batch(articles: DataFrame) -> DataFrame | None:
    """Materialize a small article batch for efficient joins with full tables. Return None if it is empty.

    Materializing gives Spark the size statistics it needs to broadcast the batch. Spark also pushes
    the ID range filter down to the other side of the join, whose scan then skips older articles' files.
    """
    batch_df = materialize(articles)
    min_id, max_id = batch_df.agg(F.min("article_id"), F.max("article_id")).first()
    return (
        None
        if min_id is None
        else batch_df.filter(F.col("article_id").between(min_id, max_id))
    )


def _add_profiles(
    inputs: Inputs,
    pending_df: DataFrame | None,
    warehouse: Warehouse,
    tokenizer: Tokenizer,
) -> bool:
    """Append articles with their keywords and profiles. Return whether there were any to process.

    Writes are idempotent: each table only receives its missing articles. A run that fails between
    table writes can therefore be retried, even with a wider range of hours.
    """
    if (
        pending_df is None
        or (articles := materialize(published_articles(inputs, pending_df))).isEmpty()
    ):
        return False
    vocabulary = _load_vocabulary(warehouse)
    article_ids = pending_df.select("article_id")

    def append_keywords(spec: TableSpec, keywords: DataFrame) -> DataFrame:
        keywords = materialize(keywords)
        warehouse[spec].append_missing(keywords, article_ids)
        return keywords

    tokens = materialize(tokenizer(articles))
    _, tfidf, textrank = run_concurrently(
        warehouse.spark,
        lambda: warehouse[tables.ARTICLE_DATA].append_missing(articles, article_ids),
        lambda: append_keywords(
            tables.TFIDF_KEYWORDS, tfidf_keywords(tokens, vocabulary)
        ),
        lambda: append_keywords(tables.TEXTRANK_KEYWORDS, textrank_keywords(tokens)),
    )
    warehouse[tables.ARTICLE_PROFILE].append_missing(
        build_profiles(keyword_weights(textrank, vocabulary), tfidf), article_ids
    )
    return True


def _load_vocabulary(warehouse: Warehouse) -> DataFrame:
    if not warehouse[tables.VOCABULARY].exists():
        raise LookupError(
            "no vocabulary has been saved yet; build the article profiles first"
        )
    return warehouse[tables.VOCABULARY].read_for_lookup()


def _read_reviewed_articles(
    inputs: Inputs, hours: DataFrame, start: datetime, end: datetime
) -> DataFrame | None:
    published_df = inputs.read("news_article_basic").filter(
        F.col("status") == STATUS_PUBLISHED
    )
    return materialize_batch(
        lookup_join(
            with_review_hour(published_df, start, end),
            hours,
            ["hour_start"],
            "left_semi",
        )
    )
