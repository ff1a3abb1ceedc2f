"""Article text queries: tokens, keywords and profiles."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.times import last_full_hour
from feedloom.operators import profiles, textrank, tfidf
from feedloom.operators.articles import (
    filter_reviewed_before,
    tokenize,
    collect_article_words,
)
from feedloom.plans import articles as jobs
from feedloom.queries.parameters import OUTAGE_END, OUTAGE_START, RUN_TIME
from feedloom.queries.shared import materialize_tokens
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.warehouse import Warehouse


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tokenize(jobs.published_articles(Inputs(spark, folder)))


def article_data_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Save the concatenated channel name, title and body of each published article."""
    merged_df = jobs.published_articles(Inputs(spark, folder))
    return (
        Warehouse.temporary(spark)[tables.ARTICLE_DATA]
        .replace(merged_df)
        .drop("review_time")
    )


def article_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's tokens, excluding markup, stop words and very short tokens."""
    return collect_article_words(_tokens(spark, folder))


def article_words_segmented(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nouns, foreign words and dictionary terms in each article and its Chinese passage."""
    inputs = Inputs(spark, folder)
    return collect_article_words(
        jobs.build_segmenter(inputs)(jobs.published_articles(inputs))
    )


def vocabulary_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the vocabulary: each word's index, counts and inverse document frequency."""
    return jobs.refit_vocabulary(_tokens(spark, folder), Warehouse.temporary(spark))


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return sparse term-count and TF-IDF vectors for each article."""
    tokens = materialize_tokens(Inputs(spark, folder))
    return tfidf.tfidf_vectors(
        tokens, tfidf.with_word_index(tfidf.fit_vocabulary(tokens))
    )


def tfidf_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Save each article's top 20 keywords by TF-IDF."""
    tokens = materialize_tokens(Inputs(spark, folder))
    keywords = tfidf.tfidf_keywords(tokens, tfidf.fit_vocabulary(tokens))
    return Warehouse.temporary(spark)[tables.TFIDF_KEYWORDS].replace(keywords)


def textrank_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weighted edges of each article's word co-occurrence graph."""
    return textrank.textrank_edges(_tokens(spark, folder))


def textrank_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Save each article's top 20 keywords by TextRank score."""
    keywords = textrank.textrank_keywords(_tokens(spark, folder))
    return Warehouse.temporary(spark)[tables.TEXTRANK_KEYWORDS].replace(keywords)


def keyword_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return TextRank keywords weighted by inverse document frequency."""
    tokens = materialize_tokens(Inputs(spark, folder))
    return profiles.keyword_weights(
        textrank.textrank_keywords(tokens), tfidf.fit_vocabulary(tokens)
    )


def topic_words_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's TF-IDF keywords that are also TextRank keywords anywhere in the corpus."""
    tokens = materialize_tokens(Inputs(spark, folder))
    tfidf_df = tfidf.tfidf_keywords(tokens, tfidf.fit_vocabulary(tokens))
    return profiles.corpus_topics(tfidf_df, textrank.textrank_keywords(tokens))


def full_article_profile_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build all article tables from the sources, and return the stored profiles."""
    profiles_df = jobs.rebuild_profiles(
        jobs.published_articles(Inputs(spark, folder)), Warehouse.temporary(spark)
    )
    return profiles.profiles_as_lists(profiles_df)


def segmented_profile_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build all article tables using dictionary-based word segmentation, and return the stored profiles."""
    inputs = Inputs(spark, folder)
    profiles_df = jobs.rebuild_profiles(
        jobs.published_articles(inputs),
        Warehouse.temporary(spark),
        jobs.build_segmenter(inputs),
    )
    return profiles.profiles_as_lists(profiles_df)


def hourly_article_update(spark: SparkSession, folder: str) -> DataFrame:
    """Build article profiles for the last full hour using a vocabulary fitted on earlier articles."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    start, _ = last_full_hour(RUN_TIME)
    jobs.refit_vocabulary(
        tokenize(filter_reviewed_before(jobs.published_articles(inputs), start)),
        warehouse,
    )
    jobs.update_last_hour(inputs, warehouse, RUN_TIME)
    return profiles.profiles_as_lists(warehouse[tables.ARTICLE_PROFILE].read())


def article_hours_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a two-day outage of the hourly job, and return stored row counts per hour."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    jobs.refit_vocabulary(
        tokenize(filter_reviewed_before(jobs.published_articles(inputs), OUTAGE_START)),
        warehouse,
    )
    return jobs.catch_up(inputs, warehouse, OUTAGE_START, OUTAGE_END)
