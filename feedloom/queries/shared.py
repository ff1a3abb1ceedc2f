"""Setup helpers shared by the named queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import last_full_hour
from feedloom.operators import candidates, features, messages, popularity
from feedloom.operators.articles import filter_reviewed_before, tokenize
from feedloom.operators.behaviour import aggregate_user_article_behaviour
from feedloom.operators.profiles import build_profiles, keyword_weights
from feedloom.operators.ranking import Scores
from feedloom.operators.textrank import textrank_keywords
from feedloom.operators.tfidf import fit_vocabulary, tfidf_keywords
from feedloom.plans.articles import published_articles, rebuild_profiles
from feedloom.plans.similarity import rebuild_vectors
from feedloom.plans.stores import import_log
from feedloom.plans.users import rebuild_behaviour
from feedloom.queries.parameters import FIXED_MODEL, HELD_OUT_FROM, RUN_TIME
from feedloom.session import run_concurrently
from feedloom.sources.inputs import Inputs
from feedloom.sources.scratch import materialize, new_folder
from feedloom.sources.warehouse import Warehouse
from feedloom.streaming.training import train_online


def materialize_tokens(inputs: Inputs) -> DataFrame:
    """Tokenize all published articles and materialize the result for reuse."""
    return materialize(tokenize(published_articles(inputs)))


def corpus_profiles(tokens: DataFrame) -> DataFrame:
    """Build the same article profiles as a full rebuild, without writing its other tables."""
    vocabulary, textrank = run_concurrently(
        tokens.sparkSession,
        lambda: fit_vocabulary(tokens),
        lambda: materialize(textrank_keywords(tokens)),
    )
    return build_profiles(
        keyword_weights(textrank, vocabulary), tfidf_keywords(tokens, vocabulary)
    )


def store_earlier_articles(
    inputs: Inputs, warehouse: Warehouse, start: datetime = last_full_hour(RUN_TIME)[0]
) -> None:
    """Backfill the article tables, including vectors, with articles reviewed before `start`."""
    profiles = rebuild_profiles(
        filter_reviewed_before(published_articles(inputs), start), warehouse
    )
    rebuild_vectors(profiles, inputs.read("word_vectors"), warehouse)


def store_log_and_earlier_days(inputs: Inputs, warehouse: Warehouse, day: date) -> None:
    """Import the action log into daily partitions and backfill the behaviour table for dates before `day`."""
    run_concurrently(
        inputs.spark,
        lambda: import_log(inputs, warehouse),
        lambda: rebuild_behaviour(
            inputs.read("user_action").filter(F.col("dt") < day), warehouse
        ),
    )


def read_feature_stores(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Read the user and article feature stores."""
    return inputs.read("ctr_feature_user"), inputs.read("ctr_feature_article")


def labelled_behaviour(inputs: Inputs) -> DataFrame:
    """Return one row per user-article pair in the log, with its label and holdout flag."""
    return features.label_behaviour(
        aggregate_user_article_behaviour(inputs.read("user_action")), HELD_OUT_FROM
    )


def build_all_samples(inputs: Inputs) -> DataFrame:
    """Build a sample with the full feature vector for each behaviour row whose user has features."""
    return features.with_features(
        labelled_behaviour(inputs), *read_feature_stores(inputs)
    )


def run_online_training(inputs: Inputs) -> Warehouse:
    """Train the online model on all samples in date order, restarting the stream once, and return the warehouse."""
    spark = inputs.spark
    labelled_df = materialize(labelled_behaviour(inputs))
    source_dir = new_folder(spark)
    warehouse = Warehouse.temporary(spark)
    for is_holdout in (False, True):
        # Split by date while the rows are narrow, so the 121 features are written only to the stream source.
        split_df = labelled_df.filter(
            (F.col("sample_day") >= HELD_OUT_FROM.date()) == is_holdout
        )
        samples = features.with_features(split_df, *read_feature_stores(inputs))
        samples.write.mode("append").parquet(source_dir)
        train_online(
            spark.readStream.schema(samples.schema).parquet(source_dir), warehouse, None
        ).awaitTermination()
    return warehouse


def new_and_hot_articles(inputs: Inputs) -> DataFrame:
    """Compute the new and hot article candidates from all messages in both topics."""
    topic_messages = inputs.read("topic_messages")
    return candidates.get_shared_candidates(
        popularity.latest_announcements(messages.parse_announcements(topic_messages)),
        popularity.hot_scores(messages.parse_click_events(topic_messages)),
    )


def fixed_recommender(inputs: Inputs) -> candidates.Recommender:
    """Build a recommender from the message topics, the source feature stores and the fixed model."""
    return candidates.Recommender(
        new_and_hot_articles(inputs),
        {"linear": Scores.of(FIXED_MODEL, *read_feature_stores(inputs))},
    )
