"""Article profiles: weighted keywords, topic words and article embeddings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.vectors import is_vector, to_lists, to_matrix, weighted_sums
from feedloom.operators.skew import lookup_join
from feedloom.sources.scratch import materialize

WORD_VECTOR_SIZE = 100
ARTICLES_PER_BLOCK = 32_768


def keyword_weights(textrank: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Weight TextRank keywords by IDF, dropping out-of-vocabulary words."""
    return lookup_join(
        textrank, vocabulary.select("keyword", "idf"), ["keyword"]
    ).select(
        "article_id",
        "keyword",
        "channel_id",
        (F.col("textrank") * F.col("idf")).alias("weight"),
    )


def build_profiles(weights: DataFrame, tfidf: DataFrame) -> DataFrame:
    """Build each article's `keywords` weight map and its `topics`, the keywords also selected by TF-IDF.

    Articles with no overlap between their TextRank and TF-IDF keywords are dropped.
    """
    weighted_keyword = F.when(
        F.col("weight").isNotNull(), F.struct("keyword", "weight")
    )
    tfidf_keyword = F.when(F.col("weight").isNull(), F.col("keyword"))
    all_keywords = weights.unionByName(
        tfidf.select("article_id", "keyword", "channel_id"), allowMissingColumns=True
    )
    aggregated = all_keywords.groupBy("article_id", "channel_id").agg(
        F.sort_array(F.collect_list(weighted_keyword)).alias("weighted"),
        F.collect_list(tfidf_keyword).alias("frequent"),
    )
    profiles = aggregated.select(
        "article_id",
        "channel_id",
        F.map_from_entries("weighted").alias("keywords"),
        F.sort_array(F.array_intersect("weighted.keyword", "frequent")).alias("topics"),
    )
    return profiles.filter(F.size("topics") > 0)


def profiles_as_lists(profiles: DataFrame) -> DataFrame:
    """Convert each profile's keyword map to parallel `keywords` and `weights` arrays, sorted by keyword."""
    entries = F.sort_array(F.map_entries("keywords"))
    return profiles.select(
        "article_id",
        "channel_id",
        entries["key"].alias("keywords"),
        entries["value"].alias("weights"),
        "topics",
    )


def corpus_topics(tfidf: DataFrame, textrank: DataFrame) -> DataFrame:
    """Return as `topics` each article's TF-IDF keywords that TextRank selected anywhere in the corpus."""
    matched = lookup_join(
        tfidf, textrank.select("keyword").distinct(), ["keyword"], "left_semi"
    )
    return matched.groupBy("article_id").agg(
        F.sort_array(F.collect_list("keyword")).alias("topics")
    )


def article_vectors(
    profiles: DataFrame, word_vectors: DataFrame, size: int = WORD_VECTOR_SIZE
) -> DataFrame:
    """Average weight times word vector over each article's keywords found in the channel's word model.

    Each channel's articles are processed in blocks. A word vector is shuffled once per block that needs it,
    rather than once per keyword occurrence.
    """
    valid_vectors = word_vectors.filter(is_vector(F.col("word_vector"), size)).select(
        "channel_id", "word", "word_vector"
    )
    keywords = materialize(
        profiles.selectExpr(
            "article_id",
            "channel_id",
            "map_keys(keywords) words",
            "map_values(keywords) weights",
        )
    )
    block_counts = materialize(
        keywords.groupBy("channel_id").agg(
            F.ceil(F.count("*") / ARTICLES_PER_BLOCK).alias("blocks")
        )
    )
    articles = lookup_join(keywords, block_counts, ["channel_id"]).withColumn(
        "block", F.pmod(F.xxhash64("article_id"), "blocks")
    )
    # Alias the keys to avoid ambiguous column references between the two sides of the cogroup.
    block_words = articles.selectExpr(
        "channel_id AS channel_id", "block AS block", "explode(words) AS word"
    ).distinct()
    block_vectors = lookup_join(block_words, valid_vectors, ["channel_id", "word"])
    blocks = articles.groupBy("channel_id", "block").cogroup(
        block_vectors.groupBy("channel_id", "block")
    )
    schema = "article_id bigint, channel_id bigint, keywords_used int, article_vector array<double>"
    return blocks.applyInArrow(_average_block, schema)


def _average_block(articles: pa.Table, known: pa.Table) -> pa.Table:
    article_ids = pc.unique(articles["article_id"])
    article_indices = pc.index_in(articles["article_id"], article_ids).take(
        pc.list_parent_indices(articles["words"])
    )
    words = pc.list_flatten(articles["words"])
    weights = pc.list_flatten(articles["weights"]).fill_null(0.0)
    word_index = pa.table({"word": known["word"], "place": np.arange(known.num_rows)})
    terms = pa.table(
        {
            "owner": article_indices,
            "word": words,
            "weight": weights,
            "order": np.arange(len(words)),
        }
    )
    # Sum in keyword order so identical profiles produce identical floating-point results.
    terms = terms.join(
        word_index, "word", join_type="inner", use_threads=False
    ).sort_by("order")
    unique_indices, row_indices, counts = np.unique(
        terms["owner"].to_numpy(), return_inverse=True, return_counts=True
    )
    vectors = to_matrix(known["word_vector"]) if known.num_rows else np.zeros((0, 1))
    means = (
        weighted_sums(
            row_indices, terms["place"].to_numpy(), terms["weight"].to_numpy(), vectors
        )
        / counts[:, None]
    )
    return pa.table(
        {
            "article_id": article_ids.take(unique_indices),
            "channel_id": articles["channel_id"][: len(unique_indices)],
            "keywords_used": counts.astype(np.int32),
            "article_vector": to_lists(
                means.ravel(), np.full(len(means), means.shape[1])
            ),
        }
    )
