"""Vocabulary fitting and tf-idf scoring.

The fitted model is a table with one row per word, so neither fitting nor scoring collects the
vocabulary on one machine. All functions take the `tokens` produced by `articles.tokenize`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.vectors import rounded_sort_key
from feedloom.operators.skew import lookup_join, with_row_number, top_k
from feedloom.sources.scratch import materialize

VOCABULARY_SIZE = 2_000_000
KEYWORDS_PER_ARTICLE = 20


def term_counts(tokens: DataFrame) -> DataFrame:
    """Count the occurrences of each word per article, without a shuffle.

    The article's words are sorted and run-length encoded: a word's count is the difference between
    its last index and that of the previous distinct word.
    """
    words, ends = F.col("words"), F.col("ends")
    sorted_tokens = tokens.select(
        "article_id",
        "channel_id",
        F.sort_array(F.array_compact("tokens")).alias("words"),
    )
    last_indices = F.transform(
        words, lambda word, i: F.when(~word.eqNullSafe(F.get(words, i + 1)), i)
    )
    counts = F.transform(
        ends,
        lambda end, i: F.struct(
            words[end].alias("keyword"),
            (end - F.coalesce(F.get(ends, i - 1), F.lit(-1))).alias("term_count"),
        ),
    )
    return sorted_tokens.withColumn("ends", F.array_compact(last_indices)).select(
        "article_id", "channel_id", F.inline(counts)
    )


def fit_vocabulary(tokens: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the `size` most frequent words, with idf = ln((articles + 1) / (doc_freq + 1))."""
    vocabulary = materialize(
        term_counts(tokens)
        .groupBy("keyword")
        .agg(F.sum("term_count").alias("occurrences"), F.count("*").alias("doc_freq"))
        .withColumn("idf", F.log((tokens.count() + 1) / (F.col("doc_freq") + 1)))
    )
    if vocabulary.count() <= size:
        return vocabulary
    return materialize(with_word_index(vocabulary, size).drop("word_index"))


def with_word_index(vocabulary: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Keep the top `size` words and add a 0-based `word_index` in descending order of frequency."""
    ranked = with_row_number(vocabulary, [], _frequency_order(), "place").filter(
        F.col("place") <= size
    )
    return ranked.select(
        *vocabulary.columns, (F.col("place") - 1).cast("int").alias("word_index")
    )


def _frequency_order() -> list[Column]:
    return [F.desc("occurrences"), F.asc("keyword")]


def _score_terms(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return lookup_join(term_counts(tokens), vocabulary, ["keyword"]).withColumn(
        "tfidf", F.col("term_count") * F.col("idf")
    )


def tfidf_vectors(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode each article as parallel arrays of word indices, counts and tf-idf, using an indexed vocabulary."""
    entry = F.struct("word_index", "term_count", "tfidf")
    vectors = (
        _score_terms(tokens, vocabulary)
        .groupBy("article_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    entries = F.coalesce("entries", F.array())
    return tokens.join(vectors, "article_id", "left").select(
        "article_id",
        entries["word_index"].alias("word_indices"),
        entries["term_count"].alias("term_counts"),
        entries["tfidf"].alias("tfidf"),
    )


def tfidf_keywords(
    tokens: DataFrame, vocabulary: DataFrame, keep: int = KEYWORDS_PER_ARTICLE
) -> DataFrame:
    """Return each article's top `keep` words by tf-idf; ties go to the word that is more frequent in the corpus."""
    tie_breakers = (
        ["word_index"] if "word_index" in vocabulary.columns else _frequency_order()
    )
    order = [rounded_sort_key(F.col("tfidf"), 9).desc(), *tie_breakers]
    top_terms = top_k(_score_terms(tokens, vocabulary), ["article_id"], order, keep)
    return top_terms.select(
        "article_id",
        "keyword",
        "channel_id",
        "rank",
        F.round("tfidf", 4).alias("tfidf"),
    )
