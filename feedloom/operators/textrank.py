"""TextRank keyword extraction (Mihalcea and Tarau, 2004): rank an article's words by centrality.

Edges never cross articles, so ranking needs no shuffle. Each task treats a batch of articles as
one sparse graph and iterates on it with NumPy, whereas joins would shuffle all edges ten times.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.tfidf import KEYWORDS_PER_ARTICLE

# Words are linked when they co-occur within a window of this many tokens.
WINDOW_SIZE = 5
ITERATIONS = 10
DAMPING = 0.85
# Articles are ranked in batches of about this many tokens, which bounds a task's memory.
_TOKENS_PER_BATCH = 100_000


def textrank_edges(tokens: DataFrame, span: int = WINDOW_SIZE) -> DataFrame:
    """Return the edges of the `textrank_keywords` graphs; each co-occurrence adds weight 1 in both directions.

    Only the token arrays are shuffled, to combine rows with the same id. Edges are counted within each task.
    """

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            article_idx, words, source, target = _build_word_graph(
                batch["tokens"], span
            )
            if not len(source):
                continue
            edges, weights = np.unique(source * len(words) + target, return_counts=True)
            source, target = np.divmod(edges, len(words))
            yield pa.record_batch(
                {
                    "article_id": batch["article_id"].take(article_idx[source]),
                    "from_word": words.take(source),
                    "to_word": words.take(target),
                    "weight": weights,
                }
            )

    # Pad with nulls so that no window spans two concatenated texts.
    padded = F.concat(
        _graph_tokens(tokens), F.array_repeat(F.lit(None).cast("string"), span - 1)
    )
    texts = tokens.groupBy("article_id").agg(
        F.flatten(F.collect_list(padded)).alias("tokens")
    )
    return texts.mapInArrow(
        count_edges,
        "article_id bigint, from_word string, to_word string, weight bigint",
    )


def textrank_keywords(
    tokens: DataFrame,
    keep: int = KEYWORDS_PER_ARTICLE,
    span: int = WINDOW_SIZE,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return each article's top `keep` words, scored up to 1. Scores tied to six decimals are sorted by word."""

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            article_idx, words, source, target = _build_word_graph(
                batch["tokens"], span
            )
            if not len(source):
                continue
            scores = _normalise_scores(
                _pagerank(article_idx, source, target, iterations), article_idx
            )
            score_order = np.lexsort((-np.rint(scores * 1e6), article_idx))
            rank = np.arange(1, len(article_idx) + 1) - np.searchsorted(
                article_idx, article_idx
            )
            top_nodes = score_order[rank <= keep]
            yield pa.record_batch(
                {
                    "article_id": batch["article_id"].take(article_idx[top_nodes]),
                    "keyword": words.take(top_nodes),
                    "channel_id": batch["channel_id"].take(article_idx[top_nodes]),
                    "rank": rank[rank <= keep].astype(np.int32),
                    "textrank": scores[top_nodes],
                }
            )

    return tokens.select("article_id", "channel_id", _graph_tokens(tokens)).mapInArrow(
        rank_batches,
        "article_id bigint, keyword string, channel_id bigint, rank int, textrank double",
    )


def _graph_tokens(tokens: DataFrame) -> Column:
    """Select `graph_tokens` if the tokenizer provides that column, otherwise `tokens`."""
    return F.col(
        "graph_tokens" if "graph_tokens" in tokens.columns else "tokens"
    ).alias("tokens")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at article boundaries into chunks of about `_TOKENS_PER_BATCH` tokens."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch["tokens"].value_lengths().fill_null(0).to_numpy())
            // _TOKENS_PER_BATCH
        )
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def _build_word_graph(
    tokens: pa.ListArray, span: int
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return each linked node's article index and word, sorted by both, and each unit edge's source and target."""
    flat_tokens = tokens.flatten()
    words = pc.unique(flat_tokens).drop_null().sort()
    token_ids = pc.index_in(flat_tokens, words).fill_null(-1).to_numpy()
    row_idx = np.repeat(
        np.arange(len(tokens)), tokens.value_lengths().fill_null(0).to_numpy()
    )

    left, right = [], []
    for offset in range(1, span):
        starts = np.flatnonzero(
            (token_ids[:-offset] >= 0)
            & (token_ids[offset:] >= 0)
            & (row_idx[:-offset] == row_idx[offset:])
        )
        left.append(starts)
        right.append(starts + offset)
    source = np.concatenate(left + right)
    target = np.concatenate(right + left)

    has_edge = np.zeros(len(token_ids), dtype=bool)
    has_edge[source] = True
    token_to_node = np.zeros(len(token_ids), dtype=np.int64)
    nodes, token_to_node[has_edge] = np.unique(
        (row_idx * len(words) + token_ids)[has_edge], return_inverse=True
    )
    article_idx, word_idx = np.divmod(nodes, max(len(words), 1))
    return (
        article_idx,
        words.take(word_idx),
        token_to_node[source],
        token_to_node[target],
    )


def _pagerank(
    article_idx: np.ndarray, source: np.ndarray, target: np.ndarray, iterations: int
) -> np.ndarray:
    out_degree = np.bincount(source)
    scores = 1.0 / np.bincount(article_idx)[article_idx]
    for _ in range(iterations):
        scores = (
            1
            - DAMPING
            + DAMPING * np.bincount(target, weights=(scores / out_degree)[source])
        )
    return scores


def _normalise_scores(scores: np.ndarray, article_idx: np.ndarray) -> np.ndarray:
    """Min-max scale the scores of each article, using a tenth of its minimum as the lower bound."""
    _, starts, group_idx = np.unique(
        article_idx, return_index=True, return_inverse=True
    )
    lower_bound = np.minimum.reduceat(scores, starts)[group_idx] / 10
    return (scores - lower_bound) / (
        np.maximum.reduceat(scores, starts)[group_idx] - lower_bound
    )
