"""Tests for computing article vectors across multiple blocks."""

import numpy as np

from feedloom.operators import profiles
from feedloom.sources import tables
from tests.support import make_df, collect_sorted_rows


def test_averages_vectors_in_blocks_without_shuffling_partial_sums(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(profiles, "ARTICLES_PER_BLOCK", 7)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(10, 3))
    weights = rng.random((30, 4))
    word_indices = np.array([rng.permutation(10)[:4] for _ in weights])
    keywords = [
        [*zip(map(str, words), word_weights), ("unknown", 9.0)]
        for words, word_weights in zip(word_indices, weights)
    ]
    records = [
        (n, 1, article_keywords, []) for n, article_keywords in enumerate(keywords)
    ]
    records += [(30, 1, [("unknown", 1.0)], []), (31, 2, keywords[0], [])]
    records += [(32, None, keywords[0], []), (33, 3, None, [])]
    word_vectors_df = make_df(
        spark,
        [(1, str(word), vector) for word, vector in enumerate(vectors)],
        "word_vectors",
    )
    result_df = profiles.article_vectors(
        make_df(spark, records, tables.ARTICLE_PROFILE.schema), word_vectors_df, size=3
    )
    rows = collect_sorted_rows(result_df)
    assert [row[:3] for row in rows] == [(n, 1, 4) for n in range(30)]
    np.testing.assert_allclose(
        [row[3] for row in rows],
        (vectors[word_indices] * weights[..., None]).mean(axis=1),
    )
    result_df.explain()
    assert "partial_sum" not in capsys.readouterr().out
