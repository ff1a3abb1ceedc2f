"""Tests for the per-user top-k article search, with blocks and shards small enough to exercise pruning."""

from unittest import mock

import numpy as np

from feedloom.operators import collaborative
from tests.support import make_df


def test_pruning_users_preserves_top_k_articles_above_threshold(monkeypatch):
    monkeypatch.setattr(collaborative, "_STRIP_ARTICLES", 20)
    rng = np.random.default_rng(1)
    user_factors = rng.normal(size=(200, 4))
    article_factors = rng.normal(size=(500, 4)) * rng.lognormal(size=(500, 1))
    thresholds = np.where(np.arange(200) % 2, 15.0, -np.inf)
    top_scores, top_indices = collaborative._top_scores(
        user_factors, article_factors, thresholds, 12
    )
    for exact_scores, threshold, scores, indices in zip(
        user_factors @ article_factors.T, thresholds, top_scores, top_indices
    ):
        assert sorted(indices[scores > threshold]) == sorted(
            i for i in np.argsort(-exact_scores)[:12] if exact_scores[i] > threshold
        )


def test_candidates_are_materialized_as_one_list_per_user(spark):
    factor_matrices = np.random.default_rng(2).normal(size=(2, 100, 4))
    users_df, articles_df = (
        make_df(spark, enumerate(matrix), "id bigint, vector array<double>")
        for matrix in factor_matrices
    )
    factors = collaborative.ALSFactors(users_df, articles_df)
    with mock.patch.object(
        collaborative, "materialize", wraps=collaborative.materialize
    ) as materialize_spy:
        assert factors.best_articles(12, 30).count() == 1200
    assert max(call.args[0].count() for call in materialize_spy.call_args_list) == 100
