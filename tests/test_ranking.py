"""Tests for features, ranking and reach on small DataFrames, checked against reference calculations."""

import math

import numpy as np
import pytest

from feedloom.operators import experiments, features, ranking
from feedloom.operators.click_model import ALL_FEATURES, LinearModel
from feedloom.operators.collaborative import ALSFactors
from tests.support import make_df, collect_sorted_rows

RNG = np.random.default_rng(12)
USER = RNG.random(10)
ARTICLES = RNG.normal(size=(30, 111))
MODEL = LinearModel(ALL_FEATURES, -0.5, RNG.normal(0, 0.1, 121).tolist())


@pytest.fixture(scope="module")
def stores(spark):
    """Feature stores where user 7 and articles 0-29 are valid, user 8 and articles 30-31 invalid, others missing."""
    articles = [*enumerate(ARTICLES), (30, [1.0] * 110), (31, [math.nan] * 111)]
    users = [(7, 1, USER), (8, 1, [None] * 10)]
    return make_df(spark, users, "ctr_feature_user"), make_df(
        spark, articles, "ctr_feature_article"
    )


@pytest.fixture(scope="module")
def candidates(spark):
    records = [
        (user, 1, article) for user in (7, 8, 9) for article in reversed(range(33))
    ]
    return make_df(
        spark, records, "user_id bigint, channel_id bigint, article_id bigint"
    )


def reference_features(article):
    article_features = ARTICLES[article] if article < 30 else np.zeros(111)
    return np.concatenate(
        [article_features[:1], article_features[11:], USER, article_features[1:11]]
    )


def reference_margin(article):
    return MODEL.intercept + reference_features(article) @ MODEL.weights


def test_training_and_ranking_use_same_feature_order(stores, candidates):
    expected = [
        (7, article, pytest.approx(reference_margin(article))) for article in range(33)
    ]
    assert (
        collect_sorted_rows(
            features.with_features(candidates, *stores),
            "user_id",
            "article_id",
            MODEL.margin(),
        )
        == expected
    )
    scored_df = ranking.Scores.of(MODEL, *stores).with_margin(candidates).dropna()
    assert collect_sorted_rows(scored_df, "user_id", "article_id", "margin") == expected


def test_feature_groups_match_aggregated_full_features(stores, candidates):
    groups_df = features.with_feature_groups(candidates, *stores)
    for article, *actual in collect_sorted_rows(
        groups_df,
        "article_id",
        "article_channel",
        "vector_sum",
        "user_mean",
        "article_sum",
    ):
        vector = reference_features(article)
        expected = [
            int(vector[0]),
            vector[1:101].sum(),
            vector[101:111].mean(),
            vector[111:].sum(),
        ]
        assert actual == pytest.approx(expected, abs=1e-6)


def test_only_scored_feeds_are_truncated(stores, candidates):
    scores = ranking.Scores.of(MODEL, *stores)
    top_articles = sorted(
        range(33), key=lambda article: (-reference_margin(article), article)
    )[:25]
    scored = [(7, rank, article) for rank, article in enumerate(top_articles, start=1)]
    unscored = [
        (user, article + 1, article) for user in (8, 9) for article in range(33)
    ]
    columns = "user_id", "rank", "article_id"
    assert (
        collect_sorted_rows(
            ranking.rank_candidates(candidates, scores, keep=25), *columns
        )
        == scored + unscored
    )
    assert (
        collect_sorted_rows(
            ranking.top_candidates_by_margin(
                scores.with_margin(candidates).dropna(), keep=25
            ),
            *columns,
        )
        == scored
    )


def test_scores_rejects_feature_group_model(stores):
    with pytest.raises(ValueError, match="all features"):
        ranking.Scores.of(LinearModel.on_feature_groups(), *stores)


def test_als_predicts_null_for_unknown_users_and_articles(spark):
    schema = "id bigint, vector array<double>"
    factors = ALSFactors(
        make_df(spark, [(7, [1.0, 2.0])], schema),
        make_df(spark, [(1, [3.0, -1.0])], schema),
    )
    pairs_df = make_df(
        spark, [(7, 1), (7, 2), (8, 1)], "user_id bigint, article_id bigint"
    )
    assert collect_sorted_rows(factors.predict(pairs_df)) == [
        (7, 1, 1.0),
        (7, 2, None),
        (8, 1, None),
    ]


def test_reach_estimate_is_accurate_with_user_skew_and_missing_values(spark):
    behaviour_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id",
        "id % 7 AS article_id",
        "if(id < 300000, 1L, NULL) AS channel_id",
        "if(id % 2 = 0, '', NULL) AS algorithm_combine",
    )
    assert collect_sorted_rows(experiments.reach(behaviour_df)) == [
        ("unknown", 1, 300_000, pytest.approx(200_001, rel=0.03), 7)
    ]
