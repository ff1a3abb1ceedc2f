"""Tests that validate the models against independent solvers, brute force and held-out samples."""

from datetime import date
from itertools import product
from unittest import mock

import numpy as np
import pytest

from feedloom.operators import word_vectors
from feedloom.operators.click_model import LinearModel, fit_linear
from feedloom.operators.collaborative import ALSFactors, fit_als
from feedloom.operators.word_vectors import learn_word_vectors
from feedloom.sources import tables
from feedloom.sources.scratch import materialize
from tests.support import make_df, collect_sorted_rows


def make_samples_df(spark, features, labels):
    records = [
        (n, n, date(2024, 1, 1), int(label), False, row)
        for n, (row, label) in enumerate(zip(features, labels))
    ]
    return materialize(make_df(spark, records, tables.SAMPLES.schema))


def make_compact_samples_df(spark, channels, means, labels):
    records = [
        (n, n, date(2024, 1, 1), int(label), False, channel, *np.repeat(group_means, 2))
        for n, (channel, group_means, label) in enumerate(zip(channels, means, labels))
    ]
    return materialize(make_df(spark, records, tables.COMPACT_SAMPLES.schema))


@pytest.fixture(scope="module")
def linear_samples(spark):
    rng = np.random.default_rng(4)
    features = rng.normal(0, 1, (3000, 121))
    features[:, 5], features[:, 6] = 0, features[:, 2]
    return make_samples_df(
        spark,
        features,
        rng.logistic(size=3000) < features[:, 1:4] @ [1.0, -2.0, 0.5] - 1,
    )


@pytest.mark.parametrize("shard_rows", [30, 1000])
def test_best_articles_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(8)
    user_factors = rng.normal(size=(700, 4))
    article_factors = rng.normal(size=(400, 4)) * rng.lognormal(size=(400, 1))
    factors = ALSFactors(
        *(
            make_df(spark, enumerate(matrix), "id bigint, vector array<double>")
            for matrix in (user_factors, article_factors)
        )
    )
    top_articles = np.argsort(-user_factors @ article_factors.T, axis=1)[:, :12]
    expected = [
        (user, rank, article)
        for user, ranking in enumerate(top_articles)
        for rank, article in enumerate(ranking, start=1)
    ]
    assert (
        collect_sorted_rows(
            factors.best_articles(12, shard_rows), "user_id", "rank", "article_id"
        )
        == expected
    )


def test_als_supports_64_bit_ids_and_empty_input(spark):
    id_offset = 2**62
    clicks = [
        (id_offset + user, id_offset + article, user % 2 == article % 2)
        for user in range(6)
        for article in range(4)
    ]
    behaviour_df = make_df(
        spark, clicks, "user_id bigint, article_id bigint, clicked boolean"
    )
    top_articles = collect_sorted_rows(
        fit_als(behaviour_df).best_articles(2), "user_id", "article_id"
    )
    assert top_articles == [
        (user, article) for user, article, clicked in clicks if clicked
    ]
    assert collect_sorted_rows(fit_als(behaviour_df.limit(0)).best_articles()) == []


def test_als_stays_accurate_when_hot_users_and_articles_are_split(spark):
    pairs = [
        pair
        for pair in product(range(90), repeat=2)
        if min(pair) < 2 or sum(pair) % 7 == 0
    ]
    clicks = [(user, article, user % 2 == article % 2) for user, article in pairs]
    behaviour_df = make_df(
        spark, clicks, "user_id bigint, article_id bigint, clicked boolean"
    )
    factors = fit_als(behaviour_df, part_ratings=30)
    assert (
        collect_sorted_rows(factors.users, "id")
        == collect_sorted_rows(factors.articles, "id")
        == [(n,) for n in range(90)]
    )
    assert (
        collect_sorted_rows(
            factors.predict(behaviour_df).filter("(score > 0.5) != clicked")
        )
        == []
    )

    article_factors = np.array(
        [vector for _, vector in collect_sorted_rows(factors.articles)]
    )
    for hot_user, vector in collect_sorted_rows(factors.users.filter("id < 2")):
        ratings = np.arange(90) % 2 == hot_user
        expected = np.linalg.solve(
            article_factors.T @ article_factors + 0.1 * 90 * np.eye(10),
            article_factors.T @ ratings,
        )
        np.testing.assert_allclose(vector, expected, atol=1e-9)


def test_word_vectors_separate_topics_regardless_of_block_size(spark):
    rng = np.random.default_rng(9)
    documents = [
        (1, [f"{'ab'[n % 2]}{word}" for word in rng.integers(0, 8, 30)])
        for n in range(40)
    ]
    documents += [(2, ["lonely"])] * 5 + [(2, ["rare"]), (3, [])]
    words_df = make_df(spark, documents, "channel_id bigint, words array<string>")
    single_block_rows = collect_sorted_rows(
        learn_word_vectors(words_df), "word", "word_vector"
    )
    multi_block_rows = collect_sorted_rows(
        learn_word_vectors(words_df, block_entries=200), "word", "word_vector"
    )
    assert [word for word, _ in single_block_rows] == [
        *(f"{topic}{n}" for topic in "ab" for n in range(8)),
        "lonely",
    ]
    matrix = np.array([vector for _, vector in single_block_rows])
    np.testing.assert_allclose(
        [vector for _, vector in multi_block_rows], matrix, atol=1e-12
    )
    cosines = matrix @ matrix.T
    assert cosines.diagonal() == pytest.approx(1)
    assert cosines[:8, :8].min() > cosines[:8, 8:16].max() + 0.5


def test_large_corpus_with_small_vocabulary_is_projected_in_one_block(spark):
    documents = [(1, [f"w{n % 10}", f"v{n % 10}"] * 20) for n in range(50)]
    words_df = make_df(spark, documents, "channel_id bigint, words array<string>")
    with mock.patch.object(
        word_vectors, "_project", wraps=word_vectors._project
    ) as project_spy:
        assert learn_word_vectors(words_df, block_entries=400).count() == 20
    assert collect_sorted_rows(
        project_spy.call_args.args[0].select("block").distinct()
    ) == [(0,)]
