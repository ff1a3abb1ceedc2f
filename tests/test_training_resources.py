"""Tests for memory and disk usage during click model training."""

from itertools import groupby
from unittest import mock

import numpy as np

from feedloom.operators import click_model, features
from feedloom.queries import shared
from feedloom.sources import files, scratch
from feedloom.sources.inputs import Inputs
from tests.support import make_df, collect_sorted_rows
from tests.test_models import make_samples_df


def test_samples_are_clustered_by_article(spark):
    impressions = [(user, 1, article) for user in range(40) for article in range(5)]
    users_df = make_df(
        spark, [(user, 1, [0.5] * 10) for user in range(40)], "ctr_feature_user"
    )
    articles_df = make_df(
        spark, [(article, [1.0] * 111) for article in range(4)], "ctr_feature_article"
    )
    behaviour_df = make_df(
        spark, impressions, "user_id bigint, channel_id bigint, article_id bigint"
    )
    samples_df = features.with_features(behaviour_df, users_df, articles_df)
    consecutive_groups = groupby(row.article_id for row in samples_df.collect())
    assert sorted(
        (article, len(list(group))) for article, group in consecutive_groups
    ) == [(article, 40) for article in range(5)]


def test_fit_linear_does_not_coalesce_sample_partitions(spark):
    rng = np.random.default_rng(2)
    samples_df = make_samples_df(
        spark, rng.normal(size=(300, 121)), rng.random(300) < 0.3
    )
    with mock.patch.object(
        type(samples_df),
        "coalesce",
        side_effect=AssertionError("a task's share would grow"),
    ):
        model = click_model.fit_linear(
            click_model.LinearModel.on_all_features(), samples_df, 10, 10
        )
    assert np.isfinite(model.weights).all()


def test_online_training_materializes_features_only_in_stream_input(spark, tiny):
    inputs = Inputs(spark, tiny)
    with (
        mock.patch.object(shared, "train_online"),
        mock.patch.object(
            shared, "new_folder", return_value=scratch.new_folder(spark)
        ) as new_folder_mock,
        mock.patch.object(
            shared, "materialize", wraps=shared.materialize
        ) as materialize_spy,
    ):
        shared.run_online_training(inputs)
    assert not any(
        "features" in call.args[0].columns for call in materialize_spy.call_args_list
    )
    assert collect_sorted_rows(
        spark.read.parquet(new_folder_mock.return_value)
    ) == collect_sorted_rows(shared.build_all_samples(inputs))
