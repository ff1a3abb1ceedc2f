"""Tests for how the online trainer materializes a micro-batch."""

from datetime import date
from unittest import mock

import numpy as np

from feedloom.sources import tables
from feedloom.streaming import runner
from feedloom.streaming.training import train_online
from tests.support import make_df, collect_sorted_rows


def test_batch_is_materialized_in_blocks_and_keeps_per_sample_predictions(
    spark, warehouse, tmp_path
):
    features = np.random.default_rng(1).normal(size=(600, 121))
    samples = [
        (n, -n, date(2024, 1, 1 + n % 2), int(row[3] > 0), n % 3 == 0, row)
        for n, row in enumerate(features)
    ]
    make_df(spark, samples, tables.SAMPLES.schema).coalesce(1).write.parquet(
        f"{tmp_path}/samples"
    )
    stream_df = spark.readStream.schema(tables.SAMPLES.schema).parquet(
        f"{tmp_path}/samples"
    )
    original_materialize = runner.materialize
    row_counts = []

    def materialize_and_count(*args):
        batch_df = original_materialize(*args)
        row_counts.append(batch_df.count())
        return batch_df

    with mock.patch.object(runner, "materialize", materialize_and_count):
        train_online(stream_df, warehouse, None).awaitTermination()
    assert row_counts == [4]

    _, intercept, weights = collect_sorted_rows(
        warehouse[tables.ONLINE_MODELS].read(), "learned_day", "intercept", "weights"
    )[0]
    margins = (intercept + features @ weights) * (np.arange(600) % 2)
    predictions = collect_sorted_rows(warehouse[tables.ONLINE_PREDICTIONS].read())
    assert [row[:5] for row in predictions] == [sample[:5] for sample in samples]
    np.testing.assert_allclose(
        [row[5] for row in predictions], 1 / (1 + np.exp(-margins)), atol=1e-12
    )
