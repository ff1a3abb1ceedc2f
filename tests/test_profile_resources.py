"""Tests that the user profile job avoids unnecessary sorting and staging."""

from datetime import date, datetime, timedelta
from unittest import mock

import pytest

from feedloom.operators import interests
from feedloom.plans import stores
from feedloom.sources import tables
from feedloom.sources.log import ActionLog
from tests.support import (
    make_action_row,
    configured,
    make_df,
    make_inputs,
    collect_sorted_rows,
)

AS_OF = datetime(2024, 2, 1)


def test_finds_latest_article_per_topic_across_batches_without_sort_aggregate(
    spark, capsys
):
    action_times = {
        (user, article): AS_OF - timedelta(hours=user * article % 5)
        for user in range(6)
        for article in range(20)
    }
    topics_by_article = {
        article: [f"t{(article + n) % 7}" for n in range(article % 4)]
        for article in range(20)
    }
    behaviour_rows = [
        (*pair, time, 9, False, False, False, True, None)
        for pair, time in action_times.items()
    ]
    profiles_df = make_df(
        spark,
        [(n, n % 2, [], topics) for n, topics in topics_by_article.items()],
        tables.ARTICLE_PROFILE.schema,
    )
    pairs_by_time = sorted(action_times, key=lambda pair: (action_times[pair], pair[1]))
    latest_articles = {
        (user, article % 2, topic): article
        for user, article in pairs_by_time
        for topic in topics_by_article[article]
    }
    with configured(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        labels_df = interests.latest_label_weights(
            make_df(spark, behaviour_rows, tables.BEHAVIOUR.schema), profiles_df, AS_OF
        )
        assert collect_sorted_rows(labels_df) == sorted(
            (*key, article, 1.0) for key, article in latest_articles.items()
        )
    labels_df.explain()
    assert "SortAggregate" not in capsys.readouterr().out


@pytest.mark.parametrize(("days_scanned", "copies"), [(3, 0), (2, 1)])
def test_import_stages_log_only_above_day_threshold(
    spark, warehouse, tmp_path, monkeypatch, days_scanned, copies
):
    monkeypatch.setattr(stores, "DAYS_SCANNED_APART", days_scanned)
    log_rows = [
        make_action_row(str(user), "click", "1", day=date(2024, 1, 1 + user % 3))
        for user in range(9)
    ]
    inputs = make_inputs(spark, tmp_path, user_action=log_rows)
    with mock.patch.object(
        stores, "materialize", wraps=stores.materialize
    ) as materialize_spy:
        stores.import_log(inputs, warehouse)
    assert materialize_spy.call_count == copies
    assert collect_sorted_rows(
        ActionLog(warehouse).read().drop("message_id")
    ) == collect_sorted_rows(inputs.read("user_action"))
