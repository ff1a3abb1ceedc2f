"""Tests that each stream matches its batch result across multiple micro-batches and failure recovery."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedloom.operators import lists
from feedloom.plans.stores import import_tables
from feedloom.plans.users import rebuild_behaviour
from feedloom.queries.streams import click_dedupe_stream
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.sources.log import ActionLog
from feedloom.streaming import clicks, popularity
from feedloom.streaming.recall import recall_online
from feedloom.streaming.training import train_online
from tests.compare import assert_same_rows, connect, stated
from tests.support import (
    append_source_file,
    make_click_message,
    make_df,
    collect_sorted_rows,
    stop_at,
)


@pytest.fixture
def consume(spark, tiny, warehouse, tmp_path):
    """Run a stream that fails right after its first write to `spec`, then restart it with more messages."""

    def run_with_restart(stream, spec):
        messages = pq.read_table(f"{tiny}/topic_messages.parquet")
        inputs = Inputs(spark, str(tmp_path))
        append_source_file(tmp_path, "topic_messages", messages[:120])
        with stop_at(spec, after_writing=True):
            stream(inputs.stream("topic_messages"), warehouse, None).awaitTermination()
        append_source_file(tmp_path, "topic_messages", messages[120:250])
        append_source_file(tmp_path, "topic_messages", messages[250:])
        stream(
            inputs.stream("topic_messages", files_per_batch=1), warehouse, None
        ).awaitTermination()
        return warehouse[spec].read()

    return run_with_restart


@pytest.mark.parametrize(
    ("stream", "spec", "name"),
    [
        (popularity.track_hot, tables.HOT_SCORES, "hot_articles_stream"),
        (popularity.track_hourly_hot, tables.HOURLY_HOT_SCORES, "hot_hourly_stream"),
        (popularity.track_new, tables.NEW_ARTICLES, "new_articles_stream"),
    ],
)
def test_popularity_counts_each_message_exactly_once(
    consume, tiny, stream, spec, name, monkeypatch
):
    monkeypatch.setattr(popularity, "COMMITS_BEFORE_COMPACTING", 2)
    assert_same_rows(consume(stream, spec).toArrow(), stated(name, tiny))


def test_each_click_message_is_ingested_or_quarantined_exactly_once(
    consume, tiny, warehouse
):
    ingested_rows = collect_sorted_rows(
        consume(clicks.collect_log, ActionLog(warehouse).day(date(2024, 2, 1)).spec),
        "message_id",
    )
    expected = (
        stated("click_log_collect_stream", tiny).sort_by("message_id").to_pylist()
    )
    assert ingested_rows == [(row["message_id"],) for row in expected if row["parsed"]]
    unparsed_rows = collect_sorted_rows(
        warehouse[tables.UNPARSED_MESSAGES].read(), "message_id"
    )
    assert unparsed_rows == [
        (row["message_id"],) for row in expected if not row["parsed"]
    ]


def test_streaming_behaviour_upsert_matches_batch_merge(
    spark, consume, tiny, warehouse
):
    rebuild_behaviour(Inputs(spark, tiny).read("user_action"), warehouse)
    merged_df = consume(clicks.upsert_behaviour, tables.BEHAVIOUR)
    assert_same_rows(merged_df.toArrow(), stated("behaviour_upsert_stream", tiny))
    events = stated("typed_events", tiny).sort_by("message_id").to_pylist()
    invalid = [
        event
        for event in events
        if None in (event["user_id"], event["action_time"], event["article_ids"])
    ]
    expected = [(event["message_id"],) for event in invalid if not event["in_log"]]
    assert (
        collect_sorted_rows(warehouse[tables.REJECTED_EVENTS].read(), "message_id")
        == expected
        != []
    )


def test_online_recall_deduplicates_candidates_and_records_history(
    spark, consume, tiny, warehouse
):
    inputs = Inputs(spark, tiny)
    import_tables(inputs, warehouse, tables.LIST_STORE, tables.ARTICLE_SIMILAR)
    before_df = warehouse[tables.LIST_STORE].read()
    added_df = consume(recall_online, tables.LIST_STORE).exceptAll(before_df)
    for kind in (lists.ONLINE, lists.RECALL_HISTORY):
        recalled_df = lists.explode_articles(added_df, kind).select(
            "user_id", "channel_id", "article_id"
        )
        assert_same_rows(recalled_df.toArrow(), stated("online_recall_stream", tiny))


def test_deduplication_keeps_one_source_message_per_payload(spark, small):
    deduplicated_rows = collect_sorted_rows(click_dedupe_stream(spark, small))
    source_messages = connect(small).sql(
        "SELECT payload, message_id, arrived_at FROM topic_messages WHERE topic = 'click-trace' AND payload NOT NULL"
    )
    assert set(deduplicated_rows) < set(source_messages.fetchall())
    assert [payload for payload, _, _ in deduplicated_rows] == sorted(
        {payload for payload, _, _ in source_messages.fetchall()}
    )


@pytest.mark.parametrize("horizon", [None, "400 days"])
def test_duplicates_are_dropped_after_restart(spark, warehouse, tmp_path, horizon):
    late_arrival = datetime(2025, 1, 1)
    duplicates = [
        make_click_message(n, "7", "click", "1", arrived=late_arrival)
        for n in range(10, 1000)
    ]
    for batch in (
        [make_click_message(1, "7", "click", "1")],
        [*duplicates, make_click_message(2, "7", "Click", "1", arrived=late_arrival)],
    ):
        append_source_file(tmp_path, "topic_messages", batch)
        messages_df = Inputs(spark, str(tmp_path)).stream("topic_messages")
        clicks.deduplicate(messages_df, warehouse, None, horizon).awaitTermination()
    assert collect_sorted_rows(
        warehouse[tables.UNIQUE_CLICKS].read(), "message_id"
    ) == [(1,), (2,)]


def test_stream_with_trigger_interval_processes_new_files(spark, warehouse, tmp_path):
    append_source_file(tmp_path, "topic_messages", [])
    query = popularity.track_hot(
        Inputs(spark, str(tmp_path)).stream("topic_messages"), warehouse, interval=1
    )
    try:
        for score in (1, 2):
            append_source_file(
                tmp_path,
                "topic_messages",
                [make_click_message(score, None, "dislike", "5")],
            )
            query.processAllAvailable()
            assert collect_sorted_rows(warehouse[tables.HOT_SCORES].read()) == [
                (1, 5, score)
            ]
    finally:
        query.stop()


def test_online_training_predicts_before_updating_despite_future_dated_samples(
    spark, warehouse, tmp_path
):
    def append_and_train(*records):
        samples = [
            (user, 1, date(2024, 1, day), label, False, np.ones(121))
            for user, day, label in records
        ]
        make_df(spark, samples, tables.SAMPLES.schema).write.mode("append").parquet(
            f"{tmp_path}/samples"
        )
        stream_df = spark.readStream.schema(tables.SAMPLES.schema).parquet(
            f"{tmp_path}/samples"
        )
        train_online(stream_df, warehouse, None).awaitTermination()

    with stop_at(tables.ONLINE_MODELS, after_writing=True):
        append_and_train(
            (1, 1, 1), (2, 2, 0), (3, 2, 0), *[(user, 28, 1) for user in range(10, 60)]
        )
    append_and_train((4, 1, 0), (5, 2, 1), (6, 3, 1))

    assert [
        day.day
        for (day,) in collect_sorted_rows(
            warehouse[tables.ONLINE_MODELS].read(), "learned_day"
        )
    ] == [1, 2, 3, 28]
    predictions = collect_sorted_rows(
        warehouse[tables.ONLINE_PREDICTIONS].read(), "user_id", "probability"
    )
    day1_prob, day2_prob, other_day2_prob, late_day1_prob, late_day2_prob, day3_prob = (
        prob for _, prob in predictions[:6]
    )
    assert day1_prob == late_day1_prob == 0.5
    assert day3_prob < 0.5 < day2_prob == other_day2_prob
    # When the late day 2 sample is scored, day 1 has one positive and one negative sample.
    assert late_day2_prob == pytest.approx(0.5)
