"""Tests for feeds: hand-computed cases, and batch replay checked against a sequential reference implementation."""

import hashlib
import json
import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from feedloom.operators import candidates, experiments, feed
from feedloom.operators.click_model import LinearModel
from feedloom.operators.experiments import Arm
from feedloom.operators.ranking import Scores, build_scores
from feedloom.plans import serving
from feedloom.plans.stores import import_tables
from feedloom.queries import feed as queries
from feedloom.queries.parameters import fixed_wide_deep_model
from feedloom.queries.shared import fixed_recommender
from feedloom.queries.streams import feed_state_stream, request_service_stream
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from feedloom.streaming.serving import run_service
from tests.compare import assert_same_rows, connect, stated
from tests.feed_by_hand import ReferenceFeed, network_margin
from tests.support import (
    append_source_file,
    make_df,
    make_inputs,
    collect_sorted_rows,
    stop_at,
)

START = datetime(2024, 2, 2)


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Build inputs with a few high-traffic users, long shared lists with tied scores, and feeds that get exhausted."""
    rng = random.Random(5)
    users = range(1, 7)
    channels = (0, 1, 2)
    hour_ms = 3_600_000

    def sample_article_list(size_limit):
        return str(rng.choices(range(600), k=rng.randrange(size_limit)))

    size_limits = {
        "als": 150,
        "content": 20,
        "online": 20,
        "history_recommend": 90,
        "cache": 15,
        "wait_recommend": 170,
    }
    store_rows = [
        (
            user,
            channel,
            kind,
            version * (10**7 if kind == "cache" else 1) * hour_ms,
            sample_article_list(size_limit),
        )
        for user in users
        for channel in channels
        for kind, size_limit in size_limits.items()
        for version in rng.sample(range(-2, 9), rng.randrange(3))
    ]
    requests = [
        (
            request_id,
            START + timedelta(seconds=i // 3),
            "feed",
            str(rng.choice([1, 1, 1, *users])),
            rng.choice(channels),
            None,
            rng.choice([1, 5, 10, 10, 20, 60, 150, 0, None] + [2**31 - 1] * (i > 600)),
            (i + rng.choice([0, 0, 0, 5, -40, -i, -i - 9])) * hour_ms // 7,
        )
        for i, request_id in enumerate(rng.sample(range(700), 700))
    ]
    # Scores cluster at a few levels; within a level they are equal or differ by less than the rounding precision.
    score_offsets = [0, 0, 4e-8, 1.3e-7]
    article_features = [
        (n, [rng.randrange(6) + rng.choice(score_offsets)] + [0.0] * 110)
        for n in range(0, 600, 2)
    ]
    return make_inputs(
        spark,
        tmp_path_factory.mktemp("busy"),
        list_store=store_rows,
        serve_requests=requests,
        topic_messages=[
            (n, "new-article", START, f"{n % 2},{rng.randrange(600)}")
            for n in range(1600)
        ],
        ctr_feature_user=[
            (user, channel, [rng.random()] * 10)
            for user in users[:4]
            for channel in channels
        ],
        ctr_feature_article=article_features,
    )


def read_responses(warehouse):
    return collect_sorted_rows(
        warehouse[tables.FEED_RESPONSES].read(),
        "request_id",
        "source",
        "article_ids",
        "next_stamp",
    )


def test_history_paginates_in_reverse_chronological_order(spark):
    pages = {100: "[1, 2]", 200: "cut off", 9_000_000: "[4]"}
    store_df = make_df(
        spark,
        [(7, 1, "history_recommend", ts, text) for ts, text in pages.items()],
        "list_store",
    )
    requests = [(7, 1, ts) for ts in (-1, 100, 250, 250, 8_000_000, 9_000_000)] + [
        (8, 1, 300)
    ]
    result_df = feed.with_history_pages(
        make_df(spark, requests, "user_id long, channel_id long, time_stamp long"),
        store_df,
    )
    assert collect_sorted_rows(
        result_df, "time_stamp", "page_stamp", "article_ids", "next_stamp"
    ) == [
        (-1, None, [], 0),
        (100, 100, [1, 2], 0),
        (250, 200, [], 100),
        (250, 200, [], 100),
        (300, None, [], 0),
        (8_000_000, 200, [], 100),
        (9_000_000, 9_000_000, [4], 200),
    ]


def test_serve_page_falls_back_from_cache_to_waiting_list_to_ranking(spark):
    waiting = list(range(130))
    refreshes_df = make_df(
        spark,
        [([5, 4], [9], 3), ([], waiting, 10), ([], waiting, 150), ([], [], 3)],
        "cache array<bigint>, waiting array<bigint>, article_num int",
    )
    served_df = feed.serve_page(refreshes_df, F.lit([9, 4, 7, 2]))
    assert collect_sorted_rows(
        served_df, "source", "article_ids", "cache_left", "waiting_left"
    ) == [
        ("cache", [5, 4], [], [9]),
        ("recall", [9, 4, 7], [], [2]),
        ("wait", waiting[:10], waiting[10:100], waiting[100:]),
        ("wait", waiting[:100], [], waiting[100:]),
    ]


def test_each_arm_recalls_from_its_own_sources(spark):
    arms = (Arm("own", "0123456789abcd", (100, 104)), Arm("shared", "ef", (103, 104)))
    personalized_arm_user, shared_arm_user = 1, 5
    store_df = make_df(
        spark,
        [
            (user, 1, "als", 1, "[1, 3]")
            for user in (personalized_arm_user, shared_arm_user)
        ],
        "list_store",
    )
    shared_df = make_df(
        spark,
        [(1, 2, 103), (1, 3, 104)],
        "channel_id bigint, article_id bigint, source int",
    )
    assert collect_sorted_rows(
        candidates.merge_candidates(store_df, store_df, shared_df, arms),
        "user_id",
        "article_id",
        "sources",
    ) == [
        (personalized_arm_user, 1, [100]),
        (personalized_arm_user, 3, [100, 104]),
        (shared_arm_user, 2, [103]),
        (shared_arm_user, 3, [104]),
    ]
    with pytest.raises(ValueError, match="buckets"):
        experiments.assign_arm(F.col("user_id"), arms[:1])


@pytest.mark.parametrize(
    "name", ["feed_candidates", "feed_split", "feed_recommend", "tracking_params"]
)
def test_replicating_long_shared_lists_preserves_all_candidates(
    busy, name, monkeypatch
):
    monkeypatch.setattr(candidates, "FEEDS_PER_COPY", 2)
    assert_same_rows(
        getattr(queries, name)(busy.spark, busy.location).toArrow(),
        stated(name, busy.location),
    )


def test_shared_articles_break_rounded_score_ties_by_id(spark):
    scores = Scores(
        make_df(
            spark, [(7, 1, 0.0)], "user_id bigint, channel_id bigint, user_score double"
        ),
        make_df(
            spark,
            [(n, n * 1e-11) for n in range(50)],
            "article_id bigint, article_score double",
        ),
    )
    shared_df = scores.articles.selectExpr(
        "1L AS channel_id", "article_id", "103 AS source"
    )
    feeds_df = make_df(
        spark, [(7, 1, 3)], "user_id bigint, channel_id bigint, depth int"
    )
    recommender = candidates.Recommender(
        shared_df, {"linear": scores}, block_articles=4
    )
    ranked_df = recommender.rank(feeds_df, make_df(spark, [], "list_store"))
    assert collect_sorted_rows(ranked_df, "ranked") == [([0, 1, 2],)]


def test_unordered_serving_writes_pages_queues_and_rejects_exactly_once(
    busy, warehouse
):
    import_tables(busy, warehouse, tables.LIST_STORE)
    requests_df = busy.read("serve_requests")
    recommender = fixed_recommender(busy)
    with stop_at(tables.LIST_STORE):
        serving.serve_feed_requests(
            requests_df, recommender, warehouse, "noon", in_order=False
        )
    updated_recommender = replace(
        recommender, shared=recommender.shared.filter("article_id > 500")
    )
    serving.serve_feed_requests(
        requests_df, updated_recommender, warehouse, "noon", in_order=False
    )

    responses_df = warehouse[tables.FEED_RESPONSES].read()
    assert (
        responses_df.count() + warehouse[tables.INVALID_REQUESTS].read().count() == 700
    )
    refreshes_df = responses_df.filter("source != 'history'")
    assert collect_sorted_rows(
        responses_df.filter("waiting_left IS NOT NULL"), "request_id"
    ) == collect_sorted_rows(refreshes_df, "request_id")
    added_df = (
        warehouse[tables.LIST_STORE]
        .read()
        .drop("signed_ids")
        .exceptAll(busy.read("list_store"))
    )
    pages = (
        refreshes_df.filter("size(article_ids) > 0")
        .orderBy("received_at", "request_id")
        .collect()
    )
    latest_page_by_key = {
        (page.user_id, page.channel_id, page.time_stamp): str(page.article_ids)
        for page in pages
    }
    stored_rows = collect_sorted_rows(
        added_df, "user_id", "channel_id", "version_ts", "article_list"
    )
    assert stored_rows == sorted(
        (*key, text) for key, text in latest_page_by_key.items()
    )


def test_replay_of_high_traffic_users_matches_reference(busy, warehouse):
    import_tables(busy, warehouse, tables.LIST_STORE)
    recommender = replace(fixed_recommender(busy), block_articles=4)
    serving.serve_feed_requests(
        busy.read("serve_requests"), recommender, warehouse, "noon"
    )
    reference = ReferenceFeed(busy.location)
    assert {(source, bool(page)) for _, source, page, _ in reference.answers} > {
        ("recall", False),
        ("wait", True),
    }
    assert read_responses(warehouse) == reference.answers
    assert collect_sorted_rows(serving.feed_summary(warehouse)) == reference.summary()


def test_responses_are_unaffected_by_batch_boundaries_and_restart(
    busy, warehouse, tmp_path
):
    import_tables(busy, warehouse, tables.LIST_STORE)
    sorted_requests = (
        connect(busy.location)
        .sql("FROM serve_requests ORDER BY received_at, request_id")
        .to_arrow_table()
    )

    def run_stream():
        requests_df = Inputs(busy.spark, str(tmp_path)).stream("serve_requests")
        run_service(
            requests_df, warehouse, None, lambda _: fixed_recommender(busy)
        ).awaitTermination()

    append_source_file(tmp_path, "serve_requests", sorted_requests[:150])
    with stop_at(tables.LIST_STORE):
        run_stream()
    append_source_file(tmp_path, "serve_requests", sorted_requests[150:])
    warehouse[tables.LIST_STORE].compact(beyond=0)
    run_stream()
    reference = ReferenceFeed(busy.location)
    assert read_responses(warehouse) == reference.answers
    assert collect_sorted_rows(serving.feed_summary(warehouse)) == reference.summary()


def test_request_replay_and_stream_match_reference(spark, small):
    reference = ReferenceFeed(small)
    assert collect_sorted_rows(queries.feed_replay(spark, small)) == reference.answers
    assert collect_sorted_rows(feed_state_stream(spark, small)) == reference.summary()


def test_wide_deep_model_scores_every_block_of_long_shared_list(busy):
    scores = build_scores(
        fixed_wide_deep_model(),
        busy.read("ctr_feature_user"),
        busy.read("ctr_feature_article"),
    )
    arms = [Arm("all", "0123456789abcdef", experiments.ARMS[0].sources, "wide_deep")]
    recommender = candidates.Recommender(
        fixed_recommender(busy).shared, {"wide_deep": scores}, arms, block_articles=16
    )
    feed_keys = [(1, 0), (2, 1), (6, 1)]
    reference = ReferenceFeed(busy.location, False, lambda _: network_margin)
    feeds_df = make_df(
        busy.spark, feed_keys, "user_id bigint, channel_id bigint"
    ).withColumn("depth", F.lit(100))
    actual = collect_sorted_rows(
        recommender.rank(feeds_df, busy.read("list_store")),
        "user_id",
        "channel_id",
        "ranked",
    )
    assert actual == [(*key, reference.ranked(*key)) for key in feed_keys]
