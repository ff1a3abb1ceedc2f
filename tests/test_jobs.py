"""Tests that batch jobs are idempotent and recover from failures without losing or duplicating data."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from feedloom.functions.times import to_epoch_millis
from feedloom.operators import lists
from feedloom.operators.articles import tokenize
from feedloom.operators.behaviour import aggregate_user_article_behaviour
from feedloom.operators.recall import exclude_recalled
from feedloom.plans import articles, recall, stores, users
from feedloom.plans.cycle import run_cycle
from feedloom.queries.parameters import AS_OF, PROFILE_DAY, RUN_TIME
from feedloom.queries.shared import store_earlier_articles
from feedloom.sources import tables
from feedloom.sources.log import ActionLog
from tests.support import (
    make_action_row,
    make_click_message,
    make_df,
    make_inputs,
    collect_sorted_rows,
    stop_at,
)

RUN_STAMP = to_epoch_millis(RUN_TIME)
ARTICLE_TABLES = (
    tables.ARTICLE_DATA,
    tables.TFIDF_KEYWORDS,
    tables.TEXTRANK_KEYWORDS,
    tables.ARTICLE_PROFILE,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Build inputs with two old articles, two reviewed in the last hour, one just after it and one never reviewed."""
    review_times = [
        "2024-01-01",
        "2024-01-02",
        "2024-01-31 23:00",
        "2024-01-31 23:59:59.999999",
        "2024-02-01 00:00",
        None,
    ]
    return make_inputs(
        spark,
        tmp_path_factory.mktemp("inputs"),
        news_article_basic=[
            (n, 1, None, time and datetime.fromisoformat(time), 2)
            for n, time in enumerate(review_times, 1)
        ],
        news_article_content=[
            (n, "red green" if n % 2 else "red blue") for n in range(1, 7)
        ],
        word_vectors=[
            (1, word, [value] * 100)
            for word, value in (("red", 0.0), ("green", 1.0), ("blue", -1.0))
        ],
        user_profile=[(7, None, date(2000, 2, 2)), (9, 1, None)],
        user_action=[
            make_action_row(
                "7", "exposure", "[1, 2]", "2024-01-25 10:00:00", day=date(2024, 1, 25)
            ),
            make_action_row("7", "read", "1", read_time="9"),
            make_action_row("7", "read", "1", read_time="1001"),
            make_action_row("8", "click", "2"),
            make_action_row("guest", "click", "2"),
            make_action_row("guest", "click", "2"),
        ],
        article_similar=[
            (1, 50, 0.1),
            (1, 51, 0.2),
            (1, 2, 0.3),
            (1, -4, 0.4),
            (3, 1, 1.9),
        ],
        list_store=[
            (7, 1, "history_recall", RUN_STAMP, "[50]"),
            (7, 1, "history_recommend", 1_706_781_600_000, "[1]"),
        ],
    )


def list_warehouse_files(warehouse):
    return set(Path(warehouse.root).rglob("*"))


def article_ids(warehouse, spec):
    return [
        article_id
        for (article_id,) in collect_sorted_rows(warehouse[spec].read(), "article_id")
    ]


def test_hourly_job_requires_vocabulary_and_writes_nothing_for_empty_hour(
    inputs, warehouse
):
    articles.update_last_hour(inputs, warehouse, RUN_TIME - timedelta(hours=1))
    with pytest.raises(LookupError, match="vocabulary"):
        articles.update_last_hour(inputs, warehouse, RUN_TIME)
    assert not list_warehouse_files(warehouse)


def test_backfill_completes_partially_written_hour_without_duplicates(
    inputs, warehouse
):
    articles.refit_vocabulary(tokenize(articles.published_articles(inputs)), warehouse)
    with stop_at(tables.TEXTRANK_KEYWORDS):
        articles.update_last_hour(inputs, warehouse, RUN_TIME)
    report_df = articles.catch_up(
        inputs, warehouse, datetime(2024, 1, 31, 22), RUN_TIME + timedelta(hours=1)
    )
    assert [
        (hour.hour, *counts) for hour, *counts in collect_sorted_rows(report_df)
    ] == [(22, 0, 0), (23, 2, 2), (0, 1, 1)]
    per_article_ids = [3, 4, 5]
    per_keyword_ids = [3, 3, 4, 4, 5, 5]
    assert [article_ids(warehouse, spec) for spec in ARTICLE_TABLES] == [
        per_article_ids,
        per_keyword_ids,
        per_keyword_ids,
        per_article_ids,
    ]

    files_before = list_warehouse_files(warehouse)
    articles.update_last_hour(inputs, warehouse, RUN_TIME)
    assert list_warehouse_files(warehouse) == files_before


def test_hourly_job_records_completed_hour_and_skips_it_on_rerun(
    inputs, warehouse, monkeypatch
):
    vocabulary_df = articles.refit_vocabulary(
        tokenize(articles.published_articles(inputs)), warehouse
    )
    assert (
        collect_sorted_rows(warehouse[tables.IDF_KEYWORDS].read())
        == collect_sorted_rows(vocabulary_df, "keyword", "idf", "word_index")
        != []
    )
    articles.update_last_hour(inputs, warehouse, RUN_TIME)
    assert collect_sorted_rows(warehouse[tables.FINISHED_HOURS].read()) == [
        (datetime(2024, 1, 31, 23),)
    ]

    files_before = list_warehouse_files(warehouse)
    monkeypatch.setattr(
        articles,
        "published_articles",
        lambda *_: pytest.fail("the hour was read again"),
    )
    articles.update_last_hour(inputs, warehouse, RUN_TIME)
    assert list_warehouse_files(warehouse) == files_before
    assert collect_sorted_rows(
        articles.catch_up(inputs, warehouse, datetime(2024, 1, 31, 23), RUN_TIME),
        "profiles",
    ) == [(2,)]


def test_als_evaluation_counts_unscored_rows(spark, warehouse):
    train_rows = [
        make_action_row("7", "click", "1", "2024-01-20 10:00:00"),
        make_action_row("8", "click", "2", "2024-01-20 10:00:00"),
    ]
    holdout_rows = [
        make_action_row("7", "click", "2"),
        make_action_row("7", "click", "3"),
        make_action_row("9", "click", "1"),
    ]
    users.rebuild_behaviour(
        make_df(spark, train_rows + holdout_rows, "user_action"), warehouse
    )
    assert collect_sorted_rows(
        recall.evaluate_als(warehouse, datetime(2024, 1, 30)), "user_id", "article_id"
    ) == [(7, 2)]
    assert collect_sorted_rows(warehouse[tables.ALS_METRICS].read()) == [(1, 2, None)]


def test_user_job_skips_day_without_log_partition(inputs, warehouse):
    stores.import_log(inputs, warehouse)
    files_before = list_warehouse_files(warehouse)
    assert {
        path.name for path in files_before if path.parent.name == "user_action"
    } == {"2024-01-25", "2024-01-31"}
    users.update_profiles(
        inputs.read("user_profile"), warehouse, date(2024, 1, 26), AS_OF
    )
    assert list_warehouse_files(warehouse) == files_before


def test_user_job_rerun_includes_late_arriving_actions(spark, inputs, warehouse):
    stores.import_log(inputs, warehouse)
    warehouse[tables.ARTICLE_PROFILE].replace(
        make_df(spark, [(1, 4, [], ["red"])], tables.ARTICLE_PROFILE.schema)
    )
    users.update_profiles(inputs.read("user_profile"), warehouse, PROFILE_DAY, AS_OF)
    assert collect_sorted_rows(warehouse[tables.USER_LABELS].read()) == [
        (7, 4, "red", 1, 5 + 2)
    ]

    late_actions_df = make_df(
        spark,
        [make_action_row("7", "share", "1"), make_action_row("7", None, "")],
        "user_action",
    )
    ActionLog(warehouse).append(late_actions_df, "later")
    users.update_profiles(inputs.read("user_profile"), warehouse, PROFILE_DAY, AS_OF)
    assert collect_sorted_rows(warehouse[tables.USER_LABELS].read()) == [
        (7, 4, "red", 1, 5 + 2 + 3)
    ]
    assert collect_sorted_rows(warehouse[tables.USER_INFO].read()) == [
        (7, None, 23),
        (9, 1, 0),
    ]
    rejection_reasons = collect_sorted_rows(
        warehouse[tables.REJECTED_ACTIONS].read(), "verdict"
    )
    assert rejection_reasons == [("bad_article",), ("bad_user",), ("bad_user",)]


def test_read_times_compare_numerically_unless_text_mode_is_enabled(spark):
    log_df = make_df(
        spark,
        [
            make_action_row("7", "read", "1", read_time=text)
            for text in ("0900", "80", "")
        ],
        "user_action",
    )
    for as_text, expected_max in ((False, 900), (True, "80")):
        assert collect_sorted_rows(
            aggregate_user_article_behaviour(log_df, as_text), "read_time"
        ) == [(expected_max,)]


def test_content_recall_preserves_existing_versions_and_later_run_adds_nothing(
    inputs, warehouse
):
    stores.import_tables(inputs, warehouse, tables.LIST_STORE, tables.ARTICLE_SIMILAR)
    users.rebuild_behaviour(inputs.read("user_action"), warehouse)
    with stop_at(tables.LIST_STORE, after_writing=True):
        recall.update_content_recall(warehouse, RUN_TIME)
    assert collect_sorted_rows(
        recall.update_content_recall(warehouse, RUN_TIME), "article_list"
    ) == [("[2, 51]",)]
    assert (
        collect_sorted_rows(
            recall.update_content_recall(warehouse, RUN_TIME + timedelta(hours=3))
        )
        == []
    )
    assert collect_sorted_rows(
        lists.filter_by_kind(
            warehouse[tables.LIST_STORE].read(), "content", "history_recall"
        )
    ) == [
        (7, 1, "content", RUN_STAMP, "[2, 51]", [-4, 2, 51]),
        (7, 1, "history_recall", RUN_STAMP, "[50]", None),
        (7, 1, "history_recall", RUN_STAMP + 1, "[2, 51]", [-4, 2, 51]),
    ]


def test_exclude_recalled_can_skip_oldest_history_version(spark):
    store_df = make_df(
        spark,
        [(7, 1, "history_recall", 1, "[1]"), (7, 1, "history_recall", 2, "[2]")],
        "list_store",
    )
    candidates_df = make_df(
        spark,
        [(7, 1, 1), (7, 1, 2), (7, 2, 2)],
        "user_id long, channel_id long, article_id long",
    )
    assert collect_sorted_rows(exclude_recalled(candidates_df, store_df)) == [(7, 2, 2)]
    assert collect_sorted_rows(
        exclude_recalled(candidates_df, store_df, skip_oldest=True)
    ) == [(7, 1, 1), (7, 2, 2)]


def test_upsert_exposures_is_idempotent_and_keeps_latest_message(
    spark, inputs, warehouse
):
    stores.import_tables(inputs, warehouse, tables.LIST_STORE)
    exposures_df = make_df(
        spark,
        [
            make_click_message(2, "7", "exposure", "[]"),
            make_click_message(1, "7", "exposure", "[5]"),
        ],
        "topic_messages",
    )
    for _ in range(2):
        stores.upsert_exposures(exposures_df, warehouse)
        stored_rows = collect_sorted_rows(
            warehouse[tables.LIST_STORE].read(), "list_kind", "article_list"
        )
        assert stored_rows == [("history_recall", "[50]"), ("history_recommend", "[]")]


def test_cycle_writes_exactly_once_despite_failure_in_each_job(inputs, warehouse):
    store_earlier_articles(inputs, warehouse)
    stores.import_log(inputs, warehouse)
    stores.import_tables(inputs, warehouse, tables.LIST_STORE, tables.ARTICLE_SIMILAR)
    args = inputs, inputs.read("word_vectors"), warehouse, RUN_TIME
    for spec in (
        tables.ARTICLE_PROFILE,
        tables.ARTICLE_VECTOR,
        tables.BEHAVIOUR,
        tables.LIST_STORE,
    ):
        with stop_at(spec, after_writing=True):
            run_cycle(*args)
    assert run_cycle(*args) == ["recall"]
    assert run_cycle(*args) == []

    for spec in (tables.ARTICLE_DATA, tables.ARTICLE_PROFILE, tables.ARTICLE_VECTOR):
        assert article_ids(warehouse, spec) == [1, 2, 3, 4]
    assert collect_sorted_rows(
        warehouse[tables.ARTICLE_SIMILAR].read().filter("article_id > 1")
    ) == [(3, 1, 0.0), (4, 2, 0.0)]
    labels = collect_sorted_rows(
        warehouse[tables.USER_LABELS].read(), "user_id", "topic"
    )
    assert labels == [(7, "green"), (7, "red"), (8, "blue"), (8, "red")]
    assert collect_sorted_rows(
        warehouse[tables.LIST_STORE].read().filter("user_id = 7"),
        "list_kind",
        "article_list",
    ) == [
        ("als", "[1, 2]"),
        ("content", "[51]"),
        ("history_recall", "[1, 2]"),
        ("history_recall", "[50]"),
        ("history_recall", "[51]"),
        ("history_recommend", "[1]"),
    ]
