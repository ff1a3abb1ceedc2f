"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import datetime

import pytest

from feedloom.operators import behaviour, lists, popularity, skew, textrank, tfidf
from feedloom.operators.articles import filter_reviewed_between, tokenize
from feedloom.plans.articles import materialize_batch, published_articles
from feedloom.queries import feed
from feedloom.sources import tables
from feedloom.sources.inputs import Inputs
from tests.support import configured, collect_sorted_rows

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_review_time_and_status_filters_are_pushed_down(spark, tiny, plan):
    hourly_df = filter_reviewed_between(
        published_articles(Inputs(spark, tiny)),
        datetime(2024, 1, 1, 5),
        datetime(2024, 1, 1, 6),
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan(hourly_df)))
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(status,2)",
            "GreaterThanOrEqual(review_",
            "LessThan(review_",
        )
    )


def test_batch_id_range_is_pushed_down_to_content_scan(spark, tiny, plan):
    inputs = Inputs(spark, tiny)
    plan_text = plan(
        published_articles(inputs, materialize_batch(inputs.read("news_article_basic")))
    )
    assert re.search(
        r"news_article_content.*\nPushedFilters: .*GreaterThanOrEqual\(article_id",
        plan_text,
    )


def test_list_kind_filter_is_pushed_down(spark, tiny, plan):
    assert "EqualTo(list_kind,als)" in plan(
        lists.explode_articles(Inputs(spark, tiny).read("list_store"), lists.ALS)
    )


@pytest.mark.parametrize(
    ("spec", "key"),
    [(tables.LIST_STORE, "user_id"), (tables.ARTICLE_SIMILAR, "article_id")],
)
def test_batch_key_filter_is_pushed_down_to_every_store_scan(
    spark, tiny, warehouse, plan, monkeypatch, spec, key
):
    source_df = Inputs(spark, tiny).read(spec.name)
    warehouse[spec].append(source_df)
    batch_df = warehouse[spec].append(source_df.orderBy(key).limit(30))
    filtered_df = warehouse[spec].read().transform(skew.make_key_filter(batch_df, key))
    assert {
        f"In({key}" in pushed_filters
        for pushed_filters in re.findall(r"PushedFilters: .*", plan(filtered_df))
    } == {True}
    monkeypatch.setattr(skew, "PUSHED_KEYS", 1)
    assert collect_sorted_rows(
        warehouse[spec].read().transform(skew.make_key_filter(batch_df, key))
    ) == collect_sorted_rows(filtered_df)


def test_daily_merge_does_not_shuffle_unchanged_behaviour_rows(
    spark, tiny, warehouse, capsys
):
    log_df = Inputs(spark, tiny).read("user_action")
    for date_filter in ("dt < '2024-01-31'", "dt = '2024-01-31'"):
        warehouse[tables.BEHAVIOUR].append(
            behaviour.aggregate_user_article_behaviour(log_df.filter(date_filter))
        )
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        warehouse[tables.BEHAVIOUR].read().explain()
    unchanged_plan, updated_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert re.search("BroadcastHashJoin.*LeftAnti", unchanged_plan) and re.search(
        "BroadcastHashJoin.*LeftSemi", updated_plan
    )


def test_term_counts_and_textrank_do_not_shuffle(spark, tiny, plan):
    texts_df = (
        Inputs(spark, tiny)
        .read("news_article_basic")
        .withColumnRenamed("title", "sentence")
    )
    for operator in (tfidf.term_counts, textrank.textrank_keywords):
        assert "Exchange" not in plan(operator(tokenize(texts_df)))


def test_log_is_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, tiny, plan
):
    plan_text = plan(
        behaviour.aggregate_user_article_behaviour(
            spark.read.parquet(f"{tiny}/user_action.parquet")
        )
    )
    assert (
        plan_text.count("RLIKE(action_time") == plan_text.count("hashpartitioning") == 1
    )
    assert "partial_max" in plan_text


def test_hot_lists_prune_columns_and_apply_partial_limit_before_shuffle(
    spark, tiny, plan
):
    plan_text = plan(
        popularity.rank_hot_articles(
            popularity.hot_scores(Inputs(spark, tiny).read("user_action"))
        )
    )
    assert (
        "ReadSchema: struct<channel_id:bigint,param:struct<article_id:string,action:string>>"
        in plan_text
    )
    assert "row_number(), 50, Partial" in plan_text


@pytest.mark.parametrize("query", [feed.feed_history_page, feed.feed_candidates])
def test_feed_queries_require_no_cross_join_or_broadcast(spark, tiny, plan, query):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        assert not re.search("Cartesian|Broadcast", plan(query(spark, tiny)))


def test_no_shuffle_after_joining_feeds_to_shared_articles(spark, tiny, capsys):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        feed.feed_candidates(spark, tiny).explain()
    lines = capsys.readouterr().out.splitlines()
    join_index = next(
        n for n, line in enumerate(lines) if re.search("SortMergeJoin.*copy", line)
    )
    path_to_root, depth = [], len(lines[join_index])
    for line in reversed(lines[: join_index + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            path_to_root = [*path_to_root, line]
            depth = indent
    assert "Exchange" not in "".join(path_to_root)
