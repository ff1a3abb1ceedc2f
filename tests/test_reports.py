"""Tests for sessionization and A/B test significance, using logs small enough to verify by hand."""

import pytest

from feedloom.operators.behaviour import parse_behaviour_events
from feedloom.operators.experiments import click_significance
from feedloom.operators.sessions import sessionize
from tests.support import make_action_row, make_df, collect_sorted_rows

IMPRESSIONS_SCHEMA = (
    "algorithm_combine string, user_id bigint, article_id bigint, clicked boolean"
)


def test_session_ends_only_after_gap_over_30_minutes(spark):
    times = ["10:00:00", "10:00:00", "10:30:00", "10:59:59", "11:30:00"]
    actions = [
        make_action_row("1", "click", "7", f"2024-01-31 {time}") for time in times
    ] + [make_action_row("2", "exposure", "[7, 8]")]
    sessions = collect_sorted_rows(
        sessionize(parse_behaviour_events(make_df(spark, actions, "user_action")))
    )
    assert [
        (user, f"{start:%T}", f"{end:%T}", *counts)
        for user, start, end, *counts in sessions
    ] == [
        (1, "10:00:00", "10:59:59", 4, 4),
        (1, "11:30:00", "11:30:00", 1, 1),
        (2, "10:00:00", "10:00:00", 2, 0),
    ]


def test_significance_clusters_impressions_by_user(spark):
    # Two users who click everything or nothing count as two observations, regardless of impression count.
    impressions = [
        ("Algo-1", user, article, user == 1) for user in (1, 2) for article in range(50)
    ]
    impressions += [("Algo-2", 3, 1, True), ("Algo-2", 4, 1, True), (None, 5, 1, False)]
    assert collect_sorted_rows(
        click_significance(make_df(spark, impressions, IMPRESSIONS_SCHEMA))
    ) == [
        ("Algo-1", 2, 100, 50, 0.5, pytest.approx(0.5), None, None),
        ("Algo-2", 2, 2, 2, 1.0, 0.0, 0.5, pytest.approx(1.0)),
        ("unknown", 1, 1, 0, 0.0, None, -0.5, None),
    ]


def test_significance_is_null_without_control_group(spark):
    result_df = click_significance(
        make_df(spark, [("Algo-2", 1, 1, True)], IMPRESSIONS_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "difference", "z_score") == [(None, None)]
