"""Tests for topic weights and user ages against hand-computed values."""

from datetime import date, datetime, timedelta

import pytest

from feedloom.operators import interests, skew
from feedloom.sources import tables
from tests.support import make_df, collect_sorted_rows

AS_OF = datetime(2024, 2, 1)


@pytest.mark.parametrize("hot_rows", [1, 100])
def test_weights_decay_by_whole_days_regardless_of_skew_threshold(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    behaviour_rows = [
        (7, 1, AS_OF - timedelta(days=6), 9, True, False, False, True, 1500),
        (
            7,
            2,
            AS_OF - timedelta(hours=23, minutes=59),
            9,
            False,
            True,
            False,
            True,
            None,
        ),
        (
            7,
            3,
            AS_OF - timedelta(hours=23, minutes=59),
            9,
            False,
            False,
            True,
            True,
            1000,
        ),
        (7, 4, AS_OF, 9, True, True, True, True, None),
        (8, 3, AS_OF + timedelta(days=3), None, False, False, False, True, None),
    ]
    profile_rows = [
        (1, 5, [], ["old", "all"]),
        (2, 5, [], ["all"]),
        (3, 5, [], ["all"]),
        (4, None, [], ["all"]),
    ]
    args = (
        make_df(spark, behaviour_rows, tables.BEHAVIOUR.schema),
        make_df(spark, profile_rows, tables.ARTICLE_PROFILE.schema),
        AS_OF,
    )
    assert collect_sorted_rows(interests.latest_label_weights(*args)) == [
        (7, 5, "all", 3, 3.0),
        (7, 5, "old", 1, pytest.approx(1.697268)),
        (8, 5, "all", 3, 1.0),
    ]
    assert collect_sorted_rows(interests.total_label_weights(*args))[0] == (
        7,
        5,
        "all",
        3,
        pytest.approx(1.697268 + 6 + 3),
    )


def test_age_counts_completed_years(spark):
    birthdays = [
        date(2000, 2, 1),
        date(2000, 2, 2),
        date(2000, 2, 29),
        date(2030, 1, 1),
        None,
    ]
    users_df = make_df(
        spark,
        [(n, None, birthday) for n, birthday in enumerate(birthdays)],
        "user_profile",
    )
    assert [
        age
        for _, _, age in collect_sorted_rows(
            interests.basic_info(users_df, AS_OF.date())
        )
    ] == [24, 23, 23, -6, 0]
