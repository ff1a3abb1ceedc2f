"""Tests that the recall job filters its lookup table before joining it to the candidates."""

from datetime import datetime
from itertools import product
from unittest import mock

from feedloom.operators import recall
from feedloom.plans.recall import update_recall
from feedloom.sources import tables
from tests.support import make_df, collect_sorted_rows


def test_channel_lookup_is_filtered_to_candidate_articles(spark, warehouse):
    now = datetime(2024, 2, 1)
    pairs = list(product(range(3), range(4)))
    clicks = [
        (user, article, now, 1, False, True, False, True, None)
        for user, article in pairs
    ]
    warehouse[tables.BEHAVIOUR].replace(make_df(spark, clicks, tables.BEHAVIOUR.schema))
    articles_df = make_df(
        spark,
        [(article, article % 2) for article in range(1, 500)],
        "article_id long, channel_id long",
    )
    with mock.patch.object(
        recall, "in_article_channel", wraps=recall.in_article_channel
    ) as lookup_spy:
        actual = collect_sorted_rows(
            update_recall(articles_df, warehouse, now),
            "user_id",
            "article_id",
            "channel_id",
        )
    assert actual == [
        (user, article, article % 2) for user, article in pairs if article
    ]
    assert collect_sorted_rows(lookup_spy.call_args.args[1], "article_id") == [
        (1,),
        (2,),
        (3,),
    ]
