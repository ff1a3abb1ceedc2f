"""Replay feed requests in order, so that each sees the state left by the user's earlier requests.

A per-user loop would turn one very active account into a straggler task. However, little of the
work has to be sequential:

* A request can serve a new page only if its timestamp exceeds all earlier ones for its feed. These
  advancing requests are found with a running aggregate.
* Each page consumes at least one article, and an exhausted feed stays exhausted. A feed's article
  count therefore bounds how many advancing requests matter. Only those go through a loop.
* Most feeds have one advancing request and no dependency on the front page, so they need no loop.
* Channel feeds depend only on the front page, so all front pages are replayed before other feeds.
* All other requests are read-only, and later pages have later timestamps. They get the same
  response from the final history as they would have got when processed in order.
"""

from collections import deque
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parsing import empty_id_array
from feedloom.operators import feed, lists
from feedloom.operators.candidates import Recommender
from feedloom.operators.feed import CACHE_SIZE, FROM_CACHE, FROM_RECALL, FROM_WAITING
from feedloom.operators.lists import FEED_KEY, FRONT_PAGE_CHANNEL
from feedloom.operators.ranking import RANKED_PER_FEED
from feedloom.operators.skew import (
    lookup_join,
    with_row_number,
    with_preceding_aggregate,
)
from feedloom.session import arrow_schema, shuffle_partitions
from feedloom.sources.scratch import materialize

_PAGES_TYPE = (
    "array<struct<turn struct<received_at timestamp_ntz, request_id bigint>, "
    "time_stamp bigint, source string, article_ids array<bigint>, next_stamp bigint>>"
)
_REPLAY_SCHEMA = f"user_id bigint, channel_id bigint, pages {_PAGES_TYPE}, cache array<bigint>, waiting array<bigint>"


def replay(
    requests: DataFrame, store: DataFrame, recommender: Recommender
) -> DataFrame:
    """Return responses to valid requests, processed in order of `received_at`, then `request_id`.

    The last page served for each feed holds its final queues in `cache_left` and `waiting_left`.
    """
    store = materialize(
        lists.filter_by_users(
            store.filter(F.col("list_kind") != lists.RECALL_HISTORY), requests
        )
    )
    advancing_requests = materialize(_filter_advancing_requests(requests, store))
    feeds = materialize(_build_feed_states(advancing_requests, store, recommender))

    is_front_page = F.col("channel_id") == FRONT_PAGE_CHANNEL
    front_feeds = _replay_feeds(
        feeds.filter(is_front_page).withColumn(
            "front_pages", F.lit(None).cast(_PAGES_TYPE)
        )
    )
    front_pages = front_feeds.select("user_id", F.col("pages").alias("front_pages"))
    replayed = front_feeds.unionByName(
        _replay_feeds(
            lookup_join(feeds.filter(~is_front_page), front_pages, ["user_id"], "left")
        )
    )

    is_last = F.col("time_stamp") == F.col("final_stamp")
    pages = (
        replayed.withColumn("final_stamp", F.array_max("pages.time_stamp"))
        .select(*FEED_KEY, "final_stamp", "cache", "waiting", F.inline("pages"))
        .select(
            "*",
            "turn.*",
            *(
                F.when(is_last, F.col(name)).alias(f"{name}_left")
                for name in ("cache", "waiting")
            ),
        )
    )
    served_history = lists.to_versions(pages, lists.SERVED_HISTORY, F.col("time_stamp"))
    return _build_responses(
        requests, pages, store.unionByName(served_history, allowMissingColumns=True)
    )


def _request_order() -> Column:
    return F.struct("received_at", "request_id")


def _filter_advancing_requests(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Keep requests whose timestamp exceeds those of the feed's stored history and all its earlier requests."""
    timestamp = F.col("time_stamp")
    first_requests = (
        feed.filter_by_mode(feed.with_mode(requests, store), feed.REFRESH)
        .groupBy(*FEED_KEY, "last_stamp", timestamp)
        .agg(
            F.min(_request_order()).alias("turn"),
            F.min_by("article_num", _request_order()).alias("article_num"),
        )
    )
    with_running_min = with_preceding_aggregate(
        first_requests, FEED_KEY, [timestamp.desc()], "min", F.col("turn"), "beaten_at"
    )
    return with_running_min.filter(
        F.col("beaten_at").isNull() | (F.col("turn") < F.col("beaten_at"))
    ).drop("beaten_at")


def _build_feed_states(
    advancing_requests: DataFrame, store: DataFrame, recommender: Recommender
) -> DataFrame:
    """Return one row per feed with its queues, ranked candidates and the `refreshes` they can serve."""
    demand = advancing_requests.groupBy(*FEED_KEY, "last_stamp").agg(
        F.sum("article_num").alias("asked")
    )
    front_demand = demand.filter(F.col("channel_id") == FRONT_PAGE_CHANNEL).selectExpr(
        "user_id", "asked AS front_asked"
    )
    # Each article served in this feed or on the front page moves one more candidate into the top k.
    depth = RANKED_PER_FEED + F.col("asked") + F.zeroifnull("front_asked")
    feed_depths = lookup_join(demand, front_demand, ["user_id"], "left").select(
        *FEED_KEY, depth.alias("depth")
    )
    feed_states = materialize(
        feed.with_queues(demand.drop("asked"), store)
        .join(recommender.rank(feed_depths, store), list(FEED_KEY), "left")
        .withColumn("ranked", F.coalesce("ranked", empty_id_array()))
    )

    timestamp = F.col("time_stamp")
    article_counts = feed_states.select(
        *FEED_KEY,
        (F.size("cache") + F.size("waiting") + F.size("ranked")).alias("stock"),
    )
    refreshes = (
        lookup_join(
            with_row_number(advancing_requests, FEED_KEY, [timestamp], "number"),
            article_counts,
            FEED_KEY,
        )
        .filter(F.col("number") <= F.col("stock"))
        .groupBy(*FEED_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(timestamp, "turn", "article_num"))
            ).alias("refreshes")
        )
    )
    return feed_states.join(refreshes, list(FEED_KEY))


def _replay_feeds(feeds: DataFrame) -> DataFrame:
    schema = arrow_schema(_REPLAY_SCHEMA)

    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_serve_sequentially(row) for row in batch.to_pylist()], schema
            )

    is_independent = (F.size("refreshes") == 1) & F.col("front_pages").isNull()
    sequential_feeds = feeds.filter(~is_independent).repartition(
        shuffle_partitions(feeds.sparkSession), *FEED_KEY
    )
    return materialize(
        sequential_feeds.mapInArrow(replay_batches, _REPLAY_SCHEMA).union(
            _serve_single_refresh(feeds.filter(is_independent))
        )
    )


def _serve_single_refresh(feeds: DataFrame) -> DataFrame:
    """Serve feeds with one refresh and no front-page dependency, with the same result as `_serve_sequentially`."""
    candidates = F.when(
        F.col("scored"), F.slice("ranked", 1, RANKED_PER_FEED)
    ).otherwise(F.col("ranked"))
    served = feed.serve_page(feeds.select("*", F.inline("refreshes")), candidates)
    page = F.struct(
        "turn",
        "time_stamp",
        "source",
        "article_ids",
        F.col("last_stamp").alias("next_stamp"),
    )
    pages = F.array_compact(F.array(F.when(F.size("article_ids") > 0, page)))
    return served.select(*FEED_KEY, pages, "cache_left", "waiting_left")


def _serve_sequentially(state: dict) -> dict:
    """Serve one feed's refreshes until it is exhausted; `feed.serve_page` is the DataFrame version of one step."""
    cache = deque(state["cache"])
    waiting = deque(state["waiting"])
    front_pages = deque(state["front_pages"] or [])
    pages = []
    seen = set()
    last_stamp = state["last_stamp"]
    # Each recall's articles are all served before the next recall, so one iterator can be shared.
    unseen = (article for article in state["ranked"] if article not in seen)
    for request in state["refreshes"]:
        while front_pages and _request_sort_key(
            front_pages[0]["turn"]
        ) < _request_sort_key(request["turn"]):
            seen.update(front_pages.popleft()["article_ids"])
        if cache:
            source, queue = FROM_CACHE, cache
        elif waiting:
            source, queue = FROM_WAITING, cache
            cache.extend(_dequeue(waiting, CACHE_SIZE))
        else:
            source, queue = FROM_RECALL, waiting
            waiting.extend(islice(unseen, RANKED_PER_FEED if state["scored"] else None))
        page = _dequeue(queue, request["article_num"])
        if not page:
            break
        pages.append(
            {**request, "source": source, "article_ids": page, "next_stamp": last_stamp}
        )
        seen.update(page)
        last_stamp = request["time_stamp"]
    return {**state, "pages": pages, "cache": list(cache), "waiting": list(waiting)}


def _request_sort_key(request: dict) -> tuple:
    return request["received_at"], request["request_id"]


def _dequeue(queue: deque, count: int) -> list[int]:
    return [queue.popleft() for _ in range(min(count, len(queue)))]


def _build_responses(
    requests: DataFrame, pages: DataFrame, final_store: DataFrame
) -> DataFrame:
    """Union the served pages with the responses to all remaining requests."""
    remaining = materialize(
        feed.with_mode(requests.join(pages, "request_id", "left_anti"), final_store)
    )
    history_pages = feed.with_history_pages(
        feed.filter_by_mode(remaining, feed.HISTORY), final_store
    )
    empty_pages = feed.filter_by_mode(remaining, feed.REFRESH).withColumns(
        {
            "source": F.lit(FROM_RECALL),
            "article_ids": empty_id_array(),
            "next_stamp": F.col("last_stamp"),
        }
    )
    columns = [
        "request_id",
        "received_at",
        *FEED_KEY,
        "time_stamp",
        "source",
        "article_ids",
        "next_stamp",
    ]
    read_only = history_pages.select(columns).unionByName(empty_pages.select(columns))
    return pages.select(*columns, "cache_left", "waiting_left").unionByName(
        read_only, allowMissingColumns=True
    )
