"""Sequential reference implementation of the feed rules, used to validate the bulk replay."""

from collections import defaultdict
from functools import cache

import numpy as np

from feedloom.queries.parameters import FIXED_MODEL
from tests.compare import connect, stated


def linear_margin(features: tuple[float, ...]) -> float:
    return FIXED_MODEL.intercept + np.dot(features, FIXED_MODEL.weights)


@cache
def _make_layer_weights(inputs: int, units: int) -> np.ndarray:
    return np.fromfunction(
        lambda i, j: np.cos((i + 1) * (j + 1)) / np.sqrt(inputs), (inputs, units)
    )


@cache
def network_margin(features: tuple[float, ...]) -> float:
    """Return the log-odds predicted by the fixed-weight neural network."""
    channel_id = int(features[0]) if 1 <= int(features[0]) <= 25 else 0
    means = [
        round(np.mean(group), 6)
        for group in (features[1:101], features[101:111], features[111:])
    ]
    activations = np.append(np.sin(channel_id * np.arange(1, 26)), means)
    for units in (1024, 512, 256):
        activations = np.maximum(
            activations @ _make_layer_weights(len(activations), units), 0
        )
    return (activations @ _make_layer_weights(256, 1)).item() + np.cos(channel_id) / 10


class ReferenceFeed:
    """Reference feed service. If `in_order` is False, every request is served from the initial list state."""

    def __init__(
        self,
        data_dir: str,
        in_order: bool = True,
        get_model=lambda user_id: linear_margin,
    ):
        self.in_order, self.model_of = in_order, get_model

        def fetch_rows(name):
            return stated(name, data_dir).to_pylist()

        self.lists = defaultdict(dict)
        for row in fetch_rows("typed_versions"):
            self.lists[row["user_id"], row["channel_id"], row["list_kind"]][
                row["version_ts"]
            ] = row["article_ids"]
        self.shared = defaultdict(set)
        for row in fetch_rows("new_by_recency") + fetch_rows("hot_top50"):
            self.shared[row["channel_id"]].add(row["article_id"])
        self.users = {
            (row["user_id"], row["channel_id"]): row["of_user"]
            for row in fetch_rows("usable_user_features")
        }
        self.articles = {
            row["article_id"]: row for row in fetch_rows("usable_article_features")
        }

        user_by_request = {
            row["request_id"]: row["user_id"] for row in fetch_rows("feed_mode")
        }
        in_order = connect(data_dir).sql(
            "SELECT request_id, channel_id, time_stamp, article_num "
            "FROM serve_requests ORDER BY received_at, request_id"
        )
        self.answers, self.by_feed = [], defaultdict(list)
        for request_id, channel_id, request_ts, page_size in in_order.fetchall():
            if request_id in user_by_request:
                response = self._answer(
                    user_by_request[request_id], channel_id, request_ts, page_size
                )
                self.answers.append((request_id, *response))
                self.by_feed[user_by_request[request_id], channel_id].append(response)
        self.answers.sort()

    def summary(self) -> list[tuple]:
        return sorted(
            (
                *feed_key,
                len(responses),
                sum(len(page) for source, page, _ in responses if source != "history"),
                max(self.lists[*feed_key, "history_recommend"], default=0),
                self._newest(*feed_key, "cache"),
                self._newest(*feed_key, "wait_recommend"),
            )
            for feed_key, responses in self.by_feed.items()
        )

    def _answer(self, user_id, channel_id, request_ts, page_size):
        history = self.lists[user_id, channel_id, "history_recommend"]
        latest_ts = max(history, default=0)
        if request_ts <= latest_ts:
            versions = sorted(
                (version for version in history if version <= request_ts), reverse=True
            )
            return (
                "history",
                history[versions[0]] if versions else [],
                versions[1] if len(versions) > 1 else 0,
            )

        cached = self._newest(user_id, channel_id, "cache")
        queued = self._newest(user_id, channel_id, "wait_recommend")
        if cached:
            source = "cache"
            page = cached[:page_size]
            cached = cached[page_size:]
        elif queued:
            source = "wait"
            page = queued[:100][:page_size]
            cached = queued[:100][page_size:]
            queued = queued[100:]
        else:
            ranked = self.ranked(user_id, channel_id)
            source = "recall"
            page = ranked[:page_size]
            queued = ranked[page_size:]
        if not self.in_order:
            return source, page, latest_ts
        (
            self.lists[user_id, channel_id, "cache"],
            self.lists[user_id, channel_id, "wait_recommend"],
        ) = {0: cached}, {0: queued}
        if page:
            history[request_ts] = page
        return source, page, latest_ts

    def ranked(self, user_id, channel_id):
        recalled = (
            self._all(user_id, channel_id, kind)
            for kind in ("als", "content", "online")
        )
        served = self._all(user_id, channel_id, "history_recommend") | self._all(
            user_id, 0, "history_recommend"
        )
        candidates = self.shared[channel_id].union(*recalled) - served
        if (user_id, channel_id) not in self.users:
            return sorted(candidates)

        def compute_margin(article_id):
            article = self.articles.get(
                article_id, {"before_user": [0.0] * 101, "after_user": [0.0] * 10}
            )
            features = (
                article["before_user"]
                + self.users[user_id, channel_id]
                + article["after_user"]
            )
            return round(self.model_of(user_id)(tuple(features)), 8)

        return sorted(
            candidates, key=lambda article_id: (-compute_margin(article_id), article_id)
        )[:100]

    def _all(self, *key):
        return set().union(*self.lists[key].values())

    def _newest(self, *key):
        versions = self.lists[key]
        return versions[max(versions)] if versions else []
