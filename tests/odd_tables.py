"""Copy the source tables and inject edge-case values. All values are synthetic test data."""

import math
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from feedloom.sources.inputs import SCHEMAS

_LONGS = [-(2**63), -1, 0, 2**63 - 1]
_INTS = [None, -(2**31), 0, 2**31 - 1]
_TIMES = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]
_ID_TEXTS = [None, "", "0", "0070001", str(2**63 - 1), str(2**63), "70001\n", "７"]
_LIST_TEXTS = [
    "[ ]",
    "[0, 00]",
    f"[{2**63 - 1}]",
    f"[1, {2**63}]",
    "[1,]",
    "[1] ",
    "[86420,86420]",
]
_TIME_TEXTS = [
    None,
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "9999-12-31 23:59:59",
]
_TEXTS = [None, "", "<", "\x00", "𠀀𠀁 ｚｚ 𠀀𠀁", "one", "same same same", "Ǆǅ ßß ΣΑΣ"]
_PAYLOADS = [
    None,
    "1,2\n",
    "01,02",
    f"{2**63 - 1},0",
    '{"channelId": -1, "param": {"action": "", "articleId": 5}}',
]


def _edge_case_vectors(size: int) -> list:
    return [
        [],
        *(
            [value] + [1.0] * (size - 1)
            for value in (None, math.nan, -math.inf, -7.9, 1e6)
        ),
        [0.0] * size,
    ]


# Replacement values by table and column. Keys remain unique.
_EDGE_CASE_VALUES = {
    "news_channel": {"channel_name": _TEXTS[1:]},
    "news_article_basic": {
        "channel_id": [None, *_LONGS],
        "title": _TEXTS,
        "review_time": _TIMES,
        "status": _INTS,
    },
    "news_article_content": {"content": _TEXTS},
    "news_article_passage": {"passage": _TEXTS},
    "segment_dictionary": {"word": _TEXTS, "frequency": [None, *_LONGS], "tag": _TEXTS},
    "user_dictionary": {"word": _TEXTS, "frequency": [None, *_LONGS], "tag": _TEXTS},
    "stop_words": {"word": _TEXTS},
    "user_profile": {
        "gender": _INTS,
        "birthday": [None, date(1, 1, 1), date(9999, 12, 31), date(2000, 2, 29)],
    },
    "user_action": {
        "dt": [date(1, 1, 1), date(1969, 12, 31)],
        "action_time": _TIME_TEXTS,
        "read_time": _ID_TEXTS,
        "channel_id": [None, *_LONGS],
        "param.user_id": _ID_TEXTS,
        "param.article_id": _ID_TEXTS + _LIST_TEXTS,
        "param.action": [None, "", "Exposure", "exposure", "click"],
        "param.algorithm_combine": [None, "", " ", "unknown"],
    },
    "topic_messages": {
        "topic": ["", "click-trace", "new-article"],
        "arrived_at": _TIMES,
        "payload": _PAYLOADS,
    },
    "serve_requests": {
        "received_at": _TIMES,
        "rpc": ["", "Feed", "feed", "similar"],
        "user_id": _ID_TEXTS,
        "channel_id": [None, *_LONGS],
        "article_num": _INTS,
        "time_stamp": [None, *_LONGS],
    },
    "list_store": {
        "list_kind": ["", "ALS", "a/b=c", "x" * 300],
        "version_ts": _LONGS,
        "article_list": _LIST_TEXTS,
    },
    "article_similar": {
        "similar_id": _LONGS,
        "distance": [math.nan, math.inf, -1.0, -0.0, 0.0],
    },
    "ctr_feature_user": {"features": _edge_case_vectors(10)},
    "ctr_feature_article": {"features": _edge_case_vectors(111)},
    "word_vectors": {"word_vector": _edge_case_vectors(100)},
    "embeddings": {"embedding": [None, *_edge_case_vectors(64)], "label": _INTS},
}


def write_edge_case_copy(
    source_dir: str, target_dir: str, replace_probability: float = 0.1
) -> None:
    rng = random.Random(11)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            for column, values in _EDGE_CASE_VALUES[name].items():
                record = row["param"] if column.startswith("param.") else row
                if record is not None and rng.random() < replace_probability:
                    record[column.removeprefix("param.")] = rng.choice(values)
        if name in ("list_store", "article_similar"):
            rows = list({tuple(row.values())[:-1]: row for row in rows}.values())
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_dir}/{name}.parquet"
        )
