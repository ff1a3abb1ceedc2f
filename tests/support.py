"""Test helpers for building inputs, collecting results and injecting job failures."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedloom.queries.catalog import discover_queries
from feedloom.session import arrow_schema
from feedloom.sources.inputs import SCHEMAS, Inputs
from feedloom.sources.scratch import scratch_scope
from feedloom.sources.warehouse import Table, TableSpec


def make_arrow_table(records, schema: str) -> pa.Table:
    pa_schema = arrow_schema(SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, record, strict=True)) for record in records],
        pa_schema,
    )


def make_df(spark, records, schema: str):
    """Create a DataFrame from tuples; `schema` is a DDL string or a source table name."""
    return spark.createDataFrame(
        make_arrow_table(records, schema), SCHEMAS.get(schema, schema)
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def append_source_file(input_dir, table_name: str, records) -> None:
    """Append the records to a source table as a new Parquet file."""
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        records
        if isinstance(records, pa.Table)
        else make_arrow_table(records, table_name)
    )
    pq.write_table(
        arrow_table, table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
    )


def make_inputs(spark, input_dir, **records_by_table) -> Inputs:
    """Write all source tables to `input_dir` and return their `Inputs`. Omitted tables are empty."""
    for name in SCHEMAS:
        append_source_file(input_dir, name, records_by_table.pop(name, []))
    assert not records_by_table
    return Inputs(spark, str(input_dir))


def make_action_row(
    user_id,
    action,
    article_id,
    action_time="2024-01-31 10:00:00",
    read_time="",
    channel_id=1,
    day=date(2024, 1, 31),
):
    """Build an action log row."""
    param = {
        "article_id": article_id,
        "algorithm_combine": "Algo-1",
        "action": action,
        "user_id": user_id,
    }
    return day, action_time, read_time, channel_id, param


def make_click_message(
    message_id,
    user_id,
    action,
    article_id,
    action_time="2024-02-01 10:00:00",
    channel_id=1,
    arrived=datetime(2024, 2, 1, 10),
):
    """Build a message for the click-trace topic."""
    param = {
        "action": action,
        "userId": user_id,
        "articleId": article_id,
        "algorithmCombine": "Algo-1",
    }
    event = {
        "actionTime": action_time,
        "readTime": "",
        "channelId": channel_id,
        "param": param,
    }
    return message_id, "click-trace", arrived, json.dumps(event)


@contextmanager
def running_queries(spark, cases, queries=None):
    """Yield futures keyed by (query name, input directory).

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def run_query(name, input_dir):
        with scratch_scope():
            return (queries or discover_queries())[name](spark, input_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@contextmanager
def stop_at(spec: TableSpec, after_writing: bool = False):
    """Inject a failure just before or after the table is written, and assert that the block raises it."""
    original_write = Table._write

    def write_or_fail(table, *args):
        if table.spec != spec:
            return original_write(table, *args)
        if after_writing:
            original_write(table, *args)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(Table, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def area_under_roc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(negatives) * len(positives))
