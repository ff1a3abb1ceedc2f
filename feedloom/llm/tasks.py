"""Helpers for running vectorised code over a corpus in Spark tasks, with bounded memory and disk usage."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.arrays import lengths_to_offsets, run_offsets
from feedloom.session import arrow_schema, shuffle_partitions
from feedloom.sources.scratch import materialize

# Approximate amount of text a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 2 << 20
_ROW_BYTES = 128
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitise_text(text: Column) -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string, as the operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def optional_text(docs: DataFrame, name: str) -> Column:
    """Cast a column to string, defaulting to an empty string if it is null or missing."""
    return (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        if name in docs.columns
        else F.lit("")
    )


def select_texts(docs: DataFrame, *optional_columns: str) -> DataFrame:
    """Select non-null `doc_id`, sanitised `text` and optional string columns (empty if null or missing)."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        sanitise_text(F.col("text")).alias("text"),
        *(optional_text(docs, name).alias(name) for name in optional_columns),
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `size` bytes in `column`."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // size)):
            yield batch.slice(start, end - start)


def batch_maker(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a record batch with `schema` from list, NumPy or Arrow columns."""
    target_schema = arrow_schema(schema)

    def make_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, target_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=target_schema)

    return make_batch


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows without a shuffle. It must return columns matching `schema`."""
    make_batch = batch_maker(schema)
    return df.mapInArrow(
        lambda batches: (
            make_batch(func(chunk)) for chunk in iter_chunks(batches, column, size)
        ),
        schema,
    )


def compute_num_groups(spark: SparkSession, total: int, group_size: int) -> int:
    """Return enough groups for each to fit in a task, and at least as many as there are shuffle partitions."""
    return max(math.ceil(total / group_size), shuffle_partitions(spark))


class WorkerSingleton:
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *args):
        self._build = factory
        self._shared = spark.sparkContext.broadcast((args, []))

    def get(self):
        args, cache = self._shared.value
        if not cache:
            cache.append(self._build(*args))
        return cache[0]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in this context finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, cleaning up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)
