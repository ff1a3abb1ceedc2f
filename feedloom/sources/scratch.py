"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.files import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which Spark ML is then sure to checkpoint to.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="feedloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    folder = ManagedFolder(spark, ensure_checkpoint_dir(spark))
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder.path


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to Parquet and read it back to truncate lineage and give Spark accurate size statistics.

    The result is read in the DataFrame's own session unless `spark` is given. The output is
    partitioned by any columns in `by`, which enables partition pruning.
    """
    spark = spark or rows.sparkSession
    folder = new_folder(spark)
    (rows.hint("rebalance", *by) if by else rows).write.partitionBy(*by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this scope on exit. Use it to wrap a job or micro-batch."""
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
