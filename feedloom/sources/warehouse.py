"""Parquet-backed warehouse tables used to share data between jobs.

Each write goes to a new Parquet directory, `commit=<number>-<writer>-<full|part>-<label>`, and is
committed once Spark writes the `_SUCCESS` marker. A full commit lists the commits it supersedes. A
table snapshot consists of the latest full commit plus all incremental (`part`) commits it does not
supersede. Nothing is overwritten or deleted, so a failed job leaves the previous snapshot readable,
a job can rewrite a table while reading it, and a retry can use the label to skip completed writes.

Concurrent appends, merges and compactions are safe. If two jobs replace a table concurrently, only
one replacement takes effect.
"""

import logging
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.session import create_local_df
from feedloom.sources import files, scratch

log = logging.getLogger(__name__)

_COMMIT_FOLDER = re.compile(
    r"commit=(?P<number>\d{10})-[0-9a-f]+-(?P<extent>full|part)-(?P<label>[\w.-]*)"
)

# Maximum on-disk size of a table that can be broadcast.
BROADCAST_BYTES = 64 << 20
# Maximum number of changed keys to broadcast: a key that takes 1-2 bytes on disk takes about 100 in memory.
BROADCAST_ROWS = 250_000
# Skip the row count for commits up to this size, as it isn't worth a Spark job.
_SKIP_COUNT_MAX_BYTES = 256 << 10
# Jobs that maintain their own table compact it once the commit count exceeds this threshold.
COMMITS_BEFORE_COMPACTING = 60


@dataclass(frozen=True)
class TableSpec:
    """Table schema and layout. Writes must include all non-`optional` columns; extra columns are dropped.

    If `key` is set, it must be unique in the table and within each write. `on_conflict` controls how
    an existing key is updated: keep the latest row, or take the max or sum of each column.

    `partition_by` enables partition pruning. `cluster_by` enables data skipping through file
    statistics, which suits string values that are unsafe to use in directory names.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    on_conflict: Literal["newest", "max", "sum"] = "newest"
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()


class Table:
    """A warehouse table. A write's `label` is its idempotency key: repeating a committed label is a no-op."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._schema = StructType.fromDDL(spec.schema)

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._read(self._live_commits())

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with `df` and return the table. Use `rewrite` if `df` derives from it."""
        active, superseded = self._snapshot()
        self._write(df, label, [*superseded, *active])
        return self.read()

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table by applying `transform`. Concurrently appended rows are preserved."""
        active, superseded = self._snapshot()
        self._write(transform(self._read(active)), "", [*superseded, *active])

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows without reading the table and return them as stored. Upserts if the table has a key."""
        return self._scan([self._write(df, label)]).select(self._schema.names)

    def append_missing(self, df: DataFrame, ids_df: DataFrame) -> None:
        """Append rows for the IDs in `ids_df` that are not yet in the table. Reads only the table's ID columns."""
        existing_ids_df = (
            self.read().select(ids_df.columns).join(ids_df, ids_df.columns, "left_semi")
        )
        self.append(df.join(existing_ids_df, ids_df.columns, "left_anti"))

    def merge(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, compact, and return the table. Prefer this to `append` for large updates."""
        self.append(df)
        self.compact()
        return self.read()

    def compact(self, beyond: int = 1) -> None:
        """Compact the active commits into one if there are more than `beyond`."""
        active, superseded = self._snapshot()
        if len(active) > beyond:
            # Reuse the base full commit's number so that a concurrent replacement takes precedence.
            base = _COMMIT_FOLDER.fullmatch(active[0])
            self._write(
                self._read(active),
                "",
                [*superseded, *active],
                int(base["number"]) if base["extent"] == "full" else 0,
            )

    def has_many_changes(self) -> bool:
        """Return whether the upserts are too large to broadcast, so every read shuffles until compaction."""
        return bool(self.spec.key) and not self._is_small(self._live_commits()[1:])

    def version(self) -> str:
        """Return an ID for the current snapshot, which changes with every write."""
        return uuid.uuid5(uuid.NAMESPACE_URL, " ".join(self._live_commits())).hex

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label) is not None

    def read_for_lookup(self) -> DataFrame:
        """Read the table with a broadcast hint if its on-disk size allows; otherwise joins shuffle it."""
        active = self._live_commits()
        return (
            F.broadcast(self._read(active))
            if self._stored_bytes(active) <= BROADCAST_BYTES
            else self._read(active)
        )

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by the latest full commit, which a retention policy may delete."""
        return list(map(self._path, self._snapshot()[1]))

    def _read(self, commits: list[str]) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], self.spec.schema)
        columns = self._schema.names
        key_cols = list(self.spec.key)
        if len(commits) == 1 or not key_cols:
            return self._scan(commits).select(columns)
        can_broadcast = self._is_small(commits[1:])
        if self.spec.on_conflict != "newest" and not can_broadcast:
            return self._combine(self._scan(commits)).select(columns)
        # Broadcast the keys of small updates to avoid shuffling unchanged rows.
        base_df = self._scan(commits[:1])
        updates_df = self._scan(commits[1:])
        # Without a hint, Spark would estimate a large key set from its compressed size and might broadcast it too.
        updated_keys_df = updates_df.select(key_cols).hint(
            "broadcast" if can_broadcast else "merge"
        )
        if self.spec.on_conflict != "newest":
            updates_df = self._combine(
                updates_df.unionByName(
                    base_df.join(updated_keys_df, key_cols, "left_semi")
                )
            )
        elif len(commits) > 2:
            updates_df = self._combine(updates_df)
        return (
            base_df.join(updated_keys_df, key_cols, "left_anti")
            .select(columns)
            .union(updates_df.select(columns))
        )

    def _stored_bytes(self, commits: list[str]) -> int:
        return sum(
            files.size_in_bytes(self.spark, self._path(commit)) for commit in commits
        )

    def _is_small(self, commits: list[str]) -> bool:
        size = self._stored_bytes(commits)
        return size <= BROADCAST_BYTES and (
            size <= _SKIP_COUNT_MAX_BYTES
            or self._scan(commits).count() <= BROADCAST_ROWS
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_funcs = {
            "newest": lambda column: F.max_by(column, "commit"),
            "max": F.max,
            "sum": F.sum,
        }
        agg_func = agg_funcs[self.spec.on_conflict]
        value_cols = [name for name in self._schema.names if name not in self.spec.key]
        return df.groupBy(*self.spec.key).agg(
            *(agg_func(name).alias(name) for name in value_cols)
        )

    def _write(
        self,
        df: DataFrame,
        label: str,
        supersedes: list[str] | None = None,
        number: int | None = None,
    ) -> str:
        """Write an incremental commit, or a full commit if `supersedes` is given, and return its name."""
        if label and (existing_commit := self._labelled(label)):
            log.info("%s has %s already", self.spec.name, label)
            return existing_commit
        if number is None:
            number = (
                max((int(match["number"]) for match in self._attempts()), default=0) + 1
            )
        writer_id = f"{time.time_ns():016x}{uuid.uuid4().hex[:8]}"
        commit_type = "part" if supersedes is None else "full"
        commit = f"commit={number:010d}-{writer_id}-{commit_type}-{label}"
        if not _COMMIT_FOLDER.fullmatch(commit):
            raise ValueError(
                f"a label takes letters, digits, '_', '.' and '-' only: {label!r}"
            )
        if missing_cols := set(self._schema.names) - {*df.columns, *self.spec.optional}:
            raise ValueError(
                f"rows for {self.spec.name} lack the columns {sorted(missing_cols)}"
            )
        df = df.to(self._schema)
        if layout_cols := self.spec.partition_by + self.spec.cluster_by:
            df = df.hint("rebalance", *layout_cols).sortWithinPartitions(*layout_cols)
        if supersedes is not None:
            files.write_lines(self.spark, self._covers_path(commit), supersedes)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.spec.partition_by).parquet(self._path(commit))
        log.info("wrote %s", self._path(commit))
        return commit

    def _scan(self, commits: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.spec.schema}, commit string")
        return reader.option("basePath", self.folder).parquet(*map(self._path, commits))

    def _live_commits(self) -> list[str]:
        return self._snapshot()[0]

    def _snapshot(self) -> tuple[list[str], list[str]]:
        """Return the active commits (full commit first) and the superseded commits."""
        attempts = self._attempts()
        full_commits = (
            match[0] for match in reversed(attempts) if match["extent"] == "full"
        )
        base = next(filter(self._finished, full_commits), None)
        superseded = (
            set(files.read_lines(self.spark, self._covers_path(base)))
            if base
            else set()
        )
        part_commits = (
            match[0]
            for match in attempts
            if match["extent"] == "part" and match[0] not in superseded
        )
        active = [*([base] if base else []), *filter(self._finished, part_commits)]
        return active, [match[0] for match in attempts if match[0] in superseded]

    def _labelled(self, label: str) -> str | None:
        matching_commits = (
            match[0] for match in self._attempts() if match["label"] == label
        )
        return next(filter(self._finished, matching_commits), None)

    def _attempts(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _COMMIT_FOLDER.fullmatch, files.list_names(self.spark, self.folder)
                ),
            )
        )

    def _finished(self, commit: str) -> bool:
        return files.exists(self.spark, f"{self._path(commit)}/_SUCCESS")

    def _path(self, commit: str) -> str:
        return f"{self.folder}/{commit}"

    def _covers_path(self, commit: str) -> str:
        return f"{self.folder}/_covers/{commit}"


@dataclass(frozen=True)
class Warehouse:
    """A shared directory of tables, streaming checkpoints and job completion markers."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch.new_folder(spark))

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    def is_finished(self, run_id: str) -> bool:
        """Return whether this job run has a completion marker."""
        return files.exists(self.spark, f"{self.root}/finished_jobs/{run_id}")

    def mark_finished(self, run_id: str) -> None:
        """Write the completion marker for a job run."""
        files.touch(self.spark, f"{self.root}/finished_jobs/{run_id}")
