"""Action log storage, partitioned by date with a separate table directory per partition.

Each partition can be read, compacted or expired independently, regardless of the log's size.
"""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from feedloom.functions.times import date_literal
from feedloom.session import run_concurrently, create_local_df
from feedloom.sources import files
from feedloom.sources.inputs import SCHEMAS
from feedloom.sources.warehouse import Table, TableSpec, Warehouse

_LOG_SPEC = TableSpec(
    "user_action",
    f"{SCHEMAS['user_action']}, message_id bigint",
    optional=("message_id",),
)


@dataclass(frozen=True)
class ActionLog:
    """A warehouse's action log. Rows ingested from the click topic keep their `message_id`."""

    warehouse: Warehouse

    def day(self, day: date) -> Table:
        """Return the table for the given arrival date."""
        return self.warehouse[replace(_LOG_SPEC, name=f"{_LOG_SPEC.name}/{day}")]

    def read(self) -> DataFrame:
        """Read the union of all daily partitions."""
        spark = self.warehouse.spark
        days = map(
            date.fromisoformat,
            files.list_names(spark, f"{self.warehouse.root}/{_LOG_SPEC.name}"),
        )
        return reduce(
            DataFrame.union,
            (self.day(day).read() for day in days),
            create_local_df(spark, [], _LOG_SPEC.schema),
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows by date. `df` is scanned once per date, so it should be stored partitioned by `dt`."""
        # Safe to collect: one row per date, regardless of the log's size.
        days = [day for (day,) in df.select("dt").distinct().collect()]
        writes = (
            partial(self.day(day).append, df.filter(df.dt == date_literal(day)), label)
            for day in days
        )
        run_concurrently(self.warehouse.spark, *writes)
