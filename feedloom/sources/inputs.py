"""Read source tables with explicit schemas from a directory or a catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedloom.sources import files

SCHEMAS = {
    "news_channel": "channel_id bigint, channel_name string",
    "news_article_basic": (
        "article_id bigint, channel_id bigint, title string, review_time timestamp_ntz, status int"
    ),
    "news_article_content": "article_id bigint, content string",
    "news_article_passage": "article_id bigint, passage string",
    "segment_dictionary": "entry_id bigint, word string, frequency bigint, tag string",
    "user_dictionary": "entry_id bigint, word string, frequency bigint, tag string",
    "stop_words": "entry_id bigint, word string",
    "user_profile": "user_id bigint, gender int, birthday date",
    "user_action": (
        "dt date, action_time string, read_time string, channel_id bigint, "
        "param struct<article_id string, algorithm_combine string, action string, user_id string>"
    ),
    "topic_messages": "message_id bigint, topic string, arrived_at timestamp_ntz, payload string",
    "serve_requests": (
        "request_id bigint, received_at timestamp_ntz, rpc string, user_id string, "
        "channel_id bigint, article_id bigint, article_num int, time_stamp bigint"
    ),
    "list_store": (
        "user_id bigint, channel_id bigint, list_kind string, version_ts bigint, article_list string"
    ),
    "article_similar": "article_id bigint, similar_id bigint, distance double",
    "ctr_feature_user": "user_id bigint, channel_id bigint, features array<double>",
    "ctr_feature_article": "article_id bigint, features array<double>",
    "word_vectors": "channel_id bigint, word string, word_vector array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Tables that cost far more to process than to scan. Below this size per core, Spark reads them
# into so few partitions that repartitioning across all cores is worth the shuffle.
_EXPENSIVE_TABLES = ("user_action", "topic_messages", "serve_requests")
_BYTES_PER_CORE = 2 << 20


@dataclass(frozen=True)
class Inputs:
    """Reader for source tables under `location`, each a Parquet file or directory named `<name>.parquet`."""

    spark: SparkSession
    location: str

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.location}/{name}.parquet"
        )
        if name in _EXPENSIVE_TABLES and self.is_smaller(name, _BYTES_PER_CORE):
            return df.repartition(self.spark.sparkContext.defaultParallelism)
        return df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream. New files are picked up in later micro-batches."""
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return (
            self._stream_reader(files_per_batch)
            .schema(SCHEMAS[name])
            .parquet(f"{self.location}/{{{name}.parquet}}")
        )

    def is_smaller(self, name: str, bytes_per_core: int) -> bool:
        """Return whether a table is known to be smaller than `bytes_per_core` times the default parallelism."""
        size = files.size_in_bytes(self.spark, f"{self.location}/{name}.parquet")
        return size < bytes_per_core * self.spark.sparkContext.defaultParallelism

    def _stream_reader(self, files_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )


class CatalogInputs(Inputs):
    """Reader for source tables in the database `location` of the session's catalog, such as a Hive metastore."""

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.location}.{name}").to(
            StructType.fromDDL(SCHEMAS[name])
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        df = self._stream_reader(files_per_batch).table(f"{self.location}.{name}")
        return df.to(StructType.fromDDL(SCHEMAS[name]))

    def is_smaller(self, name: str, bytes_per_core: int) -> bool:
        return False


def open_inputs(spark: SparkSession, address: str) -> Inputs:
    """Return a source table reader for a directory path or a `catalog:<database>` address."""
    database = address.removeprefix("catalog:")
    return (
        Inputs(spark, address)
        if database == address
        else CatalogInputs(spark, database)
    )
