"""Read the Kafka topics as a stream with the `topic_messages` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import EPOCH, timestamp_literal

# Topics for user actions (JSON) and article publication events (`channel,article`).
CLICK_TOPIC = "click-trace"
NEW_ARTICLE_TOPIC = "new-article"


def read_kafka_messages(
    spark: SparkSession, bootstrap_servers: str, **options: str
) -> DataFrame:
    """Subscribe to both topics. Requires the spark-sql-kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    topic_reader = reader.option("subscribe", f"{CLICK_TOPIC},{NEW_ARTICLE_TOPIC}")
    return parse_kafka_records(topic_reader.options(**options).load())


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `message_id` packs partition and offset, so it is unique within a topic."""
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL '0.000001' SECOND")
    return records.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias(
            "message_id"
        ),
        "topic",
        (timestamp_literal(EPOCH) + since_epoch).alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )
