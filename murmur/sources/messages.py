"""The live topic: records of UTF-8 JSON posts with no key.

``kafka_stream`` subscribes to a broker; ``decode`` works on any frame with
Kafka's record columns, batch or streaming, so a landed copy of the topic
(``murmur.sources.tables.stream_table``) runs the same code.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.schemas import MESSAGE
from murmur.session import exists
from murmur.sources.json_lines import decoded, encode_post, utf8_text


@dataclass(frozen=True)
class Topic:
    """A topic to subscribe to: broker addresses, its name, where to start and further reader options."""

    servers: str
    name: str
    starting_offsets: str = "latest"
    options: dict[str, str] = field(default_factory=dict)


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to one topic. Needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_between(spark: SparkSession, topic: Topic, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """The records published from ``since`` until before ``until``, read once; times need a time zone."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", topic.servers)
        .option("subscribe", topic.name)
        .option("startingTimestamp", int(since.timestamp() * 1000))
        .option("endingTimestamp", int(until.timestamp() * 1000))
        .option("startingOffsetsByTimestampStrategy", "latest")
        .load()
    )


def kafka_ranges(spark: SparkSession, topic: Topic, ranges: DataFrame) -> DataFrame:
    """The records of the offset ranges ``partition, first, end``, read once.

    Several ranges of a partition are read with what lies between them. Offsets
    that the topic no longer holds are passed over.
    """
    # One row per partition.
    rows = ranges.groupBy("partition").agg(F.min("first").alias("first"), F.max("end").alias("end")).collect()
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", topic.servers)
        .option("assign", json.dumps({topic.name: [r["partition"] for r in rows]}))
        .option("startingOffsets", json.dumps({topic.name: {r["partition"]: r["first"] for r in rows}}))
        .option("endingOffsets", json.dumps({topic.name: {r["partition"]: r["end"] for r in rows}}))
        .option("failOnDataLoss", "false")
        .load()
    )


def decode(records: DataFrame) -> DataFrame:
    """``partition, offset, arrival, timestamp, text, sentiment`` per record."""
    staged = records.select("partition", "offset", F.col("timestamp").alias("arrival"), utf8_text(F.col("value")).alias("_text"))
    return decoded(staged, F.col("_text"), "partition", "offset", "arrival")


def decoded_posts(records: DataFrame) -> DataFrame:
    """Just the decoded posts ``timestamp, text, sentiment`` of each record."""
    return decode(records).select("timestamp", "text", "sentiment")


def to_messages(posts_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyless messages ``(key, value)`` carrying each post as UTF-8 JSON bytes.

    ``keep`` names extra columns carried beside the message, such as a status id.
    """
    return posts_df.select(
        *keep,
        F.lit(None).cast("binary").alias("key"),
        encode_post(F.col("timestamp"), F.col("text"), F.col("sentiment")).cast("binary").alias("value"),
    )


def publish_kafka(posts_df: DataFrame, servers: str, topic: str) -> None:
    """Write scored posts to a topic in one batch, as keyless messages.

    Each message carries its status id in the header ``id``, by which
    ``published_ids`` tells what the topic holds after a write that failed.
    """
    header = F.struct(F.lit("id").alias("key"), F.col("id").cast("string").cast("binary").alias("value"))
    messages_df = to_messages(posts_df.withColumn("headers", F.array(header)), keep=("headers",))
    (
        messages_df.write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def published_ids(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """The status ids (``id``) of the messages that a topic holds from ``starting_offsets`` on."""
    records = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .load()
    )
    header = F.filter("headers", lambda h: h["key"] == "id")
    return records.select(F.get(header, F.lit(0))["value"].cast("string").cast("bigint").alias("id")).dropna()


class TopicFolder:
    """A topic kept as a folder of Parquet files, each of which is read once by a stream.

    It stands in for a broker: messages have the record columns of Kafka, and
    their status id as a column instead of a header. Offsets count within a write.
    """

    def __init__(self, path: str):
        self.path = path
        self.schema = T.StructType([*MESSAGE.fields, T.StructField("id", T.LongType())])

    def publish(self, posts_df: DataFrame) -> None:
        """Append scored posts as keyless messages."""
        now = F.current_timestamp()
        records = to_messages(posts_df, keep=("id",)).select(
            F.lit("posts").alias("topic"),
            F.lit(0).alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            now.alias("timestamp"),
            F.lit(0).alias("timestamp_type"),
            "key",
            "value",
            "id",
        )
        records.write.mode("append").parquet(self.path)

    def published_ids(self, spark: SparkSession) -> DataFrame:
        """The status ids (``id``) of all messages."""
        if not exists(spark, self.path):
            return spark.createDataFrame([], "id long")
        return spark.read.schema(self.schema).parquet(self.path).select("id")

    def stream(self, spark: SparkSession) -> DataFrame:
        """The messages as a stream, from the first on."""
        if not exists(spark, self.path):
            spark.createDataFrame([], self.schema).write.parquet(self.path)
        return spark.readStream.schema(self.schema).parquet(self.path)
