"""Streaming sources and sinks for files and Kafka topics.

Kafka support requires the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, struct, to_json

from cardsift.sources.filesystem import Folder
from cardsift.sources.raw_files import UNLIMITED_FILE_AGE_OPTIONS, ReaderOptions
from cardsift.sources.store import PartitionedStore
from cardsift.sources.tables import SCHEMAS, table_path

# Caps the micro-batch size when processing a backlog, which bounds the work lost on a failure.
BATCH_BYTES_PER_CORE = 128 * 2**20

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16


def read_file_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "parquet",
    options: ReaderOptions | None = None,
) -> DataFrame:
    """Stream the files that arrive at ``path``, using the schema of a service table."""
    reader_options = {**UNLIMITED_FILE_AGE_OPTIONS, **(options or {})}
    if "maxFilesPerTrigger" not in reader_options:
        num_cores = spark.sparkContext.defaultParallelism
        reader_options.setdefault(
            "maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE
        )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**reader_options)
        .load(path, file_format)
    )


def read_parquet_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream existing and new rows from the Parquet file or folder at ``path``."""
    location = Folder(spark, path)
    if not location.exists():
        raise FileNotFoundError(path)
    # Use a glob pattern so that the path can be either a single file or a folder.
    parent, _, name = location.path.rpartition("/")
    return read_file_stream(spark, f"{parent}/{{{name}}}", table_name)


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a service table as a stream."""
    return read_parquet_stream(spark, table_path(data_dir, table_name), table_name)


def messages_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to broker messages, deriving the ID from the offset and partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("partition_no"),
        col("timestamp").alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )


def read_kafka_messages(
    spark: SparkSession, servers: str, topic: str, options: ReaderOptions | None = None
) -> DataFrame:
    """Read scoring requests from a Kafka topic as a stream of broker messages."""
    reader_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        **(options or {}),
    }
    return messages_from_records(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


class Sink(Protocol):
    """A destination for micro-batches."""

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Write a micro-batch. After a restart, the last one may be replayed with the same name."""


@dataclass(frozen=True)
class TableSink:
    """A Parquet table with one partition per micro-batch, overwritten on replay."""

    path: str

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Write the micro-batch to its own partition."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_name}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows written so far."""
        return spark.read.parquet(self.path).drop("batch")


@dataclass(frozen=True)
class StoreSink:
    """A sink that appends each micro-batch to a partitioned store as one load."""

    path: str
    partition_by: str = "month_year"

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Append the micro-batch, or complete an interrupted append."""
        PartitionedStore(df.sparkSession, self.path, self.partition_by).append(
            df, batch_name
        )


@dataclass(frozen=True)
class KafkaSink:
    """An at-least-once Kafka sink for JSON records. Replayed records keep the same ``key``."""

    servers: str
    topic: str
    key: str
    options: Mapping[str, str] = field(default_factory=dict)

    def records(self, df: DataFrame) -> DataFrame:
        """Serialize ``df`` into the ``key`` and ``value`` columns that the connector expects."""
        value = to_json(struct(*df.columns), {"timeZone": "UTC"})
        return df.select(
            col(self.key).cast("string").alias("key"), value.alias("value")
        )

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Publish the micro-batch to the topic."""
        writer_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        self.records(df).write.format("kafka").options(**writer_options).save()


def _parse_kafka_address(address: str) -> tuple[str, str]:
    servers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {_KAFKA_SCHEME}SERVERS/TOPIC, not {address!r}")
    return servers, topic


def read_message_stream(spark: SparkSession, address: str) -> DataFrame:
    """The stream of broker messages at ``kafka://SERVERS/TOPIC`` or in a Parquet folder."""
    if address.startswith(_KAFKA_SCHEME):
        return read_kafka_messages(spark, *_parse_kafka_address(address))
    return read_file_stream(spark, address, "broker_messages")


def create_sink(
    address: str, key: str, folder_sink: Callable[[str], Sink] = TableSink
) -> Sink:
    """The topic at ``kafka://SERVERS/TOPIC`` with records under ``key``, or else a folder."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaSink(*_parse_kafka_address(address), key)
    return folder_sink(address)
