"""The event topic, backed by Kafka or by a Parquet directory with the same four columns."""

import math
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tariffloom.operators.running import row_number, add_window_measures
from tariffloom.schemas import LONG, MESSAGE_SCHEMA, STRING, build_schema
from tariffloom.session import materialize, scratch_folder
from tariffloom.sources import files
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.tables import (
    build_key_range_filter,
    read_parquet,
    repartition_for_parallelism,
    stream_files,
)

MESSAGES_PER_SEND = 5_000_000

# Encodes each row as one message, preserving its ``msg_offset``, partitioning and order.
MessageEncoder = Callable[[DataFrame], DataFrame]

# Deduplication key for published messages: the source type, the message's sequence number in that
# source, and a content hash.
_ORIGIN_SCHEMA = build_schema(origin_number=LONG, origin=STRING, origin_hash=LONG)
_SENT = Table("sent", _ORIGIN_SCHEMA)

# Maps message column names to Kafka column names.
_KAFKA_COLUMNS = {
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_key": "key",
    "msg_value": "value",
}


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files. Partition/offset pairs may repeat, as in a consumer log.

    Streams read the oldest files first, so set ``max_files_per_trigger`` only if modification times
    follow offset order. :meth:`publish` ensures this wherever those times can be set, as on HDFS.
    """

    path: str
    max_files_per_trigger: int | None = None

    def created(self, spark: SparkSession) -> "FileTopic":
        """Ensure the directory exists, so streams can start on an empty topic, and return self."""
        if not files.exists(spark, self.path):
            files.create_file(spark, f"{self.path}/_TOPIC")
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return repartition_for_parallelism(
            self._stored(spark).select(*MESSAGE_SCHEMA.names), self.path
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        messages_df = stream_files(
            spark, self.path, MESSAGE_SCHEMA, self.max_files_per_trigger
        )
        return repartition_for_parallelism(messages_df, self.path)

    def publish(
        self,
        messages_df: DataFrame,
        origin: str,
        encode: MessageEncoder = lambda df: df,
    ) -> None:
        """Append the messages that have not already been published with this ``origin``.

        If needed, all offsets are shifted by the same amount to start after the topic's last
        offset. Files are staged in a hidden directory, so readers never see a partial write. Each
        file holds one offset range, so rate-limited streams preserve message order.

        Range partitioning takes an extra pass over ``messages_df``. To avoid serializing JSON in
        that pass, supply unencoded rows with a ``msg_offset`` along with an ``encode`` function.
        """
        spark = messages_df.sparkSession
        if files.exists(spark, self.path):
            published_df = self._stored(spark)
            unpublished_df = materialize(
                _filter_unpublished(
                    _with_origin(encode(messages_df), origin), published_df
                )
            )
            (min_new_offset,) = unpublished_df.agg(F.min("msg_offset")).first()
            if min_new_offset is None:
                return
            (max_published_offset,) = (
                published_df.filter(F.col("msg_offset") >= min_new_offset)
                .agg(F.max("msg_offset"))
                .first()
            )
            if max_published_offset is not None:
                unpublished_df = unpublished_df.withColumn(
                    "msg_offset",
                    F.col("msg_offset") - min_new_offset + max_published_offset + 1,
                )
            sorted_df = _range_partition_by_offset(unpublished_df)
        else:
            sorted_df = _with_origin(
                encode(_range_partition_by_offset(messages_df)), origin
            )
        staging_dir = files.new_folder(self.path, "_draft")
        sorted_df.write.parquet(staging_dir)
        files.set_mtimes_in_task_order(spark, staging_dir)
        files.reveal_own(
            spark, staging_dir, f"{self.path}/publication=p{uuid.uuid4().hex}"
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(build_schema(MESSAGE_SCHEMA, _ORIGIN_SCHEMA))
        return reader.parquet(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options``, such as ``maxOffsetsPerTrigger``, are passed through to the connector. With a
    ``progress`` checkpoint directory, a retried publish skips the messages already sent.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    progress: str | None = None
    messages_per_send: int = MESSAGES_PER_SEND

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the broker."""
        return self._load(spark, spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream from the earliest offset. The stream fails on data loss."""
        return self._load(spark, spark.readStream)

    def publish(
        self,
        messages_df: DataFrame,
        origin: str,
        encode: MessageEncoder = lambda df: df,
    ) -> None:
        """Send messages in batches, in offset order. The broker assigns new offsets.

        Ordering requires one producer per partition, and batching limits the load that a skewed
        customer key can put on it. Only an interrupted batch may be sent twice; consumers
        deduplicate by event ID. Pass ``encode`` if the rows are not yet encoded as messages.
        """
        spark = messages_df.sparkSession
        encoded_df = _with_origin(encode(messages_df), origin)
        checkpoint = TableSet(spark, self.progress) if self.progress else None
        unpublished_df = (
            _filter_unpublished(encoded_df, checkpoint.read(_SENT))
            if checkpoint
            else encoded_df
        )
        numbered_df = add_window_measures(
            unpublished_df, [], ["msg_offset"], turn=row_number()
        )
        batched_df = numbered_df.withColumn(
            "turn", F.ceil(F.col("turn") / self.messages_per_send)
        )
        with scratch_folder(spark, "outbox") as staging_dir:
            batched_df.write.partitionBy("turn").parquet(staging_dir)
            batched_df = read_parquet(spark, staging_dir, batched_df.schema)
            for batch_index in range(
                math.ceil(batched_df.count() / self.messages_per_send)
            ):
                current_batch_df = batched_df.filter(F.col("turn") == batch_index + 1)
                self.send(to_kafka(current_batch_df))
                if checkpoint:
                    checkpoint.commit({_SENT: current_batch_df})

    def send(self, records_df: DataFrame) -> None:
        """Write records to Kafka and block until all are acknowledged."""
        records_df.write.format("kafka").options(**self.write_options()).save()

    def read_options(self) -> dict[str, str]:
        """Return the connector options for reading."""
        defaults = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def write_options(self) -> dict[str, str]:
        """Return the connector options for fully acknowledged, idempotent writes."""
        defaults = {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        """Load messages, splitting offset ranges so a topic with few partitions uses every core."""
        options = {
            "minPartitions": spark.sparkContext.defaultParallelism,
            **self.read_options(),
        }
        return from_kafka(reader.format("kafka").options(**options).load())


Topic = FileTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open a topic from a ``kafka://host:port,host:port/name?option=value`` URL or a directory.

    ``maxOffsetsPerTrigger`` limits the micro-batch size for Kafka, and ``maxFilesPerTrigger`` does
    so for a directory. ``progress`` sets the checkpoint directory for writes to Kafka.
    """
    url = urlsplit(address)
    options = dict(parse_qsl(url.query))
    if url.scheme != "kafka":
        max_files = options.pop("maxFilesPerTrigger", None)
        if options:
            raise ValueError(
                f"A folder of messages has no option {', '.join(options)}."
            )
        return FileTopic(address.partition("?")[0], max_files and int(max_files))
    name = url.path.strip("/")
    if not (url.netloc and name):
        raise ValueError(f"Expected kafka://host:port/name, got {address!r}.")
    checkpoint_dir = options.pop("progress", None)
    return KafkaTopic(url.netloc, name, options, checkpoint_dir)


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records_df.select(
        *(
            F.col(_KAFKA_COLUMNS[column.name]).cast(column.dataType).alias(column.name)
            for column in MESSAGE_SCHEMA
        )
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, with each partition in one task, sorted by offset."""
    sorted_df = messages_df.repartition("msg_partition").sortWithinPartitions(
        "msg_offset"
    )
    records_df = sorted_df.select("msg_partition", "msg_key", "msg_value")
    return records_df.withColumnsRenamed(_KAFKA_COLUMNS)


def _range_partition_by_offset(df: DataFrame) -> DataFrame:
    return df.repartitionByRange("msg_offset").sortWithinPartitions("msg_offset")


def _with_origin(messages_df: DataFrame, origin: str) -> DataFrame:
    origin_columns = (
        F.col("msg_offset"),
        F.lit(origin),
        F.xxhash64("msg_key", "msg_value"),
    )
    return messages_df.withColumns(
        dict(zip(_ORIGIN_SCHEMA.names, origin_columns, strict=True))
    )


def _filter_unpublished(messages_df: DataFrame, published_df: DataFrame) -> DataFrame:
    messages_df = materialize(messages_df)
    candidates_df = published_df.filter(
        build_key_range_filter(messages_df, ["origin_number"])
    )
    return messages_df.join(candidates_df, _ORIGIN_SCHEMA.names, "left_anti").select(
        *messages_df.columns
    )
