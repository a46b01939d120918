"""Reading the order topic, from a broker or from stored Parquet messages.

Both transports give the same seven message columns, so every operator runs
unchanged on either.  The broker path uses Spark's Kafka connector, which
must be on the classpath (``--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<version>``);
the file path replays a landed or exported topic and needs nothing extra.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.orders import MESSAGE_COLUMNS, MESSAGE_SCHEMA

# Most of a stored file that one task takes: sinks sort a task's rows, which takes several times their stored size.
TASK_BYTES = 32 << 20


@dataclass(frozen=True)
class TopicSource:
    """Where a stream of messages comes from.

    ``kind`` is ``"kafka"`` (``brokers`` and ``topic``) or ``"files"``
    (``folder`` of Parquet message files, optionally narrowed by ``glob``).
    ``max_per_trigger`` caps each micro-batch: messages for Kafka, files for
    a folder.  ``min_tasks`` spreads a micro-batch over at least that many
    tasks, so a topic with few partitions (or a folder of few, unsplittable
    files) is still parsed by the whole cluster: Kafka splits offset ranges
    (``minPartitions``), a folder is spread round-robin.  ``options`` are
    passed to the reader unchanged.
    """

    kind: str
    folder: str | None = None
    glob: str | None = None
    brokers: str | None = None
    topic: str | None = None
    max_per_trigger: int | None = None
    min_tasks: int | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def kafka(brokers: str, topic: str = "orders", max_per_trigger: int | None = None,
              min_tasks: int | None = None, **options) -> "TopicSource":
        return TopicSource("kafka", brokers=brokers, topic=topic,
                           max_per_trigger=max_per_trigger, min_tasks=min_tasks, options=options)

    @staticmethod
    def files(folder: str, glob: str | None = None, max_per_trigger: int | None = None,
              min_tasks: int | None = None, **options) -> "TopicSource":
        return TopicSource("files", folder=folder, glob=glob, max_per_trigger=max_per_trigger,
                           min_tasks=min_tasks, options=options)

    @staticmethod
    def table(path: str, max_per_trigger: int | None = None,
              single_file_tasks: int | None = None) -> "TopicSource":
        """A stored table: a folder of Parquet files, or one Parquet file.

        A single file is streamed through its parent folder with a name
        filter, since a streaming file source needs a folder; it is read by
        few tasks, so it is spread over ``single_file_tasks`` when given, or
        over more if a task would get over ``TASK_BYTES`` of the file.
        """
        if os.path.isfile(path):
            folder, name = os.path.split(path)
            if single_file_tasks:
                single_file_tasks = max(single_file_tasks, -(-os.path.getsize(path) // TASK_BYTES))
            return TopicSource.files(folder, glob=name, max_per_trigger=max_per_trigger,
                                     min_tasks=single_file_tasks)
        return TopicSource.files(path, max_per_trigger=max_per_trigger)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic (Parquet) as a batch DataFrame of messages."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def read_kafka(spark: SparkSession, brokers: str, topic: str = "orders") -> DataFrame:
    """The whole topic from a broker as a batch DataFrame of messages."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("failOnDataLoss", "false")
            .load()
            .select(*MESSAGE_COLUMNS))


def stream_messages(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as a streaming DataFrame of messages, from its earliest offset.

    Lost offsets (deleted segments, holes) do not stop the query: the Kafka
    reader runs with ``failOnDataLoss=false``, and the file reader skips
    files that are gone and never expects contiguous offsets.
    """
    if source.kind == "kafka":
        r = (spark.readStream.format("kafka")
             .option("kafka.bootstrap.servers", source.brokers)
             .option("subscribe", source.topic)
             .option("startingOffsets", "earliest")
             .option("failOnDataLoss", "false"))
        if source.max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(source.max_per_trigger))
        if source.min_tasks:
            r = r.option("minPartitions", str(source.min_tasks))
        for k, v in source.options.items():
            r = r.option(k, v)
        return r.load().select(*MESSAGE_COLUMNS)
    if source.kind == "files":
        r = spark.readStream.schema(MESSAGE_SCHEMA).option("ignoreMissingFiles", "true")
        if source.glob:
            r = r.option("pathGlobFilter", source.glob)
        if source.max_per_trigger:
            r = r.option("maxFilesPerTrigger", str(source.max_per_trigger))
        for k, v in source.options.items():
            r = r.option(k, v)
        df = r.parquet(source.folder).select(*MESSAGE_COLUMNS)
        return df.repartition(source.min_tasks) if source.min_tasks else df
    raise ValueError(f"unknown source kind {source.kind!r}")


def stream_table(spark: SparkSession, source: TopicSource, schema) -> DataFrame:
    """Any stored Parquet table as a stream of rows (for example order drafts)."""
    r = spark.readStream.schema(schema)
    if source.glob:
        r = r.option("pathGlobFilter", source.glob)
    if source.max_per_trigger:
        r = r.option("maxFilesPerTrigger", str(source.max_per_trigger))
    return r.parquet(source.folder)
