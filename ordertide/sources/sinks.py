"""Where results and messages go: broker topics, Parquet folders, batch logs, the console.

Append-only outputs use Spark's file sink, which commits each micro-batch
exactly once through its own log.  Outputs of complete and update mode are
written by ``foreachBatch``, which tags each micro-batch's rows with
``batch_id``.  Nothing is ever overwritten or deleted, and a batch replayed
after a failure appends the same rows again, which readers collapse:

- Complete mode appends every result to a *batch log*; ``latest_snapshot``
  is the rows of its highest batch.
- Update mode keeps a *results table*: a base with one row per key, and the
  rows that changed since.  Now and then they are merged into a new base
  (``ResultsTable``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

BATCH_ID = "batch_id"


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to the log at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_ID, F.lit(int(batch_id)).cast("bigint"))
         .write.mode("append").partitionBy(BATCH_ID).parquet(path))
    return write


def _read_log(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def empty_like(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows a job wrote to a Parquet folder, read with their known schema.

    A run over empty input may write no files, or no folder at all; it then
    reads as an empty table rather than failing on schema inference.
    """
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return empty_like(spark, schema)


def latest_snapshot(spark: SparkSession, path: str, key_cols: list[str], schema) -> DataFrame:
    """The full result written by the highest batch of a complete-mode log."""
    log = _read_log(spark, path, schema)
    if log is None:
        return empty_like(spark, schema)
    top = log.agg(F.max(BATCH_ID)).first()[0]
    if top is None:
        return empty_like(spark, schema)
    return (log.where(F.col(BATCH_ID) == F.lit(top)).drop(BATCH_ID)
            .dropDuplicates(key_cols).select(*schema.fieldNames()))


class ResultsTable:
    """One row per key, kept current from micro-batches of changed rows.

    ``path`` holds the changes of each batch, bases merged from them, and a list of finished
    merges.  A merge happens after every ``merge_every`` batches and is only used once it is
    listed, so a run may stop at any point of it.  Changes are stored in a folder per base:
    readers look at the newest base and the batches after it.  Older folders are not read any
    more and may be removed.  Null keys match each other, as in grouping.
    """

    def __init__(self, path: str, key_cols: list[str], schema, merge_every: int = 100):
        self.path, self.key_cols, self.schema, self.merge_every = path, key_cols, schema, merge_every

    def _newest_merge(self, spark: SparkSession) -> tuple[int, str | None]:
        """The last batch in the newest base, and the base's folder."""
        try:
            row = spark.read.schema("upto long, base string").parquet(f"{self.path}/merges").orderBy(F.desc("upto")).first()
        except AnalysisException:
            row = None
        return (row.upto, row.base) if row else (-1, None)

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """A ``foreachBatch`` function: stores the batch's rows, and merges if it is time to."""
        spark = changed.sparkSession
        upto, _ = self._newest_merge(spark)
        (changed.select(*self.schema.fieldNames(), F.lit(int(batch_id)).cast("bigint").alias(BATCH_ID))
         .write.mode("append").partitionBy(BATCH_ID).parquet(f"{self.path}/changes_after={upto}"))
        if batch_id - upto >= self.merge_every:
            self.merge(spark, batch_id)

    def merge(self, spark: SparkSession, batch_id: int) -> None:
        """Makes a new base of everything up to ``batch_id``."""
        base = f"base-{uuid.uuid4().hex}"
        self.read(spark).write.parquet(f"{self.path}/{base}")
        (spark.createDataFrame([(int(batch_id), base)], "upto long, base string").coalesce(1)
         .write.mode("append").parquet(f"{self.path}/merges"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it stands: per key, the row of its latest batch."""
        upto, base = self._newest_merge(spark)
        columns = self.schema.fieldNames()
        with_batch = T.StructType([*self.schema.fields, T.StructField(BATCH_ID, T.LongType())])
        rows = read_folder(spark, f"{self.path}/changes_after={upto}", with_batch).where(F.col(BATCH_ID) > upto)
        if base:
            rows = rows.unionByName(read_folder(spark, f"{self.path}/{base}", self.schema).withColumn(BATCH_ID, F.lit(upto)))
        values = [c for c in columns if c not in self.key_cols]
        latest = rows.groupBy(*self.key_cols).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("v"))
        return latest.select(*[c if c in self.key_cols else F.col(f"v.{c}") for c in columns])


def console_writer(num_rows: int = 20, inner: Callable[[DataFrame, int], None] | None = None
                   ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function printing each batch like the console sink, untruncated.

    At most ``num_rows`` rows reach the driver for printing, as with the
    console sink's ``numRows``.  ``inner`` also receives each batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        print("-------------------------------------------")
        print(f"Batch: {batch_id}")
        print("-------------------------------------------")
        batch.show(num_rows, truncate=False)
        if inner is not None:
            inner(batch, batch_id)
    return write


def console_sink(df: DataFrame, mode: str = "complete", num_rows: int = 20,
                 checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Spark's console sink, untruncated: prints each batch's result in the driver.

    ``num_rows`` still limits the rows shown, as in the console sink.  The
    printed rows are the only output, so use it for watching a query, and
    the batch log or a folder sink for results.
    """
    w = (df.writeStream.format("console").outputMode(mode)
         .option("truncate", "false").option("numRows", str(int(num_rows))))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def await_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Waits for an ``availableNow`` query to drain its input; re-raises its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def folder_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Appends a stream to a Parquet folder, exactly once per micro-batch."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def kafka_write(messages: DataFrame, brokers: str, topic: str = "orders") -> None:
    """Publishes ``key``, ``value`` and ``partition`` to a topic, acknowledged by all in-sync replicas.

    Needs the Kafka connector on the classpath.  Delivery is at least once:
    a retried task sends its rows again.
    """
    (messages.select("key", "value", "partition").write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic)
     .option("kafka.acks", "all").save())


def kafka_stream_sink(messages: DataFrame, brokers: str, checkpoint: str, topic: str = "orders",
                      trigger: dict | None = None,
                      layout: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Streams ``key``, ``value`` and ``partition`` to a topic with ``acks=all``.

    With ``layout``, each micro-batch is first rearranged by it (for
    example one writer task per key, in submission order) and published
    through ``foreachBatch``; sorting is not allowed on the stream itself.
    Delivery is at least once either way.
    """
    trig = trigger or {"processingTime": "10 seconds"}
    if layout is None:
        return (messages.select("key", "value", "partition").writeStream.format("kafka")
                .option("kafka.bootstrap.servers", brokers).option("topic", topic)
                .option("kafka.acks", "all").option("checkpointLocation", checkpoint)
                .trigger(**trig).start())

    def publish(batch: DataFrame, batch_id: int) -> None:
        kafka_write(layout(batch), brokers, topic)

    return (messages.writeStream.foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**trig).start())
