"""Message-topic sources and sinks.

Streaming jobs take a streaming DataFrame with the standard message columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), so any source that yields them works: a Kafka topic read
with :func:`kafka_stream`, or a table of archived messages read as a file stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "orders",
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic from its earliest offset (needs the Spark Kafka connector).

    ``max_offsets_per_trigger`` bounds each micro-batch, which keeps a replay
    of a long backlog from arriving as one huge batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def publish_to_kafka(
    messages: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint_location: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a stream of ``key``/``value`` text records to a Kafka topic."""
    writer = (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .outputMode(output_mode)
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint_location)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One write, so that lines of tasks that share a log stay whole.
        print("".join(f"{line}\n" for line in batch.column(0).to_pylist()), end="", flush=True)
        yield batch.slice(0, 0)


def echo_rows(
    stream: DataFrame,
    checkpoint_location: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Print each row of a stream as a line of JSON, in the logs of the executors that hold it.

    No row passes through the driver.
    """

    def echo(batch: DataFrame, epoch_id: int) -> None:
        lines = batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
        lines.mapInArrow(_printed, "line string").write.format("noop").mode("overwrite").save()

    writer = stream.writeStream.outputMode("append").foreachBatch(echo)
    if checkpoint_location:
        writer = writer.option("checkpointLocation", checkpoint_location)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
