"""The topic source and sinks: the options they set, and rows printed by the executors."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

from orderlens.sources.topic import echo_rows, kafka_stream, publish_to_kafka


class Recorder:
    """Stands in for a stream reader or writer and keeps what is set on it."""

    def __init__(self):
        self.set: dict = {}
        self.readStream = self.writeStream = self

    def __getattr__(self, name):
        def call(*args, **kwargs):
            if name == "option":
                self.set[args[0]] = args[1]
            else:
                self.set[name] = args[0] if args else kwargs
            return self

        return call


def test_topic_subscription_options():
    spark = Recorder()
    kafka_stream(spark, "host:9092", "orders", group_id="g", max_offsets_per_trigger=5, extra_options={"failOnDataLoss": "false"})
    assert spark.set == {
        "format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "orders", "startingOffsets": "earliest",
        "kafka.group.id": "g", "maxOffsetsPerTrigger": "5", "failOnDataLoss": "false", "load": {},
    }


def test_publishing_options():
    stream = Recorder()
    publish_to_kafka(stream, "host:9092", "results", "/checkpoint", trigger={"availableNow": True})
    assert stream.set == {
        "select": "key", "format": "kafka", "outputMode": "append", "kafka.bootstrap.servers": "host:9092", "topic": "results",
        "checkpointLocation": "/checkpoint", "trigger": {"availableNow": True}, "start": {},
    }


ECHO = """
import sys
from pyspark.sql import SparkSession
from orderlens.sources.topic import echo_rows

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
stream = spark.readStream.schema("n int, t string").parquet(sys.argv[1] + "/in")
echo_rows(stream, sys.argv[1] + "/checkpoint", trigger={"availableNow": True}).awaitTermination()
"""


def test_echo_prints_every_row(spark, scratch):
    rows = [(n, None if n % 2 else f"row {n}") for n in range(20)]
    spark.createDataFrame(rows, "n int, t string").repartition(4).write.parquet(f"{scratch}/in")
    # Executors print to their own logs, so a session of its own shows what they hold.
    run = subprocess.run([sys.executable, "-c", ECHO, scratch], cwd=Path(__file__).parent.parent, capture_output=True, text=True, timeout=120)
    lines = (run.stdout + run.stderr).splitlines()
    printed = [json.loads(x[x.index('{"n":'):]) for x in lines if '{"n":' in x]
    assert sorted((x["n"], x["t"]) for x in printed) == rows, run.stderr[-2000:]
