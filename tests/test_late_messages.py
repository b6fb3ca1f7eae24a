"""Messages that come late: dropped by a window stream, or stored behind later ones."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import diff, duckdb_result

from orderlens.operators import messages
from orderlens.plans.result_sql import result_sql

START = dt.datetime(2025, 4, 1, 10, 0)


@pytest.mark.parametrize("segments", [1, 3])
def test_late_messages_are_counted_per_location(spark, segments):
    def message(arrived: int, ordered: float, location: str | None = "A", date: str | None = None) -> tuple:
        """An order made up for this test that arrives, and was placed, so many minutes after the start."""
        instant = (START + dt.timedelta(minutes=ordered)).isoformat(timespec="seconds") + "Z"
        return START + dt.timedelta(minutes=arrived), 0, arrived, location, date or instant

    rows = [
        message(1, 0), message(2, 10),
        message(3, 9.5),  # behind the latest order, but all its windows are open
        message(4, 5.5), message(5, 3, None), message(6, 4.9),  # the watermark is at 9:40
        message(7, 0, date="10:00 01/04/2025"), message(8, 10),
    ]
    decoded = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, location string, order_date string")
    found = {row["location"]: tuple(row)[1:] for row in messages.late_message_drops(decoded, segments=segments).collect()}
    # 5:30 misses the windows that end at 6 to 9 of those that end at 6 to 10; 4:54 and 3:00 miss all five.
    assert found == {"A": (1, 9, 60 * 9 + 40 - (60 * 4 + 54)), None: (1, 5, 60 * 6 + 40)}


def test_messages_stored_behind_later_ones(spark, data_dir):
    delayed = spark.read.parquet(f"{data_dir}/sf0.01/delayed_messages.parquet")
    got = messages.out_of_order_messages(delayed).toPandas()
    expected = duckdb_result(f"{data_dir}/sf0.01", result_sql()["out_of_order_messages"], order_messages="SELECT * FROM delayed_messages")
    assert len(got) and diff(got, expected[list(got.columns)])[:2] == (0, 0)
