"""Raw JSON lines: the line parser against Spark's file reader, rejection rules, message decoding."""

from __future__ import annotations

import math
import os

from orderlens.datasets import ORDER_SCHEMA, UnknownDatasetError, dataset_schema
from orderlens.operators import messages
from orderlens.plans import queries
from orderlens.sources.json_lines import parse_json_lines, read_dataset

import pytest
from pyspark.sql import functions as F

# Made-up raw lines covering each rule: good, mistyped, missing, broken, null,
# blank, arrays (good, empty, mixed), escapes and a trailing carriage return.
ODD_LINES = [
    '{"customer_id":"C1","location":"A","order_date":"2025-03-14T11:33:22.000+03:00","order_id":"O1","price":1,"product_id":"p","seller_id":"S1","status":"Created"}',
    '{"location":"A","price":"1.5","product_id":7}',
    '{"location":"B","x":1}',
    '{"Location":"C","price":"NaN"}',
    "{broken",
    "null",
    "",
    "   ",
    '[{"location":"D"},{"location":"E"}]',
    "[]",
    "5",
    '"text"',
    '{"location":"F"}\r',
    "[1,2]",
    '{"location":"\\u0130zmir"}',
    '[{"location":"G"}, 5]',
]


def _write_lines(folder: str, lines: list[str]) -> str:
    path = os.path.join(folder, "part-0.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_line_parser_matches_file_reader(spark, scratch):
    folder = _write_lines(scratch, ODD_LINES)
    from_files = read_dataset(spark, "orders", folder)
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(ODD_LINES)], "line_no int, line string")
    from_lines = parse_json_lines(lines, ORDER_SCHEMA)
    assert _rows(from_lines) == _rows(from_files)
    assert from_lines.count() == 14


def test_line_parser_matches_file_reader_on_order_files(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/odd/order_files.parquet")
    target = os.path.join(scratch, "orders")
    lines.select("line").write.text(target)
    assert _rows(parse_json_lines(lines, ORDER_SCHEMA)) == _rows(read_dataset(spark, "orders", target))


def test_unknown_dataset_fails(spark, scratch):
    with pytest.raises(UnknownDatasetError):
        dataset_schema("customers")
    with pytest.raises(UnknownDatasetError):
        read_dataset(spark, "customers", scratch)


def _messages(spark, values: list[bytes | None]):
    rows = [(None, v, "orders", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows,
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )


def test_decode_orders_lenient(spark):
    values = [ODD_LINES[0].encode(), None, b"", b"{broken", b"null", b'[{"location":"D"}]', b'{"location":"\\u0130z"}']
    got = {r.offset: r for r in messages.decode_orders(_messages(spark, values)).collect()}
    assert len(got) == 7
    assert got[0].price == 1.0 and got[0].status == "Created"
    for i in range(1, 6):
        assert all(got[i][c] is None for c in ORDER_SCHEMA.fieldNames())
    assert got[6].location == "İz"


def test_decode_orders_strict(spark):
    base = ODD_LINES[0]
    values = [
        base.encode(),
        base.replace('"product_id":"p",', "").encode(),
        base.replace('"price":1', '"price":"1"').encode(),
        base.replace('"price":1', '"price":null').encode(),
        base.replace('"customer_id":"C1",', "").encode(),
        base.replace('"location":"A"', '"Location":"A"').encode(),
        b"null",
        None,
        b"",
        ("[" + base + "]").encode(),
        base.replace('"seller_id":"S1"', '"seller_id":7').encode(),
    ]
    got = sorted(r.offset for r in messages.decode_orders_strict(_messages(spark, values)).collect())
    assert got == [0, 1, 3]
    assert "product_id" not in messages.decode_orders_strict(_messages(spark, values)).columns


# Made-up lines: text after the object, several objects, and a record that closes a bracket it never opened.
MORE_THAN_ONE_VALUE = ['{"location":"A"} xyz', '{"location":"A"}}', '{"location":"A"}{"location":"B"}', '{"location":"A"}], [{"location":"B"}']


def test_infinite_quoted_prices_are_unknown(spark):
    prices = ['"Infinity"', '"-INF"', '"NaN"', "2.5"]
    lines = spark.createDataFrame([('{"price":%s}' % x,) for x in prices], "line string")
    got = [r.price for r in parse_json_lines(lines, ORDER_SCHEMA).collect()]
    assert got[:2] == [None, None] and math.isnan(got[2]) and got[3] == 2.5
    decoded = messages.decode_orders(lines.select(F.col("line").cast("binary").alias("value")), keep=[])
    assert [r.price for r in decoded.collect()][:2] == [None, None]
