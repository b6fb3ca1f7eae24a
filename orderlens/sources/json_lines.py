"""Reading declared datasets from JSON lines and writing result tables.

Two entry points read raw JSON under a declared schema with the same lenient
rules:

* :func:`read_dataset` scans files, line by line.
* :func:`parse_json_lines` parses a column of raw lines that already sits in a
  table (landed lines, a message topic, a quarantine table).  Blank lines give
  no row, an array of objects gives one row per object, an empty array gives
  none, and anything else that is not an object (broken text, text after the
  object, ``null``, numbers, mixed arrays) gives one all-NULL row.

Both use Spark's JSON parser: field names match exactly, missing fields are
NULL, numbers read into string fields keep their text, a quoted ``"NaN"`` reads
as NaN in a double field, and mistyped or infinite values become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

from orderlens.datasets import dataset_schema
from orderlens.functions.json import finite, one_value
from orderlens.functions.orders import is_blank


def read_dataset(
    spark: SparkSession,
    name: str,
    path: str | list[str],
    source_format: str = "json",
    declarations: dict | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load a named dataset from files under its declared schema.

    The schema is resolved by name (an unknown name raises
    :class:`~orderlens.datasets.UnknownDatasetError`) and never inferred.  Bad
    JSON records are kept as all-NULL rows (Spark's PERMISSIVE mode); pass
    ``options={"mode": "FAILFAST"}`` to reject them instead.
    """
    schema = dataset_schema(name, declarations)
    paths = [path] if isinstance(path, str) else list(path)
    if source_format == "json" and not options:
        return parse_json_lines(spark.read.text(paths), schema, "value")
    reader = spark.read.format(source_format).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(paths)


def _null_struct(schema: StructType) -> Column:
    return F.lit(None).cast(schema)


def parse_json_records(line: Column, schema: StructType) -> Column:
    """Array of records that one raw JSON line holds, following the file reader's rules.

    Returns NULL for blank lines (no record), an empty array for ``[]`` and a
    one-element array holding an all-NULL record for text that is not an object
    or an array of objects.
    """
    parsed = F.from_json(one_value(line), ArrayType(schema))
    return (
        F.when(line.isNull() | is_blank(line), F.lit(None).cast(ArrayType(schema)))
        .when(parsed.isNull(), F.array(_null_struct(schema)))
        .otherwise(parsed)
    )


def parse_json_lines(
    lines: DataFrame,
    schema: StructType,
    line_col: str = "line",
    keep: list[str] | None = None,
) -> DataFrame:
    """Parse a table of raw JSON lines into typed rows under ``schema``.

    ``keep`` names columns of ``lines`` to carry along (such as a file name and
    line number).  This is a narrow, per-row transformation: no shuffle.
    """
    keep = keep or []
    records = parse_json_records(F.col(line_col), schema)
    exploded = lines.select(*keep, F.explode(records).alias("_record"))
    fields = {f.name: F.col("_record")[f.name] for f in schema.fields}
    numbers = {f.name: finite(fields[f.name]) for f in schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    return exploded.select(*keep, *[value.alias(name) for name, value in (fields | numbers).items()])


def load_dataset_lines(
    lines: DataFrame,
    name: str,
    line_col: str = "line",
    keep: list[str] | None = None,
    declarations: dict | None = None,
) -> DataFrame:
    """Parse raw JSON lines of a named dataset under its declared schema."""
    return parse_json_lines(lines, dataset_schema(name, declarations), line_col, keep)


def write_table(
    df: DataFrame,
    path: str,
    target_format: str = "parquet",
    single_file: bool = False,
    mode: str = "overwrite",
) -> None:
    """Write a result table, replacing what is at ``path``.

    Writes run in parallel by default.  ``single_file=True`` funnels the rows
    through one task into one file; use it only for outputs known to be small.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).format(target_format).save(path)
