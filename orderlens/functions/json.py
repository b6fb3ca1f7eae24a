"""Checks on raw JSON text, built from Spark's JSON and VARIANT functions.

These classify a line without a Python UDF: ``json_array_length`` of the text in
brackets tells one JSON value from broken text and from text that goes on after
the value, ``json_object_keys`` lists the top-level names of an object, and
``schema_of_variant`` reports each field's JSON type.

Parsing is the expensive part, so each line is parsed once into helper
columns (its keys, and its named fields as VARIANT values) and every rule is
derived from those columns; written inline, each rule would parse the text
again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from orderlens.functions.orders import is_blank

# JSON types (as schema_of_variant names them) accepted for text fields and for
# numeric fields; VOID is a JSON null.
TEXT_TYPES = ("STRING", "VOID")
NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "VOID")

# Parser options that accept standard JSON only.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TEXT = "_json_text"
_KEYS = "_json_keys"
_FIELDS = "_json_fields"


def is_one_value(text: Column) -> Column:
    """The text is one JSON value and nothing follows it; false for NULL.

    Spark's parsers stop after the first value.  In brackets, whatever follows
    it breaks the array or adds an element, unless it closes the array itself;
    such text is looked at again inside an object, which a bracket breaks.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    named = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(listed & (~F.contains(text, F.lit("]")) | named), F.lit(False))


def one_value(text: Column) -> Column:
    """The text if it is one JSON value, else NULL."""
    return F.when(is_one_value(text), text)


def finite(number: Column) -> Column:
    """The number, or NULL if it is infinite, as quoted text like ``"Infinity"`` is read; NaN stays."""
    return F.when(F.abs(number) != float("inf"), number)


def object_keys(text: Column) -> Column:
    """Top-level field names when the text is one JSON object, else NULL."""
    return F.json_object_keys(one_value(text))


def is_valid_json(text: Column) -> Column:
    """The text is one value of standard JSON (objects with repeated names count as valid)."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STANDARD_JSON)
    return is_one_value(text) & listed.isNotNull()


def is_object(text: Column) -> Column:
    """The text is one JSON object."""
    return object_keys(text).isNotNull()


def _type_ok(type_name: Column, numeric: bool) -> Column:
    if numeric:
        return type_name.isin(*NUMBER_TYPES) | type_name.startswith("DECIMAL")
    return type_name.isin(*TEXT_TYPES)


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def record_fields(text: Column, fields: list[str]) -> Column:
    """The named top-level fields of a JSON object as VARIANT values, parsed once.

    A field absent from the object is SQL NULL; a field holding JSON null is a
    VARIANT null (type ``VOID``).  Text that is not an object gives all NULL.
    """
    schema = StructType([StructField(f, VariantType(), True) for f in fields])
    return F.from_json(text, schema)


def field_type_ok(field: Column, numeric: bool) -> Column:
    """A VARIANT field is a JSON string or null (or, if ``numeric``, a JSON number or null)."""
    return _type_ok(F.schema_of_variant(field), numeric)


def with_record_check(
    df: DataFrame,
    text: Column,
    fields: list[str],
    numeric: set[str] | frozenset[str] = frozenset(),
    alias: str = "reason",
) -> DataFrame:
    """Add ``alias``: the first rule the JSON record text fails, or NULL for a valid record.

    Rules in order: ``empty`` (blank), ``malformed`` (not one valid JSON value),
    ``not_object``, ``missing_field`` (a named field is absent, names matched
    exactly) and ``wrong_type`` (a ``numeric`` field is not a number or null,
    another field not a string or null).  Extra fields are allowed.  Each line
    is parsed once for its keys and once into the named fields; the full parse
    that tells broken text from other non-objects runs only for non-objects.
    """
    parsed = (
        df.withColumn(_TEXT, text)
        .withColumn(_KEYS, object_keys(F.col(_TEXT)))
        .withColumn(_FIELDS, record_fields(F.col(_TEXT), fields))
    )
    keys = F.col(_KEYS)
    present = _all([F.col(f"{_FIELDS}.{f}").isNotNull() for f in fields])
    well_typed = _all([field_type_ok(F.col(f"{_FIELDS}.{f}"), f in numeric) for f in fields])
    reason = (
        F.when(is_blank(F.col(_TEXT)), F.lit("empty"))
        .when(keys.isNull() & ~is_valid_json(F.col(_TEXT)), F.lit("malformed"))
        .when(keys.isNull(), F.lit("not_object"))
        .when(~present, F.lit("missing_field"))
        .when(~well_typed, F.lit("wrong_type"))
    )
    return parsed.withColumn(alias, reason).drop(_TEXT, _KEYS, _FIELDS)


def with_json_shape(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_blank``, ``_valid`` and ``_object`` flags; only non-objects are parsed a second time."""
    parsed = df.withColumn(_TEXT, text).withColumn("_object", is_object(F.col(_TEXT)))
    return parsed.select(
        "*",
        F.coalesce(is_blank(F.col(_TEXT)), F.lit(False)).alias("_blank"),
        (F.col("_object") | is_valid_json(F.col(_TEXT))).alias("_valid"),
    ).drop(_TEXT)


def typed_or_rejected(checked: DataFrame, schema: StructType, line_col: str) -> DataFrame:
    """Checked lines as ``file_name``, ``line_no``, ``reason``, ``line`` and the record's fields.

    Valid lines (no reason) carry the typed fields and no text; rejected ones
    their unchanged text and no fields.
    """
    valid = F.col("reason").isNull()
    parsed = checked.withColumn(_FIELDS, F.from_json(F.when(valid, F.col(line_col)), schema))
    return parsed.select(
        "file_name", "line_no", "reason", F.when(~valid, F.col(line_col)).alias("line"),
        *[F.col(f"{_FIELDS}.{name}").alias(name) for name in schema.names],
    )
