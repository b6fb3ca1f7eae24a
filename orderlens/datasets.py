"""Declared datasets and job settings.

Raw inputs are always read under a declared schema, never an inferred one: a
name maps to an ordered list of (column, Spark type) pairs.  Any Spark type
string is accepted, so a deployment can declare decimals, dates or nested types.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T
from pyspark.sql.types import DataType, StructField, StructType, _parse_datatype_string


class UnknownDatasetError(KeyError):
    """Raised when a dataset name has no declared schema."""


# Declared source datasets: name -> (column, type) in declaration order.
DATASET_DECLARATIONS: dict[str, list[tuple[str, str]]] = {
    "products": [
        ("brandname", "string"),
        ("categoryname", "string"),
        ("productid", "string"),
        ("productname", "string"),
    ],
    "orders": [
        ("customer_id", "string"),
        ("location", "string"),
        ("order_date", "string"),
        ("order_id", "string"),
        ("price", "double"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("status", "string"),
    ],
}

ORDER_COLUMNS = [c for c, _ in DATASET_DECLARATIONS["orders"]]
PRODUCT_COLUMNS = [c for c, _ in DATASET_DECLARATIONS["products"]]
# The record the strict stream decoder produces: orders without product_id.
STRICT_ORDER_COLUMNS = [c for c in ORDER_COLUMNS if c != "product_id"]


# Plain type names resolved without a running session.
_SIMPLE_TYPES: dict[str, DataType] = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "smallint": T.ShortType(),
    "short": T.ShortType(),
    "tinyint": T.ByteType(),
    "byte": T.ByteType(),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}
_DECIMAL = re.compile(r"^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$")


def _spark_type(type_string: str) -> DataType:
    """A Spark type from its name; nested types go through Spark's DDL parser (needs a session)."""
    name = type_string.strip().lower()
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = _DECIMAL.match(name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _parse_datatype_string(type_string)


def schema_from_declaration(declaration: list[tuple[str, str]]) -> StructType:
    """Build a nullable StructType from (column, type string) pairs, keeping their order."""
    return StructType([StructField(name, _spark_type(t), True) for name, t in declaration])


def dataset_schema(name: str, declarations: dict[str, list[tuple[str, str]]] | None = None) -> StructType:
    """Resolve a dataset's declared schema by name; unknown names raise UnknownDatasetError."""
    decls = DATASET_DECLARATIONS if declarations is None else declarations
    if name not in decls:
        raise UnknownDatasetError(
            f"Dataset declaration for {name!r} not found; declared: {sorted(decls)}"
        )
    return schema_from_declaration(decls[name])


ORDER_SCHEMA = dataset_schema("orders")
PRODUCT_SCHEMA = dataset_schema("products")


@dataclass(frozen=True)
class JobSettings:
    """Settings of the batch job.

    ``source_format`` is the reader format of both raw inputs (JSON lines by
    default); ``target_format`` the writer format of the three outputs.  With
    ``single_file`` each output is written as one file, which serialises the last
    stage and is only sensible for small outputs.
    """

    target_path: str
    target_price_behavior_path: str
    target_products_path: str
    source_format: str = "json"
    target_format: str = "parquet"
    single_file: bool = False
    declarations: dict[str, list[tuple[str, str]]] = field(
        default_factory=lambda: dict(DATASET_DECLARATIONS)
    )

    def with_overrides(self, **overrides) -> "JobSettings":
        """Job-specific settings take precedence over the common ones."""
        values = {**self.__dict__, **{k: v for k, v in overrides.items() if v is not None}}
        return JobSettings(**values)
