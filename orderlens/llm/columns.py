"""Helpers for columns that are dear to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, kept: list[str], **columns: Column) -> DataFrame:
    """``kept`` columns and new ones, each computed once per row.

    Spark defers a projection into the loop of an explode that follows and would
    compute it for every exploded row; values that come out of a generator are fixed.
    """
    return df.select(*kept, F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def unused(name: str, df: DataFrame) -> str:
    """A column name that ``df`` does not have: ``name``, with underscores added if need be."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
