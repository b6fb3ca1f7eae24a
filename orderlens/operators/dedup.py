"""Removing and finding repeated order rows.

Rows are equal when every column is equal, NULL matching NULL and text compared
exactly.  Few rows of a large table repeat, so combining copies before the
shuffle would hold nearly every row of a map task in memory and save nothing.
Both operators therefore shuffle the rows first: a task that reads the table
keeps no rows, and one that combines them holds the distinct rows of its
partition, so a row repeated millions of times takes the room of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.sequence import spread


def _equal_rows_together(df: DataFrame) -> DataFrame:
    """The rows with equal ones in one partition, of which a larger table gets more.

    Fractions don't take part, because grouping treats 0.0 and -0.0 as equal and Spark
    would shuffle the rows again for it.
    """
    keys = [name for name, kind in df.dtypes if kind in ("string", "bigint", "int", "boolean", "date", "timestamp")]
    return spread(df, keys) if keys else df


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; rows differing in any column (even case or spaces) all stay."""
    return _equal_rows_together(df).dropDuplicates()


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct rows that occur two or more times, with their number of occurrences."""
    cols = df.columns
    return _equal_rows_together(df).groupBy(*cols).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) >= 2)
