"""One standard name for all spellings of a delivery location."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _composed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Texts with letters and their marks composed (NFC), for which Spark has no function."""
    for batch in texts:
        yield batch.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")


def standard_locations(orders: DataFrame) -> DataFrame:
    """Each spelling of a location with its number of rows and the most frequent spelling of the same place.

    Spellings name one place if they are equal once letters are composed, all of
    İ, I and ı are i, capitals are small and spaces at the ends are gone.  Rows
    are counted per spelling first, so that only distinct spellings are
    compared.  Equally frequent ones go by UTF-8 byte order.
    """
    spellings = orders.where("location is not null").groupBy("location").agg(F.count(F.lit(1)).alias("row_count"))
    place = F.trim(F.lower(F.translate(_composed("location"), "İIı", "iii")))
    placed = spellings.withColumn("place", place)
    standard = placed.groupBy("place").agg(F.min(F.struct(-F.col("row_count"), "location"))["location"].alias("standard_location"))
    return placed.join(standard, "place").select("location", "standard_location", "row_count")


def with_standard_locations(orders: DataFrame, standards: DataFrame) -> DataFrame:
    """``orders`` with each location replaced by its standard name; a location without one, such as NULL, stays."""
    names = standards.select("location", "standard_location")
    location = F.coalesce("standard_location", "location").alias("location")
    return orders.join(names, "location", "left").select(*[location if c == "location" else c for c in orders.columns])
