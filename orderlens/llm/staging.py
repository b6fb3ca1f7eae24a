"""Tables written between steps, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import scratch_path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder, and read back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
