"""Ordered scans within groups that stay balanced when one group is huge.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one
task.  When one product holds a large share of all orders that task becomes the
whole job.  The scans here split the work differently:

1. Range-partition the rows on ``(group, order...)`` into ``segments`` parts.
   Spark samples the keys, so a hot group is cut across many segments while
   small groups share one.
2. Tag each row with its segment (``spark_partition_id`` right after the range
   exchange) and write the tagged rows once as a Parquet table in the
   session's checkpoint folder.  The scan reads them twice (rows and a
   per-segment summary); Spark would otherwise plan two range exchanges whose
   sampled bounds can differ, and a lost executor is re-read from shared
   storage instead of recomputed.  Then give each segment a task of its own and
   compute the scan per ``(segment, group)`` with an ordinary window.
3. Repair each segment's first group from the segments before it.  A group's
   rows occupy consecutive segments, so only the last group of a segment can
   continue into the next.  The repair table has one row per segment, placed
   like the rows, so that the join moves none of them.

The group sorts ascending with NULLs first (the order of ``max`` over structs,
where NULL is lowest).  The order columns may use any direction, but together
with the group they should identify a row, so that the result does not depend
on where ties fall between segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import scratch_path

_SEG = "_seg"
_IDX = "_idx"
_PREV = "_prev"


# Aim for segments of about this many bytes (Catalyst's estimate of the input), since a task sorts a whole segment.
TARGET_SEGMENT_BYTES = 32 * 1024 * 1024
# Catalyst's estimates beyond this (for joins, and for sources without statistics) say
# nothing about the size; rows are then counted, so many for a segment.
KNOWN_BYTES = 1 << 50
TARGET_SEGMENT_ROWS = 2_000_000


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def default_segments(df: DataFrame) -> int:
    """Segment count: enough for about ``TARGET_SEGMENT_BYTES`` per segment, at least the shuffle width.

    Where the size can't be estimated, the rows are counted.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    size = _estimated_bytes(df)
    wanted = -(-size // TARGET_SEGMENT_BYTES) if size <= KNOWN_BYTES else -(-df.count() // TARGET_SEGMENT_ROWS)
    return max(width, wanted, 1)


def spread(df: DataFrame, keys: list[str], target_bytes: int = 16 * 1024 * 1024, most: int = 2000) -> DataFrame:
    """The rows hash-partitioned on ``keys``, in partitions of about ``target_bytes`` by Catalyst's estimate.

    A table that fits the session's shuffle width, or whose size is unknown, is left to
    Spark, which joins small partitions.
    """
    size = _estimated_bytes(df)
    wanted = min(-(-size // target_bytes), most) if size <= KNOWN_BYTES else 0
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(wanted, *keys) if wanted > width else df.repartition(*keys)


def _tagged(df: DataFrame, group: str, order: list[Column], segments: int) -> DataFrame:
    """The rows, range-partitioned on ``(group, order...)``, with the segment of each."""
    ranged = df.repartitionByRange(segments, F.col(group).asc_nulls_first(), *order)
    return ranged.withColumn(_SEG, F.spark_partition_id())


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def segment(
    df: DataFrame,
    group: str,
    order: list[Column],
    segments: int | None = None,
    path: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Range-partition rows on ``(group, order...)``, tag each with its segment and write them once.

    With ``distinct`` rows that are equal in every column are written once.  They have the
    same place in the order and so meet in a segment, without a shuffle of their own.

    Returns the written table (the rows plus a ``_seg`` column).  Pass it as
    ``segmented`` to the scans below to run several scans, or other analyses,
    over one written copy; ``path`` chooses where it is written (a new folder
    under the checkpoint folder by default).
    """
    tagged = _tagged(df, group, order, segments or default_segments(df))
    return _written(tagged.dropDuplicates() if distinct else tagged, path or scratch_path(df.sparkSession, "segments"))


def _placed(table: DataFrame) -> tuple[DataFrame, int]:
    """The rows of a segmented table with one segment per task, and the number of tasks."""
    last = table.agg(F.max(_SEG)).first()[0]
    tasks = 1 if last is None else last + 1
    return table.repartitionById(tasks, F.col(_SEG)), tasks


def _local_window(group: str, order: list[Column]) -> Window:
    return Window.partitionBy(_SEG, group).orderBy(*order)


def _attach_previous_segment(local: DataFrame, summary: DataFrame, fields: list[str], tasks: int) -> DataFrame:
    """Join to every row the named fields of the nearest earlier non-empty segment.

    ``summary`` has one row per non-empty segment, which is all that the
    single-partition window handles.  ``_prev`` is NULL for the first segment.
    """
    w = Window.orderBy(_SEG)
    prev = summary.select(_SEG, F.lag(F.struct(*[F.col(f) for f in fields])).over(w).alias(_PREV))
    return local.join(prev.repartitionById(tasks, F.col(_SEG)), _SEG, "left")


def _continues(group: str) -> Column:
    """The row's group is the one the previous segment ended with."""
    return F.col(_PREV).isNotNull() & F.col(f"{_PREV}.g").eqNullSafe(F.col(group))


def with_previous(
    df: DataFrame,
    group: str,
    order: list[Column],
    value: str,
    alias: str,
    default: float | int | str | None = None,
    segments: int | None = None,
    segmented: DataFrame | None = None,
) -> DataFrame:
    """Add ``alias``: ``value`` of the previous row of the same group in ``order``.

    ``order`` holds columns without a direction: they ascend, NULLs first.  The
    first row of each group gets ``default``.  A NULL value is passed on as
    NULL to the next row (only a missing previous row takes the default).
    ``segmented`` is the output of :func:`segment` for the same group and
    order, when the rows are already written that way.
    """
    table = segment(df, group, order, segments) if segmented is None else segmented
    seg, tasks = _placed(table)
    w = _local_window(group, order)
    local = seg.withColumn(_IDX, F.row_number().over(w)).withColumn("_local_prev", F.lag(F.col(value)).over(w))
    keys = [c.alias(f"k{n}") for n, c in enumerate(order)]
    last = table.groupBy(_SEG).agg(F.max(F.struct(F.col(group).alias("g"), *keys, F.col(value).alias("v"))).alias("_last"))
    summary = last.select(_SEG, F.col("_last.g").alias("g"), F.col("_last.v").alias("v"))
    joined = _attach_previous_segment(local, summary, ["g", "v"], tasks)
    value_type = df.schema[value].dataType
    result = joined.withColumn(
        alias,
        F.when(F.col(_IDX) > 1, F.col("_local_prev"))
        .when(_continues(group), F.col(f"{_PREV}.v"))
        .otherwise(F.lit(default).cast(value_type)),
    )
    return result.drop(_SEG, _IDX, "_local_prev", _PREV)


def with_running(
    df: DataFrame,
    group: str,
    order: list[Column],
    measures: dict[str, tuple[str, Column]],
    inclusive: bool = True,
    segments: int | None = None,
) -> DataFrame:
    """Add running aggregates within the group in ``order``.

    ``measures`` maps an output name to ``("sum", expr)`` or ``("max", expr)``.
    The frame runs from the group's first row through the current row, or
    through the row before it when ``inclusive`` is false.  Sums count NULL as
    zero (an empty frame sums to 0); maxima skip NULL (an empty frame is NULL).
    """
    table = segment(df, group, order, segments)
    seg, tasks = _placed(table)
    names = list(measures)
    kinds = {n: measures[n][0] for n in names}
    for n, k in kinds.items():
        if k not in ("sum", "max"):
            raise ValueError(f"unsupported running aggregate {k!r} for {n!r}")
    expr = {
        n: (F.coalesce(measures[n][1], F.lit(0)) if kinds[n] == "sum" else measures[n][1]) for n in names
    }

    def agg(n: str, c: Column) -> Column:
        return F.sum(c) if kinds[n] == "sum" else F.max(c)

    end = Window.currentRow if inclusive else -1
    w = _local_window(group, order).rowsBetween(Window.unboundedPreceding, end)
    local = seg.select("*", *[agg(n, expr[n]).over(w).alias(f"_loc_{n}") for n in names])
    per_group = table.groupBy(_SEG, group).agg(*[agg(n, expr[n]).alias(n) for n in names])
    last = per_group.groupBy(_SEG).agg(
        F.max(F.struct(F.col(group).alias("g"), *[F.col(n) for n in names])).alias("_last")
    )
    summary = last.select(_SEG, F.col("_last.g").alias("g"), *[F.col(f"_last.{n}").alias(n) for n in names])
    # Aggregates of the same group over all segments so far: a group's segments
    # are consecutive and it is the last group of each of them but its final one.
    cum_w = Window.partitionBy("g").orderBy(_SEG).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.select(_SEG, "g", *[agg(n, F.col(n)).over(cum_w).alias(n) for n in names])
    joined = _attach_previous_segment(local, summary, ["g", *names], tasks)
    out = joined
    for n in names:
        earlier = F.when(_continues(group), F.col(f"{_PREV}.{n}"))
        if kinds[n] == "sum":
            value = F.coalesce(F.col(f"_loc_{n}"), F.lit(0)) + F.coalesce(earlier, F.lit(0))
        else:
            value = F.greatest(F.col(f"_loc_{n}"), earlier)
        out = out.withColumn(n, value)
    return out.drop(_SEG, _PREV, *[f"_loc_{n}" for n in names])


def with_running_totals(
    df: DataFrame,
    group: str,
    order: list[Column],
    measures: dict[str, Column],
    segments: int | None = None,
) -> DataFrame:
    """Add running sums (current row included) of each ``name -> expression`` within the group.

    NULL values count as zero.  ``F.lit(1)`` as a measure gives each row's
    1-based position.
    """
    return with_running(df, group, order, {n: ("sum", c) for n, c in measures.items()}, True, segments)


def with_running_peers(
    df: DataFrame,
    group: str,
    order: list[Column],
    peer_columns: list[str],
    peer_order: list[Column],
    measures: dict[str, Column],
    position: str | None = None,
    group_count: str | None = None,
    segments: int | None = None,
) -> DataFrame:
    """Running sums that include the current row's peers, as a RANGE frame does, without a join.

    Rows are ordered within the group by ``order``, which must begin with
    ``peer_order`` (the order on ``peer_columns``) and identify rows.  Each
    ``name -> expression`` gets the sum over every row of the group up to and
    including all rows equal to this one on ``peer_columns`` (NULLs count as
    zero).  ``position`` adds the 1-based row position in ``order`` and
    ``group_count`` the group's row count.

    Within a segment a RANGE-frame window gives the peer-inclusive sums; they are
    written with the rows, so every window runs once.  Plain aggregates of the
    written rows describe each segment's first and last group, which gives a
    table with one row per segment: what earlier segments hold of the segment's
    first group, and what the following ones hold of its last group and last
    peer group.  Adding these completes the sums.
    """
    spark = df.sparkSession
    names = list(measures)
    clean = {n: F.coalesce(measures[n], F.lit(0)) for n in names}
    one = F.lit(1)
    by_group = Window.partitionBy(_SEG, group)
    ranged = by_group.orderBy(*peer_order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tasks = segments or default_segments(df)
    scanned = _tagged(df, group, order, tasks).repartitionById(tasks, F.col(_SEG)).select(
        "*",
        F.row_number().over(by_group.orderBy(*order)).alias(_IDX),
        *[F.sum(clean[n]).over(ranged).alias(f"_loc_{n}") for n in names],
        F.count(one).over(by_group).alias("_loc_group_rows"),
    )
    local = _written(scanned, scratch_path(spark, "running-sums"))
    key = F.struct(*[F.col(c) for c in peer_columns])

    own = [F.col(group).alias("g"), F.col(_IDX).alias("i"), F.col("_loc_group_rows").alias("group_rows")]
    # Only a group's first and last rows can be a segment's.  The running sum of the first is the sum of its peers there.
    at_end = F.col(_IDX).isin(1, F.col("_loc_group_rows"))
    ends = local.where(at_end).groupBy(_SEG).agg(
        F.max(F.struct(*own, *[F.col(f"_loc_{n}").alias(n) for n in names])).alias("last"),
        F.min(F.struct(*own, key.alias("k"), *[F.col(f"_loc_{n}").alias(n) for n in names])).alias("first"),
    )
    in_order = Window.orderBy(_SEG)
    running = Window.unboundedPreceding, Window.currentRow
    so_far = Window.partitionBy("last.g").orderBy(_SEG).rowsBetween(*running)
    later_group = Window.partitionBy("first.g").orderBy(F.desc(_SEG)).rowsBetween(*running)
    later_peers = Window.partitionBy("first.g", "first.k").orderBy(F.desc(_SEG)).rowsBetween(*running)
    totals = ends.select(
        _SEG,
        F.struct(F.col("last.g"), F.sum("last.group_rows").over(so_far).alias("group_rows"),
                 *[F.sum(f"last.{n}").over(so_far).alias(n) for n in names]).alias("last"),
        F.struct(F.col("first.g"), F.col("first.k"), F.sum("first.group_rows").over(later_group).alias("group_rows"),
                 *[F.sum(f"first.{n}").over(later_peers).alias(n) for n in names]).alias("first"),
    )
    # Written, so that Spark knows how small the table is when it plans the join.
    around = _written(totals.select(_SEG, F.lag("last").over(in_order).alias(_PREV), F.lead("first").over(in_order).alias("_next")),
                      scratch_path(spark, "segment-totals"))

    out = local.join(around, _SEG, "left")
    same_group = F.col("_next").isNotNull() & F.col("_next.g").eqNullSafe(F.col(group))
    same_peers = same_group & F.col("_next.k").eqNullSafe(key)
    for n in names:
        earlier = F.when(_continues(group), F.col(f"{_PREV}.{n}")).otherwise(F.lit(0))
        later = F.when(same_peers, F.col(f"_next.{n}")).otherwise(F.lit(0))
        out = out.withColumn(n, F.col(f"_loc_{n}") + earlier + later)
    earlier_rows = F.when(_continues(group), F.col(f"{_PREV}.group_rows")).otherwise(F.lit(0))
    if position:
        out = out.withColumn(position, F.col(_IDX) + earlier_rows)
    if group_count:
        later_rows = F.when(same_group, F.col("_next.group_rows")).otherwise(F.lit(0))
        out = out.withColumn(group_count, F.col("_loc_group_rows") + earlier_rows + later_rows)
    drop = [_SEG, _IDX, _PREV, "_next", "_loc_group_rows", *[f"_loc_{n}" for n in names]]
    return out.drop(*drop)
