"""Matching placed orders with their returns in the state of a stream.

Each state value holds the waiting rows of many orders as one compressed Arrow table.
A value of its own for every order would make Spark keep and log several entries
for each row, which takes far longer than the matching itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

# Pandas knows times until 2262 only.  Spark hands the event time to pandas, so years after 2200 pass
# more slowly in it, and it begins in 1970 like Spark's watermark.
_FAR = pd.Timestamp("2200-01-01").value // 1000
_SLOWER = 128

# Times are microseconds since 1970.
MATCH_SCHEMA = "order_id string, placed_at long, returned_at long"
STATE_SCHEMA = "waiting binary"
_ROW = ["order_id", "at", "placed"]


def event_time(at: Column) -> Column:
    """The event time for the watermark of rows at ``at`` microseconds; NULL for NULL."""
    squeezed = F.least(at, F.lit(_FAR) + F.floor((at - _FAR) / _SLOWER))
    return F.when(at.isNotNull(), F.timestamp_micros(F.greatest(squeezed, F.lit(1000))))


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_all().to_pandas()


def return_matcher(period: int, delay: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """A function for ``applyInPandasWithState`` over rows of ``order_id``, ``at`` and ``placed`` (else returned).

    A placed row waits until ``period`` microseconds after it are behind the watermark, and a return until
    it is behind the watermark itself, as an order placed before it may still arrive until then.
    The watermark is ``delay`` microseconds behind the latest :func:`event_time`.
    """

    def matched(_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        latest = state.getCurrentWatermarkMs() * 1000 + delay
        watermark = max(latest, _FAR + (latest - _FAR) * _SLOWER) - delay
        begun = state.getCurrentWatermarkMs() > 0  # before the first watermark no row is late
        new = pd.concat([chunk[_ROW] for chunk in chunks], ignore_index=True).assign(new=True, matched=False)
        if begun:
            new = new[new["at"] >= watermark]
        if state.exists:
            new = pd.concat([_unpacked(state.get[0]).assign(new=False), new], ignore_index=True)
        rows = new.astype({"at": "int64", "placed": bool, "new": bool, "matched": bool}).drop_duplicates(_ROW, ignore_index=True)

        returned = rows.loc[~rows["placed"], ["order_id", "at", "new"]]
        candidates = rows[rows["placed"] & rows["order_id"].isin(returned["order_id"])].reset_index(names="row")
        pairs = candidates.merge(returned, on="order_id", suffixes=("", "_returned"))
        pairs = pairs[(pairs["at_returned"] >= pairs["at"]) & (pairs["at_returned"] <= pairs["at"] + period)]
        rows.loc[pairs["row"], "matched"] = True
        pairs = pairs[pairs["new"] | pairs["new_returned"]]
        yield pd.DataFrame({"order_id": pairs["order_id"], "placed_at": pairs["at"], "returned_at": pairs["at_returned"]})

        until = rows["at"] + np.where(rows["placed"], period, 0)
        unmatched = rows["placed"] & ~rows["matched"]
        if begun:
            over = until < watermark
            given_up = rows[over & unmatched]
            yield pd.DataFrame({"order_id": given_up["order_id"], "placed_at": given_up["at"], "returned_at": pd.array([None] * len(given_up), "Int64")})
            rows, until, unmatched = rows[~over], until[~over], unmatched[~over]
        if rows.empty:
            state.remove()
            return
        state.update((_packed(rows[[*_ROW, "matched"]]),))
        # Wake up for the next order to report, or else once nothing here is needed any more.
        due = int(until[unmatched].min() if unmatched.any() else until.max()) + delay
        due = min(due, _FAR + (due - _FAR) // _SLOWER) - delay
        state.setTimeoutTimestamp(max(due // 1000, state.getCurrentWatermarkMs(), 1))

    return matched
