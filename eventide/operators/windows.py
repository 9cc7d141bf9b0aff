"""Event-time windows on epoch-millisecond columns, and the lateness rule of a stream.

Windows are epoch-aligned and half-open, ``[start, start + size)``. Tumbling windows are
sliding windows whose slide equals their size. Assigning windows never shuffles.

A stream leaves a row out of a window that had closed before the row arrived. The batch
form needs no pass over all rows in arrival order for this: a small table says which
arrival closed each window, and a row counts if it did not arrive after that.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("arrival_ts", "seq")
SLOT = "_slot"
BLOCK_SLOTS = 4096


def floor_to(col: Column | str, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` that is not above the value (also for negatives)."""
    c = F.col(col) if isinstance(col, str) else col
    return c - F.pmod(c, F.lit(step_ms))


def to_second(col: Column | str) -> Column:
    """Epoch milliseconds cut down to the whole second, as second-precision event time."""
    return floor_to(col, 1000)


def assign_windows(
    df: DataFrame,
    time_col: str,
    size_ms: int,
    slide_ms: int | None = None,
    start: str = "window_start_ms",
    end: str = "window_end_ms",
) -> DataFrame:
    """One row per (input row, window containing ``time_col``), with the window bounds.

    Sliding windows start at every multiple of ``slide_ms``; a row falls into
    ``ceil(size / slide)`` of them. The candidates are generated from a constant-length
    sequence, so the expansion stays inside whole-stage code generation.
    """
    slide_ms = slide_ms or size_ms
    t = F.col(time_col)
    last_start = floor_to(t, slide_ms)
    if slide_ms == size_ms:
        return df.withColumn(start, last_start).withColumn(end, F.col(start) + F.lit(size_ms))
    k = -(-size_ms // slide_ms)
    out = df.withColumn("_wk", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    out = out.withColumn(start, last_start - F.col("_wk") * F.lit(slide_ms)).drop("_wk")
    out = out.withColumn(end, F.col(start) + F.lit(size_ms))
    return out.where(t < F.col(end))


def closing_grid(size_ms: int, slide_ms: int, allowed_ms: int) -> int:
    """The coarsest time step on which every window bound and every closing point lies."""
    return gcd(size_ms, slide_ms, allowed_ms)


def first_arrivals(df: DataFrame, time_col: str, step_ms: int, arrival: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """The earliest arrival in each ``step_ms`` of event time: ``_slot`` and the struct ``_first``.

    The table grows with the time span, not with the rows, and two such tables merge by
    taking the smaller ``_first`` per slot. Repeated rows do not change it.
    """
    return df.groupBy(floor_to(time_col, step_ms).alias(SLOT)).agg(F.min(F.struct(*arrival)).alias("_first"))


def window_closings(first: DataFrame, size_ms: int, slide_ms: int, allowed_ms: int) -> DataFrame:
    """The windows of each slot and the arrival that closed them (``_closed``, null if none did).

    A stream closes a window when a row arrives with an event time at or past the window's
    end plus ``allowed_ms``. That row is the earliest arrival among all slots from there on,
    a running minimum from the latest slot down. It is taken inside blocks of
    ``BLOCK_SLOTS`` slots, and each block then adds the minimum of the blocks after it.

    ``first`` comes from ``first_arrivals`` with the step ``closing_grid`` gives.
    """
    last = floor_to(SLOT, slide_ms)
    starts = F.sequence(last - F.lit((-(-size_ms // slide_ms) - 1) * slide_ms), last, F.lit(slide_ms))
    # Each slot gives a point for its arrivals (no window) and one for the closing of each of its windows.
    points = first.withColumn("window_start_ms", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), starts)))
    points = points.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)).select(
        SLOT, "window_start_ms", "window_end_ms",
        F.coalesce(F.col("window_end_ms") + F.lit(allowed_ms), SLOT).alias("_at"),
        F.when(F.col("window_start_ms").isNull(), F.col("_first")).alias("_first"),
    )
    block = closing_grid(size_ms, slide_ms, allowed_ms) * BLOCK_SLOTS
    points = points.withColumn("_block", floor_to("_at", block))
    # One row per block: a year of 2-second slots has about 4,000.
    later_blocks = Window.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = points.groupBy("_block").agg(F.min("_first").alias("_first"))
    after = after.select("_block", F.min("_first").over(later_blocks).alias("_after"))
    from_here = Window.partitionBy("_block").orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, 0)
    closed = points.withColumn("_within", F.min("_first").over(from_here)).where(F.col(SLOT) < F.col("window_end_ms"))
    return closed.join(after, "_block").select(
        SLOT, "window_start_ms", "window_end_ms", F.least("_within", "_after").alias("_closed")
    )


def windows_on_arrival(
    df: DataFrame, closings: DataFrame, time_col: str, step_ms: int, arrival: tuple[str, ...] = ARRIVAL
) -> DataFrame:
    """One row per (input row, window containing it), with ``_open``: had the window not closed yet?

    Rows meet their windows by slot, so each row is shuffled once, before it is copied
    into its windows.
    """
    out = df.withColumn(SLOT, floor_to(time_col, step_ms)).join(closings, SLOT).drop(SLOT)
    return out.withColumn("_open", F.col("_closed").isNull() | (F.struct(*arrival) <= F.col("_closed"))).drop("_closed")


def counted_windows(
    df: DataFrame,
    arrivals: DataFrame,
    size_ms: int,
    slide_ms: int | None = None,
    allowed_ms: int = 0,
    time_col: str = "ts_ms",
    arrival: tuple[str, ...] = ARRIVAL,
) -> DataFrame:
    """Windows of each row that were still open when the row arrived.

    ``arrivals`` holds every row that moves the stream's clock, with ``time_col`` and the
    ``arrival`` columns; ``df`` may be a part of them.
    """
    slide_ms = slide_ms or size_ms
    step = closing_grid(size_ms, slide_ms, allowed_ms)
    closings = window_closings(first_arrivals(arrivals, time_col, step, arrival), size_ms, slide_ms, allowed_ms)
    return windows_on_arrival(df, closings, time_col, step, arrival).where("_open").drop("_open")


def open_windows(
    df: DataFrame,
    arrivals: DataFrame,
    size_ms: int,
    slide_ms: int,
    allowed_ms: int = 0,
    time_col: str = "ts_ms",
    arrival: tuple[str, ...] = ARRIVAL,
) -> DataFrame:
    """Each row once, with the starts of the first (``_first``) and last (``_last``) window open on arrival.

    Later windows close later, so all between the two were open as well. Rows without an open
    window are left out.
    """
    step = closing_grid(size_ms, slide_ms, allowed_ms)
    closings = window_closings(first_arrivals(arrivals, time_col, step, arrival), size_ms, slide_ms, allowed_ms)
    of_slot = closings.groupBy(SLOT).agg(F.collect_list(F.struct("window_start_ms", "_closed")).alias("_windows"))
    is_open = lambda w: w["_closed"].isNull() | (F.struct(*arrival) <= w["_closed"])
    first = F.array_min(F.filter("_windows", is_open)["window_start_ms"])
    out = df.withColumn(SLOT, floor_to(time_col, step)).join(of_slot, SLOT)
    return out.select(*df.columns, first.alias("_first"), floor_to(time_col, slide_ms).alias("_last")).where(F.col("_first").isNotNull())


def views_and_visitors(ranged: DataFrame, user: str, size_ms: int, slide_ms: int) -> DataFrame:
    """``pv`` and exact distinct users ``uv`` per window, from the rows of ``open_windows``.

    A user counts in a window with the last row that the user has in it. What a row's later
    neighbours leave to it is again a range of windows, so one scan of each user's rows settles
    it and no table of windows and users is built. Users are cut into slices of time; a row less
    than ``size_ms`` after a border is shown to the slice before it too.
    """
    slice_ms = 30 * -(-size_ms // slide_ms) * slide_ms
    slices = F.array_distinct(F.array(floor_to("_last", slice_ms), floor_to(F.col("_last") - F.lit(size_ms), slice_ms)))
    later = Window.partitionBy(user, "_slice").orderBy(F.col("_last").desc()).rowsBetween(Window.unboundedPreceding, -1)
    shown = ranged.select(user, "_first", "_last", F.explode(slices).alias("_slice"))
    rows = shown.withColumn("_taken", F.min("_first").over(later)).where(F.col("_slice") == floor_to("_last", slice_ms))
    start = F.explode(F.sequence("_first", "_last", F.lit(slide_ms).cast("bigint"))).alias("window_start_ms")
    return rows.select("_taken", start).groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("pv"), F.count_if(F.col("_taken").isNull() | (F.col("window_start_ms") < F.col("_taken"))).alias("uv")
    )
