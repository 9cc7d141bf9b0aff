"""Rows of a stream in time order for each key, with a memory and a timer.

Rows may reach a stream out of order. Each waits until the watermark has passed it, and
then a step function takes it, after all earlier rows of its key. The function keeps a small
memory between rows and may ask to be woken at a later time, also while no rows come.
What it returns does not depend on the sizes of the micro-batches or on restarts.

Each access to the state store is a message from Python to the JVM, so the state is kept
for groups of keys: many keys with a few rows each cost a few messages for each group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: State with timers needs this store.
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Groups that the keys of a stream are dealt to. A group's state is read and written whole.
GROUPS = 1 << 12


class Step(NamedTuple):
    """What a step leaves behind: its memory, rows to return, and when to wake it (epoch microseconds)."""

    memory: tuple | None = None
    found: tuple = ()
    wake: int | None = None


#: ``step(memory, row, now)``: ``row`` is null when the function is woken. Times are epoch microseconds.
StepFunction = Callable[[tuple | None, Row | None, int], Step]


class _InTimeOrder(StatefulProcessor):
    """Takes the rows of a group of keys, with a memory and a wake for each.

    The ``key`` that Spark passes is the group's; ``own`` is the key of a row.
    """

    def __init__(self, step: StepFunction, columns: list[str], order: list[str], row: str, memory: str, output: list[str], repeats: bool):
        self.step, self.columns, self.order, self.output, self.repeats = step, columns, order, output, repeats
        self.row_schema, self.memory_schema = row, memory

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.row_schema)
        self.memory = handle.getListState("memory", self.memory_schema)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        past = timerValues.getCurrentWatermarkInMs()
        # Before the first batch has ended there is no watermark, and nothing is late.
        every = self.repeats or past <= 0
        new = [tuple(r[c] for c in self.columns) for r in rows]
        new = [r for r in new if r[0] is not None and (every or r[1] > past * 1000)]
        if new:
            self.waiting.appendList(new)
            self.handle.registerTimer(max(past + 1, -(-min(r[1] for r in new) // 1000)))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        past = timerValues.getCurrentWatermarkInMs() * 1000
        due, left = defaultdict(list), []
        for r in self.waiting.get():
            if r[1] <= past:
                due[r[0]].append(r)
            else:
                left.append(r)
        held = {own: (wake, tuple(memory) if known else None) for own, wake, known, *memory in self.memory.get()}
        woken = [own for own, (wake, _) in held.items() if wake is not None and wake <= past and own not in due]
        for own in [*due, *woken]:
            wake, memory = held.pop(own, (None, None))
            memory, found, wake = self._settled(due.get(own, []), memory, wake, past)
            yield from (Row(*self.output)(own, *f) for f in found)
            if memory is not None or wake is not None:
                held[own] = (wake, memory)
        if due:
            self.waiting.put(left) if left else self.waiting.clear()
        if due or woken:
            blank = (None,) * (self.memory_schema.count(",") - 2)
            kept = [(own, wake, memory is not None, *(blank if memory is None else memory)) for own, (wake, memory) in held.items()]
            self.memory.put(kept) if kept else self.memory.clear()
        later = [r[1] for r in left] + [wake for wake, _ in held.values() if wake is not None]
        if later:
            self.handle.registerTimer(-(-min(later) // 1000))

    def _settled(self, due: list[tuple], memory: tuple | None, wake: int | None, past: int) -> Step:
        """One key's rows and wakes up to ``past``, in time order."""
        rows = [Row(*self.columns)(*r) for r in (due if self.repeats else set(due))]
        rows.sort(key=lambda r: (r[1], *[(r[c] is None, r[c]) for c in self.order]))
        k, all_found = 0, []
        while True:
            if k < len(rows) and (wake is None or rows[k][1] <= wake):
                now, row = rows[k][1], rows[k]
                k += 1
            elif wake is not None and wake <= past:
                now, row = wake, None
            else:
                return Step(memory, all_found, wake)
            memory, found, wake = self.step(memory, row, now)
            all_found += found

    def close(self) -> None:
        pass


def in_time_order(
    stream: DataFrame, key: str, time: str, order: list[str], columns: list[str], step: StepFunction, memory: str, output: str,
    delay: str = "30 seconds", repeats: bool = False,
) -> DataFrame:
    """A stream of ``key`` and the columns ``output`` that ``step`` returns for the rows of ``stream``.

    ``step`` gets each key's rows, with ``columns``, by the timestamp ``time`` and then
    ``order``, nulls last. ``delay`` is how much later than others a row may come. With
    ``repeats``, equal rows count one by one, and rows that come too late are taken as soon as they
    come; otherwise equal rows count once and late ones are left out, so replays change nothing.
    ``memory`` declares the fields of what ``step`` keeps, none of them nested. A row with a
    null key only moves time on.
    """
    kinds = {f.name: f.dataType.simpleString() for f in stream.schema.fields}
    timed = stream.where(F.col(time).isNotNull()).withWatermark(time, delay)
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int").alias("_group")
    plain = timed.select(group, F.col(key).alias("_key"), F.unix_micros(time).alias("at"), *columns)
    row = ", ".join([f"_key {kinds[key]}", "at long", *[f"{c} {kinds[c]}" for c in columns]])
    held = f"_key {kinds[key]}, wake long, known boolean, {memory}"
    names = [key, *[field.split()[0] for field in output.split(", ")]]
    processor = _InTimeOrder(step, ["_key", "at", *columns], order, row, held, names, repeats)
    return plain.groupBy("_group").transformWithState(processor, f"{key} {kinds[key]}, {output}", "append", "eventTime")


def start_table(
    rows: DataFrame, folder: str, trigger: dict | None = None, write: Callable[[DataFrame, int], None] | None = None
) -> StreamingQuery:
    """Write a stream of ``in_time_order`` to a table at ``folder/rows``, each row once, also over restarts.

    With ``write``, each micro-batch goes to ``write(rows, batch_id)`` instead, again after a stop.
    """
    conf = rows.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKS_DB)
    try:
        writer = rows.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(**(trigger or {"availableNow": True}))
        return writer.foreachBatch(write).start() if write else writer.format("parquet").start(f"{folder}/rows")
    finally:
        conf.set(PROVIDER, before)
