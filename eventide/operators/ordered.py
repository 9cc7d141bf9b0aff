"""Running (prefix) aggregates in a total order, per key or over the whole table.

Arrival-order jobs need values such as "the largest event time seen so far" or "this
user's clicks so far". A window ordered over a whole table, or over one hot key, puts
every row of that key into one task. Here the ordered rows are cut into balanced,
contiguous slices instead:

1. ``repartitionByRange(n, keys + order)`` splits the sorted row space into ``n`` slices
   of about equal size; a hot key simply spans several slices. The partition count is
   explicit, so adaptive execution never merges these partitions.
2. The sliced rows are checkpointed to the session's checkpoint folder. Range bounds come
   from sampling, so two evaluations of one plan could cut different slices; one
   checkpointed copy keeps the windows and the totals below consistent, and cuts the
   lineage so a lost executor does not redo the range shuffle.
3. ``repartitionById`` puts slice ``i`` into partition ``i`` (balanced by construction) and
   a window per ``(keys, slice)`` computes running values inside each slice.
4. A per-``(key, slice)`` total, and a running total of those over the slices of a key,
   give each slice what came before it. Only the first key of a slice can continue from
   earlier slices, so the carried table has at most ``n`` rows and is broadcast.
5. Carried and local values are combined with plain column expressions.

Rows of a key in time order need none of the first two steps: ``running_in_time`` cuts them
by key and minute, and joins the carried values back on both.

Every step is a built-in operator, so the plan stays in the JVM and in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from eventide.operators.windows import floor_to
from eventide.session import ensure_checkpoint_dir, slice_count

SLICE = "_slice"
_PRIOR = "_prior_rows"
_FRAME = "_frame_rows"

KINDS = ("count", "sum", "max", "min", "first", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate over the rows so far.

    ``kind`` is ``count`` (rows so far), ``sum``, ``max``, ``min`` (any orderable value,
    structs included), ``first`` (the value on the key's first row) or ``last`` (the value
    on the latest row so far; with ``inclusive=False`` this is the previous row's value).
    ``expr`` is the input column; ``count`` ignores it.
    """

    name: str
    kind: str
    expr: Column | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")
        if self.kind != "count" and self.expr is None:
            raise ValueError(f"{self.kind} needs an input column")


def _local(agg: Running, window) -> Column:
    if agg.kind == "count":
        return F.count(F.lit(1)).over(window)
    if agg.kind == "sum":
        return F.sum(agg.expr).over(window)
    if agg.kind == "max":
        return F.max(agg.expr).over(window)
    if agg.kind == "min":
        return F.min(agg.expr).over(window)
    if agg.kind == "first":
        return F.first(agg.expr).over(window)
    return F.last(agg.expr).over(window)


def _total(agg: Running, order_struct: Column) -> Column:
    if agg.kind == "count":
        return F.count(F.lit(1))
    if agg.kind == "sum":
        return F.sum(agg.expr)
    if agg.kind == "max":
        return F.max(agg.expr)
    if agg.kind == "min":
        return F.min(agg.expr)
    if agg.kind == "first":
        return F.min_by(agg.expr, order_struct)
    return F.max_by(agg.expr, order_struct)


def _carry(agg: Running, col: Column, window) -> Column:
    if agg.kind in ("count", "sum"):
        return F.sum(col).over(window)
    if agg.kind == "max":
        return F.max(col).over(window)
    if agg.kind == "min":
        return F.min(col).over(window)
    if agg.kind == "first":
        return F.first(col).over(window)
    return F.last(col).over(window)


def _combine(agg: Running, carried: Column, local: Column, prior: Column, frame: Column) -> Column:
    if agg.kind == "count":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    if agg.kind == "sum":
        return F.when(carried.isNull(), local).when(local.isNull(), carried).otherwise(carried + local)
    if agg.kind == "max":
        return F.when(carried.isNull(), local).when(local.isNull(), carried).otherwise(F.greatest(carried, local))
    if agg.kind == "min":
        return F.when(carried.isNull(), local).when(local.isNull(), carried).otherwise(F.least(carried, local))
    if agg.kind == "first":
        return F.when(F.coalesce(prior, F.lit(0)) > 0, carried).otherwise(local)
    return F.when(frame > 0, local).otherwise(carried)


def slice_in_order(df: DataFrame, order: list[str], keys: list[str] | tuple[str, ...] = (), slices: int | None = None) -> DataFrame:
    """Cut ``df`` into balanced slices contiguous in ``(keys, order)``; adds ``_slice``.

    Partition ``i`` of the result holds slice ``i``, sorted by ``(keys, order)``. The result
    is checkpointed (see the module notes), so project to the needed columns first.
    """
    spark = df.sparkSession
    n = slice_count(spark, slices)
    ensure_checkpoint_dir(spark)
    return (
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn(SLICE, F.spark_partition_id())
        .checkpoint(eager=True)
    )


def _within_slices(sliced: DataFrame, order: list[str], aggs: list[Running], keys: list[str], inclusive: bool) -> DataFrame:
    """Running values that count only the rows of the row's own slice."""
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    return sliced.select(
        "*", F.count(F.lit(1)).over(w).alias(_FRAME), *[_local(a, w).alias(f"_local_{a.name}") for a in aggs]
    )


def _before_slices(sliced: DataFrame, order: list[str], aggs: list[Running], keys: list[str]) -> DataFrame:
    """What the slices before it hand to each slice of a key, where there are any; columns start with ``_c_``."""
    order_struct = F.struct(*[F.col(c) for c in order])
    totals = sliced.groupBy(*keys, SLICE).agg(
        F.count(F.lit(1)).alias("_tot_rows"), *[_total(a, order_struct).alias(f"_tot_{a.name}") for a in aggs]
    )
    w = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *keys, SLICE, F.sum("_tot_rows").over(w).alias(_PRIOR),
        *[_carry(a, F.col(f"_tot_{a.name}"), w).alias(f"_carry_{a.name}") for a in aggs],
    ).where(F.col(_PRIOR) > 0)
    return carried.select(*[F.col(c).alias(f"_c_{c}") for c in carried.columns])


def _combined(joined: DataFrame, columns: list[str], aggs: list[Running]) -> DataFrame:
    return joined.select(
        *columns,
        *[
            _combine(a, F.col(f"_c__carry_{a.name}"), F.col(f"_local_{a.name}"), F.col(f"_c_{_PRIOR}"), F.col(_FRAME)).alias(a.name)
            for a in aggs
        ],
    )


def running(
    df: DataFrame,
    order: list[str],
    aggs: list[Running],
    keys: list[str] | tuple[str, ...] = (),
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add running aggregates over ``order`` (ascending, unique within a key) per ``keys``.

    ``inclusive`` counts the current row; otherwise only rows strictly before it, and a
    row with nothing before it gets null (0 for ``count``).
    """
    keys = list(keys)
    n = slice_count(df.sparkSession, slices)
    sliced = slice_in_order(df, order, keys, n)
    local = _within_slices(sliced.repartitionById(n, SLICE), order, aggs, keys, inclusive)
    # Only the first key of a slice continues from earlier slices, so at most one carried
    # row per slice survives: this side holds at most n rows.
    carried = _before_slices(sliced, order, aggs, keys)
    on = reduce(
        lambda a, b: a & b,
        [local[c].eqNullSafe(carried[f"_c_{c}"]) for c in [*keys, SLICE]],
    )
    return _combined(local.join(F.broadcast(carried), on, "left"), df.columns, aggs)


def running_in_time(
    df: DataFrame,
    order: list[str],
    aggs: list[Running],
    keys: list[str],
    inclusive: bool = True,
    slice_ms: int = 60_000,
) -> DataFrame:
    """``running`` for rows in time order: ``order`` starts with epoch milliseconds or a timestamp.

    A slice is one key's rows of ``slice_ms``, so the cut needs no sampling and no checkpoint,
    and a hot key spreads over as many tasks as it has slices. Keys and times must not be null.
    """
    at = F.col(order[0])
    if isinstance(df.schema[order[0]].dataType, TimestampType):
        at = F.unix_millis(at)
    sliced = df.withColumn(SLICE, floor_to(at, slice_ms))
    local = _within_slices(sliced, order, aggs, keys, inclusive)
    carried = _before_slices(sliced, order, aggs, keys)
    on = reduce(lambda a, b: a & b, [local[c] == carried[f"_c_{c}"] for c in [*keys, SLICE]])
    return _combined(local.join(carried, on, "left"), df.columns, aggs)


def rows_before(df: DataFrame, order: list[str], fields: list[str], k: int, keys: list[str], name: str, slice_ms: int = 60_000) -> DataFrame:
    """Add ``name``: the ``fields`` of up to ``k`` rows just before each row of its key, oldest first.

    Rows are cut as in ``running_in_time``. Each slice hands its last ``k`` rows on, and as no
    slice is empty, the ``k`` slices before a slice hold all the rows it can need.
    """
    at = F.unix_millis(order[0]) if isinstance(df.schema[order[0]].dataType, TimestampType) else F.col(order[0])
    by_order = Window.partitionBy(*keys, SLICE).orderBy(*order)
    row = F.struct(*order, F.struct(*fields).alias("_fields"))
    local = df.withColumn(SLICE, floor_to(at, slice_ms)).select(
        "*", F.collect_list(F.struct(*fields)).over(by_order.rowsBetween(-k, -1)).alias("_near"),
        F.lead(F.lit(True), k).over(by_order).isNull().alias("_handed_on"),
    )
    ends = local.where("_handed_on").groupBy(*keys, SLICE).agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    earlier = F.flatten(F.collect_list("_rows._fields").over(Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(-k, -1)))
    carried = ends.select(*[F.col(c).alias(f"_c_{c}") for c in [*keys, SLICE]], earlier.alias("_far"))
    on = reduce(lambda a, b: a & b, [local[c] == carried[f"_c_{c}"] for c in [*keys, SLICE]])
    both = F.concat("_far", "_near")
    return local.join(carried, on).select(*df.columns, F.slice(both, F.greatest(F.size(both) - k + 1, F.lit(1)), k).alias(name))


def positions(df: DataFrame, order: list[str], keys: list[str] | tuple[str, ...] = (), name: str = "pos", slices: int | None = None) -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    return running(df, order, [Running(name, "count")], keys=keys, slices=slices)


def max_before(
    df: DataFrame,
    value: str,
    order: list[str],
    name: str,
    keys: list[str] | tuple[str, ...] = (),
    slices: int | None = None,
) -> DataFrame:
    """Largest ``value`` among rows strictly before each row in ``order``; null for the first."""
    return running(df, order, [Running(name, "max", F.col(value))], keys=keys, inclusive=False, slices=slices)
