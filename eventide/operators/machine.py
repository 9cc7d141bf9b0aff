"""Keyed finite-state machines over ordered events, with the transition table as data.

Each key's events run through the machine in ``order``; a row raises an alert when its
(state before it, event) pair is one of the ``alerts``. A transition table that has no
entry for a (state, event) pair resets the key to the initial state.

A state machine is a sequential fold, so it runs as a custom operator over the balanced
slices of ``eventide.operators.ordered.slice_in_order``:

1. Every event is a function from states to states (a row of the table). Within a slice,
   the composition of these functions over each key's rows is a prefix scan, computed
   with vectorised NumPy doubling steps (``O(rows * log rows * states)``), not a per-row
   Python loop.
2. Per slice, the composed function of the slice's last key is one small row; across
   slices, folding those functions gives the state each slice's first key starts in. At
   most one row per slice, so this side table is bounded by the slice count.
3. A second pass over the same slices applies the carried-in state and emits alerts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import SLICE, slice_in_order

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_START = "_seg"


def _tables(states, transitions, initial, events):
    index = {s: i for i, s in enumerate(states)}
    n = len(states)
    reset = np.full(n, index[initial], dtype=np.int64)
    per_event = {}
    for e in events:
        row = reset.copy()
        for (s, ev), t in transitions.items():
            if ev == e:
                row[index[s]] = index[t]
        per_event[e] = row
    return index, reset, per_event


def _functions(events: pd.Series, per_event: dict, reset: np.ndarray) -> np.ndarray:
    """One transition function per row: an (rows, states) array of next-state indices."""
    out = np.tile(reset, (len(events), 1))
    for e, row in per_event.items():
        mask = (events == e).to_numpy()
        if mask.any():
            out[mask] = row
    return out


def _segmented_prefix(funcs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Prefix compositions ``P[i] = f_i . ... . f_seg`` restarting at each segment start."""
    p = funcs.copy()
    b = starts.copy()
    step = 1
    n = len(p)
    while step < n:
        prev = p[:-step]
        composed = np.take_along_axis(p[step:], prev, axis=1)
        keep = b[step:]
        p[step:] = np.where(keep[:, None], p[step:], composed)
        b[step:] = b[step:] | b[:-step]
        step *= 2
    return p


def _segments(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros(0, dtype=bool)
    k = pdf[keys]
    changed = (k != k.shift(1)).any(axis=1).to_numpy()
    changed[0] = True
    return changed


def run_machine(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    event_col: str,
    states: tuple[str, ...] | list[str],
    transitions: dict[tuple[str, str], str],
    initial: str,
    alerts: list[tuple[str, str]],
    slices: int | None = None,
) -> DataFrame:
    """Rows whose (state before, event) pair is an alert, with all their columns."""
    events = sorted({ev for (_, ev) in transitions} | {ev for (_, ev) in alerts})
    index, reset, per_event = _tables(list(states), transitions, initial, events)
    alert_pairs = {(index[s], e) for s, e in alerts}
    start_state = index[initial]
    out_cols = list(rows.columns)
    sliced = slice_in_order(rows, order, keys, slices)
    key_schema = ", ".join(f"{k} {sliced.schema[k].dataType.simpleString()}" for k in keys)

    def last_key_function(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Streams the slice batch by batch, keeping only the composed function of the key
        # currently open at the end of what has been read.
        key, fn, whole, slice_id, last_keys = None, None, True, None, None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            slice_id = int(pdf[SLICE].iloc[0])
            seg = _segments(pdf, keys)
            first_key = tuple(pdf[keys].iloc[0])
            if key is not None and first_key == key:
                seg[0] = False
            funcs = _functions(pdf[event_col], per_event, reset)
            prefix = _segmented_prefix(funcs, seg)
            starts = np.flatnonzero(seg)
            if len(starts):
                whole = whole and key is None and len(starts) == 1 and starts[0] == 0
                fn = prefix[-1]
            else:
                fn = np.take_along_axis(prefix[-1][None, :], fn[None, :], axis=1)[0]
            key = tuple(pdf[keys].iloc[-1])
            last_keys = pdf.iloc[[-1]][keys].reset_index(drop=True)
        if key is None:
            return
        out = last_keys.copy()
        out[SLICE] = slice_id
        out["_fn"] = [fn.astype(np.int32).tolist()]
        out["_whole"] = bool(whole)
        yield out

    summaries = sliced.mapInPandas(
        last_key_function, f"{key_schema}, {SLICE} int, _fn array<int>, _whole boolean"
    )

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(SLICE)
        rows_out = []
        state = None
        for slice_id, fn, whole in zip(pdf[SLICE], pdf["_fn"], pdf["_whole"]):
            # The next slice with this key starts from the state after this slice.
            if whole and state is not None:
                state = int(fn[state])
            else:
                state = int(fn[start_state])
            rows_out.append((int(slice_id) + 1, state))
        res = pd.DataFrame(rows_out, columns=[SLICE, "_carry"])
        for k in keys:
            res[k] = pdf[k].iloc[0]
        return res[[*keys, SLICE, "_carry"]]

    carried = summaries.groupBy(*keys).applyInPandas(carry, f"{key_schema}, {SLICE} int, _carry int")
    # At most one carried row per slice: bounded by the slice count, so it is broadcast.
    joined = sliced.join(F.broadcast(carried), [*keys, SLICE], "left").sortWithinPartitions(*keys, *order)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Streams the sorted slice; the state of the key open at a batch boundary is
        # carried into the next batch, and the first key may continue from earlier slices.
        key, state = None, None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seg = _segments(pdf, keys)
            first_key = tuple(pdf[keys].iloc[0])
            entry_first = start_state
            if key is None:
                carried_in = pdf["_carry"].iloc[0]
                if not pd.isna(carried_in):
                    entry_first = int(carried_in)
            elif first_key == key:
                entry_first = state
            funcs = _functions(pdf[event_col], per_event, reset)
            prefix = _segmented_prefix(funcs, seg)
            starts = np.flatnonzero(seg)
            entry = np.full(len(pdf), start_state, dtype=np.int64)
            first_end = int(starts[1]) if len(starts) > 1 else len(pdf)
            entry[:first_end] = entry_first
            after = prefix[np.arange(len(pdf)), entry]
            before = np.where(seg, entry, np.roll(after, 1))
            before[0] = entry_first
            hit = np.zeros(len(pdf), dtype=bool)
            ev = pdf[event_col]
            for s_idx, e in alert_pairs:
                hit |= (before == s_idx) & (ev == e).to_numpy()
            key, state = tuple(pdf[keys].iloc[-1]), int(after[-1])
            yield pdf.loc[hit, out_cols]

    return joined.mapInPandas(emit, rows.schema)
