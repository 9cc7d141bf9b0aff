"""Secrets in texts: passwords, tokens and keys.

Fixed patterns find what is written in a known form. Every other string that could be a
key goes, with the text around it, to a small convolutional network over characters. It is
trained on labelled findings; a held-out part of them sets its probabilities right and
then the threshold, as high as the wanted recall allows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands before an assigned secret, and the characters that secrets are made of.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
DIGIT = re.compile(r"[0-9]")
#: Kinds of findings in the order in which they are listed at the same place.
KINDS = ("assign", "access", "hex", "network")
#: Characters shown to the network: before a candidate, of its start and end, and after it.
BEFORE, HEAD, TAIL, AFTER = 24, 28, 12, 8
WINDOW = BEFORE + HEAD + TAIL + AFTER + 2
#: Findings on which one task trains the network in each pass.
PART = 8_000

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of everything that has a known form."""
    low = text.lower()
    assigned = ASSIGN.finditer(text) if any(n in low for n in NAMES) else ()
    spans = [("assign", *m.span()) for m in assigned if len(m[1]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Places of all strings that could be a key: long enough, of its characters, with a digit."""
    return [m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])]


def window(text: str, start: int, end: int) -> str:
    """A candidate between two marks and its surroundings, in WINDOW characters."""
    head, tail = text[start : min(end, start + HEAD)], text[max(start + HEAD, end - TAIL) : end]
    before, after = text[max(0, start - BEFORE) : start], text[end : end + AFTER]
    return f"{before:\0>{BEFORE}}\1{head:\0<{HEAD}}{tail:\0<{TAIL}}\1{after:\0<{AFTER}}"


def _overlaps(spans: list[Span], found: list[tuple[int, int]]) -> list[str | None]:
    """For each place in order, the first kind in KINDS of a span that shares a character with it."""
    out, k, spans = [], 0, sorted(spans, key=lambda s: s[1])
    for start, end in found:
        while k < len(spans) and spans[k][2] <= start:
            k += 1
        met, j = [], k
        while j < len(spans) and spans[j][1] < end:
            if spans[j][2] > start:
                met.append(spans[j][0])
            j += 1
        out.append(min(met, key=KINDS.index) if met else None)
    return out


def _codes(windows: list[str]) -> np.ndarray:
    """ASCII codes, 128 for all other characters."""
    text = "".join(windows).encode("utf-32-le", "surrogatepass")
    return np.minimum(np.frombuffer(text, np.uint32), 128).reshape(-1, WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class SecretNetwork:
    """Character vectors, filters over neighbouring characters, and weights of each filter's peak and mean."""

    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _layers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = len(self.filters) // self.vectors.shape[1]
        seen = np.lib.stride_tricks.sliding_window_view(codes, width, axis=1)
        spread = self.vectors[seen].reshape(*seen.shape[:2], -1)
        active = np.maximum(spread @ self.filters + self.offsets, 0)
        return spread, active, np.concatenate([active.max(axis=1), active.mean(axis=1), np.ones((len(codes), 1))], axis=1)

    def probabilities(self, windows: list[str]) -> np.ndarray:
        """How likely each window holds a secret."""
        raw = [self._layers(_codes(windows[k : k + 1024]))[2] @ self.weights for k in range(0, len(windows), 1024)]
        return _sigmoid(self.slope * np.concatenate([np.zeros(0), *raw]) + self.shift)


def _untrained(width: int = 5, size: int = 8, n_filters: int = 24) -> list[np.ndarray]:
    """Vectors, filters, offsets and weights to begin with, then Adam's means and squares for each."""
    draw = np.random.default_rng(11)
    parts = [draw.normal(0, 0.5, (129, size)), draw.normal(0, 0.2, (width * size, n_filters)), np.zeros(n_filters), np.zeros(2 * n_filters + 1)]
    return parts + [np.zeros_like(p) for p in parts * 2]


def _trained(state: list[np.ndarray], step: int, codes: np.ndarray, secret: np.ndarray) -> int:
    """Change ``state`` by one pass over all windows; returns the number of steps so far."""
    parts, mean, square = state[:4], state[4:8], state[8:]
    size, n_filters = parts[0].shape[1], len(parts[2])
    width = len(parts[1]) // size
    order = np.random.default_rng(step).permutation(len(codes))
    for k in range(0, len(order), 128):
        x, y = codes[order[k : k + 128]], secret[order[k : k + 128]]
        net = SecretNetwork(*parts)
        spread, active, pooled = net._layers(x)
        gap = (_sigmoid(pooled @ net.weights) - y) / len(y)
        back = np.broadcast_to((gap[:, None] * net.weights[n_filters:-1])[:, None] / active.shape[1], active.shape).copy()
        peaks = active.argmax(axis=1)
        back[np.arange(len(x))[:, None], peaks, np.arange(n_filters)] += gap[:, None] * net.weights[:n_filters]
        back *= active > 0
        vectors = np.zeros_like(parts[0])
        seen = np.lib.stride_tricks.sliding_window_view(x, width, axis=1)
        np.add.at(vectors, seen.ravel(), (back @ net.filters.T).reshape(-1, size))
        grads = [vectors, np.tensordot(spread, back, ((0, 1), (0, 1))), back.sum(axis=(0, 1)), pooled.T @ gap]
        step += 1
        for p, g, m, s in zip(parts, grads, mean, square, strict=True):  # Adam
            m += 0.1 * (g + 1e-4 * p - m)
            s += 0.001 * (g * g - s)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return step


def _one_pass(state: list[np.ndarray], step: int):
    """Trains a copy of ``state`` on one part of the findings, and returns its numbers by their places."""

    def run(table: pa.Table) -> pa.Table:
        rows, own = table.sort_by("window"), [p.copy() for p in state]
        after = _trained(own, step, _codes(rows["window"].to_pylist()), rows["secret"].to_numpy().astype(float))
        values = np.concatenate([p.ravel() for p in own])
        return pa.table({"at": np.arange(len(values)), "value": values, "n": np.full(len(values), float(len(rows))), "step": np.full(len(values), after)})

    return run


def _calibrated(raw: np.ndarray, truth: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Slope and shift of the logistic curve from outputs to ``truth``, each counted ``times``, kept close to 1 and 0."""
    x = np.c_[raw, np.ones(len(raw))]
    start = np.array([1.0, 0.0])
    loss = lambda w: (times * (np.logaddexp(0, x @ w) - truth * (x @ w))).sum() + ((w - start) ** 2).sum() / 2
    w = start
    for _ in range(30):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (times * (p - truth)) + w - start)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    return w


def fit_secret_network(findings: DataFrame, recall: float = 0.98, passes: int = 12) -> SecretNetwork | None:
    """Train on all ``findings (window, secret)``, windows as made by ``window`` with ``secret`` true or false.

    Equal windows count once, as a secret if one of them is. A quarter of them, chosen by a
    hash, is held out to calibrate the network and to find the highest threshold that keeps
    ``recall`` of the secrets. The others are dealt out in parts of about ``PART``; in each pass
    every part trains the network further on its own, and the results are averaged. Without
    eight findings of both labels there is no network.
    """
    known = findings.where("window is not null and secret is not null").groupBy("window").agg(F.max("secret").alias("secret"))
    known = known.withColumn("draw", F.pmod(F.xxhash64("window"), F.lit(1 << 40))).persist()
    n = {r["secret"]: r["count"] for r in known.groupBy("secret").count().collect()}
    if min(n.get(True, 0), n.get(False, 0)) < 8:
        known.unpersist()
        return None
    parts = -(-sum(n.values()) // PART)
    fit = known.where("draw % 4 != 0").withColumn("part", (F.floor(F.col("draw") / 4) % parts).cast("int"))
    fit = fit.repartition(parts, "part").persist()
    state, step = _untrained(), 0
    for _ in range(passes):
        trained = fit.groupBy("part").applyInArrow(_one_pass(state, step), "at long, value double, n double, step long")
        mean = trained.groupBy("at").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value"), F.max("step").alias("step")).toPandas().sort_values("at")
        ends = np.cumsum([p.size for p in state])[:-1]
        state, step = [v.reshape(p.shape) for v, p in zip(np.split(mean["value"].to_numpy(), ends), state, strict=True)], int(mean["step"].max())
    net = SecretNetwork(*state[:4])

    def outputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in (batch.iloc[k : k + 1024] for k in range(0, len(batch), 1024)):
                yield pd.DataFrame({"raw": np.floor(net._layers(_codes(list(some["window"])))[2] @ net.weights * 100) / 100, "secret": some["secret"].array})

    # All held-out outputs, counted in steps of 0.01.
    held = known.where("draw % 4 = 0").select("window", "secret").mapInPandas(outputs, "raw double, secret boolean")
    seen = held.groupBy("raw", "secret").count().toPandas().sort_values("raw")
    fit.unpersist()
    known.unpersist()
    raw, truth, times = seen["raw"].to_numpy(), seen["secret"].to_numpy().astype(float), seen["count"].to_numpy()
    slope, shift = _calibrated(raw, truth, times)
    found = np.cumsum(times * truth)
    lowest = raw[np.searchsorted(found, (1 - recall) * found[-1], side="right")] if len(found) and found[-1] else 0.0
    return replace(net, slope=float(slope), shift=float(shift), threshold=float(_sigmoid(slope * lowest + shift)))


def labelled_by_patterns(docs: DataFrame, text: str = "text") -> DataFrame:
    """``window, secret`` of all candidates: secret where a name or a known prefix says so.

    Plain runs of hexadecimal digits may be secrets or not, so they have no label.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch["text"].slice(k, 200) for k in range(0, batch.num_rows, 200)):
                windows, secret = [], []
                for value in some:
                    plain = value.as_py() or ""
                    found = candidates(plain)
                    for place, kind in zip(found, _overlaps(pattern_spans(plain), found) if found else (), strict=True):
                        if kind != "hex":
                            windows.append(window(plain, *place))
                            secret.append(kind is not None)
                yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(secret, pa.bool_())], ["window", "secret"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "window string, secret boolean")


def secret_spans(docs: DataFrame, network: SecretNetwork | None, row: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` and ``spans``, an array of ``kind, start, end``, for every row of ``docs``.

    Places are counted in characters, the end exclusive; spans are sorted by start and
    kind. Spans of different patterns may overlap, those of the network overlap no others.
    A null text has none.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch.iloc[k : k + 200] for k in range(0, len(batch), 200)):
                texts = [t or "" for t in part["text"]]
                spans = [pattern_spans(t) for t in texts]
                if network:
                    for found, t in zip(spans, texts, strict=True):
                        places = candidates(t)
                        places = [p for p, kind in zip(places, _overlaps(found, places), strict=True) if kind is None]
                        for k in range(0, len(places), 10_000):
                            some = places[k : k + 10_000]
                            likely = network.probabilities([window(t, *p) for p in some]) >= network.threshold
                            found += [("network", *p) for p, yes in zip(some, likely, strict=True) if yes]
                rows = [[{"kind": k, "start": a, "end": b} for k, a, b in sorted(s, key=lambda x: (x[1], KINDS.index(x[0])))] for s in spans]
                yield pd.DataFrame({"row": part["row"].array, "spans": rows})

    kind = docs.schema[row].dataType.simpleString()
    plain = docs.select(F.col(row).alias("row"), F.col(text).alias("text"))
    return plain.mapInPandas(run, f"row {kind}, spans array<struct<kind:string,start:long,end:long>>").withColumnRenamed("row", row)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern's spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = secret_spans(docs, fit_secret_network(labelled_by_patterns(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("spans", lambda s: s["kind"] != "network")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(_listed(by_pattern).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
