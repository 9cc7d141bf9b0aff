"""Groups of near-duplicate documents by word shingles.

Each distinct text gets a SetSketch: per register the minimum of exponential hash values
over its shingles, on a logarithmic scale and cut to a whole number. Registers are read in
bands; texts that agree on a band are put in touch, and texts in touch, directly or through
others, form a neighbourhood. In a small one all pairs are settled on the full shingle sets.
In a larger one the registers of two texts first give a joint maximum-likelihood estimate of
their similarity, and only pairs that are clearly below the threshold are left out.

Nothing is limited in number. A neighbourhood too large for one task is cut into blocks,
and every pair of blocks is compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.session import ensure_checkpoint_dir

#: 40 bands of 8 registers miss a pair of similarity 0.8 with a chance of 6e-4, of 0.85 with 3e-6.
BANDS, ROWS = 40, 8
REGISTERS = BANDS * ROWS
#: Base of the register scale; near 1, so that unlike sets rarely agree by rounding.
BASE = 1.001
LARGEST = 65_535
#: Shingles that one block of a neighbourhood may hold.
BLOCK_SHINGLES = 2_000_000
#: Up to so many texts, comparing their full sets takes less time than sketching them.
COMPARED_AT_ONCE = 32

#: Shingles sketched at once, and values drawn at once for them.
PORTION, DRAWS = 1 << 17, 1 << 17
#: Bytes of a text whose words are hashed at once.
STRETCH = 1 << 20

_STEP = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_GAP = np.isin(np.arange(256), [*b" \t\n\x0b\x0c\r"])
_NEXT_GAP = re.compile(rb"[ \t\n\x0b\x0c\r]")
#: A number for each byte, the same for A-Z as for a-z; 0 for none of a word's bytes, so that length counts.
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and all else as it stands."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_STEP[0]), -1, 1 << 64))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, x)]) for x in (_STEP[0], inverse))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit fingerprints of the words in ``words_of``.

    A word's is the sum of a number for each byte times a power for its place, so running
    sums over the text give those of all words at once.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    out, start = [], 0
    while start < len(data):
        gap = _NEXT_GAP.search(data, start + STRETCH)
        part = np.frombuffer(data, np.uint8, (gap.start() if gap else len(data)) - start, start)
        start += len(part) + 1
        powers, inverses = _powers(1 << max(14, len(part).bit_length()))
        blank = _GAP[part]
        edges = np.flatnonzero(np.diff(np.r_[True, blank, True]))
        sums = np.r_[np.uint64(0), np.cumsum(_BYTES[part] * powers[: len(part)])]
        one = (sums[edges[1::2]] - sums[edges[::2]]) * inverses[edges[::2]]
        one ^= one >> np.uint64(32)
        out.append(one * _STEP[1])
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct 64-bit fingerprints of the runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    start = len(words) if len(words) < size else 0
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, start, np.uint64)
    for k in range(size):
        runs = (runs ^ words[k : len(words) - size + 1 + k]) * _STEP[0]
        runs ^= runs >> np.uint64(29)
    runs = np.sort(runs * _STEP[1])
    return runs[np.r_[True, runs[1:] != runs[:-1]]]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of non-empty sets, a row for each.

    Every shingle draws waiting times one after the other, each for a register at random, so
    that its first time for a register is exponential and independent of the others. It stops
    when its time has passed all that its set still waits for.
    """
    least = np.full(len(sets) * REGISTERS, np.inf)
    owners, shingles = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    for first in range(0, len(shingles), PORTION):
        owner, state = owners[first : first + PORTION], shingles[first : first + PORTION]
        at, step = np.zeros(len(state)), 0
        while len(state):
            n = int(np.clip(DRAWS // len(state), 1, 512))
            drawn = state[:, None] + np.arange(step + 1, step + n + 1, dtype=np.uint64) * _STEP[0]
            for shift, factor in ((30, _STEP[1]), (27, _STEP[2])):
                drawn = (drawn ^ (drawn >> np.uint64(shift))) * factor
            drawn ^= drawn >> np.uint64(31)
            times = at[:, None] + np.cumsum(-np.log(((drawn >> np.uint64(32)) + 0.5) * 2.0**-32), axis=1)
            register = (drawn & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS) >> np.uint64(32)
            np.minimum.at(least, (owner[:, None] * REGISTERS + register.astype(np.int64)).ravel(), times.ravel())
            on = times[:, -1] < least.reshape(-1, REGISTERS).max(axis=1)[owner]
            owner, state, at, step = owner[on], state[on], times[on, -1], step + n
    waits = least.reshape(-1, REGISTERS) / REGISTERS
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def estimated_similarity(one: np.ndarray, others: np.ndarray, n_one: int, n_others: np.ndarray) -> np.ndarray:
    """Joint maximum-likelihood Jaccard similarity of one sketch with each row of ``others``."""
    more, less = (one > others).sum(axis=1), (one < others).sum(axis=1)
    u = n_one / (n_one + n_others)
    v = 1 - u
    at = np.linspace(0, 1, 51)[:, None] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = chance(u - v * at), chance(v - u * at)
    like = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.maximum(1 - up - down, 1e-12))
    return np.take_along_axis(at, like.argmax(axis=0)[None], 0)[0]


def _sketched(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                words = [word_hashes(text.as_py()) for text in part["text"]]
                sets = [shingle_hashes(w, size) for w in words]
                full = [k for k, s in enumerate(sets) if len(s)]
                bands = [[] for _ in sets]
                for k, rows in zip(full, sketches([sets[k] for k in full]).reshape(-1, BANDS, ROWS) if full else (), strict=True):
                    bands[k] = [xxhash.xxh3_64_intdigest(r, n) - (1 << 63) for n, r in enumerate(rows)]
                prints = [xxhash.xxh3_128_digest(w) if len(w) else None for w in words]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(prints, pa.binary()), pa.array([len(s) for s in sets], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "print", "n_shingles", "bands"],
                )

    return run


def _linked(size: int, percent: int):
    """Links from the smallest id to all others that pairs of one block pair with 100 * intersection >= percent * union join up."""
    spread = 5 * np.sqrt(percent * (100 - percent) / 1e4 / REGISTERS)
    floor = percent / 100 - spread - 0.02

    def run(table: pa.Table) -> pa.Table:
        ids, side = table["doc_id"].to_numpy(), table["block"].to_numpy()
        sets = [shingle_hashes(word_hashes(text.as_py()), size) for text in table["text"]]
        n = np.array([len(s) for s in sets])
        registers = sketches(sets) if len(ids) > COMPARED_AT_ONCE else None
        apart = side.min() != side.max()
        group = np.arange(len(ids))
        for a in range(len(ids)):
            near = (group != group[a]) & (n > 0) & (np.minimum(n, n[a]) * 100 >= percent * np.maximum(n, n[a]))
            near &= side != side[a] if apart else np.arange(len(ids)) > a
            if apart and side[a] != side.min():
                continue
            rest = np.flatnonzero(near)
            if len(rest) and registers is not None:
                rest = rest[estimated_similarity(registers[a], registers[rest], n[a], n[rest]) >= floor]
            if not len(rest):
                continue
            both = np.concatenate([sets[b] for b in rest])
            at = np.minimum(np.searchsorted(sets[a], both), n[a] - 1)
            shared = np.add.reduceat((sets[a][at] == both).astype(np.int64), np.r_[0, np.cumsum(n[rest])[:-1]])
            for b in rest[100 * shared >= percent * (n[a] + n[rest] - shared)]:
                group[group == group[b]] = group[a]
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        linked = ids != least[group]
        return pa.table({"a": ids[linked], "b": least[group][linked]})

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their shingle sets have a Jaccard similarity of ``percent``/100
    or more. ``component_id`` is the smallest id reachable over links; the document that
    bears it is kept. A null text, or one without words, has no shingles and no links.
    Copies of a text are compared once and follow their text; repeated rows stay repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = plain.mapInArrow(_sketched(shingle_words), "doc_id long, print binary, n_shingles long, bands array<long>").checkpoint()

    texts = known.where("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("first"))
    firsts = known.join(texts.select("print", F.col("first").alias("doc_id")), ["print", "doc_id"]).dropDuplicates(["print", "doc_id"])
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    head = F.first("doc_id").over(Window.partitionBy("band").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hoods = connected_components(banded.select(F.col("doc_id").alias("a"), head.alias("b")))

    sizes = known.groupBy(F.col("doc_id").alias("node")).agg(F.max("n_shingles").alias("n_shingles"))
    weights = hoods.join(sizes, "node").groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = hoods.join(weights, "component").select(
        F.col("node").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    )
    # With one block, its pairs are compared there; with more, each block meets itself and every other.
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("low"), F.greatest(k, "block").alias("high")))
    links = (
        plain.join(placed, "doc_id").dropDuplicates(["doc_id"]).withColumn("met", F.explode(met))
        .select("doc_id", "text", "block", "component", "met.low", "met.high")
        .groupBy("component", "low", "high").applyInArrow(_linked(shingle_words, percent), "a long, b long")
    )
    groups = connected_components(links)

    of_text = texts.join(groups, texts["first"] == groups["node"], "left").select("print", F.coalesce("component", "first").alias("component"))
    return known.join(of_text, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle_words=3, percent=85)
