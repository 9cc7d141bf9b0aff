"""Find benchmark items inside documents, allowing for small edits.

An item that occurs with at most k errors, cut into k + 1 pieces, has at least one piece
left unharmed. One Aho-Corasick pass finds the pieces of all items; around each hit,
Myers' bit-parallel algorithm measures the edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of benchmark text searched for in one pass over the documents.
PASS_CHARS = 4_000_000


def plain_text(text: Column) -> Column:
    """Lower-case letters and digits, all else as single blanks."""
    return F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def best_end(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any part of ``text``, and where that part ends."""
    masks: dict[str, int] = defaultdict(int)
    for k, c in enumerate(pattern):
        masks[c] |= 1 << k
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        flat_up = down | ~(across | up) & full
        flat_down = up & across
        score += bool(flat_up & top) - bool(flat_down & top)
        flat_up, flat_down = flat_up << 1 & full, flat_down << 1 & full
        up = flat_down | ~(same | down | flat_up) & full
        down = flat_up & (same | down)
        if score < best[0]:
            best = (score, end)
    return best


class ItemFinder:
    """Finds ``items`` (id to plain text) with at most ``error_rate`` errors a character."""

    def __init__(self, items: dict[int, str], error_rate: float):
        self.items = {i: t for i, t in items.items() if t}
        self.errors = {i: int(len(t) * error_rate) for i, t in self.items.items()}
        places = defaultdict(list)
        for i, t in self.items.items():
            n = self.errors[i] + 1
            for k in range(n):
                a, b = len(t) * k // n, len(t) * (k + 1) // n
                places[t[a:b]].append((i, b))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """``item, errors, start, end`` of the best occurrence of each item in a plain text."""
        starts = defaultdict(list)
        for at, where in self.pieces.iter(text) if len(self.pieces) else ():
            for item, end in where:
                starts[item].append(at + 1 - end)
        for item, found in starts.items():
            pattern, most = self.items[item], self.errors[item]
            exact = text.find(pattern)
            if exact >= 0:
                yield item, 0, exact, exact + len(pattern)
                continue
            best = (most + 1, 0, 0)
            windows: list[list[int]] = []
            for start in sorted(set(found)):
                if windows and start - most <= windows[-1][1]:
                    windows[-1][1] = start + len(pattern) + most
                else:
                    windows.append([max(0, start - most), start + len(pattern) + most])
            for a, b in windows:
                errors, end = best_end(pattern, text[a:b])
                if errors < best[0]:
                    best = (errors, a, end)
            if best[0] <= most:
                errors, a, end = best
                _, back = best_end(pattern[::-1], text[a : a + end][::-1])
                yield item, errors, a + end - back, a + end


def _found(items, error_rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [i for i, _ in items.value]
        finder = ItemFinder({k: t for k, (_, t) in enumerate(items.value)}, error_rate)
        for batch in batches:
            rows = [
                (i.as_py(), ids[item], *place)
                for i, t in zip(batch["doc_id"], batch["plain"], strict=True) for item, *place in finder.find(t.as_py())
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "item_id", "errors", "start", "end"), r, strict=True)) for r in rows],
                pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("errors", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]),
            )

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, item_id, errors, start, end``: each benchmark item that a document contains.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and spacing are ignored;
    ``start`` and ``end`` count characters of the text without them. Each document and item
    has one row, for the occurrence with the fewest errors. Different texts under the same
    ``item_id``, or under none, are items of their own; repeated ones count once. Null and
    empty texts, and items without letters or digits, match nothing. Items are searched for
    in passes of bounded size, so the benchmark may grow.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), plain_text(F.col(text)).alias("plain"))
    passes: list[list[tuple[int | None, str]]] = [[]]
    hits, chars = [], 0
    schema = "doc_id long, item_id long, errors int, start int, end int"
    search = lambda items: plain.mapInArrow(_found(spark.sparkContext.broadcast(items), error_rate), schema)
    for row in benchmark.select("item_id", plain_text(F.col("text")).alias("plain")).distinct().toLocalIterator():
        if chars > PASS_CHARS:
            hits.append(search(passes[-1]))
            passes.append([])
            chars = 0
        passes[-1].append((row["item_id"], row["plain"]))
        chars += len(row["plain"])
    hits.append(search(passes[-1]))
    found = hits[0]
    for more in hits[1:]:
        found = found.union(more)
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, with the place of each item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
