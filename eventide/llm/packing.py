"""Pack documents into training sequences of fixed length by constrained best fit.

A sequence takes at most one document of a source and one of a group of duplicates. Open
sequences are ordered by the room left; the search starts at the tightest that is large
enough and goes on until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.near_duplicates import near_duplicate_groups
from eventide.llm.rows import numbered_rows
from eventide.session import ensure_checkpoint_dir

#: Pieces packed together by one task. Larger blocks hardly fill sequences better.
BLOCK_PIECES = 4_000


class OpenSequences:
    """Sequences with room left, each with bitmaps of the sources and duplicate groups it holds."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.at: dict[int, list[list[int]]] = {}
        self.count = 0

    def place(self, size: int, source: int, group: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible sequence, or a new one; its number and offset."""
        for k in range(bisect_left(self.rooms, size), len(self.rooms)):
            room = self.rooms[k]
            for n, (number, sources, groups) in enumerate(self.at[room]):
                if not (sources & source or groups & group):
                    del self.at[room][n]
                    if not self.at[room]:
                        del self.at[room], self.rooms[k]
                    self._keep(room - size, [number, sources | source, groups | group])
                    return number, self.capacity - room
        self.count += 1
        self._keep(self.capacity - size, [self.count - 1, source, group])
        return self.count - 1, 0

    def _keep(self, room: int, sequence: list[int]) -> None:
        if room:
            if room not in self.at:
                self.at[room] = []
                insort(self.rooms, room)
            self.at[room].append(sequence)


def _packed(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        pieces = table.select(["row", "part", "size"]).to_pandas()
        pieces["source"] = table["source"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        pieces["group"] = table["duplicates"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        # Pieces of a common source rule each other out, so they come first and others fill up around them.
        pieces["common"] = pieces.groupby("source")["size"].transform("count")
        pieces = pieces.sort_values(["common", "size", "row", "part"], ascending=[False, False, True, True])
        groups = pieces["group"][pieces["group"] >= 0]
        bit = {g: 1 << k for k, g in enumerate(dict.fromkeys(groups[groups.duplicated(keep=False)]))}
        open_ones = OpenSequences(capacity)
        places = [open_ones.place(int(n), 1 << int(s), bit.get(g, 0)) for n, s, g in zip(pieces["size"], pieces["source"], pieces["group"], strict=True)]
        first = table["block"][0].as_py() << 32
        # Ids stay in Arrow: pandas would round large ones beside a null.
        placed = table.select(["row", "doc_id", "part", "start", "size"]).take(pa.array(pieces.index))
        return pa.table({
            "sequence_id": pa.array([first + number for number, _ in places], pa.int64()),
            "offset": pa.array([offset for _, offset in places], pa.int64()),
            **{name: placed[name] for name in placed.column_names},
        })

    return run


def _placed(docs: DataFrame, row: Column, capacity: int, size: Column | None = None, duplicates: Column | None = None) -> DataFrame:
    """The places of ``pack_documents`` with the number ``row`` of each piece's document."""
    ensure_checkpoint_dir(docs.sparkSession)
    plain = F.coalesce("text", F.lit(""))
    whole = docs.select(
        row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        (F.length(plain) + 1 if size is None else size).cast("long").alias("whole"),
        (F.xxhash64(plain) if duplicates is None else duplicates).alias("duplicates"),
    )
    cut = whole.withColumn("part", F.explode(F.sequence(F.lit(0), (F.floor((F.col("whole") - 1) / capacity)).cast("int"))))
    start = F.col("part").cast("long") * capacity
    pieces = cut.select(
        "row", "doc_id", "source", "duplicates", "part", start.alias("start"), F.least(F.lit(capacity), F.col("whole") - start).alias("size")
    ).checkpoint()
    blocks = -(-pieces.count() // BLOCK_PIECES) or 1
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("row", "part"), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(
        _packed(capacity), "sequence_id long, offset long, row long, doc_id long, part int, start long, size long"
    )


def pack_documents(docs: DataFrame, capacity: int = 8192, size: Column | None = None, duplicates: Column | None = None) -> DataFrame:
    """``sequence_id, offset, doc_id, part, start, size``: where each piece of each document goes.

    ``docs`` has ``doc_id, text, source``. ``size`` is a document's length in the units of
    ``capacity``, one at least; by default its characters and one for the separator.
    ``duplicates`` names its group of copies; by default equal texts form one. A document
    longer than a sequence is cut into pieces, none of which share a sequence. Null and
    empty texts take up the separator only; a null source counts as a source. Each row is a
    document of its own, also where ids are null or repeated.
    """
    return _placed(docs, F.monotonically_increasing_id(), capacity, size, duplicates).drop("row")


def pack_apart(docs: DataFrame, capacity: int = 8192) -> DataFrame:
    """The places of ``pack_documents`` with no two near-duplicates in a sequence.

    Texts without words have no near-duplicates; equal ones are kept apart.
    """
    rows = numbered_rows(docs)
    plain = F.coalesce("doc.text", F.lit(""))
    sizes = rows.select("row", "doc.doc_id", "doc.source", (F.length(plain) + 1).alias("size"), F.xxhash64(plain).alias("equal"))
    near = near_duplicate_groups(rows.select("row", "doc.text"), doc_id="row").withColumnRenamed("doc_id", "row")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("equal"))
    return _placed(sizes.join(near, "row"), F.col("row"), capacity, F.col("size"), group).drop("row")


def packed_sequences(docs: DataFrame, capacity: int = 8192, separator: str = "\x1e") -> DataFrame:
    """``sequence_id, n_chars, doc_ids, text``: the packed training sequences themselves.

    Each row of ``docs`` is packed once, also where ``doc_id`` is null or repeated. The
    separator ends each document.
    """
    rows = numbered_rows(docs.select("doc_id", "text", "source"))
    texts = rows.select("row", F.concat(F.coalesce("doc.text", F.lit("")), F.lit(separator)).alias("text"))
    placed = _placed(rows.select("row", "doc.*"), F.col("row"), capacity).join(texts, "row")
    piece = F.struct("offset", "doc_id", F.expr("substring(text, cast(start as int) + 1, cast(size as int))").alias("text"))
    return placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(0), lambda n, p: n + F.length(p["text"])).alias("n_chars"),
        F.col("pieces.doc_id").alias("doc_ids"), F.array_join("pieces.text", "").alias("text"),
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 8192 characters, near-duplicates apart."""
    return pack_apart(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source"))
