"""Token ids of a corpus in compact files, in order of document id.

A folder of token files holds three Parquet tables. ``code`` has the bits of every id.
``blocks`` has runs of whole documents: their ids in a canonical Huffman code, the bytes
of each document, and the bit offset of every 256th id, so that a reader can start at any
of them. ``starts`` has the number of ids before each block.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.huffman import STRIDE, Code, code_lengths
from eventide.session import work_dir

#: Runs of non-blanks with the blank before them, and runs of blanks. The tokenizer's own
#: pieces never reach across these, so their ids can be looked up one by one. The four
#: separators from U+001C on are blanks to Python but not to the tokenizer.
PIECE = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
#: Blanks other than space and line feed, and the mark that PieceEncoder puts before a text.
UNUSUAL = re.compile("[\x01\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Signs that the tokenizer never joins to the letter or digit before them.
SIGNS = ".,;:!?#$%&*|"
#: Pieces remembered by a Python worker, ids handled at once, and ids that make a block full.
KNOWN_PIECES, PORTION_IDS, BLOCK_IDS = 1_500_000, 1 << 19, 1 << 19
BLOCKS = "part int, block int, n_ids long, doc_ids array<long>, sizes array<int>, n_bytes array<int>, marks array<int>, packed binary"


class PieceEncoder:
    """Byte-level BPE ids of texts; pieces met before are looked up instead of encoded again."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        #: A token is written with one character for each of its bytes.
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """As ``_encode`` for words that begin with a space or line feed and have no other blank, in one go."""
        ids = np.frombuffer(self._encode(["".join(words)])[0], np.uint32)
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(w.encode()) for w in words]), "left") + 1
        return [ids[a:b].tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)]

    def _pieces(self, text: str) -> list[str] | None:
        """Keys into ``known``: a plain word stands for itself after a space, others begin with a mark."""
        if any(s in text for s in self.special):
            return None
        if UNUSUAL.search(text) or any(x in text for x in ("  ", "\n\n", " \n", "\n ")):
            return ["\x01" + p for p in PIECE.findall(text)]
        return f"\x01{text}".replace("\n", " \n").split(" ")

    def _learn(self, new: set[str]) -> None:
        marked = [k for k in new if k[:1] == "\x01" or not k.strip()]
        self.known.update(zip(marked, self._encode([k[1:] if k[:1] == "\x01" else k if k else " " for k in marked]), strict=True))
        words = list(new.difference(marked))
        for k in range(0, len(words), 1000):
            some = words[k : k + 1000]
            self.known.update(zip(some, self._encode_words([w if w[0] == "\n" else f" {w}" for w in some]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        pieces = [self._pieces(t) for t in texts]
        new = set().union(*filter(None, pieces)).difference(self.known)
        bare = {k: k.rstrip(SIGNS) for k in new}
        ends = {k: b for k, b in bare.items() if b != k and b[-1:].isalnum() and b[0] != "\x01"}
        tails = {"\x01" + k[len(b) :] for k, b in ends.items()}
        self._learn((new.difference(ends) | set(ends.values()) | tails).difference(self.known))
        get = self.known.__getitem__
        self.known.update([(k, get(b) + get("\x01" + k[len(b) :])) for k, b in ends.items()])
        return [self._encode([t])[0] if p is None else b"".join(map(get, p)) for t, p in zip(texts, pieces, strict=True)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return PieceEncoder(tokenizer_json)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a column ``ids``, each of about PORTION_IDS ids or one document."""
    filled = np.cumsum(pc.binary_length(batch["ids"]).to_numpy(zero_copy_only=False)) // (4 * PORTION_IDS)
    edges = np.r_[0, np.flatnonzero(np.diff(filled)) + 1, batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True))


def _encoded(tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer.value), np.uint32(end_id).tobytes()
        for batch in batches:
            for part in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200)):
                ids = [x + end for x in encoder.encode([t or "" for t in part["text"].to_pylist()])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in (p for b in batches for p in _portions(b)):
        found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), np.uint32), minlength=len(total))
        found[: len(total)] += total
        total = found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])], ["id", "n"])


def _packed(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, cuts = shared.value
        code = Code(lengths)
        for batch in (p for b in batches for p in _portions(b)):
            part = np.searchsorted(cuts, pc.fill_null(batch["doc_id"], -(1 << 63)).to_numpy(zero_copy_only=False))
            ids = batch["ids"].to_pylist()
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            packed, n_bytes, marks = code.pack(np.frombuffer(b"".join(ids), np.uint32), sizes)
            ends = np.cumsum(n_bytes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), batch["doc_id"], pa.array(sizes, pa.int32()), pa.array([m.astype(np.int32) for m in marks], pa.list_(pa.int32())), pa.array([packed[e - n : e] for e, n in zip(ends, n_bytes, strict=True)], pa.binary())],
                ["part", "doc_id", "size", "marks", "packed"],
            )

    return run


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole documents, as they come, in blocks of about BLOCK_IDS ids."""
    held, n_ids, block = [], 0, 0

    def full() -> pa.RecordBatch:
        row = {
            "part": held[0]["part"], "block": block, "n_ids": n_ids, "doc_ids": [r["doc_id"] for r in held], "sizes": [r["size"] for r in held],
            "n_bytes": [len(r["packed"]) for r in held], "marks": [m for r in held for m in r["marks"]], "packed": b"".join(r["packed"] for r in held),
        }
        return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("n_bytes", pa.list_(pa.int32())), ("marks", pa.list_(pa.int32())), ("packed", pa.binary())]))

    for batch in batches:
        for row in batch.to_pylist():
            held.append(row)
            n_ids += row["size"]
            if n_ids >= BLOCK_IDS:
                yield full()
                held, n_ids, block = [], 0, block + 1
    if held:
        yield full()


def _unpacked(lengths):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths.value)
        for batch in batches:
            for row in batch.to_pylist():
                sizes, n_bytes = np.array(row["sizes"], np.int64), np.array(row["n_bytes"], np.int64)
                runs = -(-sizes // STRIDE)
                run_sizes = np.full(runs.sum(), STRIDE)
                run_sizes[np.cumsum(runs) - 1] = sizes - (runs - 1) * STRIDE
                marks = np.array(row["marks"], np.int64) + np.repeat((np.cumsum(n_bytes) - n_bytes) * 8, runs)
                ids = code.unpack(row["packed"], marks, run_sizes).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                for k in range(0, len(sizes), 200):
                    e, n = ends[k : k + 200], sizes[k : k + 200]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][k : k + 200], pa.int64()), pa.array(row["start"] + e - n), pa.array(n), pa.array([ids[4 * (x - y) : 4 * x] for x, y in zip(e, n, strict=True)], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write token files to a new ``folder``.

    A null text counts as empty. Rows with the same id stay apart, next to each other; null
    ids come first. ``tokenizer_file`` is a byte-level BPE file of the tokenizers library.
    The ids are kept in ``folder/ids`` so that the texts are encoded only once.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    encoded = plain.mapInArrow(_encoded(tokenizer, end_id), "doc_id long, ids binary")
    encoded.write.option("compression", "zstd").parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")

    counts = ids.select("ids").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()  # one row per id of the vocabulary
    table = np.zeros(max((r["id"] for r in counts), default=0) + 1, np.int64)
    for r in counts:
        table[r["id"]] = r["n"]
    lengths = code_lengths(table)
    spark.createDataFrame([(k, int(b)) for k, b in enumerate(lengths)], "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")

    # Ranges come from the document ids alone: Spark's own range partitioning would pack every text twice.
    n_parts = max(1, ids.rdd.getNumPartitions())
    cuts = ids.approxQuantile("doc_id", [k / n_parts for k in range(1, n_parts)], 0.1 / n_parts) if n_parts > 1 else []
    shared = spark.sparkContext.broadcast((lengths, np.array(sorted(set(cuts)), np.int64)))
    packed = ids.mapInArrow(_packed(shared), "part int, doc_id long, size int, marks array<int>, packed binary")
    placed = packed.repartitionById(n_parts, "part").sortWithinPartitions("doc_id")
    placed.mapInArrow(_in_blocks, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")

    sizes = spark.read.parquet(f"{folder}/blocks").select("part", "block", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("first"))
    inside = sizes.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("ahead"))
    inside.join(parts, "part").select("part", "block", (F.col("first") + F.col("ahead")).alias("start")).write.parquet(f"{folder}/starts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ids as little-endian 32-bit integers."""
    code = spark.read.parquet(f"{folder}/code").orderBy("id").collect()
    lengths = spark.sparkContext.broadcast(np.array([r["bits"] for r in code], np.uint8))
    blocks = spark.read.parquet(f"{folder}/blocks").join(spark.read.parquet(f"{folder}/starts"), ["part", "block"])
    return blocks.mapInArrow(_unpacked(lengths), "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from token files."""
    files = work_dir(spark, "tokens")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), files)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
