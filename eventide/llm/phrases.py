"""Phrases whose words stand together more often than chance would have it.

Two passes read the texts. The first counts words, and two and three words in a row in a table
that never counts them too low. The table has cells in proportion to the text, so that it leaves out
as many of the rare ones however long the text is. The second pass takes the words from each position
on, up to where two or three in a row are too rare for a phrase, and adds up equal runs. It has one task
for each core: every task writes most of the frequent phrases, so more tasks would write them more often.
All runs are then dealt out in word order, so that those with the same leading words come together, also where
they are too many for one task. There a multikey quicksort splits them three ways by one
word after another: the size of an equal part is the count of a phrase, and parts that are
too small are not looked into.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import work_dir

#: Marks that end a piece of text; no phrase reaches across them.
MARKS = b".,;:!?\n\x0b\x0c\r"
#: Parts in which the table of two and three words in a row is added up; so many that a row with one stays small.
SLICES = 4096
#: Bytes of text handled at once, and runs that one task sorts.
PORTION_BYTES, SORTED_RUNS = 1 << 22, 500_000
#: Different words, places in the table and different runs that a task keeps before it writes them.
KEPT_WORDS, KEPT_CELLS, KEPT_RUNS = 400_000, 3_000_000, 500_000

_TO_BREAK = bytes.maketrans(MARKS, b"." * len(MARKS))
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Words(dict):
    """Numbers of the words of one language in the order they are met; 0 is the end of a piece."""

    def __init__(self, lang: str):
        super().__init__()
        self.lang = lang
        self.seed = xxhash.xxh3_64_intdigest(lang)
        self.words: list[bytes] = []
        self.prints: list[int] = []
        self[b"."]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.prints.append(xxhash.xxh3_64_intdigest(word, self.seed))
        return number

    def only(self, numbers: np.ndarray) -> _Words:
        """The words with these ascending numbers, 0 first, numbered anew in the same order."""
        kept = _Words(self.lang)
        for number in numbers[1:]:
            kept[self.words[number]]
        return kept

    def read(self, texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts; and the cells of the two and the three words that begin at each, -1 for none.

        Each of the two kinds has ``size`` cells.
        """
        words = b".".join(texts).lower().translate(_TO_BREAK).replace(b".", b" . ").split()
        words.append(b".")
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        prints = np.array(self.prints, np.uint64)[ids]
        inside = ids > 0
        pair = ((prints[:-1] * _MIX) ^ (prints[1:] >> np.uint64(7))) * _MIX
        three = ((pair[:-1] * _MIX) ^ (prints[2:] >> np.uint64(7))) * _MIX
        cells = np.full((2, len(ids)), -1)
        cells[0, :-1] = np.where(inside[:-1] & inside[1:], (pair >> np.uint64(24)).astype(np.int64) % size, -1)
        cells[1, :-2] = np.where((cells[0, :-2] >= 0) & inside[2:], (three >> np.uint64(24)).astype(np.int64) % size + size, -1)
        return ids, cells


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts by language; together they have about PORTION_BYTES, or come from a single longer text."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            held.setdefault(lang, []).append(data := text.as_py())
            size += len(data)
            if size > PORTION_BYTES:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def _table_size(text_bytes: int, least: int) -> int:
    """Cells for two words in a row, and as many for three: so many that rare ones seldom reach ``least`` together."""
    return 4 * SLICES * (text_bytes // (2 * least * SLICES) + 4)  # whole bytes of bits in each slice


def _counted(least: int, size: int):
    """Counts of words, and of two and three in a row by cell. Beyond ``least`` a cell's count need not be known."""
    kind, width = np.min_scalar_type(least), 2 * size // SLICES

    def added_cells(held: list[np.ndarray]) -> pa.RecordBatch:
        at, n = np.unique(np.concatenate(held), return_counts=True)
        n = np.minimum(n, least).astype(kind)
        ends = np.searchsorted(at, np.arange(SLICES + 1) * width)
        used = np.flatnonzero(np.diff(ends))
        parts = [slice(ends[k], ends[k + 1]) for k in used]
        return _row_batch(slice=used, steps=[_steps(at[p] - k * width, width) for k, p in zip(used, parts, strict=True)], counts=[n[p].tobytes() for p in parts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies: dict[str, _Words] = {}
        totals: dict[str, np.ndarray] = {}
        held: list[np.ndarray] = []

        def words_so_far() -> Iterator[pa.RecordBatch]:
            for lang, known in vocabularies.items():
                yield _row_batch(lang=[lang] * (len(known.words) - 1), word=known.words[1:], n=totals[lang][1:])

        for lang, texts in _portions(batches):
            known = vocabularies.setdefault(lang, _Words(lang))
            ids, cells = known.read(texts, size)
            found = np.bincount(ids, minlength=len(known.words))
            found[: len(totals.get(lang, ()))] += totals.get(lang, np.zeros(0, np.int64))
            totals[lang] = found
            held.append(cells[cells >= 0])
            if sum(map(len, held)) > KEPT_CELLS:
                yield added_cells(held)
                held = []
            if sum(len(v.words) for v in vocabularies.values()) > KEPT_WORDS:
                yield from words_so_far()
                vocabularies, totals = {}, {}
        yield from words_so_far()
        if held:
            yield added_cells(held)

    return run


COUNTED = "lang string, word binary, n long, slice int, steps binary, counts binary"


def _row_batch(**columns) -> pa.RecordBatch:
    kinds = {"lang": pa.string(), "word": pa.binary(), "n": pa.int64(), "slice": pa.int32(), "steps": pa.binary(), "counts": pa.binary()}
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[c], k) if c in columns else pa.nulls(size, k) for c, k in kinds.items()], list(kinds))


def _steps(ascending: np.ndarray, width: int) -> bytes:
    """The steps between numbers below ``width``, all lowest bytes first: the higher ones are mostly 0 and compress well."""
    kind = np.min_scalar_type(width)
    return np.diff(ascending, prepend=0).astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()


def _from_steps(data: bytes, width: int) -> np.ndarray:
    kind = np.min_scalar_type(width)
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).ravel(), dtype=np.int64)


def _summed(least: int, size: int):
    """For each slice of the table, a bit for each cell that reaches ``least`` over all tasks, compressed."""
    kind, width = np.min_scalar_type(least), 2 * size // SLICES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, steps, counts in zip(batch["slice"].to_pylist(), batch["steps"], batch["counts"], strict=True):
                total, at = totals.setdefault(part, np.zeros(width, kind)), _from_steps(steps.as_py(), width)
                total[at] = np.minimum(total[at].astype(np.int64) + np.frombuffer(counts.as_py(), kind), least)
        bits = [zlib.compress(np.packbits(t >= least).tobytes(), 1) for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(bits, pa.binary())], ["slice", "bits"])

    return run


def _added_up(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal runs in one row, with their counts summed."""
    if not len(runs):
        return runs, counts
    order = np.argsort(runs @ np.random.default_rng(5).integers(1, 1 << 62, runs.shape[1]), kind="stable")
    runs, counts = runs[order], counts[order]
    first = np.flatnonzero(np.r_[True, (runs[1:] != runs[:-1]).any(axis=1)])
    return runs[first], np.add.reduceat(counts, first)


def _runs(frequent, size: int, longest: int):
    """Runs of up to ``longest`` words in which any two and three may be frequent, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((SLICES, size // (4 * SLICES)), np.uint8)
        for part, data in frequent.value.items():
            bits[part] = np.frombuffer(zlib.decompress(data), np.uint8)
        bits = bits.ravel()
        vocabularies: dict[str, _Words] = {}
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        room = KEPT_WORDS

        def written(up_to: float) -> Iterator[pa.RecordBatch]:
            """Runs found at most so often; the others stay."""
            for lang, (runs, counts) in held.items():
                rare = counts <= up_to
                held[lang] = runs[~rare], counts[~rare]
                runs, counts = runs[rare], counts[rare]
                words = pa.array([None, *vocabularies[lang].words[1:]], pa.binary())
                for k in range(0, len(runs), 100_000):
                    part = runs[k : k + 100_000]
                    columns = [words.take(pa.array(part[:, d])) for d in range(longest)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(part), pa.string()), *columns, pa.array(counts[k : k + 100_000])], ["lang", *_columns(longest), "n"]
                    )

        for lang, texts in _portions(batches):
            known = vocabularies.setdefault(lang, _Words(lang))
            ids, cells = known.read(texts, size)
            passes = (cells >= 0) & ((bits[cells >> 3] << (cells & 7).astype(np.uint8)) & 128 > 0)
            two, three = np.c_[passes, np.zeros((2, longest), bool)]
            ids = np.r_[ids, np.zeros(longest, np.int64)]
            at = np.flatnonzero(two)
            runs = np.zeros((len(at), longest), np.int64)
            runs[:, 0], on = ids[at], np.ones(len(at), bool)
            for d in range(1, longest):
                on &= two[at + d - 1] & (three[at + d - 2] if d > 1 else True)
                runs[on, d] = ids[at[on] + d]
            runs, counts = _added_up(runs, np.ones(len(at), np.int64))
            if lang in held:
                runs, counts = np.r_[held[lang][0], runs], np.r_[held[lang][1], counts]
            held[lang] = _added_up(runs, counts)
            if sum(len(c) for _, c in held.values()) > KEPT_RUNS:
                yield from written(np.median(np.concatenate([c for _, c in held.values()])))
            if sum(len(v.words) for v in vocabularies.values()) > room:
                for lang, (runs, counts) in held.items():
                    used = np.union1d(0, runs)
                    vocabularies[lang], held[lang] = vocabularies[lang].only(used), (np.searchsorted(used, runs), counts)
                room = KEPT_WORDS + sum(len(v.words) for v in vocabularies.values())
        yield from written(np.inf)

    return run


def _columns(longest: int) -> list[str]:
    return [f"word{d}" for d in range(1, longest + 1)]


def frequent_prefixes(rows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of pointers into ``rows``, a table of numbers with 0 where a row has ended.

    Yields ``(row, length, count)`` for each beginning that rows with a total count of
    ``least`` or more share, with one of these rows.
    """
    parts = [(np.arange(len(rows)), 0)]
    while parts:
        at, depth = parts.pop()
        if counts[at].sum() < least:
            continue
        keys = rows[at, depth]
        pivot = keys[len(keys) // 2]
        parts += [(at[keys < pivot], depth), (at[keys > pivot], depth)]
        same = at[keys == pivot]
        total = int(counts[same].sum())
        if pivot and total >= least:
            yield int(same[0]), depth + 1, total
            if depth + 1 < rows.shape[1]:
                parts.append((same, depth + 1))


def _edge_prefixes(rows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """As above for the rarer beginnings of the first and last row, which other tasks may hold too."""
    done = set()
    for row in (np.lexsort(rows.T[::-1])[[0, -1]]) if len(rows) else ():
        same = np.ones(len(rows), bool)
        for depth in range(np.count_nonzero(rows[row])):
            same &= rows[:, depth] == rows[row, depth]
            total = int(counts[same].sum())
            if total < least and tuple(rows[row, : depth + 1]) not in done:
                done.add(tuple(rows[row, : depth + 1]))
                yield int(row), depth + 1, total


def _phrase_counts(least: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("lang", pa.string()), *[(c, pa.binary()) for c in _columns(longest)], ("n", pa.int64())]))
        columns = [table["lang"].cast(pa.binary()), *[table[c] for c in _columns(longest)]]
        # Words are numbered in their order, so that the first and last row are those of the range dealt to this task.
        words = sorted(set().union(*[c.unique().to_pylist() for c in columns]) - {None})
        known = pa.array(words, pa.binary())
        rows = np.stack([pc.index_in(c, value_set=known).fill_null(-1).to_numpy() + 1 for c in columns], axis=1)
        counts = table["n"].to_numpy()
        found = [(row, size, n) for part in (frequent_prefixes, _edge_prefixes) for row, size, n in part(rows, counts, least) if size > 2]
        text = lambda row, size: b" ".join(words[k - 1] for k in rows[row, 1:size])
        yield pa.RecordBatch.from_arrays(
            [pa.array([words[rows[r, 0] - 1] for r, _, _ in found], pa.binary()), pa.array([text(r, s) for r, s, _ in found], pa.binary()), pa.array([s - 1 for _, s, _ in found], pa.int32()), pa.array([n for _, _, n in found], pa.int64())],
            ["lang", "phrase", "size", "a"],
        )

    return run


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(words, phrases)`` of each language: ``lang, word, n`` of all words, ``lang, phrase, size, a`` of frequent phrases.

    A-Z count as a-z. Words stand between blanks and tabs; a phrase is two to ``longest``
    words in a row without a mark or line end between them, and frequent if it occurs
    ``least`` times, overlaps included. Null texts have no words; a null language is
    ``und``. Repeated rows count each time.
    """
    spark = docs.sparkSession
    plain = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")).where("text is not null")
    folder = work_dir(spark, "phrases")
    size = _table_size(plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0, least)
    plain.mapInArrow(_counted(least, size), COUNTED).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    words = counted.where("word is not null").groupBy("lang", F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))
    words.write.parquet(f"{folder}/words")

    cells = counted.where("slice is not null").select("slice", "steps", "counts").repartition("slice")
    bits = cells.mapInArrow(_summed(least, size), "slice int, bits binary").collect()  # few are set, so they compress to little
    frequent = spark.sparkContext.broadcast({row["slice"]: bytes(row["bits"]) for row in bits})

    names = _columns(longest)
    columns = f"lang string, {', '.join(f'{c} binary' for c in names)}, n long"
    plain.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(_runs(frequent, size, longest), columns).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    dealt = runs.repartitionByRange(runs.count() // SORTED_RUNS + 1, "lang", *names)
    phrases = dealt.mapInArrow(_phrase_counts(least, longest), "lang binary, phrase binary, size int, a long")
    phrases = phrases.groupBy(F.col("lang").cast("string").alias("lang"), F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("a").alias("a"))
    phrases.where(F.col("a") >= least).write.parquet(f"{folder}/phrases")
    return spark.read.parquet(f"{folder}/words"), spark.read.parquet(f"{folder}/phrases")


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, covered_percent: int = 100, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the frequent phrases that no longer one stands for.

    ``a`` is the phrase's count, ``n`` the number of words of its language. Cut in two parts
    with counts ``l`` and ``r``, it scores ``1000 * a * n / (l * r)``, rounded down: a thousand
    times the count that chance would give. The cut with the lowest score counts, the first
    of equal ones. A phrase goes if a longer one that contains it has ``covered_percent`` of
    its count.
    """
    words, phrases = frequent_phrases(docs, least, longest, lang, text)
    # Written, so that Spark knows the size of this table (a row per language) before it plans the join.
    folder = work_dir(docs.sparkSession, "language-sizes")
    words.groupBy("lang").agg(F.sum("n").alias("n")).write.parquet(folder)
    totals = docs.sparkSession.read.parquet(folder)
    # A part of a frequent phrase is frequent too.
    parts = words.where(F.col("n") >= least).select("lang", F.col("word").alias("part"), F.col("n").alias("count"))
    parts = parts.unionByName(phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("count")))

    head, tail = F.expr("substring_index(phrase, ' ', k)"), F.expr("substring_index(phrase, ' ', k - size)")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", head.alias("head"), tail.alias("tail"))
    cuts = cuts.join(parts.select("lang", F.col("part").alias("head"), F.col("count").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("tail"), F.col("count").alias("r")), ["lang", "tail"]).join(totals, "lang")
    cuts = cuts.withColumns({"an": (_exact("a") * _exact("n")).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"), "lr": _exact("l") * _exact("r")})
    cuts = cuts.withColumn("score", F.expr("an div lr"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))

    # Whatever contains a phrase contains one that is a word longer and at least as frequent.
    ends = F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")
    longer = phrases.where("size > 2").select("lang", F.explode(ends).alias("phrase"), F.col("a").alias("outer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("outer").isNull() | (100 * F.col("outer") < covered_percent * F.col("cut.a")))
    return kept.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents, with their rank."""
    found = collocations(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where("rank <= 2000")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
