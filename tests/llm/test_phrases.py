"""Phrases against plain counts over small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from eventide.llm import phrases
from eventide.llm.phrases import collocations, document_phrases, frequent_prefixes

SCHEMA = "lang string, text string, n int, word string"


def plain_collocations(rows, least, longest, covered_percent):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang if lang is not None else "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    common = {key: a for key, a in f.items() if a >= least and len(key[1]) > 1}
    covered = defaultdict(int)
    for (lang, words), a in common.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                covered[lang, words[i : i + k]] = max(covered[lang, words[i : i + k]], a)
    out = []
    for (lang, words), a in common.items():
        if 100 * covered[lang, words] >= covered_percent * a:
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, " ".join(words), a, f[lang, words[:k]], f[lang, words[k:]], n[lang], score))
    return sorted(out)


def made_up_rows(seed, n):
    draw = random.Random(seed)
    words = ["a", "A", "b", "the", "The", "Été", "été", "x y", "c\x01", "c", "\x00", "l'eau", "ſ"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r", "\x0b", "; "]
    text = lambda: "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(40)))
    rows = [(draw.choice(["en", "de", None, ""]), text()) for _ in range(n)]
    return rows + rows[:20] * 3 + [("en", None), ("en", ""), (None, None), ("en", " . "), ("fr", "the a " * 3000)]


def test_equals_plain_counts(spark):
    rows = made_up_rows(1, 400)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(7)
    for least, longest, percent in [(5, 5, 100), (20, 4, 60), (300, 2, 100)]:
        found = sorted(map(tuple, collocations(docs, least, longest, percent).collect()))
        assert found == plain_collocations(rows, least, longest, percent)
        assert found


def test_a_phrase_split_over_many_tasks_is_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SORTED_RUNS", 3)
    rows = [("en", f"of the {w} {v}") for w in "abcdefgh" for v in "abcdefgh"] * 3
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations(docs, 2).collect())) == plain_collocations(rows, 2, 5, 100)


def test_more_pieces_of_input_do_not_repeat_the_runs(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(phrases, "work_dir", lambda _, purpose: str(tmp_path / purpose))
    docs = spark.createDataFrame([("en", "of the house")] * 640, "lang string, text string").repartition(64)
    _, found = phrases.frequent_phrases(docs)
    assert sorted(map(tuple, found.collect())) == [("en", "of the", 2, 640), ("en", "of the house", 3, 640), ("en", "the house", 2, 640)]
    runs = spark.read.parquet(str(tmp_path / "phrases" / "runs"))
    assert runs.count() <= 2 * spark.sparkContext.defaultParallelism


def runs_of_one_task(texts, least, longest):
    batches = [pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": [t.encode() for t in texts]})]
    size = phrases._table_size(sum(map(len, texts)), least)
    counted = pa.Table.from_batches(phrases._counted(least, size)(batches))
    cells = counted.filter(counted["slice"].is_valid()).to_batches()
    bits = {row["slice"]: row["bits"] for batch in phrases._summed(least, size)(cells) for row in batch.to_pylist()}
    return pa.Table.from_batches(phrases._runs(SimpleNamespace(value=bits), size, longest)(batches)).to_pylist()


def test_a_task_writes_a_run_once_however_many_other_words_it_reads(monkeypatch):
    monkeypatch.setattr(phrases, "PORTION_BYTES", 200)
    monkeypatch.setattr(phrases, "KEPT_WORDS", 50)
    texts = [f"x{k} of the house, y{k}. in a row" for k in range(500)]  # made up for the test
    runs = runs_of_one_task(texts, 100, 3)
    found = {tuple(filter(None, (r["word1"], r["word2"], r["word3"]))): r["n"] for r in runs}
    assert found == {(b"of", b"the", b"house"): 500, (b"the", b"house"): 500, (b"in", b"a", b"row"): 500, (b"a", b"row"): 500}
    assert len(runs) == 4


def test_no_run_is_lost_where_a_task_has_too_many_to_keep(monkeypatch):
    monkeypatch.setattr(phrases, "PORTION_BYTES", 200)
    monkeypatch.setattr(phrases, "KEPT_WORDS", 5)
    monkeypatch.setattr(phrases, "KEPT_CELLS", 40)
    monkeypatch.setattr(phrases, "KEPT_RUNS", 10)
    draw = random.Random(4)
    texts = [" ".join(draw.choice("abcdefgh") for _ in range(9)) for _ in range(900)]
    found, want = Counter(), Counter(t[k : k + 3].encode() for t in texts for k in range(0, 15, 2))
    for run in runs_of_one_task(texts, 10, 3):
        found[b" ".join(filter(None, (run["word1"], run["word2"])))] += run["n"]
    assert found == want


def test_without_rows_or_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations(empty).count() == 0
    assert collocations(spark.createDataFrame([("en", None, 1, "x"), (None, " ", 1, "x")], SCHEMA)).count() == 0


def test_quicksort_counts_every_frequent_beginning():
    draw = np.random.default_rng(3)
    rows, counts = draw.integers(0, 4, (500, 4)), draw.integers(1, 9, 500)
    ended = np.cumsum(rows == 0, axis=1) > 0
    rows[ended] = 0
    want = Counter()
    for row, n in zip(rows, counts, strict=True):
        want.update({tuple(row[:d]): int(n) for d in range(1, 5) if row[d - 1]})
    found = {tuple(rows[r, :d]): n for r, d, n in frequent_prefixes(rows, counts, 50)}
    assert found == {k: n for k, n in want.items() if n >= 50}


def test_ranks_follow_score_count_and_phrase(spark, tmp_path):
    rows = [(k, lang, text) for k, (lang, text) in enumerate(made_up_rows(2, 4000))]
    spark.createDataFrame(rows, "doc_id long, lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = document_phrases(spark, str(tmp_path))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = defaultdict(list)
    for lang, phrase, a, l, r, n, score in plain_collocations([r[1:] for r in rows], 100, 5, 100):
        want[lang].append((-score, -a, phrase.encode(), l, r, n))
    want = {(lang, k, p.decode(), -a, l, r, n, -s) for lang, some in want.items() for k, (s, a, p, l, r, n) in enumerate(sorted(some)[:2000], 1)}
    assert set(map(tuple, found.collect())) == want
    assert len(want) > 20
