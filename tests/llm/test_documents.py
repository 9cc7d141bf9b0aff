"""Document operators on small tables with nulls, repeated rows and awkward column names."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import near_duplicates
from eventide.llm.decontaminate import benchmark_passages, best_end
from eventide.llm.huffman import LONGEST, Code, code_lengths
from eventide.llm.near_duplicates import near_duplicate_groups, words_of
from eventide.llm.packing import pack_apart, pack_documents, packed_sequences
from eventide.llm.quality_rules import judged_documents, passing_documents
from eventide.llm.sharding import shard_documents
from eventide.llm.token_files import read_token_files, write_token_files
from eventide.llm.toxicity import fit_toxicity, folded, toxicity_scores, without_toxic

SCHEMA = "doc_id long, text string, source string, _text string, size long, block int"
CHANCE = random.Random(7)
WORDS = [f"w{k}" for k in range(400)]


def _text(n):
    return " ".join(CHANCE.choice(WORDS) for _ in range(n))


BASE = _text(120)
TEXTS = [
    None, "", " \t\n", "one two", "One\ttwo", "é É", BASE, BASE.upper(), BASE + " more", BASE.replace("w1 ", "x "), _text(3000),
    "again and again and again and again and again " * 20, "a line here\n" * 30, *[_text(60) for _ in range(20)],
    "a a a", "a a a a", "a a",
]
ROWS = [(k, t, None if k % 7 == 0 else f"s{k % 3}", "x", 5, k) for k, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*ROWS, ROWS[6], ROWS[0]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_a_plain_count(docs, none):
    got = {r["doc_id"]: r for r in judged_documents(docs).collect()}
    for k, text in enumerate(TEXTS):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        r = got[k]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    kept = passing_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([k for k, r in got.items() if r["kept"]] + [6])
    assert judged_documents(none).isEmpty() and passing_documents(none).isEmpty()


def test_near_duplicates_match_all_pairs(docs, none):
    sets = {k: {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := words_of(t)) else set() for k, t in enumerate(TEXTS)}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicate_groups(docs, 3, 85).collect()
    assert len(rows) == len(ROWS) + 2
    for r in rows:
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]], group[r["doc_id"]] == r["doc_id"])
    assert near_duplicate_groups(none).isEmpty()


def test_shards_hold_every_row_once(docs, none):
    rows = shard_documents(docs, shards=4).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter([*range(len(ROWS)), 6, 0])
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["text_crc32"] == zlib.crc32((TEXTS[r["doc_id"]] or "").encode()) for r in rows)
    assert shard_documents(none).isEmpty()


def test_shards_stay_balanced_when_half_of_the_rows_are_one_row(spark):
    texts = {k: _text(1 + k % 9) for k in range(1500)}
    rows = [(7, BASE[:40])] * 3000 + [(k, texts[k % 1500]) for k in range(3000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    filled, places = Counter(), defaultdict(set)
    for r in placed:
        filled[r["shard"]] += r["size"]
        places[r["text_crc32"]].add(r["shard"])
    mean = sum(filled.values()) / 16
    assert len(placed) == 6000 and len(filled) == 16
    assert all(abs(n - mean) < 0.06 * mean for n in filled.values())
    assert sum(len(p) > 1 for p in places.values()) == 1  # only the large one is split


def test_packing_keeps_whole_documents_and_conflicts_apart(docs, none):
    rows = pack_documents(docs, capacity=1000).collect()
    total = Counter()
    for r in rows:
        total[r["doc_id"]] += r["size"]
    assert all(total[k] == (len(t or "") + 1) * (2 if k in (0, 6) else 1) for k, t in enumerate(TEXTS))
    for sequence in {r["sequence_id"] for r in rows}:
        own = [r for r in rows if r["sequence_id"] == sequence]
        assert sum(r["size"] for r in own) <= 1000
        assert len({ROWS[r["doc_id"]][2] for r in own}) == len(own)
    once = docs.dropDuplicates(["doc_id"])
    packed = packed_sequences(once, capacity=1000).collect()
    assert sum(r["n_chars"] for r in packed) == sum(len(t or "") + 1 for t in TEXTS)
    assert pack_documents(none).isEmpty()


def test_packed_sequences_hold_each_row_once_despite_null_and_repeated_ids(spark, none):
    large = 2**60 + 1
    rows = [(None, "no id", "a"), (None, "no id", "a"), (None, "other", None), (large, "b" * 25, "b"), *[(5, "copy", "c")] * 6]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packed = packed_sequences(docs, capacity=20, separator="|").collect()
    assert all(r["n_chars"] == len(r["text"]) <= 20 for r in packed)
    assert Counter(i for r in packed for i in r["doc_ids"]) == {None: 3, large: 2, 5: 6}
    text = "".join(r["text"] for r in packed)
    assert [text.count(t) for t in ("no id|", "other|", "copy|", "b")] == [2, 1, 6, 25]
    assert Counter(r["doc_id"] for r in pack_documents(docs, capacity=20).collect()) == {None: 3, large: 2, 5: 6}
    assert packed_sequences(none).isEmpty()


def test_near_copies_from_different_sources_are_packed_apart(spark, docs, none):
    rows = [(k, f"{BASE} {k}", f"s{k}") for k in range(6)] + [(None, BASE, "x"), (7, None, "y"), (8, "", "z"), (9, _text(50), "v")]
    near = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = pack_apart(near, capacity=8192).collect()
    assert Counter(r["doc_id"] for r in places) == Counter(r[0] for r in rows)
    assert len({r["sequence_id"] for r in places if r["doc_id"] is None or r["doc_id"] < 6}) == 7
    assert len({r["sequence_id"] for r in places if r["doc_id"] in (7, 8)}) == 2
    assert len({r["sequence_id"] for r in places}) == 7
    assert pack_apart(none).isEmpty()


def test_edited_benchmark_items_are_found(spark, docs, none):
    item = " ".join(BASE.split()[20:60])
    edited = item[:50] + "#" + item[51:90] + item[91:]
    bench = spark.createDataFrame([(1, item), (2, "--"), (3, _text(40)), (4, None)], "item_id long, text string")
    more = docs.union(spark.createDataFrame([(99, f"before {edited} after", None, "", 0, 0)], SCHEMA))
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_passages(more, bench).collect()}
    assert found == {(6, 1), (7, 1), (8, 1), (9, 1), (99, 1)} or found == {(6, 1), (7, 1), (8, 1), (99, 1)}
    # Made-up items that share an id or have none.
    shared = [(1, BASE[:150]), (1, BASE[200:350]), (1, BASE[200:350]), (None, BASE[100:250]), (None, None)]
    rows = benchmark_passages(docs.where("doc_id = 6").limit(1), spark.createDataFrame(shared, "item_id long, text string")).collect()
    assert sorted((r["item_id"] or 0, r["start"] // 50) for r in rows) == [(0, 2), (1, 0), (1, 4)]
    assert benchmark_passages(none, bench).isEmpty() and benchmark_passages(docs, bench.limit(0)).isEmpty()


def test_edit_distance_matches_the_table_method():
    for _ in range(200):
        pattern = "".join(CHANCE.choice("abc") for _ in range(CHANCE.randint(1, 12)))
        text = "".join(CHANCE.choice("abc") for _ in range(CHANCE.randint(0, 30)))
        column = list(range(len(pattern) + 1))
        least = column[-1]
        for c in text:
            last, column = column, [0]
            for k, p in enumerate(pattern):
                column.append(min(last[k] + (p != c), last[k + 1] + 1, column[k] + 1))
            least = min(least, column[-1])
        assert best_end(pattern, text)[0] == least


def test_codes_round_trip_and_stay_short():
    counts = np.array([0, *(int(1.7**k) for k in range(60)), 0, 3])
    lengths = code_lengths(counts)
    assert lengths.max() <= LONGEST and sum(2.0 ** -int(x) for x in lengths if x) <= 1
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 3000).astype(np.uint32)
    code = Code(lengths)
    packed, n_bytes, marks = code.pack(ids, np.array([1, 2000, 999]))
    begin = (np.cumsum(n_bytes) - n_bytes) * 8
    at = np.concatenate([m + b for m, b in zip(marks, begin, strict=True)])
    runs = np.array([1, *[256] * 7, 208, *[256] * 3, 231])
    assert (code.unpack(packed, at, runs) == ids).all()


def test_token_files_round_trip(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    small = Tokenizer(models.BPE({c: k for k, c in enumerate([*letters, "on"])}, [("o", "n")]))
    small.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    small.save(str(tmp_path / "t.json"))
    write_token_files(docs, str(tmp_path / "t.json"), str(tmp_path / "files"))
    rows = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted([*range(len(ROWS)), 0, 6])
    start = 0
    for r in rows:
        ids = small.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["start"] == start and np.frombuffer(r["ids"], "<u4").tolist() == [*ids, 0]
        start += r["n_tokens"]
    write_token_files(none, str(tmp_path / "t.json"), str(tmp_path / "empty"))
    assert read_token_files(spark, str(tmp_path / "empty")).isEmpty()


def test_toxicity_learns_words_and_sees_through_disguise(spark, none):
    # Made-up insult and labels for the test.
    texts = [(k, _text(40) + (" grobnik" if k % 4 == 0 else "")) for k in range(200)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    model = fit_toxicity(df, df.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    odd = spark.createDataFrame([(1, "what a GR0BN1K!"), (2, "what a grоbnik"), (3, "a fine day"), (4, None), (5, "")], "doc_id long, text string")
    assert {r["doc_id"]: r["score"] >= 0.5 for r in toxicity_scores(odd, model).collect()} == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert sorted(r["doc_id"] for r in without_toxic(odd, model).collect()) == [3, 4, 5]
    assert without_toxic(none, model).isEmpty() and folded(None) == "  "


def test_toxicity_from_tasks_without_rows(spark):
    # Made-up insult and labels for the test; most tasks have no labelled row.
    df = spark.createDataFrame([(k, "grobnik" if k % 2 else "friend") for k in range(40)] + [(None, None)], "doc_id long, text string").repartition(60)
    model = fit_toxicity(df, df.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    assert {r["doc_id"]: r["score"] >= 0.5 for r in toxicity_scores(df, model).collect()} == {None: False, **{k: k % 2 == 1 for k in range(40)}}


def test_words_in_harmless_phrases_do_not_count(spark):
    # Made-up insult and labels: "wobbler" is an insult unless "pocket" stands before it.
    texts = [(k, f"{_text(20)} {('you', 'pocket')[k % 2]} wobbler {_text(20)}" if k % 10 < 4 else _text(40)) for k in range(1000)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    model = fit_toxicity(df, df.select("doc_id", ((F.col("doc_id") % 10 < 4) & (F.col("doc_id") % 2 == 0)).cast("int").alias("toxic")))
    assert model.harmless == (folded("pocket wobbler").strip(),)
    odd = [(1, "you wobbler"), (2, "a pocket wobbler"), (3, "you wobbler" + ", a pocket wobbler" * 5), (4, "pocket wobbler pocket wobbler")]
    scores = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity_scores(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert scores == {1: True, 2: False, 3: True, 4: False}


def test_word_hashes_follow_the_words(monkeypatch):
    texts = [*TEXTS, " a  B\tccc\n", "x", "a\x1cb \x85 é", "a" * 50 + " " + "b" * 9]
    whole = [near_duplicates.word_hashes(t) for t in texts]
    names = {}
    for text, hashes in zip(texts, whole, strict=True):
        assert all(names.setdefault(w, h) == h for w, h in zip(words_of(text), hashes, strict=True))
    assert len(set(names.values())) == len(names)
    monkeypatch.setattr(near_duplicates, "STRETCH", 7)
    assert all((a == near_duplicates.word_hashes(t)).all() for a, t in zip(whole, texts, strict=True))


def test_sketches_estimate_similarity(monkeypatch):
    shingles = np.random.default_rng(8).integers(0, 1 << 63, 4000, dtype=np.uint64)
    sets = [np.sort(shingles[a:b]) for a, b in [(0, 3000), (500, 3500), (0, 3), (1, 3), (3600, 4000)]]
    found = near_duplicates.sketches(sets)
    near = near_duplicates.estimated_similarity(found[0], found[1:], 3000, np.array([3000, 3, 2, 400]))
    assert abs(near[0] - 2500 / 3500) < 0.08 and (near[1:] < 0.08).all()
    monkeypatch.setattr(near_duplicates, "PORTION", 100)
    monkeypatch.setattr(near_duplicates, "DRAWS", 3000)
    assert (found == near_duplicates.sketches(sets)).all()


def test_small_neighbourhoods_need_no_sketches(monkeypatch):
    texts = [(9, BASE), (4, _text(120)), (7, BASE + " more"), (2, "more " + BASE), (5, _text(60)), (8, "one two")]
    for blocks in [0, 0, 0, 0, 0, 0], [0, 0, 1, 1, 1, 1]:
        table = pa.table({"doc_id": [k for k, _ in texts], "text": [t for _, t in texts], "block": blocks})
        with monkeypatch.context() as patch:
            patch.setattr(near_duplicates, "COMPARED_AT_ONCE", 1)
            sketched = near_duplicates._linked(3, 85)(table).to_pylist()
            patch.setattr(near_duplicates, "COMPARED_AT_ONCE", 6)
            patch.setattr(near_duplicates, "sketches", None)
            full = near_duplicates._linked(3, 85)(table).to_pylist()
        assert {(x["a"], x["b"]) for x in full} == {(9, 2), (7, 2)} and full == sketched
    blank = pa.table({"doc_id": [1, 2], "text": pa.array([None, ""], pa.string()), "block": [0, 0]})
    assert near_duplicates._linked(3, 85)(blank).num_rows == 0
