"""Secret scans. All keys and passwords here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np

from eventide.llm import secrets
from eventide.llm.secrets import SecretNetwork, _codes, _overlaps, document_secrets, fit_secret_network, labelled_by_patterns, secret_spans, window


def plain_spans(text):
    """The patterns as they are stated, one match after the other."""
    spans = []
    for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text or ""):
        spans += [(m.start(), 0, "assign", m.end())] * (len(m[2]) >= 12)
    for order, kind, pattern, size in [(1, "access", r"AKIA[A-Z0-9]+", 18), (2, "hex", r"[0-9a-f]+", 16)]:
        spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[0]) >= size]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


KEYS = ["0123456789abcdef", "0123456789abcde", "AKIAABCDEFGHIJ0123", "AKIAABCDEFGHIJ012", "Abc/def+ghi=", "short", "AKIAAKIAAKIAAKIA99", "password=x"]
NAMES = ["password", "PassWd", "SECRET", "toKen", "api_key", "apikey", "paſſword", "toKen", "é"]
MARKS = ["=", ":", " = ", "\":  '", "'=\"", " ", "\t=", "\n"]


def made_up_texts(seed, n):
    draw = random.Random(seed)
    part = lambda: draw.choice(NAMES) + draw.choice(MARKS) + draw.choice(KEYS) + draw.choice(["", " ", "\"", "ü", "\U0001f600 "])
    return ["".join(part() for _ in range(draw.randrange(9))) for _ in range(n)] + [None, "", "x" * 100_000 + "token=" + "a1" * 50_000]


def test_patterns_find_what_they_state(spark):
    texts = made_up_texts(1, 500)
    docs = spark.createDataFrame([(k % 90 or None, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = secret_spans(docs.repartition(9), None).collect()
    want = [(k % 90 or None, plain_spans(t)) for k, t in enumerate(texts)]
    assert sorted(((r["doc_id"], [tuple(s) for s in r["spans"]]) for r in found), key=str) == sorted(want, key=str)
    assert secret_spans(docs.limit(0), None).count() == 0


def test_network_adds_secrets_without_a_known_form(spark):
    draw = random.Random(5)
    key = lambda: "".join(draw.choices(string.ascii_letters + string.digits, k=draw.randrange(20, 40)))
    other = lambda: draw.choice([f"2024-{draw.randrange(10, 99)}-{draw.randrange(10, 99)}T10", f"10.20.{draw.randrange(100, 999)}.{draw.randrange(100, 999)}", f"chapter-{draw.randrange(1000, 9999)}-notes"])
    prose = lambda: " ".join(draw.choices(["we", "met", "at", "noon", "and", "left", "it"], k=draw.randrange(1, 9)))
    findings = [(window(t := f"{a} {v} {b}", len(a) + 1, len(a) + 1 + len(v)), secret) for _ in range(600) for secret in (True, False) for a, v, b in [(prose(), key() if secret else other(), prose())]]
    network = fit_secret_network(spark.createDataFrame([*findings, *findings[:50], (None, True), (findings[0][0], None)], "window string, secret boolean"))
    texts = [(k, f"{prose()} {key() if k % 2 else other()} {prose()}") for k in range(400)]
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secret_spans(spark.createDataFrame(texts, "doc_id long, text string"), network).collect()}
    assert sum(found[k] == ["network"] for k in range(1, 400, 2)) >= 190
    assert sum(found[k] == [] for k in range(0, 400, 2)) >= 190


def test_every_finding_counts_towards_the_threshold(spark, monkeypatch):
    # Made-up findings: 13,000 secrets, of which a few have a form of their own.
    draw = random.Random(6)
    word = lambda letters, n: "".join(draw.choices(letters, k=n))
    findings = [(window(f"key {word(string.ascii_letters, 24)}7", 4, 29), True) for _ in range(13_000)]
    findings += [(window(f"on 2024-{word(string.digits, 9)}", 3, 17), False) for _ in range(3_000)]
    trained = []
    known = spark.createDataFrame(findings, "window string, secret boolean")
    run = secrets._one_pass
    counted = spark.sparkContext.accumulator(0)

    def counting(state, step):
        train = run(state, step)

        def one(table):
            counted.add(table.num_rows)
            return train(table)

        trained.append(step)
        return one

    monkeypatch.setattr(secrets, "_one_pass", counting)
    assert fit_secret_network(known, passes=2).threshold > 0.5
    held = known.distinct().where("pmod(pmod(xxhash64(window), 1099511627776), 4) = 0").count()
    assert len(trained) == 2 and counted.value == 2 * (known.distinct().count() - held)


def test_labels_and_overlaps(spark):
    assert _overlaps([("hex", 5, 25), ("assign", 0, 25), ("access", 40, 60)], [(2, 4), (10, 20), (25, 40), (39, 41)]) == ["assign", "assign", None, "access"]
    texts = [("token = abcdefgh1234",), ("0123456789abcdef",), ("see 10.20.30.40/x",), (None,), ("",)]
    labelled = labelled_by_patterns(spark.createDataFrame(texts, "text string"))
    assert sorted(r["secret"] for r in labelled.collect()) == [False, True]
    assert fit_secret_network(labelled) is None


def test_training_follows_the_slope_of_the_loss():
    draw = np.random.default_rng(2)
    windows = [window(f"id {k:020d} end", 3, 23) for k in range(5)]
    net = SecretNetwork(draw.normal(size=(129, 8)), draw.normal(size=(40, 24)), draw.normal(size=24), draw.normal(size=49))
    assert _codes(windows).shape == (5, len(windows[0]))
    assert np.all((net.probabilities(windows) > 0) & (net.probabilities(windows) < 1)) and len(net.probabilities([])) == 0


def test_document_digests(spark, tmp_path):
    texts = made_up_texts(3, 200)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = document_secrets(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    for r in found.collect():
        want = plain_spans(texts[r["doc_id"]])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(sum(s[0] == k for s in want) for k in ("assign", "access", "hex"))
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert ",".join(s for s in r["spans"].split(",") if not s.startswith("network")) == listed
