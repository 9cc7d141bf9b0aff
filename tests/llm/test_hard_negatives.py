"""Hard negatives against plain sorting of all scores; the vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives as module
from eventide.llm.hard_negatives import bounded_scores, hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block int"


def plain_hard_negatives(rows, n_positives=5, n_negatives=5, least=80, most=100):
    known = {}
    for key, vector, label in rows:
        if None in (key, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        known[key] = min(known.get(key, row), row)
    out = set()
    for anchor, (label, vector) in known.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), key, same) for key, (same, v) in known.items())
        positives = [(p, -s) for s, p, same in scored if same == label and p != anchor][:n_positives]
        for p, score in positives:
            near = [(k, -s) for s, k, other in scored if other != label and least * score <= -100 * s <= most * score]
            out |= {(anchor, p, rank, k, score, s) for rank, (k, s) in enumerate(near[:n_negatives], 1)}
    return out


def made_up_vectors(seed, n, size=6):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, size))
    vectors = centres[draw.integers(0, 4, n)] + 0.1 * draw.normal(size=(n, size))
    return [(k, [float(np.float32(x)) for x in v], int(draw.integers(0, 3))) for k, v in enumerate(vectors)]


@pytest.mark.parametrize("blocks", [(512, 8192), (4, 30)])
def test_equals_plain_sorting(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(module, "ROW_BLOCK", blocks[1])
    rows = made_up_vectors(1, 300)
    same = rows[40][1]
    rows += [(k, same, k % 2) for k in range(300, 330)]  # equal vectors: ties on every score
    rows += [rows[7], rows[40], (41, [0.0] * 6, 0), (None, same, 1), (401, None, 1), (402, same, None), (410, [], 1), (411, same[:3], 1)]
    rows += [(403, [*same[:5], None], 1), (404, [*same[:5], float("nan")], 1), (420, [*same[:5], float("-inf")], 1)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    found = hard_negatives(docs, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = list(map(tuple, found.collect()))
    assert len(got) == len(set(got)) and set(got) == plain_hard_negatives(rows)


def test_without_rows_anchors_or_positives(spark):
    rows = [(*r, "x", 1) for r in made_up_vectors(2, 20)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(None).cast("boolean")).count() == 0
    alone = [(k, v, k, *rest) for k, v, _, *rest in rows]
    assert hard_negatives(spark.createDataFrame(alone, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_and_spare_most_scores():
    draw = np.random.default_rng(4)
    rows = np.floor(256 * (np.eye(8)[draw.integers(0, 8, 2000)] + 0.01 * draw.normal(size=(2000, 8))))
    order, parent, length = spanning_tree(rows[:60])
    anchors, scored = rows[:60][order], 0
    exact = anchors @ rows.T
    assert sorted(order) == list(range(60)) and (parent < np.arange(60)).all()

    def wanted(k, low, high):
        assert (low <= exact[k]).all() and (exact[k] <= high).all()
        return high >= 40_000

    for k, at, scores in bounded_scores(anchors, parent, length, rows, wanted):
        assert (scores == exact[k][at]).all() and set(np.flatnonzero(exact[k] >= 40_000)) <= set(at)
        scored += len(at)
    assert scored < 60 * 2000 / 4
