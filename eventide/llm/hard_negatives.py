"""Hard negatives: rows of another label that score almost as high as an anchor's best matches.

The anchors of a block are joined in a spanning tree of short edges. A row's score with an
anchor differs from its score with the anchor's parent by the length of the edge times the
row's norm at most. These bounds rule most rows out; only those that may lie in a wanted
range of scores are scored again.

Anchors and rows meet in blocks, each pair of blocks once, and every block gives its best
few, so no task grows with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_dir

#: Anchors in a tree, and rows that they meet at once.
ANCHOR_BLOCK, ROW_BLOCK = 512, 8192


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(rows: np.ndarray, norms: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    width = min(rows.shape[1], len(one))
    if np.linalg.norm(one) * norms.max(initial=0) < 1 << 52:
        return rows[:, :width] @ one[:width]
    return rows[:, :width].astype(np.int64) @ one[:width].astype(np.int64)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, parent, length)`` of the shortest spanning tree: parents come first, as places in ``order``; the root has -1."""
    n = len(points)
    order, parent, length = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    near, via, out = np.full(n, np.inf), np.full(n, -1), np.ones(n, bool)
    at = 0
    for k in range(n):
        order[k], parent[k], length[k] = at, via[at], near[at] if k else 0
        out[at] = False
        gap = np.linalg.norm(points - points[at], axis=1)
        closer = out & (gap < near)
        near[closer], via[closer] = gap[closer], k
        at = int(np.argmin(np.where(out, near, np.inf)))
    return order, parent, length


def bounded_scores(
    anchors: np.ndarray, parent: np.ndarray, length: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(anchor, rows, scores)`` with the exact scores of the rows that ``wanted(anchor, low, high)`` picks by their bounds."""
    norms = np.linalg.norm(rows, axis=1)
    waiting = np.bincount(parent[parent >= 0], minlength=len(anchors))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for k, up in enumerate(parent):
        if up < 0:
            low = _products(rows, norms, anchors[k]).astype(float)
            high = low.copy()
        else:
            slack = length[k] * norms * (1 + 1e-9) + 1
            low, high = bounds[up][0] - slack, bounds[up][1] + slack
            waiting[up] -= 1
            if not waiting[up]:
                del bounds[up]
        at = np.flatnonzero(wanted(k, low, high))
        scores = _products(rows[at], norms[at], anchors[k])
        low[at] = high[at] = scores
        if waiting[k]:
            bounds[k] = low, high
        yield k, at, scores.astype(np.int64)


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, of equal ones those with the smallest ids."""
    at = np.flatnonzero(scores >= np.partition(scores, -n)[-n]) if len(scores) > n else np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:n]


def _trees(table: pa.Table) -> pa.Table:
    order, parent, length = spanning_tree(_matrix(table["vector"]))
    table = table.take(pa.array(order))
    return table.append_column("place", pa.array(np.arange(len(order)))).append_column("parent", pa.array(parent)).append_column("length", pa.array(length))


def _met(anchors: pa.Table, rows: pa.Table) -> tuple[pa.Table, tuple, np.ndarray, np.ndarray]:
    anchors = anchors.sort_by("place")
    tree = _matrix(anchors["vector"]), anchors["parent"].to_numpy(), anchors["length"].to_numpy()
    return anchors, (*tree, _matrix(rows["vector"])), rows["id"].to_numpy(), rows["label"].to_numpy()


def _positives(n: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            anchors, tree, ids, labels = _met(anchors, rows)
            names, own = anchors["id"].to_numpy(), anchors["label"].to_numpy()

            def wanted(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == own[k]) & (ids != names[k])
                return same & (high >= np.partition(low[same], -n)[-n]) if same.sum() > n else same

            for k, at, scores in bounded_scores(*tree, wanted):
                found += [(names[k], ids[at[i]], scores[i]) for i in _first(ids[at], scores, n)]
        return pa.table({c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(("anchor_id", "positive_id", "positive_score"))})

    return run


def _negatives(n: int, least: int, most: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            anchors, tree, ids, labels = _met(anchors, rows)
            names, own, positives = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()

            def wanted(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                near = np.zeros(len(ids), bool)
                for p in positives[k]:
                    near |= (100 * high >= least * p["score"]) & (100 * low <= most * p["score"])
                return near & (labels != own[k])

            for k, at, scores in bounded_scores(*tree, wanted):
                for p in positives[k]:
                    inside = np.flatnonzero((100 * scores >= least * p["score"]) & (100 * scores <= most * p["score"]))
                    best = inside[_first(ids[at[inside]], scores[inside], n)]
                    found += [(names[k], p["id"], p["score"], ids[at[i]], scores[i]) for i in best]
        columns = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table({c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(columns)})

    return run


def _ranked(found: DataFrame, keys: list[str], one: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{one}_score"), f"{one}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100,
    scale: int = 256, row: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For every row that meets the condition ``anchors``: its ``positives`` best rows of the same
    label, and for each of them the ``negatives`` best rows of other labels that score from
    ``least_percent`` to ``most_percent`` of it. Scores are inner products of the components
    times ``scale``, rounded down, so they are exact; they must fit 52 bits. Of equal scores
    the smaller id comes first.

    Rows with a null id, label or vector, or a component that is null or not finite, take no
    part. Of rows with the same id, the one with the smallest label and vector counts.
    Vectors that are shorter than others end in zeros.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    plain = rows.where(F.col(row).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(row).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("of")
    )
    known = plain.groupBy("id").agg(F.min("of").alias("of")).select("id", "of.*").checkpoint()
    sizes = known.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    row_blocks, trees = -(-sizes["rows"] // ROW_BLOCK) or 1, -(-sizes["anchors"] // ANCHOR_BLOCK) or 1

    def dealt(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)

    def every(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    kind = "tree int, id long, label long, vector array<double>, place long, parent long, length double"
    grown = known.where("anchor").select(dealt("tree", trees), "id", "label", "vector").groupBy("tree").applyInArrow(_trees, kind).checkpoint()
    blocks = known.select("id", "label", "vector", dealt("block", row_blocks), every("tree", trees)).groupBy("tree", "block")

    met = grown.select("*", every("block", row_blocks)).groupBy("tree", "block").cogroup(blocks)
    best = met.applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _ranked(best, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    # Every anchor keeps its place in the tree, also one without positives.
    grown = grown.join(best, "id", "left").withColumn("positives", F.coalesce("positives", F.array().cast("array<struct<id:long,score:long>>")))
    met = grown.select("*", every("block", row_blocks)).groupBy("tree", "block").cogroup(blocks)
    found = met.applyInArrow(
        _negatives(negatives, least_percent, most_percent), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    return _ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
