"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of ``links`` with the smallest node it can reach.

    Returns ``node, component``. Each pass takes the smallest label among a node's
    neighbours and then the label of that label, so long chains shorten by doubling; the
    loop ends when a pass changes nothing. Null ends and self-links are ignored. Labels
    are checkpointed after each pass, so a lost executor costs one pass.
    """
    ensure_checkpoint_dir(links.sparkSession)
    one = links.where(F.col(a) != F.col(b)).select(F.col(a).alias("node"), F.col(b).alias("other"))
    ends = F.explode(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x in ("node", "other") for y in ("node", "other")]))
    # Each node is its own neighbour too, so one grouping gives its old and its new label.
    both = one.select(ends.alias("link")).select("link.*").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("other").alias("component")).checkpoint()
    while True:
        of_other = labels.select(F.col("node").alias("other"), F.col("component").alias("near"))
        own = F.max(F.when(F.col("node") == F.col("other"), F.col("near")))
        hooked = both.join(of_other, "other").groupBy("node").agg(own.alias("was"), F.min("near").alias("next"))
        onward = labels.select(F.col("node").alias("next"), F.col("component").alias("onward"))
        moved = hooked.join(onward, "next", "left").select(
            "node", "was", F.least("next", "onward").alias("component")
        ).checkpoint()
        if moved.where("component < was").isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", "component")
