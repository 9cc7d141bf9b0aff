"""Quality rules for documents, run as a cascade that stops at the first rejection.

Every rule names the text measures it needs. The cascade orders the rules by how many
documents each rejects for the time it takes, both estimated on a sample, and computes a
measure only for documents that no earlier rule has rejected. The order changes the cost
and the reason reported, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x09-\x0D\x20]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window when looking for repeated passages inside one text.
WINDOW = 8


def _windows() -> Column:
    at = [lambda i, k=k: F.get("_hashes", i + k) for k in range(WINDOW)]
    starts = F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW)
    return F.when(F.col("n_words") > WINDOW, F.transform(starts, lambda i: F.xxhash64(*[f(i) for f in at])))


def _repeated_starts() -> Column:
    """Start positions, ascending, of windows found twice or more; null if there are none."""
    same = lambda x, i: x["h"] == F.get("_sorted", i)["h"]
    return F.array_sort(
        F.transform(F.filter("_sorted", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False))), lambda x: x["i"])
    )


def _covered() -> Column:
    steps = F.sequence(F.lit(1), F.size("_starts") - 1)
    gap = lambda k: F.least(F.lit(WINDOW), F.get("_starts", k) - F.get("_starts", k - 1))
    more = F.when(F.size("_starts") > 1, F.aggregate(steps, F.lit(0), lambda s, k: s + gap(k)))
    return F.when(F.size("_starts") > 0, F.coalesce(more, F.lit(0)) + WINDOW).otherwise(0).cast("long")


#: Each measure with the measures it builds on, in an order that respects them.
#: Names with an underscore are steps on the way and are not returned.
MEASURES: dict[str, tuple[tuple[str, ...], Callable[[], Column]]] = {
    "_bare": ((), lambda: F.btrim("_text", F.lit(BLANKS))),
    "_words": (("_bare",), lambda: F.when(F.col("_bare") != "", F.split("_bare", GAP)).otherwise(F.array().cast("array<string>"))),
    "n_words": (("_words",), lambda: F.size("_words").cast("long")),
    "word_chars": (("_words",), lambda: F.length(F.array_join("_words", "")).cast("long")),
    "n_symbols": ((), lambda: F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long")),
    "_lines": ((), lambda: F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")),
    "n_lines": (("_lines",), lambda: F.size("_lines").cast("long")),
    "n_dup_lines": (("_lines",), lambda: (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")),
    "_hashes": (("_words",), lambda: F.transform("_words", lambda w: F.xxhash64(w))),
    "_windows": (("_hashes", "n_words"), _windows),
    "_sorted": (("_windows",), lambda: F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )),
    "_starts": (("_sorted",), _repeated_starts),
    "n_repeat_words": (("_starts",), _covered),
}


@dataclass(frozen=True)
class Rule:
    """Reject a document if ``rejects`` holds; ``needs`` names the measures it reads."""

    name: str
    needs: tuple[str, ...]
    rejects: str


#: Documents too short or too repetitive to judge further.
BASE_RULES = (
    Rule("few_words", ("n_words",), "n_words < 20"),
    Rule("repeated_passages", ("n_words", "n_repeat_words"), "100 * n_repeat_words > 30 * n_words"),
)
#: Signs of markup debris, number tables, boilerplate lines and run-together text.
RULES = (
    Rule("symbols", ("n_symbols", "word_chars"), "20 * n_symbols > word_chars"),
    Rule("repeated_lines", ("n_lines", "n_dup_lines"), "2 * n_dup_lines > n_lines"),
    Rule("word_length", ("n_words", "word_chars"), "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)


def _with_measures(df: DataFrame, names: Sequence[str], have: set[str], only: Column | None = None) -> DataFrame:
    """Add the named measures and what they build on; where ``only`` is false they stay null."""
    for name in names:
        if name not in have:
            needs, make = MEASURES[name]
            df = _with_measures(df, needs, have, only)
            df = df.withColumn(name, make() if only is None else F.when(only, make()))
            have.add(name)
    return df


def rule_order(texts: DataFrame, rules: Sequence[Rule], sample_rows: int = 1000) -> list[Rule]:
    """Rules by rejections per second, best first, on up to ``sample_rows`` rows of ``texts``.

    ``texts`` has one column ``_text``. Only the order depends on the sample.
    """
    sample = texts.limit(sample_rows).repartition(4).persist()
    sample.count()
    worth = []
    for rule in rules:
        began = time.monotonic()
        hit = _with_measures(sample, rule.needs, set()).agg(F.count_if(F.expr(rule.rejects))).first()[0]
        worth.append((-(hit + 1) / (time.monotonic() - began), rule.name, rule))
    sample.unpersist()
    return [rule for *_, rule in sorted(worth, key=lambda x: x[:2])]


def _cascade(df: DataFrame, rules: Sequence[Rule], have: set[str]) -> DataFrame:
    df = df.withColumn("_reason", F.lit(None).cast("string"))
    for rule in rules:
        df = _with_measures(df, rule.needs, have, F.col("_reason").isNull())
        df = df.withColumn("_reason", F.coalesce("_reason", F.when(F.expr(rule.rejects), F.lit(rule.name))))
    return df


def passing_documents(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns unchanged.

    A null text counts as empty and is rejected as too short. Repeated rows are judged
    alike. The row travels as one struct, so no column name of ``docs`` can clash.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("_text"))
    df = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    judged = _cascade(df, rule_order(texts, rules), set())
    # Spark would copy the whole cascade into the filter many times over; it never moves one past a row number.
    return judged.withColumn("_nth", F.monotonically_increasing_id()).where("_reason is null and _nth >= 0").select("_row.*")


def judged_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its measures, whether a base rule fails it, and the verdict.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, reason``. Null and empty texts measure 0 and fail the base rules.
    """
    df = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    order = rule_order(df.select("_text"), rules)
    have: set[str] = set()
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    df = _with_measures(df, shown, have)
    df = df.withColumn("base_failed", F.expr(" or ".join(f"({r.rejects})" for r in BASE_RULES)))
    df = _cascade(df, order, have)
    kept = ~F.col("base_failed") & F.col("_reason").isNull()
    return df.select("doc_id", *shown, "base_failed", kept.alias("kept"), F.col("_reason").alias("reason"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged_documents(spark.read.parquet(f"{folder}/documents.parquet"))
