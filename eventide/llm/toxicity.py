"""Toxicity of documents by a weighted lexicon.

Text is folded first: case, accents, look-alike letters of other alphabets, digits and
signs that stand for letters. One Aho-Corasick pass then finds all lexicon words. The
weights of those outside harmless phrases are set against the length of the text.
The lexicon, its weights and the phrases are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Letters of other alphabets, and digits, that are read as a Latin letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ѕ": "s",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "l": "i",
}
#: Signs read as a letter only between letters.
SIGNS = {"$": "s", "@": "a", "!": "i", "|": "i"}

_SIGN = re.compile(r"(?<=\w)[$@!|](?=\w)")


class _Fold(dict):
    """For str.translate: letters by look, everything that is no letter or digit as a blank."""

    def __missing__(self, code: int) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)).lower()
        self[code] = "".join(LOOK_ALIKES.get(c, c if c.isalnum() else " ") for c in plain)
        return self[code]


_FOLD = _Fold({0x200B: "", 0x200C: "", 0x200D: "", 0xAD: ""} | {c: "" for c in range(0x300, 0x370)})


def folded(text: str | None) -> str:
    """Words in folded letters between blanks, with a blank at either end."""
    text = text or ""
    if any(c in text for c in SIGNS):
        text = _SIGN.sub(lambda m: SIGNS[m[0]], text)
    return f" {text.lower().translate(_FOLD)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Folded words with weights, the logistic curve over (sum of weights, weight by length), and phrases of folded words in which a word does not count."""

    weights: dict[str, float]
    curve: tuple[float, float, float]
    harmless: tuple[str, ...] = ()

    def finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            finder.add_word(f" {word} ", (word, weight, ()))
        for phrase in self.harmless:
            words = phrase.split()
            # How far before the phrase's end each of its lexicon words ends.
            ends = tuple(sum(len(w) + 1 for w in words[k + 1 :]) for k, word in enumerate(words) if word in self.weights)
            finder.add_word(f" {phrase} ", (phrase, 0.0, ends))
        finder.make_automaton()
        return finder


def _evidence(finder: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """Sum of the weights found, each repeat of a word adding less, and that sum against length."""
    plain = folded(text)
    hits = [(end, *hit) for end, hit in finder.iter(plain)] if len(finder) else []
    harmless = {end - back for end, _, _, ends in hits for back in ends}
    found = Counter((word, weight) for end, word, weight, ends in hits if not ends and end not in harmless)
    total = sum(weight * (1 + math.log(times)) for (_, weight), times in found.items())
    return total, total / (1 + plain.count(" ") / 100) ** 0.5


def _in_documents(found: Callable[[str], set[str]]):
    """In how many clean and toxic documents each string is that ``found`` returns."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[toxic].update(found(folded(text)))
        words = list(counts[0].keys() | counts[1].keys())
        if words:
            yield pd.DataFrame({"word": words, "clean": [counts[0][w] for w in words], "toxic": [counts[1][w] for w in words]})

    return run


def _phrases_around(lexicon: Container[str]) -> Callable[[str], set[str]]:
    """The lexicon words of a folded text with the word before or after them."""

    def run(plain: str) -> set[str]:
        words = plain.split()
        return {f"{a} {b}" for a, b in zip(words, words[1:]) if a in lexicon or b in lexicon}

    return run


def _evidence_of(model: ToxicityModel, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = model.finder()
        for batch in batches:
            found = np.array([_evidence(finder, t) for t in batch["text"]]).reshape(-1, 2)
            yield pd.DataFrame({column: batch[column], "total": found[:, 0], "rate": found[:, 1]})

    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Coefficients of a logistic regression, lightly shrunk, by Newton's method."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - y) + 0.1 * w)
    return tuple(w)


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> ToxicityModel:
    """Learn a model from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most ``fit_rows`` labelled documents are used, drawn by a hash of their id. A word
    enters the lexicon if toxic documents hold it so much more often than clean ones that
    chance would not do so for one word of the whole vocabulary. A lexicon word with the
    word next to it is a harmless phrase if documents that hold it are far more likely to
    have been drawn from all documents than from those with the lexicon word. Labels that
    are null are ignored. Without toxic labels the lexicon is empty and every score is the
    share of toxic labels.
    """
    drawn = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = drawn.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").persist()
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    share = (toxic + 1) / (clean + toxic + 2)
    in_documents = lambda found: (
        rows.select("text", "toxic").mapInPandas(_in_documents(found), "word string, clean long, toxic long")
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    counted = in_documents(lambda plain: set(plain.split())).persist()
    rate = (F.col("toxic") + share) / (F.col("toxic") + F.col("clean") + 1)
    surprise = F.col("toxic") * F.log(rate / share) + F.col("clean") * F.log((1 - rate) / (1 - share))
    found = counted.where(F.col("toxic") > 1).select("word", surprise.alias("surprise"), F.log(rate / (1 - rate) * ((1 - share) / share)).alias("weight"))
    by_chance = float(np.log(max(2, counted.count())))
    weights = {r["word"]: r["weight"] for r in found.where((F.col("surprise") > by_chance) & (F.col("weight") > 1)).collect()}

    harmless = []
    for r in in_documents(_phrases_around(weights.keys())).where("clean > 1 and clean > toxic").collect() if weights else ():
        odds = share / (1 - share) * math.exp(min(weights[w] for w in r["word"].split() if w in weights))
        if r["clean"] * math.log((1 - share) * (1 + odds)) + r["toxic"] * math.log(share * (1 + odds) / odds) > by_chance:
            harmless.append(r["word"])
    harmless = tuple(sorted(harmless))

    known = ToxicityModel(weights, (0, 0, 0), harmless)
    seen = rows.select(F.col("toxic").alias("label"), "text").mapInPandas(_evidence_of(known, "label"), "label int, total double, rate double")
    table = np.array([tuple(r) for r in seen.collect()], float).reshape(-1, 3)
    rows.unpersist()
    counted.unpersist()
    return ToxicityModel(weights, _logistic(table[:, 1:], table[:, 0]), harmless)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, row: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` and ``score`` (0 to 1) for every row of ``docs``; a null or empty text has no evidence."""
    start, total, rate = model.curve
    kind = docs.schema[row].dataType.simpleString()
    seen = docs.select(F.col(row).alias("row"), F.col(text).alias("text")).mapInPandas(_evidence_of(model, "row"), f"row {kind}, total double, rate double")
    return seen.select(F.col("row").alias(row), (1 / (1 + F.exp(-(F.lit(start) + F.lit(total) * F.col("total") + F.lit(rate) * F.col("rate"))))).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with their columns unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = model.finder()
        for batch in batches:
            found = np.array([(1, *_evidence(finder, t.as_py())) for t in batch["text"]]).reshape(-1, 3)
            yield batch.filter(pa.array(found @ np.array(model.curve) < np.log(limit / (1 - limit))))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum; their labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scores = toxicity_scores(docs, fit_toxicity(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
