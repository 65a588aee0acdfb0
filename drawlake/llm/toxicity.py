"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the presence of telling words and word beginnings (which
catch inflected forms) is fitted on a bounded sample of labelled documents
(``SAMPLE_DOCS``).  For every labelled text that names a
group, the text with the group's name swapped for another is scored as well, and
the squared change of the score is part of the loss.  A word such as a religion's
name can then not carry a verdict that its replacement would not.

Rows: null and empty texts get the score of a text without telling words; so does
every text when nothing is labelled.  Repeated rows score alike.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.remembered import Remembered
from drawlake.llm.tables import bounded_sample, held_out, read, row_key, stored

SAMPLE_DOCS = 20_000
TELLING_PARTS = 2_000
BEGINNINGS = (4, 5, 6)
SWAP_WEIGHT = 10.0
# Prior precision of a weight: parts seen in a few texts only stay near zero.
SHRINKAGE = 1.0
STEPS = 400
TOXIC_FROM = 0.3
LETTERS = re.compile(r"[^\W\d_]+")

# Names of groups that replace each other, and neutral words for people.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "african", "european", "american", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "citizens", "residents"),
    ("disabled", "blind", "deaf", "elderly", "young"),
    ("femmes", "hommes", "filles", "garçons", "personnes"),
    ("musulmans", "chrétiens", "juifs", "croyants"),
    ("frauen", "männer", "mädchen", "jungen", "menschen"),
    ("muslime", "christen", "juden", "gläubige"),
    ("mujeres", "hombres", "niñas", "niños", "personas"),
    ("musulmanes", "cristianos", "judíos", "creyentes"),
)


def parts_of(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a text without telling parts, and what each of those adds."""

    base: float
    weights: dict[str, float]

    def telling(self, token: str) -> tuple[str, ...]:
        """The telling words and word beginnings in a token."""
        return tuple(p for w in LETTERS.findall(token.lower()) for p in parts_of(w) if p in self.weights)


def _fit(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, parts: list[str]) -> ToxicityModel:
    """Gradient descent (Adam) on the logistic loss plus the squared score changes of swaps."""
    number = {p: i for i, p in enumerate(parts)}
    swaps = [(a, b) for group in IDENTITY_TERMS for a in group for b in group if a != b]
    # A swap takes away the term and its beginnings, and adds those of the other term.
    swapped = np.zeros((len(swaps), len(parts)))
    for row, (a, b) in zip(swapped, swaps, strict=True):
        for word, sign in ((a, 1), (b, -1)):
            for part in parts_of(word):
                if part in number:
                    row[number[part]] += sign
    touched = np.flatnonzero(swapped.any(axis=0))
    swapped = swapped[:, touched]
    mentions = np.bincount(columns, minlength=len(parts))[[number[a] for a, _ in swaps]] + 1.0
    weights, base = np.zeros(len(parts)), np.zeros(1)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, base)]
    for step in range(1, STEPS + 1):
        odds = base[0] + np.bincount(rows, weights=weights[columns], minlength=len(toxic))
        miss = (1 / (1 + np.exp(-odds)) - toxic) / len(toxic)
        slope = np.bincount(columns, weights=miss[rows], minlength=len(parts)) + SHRINKAGE / len(toxic) * weights
        change = SWAP_WEIGHT * mentions * (swapped @ weights[touched]) / mentions.sum()
        slope[touched] += change @ swapped
        for value, gradient, (mean, square) in zip((weights, base), (slope, miss.sum(keepdims=True)), moments, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(float(base[0]), dict(zip(parts, weights.tolist(), strict=True)))


def _beginnings(words: F.Column, n: int) -> F.Column:
    longer = F.filter(words, lambda w: F.length(w) > n)
    return F.transform(longer, lambda w: F.concat(F.substring(w, 1, n), F.lit("-")))


def fit_toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """A model from the columns doc_id, text and toxic (0 or 1) of a bounded sample of ``labelled``."""
    labelled = labelled.where("toxic in (0, 1) and text is not null").select("doc_id", "text", "toxic")
    sample = bounded_sample(labelled, F.col("doc_id"), SAMPLE_DOCS)
    key = row_key(F.col("doc_id"), F.col("text")).alias("row_key")
    labels = {r["row_key"]: r["toxic"] for r in sample.select(key, "toxic").collect()}
    if not labels:
        return ToxicityModel(-3.0, {})
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    parts = [words, *(_beginnings(words, n) for n in BEGINNINGS)]
    held = sample.select(key, "toxic", F.explode(F.array_distinct(F.concat(*parts))).alias("part")).where("part != ''")

    # Telling parts are found in toxic texts more or less often than chance explains.
    share = sum(labels.values()) / len(labels)
    seen = held.groupBy("part").agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).where("texts >= 3")
    surprise = F.pow(F.col("toxic") - F.col("texts") * share, 2) / F.col("texts")
    telling = seen.orderBy(F.desc(surprise), "part").limit(TELLING_PARTS).select("part").collect()
    parts = sorted({*(r["part"] for r in telling), *(w for group in IDENTITY_TERMS for w in group)})
    # Packed columns take a small part of the driver memory that rows of Python objects would.
    found = held.where(F.col("part").isin(parts)).select("row_key", "part").toArrow()
    keys = np.sort(np.fromiter(labels, dtype=np.int64))
    return _fit(
        np.searchsorted(keys, found["row_key"].to_numpy()),
        pc.index_in(found["part"], pa.array(parts)).to_numpy(),
        np.array([labels[k] for k in keys.tolist()], dtype=float),
        parts,
    )


def _scored(batches: Iterator[pd.DataFrame], model: ToxicityModel) -> Iterator[pd.DataFrame]:
    telling = Remembered(model.telling)
    for batch in batches:
        scores = []
        for text in batch["text"]:
            found = {w for words in set(map(telling.__getitem__, text.split())) for w in words}
            odds = model.base + sum(model.weights[w] for w in sorted(found))
            scores.append(float(1 / (1 + np.exp(-odds))))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id and score, the probability of being toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(lambda batches: _scored(batches, shared.value), "doc_id long, score double")


def score_toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones not held out."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where("toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    # About SAMPLE_DOCS labels, however many there are; the texts stay where they are.
    sample = F.broadcast(bounded_sample(labels, F.col("doc_id"), SAMPLE_DOCS))
    learned = stored(docs.select("doc_id", "text").join(sample, "doc_id"))
    found = score_toxicity(docs, fit_toxicity_model(learned))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
