"""Language identification from word frequencies, with character n-grams for unseen words.

A known word speaks for each language with the logarithm of its frequency there.
An unseen word is scored by its longest character n-grams that are known in some
language, and by shorter ones only if none of those are.  The language with the
highest sum over the whole text wins; the score is its share after normalising.

The word and n-gram tables are fitted on a bounded sample of each language's labelled
documents (``SAMPLE_DOCS``) and hold each language's most frequent words and n-grams
(``KNOWN_WORDS``, ``KNOWN_GRAMS``), so a rare language is learned like a common one.

Rows: a text that is null or has no letters is ``und`` with score 0, as is every
text when nothing is labelled.  Repeated rows are scored alike.  An empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawlake.llm.hashing import blocks
from drawlake.llm.remembered import Remembered
from drawlake.llm.tables import bounded_sample, held_out, read

SAMPLE_DOCS = 10_000
KNOWN_WORDS = 25_000
KNOWN_GRAMS = 50_000
LONGEST_GRAM = 5
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Per word and per n-gram, one log frequency for each language (less their mean)."""

    languages: tuple[str, ...]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]

    def evidence(self, token: str) -> tuple[float, ...] | None:
        """What a token says for each language; None if it has no letters."""
        runs = "".join(c if c.isalpha() else " " for c in token.lower()).split()
        if not runs:
            return None
        return tuple(map(sum, zip(*(self.words.get(r) or self._by_grams(r) for r in runs), strict=True)))

    def _by_grams(self, word: str) -> tuple[float, ...]:
        for n in range(min(LONGEST_GRAM, len(word)), 0, -1):
            found = [g for i in range(len(word) - n + 1) if (g := self.grams.get(word[i : i + n]))]
            if found:
                return tuple(sum(column) / len(found) for column in zip(*found, strict=True))
        return (0.0,) * len(self.languages)


def _log_frequencies(counts: dict[str, dict[int, float]], languages: int, limit: int) -> dict[str, tuple[float, ...]]:
    """Smoothed log frequency of each key per language, less the mean over the languages.

    Keys are the ``limit`` most frequent ones of every language.
    """
    totals = [1.0] * languages
    for seen in counts.values():
        for language, count in seen.items():
            totals[language] += count
    common: set[str] = set()
    for language in range(languages):
        own = [key for key, seen in counts.items() if language in seen]
        common.update(sorted(own, key=lambda k: (-counts[k][language], k))[:limit])
    table = {}
    for key in sorted(common):
        logs = [math.log((counts[key].get(i, 0) + 0.1) / totals[i]) for i in range(languages)]
        mean = sum(logs) / languages
        table[key] = tuple(x - mean for x in logs)
    return table


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """A model from the columns doc_id, text and lang of a bounded sample of ``labelled``."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sample = bounded_sample(labelled, F.col("doc_id"), SAMPLE_DOCS, "lang")
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counted = words.where("word != ''").groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    rows = counted.withColumn("rank", rank).where(F.col("rank") <= KNOWN_WORDS).drop("rank").collect()
    languages = tuple(sorted({r["lang"] for r in rows}))
    number = {language: i for i, language in enumerate(languages)}
    by_word: dict[str, dict[int, float]] = defaultdict(dict)
    by_gram: dict[str, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    for language, word, count in rows:
        by_word[word][number[language]] = count
        for n in range(1, LONGEST_GRAM + 1):
            for i in range(len(word) - n + 1):
                by_gram[word[i : i + n]][number[language]] += count
    return LanguageModel(
        languages,
        _log_frequencies(by_word, len(languages), KNOWN_WORDS),
        _log_frequencies(by_gram, len(languages), KNOWN_GRAMS),
    )


def _identify(texts: list[str], model: LanguageModel, known: Remembered) -> tuple[list[str], list[float]]:
    if not model.languages:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    silent = (0.0,) * len(model.languages)
    languages, scores = [], []
    for part in blocks(texts):
        tokens = [t.split() for t in texts[part]]
        codes, distinct = pd.factorize(np.array([w for own in tokens for w in own], dtype=object))
        evidence = [known[w] for w in distinct]
        lettered = np.array([e is not None for e in evidence], dtype=bool)
        values = np.array([e or silent for e in evidence], dtype=float).reshape(-1, len(silent))
        begin = 0
        for own in tokens:
            at = codes[begin : begin + len(own)]
            begin += len(own)
            if not lettered[at].any():
                languages.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = values[at].sum(axis=0)
            best = int(total.argmax())
            languages.append(model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
    return languages, scores


def language_of(text: F.Column, model: LanguageModel) -> F.Column:
    """The language of a text, as a struct of lang_pred and score."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Remembered(shared.value.evidence)
        for texts in batches:
            languages, scores = _identify(texts.tolist(), shared.value, known)
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return identified(F.coalesce(text, F.lit("")))


def learned_model(docs: DataFrame) -> LanguageModel:
    """A model from the documents that are not held out."""
    return fit_language_model(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))


def identify_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read(spark, folder, "documents")
    found = docs.select("doc_id", language_of(F.col("text"), learned_model(docs)).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")
