"""Personal data in texts: fixed forms, and the terms that give their owners away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
What else reveals them is learned from the corpus: a word that stands in few
documents without a protected value discloses that value.  The disclosure is
log2(P(value | word) / P(value)) bits, both shares counted over all documents.
Words above one threshold are generalised to their kind, words above a higher one
are removed, in every text that holds them, with the value or without it.

Copies of one passage are no evidence: a word must stand in documents that hold
the value in several distinct surroundings, which are compared by their hashes.

Rows: null text counts as empty and has no spans; rows sharing a doc_id are
separate documents.  An empty table gives an empty result.  Offsets are code
points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.remembered import Remembered
from drawlake.llm.tables import read, row_key, stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match begins where a run of digits begins, so later digits need no try.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")

NEAR_CHARS = 60
LEAST_SURROUNDINGS = 3
LEAST_SHARE = 0.5
GENERALISE_BITS = 4.0
REMOVE_BITS = 12.0
WORDS_AT_ONCE = 100_000
SIEVE_SIZE = 1 << 22

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of card numbers."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses: the longest local part before an @ that a domain follows."""
    begin, at = 0, text.find("@")
    while at >= 0:
        before = text[begin:at]
        size = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if size else None
        begin = domain.end() if domain else at + 1
        if domain:
            yield "email", at - size, begin
        at = text.find("@", begin)


def base_spans(text: str) -> list[Span]:
    """All e-mail addresses, IP addresses, card and phone numbers, by kind, then start."""
    found = list(_emails(text))
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if len(match[0]) <= 37:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def surroundings(text: str, spans: list[Span]) -> dict[str, int]:
    """Each protected value with a hash of the text around its first place."""
    places: dict[str, int] = {}
    for _, start, end in sorted(spans, key=lambda span: span[1:]):
        around = text[max(0, start - NEAR_CHARS) : end + NEAR_CHARS]
        digest = hashlib.blake2b(around.encode("utf-8", "surrogatepass"), digest_size=8).digest()
        places.setdefault(text[start:end].lower(), int.from_bytes(digest, "little", signed=True))
    return places


def free_words(text: str, spans: list[Span]) -> Iterator[tuple[str, int, int]]:
    """All words outside protected values in lower case, with start and end."""
    taken = sorted((start, end) for _, start, end in spans)
    at = 0
    for match in WORD.finditer(text):
        start, end = match.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or end <= taken[at][0]:
            yield match[0].lower(), start, end


def _found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans, held, words = [], [], []
        for text in batch.pop("text"):
            own = base_spans(text)
            spans.append([f"{kind}:{start}:{end}" for kind, start, end in own])
            held.append([{"value": value, "place": place} for value, place in surroundings(text, own).items()])
            words.append(sorted({word for word, _, _ in free_words(text, own)}) if own else [])
        yield batch.assign(spans=spans, held=held, words=words)


def _distinct_words(text: str) -> set[str]:
    """The words of a text outside e-mail addresses; the other forms hold no letters."""
    emails = list(_emails(text))
    if emails:
        return {word for word, _, _ in free_words(text, emails)}
    return {word.lower() for word in set(WORD.findall(text))}


def _wanted(sieve: np.ndarray) -> Remembered:
    """Whether a word may be wanted, by its place in the table of hashes."""
    return Remembered(lambda word: bool(sieve[zlib.crc32(word.encode("utf-8", "surrogatepass")) % SIEVE_SIZE]))


def _word_docs(batches: Iterator[pd.DataFrame], sieve: np.ndarray) -> Iterator[pd.DataFrame]:
    wanted, counts = _wanted(sieve), Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(word for word in _distinct_words(text) if wanted[word])
            if len(counts) >= WORDS_AT_ONCE:
                yield pd.DataFrame(counts.items(), columns=["word", "docs"])
                counts.clear()
    if counts:
        yield pd.DataFrame(counts.items(), columns=["word", "docs"])


def _occurrences(batches: Iterator[pd.DataFrame], sieve: np.ndarray) -> Iterator[pd.DataFrame]:
    wanted, rows = _wanted(sieve), []
    columns = ["row_key", "word", "start", "end"]
    for batch in batches:
        for key, text in zip(batch["row_key"], batch["text"], strict=True):
            if any(wanted[word] for word in _distinct_words(text)):
                words = free_words(text, list(_emails(text)))
                rows += [(key, word, start, end) for word, start, end in words if wanted[word]]
            if len(rows) >= WORDS_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def _sieve(words: DataFrame) -> Broadcast:
    """A table of hashes by which tasks pass over most other words; its size is fixed."""
    places = words.select((F.crc32(F.col("word").cast("binary")) % SIEVE_SIZE).alias("place")).distinct().toArrow()
    sieve = np.zeros(SIEVE_SIZE, dtype=bool)
    sieve[places["place"].to_numpy()] = True
    return words.sparkSession.sparkContext.broadcast(sieve)


def document_counts(texts: DataFrame, words: DataFrame) -> DataFrame:
    """In how many texts each of the words stands: word, word_docs.  Tasks count before the shuffle."""
    sieve = _sieve(words)
    counts = texts.select("text").mapInPandas(lambda batches: _word_docs(batches, sieve.value), "word string, docs long")
    return counts.groupBy("word").agg(F.sum("docs").alias("word_docs")).join(words, "word", "left_semi")


def occurrences(texts: DataFrame, words: DataFrame) -> DataFrame:
    """All places of the words in the texts, and of few others: row_key, word, start, end.

    A join with ``words`` removes the others.
    """
    sieve = _sieve(words)
    return texts.select("row_key", "text").mapInPandas(
        lambda batches: _occurrences(batches, sieve.value), "row_key long, word string, start long, end long"
    )


def disclosing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Words that disclose a protected value: word, bits (the most for any value).

    ``found`` has a row for each document, with the values it holds and, if there are
    any, its words.  ``texts`` has the row_key and text of all documents.
    """
    held = found.select("row_no", F.inline("held"))
    values = held.groupBy("value").agg(F.count("*").alias("value_docs"), F.count_distinct("place").alias("places"))
    # A word can't have more surroundings of a value than the value has.
    values = stored(values.where(F.col("places") >= LEAST_SURROUNDINGS).drop("places"))
    words = found.where("size(held) > 0").select("words", F.inline("held")).join(values, "value")
    pairs = (
        words.select("value", "value_docs", "place", F.explode("words").alias("word"))
        .groupBy("value", "value_docs", "word", "place")
        .agg(F.count("*").alias("docs"))
        .groupBy("value", "value_docs", "word")
        .agg(F.sum("docs").alias("together"), F.count("*").alias("places"))
    )
    pairs = stored(pairs.where(F.col("places") >= LEAST_SURROUNDINGS))
    word_docs = document_counts(texts, pairs.select("word").distinct())
    total = F.broadcast(found.agg(F.count("*").alias("all_docs")))
    share = F.col("together") / F.col("word_docs")
    return (
        pairs.join(word_docs, "word")
        .where(share >= LEAST_SHARE)
        .join(total)
        .select("word", F.log2(share * F.col("all_docs") / F.col("value_docs")).alias("bits"))
        .where(F.col("bits") >= GENERALISE_BITS)
        .groupBy("word")
        .agg(F.max("bits").alias("bits"))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, row_key, spans and terms, each text "kind:start:end".

    ``spans`` are those found by form.  ``terms`` are all disclosing words of the text,
    as structs of span and bits, by start.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
        F.monotonically_increasing_id().alias("row_no"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    found = stored(
        texts.mapInPandas(
            _found,
            "doc_id long, row_key long, row_no long, spans array<string>, "
            "held array<struct<value: string, place: long>>, words array<string>",
        )
    )
    disclosing = stored(disclosing_terms(found, texts))
    flagged = occurrences(texts, disclosing).join(disclosing, "word")
    span = F.concat_ws(":", F.lit(TERM), "start", "end").alias("span")
    # Rows equal in id and text share a key and have equal terms.
    terms = flagged.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("start", span, "bits"))).alias("terms"))
    none = F.array().cast("array<struct<start: bigint, span: string, bits: double>>")
    return found.join(terms, "row_key", "left").select("doc_id", "row_key", "spans", F.coalesce("terms", none).alias("terms"))


def _sanitised(text: str, spans: list[str], terms: list) -> str:
    """The text with values and strong terms replaced, overlapping spans as one."""
    marks = []
    for span in spans:
        kind, start, end = span.split(":")
        marks.append((int(start), int(end), f"[{kind}]"))
    for term in terms:
        _, start, end = term["span"].split(":")
        word = text[int(start) : int(end)]
        general = "[name]" if word[:1].isupper() else "[word]"
        marks.append((int(start), int(end), "" if term["bits"] >= REMOVE_BITS else general))
    parts, done = [], 0
    for start, end, mark in sorted(marks):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with personal data replaced in text (and n_chars, if there, counted anew)."""
    found = find_personal_data(docs).where("size(spans) > 0 or size(terms) > 0")
    # Rows equal in id and text have equal spans, so one of them serves all.
    found = found.groupBy("row_key").agg(F.first("spans").alias("spans"), F.first("terms").alias("terms"))
    rows = docs.select(F.struct("*").alias("doc"), row_key(F.col("doc_id"), F.col("text")).alias("row_key"))

    @F.pandas_udf("string")
    def replaced(text: pd.Series, spans: pd.Series, terms: pd.Series) -> pd.Series:
        rows = zip(text, spans, terms, strict=True)
        return pd.Series([t if s is None or t is None else _sanitised(t, s, m) for t, s, m in rows], dtype=object)

    clean = rows.join(found, "row_key", "left").select(
        "doc", replaced(F.col("doc.text"), F.col("spans"), F.col("terms")).alias("clean_text")
    )
    renewed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return clean.select(*(renewed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))


def find_personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = find_personal_data(read(spark, folder, "documents"))
    kinds = F.transform("spans", lambda span: F.substring_index(span, ":", 1))
    counts = [F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    counts = [(F.size("spans") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(KINDS, counts, strict=True)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.array_join("spans", ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat("spans", F.col("terms.span")), ",").alias("spans"),
    )
