"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that its predecessor kept and is written before the next
one starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.exact_dedup import drop_exact_duplicates
from drawlake.llm.language_id import language_of, learned_model
from drawlake.llm.near_dedup import drop_near_duplicates
from drawlake.llm.packing import VOCABULARY, pack_documents
from drawlake.llm.pii import sanitise
from drawlake.llm.tables import read
from drawlake.session import ensure_checkpoint_dir

# A text that no language claims by more than the others together is noise.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go. All stay where no language is labelled."""
    model = learned_model(docs)
    if not model.languages:
        return docs
    language = language_of(F.col("text"), model)
    return docs.where(language.getField("score") >= LEAST_LANGUAGE_SCORE)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data and what discloses it replaced."""
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens: one row per piece of a document, with its ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_one_of_similar),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; results lie in the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
