"""Exact top-k search by inner product over integer-weighted vectors.

Candidates are dealt into blocks, each kept as postings: per component, the rows
that have it and their weights.  A query's own non-zero components scatter their
weighted postings into a dense array of scores, one per candidate of the block.
Each block gives its k best rows for every query, and the k best of those are the
result.  Every query meets every block, so the result is exact.

Work is queries times candidates; both sides travel in blocks of bounded size.

Rows: vectors that are null, or hold null or non-finite components, take no part,
nor do rows without an id.  Rows sharing a vec_id count once (the largest vector
stays).  Vectors may differ in length; missing components count as zero.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.llm.tables import read, stored

K = 5
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 512
SCALE = 256
MOST_TASKS = 20_000


def integer_weights(vectors: DataFrame) -> DataFrame:
    """vec_id and weights: floor(256 * x) of each component, for usable vectors."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = vectors.where(F.col("vec_id").isNotNull() & sound)
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(weights).alias("weights"))


def in_blocks(weights: DataFrame, size: int, name: str) -> DataFrame:
    """Rows packed into blocks of about ``size``: the block's number, its ids and vectors."""
    blocks = weights.count() // size + 1
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(name)
    return weights.groupBy(number).agg(F.sort_array(F.collect_list(F.struct("vec_id", "weights"))).alias(f"{name}_rows"))


def _matrix(rows: list) -> tuple[np.ndarray, np.ndarray]:
    ids = np.array([r["vec_id"] for r in rows], dtype=np.int64)
    matrix = np.zeros((len(rows), max(len(r["weights"]) for r in rows)), dtype=np.int64)
    for row, r in zip(matrix, rows, strict=True):
        row[: len(r["weights"])] = r["weights"]
    return ids, matrix


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the earlier position."""
    if len(scores) <= k:
        return np.arange(len(scores))
    lowest = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > lowest)
    return np.concatenate([above, np.flatnonzero(scores == lowest)[: k - len(above)]])


def _searched(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for queries, candidates in zip(batch["query_block_rows"], batch["block_rows"], strict=True):
            ids, matrix = _matrix(candidates)
            postings = []
            for column in matrix.T:
                held = np.flatnonzero(column)
                postings.append((held, column[held]))
            found = []
            for query_id, query in zip(*_matrix(queries), strict=True):
                scores = np.zeros(len(ids), dtype=np.int64)
                for term in np.flatnonzero(query[: len(postings)]):
                    held, weights = postings[term]
                    scores[held] += query[term] * weights
                others = np.flatnonzero(ids != query_id)
                best = others[best_of(scores[others], k)]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores[best]}))
            yield pd.concat(found)


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The k best candidates of every query, itself excepted: query_id, rank, vec_id, score.

    Both tables have vec_id and weights, as ``integer_weights`` makes them.
    """
    blocks = stored(in_blocks(candidates, CANDIDATE_BLOCK, "block"))
    query_blocks = stored(in_blocks(queries, QUERY_BLOCK, "query_block"))
    # Every query block meets every candidate block; each meeting is a unit of work.
    meetings = min(blocks.count() * query_blocks.count(), MOST_TASKS)
    copies = query_blocks.crossJoin(blocks.select("block"))
    pairs = copies.join(blocks, "block").repartition(max(meetings, 1), "block", "query_block")
    found = pairs.mapInPandas(lambda batches: _searched(batches, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def exact_top_k_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest rows of every fiftieth vector among all embeddings."""
    weights = stored(integer_weights(read(spark, folder, "embeddings")))
    return exact_top_k(weights, weights.where("vec_id % 50 = 0"))
