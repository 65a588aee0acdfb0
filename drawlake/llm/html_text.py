"""Main text of web pages by a linear-chain conditional random field.

A page is the sequence of its text blocks.  Each block is described by the tags
and class names around it and by its text (length, closing mark, links), and is
labelled main text or not; neighbouring labels depend on each other.  The field is
fitted on labelled pages of common layouts, and the best labelling of a page is
found by the Viterbi algorithm.

Rows: null and empty pages have empty text, as have pages without main text.
Repeated rows give the same text.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.page_blocks import Block, page_blocks
from drawlake.llm.page_layouts import labelled_pages
from drawlake.llm.tables import read

TRAINING_PAGES = 600
STEPS = 300
SHRINKAGE = 0.002


def text_features(block: Block) -> tuple[str, ...]:
    """What a block's own text says about it."""
    words = block.text.count(" ") + 1
    size = "1-3" if words <= 3 else "4-10" if words <= 10 else "11-30" if words <= 30 else "31-"
    return (
        f"words {size}",
        "closed" if block.text[-1] in ".!?\"'”»" else "open",
        "linked" if block.linked else "unlinked",
        "copyright" if "©" in block.text else "no copyright",
    )


@dataclass(frozen=True)
class PageModel:
    """Score of label 1 over label 0 per feature, and scores of label pairs."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def main_text(self, html: str) -> str:
        """The blocks labelled main text, joined by single spaces."""
        blocks = page_blocks(html)
        lean = [sum(self.weights.get(f, 0.0) for f in (*b.context, *text_features(b))) for b in blocks]
        return " ".join(b.text for b, label in zip(blocks, self._labels(lean), strict=True) if label)

    def _labels(self, lean: list[float]) -> list[int]:
        """Viterbi: the labelling with the highest total score."""
        best, back = (0.0, 0.0), []
        for i, value in enumerate(lean):
            came = [int(i and best[1] + self.steps[1][k] > best[0] + self.steps[0][k]) for k in (0, 1)]
            steps = [self.steps[came[k]][k] if i else 0.0 for k in (0, 1)]
            best = (best[came[0]] + steps[0], best[came[1]] + steps[1] + value)
            back.append(came)
        labels, label = [], int(best[1] > best[0])
        for came in reversed(back):
            labels.append(label)
            label = came[label]
        return labels[::-1]


def _labelled_blocks(page: list[tuple[str, int]]) -> tuple[list[Block], list[int]]:
    """The page's blocks, each with the label of the fragment that it comes from."""
    blocks = page_blocks("".join(fragment for fragment, _ in page))
    labels = [label for fragment, label in page for _ in page_blocks(fragment)]
    return blocks, labels


@cache
def fit_page_model(pages: int = TRAINING_PAGES) -> PageModel:
    """Maximum likelihood on labelled pages, by gradient ascent (Adam) with a weight penalty."""
    examples = [_labelled_blocks(page) for page in labelled_pages(pages)]
    examples = [(blocks, labels) for blocks, labels in examples if blocks]
    described = [[{*b.context, *text_features(b)} for b in blocks] for blocks, _ in examples]
    features = sorted({f for page in described for block in page for f in block})
    place = {f: i for i, f in enumerate(features)}
    longest = max(map(len, described))
    held = np.zeros((len(examples), longest, len(features)))
    truth = np.zeros((len(examples), longest), dtype=int)
    real = np.zeros((len(examples), longest), dtype=bool)
    for n, (page, (_, labels)) in enumerate(zip(described, examples, strict=True)):
        truth[n, : len(page)], real[n, : len(page)] = labels, True
        for t, block in enumerate(page):
            held[n, t, [place[f] for f in block]] = 1
    pair_truth = np.zeros((2, 2))
    np.add.at(pair_truth, (truth[:, :-1][real[:, 1:]], truth[:, 1:][real[:, 1:]]), 1)

    values = np.zeros(len(features) + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, pairs = values[:-4], values[-4:].reshape(2, 2)
        scores = np.stack([np.zeros(truth.shape), held @ weights], axis=2)
        # Sums over all labellings, from the left and from the right of each block.
        left, right = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            reached = np.logaddexp(left[:, t - 1, :1] + pairs[0], left[:, t - 1, 1:] + pairs[1])
            left[:, t] = np.where(real[:, t, None], scores[:, t] + reached, left[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = (right + scores)[:, t + 1]
            reached = np.logaddexp(ahead[:, :1] + pairs[:, 0], ahead[:, 1:] + pairs[:, 1])
            right[:, t] = np.where(real[:, t + 1, None], reached, 0.0)
        total = np.logaddexp(*left[:, -1].T)
        main = np.exp(left[:, :, 1] + right[:, :, 1] - total[:, None]) * real
        joint = left[:, :-1, :, None] + pairs + (right + scores)[:, 1:, None, :] - total[:, None, None, None]
        expected = np.exp(np.where(real[:, 1:, None, None], joint, -np.inf)).sum(axis=(0, 1))
        slope = np.concatenate([np.einsum("nt,ntf->f", truth * real - main, held), (pair_truth - expected).ravel()])
        slope = slope / len(examples) - SHRINKAGE * values
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        values += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    pairs = values[-4:].tolist()
    return PageModel(dict(zip(features, values[:-4].tolist(), strict=True)), ((pairs[0], pairs[1]), (pairs[2], pairs[3])))


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """One row per page: page_id, url, its main text, and n_chars, the text's code points."""
    shared = pages.sparkSession.sparkContext.broadcast(model or fit_page_model())

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [shared.value.main_text(html) for html in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=list(map(len, texts)))

    html = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return html.mapInPandas(extracted, "page_id long, url string, text string, n_chars long")


def extract_main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, folder, "pages"))
