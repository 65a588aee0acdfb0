"""Groups of texts that share a sketch; all texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from drawlake.llm import near_dedup
from drawlake.llm.tables import row_key


def links_of(spark, texts, **options):
    """Links between texts that all share one sketch, by their places in the list."""
    docs = spark.createDataFrame([(i, t, [7]) for i, t in enumerate(texts)], "doc_id long, text string, sketches array<long>")
    sketched = docs.select(
        docs.doc_id.alias("text_key"),
        row_key(docs.doc_id, docs.text).alias("row_key"),
        F.size(F.split("text", " ")).cast("long").alias("n_runs"),
        "sketches",
    )
    return near_dedup.near_links(docs, sketched, near_dedup.SIMILARITY, **options).collect()


def classes(count, links):
    """The set of connected groups of 0..count-1."""
    root = list(range(count))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return {frozenset(i for i in range(count) if root[i] == r) for r in root}


def test_texts_unlike_the_rest_of_their_group_are_linked(spark):
    texts = [" ".join(f"{kind}{i}" for i in range(100)) for kind in "uvw"]
    links = links_of(spark, [texts[i // 2] + " more" * (i % 2) for i in range(6)])
    assert {frozenset(link) for link in links} == {frozenset(pair) for pair in ((0, 1), (2, 3), (4, 5))}


def test_groups_of_many_tiles_lose_no_link(spark):
    """Copies with more and more changed words, and texts that share only a passage, against all pairs."""
    chance = random.Random(5)
    base = [f"b{i}" for i in range(120)]
    texts = []
    for number in range(60):
        words = list(base)
        for place in chance.sample(range(120), number % 6):
            words[place] = f"n{number}p{place}"
        texts.append(" ".join(words))
    texts += [" ".join(base[:40] + [f"o{n // 2}w{i}" for i in range(60)] + ["end"] * (n % 2)) for n in range(40)]
    runs = [r for _, r in near_dedup.labelled_runs(texts)]
    similar = [
        (a, b) for a in range(100) for b in range(a) if near_dedup.alignment_similarity(runs[a], runs[b]) >= near_dedup.SIMILARITY
    ]
    assert classes(100, links_of(spark, texts, tile_texts=4)) == classes(100, similar)
    assert classes(100, links_of(spark, texts)) == classes(100, similar)
