"""Page text, exact search and sampled segmentations, against plain versions.

The pages, vectors and texts are made up for the tests.
"""

import math
import os

import numpy as np

from drawlake.llm import exact_topk, html_text, piece_sampling
from drawlake.llm.page_layouts import labelled_pages


def test_main_text_of_unseen_layouts():
    model, right = html_text.fit_page_model(), 0
    for page in labelled_pages(100, seed=99):
        blocks, labels = html_text._labelled_blocks(page)
        wanted = " ".join(b.text for b, label in zip(blocks, labels, strict=True) if label)
        right += model.main_text("".join(fragment for fragment, _ in page)) == wanted
    assert right >= 95


def test_main_text_of_odd_pages(spark):
    page = "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three.<script>x<y</script></article><footer>&copy; me"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((r["page_id"], r["text"], r["n_chars"]) for r in html_text.extract_main_text(pages).collect())
    assert found == [(1, "A & B One two three.", 20)] * 2 + [(2, "", 0), (3, "", 0)]


def test_exact_search(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "CANDIDATE_BLOCK", 20)
    monkeypatch.setattr(exact_topk, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(1)
    vectors = {i: np.round(rng.normal(size=4), 1).tolist() for i in range(90)}  # rounded, so scores tie
    rows = [*vectors.items(), (0, vectors[0]), (200, None), (201, [1.0, None]), (202, [math.nan]), (203, [math.inf]), (None, [1.0])]
    weights = exact_topk.integer_weights(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = exact_topk.exact_top_k(weights, weights.where("vec_id % 10 = 0")).collect()
    whole = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    wanted = []
    for query in range(0, 90, 10):
        best = sorted((-int(whole[i] @ whole[query]), i) for i in whole if i != query)[:5]
        wanted += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == wanted
    assert exact_topk.exact_top_k(weights.limit(0), weights.limit(0)).count() == 0


def test_sampled_segmentations_are_distinct_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.VOCABULARY)
    texts = ["the  cat\n sat", "x", "", None, "日本 \t", "the  cat\n sat"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    sampled = piece_sampling.sample_pieces(docs, path, samples=3)
    rows = piece_sampling.decode_pieces(sampled, path).collect()
    assert all(r["text"] == (texts[r["doc_id"]] or "") for r in rows)
    assert len({(r["doc_id"], r["ids"]) for r in rows}) == len(rows)
    assert {r["doc_id"]: r["sample"] for r in rows if r["sample"] == 0}.keys() == set(range(6))
    assert sorted(map(tuple, sampled.collect()), key=str) == sorted(map(tuple, sampled.repartition(1).collect()), key=str)


def test_all_segmentations_of_short_texts_have_probability_one(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.VOCABULARY)
    docs = spark.createDataFrame([(0, "cat"), (1, "a bé"), (2, "x日\U0001f9ff")], "doc_id long, text string")
    rows = piece_sampling.sample_pieces(docs, path, samples=500).collect()
    known = {p for p in map(piece_sampling.Vocabulary(path).model.id_to_piece, range(259, 32000))}

    def ways(text):
        """How many ways cut a text of known characters into pieces that do not cross a space."""
        return 1 if not text else sum(ways(text[n:]) for n in range(1, len(text) + 1) if text[:n] in known)

    for doc_id, text in enumerate(["▁cat", "▁a▁bé", None]):
        own = [r for r in rows if r["doc_id"] == doc_id]
        assert math.isclose(sum(math.exp(r["log_prob"]) for r in own), 1.0, rel_tol=1e-6)
        assert text is None or len(own) == math.prod(ways("▁" + word) for word in text.split("▁")[1:])
