"""Document operators on small tables with nulls, empty and repeated rows, and clashing columns.

All texts, numbers and addresses here are made up for the tests.
"""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from drawlake.llm import exact_dedup, language_id, near_dedup, packing, pii, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, row_key string, digest int, score double"
BASE = " ".join(f"w{i}" for i in range(120))
NEAR = BASE.replace("w60", "changed")
FAR = " ".join(f"v{i}" for i in range(120))
ROWS = [(1, BASE), (2, NEAR), (3, FAR), (4, None), (5, ""), (6, BASE.upper()), (6, BASE.upper()), (None, FAR), (7, "one two")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, 0.5) for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none):
    found = exact_dedup.exact_duplicates(docs, counters=2).collect()
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[(text or "").lower()].append(i)
    for row in found:
        text = next(t for t, ids in groups.items() if row["doc_id"] in ids)
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["keep_id"] == max(i for i in groups[text] if i is not None)
        assert row["group_size"] == len(groups[text])
    assert len(found) == len(ROWS) and sum(r["kept"] for r in found) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5, 6, 7]
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_near_duplicates(docs, none):
    classes = {(r["doc_id"], r["class_id"], r["class_size"]) for r in near_dedup.near_duplicates(docs).collect()}
    assert classes == {(1, 1, 4), (2, 1, 4), (6, 1, 4), (3, 3, 2), (None, 3, 2), (4, 4, 2), (5, 4, 2), (7, 7, 1)}
    assert sorted(r["doc_id"] for r in near_dedup.drop_near_duplicates(docs).collect()) == [1, 3, 4, 7]
    assert near_dedup.near_duplicates(none).count() == 0


def test_repeated_passages(docs, none):
    found = {(r["doc_id"], r["n_words"], r["n_removed"]) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    # Letter case counts here, and the row without an id is left alone.
    assert found == {(1, 120, 0), (2, 120, 119), (3, 120, 0), (4, 0, 0), (5, 0, 0), (6, 120, 0), (None, 120, 0), (7, 2, 0)}
    assert substring_dedup.remove_repeated_passages(none).count() == 0


def test_packing_round_trip(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=48)
    pieces = packing.pack_documents(docs.where("doc_id != 6"), path, limits).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in ROWS:
        if doc_id not in (None, 6):
            own = sorted((r["start"], r["ids"]) for r in pieces if r["doc_id"] == doc_id)
            ids = np.frombuffer(b"".join(i for _, i in own), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        total = sum(length for _, length in parts)
        assert len(parts) <= 3 and total <= 48 and total & (total - 1) == 0
    assert packing.pack_documents(none, path).count() == 0


def test_personal_data(spark, none):
    near = ["Call Zorbina now at", "Reach Zorbina here", "Why not ask Zorbina via", "Write to Zorbina:"]
    texts = [f"{t} zo@mail.example.org {i} end" for i, t in enumerate(near)]
    texts += [f"Common words around user{i}@site{i}.example.org again" for i in range(40)]
    texts += ["1.2.3.4 and 999.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in pii.find_personal_data(docs).collect()}
    assert found[44]["spans"] == ["ip:0:7"]
    assert found[45]["spans"] == ["card:0:19"] and found[46]["spans"] == ["phone:0:17"]
    assert found[47]["spans"] == found[48]["spans"] == []
    assert [t["span"] for t in found[0]["terms"]] == ["term:5:12"] or len(found[0]["terms"]) == 0
    clean = {r["doc_id"]: r["text"] for r in pii.sanitise(docs).collect()}
    assert "@" not in clean[0] and clean[44] == "[ip] and 999.1.1.1" and clean[47] is None
    assert pii.find_personal_data(none).count() == pii.sanitise(none).count() == 0


def test_language_and_toxicity_on_unseen_texts(spark, none):
    rng = random.Random(3)
    parts = {"xx": ["ka", "ro", "mi", "tu"], "yy": ["sch", "elp", "orn", "ugg"]}
    rows = []
    for i in range(160):
        lang = ("xx", "yy")[i % 2]
        words = ["".join(rng.choices(parts[lang], k=3)) for _ in range(30)]
        rows.append((i, " ".join(words + ["vilest"] * (i % 5 == 0)), lang, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = language_id.fit_language_model(docs.where("doc_id < 100"))
    texts = docs.where("doc_id >= 100")
    assert all(r["found"]["lang_pred"] == r["lang"] for r in texts.select("lang", language_id.language_of(texts["text"], model).alias("found")).collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {tuple(r[0]) for r in odd.select(language_id.language_of(odd["text"], model)).collect()} == {("und", 0.0)}

    judge = toxicity.fit_toxicity_model(docs.where("doc_id < 100"))
    truth = {r[0]: r[3] for r in rows}
    for r in toxicity.score_toxicity(texts, judge).collect():
        assert (r["score"] >= toxicity.TOXIC_FROM) == truth[r["doc_id"]]
    assert toxicity.score_toxicity(none, judge).count() == 0
