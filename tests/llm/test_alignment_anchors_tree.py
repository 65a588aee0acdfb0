"""Token alignment, syncmer fingerprints and the conversation tree beside plain versions of the same.

All texts and conversations here are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from drawlake.llm import conversation_tree, syncmers, token_alignment

rng = random.Random(7)
WORDS = ["".join(rng.choices("abcdefgéß ß漢", k=rng.randint(1, 9))) for _ in range(300)]
LONG = " ".join(rng.choices(WORDS, k=20_000))
TEXTS = [
    None, "", "a", " ", "  two  spaces\t\n", "▁ is not a space", "<|endoftext|> and </s> are text", "漢字 ½ ﬁ 👍🏽", "a" * 5000,
    LONG, " ".join(rng.choices(WORDS, k=300)), " ".join(rng.choices(WORDS, k=300)), "a", "the same words", "the same words",
]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, home string, guest int, pair string, links int"
    rows = [(i, text, "x", 1, "y", 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, schema).repartition(3)


def _ends(sizes):
    total, found = 0, {}
    for at, size in enumerate(sizes):
        total += size
        found[total] = at
    return found


def test_token_alignment(docs):
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    paths = [os.path.join(folder, name) for name in (token_alignment.BYTE_RANKS, token_alignment.PIECES)]
    b_side = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    known = token_alignment.Vocabularies.open(*paths)
    expected, links = {}, Counter()
    for i, text in enumerate(TEXTS):
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        bytes_a, bytes_b = ([tokens[t].as_py() for t in ids] for tokens, ids in ((known.tokens_a, a), (known.tokens_b, b)))
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            expected[i] = ([], [], [], [])
            continue
        ends_a, ends_b = _ends(map(len, bytes_a)), _ends(map(len, bytes_b))
        pairs, groups, at_a, at_b = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            to_a, to_b = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, a[at_a:to_a])) + "|" + ",".join(map(str, b[at_b:to_b])))
            pairs.append((a[to_a - 1], b[to_b - 1]))
            at_a, at_b = to_a, to_b
        links.update(pairs)
        expected[i] = (a, b, groups, pairs)
    highest = defaultdict(int)
    for (_, second), times in links.items():
        highest[second] = max(highest[second], times)
    aligned = token_alignment.align_tokens(docs, *paths)
    counts = token_alignment.pair_counts(aligned, known.size_b)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.score_links(aligned, counts).collect()}
    assert found == {
        i: (
            len(a), len(b), len(groups), len(pairs), sum(links[p] == highest[p[1]] for p in pairs), sum(links[p] for p in pairs),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for i, (a, b, groups, pairs) in expected.items()
    }
    assert found[5][0] == 0 < found[6][0]
    nothing = token_alignment.align_tokens(docs.limit(0), *paths)
    assert token_alignment.score_links(nothing, token_alignment.pair_counts(nothing, known.size_b)).count() == 0


def test_fingerprints_beside_the_next_document(docs, spark):
    found = {r["doc_id"]: r for r in syncmers.compare_with_next(docs).collect()}
    texts = [text or "" for text in TEXTS]
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        half = len(text) // 2
        changed = text[: len(text) - half] + following[:half]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (found[i]["fingerprint"] == found[(i + 1) % len(texts)]["fingerprint"]) == (text == following)
    # Half of the anchors stay; the next text is too short to replace the others, so about 2 * 0.5 / (1 + 0.5).
    assert abs(found[9]["near_edited"] - 2 / 3) < 0.05
    assert 0.3 < found[10]["near_edited"] < 0.7 and found[10]["near_next"] < 0.1 and found[13]["near_next"] == 1
    odd = spark.createDataFrame([(None, "b"), (None, "c"), (1, "e"), (1, "d")], "doc_id long, text string")
    assert sorted(r["n_chars"] for r in syncmers.compare_with_next(odd).collect()) == [1] * 4
    assert syncmers.compare_with_next(docs.limit(0)).count() == 0


def test_anchors_depend_on_their_own_bytes_alone():
    data = LONG.encode()
    whole = syncmers.anchors([data])[0].tolist()
    cut = syncmers.anchors([b"", data[5000:9000], b"short"])
    part = cut[1].tolist()
    assert len(cut[0]) == 0 and len(cut[2]) == 1
    assert part and any(whole[i : i + len(part)] == part for i in range(len(whole)))
    assert 0.7 < len(whole) * 32 / len(data) < 1.3


def _tree(rows):
    """The same tree from rebuilt texts."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members, below = defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        shared = zlib.crc32(str(c).encode()) % 4
        rebuilt = turns.get(c - c % 20, [])[:shared] + own[shared:]
        for depth in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:depth])].append((c, len(rebuilt)))
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    children = Counter(node[:-1] for node in members if node)
    result = set()
    for node, own in members.items():
        ends = ",".join(str(c) for c, length in sorted(own) if length == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below[node] if n)
        result.add((
            min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own), children[node],
            sum(not children[n] for n in below[node]), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return result


def test_conversation_tree(spark):
    rows = []
    for c in [*range(60), 100, 101, 107, 119]:  # base 100 is short; no base 80
        for turn in range(rng.randint(1, 6) if c != 100 else 1):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["hi", "go on", "yes or no", None])))
    rows += [(85, None, None, "first of all"), (85, 1, "user", ""), (3, None, "user", "hi")]
    rows += [(200, turn, "user", "again and again") for turn in range(300)]
    rows += [(c, turn, "user", "hello there") for c in range(300, 420) for turn in range(4)]
    schema = "conv_id long, turn long, role string, text string, depth string, key1 int"
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], schema).repartition(4)
    found = conversation_tree.conversation_tree(table)
    assert {tuple(r) for r in found.collect()} == _tree(rows)
    assert conversation_tree.conversation_tree(table.limit(0)).count() == 0
