"""Ids of words that are forgotten and met again; the texts are made up for the test."""

import os

from tokenizers import Tokenizer

from drawlake.llm import token_ids
from drawlake.llm.packing import VOCABULARY


def test_ids_stay_right_while_the_table_of_words_is_renewed(monkeypatch):
    monkeypatch.setattr(token_ids, "KEPT_WORDS", 12)
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoder, tokenizer = token_ids.TokenIds(path), Tokenizer.from_file(path)
    for number in range(20):
        text = f"the Same words again, and new{number} ones{number // 3} Straße"
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text, ""]) == [b"".join(i.to_bytes(4, "little") for i in ids), b""]
        assert len(encoder.known) + len(encoder.earlier) <= 24
