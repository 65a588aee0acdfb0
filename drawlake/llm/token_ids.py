"""Token ids of whole texts for byte-pair vocabularies that mark word ends.

Such vocabularies never join characters across white space, so the ids of a text
are those of its words in order, and each word is encoded once and remembered.
New words are cut by the tokenizer file's own split pattern and merged many at a
time by a library that merges byte ranks, several times faster than the tokenizer
itself.  Words whose normal form needs more than lower case, or that hold a
special token, go through the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np

WORD_END = "</w>"
KEPT_WORDS = 600_000
# Control characters that str.split takes for white space and the tokenizer does not.
UNSPLIT = re.compile("[\x1c-\x1f]").search


class TokenIds:
    """Opens one tokenizer file; ``encode`` gives texts' ids as packed unsigned 32-bit numbers."""

    opened: dict[str, TokenIds] = {}

    @classmethod
    def open(cls, path: str) -> TokenIds:
        """The file's encoder, read once in each process."""
        if path not in cls.opened:
            cls.opened[path] = cls(path)
        return cls.opened[path]

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.cut = regex.compile(pattern).sub
        special = [re.escape(token["content"]) for token in settings["added_tokens"]]
        # Characters whose lower case depends on their place or is two characters.
        self.unusual = re.compile("|".join([*special, "[Σİ]"]), re.IGNORECASE).search

        # The file writes each byte as a printable character: bytes that print stand
        # for themselves, the others follow in order from U+0100.
        plain = [ord(c) for c in ByteLevel.alphabet() if ord(c) < 256]
        symbols = {chr(b): b for b in plain}
        symbols |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {}
        for piece, number in settings["model"]["vocab"].items():
            body = piece.removesuffix(WORD_END)
            if piece not in (token["content"] for token in settings["added_tokens"]):
                # A line break, which no piece of text holds, stands for the word's end.
                ranks[bytes(symbols[c] for c in body) + b"\n" * (body != piece)] = number
        self.between = ranks[b"\n"]  # a line break alone separates words
        # Words in recent use; a full table becomes the earlier one, which bounds their memory.
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n|\n", mergeable_ranks=ranks, special_tokens={})

    def _exact(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, new: set[str]) -> None:
        """Encode new words."""
        words = "\n".join(new)
        if self.unusual(words) or not unicodedata.is_normalized("NFC", words):
            odd = {w for w in new if self.unusual(w) or not unicodedata.is_normalized("NFC", w)}
            self.known.update((word, self._exact(word)) for word in odd)
            new = new - odd
            words = "\n".join(new)
        if new:
            ids = self.merges.encode_to_numpy(self.cut(r"\g<0>\n", words.lower()) + "\n").astype("<u4")
            ends = np.flatnonzero(ids == self.between) * 4
            packed = ids.tobytes()
            slices = map(slice, [0, *(ends[:-1] + 4).tolist()], ends.tolist())
            self.known.update(zip(new, map(packed.__getitem__, slices), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, packed little-endian."""
        split = [[] if UNSPLIT(text) else text.split() for text in texts]
        words = set().union(*split)
        new = words.difference(self.known)
        if 2 * (len(self.known) + len(new)) > KEPT_WORDS:
            self.earlier, self.known, new = self.known, {}, words
        again = new & self.earlier.keys()
        self.known.update((word, self.earlier[word]) for word in again)
        self._learn(new - again)
        ids = self.known.__getitem__
        return [
            self._exact(text) if UNSPLIT(text) else b"".join(map(ids, own))
            for text, own in zip(texts, split, strict=True)
        ]
