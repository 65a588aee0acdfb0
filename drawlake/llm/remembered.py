"""A bounded table of values worked out once for every distinct word."""

from __future__ import annotations

from collections.abc import Callable

KEPT_WORDS = 500_000


class Remembered(dict):
    """Maps a word to ``work_out(word)``; a full table starts again, which bounds its memory."""

    def __init__(self, work_out: Callable[[str], object], limit: int = KEPT_WORDS):
        self.work_out = work_out
        self.limit = limit

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.work_out(word)
        return value
