"""Game rules: how many whites are drawn, and the sizes of both pools."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """A k-of-n game with one bonus number drawn from a second pool."""

    picks: int = 5
    white_pool: int = 69
    bonus_pool: int = 26

    def pattern_weight(self, white_matches: int, bonus_hit: bool) -> int:
        """Number of draws (out of ``combinations``) giving this match pattern."""
        k, n, b = self.picks, self.white_pool, self.bonus_pool
        ways_white = math.comb(k, white_matches) * math.comb(n - k, k - white_matches)
        return ways_white * (1 if bonus_hit else b - 1)

    @property
    def combinations(self) -> int:
        """All equally likely outcomes of one draw."""
        return math.comb(self.white_pool, self.picks) * self.bonus_pool

    def patterns(self) -> list[tuple[int, str, int]]:
        """Every (white_matches, pb_match, weight), best pattern first."""
        rows = []
        for w in range(self.picks, -1, -1):
            for hit in (True, False):
                rows.append((w, "PB" if hit else "No PB", self.pattern_weight(w, hit)))
        return rows


DEFAULT_RULES = Rules()

# Labels of a bonus-number match, as shown in match-pattern tables.
PB_LABEL = "PB"
NO_PB_LABEL = "No PB"
