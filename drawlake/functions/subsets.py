"""Subsets of small number sets, as integer keys.

A sorted set of at most k numbers from 1..n is encoded as the base-(n+1)
number of its elements.  No element is 0, so the key is unique across subset
sizes, a key below ``(n + 1) ** s`` has at most s elements, and the empty set
is 0.  Keys are plain element access and arithmetic, which whole-stage code
generation compiles (no per-row lambda functions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def subset_key(subset: Column, base: int, size: int) -> Column:
    """The integer key of a sorted set of exactly ``size`` numbers held in an array column."""
    key = F.lit(0).cast("long")
    for i in range(size):
        key = key * F.lit(base) + F.get(subset, i).cast("long")
    return key


def subset_keys(sorted_set: Column, base: int, max_size: int) -> Column:
    """The keys of all subsets of a sorted set of at most ``max_size`` numbers, the empty one included."""
    keys = [F.lit(0).cast("long")]
    for i in range(max_size):
        # Past the set's end the element, and with it every key built on it, is NULL.
        element = F.get(sorted_set, i).cast("long")
        keys += [key * F.lit(base) + element for key in keys]
    return F.array_compact(F.array(*keys))
