"""Near duplicates by circulant MinHash.

A first permutation scatters the n-grams of a text over a circle of places. A
second one gives each place a rank. Turning the circle by one place after the
other gives all coordinates of the signature: each is the smallest rank that the
text's places then have. So two permutations do for hundreds of coordinates, and
those of an n-gram lie side by side in memory. Texts that agree in a band of
coordinates are compared on their full sets.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from tapline.llm.similar_sets import mixed, similar_texts

PLACES = 1 << 20
# Texts with a similarity of 0.85 agree in no band with a probability of 2e-8, unrelated
# ones with 0.2 agree in one with 1e-4.
BANDS, ROWS = 56, 8
LENGTH = BANDS * ROWS
SEED = 7


@cache
def turned_ranks() -> np.ndarray:
    """For each place, its ranks at every turn of the circle."""
    ranks = np.random.default_rng(SEED).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: LENGTH - 1]]), LENGTH)


def signature(members: np.ndarray) -> np.ndarray:
    """The coordinates of a set of n-grams, given as 64-bit hashes."""
    places = (mixed(members * np.uint64(2 * SEED + 1)) >> np.uint64(44)).astype(np.int64)
    least = np.full(LENGTH, PLACES, np.uint32)
    for at in range(0, len(places), 500):
        np.minimum(least, turned_ranks()[places[at : at + 500]].min(axis=0), out=least)
    return least


def bands(members: np.ndarray) -> np.ndarray:
    """A hash for each band of the signature."""
    rows = signature(members).astype(np.uint64).reshape(BANDS, ROWS)
    found = np.arange(BANDS, dtype=np.uint64)
    for row in rows.T:
        found = mixed(found * np.uint64(31) + row)
    return found.view(np.int64)


def low_bits(members: np.ndarray) -> np.ndarray:
    """The last bit of each coordinate."""
    return np.packbits((signature(members) & 1).astype(np.uint8)).view(np.int64)


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The class of near duplicates of every row of ``docs`` (doc_id, text): see
    ``similar_texts`` for links, odd rows and the columns returned.

    Pairs that agree in a band but differ in so many last bits that a similarity
    of ``percent`` is out of the question (six standard deviations) are not
    compared in full.
    """
    agree = (1 + percent / 100) / 2
    most = LENGTH * (1 - agree) + 6 * np.sqrt(LENGTH * agree * (1 - agree))

    def alike(bits: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count(others ^ bits).sum(axis=1, dtype=np.int64)
        return (apart <= most) & (100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes))

    return similar_texts(docs, n, percent, bands, low_bits, alike)
