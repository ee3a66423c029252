"""Near duplicates by an exact similarity join on word n-grams.

Signatures follow the PartEnum scheme. Texts whose sets of n-grams are similar
enough differ in at most ``k`` members, where ``k`` follows from their size band.
The domain of n-grams is split into more parts than ``k`` differences can all
touch, and each part into halves; a signature stands for the members within a
half. So two similar sets always share one. Sharing a signature only
makes a candidate: links are decided on the sets themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.common import store_result
from tapline.llm.similar_sets import Alike, mixed, similar_texts

# Upper end of a size band over its lower end.
BAND = 1.5
# Fewest and most bits of the sketches by which unlike sets are told apart.
SKETCH = 1 << 10, 1 << 15


def bands(size: int, percent: int) -> range:
    """Bands in which a set of this size may meet one that is as large or larger
    and still similar."""
    return range(int(np.log(size) / np.log(BAND)), int(np.log(100 * size // percent) / np.log(BAND)) + 1)


def signatures(members: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set for all its bands.

    Halves with few members say little, and many unrelated sets share them. The
    set's own size bounds how many parts a similar set can spoil with two
    differences or more. As many parts as are left over, but one, may do without
    such signatures: the last still shows the match. Of two similar sets, the one
    that asks for more members per half decides, since the other keeps those too.
    """
    found = []
    for band in bands(len(members), percent):
        largest = int(np.ceil(BAND ** (band + 1))) - 1
        k = 2 * largest * (100 - percent) // (100 + percent)
        if not k:
            continue  # only equal sets are similar
        parts = k // 2 + 1 + max(1, k // 20)
        partner = min(largest, 100 * len(members) // percent)
        spoiled = (len(members) + partner) * (100 - percent) // (100 + percent) // 2
        own = mixed(members + np.uint64(band))
        half = (own % np.uint64(2 * parts)).astype(np.int64)
        sums = np.zeros(2 * parts, np.uint64)
        np.add.at(sums, half, mixed(own))
        counts = np.bincount(half, minlength=2 * parts)
        fewest = np.sort(counts.reshape(-1, 2).min(axis=1))[parts - spoiled - 1]
        place = np.arange(2 * parts, dtype=np.uint64) + np.uint64(band << 32)
        found.append(mixed(sums + mixed(place))[counts >= fewest])
    return np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)


def sketch(members: np.ndarray) -> np.ndarray:
    """Parities of the number of members per hash bucket. Two sketches never
    differ in more bits than the sets differ in members. Large sets get more
    buckets, since in a few all of them would look alike."""
    fewest, most = SKETCH
    bits = min(most, max(fewest, 1 << len(members).bit_length()))
    counts = np.bincount((mixed(members) >> np.uint64(20)).astype(np.int64) % bits, minlength=bits)
    return np.packbits(counts & 1).view(np.int64)


def alike_by_sketch(percent: int) -> Alike:
    """Rules out sets whose sketches or sizes differ too much for ``percent``."""

    def alike(bits: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count(others ^ bits).sum(axis=1, dtype=np.int64)
        fits = 100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes)
        return fits & ((100 + percent) * apart <= (100 - percent) * (size + sizes))

    return alike


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The similarity class of every row of ``docs`` (doc_id, text): see
    ``similar_texts`` for links, odd rows and the columns returned. No link is
    missed: similar sets always share a signature, and sketches only rule out
    what cannot be similar."""
    return similar_texts(docs, n, percent, lambda members: signatures(members, percent), sketch, alike_by_sketch(percent))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the one with the
    smallest doc_id. Of rows repeated with the same doc_id and text one stays."""
    # Without nulls, so that whole texts are dealt out only once, for the join and the window.
    key = {"_id": F.coalesce("doc_id", F.lit(0)), "_none": F.col("doc_id").isNull()}
    stay = lambda: near_duplicates(docs, n, percent).where("stays").withColumns(key).select(*key, F.col("text_key").alias("_key")).distinct()
    keys = store_result(stay, "texts-that-stay")
    columns = [*key, "_key"]
    joined = docs.withColumns(key | {"_key": F.xxhash64("text")}).join(keys, columns)
    first = F.row_number().over(Window.partitionBy(*columns).orderBy(*columns))
    return joined.withColumn("_first", first).where("_first = 1").select(*docs.columns)
