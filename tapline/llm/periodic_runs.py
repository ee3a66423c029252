"""Periodic runs: stretches of a text that repeat the same words again and again.

Squares (a stretch followed at once by its copy) are caught as the words arrive.
Whenever a block of 2, 4, 8, ... words is complete, a catcher is set on it, which
waits for the block to return within the next four block lengths. In a square
whose half is about two to four blocks long, one whole block lies in the first
half and returns in the second, so each square is caught on the level of its
size. From the place of return its two halves are compared backwards and
forwards; squares of the same period that overlap merge into one run.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tapline.llm.common import map_texts

# A run has at least so many words, and at least two periods.
SHORTEST = 12
RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
# Bytes that stand for a word. Only the first is above 127, so a search never begins in
# the middle of a word.
WIDTH = 4


class WordNumbers(dict):
    """Numbers of the distinct words of one text, in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def as_bytes(numbers: np.ndarray) -> bytes:
    """Words as bytes: each number in base 128, the smallest digit first and marked."""
    digits = [(numbers >> 7 * i & 127) << 8 * i for i in range(WIDTH)]
    return (np.bitwise_or.reduce(digits) | 128).astype("<u4").tobytes()


def blocks_to_watch(numbers: np.ndarray) -> list[tuple[int, int, int]]:
    """Complete blocks of 2, 4, 8, ... words of which every word occurs again within
    the next four block lengths: (when the wait for their return ends, size, start).
    No other block can return in that time."""
    n = len(numbers)
    order = np.argsort(numbers, kind="stable")
    wait = np.full(n, n)
    same = numbers[order[1:]] == numbers[order[:-1]]
    wait[order[:-1][same]] = np.diff(order)[same]
    found, size = [], 2
    while 2 * (2 * size - 1) <= max(n, SHORTEST):
        wait = np.maximum(wait[0 : len(wait) // 2 * 2 : 2], wait[1::2])
        at = np.flatnonzero(wait <= 4 * size - 2) * size
        found += [(x + 5 * size, size, x) for x in at.tolist()]
        size *= 2
    return sorted(found)


def reach(same: Callable[[int, int], bool], most: int) -> int:
    """How far two stretches agree, up to ``most`` words; ``same(i, j)`` compares
    their words from i to j. Steps double, then halve."""
    sure, step = 0, 4
    while sure + step <= most and same(sure, sure + step):
        sure += step
        step *= 2
    end = min(sure + step, most)
    while sure < end:
        middle = (sure + end + 1) // 2
        if same(sure, middle):
            sure = middle
        else:
            end = middle - 1
    return sure


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, by start, then period."""
    n = len(words)
    if n < SHORTEST:
        return []
    numbers = np.fromiter(map(WordNumbers().__getitem__, words), np.int64, n)
    watched = blocks_to_watch(numbers)
    if not watched:
        return []
    text = as_bytes(numbers)
    runs: dict[tuple[int, int], int] = {}  # period by start and end
    compared: dict[int, tuple[int, int]] = {}  # by period, the stretch compared last
    # By level, a known run with a period of at most a block. A block inside it returns
    # there after whole periods only, which tells nothing new.
    known = dict.fromkeys({size for _, size, _ in watched}, (0, 0))

    def catch(at: int, size: int) -> None:
        """Look for the return of the block at ``at``, 2 to 4 sizes later."""
        block = text[at * WIDTH : (at + size) * WIDTH]
        after = at + (2 * size - 1 if size > 2 else 1)
        end = (at + 5 * size - 2) * WIDTH
        while True:
            start, stop = known[size]
            if start <= at and at + size <= stop:
                after = max(after, stop - size + 1)
            found = text.find(block, after * WIDTH, end)
            if found < 0:
                return
            again = found // WIDTH
            after, period = again + 1, again - at
            start, stop = compared.get(period, (0, 0))
            if start <= at and again + size <= stop:
                continue
            before = reach(lambda i, j: text[(at - j) * WIDTH : (at - i) * WIDTH] == text[(again - j) * WIDTH : (again - i) * WIDTH], at)
            a, b = at + size, again + size
            behind = reach(lambda i, j: text[(a + i) * WIDTH : (a + j) * WIDTH] == text[(b + i) * WIDTH : (b + j) * WIDTH], n - b)
            start, stop = compared[period] = at - before, b + behind
            if stop - start >= max(SHORTEST, 2 * period):
                runs[start, stop] = min(period, runs.get((start, stop), period))
                for level in known:
                    if level >= period and stop > known[level][1]:
                        known[level] = start, stop

    for _, size, at in watched:
        catch(at, size)
    return sorted((start, stop - start, period) for (start, stop), period in runs.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats: of each run only the first period stays."""
    kept, at = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, stop)
    return kept + words[at:]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id of every row of ``docs`` (doc_id, text) with ``runs`` (start, length
    and period in words, from 0) and ``collapsed``, the text's words without those
    that only repeat a run's first period, joined by one space.

    A run is as long as possible, counts 12 words and two periods at least, and
    has the smallest period that fits. Runs may overlap. Null and empty texts have
    no runs and collapse to empty text. Repeated rows are treated alike, other
    columns ignored. Each text is read whole by one task.
    """

    def work(texts: list[str | None]) -> tuple[list, list]:
        found, left = [], []
        for text in texts:
            words = text.encode().split() if text else []
            runs = find_runs(words)
            found.append([dict(zip(RUN.names, r, strict=True)) for r in runs])
            left.append(b" ".join(without_repeats(words, runs) if runs else words).decode())
        return found, left

    added = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return map_texts(docs, ["doc_id"], lambda: work, added)
