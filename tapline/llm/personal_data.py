"""Personal data in whole texts, by rules and by bootstrapped contexts.

Rules find e-mail addresses, IP addresses, card and phone numbers. These are the
seeds. The words right before them are lexical patterns; patterns and what they
introduce form a graph, on which Spark scores both in turn: a pattern is as good
as the share of its occurrences that introduce identifiers, and an unknown string
is as good as the patterns that introduce it. Strings introduced by patterns of
high confidence are reported as further identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.llm.common import bucket_sums, map_texts, store, words_of

KINDS = ["email", "ip", "card", "phone", "id"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number that could begin inside a longer run of digits begins at its start.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
# Tokens end at white space and at what separates values in lists, queries and JSON.
TOKEN_END = re.compile(r"""[\s,;&"']""")
TOKEN_START = regex.compile(r"""(?r)[\s,;&"']""")  # searches backwards
WORD_BEFORE = regex.compile(r"(?r)\S+")
CUE = re.compile(r"(.*[=:#])(.+)", re.DOTALL)
EDGES = "\"'`.,;:!?()[]{}<>|*#$%&"
BUCKETS = 1 << 18


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_identifiers(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of what the rules find, kind by kind; every search goes
    over the text once, whatever it holds."""
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done, "email"
    for m in ADDRESS.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m.group().split("."))):
            yield *m.span(), "ip"
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield *m.span(), "card"
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            yield *m.span(), "phone"


def word_before(text: str, first: int, start: int) -> str:
    """The last word in lower case between ``first`` and ``start``."""
    found = WORD_BEFORE.search(text, first, start)
    return found.group().lower() if found else ""


def introduced(text: str, spans: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str, str, bool]]:
    """(start, end, cue, string, known) of strings that may be identifiers: the
    rules' finds, and other tokens with three digits or more. The cue is what
    stands before ``=``, ``:`` or ``#`` in the same token, or else the word before."""
    covered, last = sorted(spans), 0
    for start, end, _ in covered:
        yield start, end, word_before(text, last, start), text[start:end], True
        last = start
    at, done, last = 0, 0, 0
    for m in DIGITS.finditer(text):
        if m.start() < done:
            continue
        border = TOKEN_START.search(text, done, m.start())
        before, start = last, border.end() if border else done
        stop = TOKEN_END.search(text, m.end())
        done, last = stop.start() if stop else len(text), start
        token = text[start:done]
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        if sum(map(str.isdigit, token)) < 3 or at < len(covered) and covered[at][0] < done:
            continue
        inner = CUE.fullmatch(token.rstrip(EDGES))
        if inner:
            cue, first = inner[1].lower(), start + inner.start(2)
        else:
            cue, first = word_before(text, before, start), start
        raw = text[first:done]
        string = raw.strip(EDGES)
        if len(string) >= 5:
            first += len(raw) - len(raw.lstrip(EDGES))
            yield first, first + len(string), cue, string, False


def extract(docs: DataFrame) -> DataFrame:
    """doc_id, row, the rules' spans, and the strings that may be identifiers."""

    def make():
        def work(texts):
            spans, strings = [], []
            for text in texts:
                found = list(find_identifiers(text)) if text else []
                spans.append([{"start": s, "order": KINDS.index(k), "end": e} for s, e, k in found])
                fields = ("start", "end", "cue", "string", "known")
                strings.append([dict(zip(fields, x, strict=True)) for x in introduced(text, found)] if text else [])
            return spans, strings

        return work

    span = T._parse_datatype_string("array<struct<start:long,order:int,end:long>>")
    string = T._parse_datatype_string("array<struct<start:long,end:long,cue:string,string:string,known:boolean>>")
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    return map_texts(numbered, ["doc_id", "row"], make, T.StructType().add("spans", span).add("strings", string))


def word_frequencies(docs: DataFrame) -> DataFrame:
    """How often the words of each hash bucket occur in all texts. Words that
    share a bucket count together, which can only make a pattern look worse."""

    def make():
        counts, buckets = np.zeros(BUCKETS, np.int64), {}

        def add(batch):
            found = []
            for text in batch.column(0):
                for word in words_of(text.as_py()):
                    if (b := buckets.get(word)) is None:
                        if len(buckets) >= 500_000:
                            buckets.clear()
                        b = buckets[word] = crc32(word) % BUCKETS
                    found.append(b)
            counts[:] += np.bincount(np.array(found, np.int64), minlength=BUCKETS)

        return add, lambda: counts

    return bucket_sums(docs.select("text"), make)


def trusted_cues(strings: DataFrame, frequencies: DataFrame, rounds: int, seeds: int, confidence: float) -> DataFrame:
    """Cues that introduce identifiers in at least ``confidence`` of their
    occurrences and precede at least ``seeds`` different known ones."""
    edges = store(strings.groupBy("cue", "string").agg(F.max("known").alias("known"), F.count("*").alias("n")), "pattern-graph")
    cues = edges.groupBy("cue").agg(F.count_if("known").alias("seeds"), F.sum("n").alias("seen")).where(F.col("seeds") >= seeds)
    bucket = (F.crc32(F.col("cue").cast("binary")) % BUCKETS).cast("int").alias("bucket")
    cues = cues.select("*", bucket).join(frequencies, "bucket", "left")
    cues = store(cues.select("cue", F.greatest("seen", F.coalesce("total", F.lit(0))).alias("occurs")), "patterns")
    edges = edges.join(cues, "cue").withColumn("score", F.when(F.col("known"), 1.0).otherwise(0.0))
    for _ in range(rounds):
        trust = edges.groupBy("cue").agg((F.sum(F.col("score") * F.col("n")) / F.max("occurs")).alias("trust"))
        edges = edges.drop("score", "trust").join(trust, "cue")
        doubt = edges.groupBy("string").agg(F.exp(F.sum(F.log(1 - F.least("trust", F.lit(0.999))))).alias("doubt"))
        score = F.when(F.col("known"), 1.0).otherwise(1 - F.col("doubt"))
        edges = store(edges.join(doubt, "string").withColumn("score", score).drop("doubt"), "pattern-graph")
    return edges.where(F.col("trust") >= confidence).select("cue").distinct()


def find_personal_data(docs: DataFrame, rounds: int = 2, seeds: int = 5, confidence: float = 0.5) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (doc_id, text).

    Returns doc_id, base_spans (the rules') and spans (these and the discovered
    ones): arrays of start, order (place in ``KINDS``) and end in code points,
    end exclusive, by start and then kind. Null and empty texts have none;
    repeated rows are treated alike; other columns are ignored.
    """
    found = store(extract(docs), "identifiers")
    strings = found.select("row", F.explode("strings").alias("s")).select("row", "s.*")
    cues = trusted_cues(strings, word_frequencies(docs), rounds, seeds, confidence)
    new = strings.where(~F.col("known")).join(cues, "cue").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(KINDS.index("id")).alias("order"), "end")).alias("more")
    )
    none = F.array().cast("array<struct<start:long,order:int,end:long>>")
    return found.join(new, "row", "left").select(
        "doc_id", F.array_sort("spans").alias("base_spans"), F.array_sort(F.concat("spans", F.coalesce("more", none))).alias("spans")
    )
