"""Classes of texts whose sets of word n-grams are similar.

Shared by the joins that find candidates by signatures, whatever these are. Sets
that share a signature lie in one bucket. Within buckets, short sketches tell which
sets may be similar, and what hangs together in this way is a cluster. Links are
then decided on the sets themselves, cluster by cluster. Both steps pass over
what is connected already and report only links that connect something new, so
their output never exceeds their input, however many alike texts there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import discard, store, words_of
from tapline.llm.components import components

# Sketches of a bucket that are compared in one group, and members of the sets of a
# cluster. Larger ones are cut into blocks, and every two blocks meet in a group.
SKETCHES = 20_000
MEMBERS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)

# Signatures of a set, its sketch (64-bit integers), and whether a set may be similar to
# each of several others, by sketches and sizes.
Sign = Callable[[np.ndarray], np.ndarray]
Sketch = Callable[[np.ndarray], np.ndarray]
Alike = Callable[[np.ndarray, int, np.ndarray, np.ndarray], np.ndarray]


class WordHashes(dict):
    """64-bit hashes of words, kept for words met before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of words of a whole text; with
    fewer words the whole sequence is the only one, without words there is none."""
    words = words_of(text)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(h):
        return h
    n = min(n, len(h))
    gram = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        gram = mixed(gram * np.uint64(31) + h[i : len(h) - n + 1 + i])
    return np.unique(gram)


def set_key(members: np.ndarray) -> int:
    """A hash that stands for a whole set."""
    return int(mixed(mixed(members).sum(keepdims=True) + np.uint64(len(members))).view(np.int64)[0]) if len(members) else 0


def sets_of(docs: DataFrame, n: int, sign: Sign) -> DataFrame:
    """doc_id, text_key, n_shingles, node (a hash of the set) and signatures. Of
    equal sets that a task meets, only the first gets signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, met = WordHashes(), {0}

        def signed(node: int, members: np.ndarray) -> np.ndarray:
            if node in met:
                return np.empty(0, np.int64)
            met.add(node)
            return sign(members)

        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                sets = [shingles(t.as_py(), n, hashes) for t in batch.column(2)]
                nodes = [set_key(s) for s in sets]
                found = list(map(signed, nodes, sets))
                ends = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        batch.column(1),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(nodes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found), pa.int64())),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "node", "signatures"],
                )

    schema = "doc_id long, text_key long, n_shingles long, node long, signatures array<long>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, schema)


def members_of(texts: DataFrame, n: int, sketch: Sketch) -> DataFrame:
    """node, its members, their number and their sketch, from text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                sets = [shingles(t.as_py(), n, hashes) for t in whole.column(0).slice(at, 1024)]
                sizes = list(map(len, sets))
                members = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
                arrays = [pa.array([set_key(s) for s in sets], pa.int64()), members, pa.array(sizes, pa.int64()), pa.array(map(sketch, sets), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["node", "members", "size", "sketch"])

    return texts.select("text").mapInArrow(run, "node long, members array<long>, size long, sketch array<long>")


def spanning_links(roots: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever hangs together by ``near(x, others)``, where
    places with equal ``roots`` are connected already."""
    left, reached, links = np.arange(len(roots)), [], []
    while len(left):
        if reached:
            x = reached.pop()
            hits = left[near(x, left)]
            links += [(x, y) for y in hits.tolist()]
            new = np.isin(roots[left], roots[hits])
        else:
            new = roots[left] == roots[left[0]]
        reached += left[new].tolist()
        left = left[~new]
    return links


class SetOverlaps:
    """Which of many sets are similar enough to a given one of them."""

    def __init__(self, members: pa.ListArray, percent: int):
        self.sizes = members.value_lengths().to_numpy()
        self.ends = np.cumsum([0, *self.sizes])
        distinct, self.members = np.unique(members.flatten().to_numpy(), return_inverse=True)
        self.marks = np.zeros(len(distinct), np.int32)
        self.percent = percent
        self.held, self.flat, self.starts = np.arange(len(self.sizes)), self.members, self.ends[:-1]

    def near(self, x: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < len(self.held):  # sets are only ever left out
            keep = np.isin(self.held, others)
            self.flat = self.flat[np.repeat(keep, self.sizes[self.held])]
            self.held = self.held[keep]
            self.starts = np.cumsum([0, *self.sizes[self.held[:-1]]])
        mine = self.members[self.ends[x] : self.ends[x + 1]]
        self.marks[mine] = 1
        both = np.add.reduceat(self.marks[self.flat], self.starts)[np.searchsorted(self.held, others)]
        self.marks[mine] = 0
        return 100 * both >= self.percent * (self.sizes[x] + self.sizes[others] - both)


def links_by_group(rows: DataFrame, near_in: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Links (a, b) between the nodes of each group of ``rows`` (group, node, root
    and what ``near_in`` needs to tell which of a group's rows are near)."""

    def found(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(parts).combine_chunks()
        nodes = group["node"].to_numpy()
        links = spanning_links(group["root"].to_numpy(), near_in(group)) if len(nodes) > 1 else []
        if links:
            a, b = nodes[np.array(links).T]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            group = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(group)], strict=True):
                if held and held[0].column(0)[0].as_py() != group[start]:
                    yield from found(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield from found(held)

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long").distinct()


def dealt(rows: DataFrame, blocks: str, *key: str) -> DataFrame:
    """``rows`` with a ``group`` for every two blocks of a key, each of which holds
    the rows of both."""
    mine = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    placed = rows.withColumn("_mine", mine).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
    return placed.withColumn("group", F.xxhash64(*key, F.least("_mine", "_other"), F.greatest("_mine", "_other")))


def level(sketches: pa.ListArray) -> np.ndarray:
    """Sketches as rows as long as the shortest. Longer ones are that long times a
    power of two, and their parts are put together by exclusive or: parities of
    hash buckets become those of fewer, wider ones."""
    lengths = sketches.value_lengths().to_numpy()
    parts = sketches.flatten().to_numpy().view(np.uint64).reshape(-1, lengths.min())
    return np.bitwise_xor.reduceat(parts, np.cumsum([0, *lengths[:-1]]) // lengths.min(), axis=0)


def possible_links(buckets: DataFrame, members: DataFrame, alike: Alike) -> DataFrame:
    """Links (a, b) that connect all sets of a bucket that may be similar."""

    def near_in(group: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = group["size"].to_numpy()
        bits = level(group["sketch"].chunk(0))
        return lambda x, others: alike(bits[x], sizes[x], bits[others], sizes[others])

    # Alike sets share many signatures. Of buckets with the same sets one is enough.
    sets = buckets.groupBy("signature").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"))
    chosen = sets.groupBy("n", "sum").agg(F.min("signature").alias("signature"))
    rows = buckets.join(chosen.select("signature", F.ceil(F.col("n") / SKETCHES).alias("blocks")), "signature")
    rows = rows.join(members.select("node", "size", "sketch"), "node")
    return links_by_group(dealt(rows, "blocks", "signature").select("group", "node", F.col("node").alias("root"), "size", "sketch"), near_in)


def similar_links(clusters: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each cluster (node, cluster).

    A cluster too large for one task is first cut into blocks. Most of it is then
    connected, and only the rest still has to meet all other blocks.
    """
    near_in = lambda group: SetOverlaps(group["members"].chunk(0), percent).near
    sized = clusters.join(members.select("node", "size"), "node")
    blocks = F.ceil(F.sum("size") / MEMBERS).alias("blocks")
    placed = store(sized.join(sized.groupBy("cluster").agg(blocks), "cluster"), "clusters")
    group = F.xxhash64("cluster", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias("group")
    alone = placed.select(group, "node", F.col("node").alias("root")).join(members.select("node", "members"), "node")
    links = store(links_by_group(alone.select("group", "node", "root", "members"), near_in), "links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    rooted = large.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    weights = rooted.groupBy("cluster", "root").agg(F.sum("size").alias("weight"))
    main = weights.groupBy("cluster").agg(F.max_by("root", "weight").alias("main"), (F.sum("weight") - F.max("weight")).alias("rest"))
    sides = rooted.join(main.where("rest > 0"), "cluster").withColumn("others", F.ceil(F.col("rest") / MEMBERS))
    # Sets outside the largest class meet each other and every block of that class.
    outside = sides.where("root <> main")
    among = dealt(outside, "others", "cluster").select("group", "node", "root")
    meet = lambda a, b: F.xxhash64("cluster", F.lit("main"), a, b).alias("group")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    inside = sides.where("root = main").withColumn("at", all_of("others")).select(meet(own("blocks"), F.col("at")), "node", "root")
    across = outside.withColumn("at", all_of("blocks")).select(meet(F.col("at"), own("others")), "node", "root")
    meeting = among.union(inside).union(across).join(members.select("node", "members"), "node")
    return links.union(links_by_group(meeting.select("group", "node", "root", "members"), near_in))


def similar_texts(docs: DataFrame, n: int, percent: int, sign: Sign, sketch: Sketch, alike: Alike) -> DataFrame:
    """The similarity class of every row of ``docs`` (doc_id, text).

    Two texts are linked when they share a signature and their sets of word
    n-grams (A-Z in lower case) share at least ``percent`` hundredths of their
    union. Null texts and texts without words have no n-grams and no links. Equal
    sets are handled as one, so copies cost nothing and a repeated row joins its
    twin. A class of which no row has a doc_id gets null.

    Returns doc_id, text_key (xxhash64 of the text), n_shingles, component_id
    (smallest doc_id of the class) and stays (whether this is that row).
    """
    rows = store(sets_of(docs, n, sign), "shingle-sets")
    signed = rows.select("node", F.explode("signatures").alias("signature")).repartition(F.col("signature"))
    shared = signed.groupBy("signature").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    buckets = store(signed.join(shared.select("signature").hint("shuffle_hash"), "signature").distinct(), "signature-buckets")
    wanted = rows.join(buckets.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("text_key")).select("text_key")
    texts = docs.select("text").withColumn("text_key", F.xxhash64("text")).dropDuplicates(["text_key"])
    members = store(members_of(texts.join(wanted.hint("shuffle_hash"), "text_key", "left_semi"), n, sketch), "set-members")

    possible = store(possible_links(buckets, members, alike), "possible-links")
    # Signatures take more room than anything else, and links are decided without them.
    sets = store(rows.drop("signatures"), "sets")
    discard(rows, buckets)
    linked = possible.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    clusters = linked.join(components(possible), "node", "left").select("node", F.coalesce("root", "node").alias("cluster"))
    roots = components(similar_links(clusters, members, percent))

    nodes = sets.select("node", "doc_id", "text_key", "n_shingles").join(roots, "node", "left")
    # Without n-grams a row is a class of its own.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    nodes = nodes.withColumn("root", F.coalesce("root", "node"))
    classes = nodes.where("n_shingles > 0").groupBy("root").agg(F.min(row).alias("first"))
    return nodes.join(classes, "root", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (F.col("first").isNull() | (F.col("first") == row)).alias("stays"),
    )
