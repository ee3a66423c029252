"""Repeated passages: overlapping windows of three lines.

A line ends at a line break or with a sentence, so passages inside long lines
are found too. Three consecutive lines hash to one window. Windows seen before,
anywhere in the corpus, mark their lines, and the marked lines of overlapping
windows merge into the passage that is removed. The first occurrence always
stays, so every line of the corpus survives somewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import content_key, store

WINDOW = 3
# Where a line ends: after a line break, or after a full stop, exclamation or
# question mark and a space. A single character before the mark ends no line, as
# it is an initial or the number of an item.
ENDS = r"[.!?\n。！？](?:(?<=[\n。！？])|(?<=[^\s.!?]{2}[.!?]) )"
# Put after each end to split there, which is much faster than a look back from every
# character. Texts that hold this character themselves are split the slow way.
MARK = "\x1e"


def split_lines(text: Column) -> Column:
    """The lines of a text with what separates them: joined, they are the text."""
    marked = F.split(F.regexp_replace(text, ENDS, f"$0{MARK}"), MARK)
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, f"(?<={ENDS})")).otherwise(marked)


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window: hashes of its lines, the document, first and last
    line. Blank lines are passed over and white space at the ends ignored."""
    trimmed = F.transform(split_lines(F.col("text")), lambda line, i: F.struct(i.alias("at"), F.trim(line, F.lit(" \n")).alias("line")))
    hashed = F.transform(
        F.filter(trimmed, lambda x: x["line"] != ""),
        lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("h1"), F.hash(x["line"]).alias("h2")),
    )
    # Without a lambda over the lines and with explode_outer(), so that Spark does not
    # copy the splitting of the text into further expressions.
    taken = F.arrays_zip(*(F.slice("lines", i + 1, 1 << 30) for i in range(WINDOW)))
    line = [F.col("w")[str(i)] for i in range(WINDOW)]
    return (
        docs.select("doc_id", "_k1", "_k2", hashed.alias("lines"))
        .select("doc_id", "_k1", "_k2", F.explode_outer(taken).alias("w"))
        .where(line[-1].isNotNull())
        .select(
            "doc_id", "_k1", "_k2",
            F.xxhash64(*(x["h1"] for x in line)).alias("h1"),
            F.hash(*(x["h2"] for x in line)).alias("h2"),
            line[0]["at"].alias("start"),
            line[-1]["at"].alias("end"),
        )
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``removed_lines``.

    A window's first occurrence is the one with the smallest doc_id (null
    first), then the earliest line. Rows equal in doc_id and text count as one
    document and are treated alike. A passage that a document repeats itself stays
    there once. Null texts, empty texts and texts of fewer
    than three lines stay as they are, as do all other columns; a text that
    repeats others throughout becomes empty. ``removed_lines`` holds the numbers,
    from 0, of lines as ``split_lines`` makes them.
    """
    k1, k2 = content_key(F.col("doc_id"), F.col("text"))
    docs = docs.drop("removed_lines").withColumns({"_k1": k1, "_k2": k2})
    windows = store(line_windows(docs), "line-windows")
    place = F.struct("doc_id", "_k1", "_k2", "start")
    first = store(
        windows.groupBy("h1", "h2")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(~F.col("first").eqNullSafe(F.col("last")))
        .drop("last"),
        "repeated-windows",
    )
    # Where a passage repeats within the document that has it first, its windows
    # overlap: the lines of first windows stay there.
    here = place.eqNullSafe(F.col("first"))
    own = (F.col("_k1") == F.col("first._k1")) & (F.col("_k2") == F.col("first._k2"))
    lines = lambda c: F.array_distinct(F.flatten(F.collect_list(F.when(c, F.sequence("start", "end")))))
    removed = (
        windows.join(first, ["h1", "h2"])
        .groupBy("_k1", "_k2")
        .agg(lines(~own).alias("known"), lines(own & ~here).alias("again"), lines(here).alias("first"))
        .select("_k1", "_k2", F.sort_array(F.array_union("known", F.array_except("again", "first"))).alias("removed_lines"))
        .where(F.size("removed_lines") > 0)
    )
    lines = split_lines(F.col("text"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("removed_lines"))
    kept = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "")
    # What separated the last line left from a passage at the end goes with it.
    at_end = F.array_contains("removed_lines", F.size("_lines") - 1)
    kept = F.when(at_end, F.regexp_replace(kept, r"[\n ]\z", "")).otherwise(kept)
    return (
        docs.join(removed, ["_k1", "_k2"], "left")
        .withColumn("_lines", F.when(F.col("removed_lines").isNotNull(), lines))
        .withColumn("text", F.when(F.col("removed_lines").isNotNull(), kept).otherwise(F.col("text")))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
        .drop("_k1", "_k2", "_lines")
    )
