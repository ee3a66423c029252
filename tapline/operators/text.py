"""TF-IDF over free-text comments, as long (document, term, weight) tables.

The vocabulary and document frequencies are learned from training documents
only. Weights for any document use that vocabulary: unseen terms are dropped
before the row is scaled to unit Euclidean norm, so a document without a
known term has no rows. Tokenising, counting and weighting are built-in
expressions; the only wide step per document is a window over its own terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.columns import tokens


def fit_idf(train_docs: DataFrame, text_col: str) -> DataFrame:
    """(term, df, idf) over training documents, one row per document (repeats
    counted): idf = ln((1 + N) / (1 + df)) + 1."""
    per_doc = train_docs.select(F.explode(F.array_distinct(tokens(F.col(text_col)))).alias("term"))
    dfs = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = train_docs.count()
    idf = F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return dfs.select("term", "df", idf.alias("idf"))


def tfidf(docs: DataFrame, doc_keys: Sequence[str], text_col: str, idf: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(doc keys, kept columns, term, weight) for every vocabulary term of each
    document; weights of a document have unit Euclidean norm.

    ``doc_keys`` must identify a document's text; exact copies of a document
    should be removed beforehand (they would double its counts).
    """
    keys = list(doc_keys)
    cols = [*keys, *keep]
    exploded = docs.select(*cols, F.explode(tokens(F.col(text_col))).alias("term"))
    counts = exploded.groupBy(*cols, "term").agg(F.count(F.lit(1)).alias("count"))
    raw = counts.join(idf.select("term", "idf"), "term").select(*cols, "term", (F.col("count") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys)))
    return raw.select(*cols, "term", (F.col("raw") / norm).alias("weight"))
