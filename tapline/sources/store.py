"""Where jobs keep what they write: stored datasets, models, side tables,
streaming checkpoints.

Everything lives under the cluster's shared checkpoint folder, the
``spark.checkpoint.dir`` setting, so any executor can read what another wrote
and a restarted application finds its earlier results. Locations are keyed by
the input folder, so two data sets never share a stored result.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

_LOCAL_FALLBACK: dict[int, str] = {}

# Layout version of stored results; bumped whenever a stored table or model
# changes meaning, so a newer library never reuses an older result.
STORE_VERSION = "v3"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh temporary folder is made and registered as the checkpoint folder
    of this context. On a cluster an absent setting is an error: a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="tapline-")
        sc.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = sc.getCheckpointDir() or folder
    return _LOCAL_FALLBACK[key].rstrip("/")


def data_key(data_dir: str) -> str:
    """Short stable key of an input folder: its last name plus a digest."""
    norm = os.path.normpath(data_dir.rstrip("/"))
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(norm)}-{digest}"


def job_folder(spark: SparkSession, data_dir: str, *parts: str, root: str | None = None) -> str:
    """Stable location for a result derived from ``data_dir``."""
    base = (root or shared_folder(spark)).rstrip("/")
    return "/".join([base, "tapline", STORE_VERSION, data_key(data_dir), *parts])


def fresh_folder(spark: SparkSession, data_dir: str, *parts: str, root: str | None = None) -> str:
    """A new, never used location under :func:`job_folder` (one per call)."""
    return job_folder(spark, data_dir, *parts, uuid.uuid4().hex, root=root)


def input_version(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """Digest of the files behind the given tables: path, size and time of change.
    Only the files' entries are read, not their content."""
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.select("path", "length", F.unix_micros("modificationTime")).collect()
    return hashlib.sha1(repr(sorted(map(tuple, found))).encode("utf-8")).hexdigest()[:12]


def finished_result(spark: SparkSession, base: str, marker: str) -> str | None:
    """The latest finished try under ``base``: a numbered folder in which
    ``marker``, the table written last, is complete."""
    found = None
    for n in count():
        if not exists(spark, f"{base}/try-{n}"):
            return found
        if is_complete(spark, f"{base}/try-{n}/{marker}"):
            found = f"{base}/try-{n}"
    return found


def next_result(spark: SparkSession, base: str) -> str:
    """Folder for the next try under ``base``. What an interrupted write has left
    stays where it is and is never read."""
    return next(f"{base}/try-{n}" for n in count() if not exists(spark, f"{base}/try-{n}"))


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a finished write exists at ``path`` (its commit marker is there)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a location that must not exist yet and return
    the stored copy: later stages read the file, not the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a table that the same run has written and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
