"""Writing job outputs so that a stopped and restarted run never leaves a
mix of old and new rows, and never writes a finished output twice.

Layout of one output ``name`` under ``root``::

    root/name/run=<run_id>/attempt=<uuid>/   Parquet files of one attempt
    root/name/run=<run_id>/_COMMITTED/       one-row marker naming the attempt

An attempt is written to a fresh folder, then the marker is written; readers
only follow markers.  A rerun with the same ``run_id`` finds the marker and
skips the write.  An attempt that stopped before its marker is simply never
read.  Nothing is ever deleted, so a reader of an older run is never broken.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Published:
    """A committed output: where its rows are and how many there are."""

    name: str
    path: str
    n_rows: int
    skipped: bool


def _run_dir(root: str, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{name}/run={run_id}"


def committed(spark: SparkSession, root: str, name: str, run_id: str) -> Published | None:
    """The committed output of ``name`` for ``run_id``, if any."""
    marker = f"{_run_dir(root, name, run_id)}/_COMMITTED"
    try:
        row = spark.read.parquet(marker).orderBy("path").first()
    except AnalysisException:
        return None
    if row is None:
        return None
    return Published(name, row["path"], row["n_rows"], True)


def publish(df: DataFrame, root: str, name: str, run_id: str, partition_by: list[str] | None = None) -> Published:
    """Write ``df`` as output ``name`` of run ``run_id`` unless already committed."""
    spark = df.sparkSession
    done = committed(spark, root, name, run_id)
    if done is not None:
        return done
    path = f"{_run_dir(root, name, run_id)}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    n_rows = spark.read.parquet(path).count()
    marker = spark.createDataFrame([(path, n_rows)], "path string, n_rows long")
    # a run stopped while it wrote its marker leaves a folder without rows: add to it
    marker.coalesce(1).write.mode("append").parquet(f"{_run_dir(root, name, run_id)}/_COMMITTED")
    return Published(name, path, n_rows, False)


def read_published(spark: SparkSession, published: Published) -> DataFrame:
    return spark.read.parquet(published.path)


def input_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Names, sizes and modification times of the files under ``paths``. File
    contents are not read: only the listing columns are selected."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
            .select("path", "length", F.col("modificationTime").cast("string").alias("mtime")))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A run id derived from the listing of the input files, so rerunning on
    unchanged inputs resumes the same run."""
    listing = input_files(spark, paths).orderBy("path").collect()
    digest = hashlib.sha1()
    for r in listing:
        digest.update(f"{r['path']}|{r['length']}|{r['mtime']}\n".encode())
    return digest.hexdigest()[:16]
