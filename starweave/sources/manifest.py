"""Source manifests: remember which exact input a stored result was built from.

A manifest is a small Parquet table beside the stored results holding, per
source path, the file count, total bytes and latest change time from the
file listing, and the folder of the result.  When the listing still matches, the stored result is current
and can be read instead of rebuilt.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def listing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per source path: files, bytes and latest modification time."""
    frames = []
    for path in paths:
        files = spark.read.format("binaryFile").load(path).select("length", "modificationTime")
        frames.append(files.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                                F.max("modificationTime").cast("string").alias("modified"))
                      .select(F.lit(path).alias("source"), "files", "bytes", "modified"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rows(df: DataFrame) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def seen(spark: SparkSession, paths: list[str]) -> list[tuple]:
    """The sources' listing now."""
    return _rows(listing(spark, paths))


def _stored_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("length")
    count, size = files.agg(F.count("*"), F.sum("length")).first()
    return count, size


def current_folder(spark: SparkSession, out_dir: str, paths: list[str], rules: int,
                   load: Callable[[str], object], force: bool = False) -> str:
    """The folder below ``out_dir`` with the result for these exact sources, loaded first when needed.

    Every load writes a folder of its own, and a small pointer is written last.
    So a stopped load changes nothing that is in use, and results of earlier
    loads can still be read.  The pointer holds the sources' listing from before
    the load, the version of the cleaning ``rules`` and the stored files' number
    and size; if any of them differs now, the result is loaded again.
    """
    pointer, now = f"{out_dir.rstrip('/')}/_current", repr(seen(spark, paths))
    try:
        last = spark.read.parquet(pointer).first()
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        last = None
    if last and not force and (last.sources, last.rules) == (now, rules):
        if _stored_size(spark, last.folder) == (last.files, last.bytes):
            return last.folder
    folder = f"{out_dir.rstrip('/')}/load-{uuid.uuid4().hex}"
    load(folder)
    kind = "folder string, sources string, rules int, files bigint, bytes bigint"
    spark.createDataFrame([(folder, now, rules, *_stored_size(spark, folder))], kind).coalesce(1).write.mode("overwrite").parquet(pointer)
    return folder
