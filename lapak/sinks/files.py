"""File-system helpers for published outputs, through Hadoop's file system API
so they work on any storage Spark can write to.

A published set of files lives in one fixed folder, ``<base>/current``. A run
writes every file into a staging folder of its own. If the content is that of the
current set, nothing is published. Otherwise the staging folder takes the fixed
name and the earlier set is kept as ``<base>/until-<time>``, so a set is replaced
as a whole and a half-written one is never visible.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CURRENT, EARLIER = "current", "until-"
STAGING_PREFIX = "_staging-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds anything but hidden files."""
    return any(name[0] not in "_." for name in list_names(spark, path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a working folder that the calling job made in this run."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly inside a folder; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(p))


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Every file that a path or pattern names, sub-folders included, without hidden ones."""
    fs, p = _fs(spark, pattern)
    found = []
    pending = list(fs.globStatus(p) or [])
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending.extend(s for s in fs.listStatus(status.getPath()) if s.getPath().getName()[0] not in "_.")
        else:
            found.append(str(status.getPath().toString()))
    return sorted(found)


def uri(spark: SparkSession, path: str) -> str:
    """The path as Spark's file metadata writes it."""
    return str(_fs(spark, path)[1].toUri().toString())


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a UTF-8 file; None if it is empty."""
    fs, p = _fs(spark, path)
    java = spark.sparkContext._jvm.java
    reader = java.io.BufferedReader(java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def staging_dir(base: str) -> str:
    """A new staging folder name under ``base`` for one run."""
    return os.path.join(base, f"{STAGING_PREFIX}{uuid.uuid4().hex[:12]}")


def write_once(df: DataFrame, folder: str, name: str) -> None:
    """Write a complete parquet folder ``name``; leave it alone if an earlier attempt wrote it."""
    spark, target = df.sparkSession, os.path.join(folder, name)
    if not exists(spark, target):
        staging = staging_dir(folder)
        df.write.mode("errorifexists").parquet(staging)
        rename(spark, staging, target)


def content(spark: SparkSession, folder: str) -> dict[str, str]:
    """MD5 of each visible file of a folder, read block by block; meant for bounded reports."""
    digests, result = spark.sparkContext._jvm.org.apache.commons.codec.digest.DigestUtils, {}
    for name in list_names(spark, folder):
        fs, path = _fs(spark, os.path.join(folder, name))
        if name[0] not in "_." and fs.getFileStatus(path).isFile():
            stream = fs.open(path)
            try:
                result[name] = digests.md5Hex(stream)
            finally:
                stream.close()
    return result


def publish(spark: SparkSession, staging: str, base: str) -> str:
    """Make a completed staging folder of this run the current set, unless nothing changed; return the set's path."""
    current = current_set(base)
    if exists(spark, current):
        if content(spark, staging) == content(spark, current):
            remove_own(spark, staging)
            return current
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        rename(spark, current, os.path.join(base, f"{EARLIER}{stamp}"))
    rename(spark, staging, current)
    return current


def current_set(base: str) -> str:
    """Where readers find the published files under ``base``, by their fixed names."""
    return os.path.join(base, CURRENT)
