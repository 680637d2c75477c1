"""Published snapshots: small files that say which version of each table readers see.

A snapshot is a JSON object below ``_snapshots``, named by a number that grows.  It appears
whole or not at all, since it is written under another name first.  Readers
follow the highest number, so a writer changes several tables at once by publishing one
file.  One writer at a time may publish; a second one gets an error.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

FOLDER = "_snapshots"


def _located(spark: SparkSession, path: str):
    """A path's Hadoop file system and path object."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _located(spark, path)
    return fs.exists(folder)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, as text."""
    fs, folder = _located(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(folder) or []]


def latest_number(spark: SparkSession, root: str) -> int:
    """The number of the snapshot that readers follow; 0 before the first."""
    names = [path.rsplit("/", 1)[-1] for path in matching(spark, f"{root}/{FOLDER}/*.json")]
    return max((int(name.split(".")[0]) for name in names), default=0)


def read_snapshot(spark: SparkSession, root: str, number: int) -> dict:
    """What a snapshot says about each table; nothing for number 0."""
    if not number:
        return {}
    fs, path = _located(spark, f"{root}/{FOLDER}/{number:012d}.json")
    stream = fs.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_snapshot(spark: SparkSession, root: str, number: int, tables: dict) -> None:
    """Make a snapshot the one that readers follow."""
    fs, path = _located(spark, f"{root}/{FOLDER}/{number:012d}.json")
    _, draft = _located(spark, f"{root}/{FOLDER}/{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(tables, sort_keys=True).encode()))
    out.close()
    if fs.exists(path) or not fs.rename(draft, path):
        raise RuntimeError(f"snapshot {number} of {root} was published by another writer")
