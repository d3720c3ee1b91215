"""Tables and files that are replaced while others read them.

Each replacement is a new version, a sub-folder with a number.  Spark marks a folder as complete with
one last file, and readers take the newest complete version: they see the old one until that moment,
and also after a job that stopped half-way.  Nothing is removed here; old versions go when no reader
needs them, by the storage's own rules.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

COMPLETE = "_SUCCESS"


def _listed(spark: SparkSession, folder: str) -> dict[int, bool]:
    """The versions under ``folder`` and whether each is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    names = [s.getPath().getName() for s in files.listStatus(path)]
    numbers = [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]
    return {n: files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{version_path(folder, n)}/{COMPLETE}")) for n in numbers}


def version_path(folder: str, number: int) -> str:
    return f"{folder}/version={number:08d}"


def next_version(spark: SparkSession, folder: str) -> str:
    """The path of the version to write; a stopped run's number is not used again."""
    return version_path(folder, max(_listed(spark, folder), default=-1) + 1)


def newest_version(spark: SparkSession, folder: str) -> str:
    """The path of the newest complete version."""
    complete = [n for n, done in _listed(spark, folder).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete version under {folder}")
    return version_path(folder, max(complete))
