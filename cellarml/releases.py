"""Saved models and tables that are replaced in one step.

Each version is written in full to a folder of its own below the place that
readers know. Only then a small marker file makes it the current one. If a job
stops while writing, readers keep the version before. Nothing is deleted:
versions that are no longer current are for the operator of the storage to expire.
"""

from __future__ import annotations

import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame

VERSIONS, MARKERS = "versions", "released"


def _names(place: str) -> list[str]:
    """Names in a folder, none if it doesn't exist; works on every storage that Spark reaches."""
    files, path = _storage(place)
    return sorted(entry.getPath().getName() for entry in files.listStatus(path)) if files.exists(path) else []


def _storage(place: str):
    sc = SparkContext.getOrCreate()
    path = sc._jvm.org.apache.hadoop.fs.Path(place)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def new_version(place: str) -> str:
    """A fresh folder for the next version of ``place``."""
    return f"{place.rstrip('/')}/{VERSIONS}/{uuid.uuid4().hex}"


def release(place: str, version: str) -> None:
    """Make a completely written version the current one."""
    place = place.rstrip("/")
    markers = _names(f"{place}/{MARKERS}")
    number = int(markers[-1].split("-")[0]) + 1 if markers else 1
    files, path = _storage(f"{place}/{MARKERS}/{number:012d}-{version.rsplit('/', 1)[-1]}")
    files.create(path, False).close()


def current(place: str) -> str:
    """Folder of the current version; ``place`` itself if it holds no versions."""
    place = place.rstrip("/")
    markers = _names(f"{place}/{MARKERS}")
    return f"{place}/{VERSIONS}/{markers[-1].split('-')[1]}" if markers else place


def is_taken(place: str) -> bool:
    """Whether ``place`` holds anything but versions that were never completed."""
    return any(name != VERSIONS for name in _names(place))


def replace_table(df: DataFrame, place: str, *partitions: str) -> str:
    """Write ``df`` as the current version of the table at ``place``; returns its folder.

    ``df`` may itself read the version before.
    """
    version = new_version(place)
    df.write.partitionBy(*partitions).parquet(version)
    release(place, version)
    return version
