"""Where jobs keep tables, models and stream checkpoints.

Everything a job writes goes below one shared folder: the cluster's
``spark.checkpoint.dir`` when it is set, otherwise a folder under the SQL
warehouse, which is registered as the checkpoint folder. Never a
machine-local temporary folder, so executors on any host reach it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "cellarml"


def _strip(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir() names a per-application subfolder; its parent is shared.
            root = current.rsplit("/", 1)[0]
    if not root:
        root = _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/_checkpoints"
        if not sc.master.startswith("local") and (root.startswith("file:") or root.startswith("/") and not _shared_default(spark)):
            raise ValueError(f"executors cannot share {root}; set spark.checkpoint.dir to a folder that all machines reach")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return _strip(root) + "/" + APP_FOLDER


def _shared_default(spark: SparkSession) -> bool:
    """Whether paths without a scheme lie in a store other than the machine's own disk."""
    return not spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").startswith("file:")


def table_path(spark: SparkSession, name: str, source: str) -> str:
    """Location of the output table ``name`` made from the folder ``source``; rewriting it replaces its rows."""
    return f"{shared_root(spark)}/tables/{name}-{_tag(source)}"


def service_path(spark: SparkSession, name: str, source: str) -> str:
    """Where the model that is in service for the folder ``source`` is saved and loaded."""
    return f"{shared_root(spark)}/service/{name}-{_tag(source)}"


def _tag(source: str) -> str:
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, e.g. a set of saved models."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
