"""Session helpers: where shared outputs go, and reading the input tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


_roots: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder shared by every executor, taken from ``spark.checkpoint.dir``.

    A cluster names it; a local session without one gets a fresh folder so
    that tests and single-machine runs work too. The answer is fixed for the
    life of the application.
    """
    app = spark.sparkContext.applicationId
    if app in _roots:
        return _roots[app]
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="tillage-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    _roots[app] = root.rstrip("/")
    return _roots[app]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's own tables, models and checkpoints."""
    app = spark.sparkContext.applicationId
    return "/".join([shared_root(spark), "tillage", app, *parts])


def dataset_tag(path: str) -> str:
    """Short stable tag of an input folder, to keep outputs of inputs apart."""
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
