"""Stored layers and models, kept for as long as the tables they were made from stay the same.

A layer is written once to the shared folder (``spark.checkpoint.dir``) and read
back, which cuts the lineage: later jobs start from files that survive a lost
executor instead of recomputing the chain. Every stored item belongs to a version
of the tables it was made from, taken from their files' names, sizes and times, so
rows that arrive later lead to a new build. An index in the same folder lists what
was built, so that later applications find it. Each build has a folder of its own.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.session import dataset_tag, shared_root

APPLICATION_TABLES = ("loan_applications",)
FARM_TABLES = ("farm_details_raw", "farm_environment_raw", "loan_history")
INDEX = "item STRING, version STRING, value STRING, built_at TIMESTAMP"

_lock = threading.RLock()
_known: dict[tuple[str, str, str, str], object] = {}


def input_version(spark: SparkSession, root: str, tables: Sequence[str]) -> str:
    """Fingerprint of the files of ``tables`` under ``root``; reads their names, not their content.

    Without tables it is always the same, for items that stay as they are when rows arrive.
    """
    if not tables:
        return ""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{root.rstrip('/')}/{{{','.join(tables)}}}.parquet")
    )
    row = files.agg(
        F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return "-".join(str(value) for value in row)


def path_for(spark: SparkSession, root: str, *parts: str) -> str:
    """Where outputs of an input folder lie; the same for every application."""
    return "/".join([shared_root(spark), "tillage", dataset_tag(root), *parts])


def new_path_for(spark: SparkSession, root: str, *parts: str) -> str:
    """A folder under ``path_for`` that nothing was written to yet."""
    return f"{path_for(spark, root, *parts)}-{uuid.uuid4().hex}"


def stored_table(
    spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame],
    tables: Sequence[str] = FARM_TABLES, made_with: str = "",
) -> DataFrame:
    """Write ``build()`` as Parquet once for each version of ``tables``, then read it."""

    def write() -> str:
        path = new_path_for(spark, root, "tables", name)
        build().write.parquet(path)
        return path

    return spark.read.parquet(stored_value(spark, root, f"table {name}", write, tables, made_with))


def stored_value(
    spark: SparkSession, root: str, name: str, build: Callable[[], object],
    tables: Sequence[str] = FARM_TABLES, made_with: str = "",
):
    """Compute ``build()``, a value that fits JSON, once for each version of ``tables``.

    ``made_with`` names what else the value depends on, such as the model that scored it.
    """
    with _lock:
        version = f"{input_version(spark, root, tables)} {made_with}".rstrip()
        key = (shared_root(spark), root, name, version)
        if key not in _known:
            index = path_for(spark, root, "index")
            found = _listed(spark, index, name, version)
            if found is None:
                found = json.dumps(build())
                row = spark.createDataFrame([(name, version, found)], "item STRING, version STRING, value STRING")
                row.withColumn("built_at", F.current_timestamp()).write.mode("append").parquet(index)
            _known[key] = json.loads(found)
        return _known[key]


def _listed(spark: SparkSession, index: str, name: str, version: str) -> str | None:
    """The newest value that the index has for an item; none before anything was stored."""
    try:
        rows = spark.read.schema(INDEX).parquet(index)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = rows.where((F.col("item") == name) & (F.col("version") == version)).orderBy(F.desc("built_at")).first()
    return row and row["value"]
