"""File sources and sinks: delivered application files, raw farm CSVs, stored layers.

Files are always read with a declared schema (never inferred), and every row
keeps the name of the file it came from.
"""

from __future__ import annotations

import time
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage import schemas
from tillage.operators.cleaning import normalize_columns

# Timestamp text with microseconds and a UTC offset, e.g. 2024-01-01T03:22:06.806090Z.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# The same with any number of fractional digits up to six, or none.
READ_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX"
CORRUPT = "_corrupt_record"


def parse_application_lines(
    spark: SparkSession, path: str, timestamp_format: str = READ_TIMESTAMP_FORMAT
) -> DataFrame:
    """Each JSON line of the files under ``path``: raw text, file name and parsed fields.

    A line is malformed when it is not a JSON object or a value does not fit
    its declared type (text where a number belongs); it then has ``malformed``
    set and null fields.
    """
    schema = T.StructType(schemas.APPLICATIONS.fields + [T.StructField(CORRUPT, T.StringType())])
    lines = spark.read.text(path).select(
        F.col("value"), F.col("_metadata.file_name").alias("file_name")
    ).where(F.length(F.trim("value")) > 0)
    parsed = lines.select(
        "value",
        "file_name",
        F.from_json(
            "value",
            schema,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
             "timestampFormat": timestamp_format},
        ).alias("row"),
    )
    return parsed.withColumn(
        "malformed", F.col("row").isNull() | F.col(f"row.{CORRUPT}").isNotNull()
    )


def ingest_applications(
    spark: SparkSession,
    path: str,
    bronze_path: str,
    quarantine_path: str,
    timestamp_format: str = READ_TIMESTAMP_FORMAT,
) -> None:
    """Append well-formed delivered lines to bronze; malformed ones go to quarantine.

    Values are kept as given: no trimming, no range checks, nulls kept.
    """
    parsed = parse_application_lines(spark, path, timestamp_format)
    good = parsed.where(~F.col("malformed")).select(
        *[F.col(f"row.{f.name}").alias(f.name) for f in schemas.APPLICATIONS.fields]
    )
    good.write.mode("append").parquet(bronze_path)
    bad = parsed.where(F.col("malformed")).select(
        F.col("value").alias("raw_text"), "file_name", F.current_timestamp().alias("quarantined_at")
    )
    bad.write.mode("append").parquet(quarantine_path)


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files under ``path``, by their header line."""
    first_lines = (
        spark.read.text(path)
        .select("value", "_metadata.file_path", "_metadata.file_block_start")
        .where("file_block_start = 0")
        .groupBy("file_path")
        .agg(F.first("value").alias("header"))
    )
    found: dict[str, list[str]] = {}
    for row in first_lines.orderBy("file_path").collect():
        found.setdefault(row["header"], []).append(unquote(row["file_path"]))
    return found


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV files as bronze: every value as untrimmed text, names normalized.

    Columns are matched by name, in whatever order a file has them; one that a file
    lacks is null. Quotes inside quoted values are doubled. An empty unquoted field is
    null; ``source_file`` is the name of each line's file.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
        .option("escape", '"')
        # An empty unquoted field is null and a quoted empty field is an empty
        # string: the null marker is a character that never occurs in text.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )
    parts = [
        normalize_columns(raw).withColumn("source_file", F.col("_metadata.file_name"))
        for raw in (reader.csv(files) for files in _files_by_header(spark, path).values())
    ]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)


def ingest_farm_bronze(spark: SparkSession, path: str, bronze_path: str) -> None:
    """Land uploaded farmer-details CSV files unchanged in the bronze details table."""
    read_raw_csv(spark, path).write.mode("append").parquet(bronze_path)


def write_layer(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Store a new version of layer ``root/name``; readers then see only this version.

    Each write lands in its own ``version=<n>`` folder, so rewriting a layer
    replaces what ``read_layer`` returns without deleting earlier files.
    """
    path = f"{root.rstrip('/')}/{name}/version={time.time_ns()}"
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def read_layer(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the newest version of a stored layer with the schema it was written with."""
    base = f"{root.rstrip('/')}/{name}"
    # From the files' names, so that a version without rows counts too.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
    version = F.regexp_extract("path", r"/version=(\d+)/", 1).cast("long")
    newest = files.agg(F.max(version).alias("v")).first()["v"]
    return spark.read.format(fmt).load(f"{base}/version={newest}")
