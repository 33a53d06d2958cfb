"""Cleaning a document table and packing it into training sequences.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder of the input
tables) and returns a DataFrame: all but the last return documents again, with the
columns they got, and the last returns the packed pieces.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.common import read_documents, text_key
from tillage.llm.decontamination import MIN_WORDS, find_benchmark_passages
from tillage.llm.language_id import learn_profiles, predict_language
from tillage.llm.line_dedup import remove_repeated_lines
from tillage.llm.packing import pack_documents
from tillage.llm.shingle_join import keep_one_of_each_class
from tillage.session import work_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1_000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let the session send fewer rows to Python at once: whole texts fill memory sooner than numbers.

    A smaller setting of the session stays.
    """

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_ROWS)) < TEXTS_AT_ONCE:
            spark.conf.set(BATCH_ROWS, str(TEXTS_AT_ONCE))
        return stage(spark, docs, root)

    return run_stage


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: those without letters, and those unlike every profile."""
    profiles = learn_profiles(docs)
    found = docs.select(F.struct(*docs.columns).alias("row"), predict_language(docs, profiles).alias("found"))
    return found.where(F.col("found.score") > 0).select("row.*")


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; drop documents left without text."""
    left = remove_repeated_lines(docs).where(F.trim("text") != "")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class with 80 % of their five-word shingles in common."""
    return keep_one_of_each_class(docs)


@in_small_batches
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, unless it is so short that clean texts hold it too."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark, least_words=MIN_WORDS)
    held = found.select(F.col("doc_id").alias("_held"), F.col("doc_key").alias("_held_key")).distinct()
    same = docs["doc_id"].eqNullSafe(held["_held"]) & (text_key(docs["text"]) == held["_held_key"])
    return docs.join(held, same, "left_anti")


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut and place the documents' tokens into 4,096-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is stored."""
    folder = work_dir(spark, "pipeline", uuid.uuid4().hex)
    docs = read_documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
