"""Helpers shared by the corpus operators: document keys, stored steps, tokenizer files."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.session import work_dir


# Thai, Lao, Burmese, Khmer, Kana and Han are written without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def spaced(text: str) -> str:
    """``text`` with a space on both sides of each character of scripts without spaces."""
    return text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)


def count_words(text: str) -> int:
    """Words between white space; in scripts without spaces every character counts as one."""
    return len(spaced(text).split())


def shortest_runs(parts: int, enough: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
    """Shortest runs (first, end) that are ``enough``, from each of ``parts`` on and up to each.

    Together they cover every run that is enough to its first and last part. A run
    has to stay enough when it grows, and an empty one must not be.
    """
    first = 0
    for end in range(1, parts + 1):
        begun = first
        while enough(first, end):
            yield first, end
            first += 1
        if first and first == begun:
            yield first - 1, end


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder every executor shares and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and a step that feeds several later ones runs once.
    """
    spark = df.sparkSession
    path = work_dir(spark, "corpus", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str | Column = "text") -> Column:
    """64-bit hash of a text; with the document id it names one document.

    Rows that repeat both the id and the text count as the same document.
    """
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def fold_number(name: str, modulus: int) -> Column:
    """Remainder of crc32 of an id written as text: a stable assignment of rows to folds."""
    return F.crc32(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")) % modulus


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def later_places(places: DataFrame) -> DataFrame:
    """Rows of ``places`` whose hash occurred at an earlier place, with that ``first`` place.

    A place is (doc_id, doc_key, at). First places are found with partial sums before
    the shuffle, and joined back, so a very frequent hash is spread over tasks.
    """
    place = F.struct("doc_id", "doc_key", "at")
    firsts = (
        places.groupBy("hash")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    return places.join(firsts, "hash").where(place > F.col("first"))


def sent_if_small(df: DataFrame, label: str, most_rows: int = 500_000) -> DataFrame:
    """Stored ``df`` of a few numbers a row, marked for broadcast if it has few enough rows.

    The other side of a join then stays where it is; with more rows both are shuffled.
    """
    stored = saved(df, label)
    return F.broadcast(stored) if stored.count() <= most_rows else stored


_kept: dict[tuple, object] = {}


def kept_by_worker(make: Callable, *args):
    """``make(*args)``, kept by a Python worker for its next tasks until it needs another one."""
    if (make, *args) not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[make, *args] = make(*args)
    return _kept[make, *args]
