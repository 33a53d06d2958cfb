"""Removal of line runs that stood in an earlier document.

A run is long enough to delete with a few lines, or with a few words however few its
lines are. Every shortest run picks its smallest line hash as a fingerprint
(winnowing). Copies of a run pick the same fingerprint, so only fingerprints that
occur twice need a closer look. The runs around each of those are compared by hash,
and all lines of a run that occurred before are deleted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillage.llm.common import count_words, later_places, read_documents, saved, shortest_runs, text_key

RUN_LINES = 3  # lines that make a run, whatever their length
RUN_WORDS = 8  # words that make a run of fewer lines; shorter lines are often equal by chance

MARKS = "doc_id long, doc_key long, mark long, runs array<struct<hash: long, at: int, size: int>>"


def fingerprints(
    text: str | None, run_lines: int, run_words: int
) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Winnowed lines of ``text``: hash, and the runs that picked it (hash, first line, lines).

    Places count lines that aren't blank; white space at a line's ends doesn't matter.
    """
    lines = [line for line in map(str.strip, (text or "").split("\n")) if line]
    hashes = [xxh3_64_intdigest(line) >> 1 for line in lines]
    words = [0, *accumulate(map(count_words, lines))]

    def enough(first: int, end: int) -> bool:
        return end - first >= run_lines or words[end] - words[first] >= run_words

    found: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
    for first, end in shortest_runs(len(lines), enough):
        run = hashes[first:end]
        mark = min(run)
        whole = xxh3_64_intdigest(np.array(run, "<i8").tobytes()) >> 1
        found[mark, first + run.index(mark)].append((whole, first, end - first))
    return [(mark, runs) for (mark, _), runs in found.items()]


def _cut(text: str, runs: list[dict[str, int]]) -> str:
    """``text`` without the lines of the given runs."""
    gone = {line for run in runs for line in range(run["at"], run["at"] + run["size"])}
    kept, at = [], 0
    for line in text.split("\n"):
        if line.strip():
            at += 1
            if at - 1 in gone:
                continue
        kept.append(line)
    return "\n".join(kept)


def repeated_runs(docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """Documents with runs of lines that occur earlier: (doc_id, doc_key, runs, first_doc_ids).

    "Earlier" is by doc_id (nulls first), then by place. ``runs`` has the first line
    and the number of lines of each run; ``first_doc_ids`` the documents that keep their copy.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, key, *found)
                for doc_id, key, text in zip(
                    batch.column("doc_id").to_pylist(),
                    batch.column("doc_key").to_pylist(),
                    batch.column("text"),
                    strict=True,
                )
                for found in fingerprints(text.as_py(), run_lines, run_words)
            ]
            if rows:
                run = pa.struct({"hash": pa.int64(), "at": pa.int32(), "size": pa.int32()})
                types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(run))
                names = ["doc_id", "doc_key", "mark", "runs"]
                columns = zip(*rows, strict=True)
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
                )

    keyed = docs.select(F.col("doc_id").cast("long"), text_key().alias("doc_key"), "text")
    marks = saved(keyed.mapInArrow(mark, MARKS), "line-marks")
    shared = marks.groupBy("mark").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    runs = marks.join(shared, "mark").select("doc_id", "doc_key", F.inline("runs"))
    return (
        later_places(runs)
        .groupBy("doc_id", "doc_key")
        .agg(
            F.array_sort(F.collect_set(F.struct("at", "size"))).alias("runs"),
            F.array_sort(F.collect_set("first.doc_id")).alias("first_doc_ids"),
        )
    )


def remove_repeated_lines(
    docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS, changed_only: bool = False
) -> DataFrame:
    """``docs`` (doc_id, text, any more) without repeated runs of lines.

    A run has at least ``run_lines`` lines or ``run_words`` words. The first copy stays.
    Rows that repeat both id and text are one document and keep equal texts. Blank lines,
    null and empty texts and documents too short for a run stay as they are. A document
    all of whose lines are repeated gets an empty text. With ``changed_only``, returns
    (doc_id, text, first_doc_ids) of documents that lose lines.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts, runs.to_pylist(), strict=True)
        return pa.array([t.as_py() if r is None else _cut(t.as_py(), r) for t, r in pairs], pa.string())

    repeated = repeated_runs(docs, run_lines, run_words)
    repeated = repeated.select(*[F.col(name).alias(f"of_{name}") for name in repeated.columns])
    runs = repeated["of_runs"]
    same = docs["doc_id"].eqNullSafe(repeated["of_doc_id"]) & (text_key(docs["text"]) == repeated["of_doc_key"])
    joined = docs.join(repeated, same, "inner" if changed_only else "left")
    if changed_only:
        return joined.select(
            docs["doc_id"], cut(docs["text"], runs).alias("text"), repeated["of_first_doc_ids"].alias("first_doc_ids")
        )
    return joined.select(
        *[cut(docs[c], runs).alias(c) if c == "text" else docs[c] for c in docs.columns]
    )


def documents_with_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat lines of earlier ones: what is left, and where the lines stood first."""
    return remove_repeated_lines(read_documents(spark, root), changed_only=True)
