"""Removal of passages that stood in an earlier document, by runs of sentences.

From every sentence on, and up to every sentence, the shortest run of at least two
sentences and twenty words is hashed, so that runs cover a passage to both ends. All runs are joined over the whole corpus, and each sentence covered by a
run that occurred before is removed, wherever in a document it stands.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillage.llm.common import later_places, read_documents, saved, shortest_runs, text_key

MIN_SENTENCES = 2
MIN_WORDS = 20
# Longer sentences are taken as several, so that a run never has to be much longer than MIN_WORDS.
SENTENCE_WORDS = 15

_SENTENCE = re.compile(r"[^.!?\n。！？]*(?:[.!?\n。！？]+\s*|\Z)")
_WORDS = re.compile(rf"\s*(?:\S+\s*){{1,{SENTENCE_WORDS}}}")


def sentences(text: str) -> list[str]:
    """Consecutive parts of ``text``; joined they give it back."""
    parts = []
    for sentence in _SENTENCE.findall(text):
        if len(sentence) > 2 * SENTENCE_WORDS and len(sentence.split()) > SENTENCE_WORDS:
            parts += _WORDS.findall(sentence)
        elif sentence:
            parts.append(sentence)
    return parts


def spans(text: str | None) -> tuple[list[int], list[int], list[int]]:
    """Hash, first sentence and number of sentences of each shortest run.

    Case and white space don't count.
    """
    words = [part.lower().split() for part in sentences(text or "")]
    joined = [" ".join(part) for part in words]
    held = [0, *accumulate(map(len, words))]

    def enough(first: int, end: int) -> bool:
        return end - first >= MIN_SENTENCES and held[end] - held[first] >= MIN_WORDS

    runs = list(shortest_runs(len(words), enough))
    hashes = [xxh3_64_intdigest(" ".join(joined[first:end])) >> 1 for first, end in runs]
    return hashes, [first for first, _ in runs], [end - first for first, end in runs]


def without(text: str, firsts: list[int], sizes: list[int]) -> str:
    """``text`` without the sentences of the given runs."""
    gone = {s for first, size in zip(firsts, sizes, strict=True) for s in range(first, first + size)}
    return "".join(part for i, part in enumerate(sentences(text)) if i not in gone)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that repeat a passage, without it.

    Returns (doc_id, text, n_removed, first_doc_ids): what is left, the number of
    sentences removed and the documents that keep the first copies. The first copy is
    that of the smallest doc_id (nulls first), then the first in the text. Rows that
    repeat both id and text are one document. Null and empty texts, and texts too short
    for a run, never appear.
    """

    @F.arrow_udf("struct<hashes: array<long>, firsts: array<int>, sizes: array<int>>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [spans(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([hashes for hashes, _, _ in found], pa.list_(pa.int64())),
                pa.array([firsts for _, firsts, _ in found], pa.list_(pa.int32())),
                pa.array([sizes for _, _, sizes in found], pa.list_(pa.int32())),
            ],
            names=["hashes", "firsts", "sizes"],
        )

    @F.arrow_udf("struct<text: string, n_removed: int>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        left, removed = [], []
        for text, own in zip(texts, runs.to_pylist(), strict=True):
            firsts, sizes = [r["at"] for r in own], [r["size"] for r in own]
            left.append(without(text.as_py(), firsts, sizes))
            removed.append(len({s for f, n in zip(firsts, sizes, strict=True) for s in range(f, f + n)}))
        return pa.StructArray.from_arrays(
            [pa.array(left, pa.string()), pa.array(removed, pa.int32())], names=["text", "n_removed"]
        )

    docs = docs.select("doc_id", "text")
    keyed = docs.select(F.col("doc_id").cast("long"), text_key().alias("doc_key"), hashed("text").alias("found"))
    stored = saved(keyed.select("doc_id", "doc_key", "found.*"), "sentence-runs")
    places = stored.select(
        "doc_id", "doc_key", F.inline(F.arrays_zip("hashes", "firsts", "sizes")).alias("hash", "at", "size")
    )
    repeated = (
        later_places(places)
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("doc_key").alias("_doc_key"))
        .agg(
            F.collect_set(F.struct("at", "size")).alias("_runs"),
            F.array_sort(F.collect_set("first.doc_id")).alias("first_doc_ids"),
        )
    )
    same = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (text_key(docs["text"]) == F.col("_doc_key"))
    return (
        docs.join(repeated, same)
        .select(docs["doc_id"], cut(docs["text"], "_runs").alias("cut"), "first_doc_ids")
        .select("doc_id", "cut.text", "cut.n_removed", "first_doc_ids")
    )


def documents_with_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat a passage of an earlier one, without it."""
    return remove_repeated_passages(read_documents(spark, root))
