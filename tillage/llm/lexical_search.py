"""Best documents of many text queries at once, by weighted terms.

Queries share words, so they are evaluated together. Sets of terms that several queries
share are mined first and become the inner nodes of a graph: each is the sum of two terms
or smaller sets. For every block of documents each node's partial scores are added up
once, and every query then adds the few nodes that make it up.

Texts are read once for each block of queries: their counts of query terms are stored, and
give both the corpus statistics and the scores.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.llm.common import read_documents, saved

# Terms of the queries that are searched together, about; each query counts its own.
BLOCK_TERMS = 20_000
# Partial scores held at once: nodes times documents.
BLOCK_SCORES = 4_000_000
# ASCII letters and digits and everything beyond ASCII make terms; only A-Z are folded.
_FOLDED = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if byte >= 0x80 or chr(byte).isalnum() else 0x20
    for byte in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order."""
    return (text or b"").translate(_FOLDED).split()


class SharedTerms:
    """Sums that several queries need, as a graph over term numbers.

    ``pairs[i]`` are the two nodes whose sum is node ``terms + i``; ``queries`` lists the
    nodes that add up to each query. A query's nodes stand in order of how many queries use
    them, so queries with common terms have common neighbours; the most common neighbours
    are merged until no two queries share any.
    """

    def __init__(self, terms: int, queries: list[list[int]]):
        used = Counter(term for query in queries for term in query)
        self.terms = terms
        self.pairs: list[tuple[int, int]] = []
        self.queries = [sorted(query, key=lambda term: (-used[term], term)) for query in queries]
        holders: dict[tuple[int, int], set[int]] = {}
        for number, query in enumerate(self.queries):
            for pair in zip(query, query[1:]):
                holders.setdefault(pair, set()).add(number)
        heap = [(-len(own), pair) for pair, own in holders.items() if len(own) > 1]
        heapq.heapify(heap)
        while heap:
            count, pair = heapq.heappop(heap)
            own = holders.get(pair, set())
            if len(own) < -count:  # it has lost holders to another pair since
                if len(own) > 1:
                    heapq.heappush(heap, (-len(own), pair))
                continue
            node = terms + len(self.pairs)
            self.pairs.append(pair)
            made = set()
            for number in sorted(own):
                query = self.queries[number]
                at = query.index(pair[0])
                for old in zip(query[max(at - 1, 0) : at + 2], query[max(at - 1, 0) + 1 : at + 3]):
                    holders[old].discard(number)
                query[at : at + 2] = [node]
                for new in zip(query[max(at - 1, 0) : at + 1], query[max(at - 1, 0) + 1 : at + 2]):
                    holders.setdefault(new, set()).add(number)
                    made.add(new)
            for new in made:
                if len(holders[new]) > 1:
                    heapq.heappush(heap, (-len(holders[new]), new))

    def scores(self, parts: np.ndarray) -> np.ndarray:
        """(queries, documents) sums of ``parts``, a (terms, documents) array."""
        nodes = np.empty((self.terms + len(self.pairs), parts.shape[1]), np.int64)
        nodes[: self.terms] = parts
        for node, (one, other) in enumerate(self.pairs, self.terms):
            np.add(nodes[one], nodes[other], out=nodes[node])
        return np.stack([nodes[query].sum(axis=0) for query in self.queries])


def _counted(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Number of terms of each document, and how often it holds which terms of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {term: number for number, term in enumerate(vocabulary)}
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                found = terms_of(text.as_py())
                own = Counter(filter(known.__contains__, found))
                lengths.append(len(found))
                terms.append([known[term] for term in own])
                counts.append(list(own.values()))
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(lengths, pa.int64()),
                    pa.array(terms, pa.list_(pa.int32())),
                    pa.array(counts, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n", "terms", "counts"],
            )

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<long>"
    )
    return saved(found.where("n > 0"), "term-counts")


def _best(counted: DataFrame, shared: SharedTerms, weights: np.ndarray, documents: int, total: int, top: int) -> DataFrame:
    """The ``top`` documents of each query in every task: (query, doc_id, score)."""
    width = max(1, BLOCK_SCORES // (shared.terms + len(shared.pairs)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in shared.queries]
        for batch in batches:
            for start in range(0, batch.num_rows, width):
                part = batch.slice(start, width)
                ids, scores = part.column("doc_id").to_numpy(), _scores(part)
                for query, own in enumerate(scores):
                    kept_ids, kept = best[query]
                    least = kept[-1] if len(kept) == top else 1
                    at = np.flatnonzero(own >= max(least, 1))
                    if len(at):
                        all_ids, every = np.concatenate([kept_ids, ids[at]]), np.concatenate([kept, own[at]])
                        order = np.lexsort((all_ids, -every))[:top]
                        best[query] = all_ids[order], every[order]
        queries = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [queries, *[np.concatenate(column) for column in zip(*best)]]
        yield pa.record_batch([pa.array(column, pa.int64()) for column in columns], names=["query", "doc_id", "score"])

    def _scores(part: pa.RecordBatch) -> np.ndarray:
        lengths = part.column("n").to_pylist()
        scaled = np.array([10 + (90 * n * documents) // total for n in lengths], np.int64)
        terms, counts = part.column("terms"), part.column("counts")
        rows = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
        held, often = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        parts = np.zeros((shared.terms, part.num_rows), np.int64)
        parts[held, rows] = weights[held] * ((1_000_000_000 * often) // (1000 * often + 8 * scaled[rows]))
        return shared.scores(parts)

    return counted.where("doc_id is not null").mapInArrow(rank, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best of ``docs`` (doc_id, text) for each of ``items``: (item_id, rank, doc_id, score).

    A term that few documents hold weighs more, and counts more the more often a document
    has it, in proportion to the document's length: with N documents of L terms in all, a
    document of n terms adds w * ((10^9 * tf) div (1000 * tf + 8 * m)) for each term, where
    w = floor(1000 * ln((2N + 2) / (2df + 1))) and m = 10 + (90 * n * N) div L. Ties go to
    the smaller doc_id.

    Rows with the same item_id form one item, null being an id too. Documents without terms
    count nowhere; those without doc_id count in the statistics but are never an answer.
    Repeated rows count and rank one by one. Items without terms, or whose terms no
    document holds, have no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    wanted = saved(_item_terms(items), "query-terms")
    blocks = wanted.count() // BLOCK_TERMS + 1
    found = None
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        ranked = _ranked(docs, own.groupBy("item_id").agg(F.collect_set("term").alias("terms")).collect(), top)
        found = ranked if found is None else found.unionByName(ranked)
    return found if found is not None else spark.createDataFrame([], RANKED)


RANKED = "item_id long, rank int, doc_id long, score long"


def _item_terms(items: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                (item, term)
                for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").cast(pa.binary()))
                for term in set(terms_of(text.as_py()))
            ]
            columns = [pa.array([pair[i] for pair in pairs], kind) for i, kind in enumerate((pa.int64(), pa.binary()))]
            yield pa.record_batch(columns, names=["item_id", "term"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(split, "item_id long, term binary").distinct()


def _ranked(docs: DataFrame, items: list, top: int) -> DataFrame:
    spark = docs.sparkSession
    if not items:
        return spark.createDataFrame([], RANKED)
    vocabulary = sorted({bytes(term) for item in items for term in item["terms"]})
    number = {term: at for at, term in enumerate(vocabulary)}
    counted = _counted(docs, vocabulary)
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not documents:
        return spark.createDataFrame([], RANKED)
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    shared = SharedTerms(len(vocabulary), [[number[bytes(term)] for term in item["terms"]] for item in items])
    best = _best(counted, shared, weights, documents, total, top)
    places = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ids = spark.createDataFrame([(at, item["item_id"]) for at, item in enumerate(items)], "query long, item_id long")
    return (
        best.withColumn("rank", F.row_number().over(places))
        .where(F.col("rank") <= top)
        .join(F.broadcast(ids), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return rank_documents(read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
