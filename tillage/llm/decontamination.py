"""Benchmark passages in documents, found despite a few changed words.

An item of m words may match with up to k edits (words changed, added or left
out). Cut into k + 1 pieces, at least one piece must occur unchanged in every
such match, so an Aho-Corasick pass over each document for all pieces misses
none. Around each piece hit, Myers' bit-parallel algorithm finds the smallest
edit distance, with words as symbols.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.common import read_documents, spaced, text_key

ERROR_RATE = 0.15  # edits allowed for each word of an item
MIN_WORDS = 8  # shorter items have to match word for word
BLOCK_ITEMS = 20_000  # items searched in one pass over the documents

MATCH = "doc_id long, doc_key long, item_id long, distance int, first_word int, n_words int, passage string"
_SYMBOLS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_GAPS = re.compile(r"[\W_]+")


def words_text(text: str | None) -> str:
    """Lower-case words of ``text``, one space around each.

    In scripts written without spaces every character is a word.
    """
    text = (text or "").lower()
    if text.isascii():
        return f" {b' '.join(text.encode().translate(_SYMBOLS).split()).decode()} "
    return f" {_GAPS.sub(' ', spaced(text)).strip()} "


def pieces(words: list[str], edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 runs that cover ``words``, with the place of their first word."""
    cuts = [len(words) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, f" {' '.join(words[a:b])} ") for a, b in zip(cuts, cuts[1:], strict=False)]


def closest_end(pattern: list[str], text: list[str]) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any run of ``text``, and where that run ends.

    Myers' algorithm: a column of the distance table is two bit vectors, with the
    places where it rises and falls. The first of equal ends is returned.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        masks[word] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rises, falls, distance = full, 0, len(pattern)
    best, end = distance, 0
    for at, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        zero = (((equal & rises) + rises) ^ rises) | equal | falls
        up = falls | (full & ~(zero | rises))
        down = rises & zero
        distance += bool(up & last) - bool(down & last)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(zero | up)), up & zero
        if distance < best:
            best, end = distance, at
    return best, end


class Searcher:
    """Finds items (id, text) in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_words: int, least_words: int = 1):
        self.items: list[tuple[int, list[str], int]] = []
        holders: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            words = words_text(text).split()
            if len(words) < least_words:
                continue
            edits = int(len(words) * error_rate) if len(words) >= min_words else 0
            for first, piece in pieces(words, edits):
                holders[piece].append((len(self.items), first))
            self.items.append((item_id, words, edits))
        self.automaton = ahocorasick.Automaton()
        for piece, places in holders.items():
            self.automaton.add_word(piece, (len(piece), places))
        if self.items:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int, str]]:
        """The closest match of each item: id, distance, first word, words, passage."""
        if not self.items or not text:
            return []
        flat = words_text(text)
        hits = list(self.automaton.iter(flat))
        if not hits:
            return []
        words = flat.split()
        gaps = [i for i, c in enumerate(flat) if c == " "]
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (size, places) in hits:
            word = bisect_right(gaps, end - size + 1) - 1
            for item, first in places:
                starts[item].add(word - first)
        found = []
        for item, places in starts.items():
            item_id, pattern, edits = self.items[item]
            best = None
            reach = -1
            for start in sorted(places):
                if start <= reach:  # inside the stretch searched last
                    continue
                low = max(0, start - edits)
                reach = start + edits
                stretch = words[low : start + len(pattern) + 3 * edits + 1]
                distance, end = closest_end(pattern, stretch)
                if distance <= edits and (best is None or distance < best[0]):
                    _, size = closest_end(pattern[::-1], stretch[:end][::-1])
                    best = distance, low + end - size, size
            if best:
                distance, at, size = best
                found.append((item_id, distance, at, size, " ".join(words[at : at + size])))
        return found


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    least_words: int = 1,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """One row for each document (doc_id, text) and benchmark item (item_id, text) it holds.

    Gives the closest match: its edits, its place among the document's words and
    its words; ``doc_key`` tells texts under one doc_id apart. Case and punctuation don't count. Items under
    ``min_words`` words match without edits only, those under ``least_words`` and null or
    empty texts never; repeated rows each count. Only ``block_items``
    items are in memory at once: a larger benchmark takes more passes.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = -(-items.count() // block_items)
    found = spark.createDataFrame([], MATCH)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = [(r["item_id"], r["text"]) for r in own]

        def search(batches: Iterator[pa.RecordBatch], rows=rows) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(rows, error_rate, min_words, least_words)
            for batch in batches:
                ids, keys = batch.column("doc_id").to_pylist(), batch.column("doc_key").to_pylist()
                matches = [
                    (doc_id, key, *match)
                    for doc_id, key, text in zip(ids, keys, batch.column("text"), strict=True)
                    for match in searcher.find(text.as_py())
                ]
                if matches:
                    columns = zip(*matches, strict=True)
                    types = (*[pa.int64()] * 3, *[pa.int32()] * 3, pa.string())
                    names = [field.split()[0] for field in MATCH.split(", ")]
                    yield pa.record_batch(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
                    )

        keyed = docs.select(F.col("doc_id").cast("long"), text_key().alias("doc_key"), "text")
        part = keyed.mapInArrow(search, MATCH)
        found = part if block == 0 else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the passage."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return find_benchmark_passages(read_documents(spark, root), benchmark).drop("doc_key")
