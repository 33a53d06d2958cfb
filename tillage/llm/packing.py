"""Packing documents into training sequences with a grouping genetic algorithm.

A document's tokens are cut only where it is longer than a sequence. The pieces are
then packed by islands: tasks that each evolve several packings of some thousand
pieces. Crossover puts whole well-filled sequences of one packing into another,
takes out the sequences that hold the same pieces again, and best-fits the pieces
this displaces. Two islands work on the same pieces and exchange their best
packing between epochs. Well-filled sequences are then final; the pieces of the
others are dealt anew to fewer islands until none can be saved.
"""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillage.llm.common import kept_by_worker, read_documents, saved, tokenizer_file

SEQUENCE_TOKENS = 4096
END_ID = 1
ISLAND_PIECES = 3_000
EPOCHS = 2
GENERATIONS = 3
FULL = 0.999  # sequences filled to this share are passed on whole
CACHED_WORDS = 250_000
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII, without the apostrophe of contractions

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    Exact for tokenizers that lower-case, drop white space and split words from
    punctuation, as each part is then encoded alike wherever it stands.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Lower-case letters alone need no splitting and go to the vocabulary at once.
        self._word_tokens = self._tokenizer.model.tokenize
        self._as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each UTF-8 text."""
        known = self._ids
        if len(known) > CACHED_WORDS:
            known.clear()
        # Special tokens are found by their exact letters, so texts that may hold one keep their case.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        self._learn([word for word in set().union(*split) if word not in known])
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, words: list[bytes]) -> None:
        known = self._ids
        stems, rest, tailed = set(), set(), []
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if stem == word or b"<|" in word or not stem[-1:].isalnum():
                stem = word
            else:
                tail = word[len(stem) :]
                tailed.append((word, stem, tail))
                if tail not in known:
                    rest.add(tail)
            if stem not in known:
                # Capitals are only left beside special tokens; the whole tokenizer folds them.
                (stems if stem == stem.lower() and stem.decode().isalpha() else rest).add(stem)
        for stem in stems:
            letters = stem.decode()
            if not letters.isascii():
                if letters != normalize("NFC", letters.lower()):
                    rest.add(stem)
                    continue
                letters = self._as_bytes(letters)[0][0]
            known[stem] = array("I", [token.id for token in self._word_tokens(letters)]).tobytes()
        parts = list(rest)
        encoded = self._tokenizer.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False)
        for part, found in zip(parts, encoded, strict=True):
            known[part] = array("I", found.ids).tobytes()
        for word, stem, tail in tailed:
            known[word] = known[stem] + known[tail]


def token_pieces(
    docs: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text) with ``end_id`` after each document.

    One row for each piece: its number, its start among the document's ids, its
    length and its ids as little-endian unsigned 32-bit numbers. Only documents over
    ``capacity`` tokens have several. Null and empty texts give the end id alone.
    """
    model = tokenizer_file(tokenizer, tokenizer_dir)
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(WordEncoder, model)
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
                rows = [
                    (doc_id, at // width, at // 4, len(part := ids[at : at + width]) // 4, part)
                    for doc_id, found in zip(
                        batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True
                    )
                    for ids in [found + end]
                    for at in range(0, len(ids), width)
                ]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = zip(*rows, strict=True)
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Packing:
    """Bins of pieces given by their lengths; room for the best fit is found by bits."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self._with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._some_free = 0

    def add_bin(self, pieces: list[int]) -> None:
        self.bins.append(pieces)
        self.free.append(self.capacity - sum(self.sizes[p] for p in pieces))
        self._offer(len(self.bins) - 1)

    def _offer(self, number: int) -> None:
        free = self.free[number]
        self._with_free[free].append(number)
        self._some_free |= 1 << free

    def best_fit(self, pieces: list[int]) -> None:
        """Put each piece into the bin it fills most, opening bins as needed."""
        for piece in pieces:
            size = self.sizes[piece]
            fitting = self._some_free >> size
            if not fitting:
                self.add_bin([piece])
                continue
            free = size + (fitting & -fitting).bit_length() - 1
            number = self._with_free[free].pop()
            if not self._with_free[free]:
                self._some_free ^= 1 << free
            self.bins[number].append(piece)
            self.free[number] = free - size
            self._offer(number)

    def quality(self) -> tuple[int, int]:
        """Fewer bins are better, then free space gathered in few of them."""
        return -len(self.bins), sum(f * f for f in self.free)


def crossover(one: Packing, other: Packing) -> Packing:
    """``one`` with the well-filled bins of ``other`` put in whole."""
    room = int(one.capacity * (1 - FULL))
    kept = {tuple(sorted(b)) for b, free in zip(one.bins, one.free, strict=True) if free <= room}
    child, placed = Packing(one.sizes, one.capacity), set()
    for pieces, free in zip(other.bins, other.free, strict=True):
        if free <= room and tuple(sorted(pieces)) not in kept:
            child.add_bin(list(pieces))
            placed.update(pieces)
    displaced: list[int] = []
    for pieces, free in zip(one.bins, one.free, strict=True):
        if placed.isdisjoint(pieces) and free <= room:
            child.add_bin(list(pieces))
        else:
            displaced += [p for p in pieces if p not in placed]
    child.best_fit(sorted(displaced, key=lambda p: -one.sizes[p]))
    return child


def evolve(sizes: list[int], capacity: int, seed: int, migrants: list[list[list[int]]]) -> Packing:
    """Best packing of a small population that starts from best fits and ``migrants``."""
    chance = random.Random(seed)
    order = sorted(range(len(sizes)), key=lambda p: -sizes[p])
    population = []
    for bins in migrants:
        population.append(Packing(sizes, capacity))
        for pieces in bins:
            population[-1].add_bin(pieces)
    while len(population) < 3:
        packing = Packing(sizes, capacity)
        # Best fit decreasing, with lengths blurred a little more for each further packing.
        blur = 0.15 * len(population) + 0.05 * (seed % 2)
        noise = {p: sizes[p] * (1 + blur * chance.random()) for p in order} if blur else None
        packing.best_fit(sorted(order, key=lambda p: -noise[p]) if noise else order)
        population.append(packing)
    least = -(-sum(sizes) // capacity)
    for _ in range(GENERATIONS):
        if min(len(p.bins) for p in population) == least:
            break
        one, other = chance.sample(population, 2)
        population.append(crossover(one, other))
        population.remove(min(population, key=Packing.quality))
    return max(population, key=Packing.quality)


def _epoch(pieces: DataFrame, capacity: int) -> DataFrame:
    """Evolve each island; ``bin`` is null at first, then each packing's bin numbers.

    ``home`` tells an island's own packing from one that migrated to it.
    """

    def island(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "number", "home"], ascending=[False, True, False])
        own = rows[rows["home"]].reset_index(drop=True)
        place = {number: i for i, number in enumerate(own["number"])}
        migrants = []
        for _, packing in rows.dropna(subset=["bin"]).groupby("home"):
            bins: dict[int, list[int]] = {}
            for number, bin_ in zip(packing["number"], packing["bin"], strict=True):
                bins.setdefault(bin_, []).append(place[number])
            migrants.append(list(bins.values()))
        best = evolve(own["length"].tolist(), capacity, int(key[0] * 2 + key[1]), migrants)
        numbers = np.empty(len(own), np.int64)
        free = np.empty(len(own), np.int64)
        for bin_, members in enumerate(best.bins):
            numbers[members], free[members] = bin_, best.free[bin_]
        return own.assign(bin=numbers, free=free, bins=len(best.bins))

    return pieces.groupBy("region", "island").applyInPandas(island, ISLAND_ROWS)


ISLAND_ROWS = (
    "region long, island int, home boolean, number long, length long, bin long, free long, bins long"
)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place rows (number, length) into sequences of at most ``capacity`` tokens.

    ``number`` is unique and lengths are from 1 to ``capacity``. Returns (number,
    sequence_id, offset): sequences are filled from 0 without gaps. Empty input
    gives an empty result. Needs a stored input, as it is read several times.
    """
    done = pieces.where(F.col("length") == capacity).select(
        "number", (-1 - F.col("number")).alias("sequence_id"), "length"
    )
    left = pieces.where(F.col("length") < capacity).select("number", "length")
    count, round_ = left.count(), 0
    while count:
        regions = max(1, round(count / ISLAND_PIECES))
        packed = _evolved(left, regions, round_, capacity)
        # Unique while a region has under 2^16 sequences and there are under 2^40 regions.
        sequence = F.lit(round_ << 56) + F.shiftleft("region", 16) + F.col("bin")
        packed = packed.withColumn("sequence_id", sequence)
        full = F.col("free") <= int(capacity * (1 - FULL))
        open_ = packed.where(~full).count()
        # Dealing anew ends when one island saw everything, or when little filled up.
        if regions == 1 or open_ > count // 2:
            full, open_ = F.lit(True), 0
        done = done.unionByName(packed.where(full).select("number", "sequence_id", "length"))
        left, count, round_ = packed.where(~full).select("number", "length"), open_, round_ + 1
    sequence = Window.partitionBy("sequence_id").orderBy("number")
    offset = F.sum("length").over(sequence) - F.col("length")
    return done.select("number", "sequence_id", offset.alias("offset"))


def _evolved(pieces: DataFrame, regions: int, seed: int, capacity: int) -> DataFrame:
    """The better packing of each region's two islands after all epochs."""
    rows = pieces.select(
        F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(regions)).alias("region"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("island"),
        F.lit(True).alias("home"),
        "number",
        "length",
        *[F.lit(None).cast("long").alias(c) for c in ("bin", "free", "bins")],
    )
    rows = saved(_epoch(rows, capacity), "islands")
    for _ in range(EPOCHS - 1):
        guests = rows.withColumns({"island": 1 - F.col("island"), "home": F.lit(False)})
        rows = saved(_epoch(rows.unionByName(guests), capacity), "islands")
    best = rows.groupBy("region").agg(F.min(F.struct("bins", "island")).alias("best"))
    return rows.join(best, "region").where(F.col("island") == F.col("best.island"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in 4,096-token training sequences."""
    return pack_documents(read_documents(spark, root))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their sequence, offset and checksum of ids.

    Repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(docs).select(
        F.monotonically_increasing_id().alias("number"),
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
    )
    pieces = saved(pieces, "pieces")
    return pieces.join(pack(pieces), "number").drop("number")
