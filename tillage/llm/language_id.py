"""Language identification by rank-order n-gram profiles.

Each language's profile lists its most frequent letter n-grams (one to three
letters, word edges included) in order. A document's own list is compared with
every profile: an n-gram costs the distance between its two ranks, or the most
possible if the profile lacks it. The language with the smallest sum wins.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.llm.common import fold_number, read_documents

PROFILE_SIZE = 400
UNKNOWN = "und"
SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str | None) -> np.ndarray:
    """Every 1- to 3-letter n-gram of ``text`` as a number of 21 bits a character.

    Case is folded and each run of other characters is one word edge. Empty when
    the text is null or has no letter.
    """
    points = np.frombuffer(
        f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32
    )
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first edge after each word
    first = int(letter.argmax()) - 1
    keep[first] = True
    word = np.where(letter, points, SPACE)[keep].astype(np.int64)
    inside = word != SPACE
    pairs = (word[:-1] << 21) | word[1:]
    triples = (pairs[:-1] << 21) | word[2:]
    return np.concatenate([word[inside], pairs, triples[inside[1:-1]]])


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent of ascending ``grams``, ties to the smaller n-gram."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        frequent = counts >= least
        grams, counts = grams[frequent], counts[frequent]
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a whole partition: one row for each language and n-gram in it."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(lang: str, grams: np.ndarray, counts: np.ndarray) -> None:
        if lang in totals:
            grams = np.concatenate([totals[lang][0], grams])
            counts = np.concatenate([totals[lang][1], counts])
        merged, at = np.unique(grams, return_inverse=True)
        totals[lang] = merged, np.bincount(at, counts, len(merged)).astype(np.int64)

    for batch in batches:
        parts, held = defaultdict(list), 0
        langs, texts = batch.column("lang").to_pylist(), batch.column("text")
        for lang, text in zip(langs, texts, strict=True):
            parts[lang].append(grams := ngrams(text.as_py()))
            held += len(grams)
            if held > 4_000_000:
                for key, own in parts.items():
                    add(key, *np.unique(np.concatenate(own), return_counts=True))
                parts, held = defaultdict(list), 0
        for key, own in parts.items():
            add(key, *np.unique(np.concatenate(own), return_counts=True))
    for lang, (grams, counts) in totals.items():
        yield pa.record_batch(
            [pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts)],
            names=["lang", "gram", "n"],
        )


@dataclass(frozen=True)
class Profiles:
    """Ranks of the n-grams of all profiles: ``ranks[language, n-gram]``, ``size`` if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """Best language and its closeness: 1 for equal lists, 0 for none in common."""
        own = ngrams(text)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        own = ranked(*np.unique(own, return_counts=True), self.size)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], self.size)
        places = np.arange(len(own))
        cost = np.where(ranks == self.size, self.size, np.abs(ranks - places)).sum(axis=1)
        best = int(cost.argmin())
        return self.languages[best], float(1 - cost[best] / (self.size * len(own)))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from every row of ``labelled`` (text, lang) with a non-null lang.

    N-grams are summed within each task, then over the table. The driver gets
    ``size`` rows a language.
    """
    counts = (
        labelled.where(F.col("lang").isNotNull())
        .select("lang", "text")
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
    rows = top.select("lang", "gram", "place").collect()
    languages = sorted({r["lang"] for r in rows})
    grams = np.unique(np.array([r["gram"] for r in rows], np.int64))
    ranks = np.full((len(languages), len(grams)), size)
    index = {lang: i for i, lang in enumerate(languages)}
    for r in rows:
        ranks[index[r["lang"]], np.searchsorted(grams, r["gram"])] = r["place"]
    return Profiles(languages, grams, ranks, size)


def predict_language(docs: DataFrame, profiles: Profiles, text: str = "text") -> Column:
    """Column (lang_pred, score) of each whole text.

    ``und`` with score 0 where the text is null or has no letter, or where no
    language was learned. Equal distances go to the language first in the alphabet.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def closest(texts: pa.Array) -> pa.Array:
        found = [profiles.closest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang_pred", "score"],
        )

    return closest(docs[text])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_documents(spark, root)
    held_out = fold_number("doc_id", 4) == 2
    profiles = learn_profiles(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), predict_language(docs, profiles).alias("found")
    )
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
