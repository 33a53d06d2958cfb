"""Toxicity scores from a weighted lexicon matched with Aho-Corasick.

Texts are folded first: accents go, letters of other scripts that look Latin and
digits or signs that stand for letters become those letters, so that "іd1ot" is
found as "idiot". Weights of matched terms are summed, matches inside an
exception phrase are left out, and the sum is divided by the text's length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.common import fold_number, read_documents, saved

# Letters that look like a Latin one: Cyrillic, then Greek.
LOOKALIKES = str.maketrans(
    "авекмнорстухіјѕԁһӏԛԝ" + "αβεικνορτυχ",
    "abekmhopctyxijsdhiqw" + "abeikvoptux",
)
# Digits and signs written for letters. "1" stands for both i and l, so l folds to i as well.
SUBSTITUTES = str.maketrans("013457@$|l", "oieastasii")
MARK_IN_WORD = re.compile(r"(?<=[^\W_])!(?=[^\W_])")
SHORTEST = 200  # characters; shorter texts are scored as if this long
# Log-likelihood ratio above which a term's link with toxic labels is no accident.
EVIDENCE = 25.0


class _Fold(dict):
    """Translation table that learns each character when it first occurs."""

    def __missing__(self, point: int) -> str | None:
        char = chr(point).lower()
        if unicodedata.combining(char[0]) or point in (0x200B, 0x200C, 0x200D, 0xAD):
            self[point] = None
        else:
            char = char.translate(LOOKALIKES).translate(SUBSTITUTES)
            self[point] = char if char.isalnum() else " "
        return self[point]


_fold = _Fold()


def fold(text: str | None) -> str:
    """Folded words of ``text`` with a space at both ends; word gaps may be longer."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    if "!" in text:
        text = MARK_IN_WORD.sub("i", text)
    return f" {text.translate(_fold)} "


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with weights, phrases that excuse a term, and the density scored 0.5."""

    weights: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    even: float = 1.0

    def matcher(self):
        """Function from a text to its summed weight per 1,000 characters."""
        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        for term, weight in self.weights.items():
            automaton.add_word(f" {term} ", (len(term) + 2, weight))
        if not len(automaton):
            return lambda text: 0.0
        automaton.make_automaton()

        def density(text: str | None) -> float:
            folded = fold(text)
            found = list(automaton.iter(folded))
            if not found:
                return 0.0
            if self.exceptions:
                folded = " ".join(folded.split()).join("  ")
                found = list(automaton.iter(folded))
            excused = [(end - size, end) for end, (size, weight) in found if weight is None]
            total = sum(
                weight
                for end, (size, weight) in found
                if weight is not None and not any(a <= end - size and end <= b for a, b in excused)
            )
            return 1000 * total / max(len(folded), SHORTEST)

        return density


def _count_terms(phrases_of: frozenset[str] | None):
    """Documents by label that hold each word, or each two-word phrase around given terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                words = fold(text.as_py()).split()
                if phrases_of is None:
                    held[toxic].update(set(words))
                else:
                    pairs = zip(words, words[1:], strict=False)
                    held[toxic].update(
                        {f"{a} {b}" for a, b in pairs if a in phrases_of or b in phrases_of}
                    )
        for toxic, terms in held.items():
            yield pa.record_batch(
                [
                    pa.array(terms.keys(), pa.string()),
                    pa.array([toxic * n for n in terms.values()], pa.int64()),
                    pa.array([(1 - toxic) * n for n in terms.values()], pa.int64()),
                ],
                names=["term", "toxic", "clean"],
            )

    return count


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    max_terms: int = 2_000,
    exceptions: frozenset[str] = frozenset(),
) -> Lexicon:
    """Weights from ``labels`` (doc_id, toxic) on ``docs`` (doc_id, text).

    Learns from at most ``sample_rows`` labels, taken by a hash of the id, and keeps
    at most ``max_terms`` terms. A term weighs the log of how much likelier toxic
    documents hold it. Two-word phrases whose term occurs in clean documents only
    become exceptions beside the given ones.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(sample_rows)
    )
    sample = saved(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
        "toxicity-sample",
    )
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_docs or not clean_docs:
        return Lexicon({})

    def counted(phrases_of: frozenset[str] | None) -> DataFrame:
        schema = "term string, toxic long, clean long"
        sums = sample.mapInArrow(_count_terms(phrases_of), schema).groupBy("term")
        return sums.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    share = toxic_docs / (toxic_docs + clean_docs)
    both = F.col("toxic") + F.col("clean")

    def part(name: str, of: float) -> Column:
        n = F.col(name)
        return F.when(n > 0, n * F.log(n / (both * of))).otherwise(0.0)

    weight = F.log((F.col("toxic") + 0.5) / (toxic_docs + 1)) - F.log(
        (F.col("clean") + 0.5) / (clean_docs + 1)
    )
    evidence = 2 * (part("toxic", share) + part("clean", 1 - share))
    terms = (
        counted(None)
        .select("term", weight.alias("weight"), evidence.alias("evidence"))
        .where((F.col("weight") > 1) & (F.col("evidence") > EVIDENCE))
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    weights = {r["term"]: r["weight"] for r in terms.collect()}
    if not weights:
        return Lexicon({})
    excuses = (
        counted(frozenset(weights))
        .where((F.col("toxic") == 0) & (F.col("clean") >= 5))
        .orderBy(F.desc("clean"), "term")
        .limit(max_terms)
    )
    learned = frozenset(r["term"] for r in excuses.collect())
    given = frozenset(" ".join(fold(phrase).split()) for phrase in exceptions)
    lexicon = Lexicon(weights, learned | given)
    seen = sample.select(density(sample, lexicon).alias("density"), "toxic").collect()
    return Lexicon(weights, lexicon.exceptions, even_density([tuple(r) for r in seen]))


def even_density(seen: list[tuple[float, int]]) -> float:
    """Density that best parts clean (0) from toxic (1) pairs (density, label)."""
    clean_below, best, even = 0, -math.inf, 1.0
    toxic_left = sum(label for _, label in seen)
    ordered = sorted(seen)
    for (low, label), (high, _) in zip(ordered, ordered[1:], strict=False):
        clean_below += 1 - label
        toxic_left -= label
        if high > low and clean_below + toxic_left > best:
            best, even = clean_below + toxic_left, math.sqrt(low * high) if low else high / 2
    return even


def density(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> Column:
    """Summed weight of lexicon matches per 1,000 characters of each whole text."""

    @F.arrow_udf("double")
    def matched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = lexicon.matcher()
        for texts in batches:
            yield pa.array([measure(t.as_py()) for t in texts], pa.float64())

    return matched(docs[text])


def toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> Column:
    """Score from 0 to 1 of each whole text; null, empty and unmatched texts score 0."""
    found = density(docs, lexicon, text)
    return found / (found + F.lit(lexicon.even))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of them are held out from learning."""
    docs = read_documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    held_out = fold_number("doc_id", 5) == 0
    lexicon = learn_lexicon(docs, labels.where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity(docs, lexicon).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
