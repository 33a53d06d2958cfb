"""Personal data in texts, and the words around it that would give it away.

Addresses and numbers are found by their form. Masking them isn't enough where a rare word
stands beside the same address again and again: who reads the word knows the address. So
the corpus is asked how much each word near personal data tells about it. With p the share
of the texts with a word that also hold a certain address or number near it, a reader of
the word lacks -log2(p) bits to know that value. Words that leave at most one bit are
replaced by their general kind, and words that leave next to nothing are removed.

Everything is a DataFrame expression; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.common import read_documents, saved, sent_if_small, text_key

# Each pattern finds what the plain form in the comment finds from left to right. Quantifiers
# that never give back (++) keep long runs of one kind of character in linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+, only those of 13 to 19 digits
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "generalised", "removed"]
# A text without any of these characters can't hold the kind.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
IP = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"

# Characters on each side of personal data whose words may give it away.
NEAR = 60
# Texts that have to show a word beside the same value before it counts as telling.
LEAST_TEXTS = 3
# Bits a reader may lack at most for a word to be generalised, and to be removed.
GENERALISED_BITS, REMOVED_BITS = 1.0, 0.1
LETTER = r"[\p{L}\p{M}\p{N}]"
WORD = f"{LETTER}+"


def _no_spans() -> Column:
    return F.array().cast("array<struct<kind: int, start: int, end: int>>")


def _valid(kind: str, found: Column) -> Column:
    digits = F.translate(found, " ().-+", "")
    if kind == "ip":
        return found.rlike(IP)
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(kind: str, text: Column, pattern: Column) -> Column:
    """Places of the valid matches of ``pattern``, in code points, ends exclusive.

    The texts between the matches and the matches themselves take turns, so their lengths
    add up to the places.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(
        F.split(text, pattern, -1), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match"))
    )
    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        first = done["at"] + piece["gap"]
        end = first + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), first.alias("start"), end.alias("end"))
        kept = piece["match"].isNotNull() & _valid(kind, piece["match"])  # the last text has no match behind it
        return F.struct(
            end.alias("at"), F.when(kept, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans")
        )

    return F.when(F.rlike(text, pattern), F.aggregate(pieces, start, add, lambda done: done["spans"]))


def personal_spans(text: Column) -> Column:
    """Spans (kind, start, end) of personal data in a text, by kind as listed in KINDS, then start.

    Kinds are looked for separately, so a number can belong to two. Null has none.
    """
    found = [
        F.coalesce(F.when(text.contains(SIGNS[kind]), _spans(kind, text, F.lit(pattern))), _no_spans())
        for kind, pattern in PATTERNS.items()
    ]
    return F.concat(*found)


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _near(text: Column, span: Column) -> Column:
    """The whole words up to NEAR characters before and after a span."""
    before = F.substring(text, F.greatest(span["start"] - NEAR, F.lit(0)) + 1, F.least(span["start"], F.lit(NEAR)))
    after = F.substring(text, span["end"] + 1, F.lit(NEAR))
    # Words at the outer ends may have been cut.
    before = F.when(span["start"] > NEAR, F.regexp_replace(before, rf"^{WORD}", "")).otherwise(before)
    after = F.when(F.length(after) == NEAR, F.regexp_replace(after, rf"{WORD}$", "")).otherwise(after)
    return _words(F.concat_ws(" ", before, after))


def telling_words(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (text) that tell personal data: (word, bits a reader still lacks).

    The share behind the bits counts documents. A word needs LEAST_TEXTS different texts that
    show it beside the same value, so copies of one text are no evidence.
    """
    spans = (
        docs.select("text", F.monotonically_increasing_id().alias("row"), personal_spans(F.col("text")).alias("spans"))
        .where(F.size("spans") > 0)
        .select("row", "text", F.explode("spans").alias("span"))
    )
    span = F.col("span")
    value = F.xxhash64(F.substring("text", span["start"] + 1, span["end"] - span["start"]))
    pairs = spans.select(
        "row", text_key().alias("text_key"), value.alias("value"), F.explode(_near(F.col("text"), span)).alias("word")
    ).distinct()
    together = saved(
        pairs.groupBy("word", "value", "text_key").agg(F.count("*").alias("rows"))
        .groupBy("word", "value").agg(F.sum("rows").alias("rows"), F.count("*").alias("texts"))
        .where(F.col("texts") >= LEAST_TEXTS)
        .groupBy("word").agg(F.max("rows").alias("together")),
        "words-near-personal-data",
    )
    wanted = sent_if_small(together.select("word"), "wanted-words")
    held = (
        docs.select(F.explode(_words(F.col("text"))).alias("word"))
        .join(wanted, "word", "left_semi")
        .groupBy("word").agg(F.count("*").alias("held"))
    )
    bits = F.log2(F.col("held") / F.col("together"))
    return together.join(held, "word").select("word", bits.alias("bits")).where(F.col("bits") <= GENERALISED_BITS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data in ``docs`` (doc_id, text): (doc_id, text, spans).

    ``spans`` has (kind, start, end) by kind as listed in KINDS, then start; places are code
    points from 0, ends exclusive. Words that tell personal data follow that data itself,
    wherever they stand, but not inside another span. Null and empty texts have no spans.
    Every row gives one row, repeated ones too; other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    found = docs.withColumn("spans", personal_spans(F.col("text")))
    telling = sent_if_small(telling_words(docs), "telling-words")
    if telling.isEmpty():
        return found
    held = (
        docs.select("doc_id", text_key().alias("text_key"), F.explode(_words(F.col("text"))).alias("word"))
        .join(telling, "word")
        .groupBy(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"))
        .agg(*[F.array_join(F.sort_array(F.collect_set(F.when(chosen, F.col("word")))), "|").alias(kind) for kind, chosen in (
            ("generalised", F.col("bits") > REMOVED_BITS), ("removed", F.col("bits") <= REMOVED_BITS)
        )])
    )
    held = sent_if_small(held, "documents-with-telling-words", most_rows=100_000)
    same = docs["doc_id"].eqNullSafe(F.col("in_doc")) & (text_key(docs["text"]) == F.col("in_text"))
    spans = [F.col("spans")]
    for kind in ("generalised", "removed"):
        pattern = F.concat(F.lit(rf"(?iu)(?<!{LETTER})(?:"), F.col(kind), F.lit(rf")(?!{LETTER})"))
        own = F.when(F.col(kind) != "", _spans(kind, F.col("text"), pattern))
        apart = F.filter(own, lambda word: ~F.exists("spans", lambda span: (span["start"] < word["end"]) & (word["start"] < span["end"])))
        spans.append(F.coalesce(apart, _no_spans()))
    return found.join(held, same, "left").select("doc_id", "text", F.concat(*spans).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with ``[kind]`` in place of personal data and without the words that tell it.

    Words that only hint at it become ``[number]`` or ``[word]``. Of spans that overlap, the
    first one's mask stands for all.
    """
    ordered = F.array_sort(F.transform(spans, lambda span: F.struct(span["start"], span["end"], span["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    names = F.array(*map(F.lit, KINDS))

    def add(done: Column, span: Column) -> Column:
        word = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        mask = (
            F.when(span["kind"] == KINDS.index("removed"), "")
            .when(span["kind"] < KINDS.index("generalised"), F.concat(F.lit("["), F.get(names, span["kind"]), F.lit("]")))
            .when(word.rlike(r"^\p{N}+$"), "[number]")
            .otherwise("[word]")
        )
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["text"]).otherwise(F.concat(done["text"], gap, mask)).alias("text"),
        )

    return F.aggregate(ordered, start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def sanitised_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with personal data masked: (doc_id, text, spans); null texts stay null.

    The spans are places in the text given, not in the masked one.
    """
    return find_personal_data(docs).select("doc_id", masked(F.col("text"), F.col("spans")).alias("text"), "spans")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(read_documents(spark, root))

    def of(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == KINDS.index(kind))

    given = F.filter("spans", lambda span: span["kind"] < len(PATTERNS))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed(given), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
