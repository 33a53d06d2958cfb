"""Groups of near-copies by Jaccard similarity of word shingles, as a grouped prefix join.

If two sets are similar enough, the rarest few shingles of each (its prefix) have one
in common. Documents with equal prefix and size form one group, and only groups are
paired, through the shingles of their prefixes. A pair is dropped at once where sizes,
places in the prefix or the sketches of both sets rule the similarity out; the others are
compared exactly.

Links are only needed between documents not yet known to belong together. So each
group is first compared with the likeliest original of every shared shingle, and then
all remaining pairs between different components are compared. This leaves out no link
that matters, without listing all pairs of a large group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillage.llm.common import kept_by_worker, read_documents, saved, sent_if_small, text_key
from tillage.llm.components import connected_components
from tillage.llm.shingles import Shingler

# Shingles put last in the prefix order: those in so many documents of a block.
FREQUENT = 3
# The most of them to send to every task. The order only matters for speed.
MAX_FREQUENT = 500_000
BLOCK_SHINGLES = 1_000_000


def _frequent(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles frequent in some block of documents, the most frequent last.

    A shingle that very many documents hold comes up several times in some block, and only
    such shingles are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = kept_by_worker(Shingler, words)
        held: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= FREQUENT
            return pa.record_batch([pa.array(found[often]), pa.array(counts[often])], names=["shingle", "n"])

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                held.append(shingler.shingles(text.as_py()))
                size += len(held[-1])
                if size > BLOCK_SHINGLES:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    counted = docs.select("text").mapInArrow(count, "shingle long, n long")
    top = (
        counted.groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT)
    )
    table = top.toArrow()
    return table.column("shingle").to_numpy()[::-1]


def _prefixes(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Size, digest, prefix and sketch of each document's shingle set.

    Prefixes keep 32 bits of a shingle: two that share them only add a pair to compare.
    A sketch deals a set's shingles to at least as many bits, by their hash, and each bit says
    whether it got an odd number. Every bit in which two sketches differ stands for at least one
    shingle that only one of the sets has.
    """
    order = np.argsort(frequent)
    shingles = frequent[order]

    @F.arrow_udf("struct<n: int, digest: binary, prefix: array<int>, sketch: array<long>>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = kept_by_worker(Shingler, words)
        for texts in batches:
            sizes, digests, prefixes, sketches = [], [], [], []
            for text in texts.cast(pa.binary()):
                own = shingler.shingles(text.as_py())
                length = len(own) - (len(own) * percent + 99) // 100 + 1 if len(own) else 0
                sizes.append(len(own))
                digests.append(xxh3_128_digest(own.tobytes()))
                bits = max(64, 1 << len(own).bit_length())
                odd = np.bincount(own & (bits - 1), minlength=bits) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                if len(shingles):
                    at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                    often = shingles[at] == own
                    last = own[often][np.argsort(order[at[often]])]
                    own = np.concatenate([own[~often], last])
                prefixes.append((own[:length] >> 31).astype(np.int32))
            yield pa.StructArray.from_arrays(
                [
                    pa.array(sizes, pa.int32()),
                    pa.array(digests, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int32())),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                names=["n", "digest", "prefix", "sketch"],
            )

    found = docs.select(F.col("doc_id").cast("long"), text_key().alias("doc_key"), measured("text").alias("set"))
    return found.select("doc_id", "doc_key", "set.n", "set.digest", "set.prefix", "set.sketch")


def _possible(percent: int, common: Column, one: Column, other: Column) -> Column:
    """Whether sets of these sizes with so many elements in common are similar enough."""
    return 100 * common >= percent * (one + other - common)


def _differing_bits(one: Column, other: Column) -> Column:
    """In how many bits two sketches differ, the longer one first folded to the length of the shorter."""
    words = F.least(F.size(one), F.size(other))

    def odd(sketch: Column, word: Column) -> Column:
        places = F.sequence(word, F.size(sketch) - 1, words)
        return F.aggregate(places, F.lit(0).cast("long"), lambda bits, at: bits.bitwiseXOR(F.get(sketch, at)))

    return F.aggregate(
        F.sequence(F.lit(0), words - 1),
        F.lit(0),
        lambda total, word: total + F.bit_count(odd(one, word).bitwiseXOR(odd(other, word))),
    )


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Class of each row of ``docs`` (doc_id, text): (doc_id, doc_key, n_shingles, component_id).

    Two documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` / 100; ``component_id`` is the smallest doc_id
    reachable by links. Nulls and texts without words link with nothing. Repeated rows
    are equal sets and share a class, and so do equal texts under other ids.
    """
    frequent = _frequent(docs, words)
    rows = saved(_prefixes(docs, words, percent, frequent), "prefixes")
    sets = saved(
        rows.where("n > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "doc_key", "n", "prefix", "sketch")).alias("head"),
            F.min("doc_id").alias("least_id"),  # not the head's where that is null
            F.count("*").alias("holders"),
        )
        .select(F.monotonically_increasing_id().alias("id"), "digest", "least_id", "holders", "head.*"),
        "shingle-sets",
    )
    alike = Window.partitionBy("n", "prefix_key")
    members = saved(
        sets.select("id", "n", F.xxhash64("prefix").alias("prefix_key"))
        .select("id", "n", F.min("id").over(alike).alias("group"), F.count("*").over(alike).alias("members")),
        "prefix-groups",
    )
    heads = members.where("id = group").select("id")
    places = sets.join(heads, "id").select(
        F.col("id").alias("group"), "n", F.posexplode("prefix").alias("at", "shingle")
    )
    # Most shingles have one holder and go first. Places are many, so they are shuffled just once.
    holders = F.count("*").over(Window.partitionBy("shingle"))
    places = saved(places.withColumn("holders", holders).where("holders > 1"), "held-places")
    shared = places.groupBy("shingle", "holders").agg(
        F.min(F.struct("at", "group", "n")).alias("original"),
        F.min("n").alias("least"),
        F.bit_xor(F.xxhash64("group")).alias("groups"),
    )
    # Of shingles that the same groups hold, the first one in the order pairs them all.
    first_shingle = F.min(F.struct("original.at", "shingle", "original", "least")).alias("first")
    shared = shared.groupBy("groups", "holders").agg(first_shingle).select(
        "first.shingle", "first.original", "first.least"
    )
    rest = F.col("n") - F.col("at")
    # Sets that hold much besides the shingles still to come only match small ones.
    small_enough = (F.col("least") <= rest) | _possible(percent, rest, F.col("n"), F.col("least"))
    places = saved(places.drop("holders").join(shared, "shingle").where(small_enough), "shared-places")

    # Likeliest originals: where the shared shingle comes first, the fewest rare ones precede it.
    original = F.col("original")
    common = F.least(rest, original["n"] - original["at"])
    to_original = places.where(
        (F.col("group") != original["group"]) & _possible(percent, common, F.col("n"), original["n"])
    ).select(F.col("group").alias("a"), original["group"].alias("b"))
    within = members.where("id <> group").select(F.col("id").alias("a"), F.col("group").alias("b"))
    links = _similar(to_original.unionByName(within).distinct(), docs, sets, words, percent)
    first = saved(_labels(members, connected_components(links)), "components")

    bridges = _similar(_between(places, first, percent), docs, sets, words, percent)
    joined = connected_components(
        bridges.join(first.select(F.col("id").alias("a"), F.col("component").alias("x")), "a")
        .join(first.select(F.col("id").alias("b"), F.col("component").alias("y")), "b")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    ).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    classes = first.join(joined, "component", "left").select(
        "id", F.coalesce("merged", "component").alias("component")
    )
    return _classes_of_rows(rows, sets, classes)


def _labels(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, members["id"] == components["node"], "left").select(
        "id", "group", "members", F.coalesce("component", "id").alias("component")
    )


def _similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough; only their texts are read again.

    Their sketches say how many shingles at least are in one set only. That drops nearly all pairs
    that merely share a passage, however long, before any whole set is stored or shuffled.
    """

    @F.arrow_udf("array<long>")
    def shingled(texts: pa.Array) -> pa.Array:
        shingler = kept_by_worker(Shingler, words)
        found = [shingler.shingles(text.as_py()) for text in texts.cast(pa.binary())]
        return pa.array(found, pa.list_(pa.int64()))

    def sketched(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.struct("n", "sketch").alias(f"of_{name}"))

    apart = _differing_bits(F.col("of_a.sketch"), F.col("of_b.sketch"))
    most = (F.col("of_a.n") + F.col("of_b.n") - apart) / 2
    possible = (
        pairs.join(sketched("a"), "a")
        .join(sketched("b"), "b")
        .where(_possible(percent, most, F.col("of_a.n"), F.col("of_b.n")))
    )
    pairs = saved(possible.select("a", "b"), "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = sets.select(
        "id", "holders", F.col("doc_id").alias("_doc_id"), F.col("doc_key").alias("_doc_key")
    )
    same = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (text_key(docs["text"]) == F.col("_doc_key"))
    wanted = sent_if_small(wanted.join(paired, "id"), "paired-documents")
    texts = docs.select("doc_id", "text").join(wanted, same).select("id", "holders", "text")
    # Only a set that several rows hold can come from a repeated row.
    once = texts.where("holders = 1").unionByName(texts.where("holders > 1").dropDuplicates(["id"]))
    compared = saved(once.select("id", shingled("text").alias("shingles")), "compared-sets")
    one = compared.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = compared.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("one", "other"))
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .where(_possible(percent, common, F.size("one"), F.size("other")))
        .select("a", "b")
    )


def _between(places: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """Possible pairs of documents that are in different components so far.

    At each shared shingle, groups outside the component that most of its holders have
    are paired with all holders; then the groups' members take their place.
    """
    heads = first.where("id = group").select("group", "component", "members")
    held = places.select("shingle", "group", "n", "at").join(heads, "group")
    # A group whose members fell into different components has to be looked at everywhere.
    mixed = first.groupBy("group").agg(F.count_distinct("component").alias("parts"))
    held = held.join(mixed, "group")
    parts = held.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.max("parts").alias("parts"))
    open_ = (
        parts.groupBy("shingle")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("kinds"), F.max("parts").alias("parts"))
        .where("kinds > 1 or parts > 1")
        .select("shingle", F.col("main.component").alias("main"))
    )
    held = held.join(open_, "shingle")
    away = held.where("component <> main or parts > 1").select(
        "shingle", *[F.col(c).alias(f"{c}_a") for c in ("group", "component", "n", "at", "parts")]
    )
    common = F.least(F.col("n_a") - F.col("at_a"), F.col("n") - F.col("at"))
    groups = (
        away.join(held, "shingle")
        .where(
            (F.col("group_a") != F.col("group"))
            & ((F.col("component_a") != F.col("component")) | (F.col("parts_a") + F.col("parts") > 2))
            & _possible(percent, common, F.col("n_a"), F.col("n"))
        )
        .select(F.least("group_a", "group").alias("x"), F.greatest("group_a", "group").alias("y"))
        .distinct()
    )
    groups = groups.unionByName(
        mixed.where("parts > 1").select(F.col("group").alias("x"), F.col("group").alias("y"))
    )
    one = first.select(F.col("group").alias("x"), F.col("id").alias("a"), F.col("component").alias("in_a"))
    other = first.select(F.col("group").alias("y"), F.col("id").alias("b"), F.col("component").alias("in_b"))
    return groups.join(one, "x").join(other, "y").where("in_a <> in_b").select("a", "b")


def _classes_of_rows(rows: DataFrame, sets: DataFrame, classes: DataFrame) -> DataFrame:
    """The smallest doc_id of each row's component."""
    labelled = sets.select("id", "digest", "least_id").join(classes, "id")
    ids = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_digest = labelled.select("digest", "component").join(ids, "component").select("digest", "component_id")
    return rows.select("doc_id", "doc_key", F.col("n").alias("n_shingles"), "digest").join(
        by_digest, "digest", "left"
    ).select(
        "doc_id",
        "doc_key",
        F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy class of every document, at 85 % of common four-word shingles."""
    return near_copies(read_documents(spark, root), words=4, percent=85).drop("doc_key")


def keep_one_of_each_class(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each class of near-copies: that of the smallest doc_id.

    Rows without words stay. All columns are kept.
    """
    classes = near_copies(docs, words, percent)
    kept = (
        classes.where("n_shingles > 0")
        .groupBy("component_id")
        .agg(F.min(F.struct("doc_id", "doc_key")).alias("kept"))
        .select("kept.*")
    )
    empty = F.coalesce(F.trim(F.translate("text", "\t\n\u000b\u000c\r", "     ")), F.lit("")) == ""
    # The whole row is one column here, so its names can't clash with those used below.
    keyed = docs.where(~empty).select(
        F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), text_key().alias("key")
    )
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("doc_key"))
    copies = Window.partitionBy("id", "key").orderBy("key")
    chosen = keyed.join(kept, same, "left_semi").withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    return chosen.select("row.*").unionByName(docs.where(empty))
