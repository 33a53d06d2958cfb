"""Cheapest edits that turn broken chat logs into well-formed conversations.

A well-formed conversation is empty, or an optional system turn and then pairs of user
and assistant turns. Every row becomes one symbol of its role and fault. Runs of equal
symbols are collapsed, and a run passes through the cached binary powers of its symbol's
min-plus transition, so that a long run costs as little as a short one. The choices are
then unrolled from front to back into one edit for each row.

Conversations are cut into slices of rows in order. All work on rows and texts is done by
slice, so one huge conversation is spread over tasks; only its symbols, one character a
row like its audit, come together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.common import saved, sent_if_small

DELETE, REROLE, INSERT, KEEP_TRUNCATED = 2, 1, 5, 5
NEVER = float("inf")
WHITE = " \t\n\x0b\x0c\r"

# A row's symbol is a hexadecimal digit: four times its fault plus its role.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# What was written last: nothing, a system turn, a user turn or an assistant turn.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
# Cost of ending in each state: a missing answer, or a missing question and answer, is inserted.
ENDING = (0, 2 * INSERT, INSERT, 0)
# Longest run, as a power of two, whose edits are kept for other runs.
KEPT_POWER = 10


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits (letter, cost, next state) of a row; small letters give the assistant role."""
    fault, role = divmod(int(symbol, 16), 4)
    yield "D", DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
    if role == SYSTEM and state == START:
        yield "K", extra, AFTER_SYSTEM
    if (role, NEXT[state]) in ((USER, AFTER_USER), (ASSISTANT, AFTER_ASSISTANT)):
        yield "K", extra, NEXT[state]
    yield _lettered("R", state), REROLE + extra, NEXT[state]


def _lettered(letter: str, state: int) -> str:
    return letter if NEXT[state] == AFTER_USER else letter.lower()


@lru_cache(maxsize=None)
def _power(symbol: str, power: int) -> tuple[tuple[float, ...], ...]:
    """Least cost from each state to each other over 2**power rows of one symbol."""
    if power:
        half = _power(symbol, power - 1)
        return tuple(
            tuple(min(half[a][b] + half[b][c] for b in STATES) for c in STATES) for a in STATES
        )
    costs = [[NEVER] * 4 for _ in STATES]
    for state in STATES:
        inserted, at = 0, state
        for _ in range(3):  # two inserts lead through all states that inserts can reach
            for _, cost, then in _choices(symbol, at):
                costs[state][then] = min(costs[state][then], inserted + cost)
            inserted, at = inserted + INSERT, NEXT[at]
    return tuple(map(tuple, costs))


@lru_cache(maxsize=100_000)
def _before(symbol: str, power: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs to the end before 2**power rows, from those after them: (above the least, least)."""
    costs = [min(step + rest for step, rest in zip(row, after)) for row in _power(symbol, power)]
    least = min(costs)
    return tuple(cost - least for cost in costs), least


def _unrolled(symbol: str, power: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first of the cheapest edits of 2**power rows in ASCII order, and the state they lead to."""
    if power <= KEPT_POWER:
        return _kept_unrolled(symbol, power, state, after)
    return _halves(symbol, power, state, after)


def _halves(symbol: str, power: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    middle, _ = _before(symbol, power - 1, after)
    one, state = _unrolled(symbol, power - 1, state, middle)
    other, state = _unrolled(symbol, power - 1, state, after)
    return one + other, state


@lru_cache(maxsize=20_000)
def _kept_unrolled(symbol: str, power: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    if power:
        return _halves(symbol, power, state, after)
    costs, least = _before(symbol, 0, after)
    edits = ""
    while True:
        steps = [(letter, cost + after[then], then) for letter, cost, then in _choices(symbol, state)]
        inserted = INSERT + costs[NEXT[state]] + least
        steps.append((_lettered("I", state), inserted, NEXT[state]))
        letter, _, then = min(
            (step for step in steps if step[1] == costs[state] + least), key=lambda step: step[0].upper()
        )
        edits, state = edits + letter, then
        if letter not in "Ii":
            return edits, state


def cheapest_edits(slices: list[str]) -> tuple[int, list[str]]:
    """Cost of repairing a conversation given as slices of symbols, and the edits of each slice.

    Edits are D(elete), K(eep), R(erole) for each row and I(nsert) between them; ``R`` and
    ``I`` give the user role, ``r`` and ``i`` that of the assistant. Of the cheapest edits
    the first in ASCII order, without regard to case, are taken.
    """
    blocks = [
        (number, symbol, power)
        for number, symbols in enumerate(slices)
        for symbol, run in groupby(symbols)
        for power, bit in enumerate(reversed(f"{sum(1 for _ in run):b}"))
        if bit == "1"
    ]
    costs, total, afters = ENDING, 0, []
    for _, symbol, power in reversed(blocks):
        afters.append(costs)
        costs, least = _before(symbol, power, costs)
        total += least
    total += costs[START]
    edits: list[list[str]] = [[] for _ in slices]
    state = START
    for (number, symbol, power), after in zip(blocks, reversed(afters)):
        letters, state = _unrolled(symbol, power, state, after)
        edits[number].append(letters)
    while blocks and ENDING[state]:
        edits[-1].append(_lettered("I", state))
        state = NEXT[state]
    return total, ["".join(letters) for letters in edits]


def _ordered(turns: DataFrame) -> DataFrame:
    """Stored turns in order: ``place`` rises within a conversation, by one inside a slice."""
    content = F.md5(F.concat(F.coalesce("role", F.lit("")), F.lit("\0"), F.coalesce("text", F.lit(""))))
    order = ["conv_id", "turn", "role", "content", "row"]  # the row number lets a range end among copies
    keyed = turns.select("conv_id", "turn", "role", "text", content.alias("content"))
    return saved(
        keyed.withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("row")
        .withColumns({"place": F.monotonically_increasing_id(), "slice": F.spark_partition_id()}),
        "ordered-turns",
    )


def _symbol(role: Column, text: Column, repeated: Column) -> Column:
    ending = F.rtrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    fault = (
        F.when(ending == "", BLANK)
        .when(repeated, DUPLICATE)
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.left(role, F.lit(1))
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    return F.lower(F.hex((4 * fault + kind).cast("long")))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns`` (conv_id, turn, role, text); returns (conversations, repaired turns).

    Conversations: conv_id, gaps (missing turn numbers), blank, duplicate, truncated (rows
    by their first fault), illegal (neighbours whose roles can't follow each other), cost,
    audit (one letter for each edit). Repaired turns: conv_id, place, step (their order),
    turn, role, text, edit; deleted rows are left out, inserted ones have an empty text
    and no turn.

    Rows go by turn, nulls first; rows of one turn by role and then in a fixed order of
    their contents. A null or empty text is blank; a null role, or one that doesn't begin
    with s, u or a, fits nowhere. Rows repeated whole are duplicates. Rows with a null
    conv_id form one conversation. An empty table gives two empty ones; other columns are
    ignored.
    """
    rows = _ordered(turns)
    first = rows.groupBy("conv_id", "content").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    first = sent_if_small(first.where("n > 1").drop("n").withColumnRenamed("conv_id", "in_conv"), "repeated-turns")
    known = rows["conv_id"].eqNullSafe(first["in_conv"]) & (rows["content"] == first["content"])
    repeated = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    symbols = rows.join(first, known, "left").select(
        rows["conv_id"], "slice", "place", _symbol(F.col("role"), F.col("text"), repeated).alias("symbol")
    )
    slices = symbols.groupBy("conv_id", "slice").agg(
        F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", "symbol"))).alias("rows")
    )
    solved = saved(
        slices.select("conv_id", F.struct("first", F.array_join("rows.symbol", "").alias("symbols")).alias("part"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .select("conv_id", F.arrow_udf(_solved, SOLVED)("parts").alias("found")),
        "conversation-edits",
    )
    turned = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    ).withColumnRenamed("conv_id", "in_conv")
    found = F.col("found")
    report = solved.join(turned, F.col("conv_id").eqNullSafe(F.col("in_conv"))).select(
        "conv_id",
        "gaps",
        *[found[name].alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.upper(F.array_join(found["parts"]["edits"], "")).alias("audit"),
    )
    return report, _edited(rows, solved.select("conv_id", F.explode("found.parts").alias("part")))


SOLVED = (
    "struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long,"
    " parts: array<struct<first: long, edits: string>>>"
)


def _solved(conversations: pa.Array) -> pa.Array:
    """Counts and edits of each conversation, given as its slices' first places and symbols."""
    found = []
    for parts in conversations:
        parts = parts.as_py()
        symbols = "".join(part["symbols"] for part in parts)
        numbers = np.frombuffer(bytes.fromhex("0" + "0".join(symbols)), np.uint8)
        faults, roles = np.bincount(numbers // 4, minlength=4), numbers % 4
        pairs = 4 * roles[:-1] + roles[1:]
        legal = np.isin(pairs, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
        cost, edits = cheapest_edits([part["symbols"] for part in parts])
        found.append(
            {
                "blank": int(faults[BLANK]),
                "duplicate": int(faults[DUPLICATE]),
                "truncated": int(faults[TRUNCATED]),
                "illegal": int((~legal).sum()),
                "cost": cost,
                "parts": [{"first": part["first"], "edits": own} for part, own in zip(parts, edits)],
            }
        )
    kinds = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    part = pa.struct([("first", pa.int64()), ("edits", pa.string())])
    return pa.array(found, pa.struct([*kinds, ("parts", pa.list_(part))]))


def _placed(firsts: pa.Array, edits: pa.Array) -> pa.Array:
    """The place of the row each edit belongs to; inserted turns stand before that row."""
    found = []
    for first, letters in zip(firsts.to_pylist(), edits.to_pylist()):
        place, step, own = first, 0, []
        for letter in letters:
            own.append({"place": place, "step": step, "edit": letter})
            place, step = (place, step + 1) if letter in "Ii" else (place + 1, 0)
        found.append(own)
    return pa.array(found, pa.list_(pa.struct([("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string())])))


def _edited(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows that stay, with their new roles, and inserted turns."""
    placed = F.arrow_udf(_placed, "array<struct<place: long, step: int, edit: string>>")
    edits = parts.select("conv_id", F.explode(placed("part.first", "part.edits")).alias("edit")).select(
        "conv_id", "edit.*"
    )
    edits = saved(edits.where("edit <> 'D'"), "turn-edits")
    given = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("i", "r"), "assistant")
    edit = F.upper("edit").alias("edit")
    inserted = edits.where("edit in ('I', 'i')").select(
        "conv_id", "place", "step", F.lit(None).cast("long").alias("turn"), given.alias("role"), F.lit("").alias("text"), edit
    )
    stay = edits.where("edit not in ('I', 'i')").drop("conv_id")
    return (
        rows.join(stay, "place")
        .select("conv_id", "place", "step", F.col("turn").cast("long"), F.coalesce(given, "role").alias("role"), "text", edit)
        .unionByName(inserted)
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order of place and step.

    A digest needs its lines one after the other, so they stream through one task in
    order, without being held there. Null texts count as empty.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, ended = None, None, []
        for batch in batches:
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conversation != now:
                    if digest:
                        ended.append((now, digest.hexdigest()))
                    now, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield rows(ended)
            ended = []
        if digest:
            yield rows([(now, digest.hexdigest())])

    def rows(pairs: list[tuple[int, str]]) -> pa.RecordBatch:
        columns = [pa.array([pair[0] for pair in pairs], pa.int64()), pa.array([pair[1] for pair in pairs], pa.string())]
        return pa.record_batch(columns, names=["conv_id", "sha256"])

    line = F.concat("role", F.lit(":"), F.coalesce("text", F.lit("")))
    return (
        turns.select(F.col("conv_id").cast("long"), "place", "step", line.alias("line"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place", "step")
        .select("conv_id", "line")
        .mapInArrow(digested, "conv_id long, sha256 string")
    )
