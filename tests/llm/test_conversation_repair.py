"""Conversation repair against a plain search over all edits, on short made-up chats."""

import hashlib
import random
from functools import cache

import pytest

from tillage.llm.conversation_repair import cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING, place INT, slice INT, symbol STRING"


def plain_edits(symbols: str) -> tuple[int, str]:
    """Least (cost, audit) over every edit of every row."""

    @cache
    def best(at: int, last: str, inserts: int) -> tuple[float, str]:
        wanted = "a" if last == "u" else "u"
        options = []
        if at == len(symbols) and last in ("", "a"):
            options.append((0, ""))
        if inserts < 3:
            cost, rest = best(at, wanted, inserts + 1)
            options.append((cost + 5, "I" + rest))
        if at < len(symbols):
            fault, role = divmod(int(symbols[at], 16), 4)
            cost, rest = best(at + 1, last, 0)
            options.append((cost + 2, "D" + rest))
            if fault in (0, 3):
                extra = 5 if fault == 3 else 0
                cost, rest = best(at + 1, wanted, 0)
                options.append((cost + extra + 1, "R" + rest))
                initial = "suax"[role]
                if initial == wanted or (initial == "s" and last == ""):
                    cost, rest = best(at + 1, initial, 0)
                    options.append((cost + extra, "K" + rest))
        return min(options, default=(float("inf"), ""))

    return best(0, "", 0)


def test_cheapest_edits_equal_a_plain_search():
    chance = random.Random(3)
    for case in range(600):
        kinds = chance.sample("0123456789abcdef", chance.randint(1, 6))
        symbols = "".join(chance.choice(kinds) * chance.randint(1, 5) for _ in range(chance.randint(0, 6)))
        cut = chance.randint(0, len(symbols))
        cost, edits = cheapest_edits([symbols[:cut], symbols[cut:]])
        assert (cost, "".join(edits).upper()) == plain_edits(symbols), symbols
        rows = [sum(letter not in "Ii" for letter in part) for part in edits]
        assert rows == [cut, len(symbols) - cut]


def test_a_million_equal_rows():
    cost, edits = cheapest_edits(["1" * 1_000_000])
    assert cost == 500_000 and edits == ["Kr" * 500_000]


@pytest.fixture(scope="module")
def repaired(spark):
    # Made-up chats for this test; columns besides the first four clash with names used inside.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hello.")],
        2: [(0, "user", "One?"), (0, "user", "One?"), (2, "assistant", " \n"), (5, "assistant", "Two!  ")],
        3: [(None, "user", "First."), (0, None, "Nobody."), (1, "assistant", None), (2, "assistant", "cut off")],
        4: [(0, "user", "Alone.")],
        None: [(0, "user", "Lost?"), (1, "assistant", "Found.")],
    }
    rows = [(chat, turn, role, text, 1, 2, "s") for chat, turns in chats.items() for turn, role, text in turns]
    report, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    return {row["conv_id"]: row for row in report.collect()}, turns


def test_report_of_odd_rows(repaired):
    found = {
        chat: tuple(row[name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
        for chat, row in repaired[0].items()
    }
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 0, 2, 4, "KDDK"),
        3: (0, 1, 0, 1, 3, 5, "KRDD"),
        4: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_repaired_turns_and_their_digest(repaired):
    turns = repaired[1]
    chats = {}
    for row in sorted(turns.collect(), key=lambda row: (row["place"], row["step"])):
        chats.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    assert chats[2] == ["user:One?", "assistant:Two!  "]
    assert chats[3] == ["user:First.", "assistant:Nobody."]
    assert 4 not in chats
    digests = {row["conv_id"]: row["sha256"] for row in conversation_digests(turns).collect()}
    assert digests == {chat: hashlib.sha256("\n".join(lines).encode()).hexdigest() for chat, lines in chats.items()}


def test_an_extra_question_is_deleted(spark):
    texts = [(1, 0, "system", "Rules."), *[(1, n, "assistant" if n % 2 else "user", f"Text {n}.") for n in range(2, 7)]]
    report, turns = repair_conversations(
        spark.createDataFrame(texts, "conv_id LONG, turn LONG, role STRING, text STRING")
    )
    assert report.first()["cost"] == 2 and report.first()["audit"].count("D") == 1
    kept = [row["role"] for row in sorted(turns.collect(), key=lambda row: (row["place"], row["step"]))]
    assert kept == ["system", "user", "assistant", "user", "assistant"]


def test_empty_table(spark):
    report, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == conversation_digests(turns).count() == 0
