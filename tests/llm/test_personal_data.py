"""Personal data against a plain search. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tillage.llm.personal_data import KINDS, document_personal_data, find_personal_data, personal_spans, sanitised_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and max(map(int, match[0].split("."))) > 255:
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((kind, *match.span()))
    return found


def odd_texts() -> list[str | None]:
    chance = random.Random(11)
    parts = ["a", "Z_", "@", ".", "-", " ", "+", "(", ")", "1", "4", "0.", "255", "256.", "é", "𝒳", "x@y.z", "%",
             "4539578763621486", "4539 5787-6362 1486", "1.2.3.4", "+1 (017) 555-7713", "\n", "0001.2.3.4", "_c@d.com"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 40))) for _ in range(4000)]
    texts += ["".join(chance.choice("0123456789 -") for _ in range(60)) for _ in range(1500)]
    texts += ["".join(chance.choice("a@.-_1") for _ in range(30)) for _ in range(1500)]
    texts += [None, "", "1" * 20_000, "a" * 20_000, "a@" * 10_000, "1 " * 9_000 + "+1" + " 2" * 9_000]
    return [*texts, "mail x@y.zz, " * 2_000]


def test_spans_equal_a_plain_search(spark):
    rows = list(enumerate(odd_texts()))
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING").repartition(8)
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("spans")).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for row in found:
        own = [(KINDS[span["kind"]], span["start"], span["end"]) for span in row["spans"]]
        assert own == plain_spans(texts[row["doc_id"]]), texts[row["doc_id"]][:200]


@pytest.fixture(scope="module")
def letters(spark):
    # Made-up letters: "falconer" stands only beside one address, "harbour" mostly, "the" everywhere.
    texts = [f"Note {n}: the falconer of the harbour wrote from jo.bird@mail.example today {'x' * n}" for n in range(6)]
    texts += [f"From {n} to {n} of the team wrote a note today" for n in range(12)]
    texts += ["The harbour is calm."] * 3 + ["A FALCONER in the hills", "Nothing to see, the end.", "", None]
    texts += ["Uncommon petrichor near lee@mail.example"] * 5  # copies are no evidence
    rows = [(i, text, 1, "w", "s") for i, text in enumerate(texts)]
    rows += [(None, "the falconer", 1, "w", "s"), rows[0]]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, in_doc INT, word STRING, spans STRING")


def test_telling_words_are_generalised_or_removed(letters):
    found = sanitised_documents(letters).collect()
    assert len(found) == letters.count()
    texts = [row["text"] for row in found]
    assert texts.count("Note 0: the [word] of the [word] wrote from [email] today ") == 2
    assert "The [word] is calm." in texts and "A [word] in the hills" in texts
    assert "Nothing to see, the end." in texts and "" in texts and None in texts
    assert texts.count("Uncommon petrichor near [email]") == 5


def test_base_spans_stay(letters):
    for row in find_personal_data(letters).collect():
        own = [(KINDS[span["kind"]], span["start"], span["end"]) for span in row["spans"]]
        assert [span for span in own if span[0] in PLAIN] == plain_spans(row["text"])


def test_empty_table(letters):
    assert sanitised_documents(letters.limit(0)).count() == 0


def test_document_query(spark, data_root):
    texts = dict(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    found = document_personal_data(spark, f"{data_root}/sf0.01").collect()
    assert len(found) == len(texts)
    for row in found:
        plain = plain_spans(texts[row["doc_id"]])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in plain)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert row["spans"].startswith(listed)
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(span[0] == kind for span in plain) for kind in PLAIN]
