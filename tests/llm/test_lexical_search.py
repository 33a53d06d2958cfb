"""Lexical search against a plain loop over all queries and documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillage.llm import lexical_search
from tillage.llm.lexical_search import SharedTerms, benchmark_sources, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranks(docs, items, top=10):
    """(item_id, rank, doc_id, score) by the stated formula."""
    terms = [(doc_id, TERM.findall((text or "").translate(FOLD))) for doc_id, text in docs]
    terms = [(doc_id, own) for doc_id, own in terms if own]
    count, total = len(terms), sum(len(own) for _, own in terms)
    held = Counter(term for _, own in terms for term in set(own))
    counted = [(doc_id, len(own), Counter(own)) for doc_id, own in terms if doc_id is not None]
    queries = {}
    for item_id, text in items:
        queries.setdefault(item_id, set()).update(TERM.findall((text or "").translate(FOLD)))
    found = set()
    for item_id, query in queries.items():
        scores = []
        for doc_id, n, own in counted:
            m = 10 + (90 * n * count) // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * held[term] + 1)))
                * ((10**9 * own[term]) // (1000 * own[term] + 8 * m))
                for term in query
                if own[term]
            )
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(5)
    words = [f"{a}{b}" for a in ("Ab", "cd", "Éf", "9", "ß", "語", "x") for b in ("", "a", "B", "1", "é")]
    ends = (" ", ", ", "-", "_", "\n", " ")
    made = lambda n: "".join(chance.choice(words) + chance.choice(ends) for _ in range(n))
    docs = [(i, made(chance.randint(0, 60))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(15)]  # ties
    docs += [(300, made(30_000)), (301, None), (302, ""), (303, "?!"), (None, docs[3][1]), (None, None), docs[5], docs[5]]
    items = [(i, made(chance.randint(1, 12))) for i in range(30)]
    items += [(40, None), (41, "..."), (42, "unheard"), (None, "ab cd"), (3, "another text of three"), items[4], (43, items[4][1])]
    return docs, items


def frames(spark, docs, items):
    extra = ("clash", 1, 2)
    return (
        spark.createDataFrame([(*d, *extra) for d in docs], "doc_id LONG, text STRING, terms STRING, n INT, item_id INT").repartition(6),
        spark.createDataFrame([(*i, *extra) for i in items], "item_id LONG, text STRING, term STRING, query INT, doc_id INT"),
    )


@pytest.mark.parametrize("block_terms", [20_000, 60])
def test_ranks_equal_a_plain_loop(spark, texts, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    found = [tuple(row) for row in rank_documents(*frames(spark, *texts)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_ranks(*texts)


def test_empty_tables(spark, texts):
    docs, items = texts
    assert rank_documents(*frames(spark, [], items)).count() == 0
    assert rank_documents(*frames(spark, docs, [])).count() == 0


def test_shared_sums_equal_direct_ones():
    chance = random.Random(1)
    queries = [chance.sample(range(40), chance.randint(1, 25)) for _ in range(60)]
    shared = SharedTerms(40, queries)
    assert shared.pairs and sum(map(len, shared.queries)) + len(shared.pairs) < sum(map(len, queries))
    parts = np.random.default_rng(2).integers(0, 1000, (40, 9))
    assert (shared.scores(parts) == np.stack([parts[query].sum(axis=0) for query in queries])).all()


def test_benchmark_query_equals_a_plain_loop(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()
    assert {tuple(row) for row in benchmark_sources(spark, root).collect()} == plain_ranks(docs, items)
