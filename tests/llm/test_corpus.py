"""Corpus operators against plain versions, on small made-up texts with odd rows among them."""

import os
import random
import zlib
from collections import Counter, defaultdict
from html import escape

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillage.llm import (
    decontamination,
    language_id,
    line_dedup,
    nearest,
    packing,
    page_text,
    shingle_join,
    span_dedup,
    token_counts,
    toxicity,
)

WORDS = [a + b + c for a in "bdfgklmnprst" for b in ("a", "e", "io", "u") for c in ("", "n", "rt", "lly")]
# The last columns have names that operators use inside.
SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, score INT, hash STRING, id INT, _runs INT, _held INT"


def prose(chance: random.Random, sentences: int) -> str:
    made = [" ".join(chance.choices(WORDS, k=chance.randint(6, 14))).capitalize() + "." for _ in range(sentences)]
    return "\n".join(" ".join(made[i : i + 2]) for i in range(0, len(made), 2))


def made_up_documents() -> list[tuple[int | None, str | None]]:
    chance = random.Random(7)
    texts = [prose(chance, chance.randint(1, 20)) for _ in range(50)]
    for i in range(12):  # near copies that lose, change or gain words
        words = texts[i].split(" ")
        words[chance.randrange(len(words))] = "changed"
        texts.append(" ".join(words[: len(words) - i % 3]))
    texts += [texts[3], texts[3], texts[4] + "\n" + texts[5], prose(chance, 4000), "One", "one", "  \n ", "!?"]
    rows = list(enumerate(texts))
    return [*rows, (200, None), (201, ""), (None, texts[6]), (None, None), rows[8], rows[8], (9, texts[10])]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    extra = (3, "h", 1, 2, 3)
    made = [(i, t, "aa" if (i or 0) % 2 else None, "s", len(t or ""), *extra) for i, t in rows]
    return spark.createDataFrame(made, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def pairs(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def plain_classes(rows, size: int, percent: int) -> Counter:
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        spans = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append(spans or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for (doc_id, _), g in zip(rows, group, strict=True):
        ids[g].append(doc_id)
    least = {g: min((i for i in own if i is not None), default=None) for g, own in ids.items()}
    return Counter((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_near_copy_classes_equal_all_pairs(docs, rows, size, percent):
    found = shingle_join.near_copies(docs, size, percent).drop("doc_key")
    assert pairs(found) == plain_classes(rows, size, percent)


def test_whole_sets_are_only_compared_where_sketches_are_alike(spark, monkeypatch):
    chance = random.Random(3)  # all texts are made up
    passage, copied = (chance.choices(WORDS, k=k) for k in (2200, 1023))
    texts = [passage + chance.choices(WORDS, k=800) for _ in range(2)]
    texts += [copied, copied + chance.choices(WORDS, k=20)]  # their sketches differ in length
    stored = {}

    def saved(df, label, save=shingle_join.saved):
        stored.setdefault(label, []).append(save(df, label))
        return stored[label][-1]

    monkeypatch.setattr(shingle_join, "saved", saved)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id LONG, text STRING")
    found = shingle_join.near_copies(docs, 4, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 1, 2: 2, 3: 2}
    assert sum(df.count() for df in stored["compared-sets"]) == 2


def test_one_row_of_each_class_stays(docs, no_docs, rows):
    kept = shingle_join.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    with_words = [r for r in rows if (r[1] or "").split()]
    classes = {c for _, n, c in plain_classes(rows, 5, 80) if n}
    assert kept.count() == len(classes) + len(rows) - len(with_words)
    assert shingle_join.keep_one_of_each_class(no_docs).count() == 0


def plain_lines(rows, size: int, words: int) -> dict:
    """Lines left of each document, by checking every run against all earlier ones."""
    documents = sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0))
    seen, left = set(), {}
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for at, end in [(a, a + n) for a in range(len(full)) for n in range(1, size + 1) if a + n <= len(full)]:
            run = tuple(lines[i].strip() for i in full[at:end])
            if len(run) < size and len(" ".join(run).split()) < words:
                continue
            if run in seen:
                gone.update(full[at:end])
            seen.add(run)
        left[doc_id, text] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return left


@pytest.mark.parametrize(("size", "words"), [(3, 10**9), (3, 8), (4, 30)])
def test_repeated_lines_go_from_later_documents(docs, no_docs, rows, size, words):
    rows = [r for r in rows if r[0] != 9]  # two texts under one id have no order of their own
    left = plain_lines(rows, size, words)
    found = line_dedup.remove_repeated_lines(docs.where("doc_id is null or doc_id <> 9"), size, words)
    assert found.columns == docs.columns
    assert pairs(found.select("doc_id", "text")) == Counter((r[0], left[r]) for r in rows)
    assert any(t != kept for (_, t), kept in left.items())
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_one_or_two_long_lines_are_a_run(spark):
    long_one, other = " ".join(WORDS[:30]), " ".join(WORDS[30:35])
    texts = [f"{long_one}\nshort\n{other}", f"own\n{long_one}\nshort", f"{other}\nown", "私たちは毎日この道を歩く", "はい\n私たちは毎日この道を歩く"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    left = dict(line_dedup.remove_repeated_lines(made).select("doc_id", "text").collect())
    assert left == {0: texts[0], 1: "own", 2: texts[2], 3: texts[3], 4: "はい"}


def test_passages_go_from_later_documents_only(spark, no_docs):
    chance = random.Random(3)
    shared, long_one = prose(chance, 8).replace("\n", " "), " ".join(chance.choices(WORDS, k=80))
    own = [prose(chance, 6) for _ in range(4)]
    texts = [own[0] + " " + shared, own[1] + " " + shared + " " + own[2], own[3], f"{long_one}.", f"Ended. {long_one}.", None, ""]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    found = {r["doc_id"]: r for r in span_dedup.remove_repeated_passages(made).collect()}
    assert set(found) == {1, 4}
    assert found[1]["text"].split() == (own[1] + " " + own[2]).split() and found[1]["first_doc_ids"] == [0]
    assert found[4]["text"].split() == ["Ended."]
    assert span_dedup.remove_repeated_passages(no_docs).count() == 0


def test_passages_go_up_to_their_last_short_sentence(spark):
    passage = f"{' '.join(WORDS[:12])}. {' '.join(WORDS[12:24])}. Yes. No way."
    own = [" ".join(WORDS[i : i + 12]) + "." for i in range(30, 90, 12)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    found = span_dedup.remove_repeated_passages(made).select("doc_id", "text", "n_removed")
    assert pairs(found) == Counter([(1, f"{own[2]} {own[3]}", 4)])


@pytest.mark.parametrize("text", ["", "One. Two!  Three\n\nfour", " ".join(WORDS) + ".", "...", "a" * 5000])
def test_sentences_join_to_the_text(text):
    assert "".join(span_dedup.sentences(text)) == text


def edits_in(pattern: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (p != t)))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    chance = random.Random(5)
    for _ in range(300):
        pattern = chance.choices("abc", k=chance.randint(1, 12))
        text = chance.choices("abcd", k=chance.randint(0, 30))
        assert decontamination.closest_end(pattern, text)[0] == edits_in(pattern, text)


def test_benchmark_items_are_found_with_few_edits_only(spark, docs, no_docs):
    chance = random.Random(11)
    items = [" ".join(chance.choices(WORDS, k=n)) for n in (20, 40, 5)]
    near, far = items[1].split(), items[1].split()
    near[7] = "other"
    del near[20], near[30]
    for i in range(0, 40, 4):
        far[i] = "other"
    rest = prose(chance, 10)
    texts = [f"{rest} {items[0].upper()}! {rest}", f"{rest} {' '.join(near)}", " ".join(far), items[2], rest, None]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    bench = spark.createDataFrame([*enumerate(items), (3, None)], "item_id LONG, text STRING")
    for block in (20_000, 1):
        found = decontamination.find_benchmark_passages(made, bench, block_items=block)
        assert pairs(found.select("doc_id", "item_id", "distance")) == Counter([(0, 0, 0), (1, 1, 3), (3, 2, 0)])
    assert decontamination.find_benchmark_passages(no_docs, bench).count() == 0
    assert decontamination.find_benchmark_passages(docs, bench.where("false")).count() == 0


def test_short_items_and_items_without_spaces_are_found(spark):
    items = ["Who built the dam?", "湖の水はどこから流れて来るのですか"]
    texts = ["They asked who built the dam.", "who built a dam", f"昨日{items[1]}と聞いた", "湖の水はどこへ"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id LONG, text STRING")
    found = decontamination.find_benchmark_passages(made, bench)
    assert pairs(found.select("doc_id", "item_id", "distance")) == Counter([(0, 0, 0), (2, 1, 0)])


def test_languages_of_held_out_texts(spark, no_docs):
    chance = random.Random(2)
    made = {"xx": WORDS[:90], "yy": WORDS[90:]}
    rows = [(i, lang, " ".join(chance.choices(made[lang], k=30))) for i in range(60) for lang in made]
    learned = spark.createDataFrame([r for r in rows if r[0] % 4], "doc_id INT, lang STRING, text STRING")
    profiles = language_id.learn_profiles(learned)
    assert all(profiles.closest(text)[0] == lang for i, lang, text in rows if i % 4 == 0)
    assert profiles.closest(None) == profiles.closest("12 !?") == ("und", 0.0)
    assert language_id.learn_profiles(no_docs).closest("text") == ("und", 0.0)


def test_toxic_words_count_in_disguise_but_not_in_excused_phrases(spark, no_docs):
    chance = random.Random(4)
    rows = [(i, prose(chance, 6) + (" You zorgle" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    made = spark.createDataFrame(rows, "doc_id LONG, text STRING, toxic INT")
    lexicon = toxicity.learn_lexicon(made.drop("toxic"), made.drop("text"), exceptions=frozenset({"zorgle fish"}))
    texts = ["a zorgle", "a ZÖRG1E!", "a zоrgle", "a zorgle fish", "zorglesque", "", None]
    odd = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    scores = dict(odd.select("doc_id", toxicity.toxicity(odd, lexicon)).collect())
    assert [scores[i] >= 0.5 for i in range(7)] == [True, True, True, False, False, False, False]
    assert toxicity.learn_lexicon(no_docs, made.drop("text")).weights == {}


def test_page_text_without_furniture_and_site_template(spark):
    def page(i: int, body: str) -> str:
        ad = f'<div class="top ad">Buy {i}</div><script>var t="</p>";</script><!-- <p>no</p> -->'
        return f"<html><head><title>T</title></head><body><nav><ul><li>Menu {i}</ul></nav>{ad}{body}<footer>F</footer>"

    share = '<div><span>Tell your friends</span></div>'
    rows = [(i, "http://a.org/x", page(i, f"<article><h1>Über {i}</h1><p>One<b>two</b>\n &lt;{i}&gt;<p>end{share}</article>")) for i in range(8)]
    rows += [(100, "http://b.org/", page(1, f"<div id=x>{escape('a & b')}<br>c</div>")), (101, None, None), (102, "x", "")]
    rows += [(103, "http://c.org/", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")
    found = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    assert found == {**{i: f"Über {i} Onetwo <{i}> end" for i in range(8)}, 100: "a & b c", 101: "", 102: "", 103: "deep"}


def test_names_only_count_as_a_whole_and_never_against_the_article(spark):
    html = (
        '<body><div class="site-footer">Foot</div><article class="post hero-banner"><p>One.</p>'
        '<div class="market-share"><p>Two.</p></div><div class="share-bar">Share</div></article></body>'
    )
    pages = spark.createDataFrame([(1, "http://a.example/", html)], "page_id LONG, url STRING, html STRING")
    assert page_text.extract_main_text(pages).first()["text"] == "One. Two."


def test_ids_beside_special_tokens_equal_the_whole_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = ["Hello World <| x", "if (A<|B) Return ÉCOLE Straße ΣΑΣ;", "<|endoftext|> Mixed CASE", "plain Text", "İI 漢字 <|"]
    with open(path, "rb") as file:
        encoder = packing.WordEncoder(file.read())
    for text, ids in zip(texts, encoder.encode([text.encode() for text in texts])):
        assert np.frombuffer(ids, np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_template_of_one_section_goes_on_a_large_host(spark):
    box = "<div><span>Write to this section</span></div>"
    rows = [(i, f"http://a.org/{i}", f"<article><p>Text {i}</p>{box if i < 6 else ''}</article>") for i in range(60)]
    rows += [(i, f"http://b.org/{i}", f"<article><p>Same text</p>{box}</article>") for i in range(60, 70)]
    pages = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")
    found = dict(page_text.extract_main_text(pages).select("page_id", "text").collect())
    assert found == {i: f"Text {i}" if i < 60 else "Same text Write to this section" for i in range(70)}


def test_packed_pieces_are_the_tokens_of_each_document(spark, docs, no_docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 4096):
            part = np.array(ids[at : at + 4096], "<u4")
            expected[doc_id, at // 4096, at, len(part), zlib.crc32(part.tobytes())] += 1
    packed = packing.pack_documents(docs).collect()
    assert Counter(tuple(r)[:5] for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(sequences) == -(-sum(r["length"] for r in packed) // 4096)
    assert packing.pack_documents(no_docs).count() == 0


def test_crossover_keeps_every_piece_once():
    chance = random.Random(9)
    sizes = [chance.randint(1, 90) for _ in range(300)]
    one, other = packing.Packing(sizes, 100), packing.Packing(sizes, 100)
    one.best_fit(sorted(range(300), key=lambda p: -sizes[p]))
    other.best_fit(chance.sample(range(300), 300))
    child = packing.crossover(one, other)
    assert sorted(p for pieces in child.bins for p in pieces) == list(range(300))
    assert all(sum(sizes[p] for p in b) + f == 100 and f >= 0 for b, f in zip(child.bins, child.free, strict=True))


@pytest.mark.parametrize("tokenizer", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_come_from_the_cache_once_stored(spark, docs, no_docs, rows, tmp_path, tokenizer):
    cache = str(tmp_path / "cache")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), "rb") as file:
        encode = token_counts.encoder(tokenizer, file.read())
    expected = Counter((i, len((t or "").encode()), encode([t or ""])[0]) for i, t in rows)
    assert pairs(token_counts.count_tokens(docs, cache, tokenizer)) == expected
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for _, t in rows})
    assert pairs(token_counts.count_tokens(docs, cache, tokenizer)) == expected
    assert spark.read.parquet(cache).count() == stored
    assert token_counts.count_tokens(no_docs, cache, tokenizer).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    keys = nearest.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_equal_brute_force_but_for_few(spark):
    chance = np.random.default_rng(1)
    vectors = chance.normal(size=(12_000, 16)).astype(np.float32)
    vectors[500:540] = vectors[100]  # ties go to the smaller ids
    odd = [(90_000, None), (90_100, [0.0] * 16), (90_200, [float("nan")] * 16), (90_300, [1.0]), (90_400, [None] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["score"], r["vec_id"]))
    assert set(found) == set(range(0, 12_000, 100))
    hits = 0
    exact = vectors.astype(np.float64)
    for query, near in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(len(exact)), distance))[:10]
        hits += len(set(best.tolist()) & {v for _, v in near})
        assert near == sorted(near) and all(abs(distance[v] - s) < 1e-12 for s, v in near)
    assert hits >= 0.9 * 10 * len(found)
    assert [v for _, v in found[100]] == list(range(500, 510))
    assert nearest.nearest_neighbours(table.where("false")).count() == 0


def test_clean_texts_stay_beside_one_with_a_benchmark_item(spark, tmp_path):
    item = " ".join(WORDS[:20])
    spark.createDataFrame([(1, item)], "item_id LONG, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"So {item}"), (None, "clean"), (5, item), (5, "clean too"), (6, None)]
    made = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    left = corpus_pipeline.drop_benchmark_passages(spark, made, str(tmp_path))
    assert pairs(left) == Counter([rows[1], rows[3], rows[4]])


def test_texts_unlike_every_language_are_dropped(spark):
    rows = [(1, "lle bart", "aa"), (2, "ωψξ ωψξ", None), (3, "12", None), (4, "bart", None)]
    made = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    assert pairs(corpus_pipeline.keep_known_languages(spark, made, "")) == Counter([rows[0], rows[3]])


def test_pipeline_keeps_columns_and_clean_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    item = docs.where("doc_id = 20").select(F.lit(1).cast("long").alias("item_id"), "text")
    item.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(21, 50)) <= ids and not ids & {20, 200, 201}
