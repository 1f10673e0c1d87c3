"""The corpus jobs on small made-up tables, against plain computations of the same
results. Texts, people and numbers here are invented for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from replenish.llm import byte_bpe, merkle, page_text, personal_data, preference_chat, toxicity
from replenish.llm.components import connected_components
from replenish.llm.near_duplicates import near_duplicates
from replenish.llm.packing import pack, plan_sequences, token_pieces
from replenish.llm.quality import score_quality
from replenish.llm.top_matches import top_matches
from replenish.llm.toxicity import score_toxicity

#: Null, empty, blank and very long texts, repeated rows, a repeated and a null id.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (4, "one two"), (4, "three"), (None, "four five six"),
       (5, "long words " * 20_000), (6, "x" * 3_000), (7, "é́ü 漢字 \U0001f600\x1c\x85 a\r\n\n b"), (8, "ONE two")]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows, with extra columns whose names the jobs use themselves."""
    rows = [(i, t, 7, "x", 3) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, spans string, component int")


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    texts = []
    families = [(draw.randrange(3, 90), draw.randrange(1, 6), 4) for _ in range(25)]
    for words, copies, edits in [*families, (120, 60, 8)]:
        base = [f"w{draw.randrange(400)}" for _ in range(words)]
        for _ in range(copies):
            copy = base[draw.randrange(1 + words // 20) :]
            for _ in range(draw.randrange(edits)):
                copy[draw.randrange(len(copy))] = f"v{draw.randrange(400)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} for w in map(str.split, texts)]
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    found = {r["doc_id"]: r for r in near_duplicates(docs, shingle_words=4).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == lowest
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_near_duplicates_of_odd_rows(odd, none):
    found = near_duplicates(odd, shingle_words=4).collect()
    assert len(found) == len(ODD)
    by = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found}
    assert {(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (8, 1, 4, False)} <= by
    assert near_duplicates(none).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}
    }


def test_packing_places_every_token(spark, odd, none):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = pack(token_pieces(odd, tokenizer)).collect()
    assert len({r["doc_id"] for r in rows}) == len({i for i, _ in ODD})
    sequences: dict[int, list] = {}
    for row in rows:
        assert len(row["ids"]) == 4 * row["length"]
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024
    assert pack(token_pieces(none, tokenizer)).count() == 0


def _best_fit_decreasing(counts, capacity):
    rooms: list[int] = []
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


def test_plans_hold_all_pieces_in_few_sequences():
    draw = random.Random(5)
    planned = plain = 0
    for _ in range(60):
        capacity = draw.randrange(8, 60)
        counts = {draw.randrange(1, capacity): draw.randrange(1, 50) for _ in range(draw.randrange(1, 12))}
        plan = plan_sequences(counts, capacity)
        packed: dict[int, int] = {}
        for held, n in plan:
            assert sum(length * each for length, each in held.items()) <= capacity
            for length, each in held.items():
                packed[length] = packed.get(length, 0) + each * n
        assert packed == counts
        planned += sum(n for _, n in plan)
        plain += _best_fit_decreasing(counts, capacity)
    assert planned <= plain


def test_byte_bpe_equals_the_tokenizer_library(odd, none):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(odd, path), path).collect()
    expected = sorted((i or 0, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in ODD)
    assert sorted((r["doc_id"] or 0, r["ids"], bytes(r["decoded"])) for r in found) == expected
    at_once = byte_bpe.encode(odd, path, round_trip=True).collect()
    assert sorted((r["doc_id"] or 0, r["ids"], bytes(r["decoded"])) for r in at_once) == expected
    assert byte_bpe.encode(none, path).count() == 0


def test_page_text_of_articles_and_of_frames(spark):
    article = "<nav><a>Home</a></nav><article class=post><header><h1>T &amp; U</h1></header><p>a <b>b</b>\n c<p>d</article><footer>f"
    frames = [f"<body><p>Menu<div>own {i}</div><p>Bottom</body>" for i in range(3)]
    rows = [(1, "http://a.example/x", article), (2, None, None), (3, "http://a.example/y", ""), (4, "", "plain < text")]
    rows += [(10 + i, "http://b.example/p", page) for i, page in enumerate(frames)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert found == {1: "T & U\na b c\nd", 2: "", 3: "", 4: "plain < text", 10: "own 0", 11: "own 1", 12: "own 2"}
    assert page_text.main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("parts", ["3", "8"])
def test_pages_of_small_hosts_lose_their_frames(spark, parts):
    urls = [f"http://{host}.example/p{i}" for host in "abcdef" for i in range(2)] + [None] * 3
    rows = [(i, url, f"<p>Menu {(url or '')[:8]}<div>own {i}</div><p>Bottom") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {i: f"own {i}" for i in range(len(urls))}


def test_comparison_decides_which_marked_elements_are_text(spark):
    notice = "<article><p>Shop closed on Monday</article>"
    pages = [f"{notice}<div><p>A long report on subject {i}, {'and more ' * i}to read</div>" for i in (1, 2)]
    pages += [f"<article><p>Story {i}, told at some length here<p>On</article>{notice}" for i in (3, 4)]
    copies = [f"<article><p>The same story<p>On</article><p>Seen {i}" for i in (5, 6)]
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages, 1)]
    rows += [(i, f"http://b.example/{i}", page) for i, page in enumerate(copies, 5)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        1: "A long report on subject 1, and more to read",
        2: "A long report on subject 2, and more and more to read",
        3: "Story 3, told at some length here\nOn",
        4: "Story 4, told at some length here\nOn",
        5: "The same story\nOn",
        6: "The same story\nOn",
    }


def test_shared_lines_of_long_and_of_random_pages():
    draw = random.Random(5)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(12))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        found = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == longest[-1][-1] and all(line in rest for line in found)
    lines = list(range(10_000))
    other = draw.sample(lines, len(lines))
    assert 150 < len(page_text.shared_lines(lines, other)) < 250


def test_shared_lines_are_a_longest_common_subsequence():
    assert page_text.shared_lines(list("axbyc"), list("abzc")) == {0, 2, 4}
    assert page_text.shared_lines(list("abc"), []) == set()


def test_preferences_share_their_prompt(spark):
    turn = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No.")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]), (4, [("user", None)], [(None, "x")])]
    pairs = spark.createDataFrame(rows, f"pair_id long, chosen {turn}, rejected {turn}")
    found = {r["pair_id"]: r for r in preference_chat.format_preferences(pairs).collect()}
    assert found[1]["prompt"] == "<|user|>\nWhy?<|end|>\n"
    assert found[1]["chosen"] == "<|assistant|>\nBecause.<|end|>\n"
    assert [tuple(m) for m in found[1]["rejected_mask"]] == [(14, False), (3, True), (8, True)]
    assert (found[2]["prompt_turns"], found[2]["chosen"], found[2]["rejected"]) == (2, "", "")
    assert (found[3]["prompt"], found[3]["chosen"]) == ("", "")
    assert preference_chat.format_preferences(pairs.limit(0)).count() == 0


def test_fingerprints_locate_edits(spark, odd, none):
    rows = [("a b.\nc d.\ne f.", "a b.\nc x.\ne f."), ("same", "same"), (None, ""), ("q", "r")]
    pairs = spark.createDataFrame(rows, "a string, b string")
    marks = pairs.select(merkle.fingerprint(pairs["a"]).alias("a"), merkle.fingerprint(pairs["b"]).alias("b"))
    found = marks.select(
        merkle.likeness(marks["a"], marks["b"]).alias("like"), merkle.edited_paragraphs(marks["a"], marks["b"]).alias("where")
    ).collect()
    assert [round(r["like"], 2) for r in found] == [0.67, 1.0, 1.0, 0.0]
    assert [r["where"] for r in found[:2]] == [[1], []]
    follows = merkle.with_next_text(odd).collect()
    assert len(follows) == len(ODD)
    assert {r["next_text"] for r in follows if r["doc_id"] == 5} == {"x" * 3_000}
    assert {r["next_text"] for r in follows if r["doc_id"] == 8} == {"four five six"}
    assert merkle.with_next_text(none).count() == 0


def test_personal_data_is_found_and_masked(spark, odd, none):
    text = "Mail ann@b.example.com or call +1 (212) 555-0199; ip 10.0.0.1, not 10.0.0.999; card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, "nothing 12 here"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert found[1]["masked_text"] == "Mail [email] or call [phone]; ip [ip], not 10.0.0.999; card [card]."
    assert all(s["base"] for s in found[1]["spans"])
    assert (found[2]["masked_text"], found[3]["masked_text"]) == ("nothing 12 here", None)
    kept = personal_data.find_personal_data(odd)
    assert kept.count() == len(ODD) and {"score", "component"} <= set(kept.columns)
    assert personal_data.find_personal_data(none).count() == 0


def test_personal_data_in_other_forms_is_masked(spark):
    # made-up addresses and numbers
    texts = {
        "Write to ann (at) example (dot) com today.": "Write to [email] today.",
        "bob.ray[at]mail.example.org": "[email]",
        "Call (212) 555-0199 now, or phone 030 5550 1234.": "Call [phone] now, or phone [phone].",
        "The server 192 . 0 . 2 . 17 is down.": "The server [ip] is down.",
        "Card 4111.1111.1111.1111, not 4111.1111.1111.1112.": "Card [card], not 4111.1111.1111.1112.",
    }
    same = ["Look @ this. And that.", "On 2024-01-05 12:30", "No. 4111 1111 1111 1112", "1. 2. 3. 4", "id 123456789012"]
    texts |= {text: text for text in same}
    plain = [f"Mail x{i}@example.com or +1 212 555 {1000 + i}; no. 4111 1111 1111 {1112 + 10 * i}." for i in range(300)]
    for others in ([], plain):
        docs = spark.createDataFrame([(text,) for text in [*texts, *others]], "text string")
        found = {r["text"]: r["masked_text"] for r in personal_data.find_personal_data(docs).collect()}
        assert {text: found[text] for text in texts} == texts


def test_candidates_are_learned_from_all_texts(spark, monkeypatch):
    # made-up addresses of different length, each in one of many texts
    rare = [f"{'a' * n}@b.example" for n in range(1, 16)]
    texts = spark.range(60_000).selectExpr("concat('nothing ', id) text")
    seen = []
    fit = personal_data.fit_trees
    monkeypatch.setattr(personal_data, "fit_trees", lambda rows, *others: seen.extend(rows.tolist()) or fit(rows, *others))
    personal_data.learn_candidates(texts.union(spark.createDataFrame([(t,) for t in rare], "text string")))
    assert all(row in seen for text in rare for row, _ in personal_data.examples(text))


def test_strict_patterns_equal_plain_searches():
    draw = random.Random(1)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3_000):
        text = "".join(draw.choice("ab.@-1 ") for _ in range(25))
        spans = [(s, e) for s, k, e in personal_data.base_spans(text) if k == 0]
        assert spans == [m.span() for m in email.finditer(text)]


def test_top_matches_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-3, 4, (600, 5)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1.0] * 5), (900, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_matches(table, table.filter("vec_id % 50 = 0 and vec_id < 600")).collect()
    expected = set()
    for query in range(0, 600, 50):
        score = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:10]
        expected |= {(query, rank, int(i), int(score[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected
    assert top_matches(table, table.limit(0)).count() == 0


def test_queries_of_top_matches_do_not_pass_the_driver(spark):
    table = spark.range(200).selectExpr("id vec_id", "array(double(id % 7), double(id % 5)) vector")
    plan = top_matches(table, table.filter("vec_id % 20 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_misspelled_terms_and_stems():
    lexicon = toxicity.Lexicon(("dreadful", "oaf"), ("blarg",), ("dreadfull",))
    words = ["dreadful", "dreadfvl", "dreaful", "dreadfull", "dread", "oaf", "oat", "blargish", "calm"]
    assert [lexicon.match(w) for w in words] == [0, 1, 1, None, None, 0, None, toxicity.STEM, None]


@pytest.mark.parametrize(("different", "copies"), [(0, 4_000), (2_500, 0)])
def test_rare_toxic_terms_are_learned(spark, different, copies):
    """Neither copies of one toxic text nor many other toxic texts hide a term."""
    draw = random.Random(4)

    def text(word):  # invented insults among invented words
        return " ".join([*(f"w{draw.randrange(900)}" for _ in range(15)), word])

    toxic = [text("grumblehead") for _ in range(18)] + [text("snorkface") for _ in range(different)]
    toxic += [text("snorkface")] * copies
    texts = toxic + [text("calm") for _ in range(max(1_000, different))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts))], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert [lexicon.match(word) for word in ("grumblehead", "calm", "w7")] == [0, None, None]


def test_scores_separate_held_out_texts(spark, odd, none):
    draw = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{draw.randrange(900)}" for _ in range(40)]
        toxic, good = i % 4 == 0, i % 3 > 0
        if toxic:  # invented insults
            words[5] = words[20] = draw.choice(["snorkface", "grumblehead"])
        rows.append((i, " ".join(words) if good else " | ".join(words[:3]) * 9 + " ".join(words)))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scores, column in ((score_quality(docs, known), 1), (score_toxicity(docs, known), 2)):
        found = scores.collect()
        assert np.mean([(r["score"] >= 0.5) == labels[r["doc_id"]][column] for r in found]) > 0.97
    for score in (score_quality, score_toxicity):
        assert {r["score"] for r in score(odd, known.limit(0)).collect()} == {0.5}
        assert score(odd, known).count() == len(ODD)
        assert score(none, known).count() == 0


@pytest.mark.parametrize("labels", [[], [(4, None)], [(99, 1)], [(4, 1), (7, 1), (8, 1)]])
def test_all_documents_stay_when_labels_teach_nothing(spark, odd, scratch, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, odd, scratch).count() == len(ODD)
