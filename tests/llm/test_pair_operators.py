"""Operators that compare texts or vectors, against plain loops over all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from comarca.llm import repeated_passages as passages
from comarca.llm import similarity_join
from comarca.llm.components import connected_components
from comarca.llm.embedding_links import RECALL, link_embeddings, recall
from comarca.llm.repeated_passages import repeated_passages, without_passages
from comarca.llm.similarity_join import similar_texts, without_similar
from comarca.llm.words import SPACE, shingle_sets, words_of

DOCS = "doc_id long, text string, id string, n int, g string"  # the last three clash with inner names


def components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def sample_texts(seed=1):
    """Made-up texts: random ones, near copies of some, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    texts = [" ".join(word() for _ in range(rng.randint(5, 120))) for _ in range(25)]
    for _ in range(60):
        words = rng.choice(texts[:8]).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    long = " ".join(word() for _ in range(6000))
    return [*texts, None, "", " \n\t", "one", "ONE", "one two", "É é", "é é", long, long + " end", "x" * 300_000]


def test_similar_texts_match_all_pairs(spark):
    texts = sample_texts()
    rows = [(i + 3, t, "x", 1, None) for i, t in enumerate(texts)]
    sets = {i: shingles(t) for i, t, *_ in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    expected = components(sets, links)
    found = similar_texts(spark.createDataFrame(rows, DOCS)).collect()
    assert len(links) > 100
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), expected[i]) for i in sorted(sets)]


def test_similar_texts_with_repeated_and_missing_ids(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(1, text, "", 0, ""), (1, text, "", 0, ""), (4, text, "", 0, ""), (None, text, "", 0, ""), (6, "z", "", 0, "")], DOCS)
    groups = similar_texts(docs)
    assert sorted((r.doc_id or 0, r.component_id) for r in groups.collect()) == [(0, 1), (1, 1), (1, 1), (4, 1), (6, 6)]
    kept = without_similar(docs, groups)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 6]
    assert similar_texts(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 150)}


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(4)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage, alone = line(60), [line(40) for _ in range(6)]
    near = passage.replace(passage.split()[30], "other", 1)
    rows = [
        (1, f"{alone[0]}\n{passage}"),
        (2, f"{passage}\n{alone[1]}\nshort"),
        (3, f"{alone[2]}\n{near}\n{alone[3]}"),
        (4, passage),
        (5, f"{alone[4]}\n{alone[4]}"),
        (5, alone[5]),
        (6, "short\nshort"),
        (7, None),
        (8, ""),
        (None, passage),
    ]
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], DOCS)
    found = repeated_passages(docs)
    places = [(1, 1, 1, False), (2, 0, 1, True), (3, 1, 1, True), (4, 0, 1, True), (5, 0, 5, False), (5, 1, 5, True)]
    assert {(r.doc_id, r.line) for r in found.where("removed").collect()} == {p[:2] for p in places if p[3]}
    whole = found.where("n_words = if(doc_id = 5, 40, 60) and word in (0, 40)").distinct()
    assert sorted((r.doc_id, r.line, r.first_doc_id, r.removed) for r in whole.collect()) == places
    kept = without_passages(docs, found)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([
        (0, passage), (1, rows[0][1]), (2, f"{alone[1]}\nshort"), (3, f"{alone[2]}\n{alone[3]}"), (5, alone[4]), (5, alone[5]), (6, "short\nshort"), (7, ""), (8, "")
    ])
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_repeat_whatever_the_lines_around_them(spark):
    rng = random.Random(9)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(n))
    rows, shared = [], [line(50) for _ in range(40)]
    for i, passage in enumerate(shared):
        words = passage.split()
        wrapped = "\n".join(" ".join(words[k : k + 9]) for k in range(0, 50, 9))
        rows += [(3 * i, f"{line(11)} {passage} {line(9)}"), (3 * i + 1, f"{line(90)} {passage} {line(180)}"), (3 * i + 2, f"{line(8)}\n{wrapped}\n{line(7)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    places = {(r.doc_id, r.first_doc_id) for r in found.collect()}
    assert places >= {(i, i - i % 3) for i in range(120)}
    assert all(a // 3 == b // 3 for a, b in places)
    texts = {r.doc_id: r.text.split() for r in without_passages(docs, found).collect()}
    for i, text in rows:
        if i % 3 == 0:
            assert texts[i] == text.split()
        else:  # a run of 20 words goes at least, and a few words beside the passage at most
            assert len(text.split()) - 65 <= len(texts[i]) <= len(text.split()) - 20


@pytest.mark.parametrize("block", [2048, 40])
def test_near_copies_of_a_passage_are_all_linked(spark, monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK", block)
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    original = [word() for _ in range(100)]
    texts = [" ".join(original)]
    for _ in range(150):
        copy = list(original)
        for i in rng.sample(range(100), 2):
            copy[i] = word()
        texts.append(" ".join(copy))
    sets = dict(enumerate(map(shingles, texts)))
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert set(components(sets, links).values()) == {0}
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id, r.first_doc_id) for r in found.where("n_words = 100").collect()} == {(i, 0) for i in sets}


def test_places_where_passages_meet_are_bounded(spark):
    bands = spark.range(1000).selectExpr("id as pid", "explode(array(1L, 2L, 10L + id div 2)) as band")
    places = {}
    for r in passages._meetings(bands, 100).collect():
        places.setdefault(r.place, set()).add(r.pid)
    assert max(map(len, places.values())) <= 250
    assert len({pair for p in places.values() for pair in combinations(sorted(p), 2)}) == 1000 * 999 // 2


@pytest.mark.parametrize("copies", [1, 40])
def test_embedding_links_match_all_pairs(spark, copies):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    x = np.concatenate([rng.normal(size=(60, 16)), *(c + rng.normal(size=(15, 16)) * 0.2 for c in centres), np.repeat(centres[:1], copies, 0)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    parts = components(range(len(x)), list(zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True)))
    expected = [(i, int(near[i].sum()), parts[i], parts[i] == i) for i in range(len(x))] + [(1000 + i, 0, 1000 + i, True) for i in range(len(odd))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    assert near.sum() > 100
    assert sorted(map(tuple, link_embeddings(vectors).collect())) == expected
    assert link_embeddings(vectors.limit(0)).count() == 0


def test_embeddings_of_every_length_are_linked(spark):
    vectors = [[1.0, 2.0], [2.0, 4.0], [1.0, 0.0], [1.0, 2.0, 0.0], [1.0, 2.0, 0.1], [1.0, 2.0, 0.1], [0.0, 0.0, 1.0], [5.0]]
    found = link_embeddings(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [
        (0, 1, 0), (1, 1, 0), (2, 0, 2), (3, 2, 3), (4, 2, 3), (5, 2, 3), (6, 0, 6), (7, 0, 7)
    ]


def test_a_large_group_does_not_hide_lost_small_ones():
    large, small = {i: 5000 for i in range(300)}, {1000 + i: 3 for i in range(20)}
    assert recall(large | small, large) == 0
    assert recall(large | small, large | {i: 2 for i in small}) == pytest.approx(2 / 3)
    assert recall(large | small, large | small) == 1 > RECALL > recall(large | small, small)
    assert recall({1: 0}, {}) == 1


def test_frequent_shingles_are_counted_in_every_text(spark):
    # The phrase stands only in texts that a sample of every second one leaves out.
    phrase = "pmod(xxhash64(id), 2) = 1 and id % 50 = 0"
    docs = spark.range(17_000).selectExpr("id", f"if({phrase}, 'all rights are reserved here', concat('w', id, ' a b c d')) as text")
    values, _ = shingle_sets(words_of(pa.array(["all rights are reserved here"]), SPACE), 5)
    often = similarity_join._frequent(docs, 5)
    assert often[similarity_join.slot(values)].all() and often.sum() == 1


def test_widespread_shingles_are_not_looked_up_by_every_text(spark):
    # Token 0 is in every group, and each of the others in two texts of different groups.
    rows = [(t, i, i, 100, 5) for i in range(40) for t in [0, *range(10 * (i // 2) + 1, 10 * (i // 2) + 7)]] + [(-1, 7, 7, 100, 5)]
    asked = similarity_join._asked(spark.createDataFrame(rows, "token long, id long, g long, n long, least int")).collect()
    assert len(asked) == 40 * 7
    assert all(r.spared for r in asked if r.token == 0) and sum(r.spared for r in asked) == 40 * 4
    assert {r.least for r in asked} == {1}


def test_similar_texts_with_widespread_phrases_match_all_pairs(spark):
    """Made-up texts: pairs of near copies, all with some of the same few phrases."""
    rng = random.Random(5)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    phrases, rows = [line(6) for _ in range(12)], []
    for i in range(0, 240, 2):
        text = " ".join(f"{line(rng.randint(3, 9))} {p}" for p in rng.sample(phrases, 6))
        words = text.split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = "other"
        rows += [(i, text), (i + 1, " ".join(words))]
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert 60 < len(links) < 120
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == components(sets, links)


def test_texts_without_a_wanted_id_are_left_out_before_the_join(spark):
    docs = spark.range(20_000).selectExpr("id", "'text' as text")
    wanted = docs.where("id % 100 = 7").select("id")
    kept = {r.id for r in similarity_join._with_ids(docs, wanted, 200).collect()}
    assert kept >= set(range(7, 20_000, 100)) and len(kept) < 1000
    assert similarity_join._with_ids(docs, wanted.limit(0), 0).count() == 0
