"""Operators that read each text alone, against plain versions, exact round
trips and held-out rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from comarca.llm import language_id, quality
from comarca.llm.decontamination import find_benchmark, without_benchmark
from comarca.llm.licenses import PHRASES, scan_licenses
from comarca.llm.pieces import decode_ids, encode_texts, read_vocabulary, segment, word_cuts
from comarca.llm.sharding import shard_rows
from comarca.llm.url_filter import filter_urls

DOCS = "doc_id long, text string, id string, n int, ids string"  # the last three clash with inner names
ODD = [None, "", " \n ", "...", "É", "x" * 100_000, "😀 \x00 tab\tend ", "  two  spaces "]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_words_match_a_plain_scan(spark, block_bytes):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("ab1é", k=2)) for _ in range(n))
    items = [(i, text(rng.choice([3, 12, 30]))) for i in range(12)] + [(50, None), (51, ""), (52, "..."), (1, text(15))]
    texts = [text(40) + " " + rng.choice(items[:12])[1].upper() + "; " + text(5) for _ in range(30)] + [text(60) for _ in range(20)] + ODD
    windows = {}
    for item, t in items:
        w = words(t)
        for i in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    expected = []
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        expected.append((i, len(w), len(hit), sorted(found)))
    docs, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    rows = find_benchmark(docs, benchmark, block_bytes=block_bytes).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows) == expected
    assert all(r.longest_stretch == max((b - a for a, b in zip(r.spans[::2], r.spans[1::2], strict=True)), default=0) for r in rows)
    clean = without_benchmark(docs, benchmark, block_bytes=block_bytes)
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, _, n, _ in expected if not n]
    assert clean.columns == docs.columns


def test_license_phrases_and_templates(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = ["MIT license, mit-License; general public license", notice, "under the GNU General  Public\nLicense", "Licensed under CC BY-SA 4.0.", "apache", *ODD]
    rows = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = words(t)
        places = sorted(k for p in PHRASES.values() for k in range(len(w)) if w[k : k + len(p.split())] == p.split())
        assert (rows[i].n_words, rows[i].places) == (len(w), places)
    assert rows[0].phrases == ["gpl", "mit"]
    assert [(s.label, s.first, s.last, s.score) for s in rows[1].spans] == [("apache", 0, 7, 1.0)]
    assert [s.label for s in rows[3].spans] == ["cc-by-sa"]


def test_pieces_spell_every_text_again(spark):
    vocabulary = read_vocabulary()
    texts = ["The weather is nice.", "Übermäßig großes Wort", "a\nb  c", *ODD]
    encoded = encode_texts(table(spark, texts), vocabulary, n=3)
    rows = {r.doc_id: r for r in decode_ids(encoded, vocabulary).collect()}
    assert [rows[i].text for i in range(len(texts))] == [t or "" for t in texts]
    losses = [o.loss for o in rows[0].others]
    assert len(losses) == 2 and 0 <= losses[0] <= losses[1]


def test_best_cuts_match_all_cuts():
    vocabulary = read_vocabulary()

    def cuts(word):
        if not word:
            yield 0.0, []
        for j in range(1, len(word) + 1):
            piece = vocabulary.pieces.get(word[:j])
            if piece:
                yield from ((piece[1] + s, [piece[0], *ids]) for s, ids in cuts(word[j:]))

    for word in (b" the", b" reading", b" aaaa", b"tion"):
        best = sorted(cuts(word), key=lambda c: -c[0])[:4]
        assert [s for s, _ in segment(word, vocabulary, 4)] == pytest.approx([s for s, _ in best])


def test_cuts_of_many_words_match_those_of_each():
    vocabulary = read_vocabulary()
    words = [b" the", b" readingly", b"aaaa", b"", b" ", b"\n\n\t x", " größer 😀".encode(), b" " + b"x" * 300, b" zq" * 60, b"7"]
    ids, count, score, loss = word_cuts(pa.array(words, pa.large_binary()), vocabulary)
    for word, own, s, second in zip(words, np.split(ids, np.cumsum(count)[:-1]), score, loss, strict=True):
        best = [*segment(word, vocabulary, 2), (-np.inf, [])]
        assert b"".join(vocabulary.texts[i] for i in own) == word
        assert s == pytest.approx(best[0][0]) and second == pytest.approx(s - best[1][0])


def test_shards_are_even_and_mostly_stay(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', concat('é', id)) as text", "1 as cell")
    docs = docs.union(spark.createDataFrame([(None, None, 1), (7, "é7", 1), (7, "é7", 1)], "doc_id long, text string, cell int"))
    rows = shard_rows(docs, 16).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 5003 and set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(16) for k in range(sizes[s])]
    known = {r.doc_id: r for r in rows}
    assert (known[7].size, known[7].text_crc32) == (4, zlib.crc32("é7".encode()))
    assert known[None].size == 1
    loose = {r.doc_id: r.shard for r in shard_rows(docs, 16, slack=0.5).collect()}
    more = {r.doc_id: r.shard for r in shard_rows(docs, 17, slack=0.5).collect()}
    assert sum(loose[i] != more[i] for i in loose) < 0.25 * len(loose)
    assert shard_rows(docs.limit(0), 4).count() == 0


def test_url_rules_and_model(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("block", "net", "/")]
    urls = ["http://A.com/x/1?q", "http://b.a.COM/x", "https://xa.com/x/", "http://a.net/", "http://com", None, "no url", "http://", "ftp://site.org/x"]
    urls += [f"http://good{i}.com/news/{i}" for i in range(40)] + [f"http://casino{i}.net/win/{i}" for i in range(40)]
    urls += ["http://good.org/news/5", "http://casino.org/win/5"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(9)] == [
        ("a.com", "/x/1", "a.com/x/"), ("b.a.com", "/x", "com/"), ("xa.com", "/x/", "com/"), ("a.net", "/", "net/"), ("com", "", None), ("", "", None), ("", "", None), ("", "", None), ("site.org", "/x", None)
    ]
    assert [rows[i].verdict for i in (0, 1, 3, 5, 6, len(urls) - 2, len(urls) - 1)] == ["block", "allow", "block", "block", "block", "allow", "block"]
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(5)
    own = {"en": "the house and water with other people think about", "es": "la casa y el agua con otra gente que piensa sobre"}
    text = lambda lang: " ".join(rng.choices(own[lang].split(), k=30))
    known = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["en", "es"] * 60)], "doc_id long, text string, lang string")
    model = language_id.fit(known, "doc_id", "text", "lang")
    texts = [text("en"), text("es"), text("en") + " " + text("en") + " " + text("es"), *ODD]
    rows = {r.doc_id: r for r in language_id.identify_languages(table(spark, texts), model).collect()}
    assert [rows[i].lang_pred for i in range(7)] == ["en", "es", "en", "und", "und", "und", "und"]
    assert 0.5 < rows[2].score < 0.85 < rows[0].score
    kept = language_id.with_language(table(spark, texts), model)
    assert {0, 1, 2} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id between 3 and 6").count() == 0
    nothing = language_id.fit(known.limit(0), "doc_id", "text", "lang")
    assert {r.lang_pred for r in language_id.identify_languages(known, nothing).collect()} == {"und"}


def test_every_labelled_text_counts_for_the_quality_model(spark):
    docs = spark.range(13_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'plain words', 'loud words!') as text", "id % 2 = 0 as quality")
    # One very long text, which a sample of every second one leaves out.
    left_out = docs.where("pmod(xxhash64(doc_id), 2) = 1").first().doc_id
    docs = docs.selectExpr("doc_id", f"if(doc_id = {left_out}, repeat('long ', 100000), text) as text", "int(quality) as quality")
    assert quality.fit(docs.drop("quality"), docs.drop("text"), part_rows=100).high[-1] > np.log1p(11)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(40)) + "."
    bad = lambda: " ".join(word() + "$$%" for _ in range(40))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs.drop("quality").where("doc_id < 300"), docs.drop("text"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] >= quality.CUT) == bool(i % 2) for i in range(300, 400))
    parts = quality.fit(docs.drop("quality").where("doc_id < 300"), docs.drop("text"), part_rows=20)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, parts).collect()}
    assert all((scores[i] >= quality.CUT) == bool(i % 2) for i in range(300, 400))
    odd = quality.score_quality(table(spark, ODD), quality.fit(docs.limit(0), docs.limit(0))).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
