"""Repeated passages: stretches of words that stand in several places of a corpus.

Each text is cut in three ways. Its lines are one, as paragraphs are often copied
whole. The others ignore line breaks: stretches between words chosen by their hash,
so that cuts fall alike in every copy, and overlapping runs of ``least_words`` words
that begin at such words. Any 50 words in a row that stand elsewhere too hold a run
that begins alike in both places, for runs of 20 words.

Runs are compared for equality. For lines and stretches, MinHash signatures of their
word shingles are cut into bands; those that share a band are compared by their exact
Jaccard similarity, and components of the links say which are one passage. With 10
bands of 2 hashes, a pair at a similarity of 0.75 shares a band in 99.97 of 100 cases.

A 64-bit key names equal passages, so that places, bands and texts move only for
keys that need them: bands are dealt out once with nothing but keys, places once, and
texts only for passages that share a band. Tasks give the bands of a passage that they
meet again only once. All passages of a band are compared with each other, in blocks of
bounded size of which every two meet in one place, and bands with the same passages are
compared once. Only links that join what all links would are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.components import connected_components
from comarca.llm.tables import stored
from comarca.llm.words import (
    SPACE,
    U,
    Words,
    find_words,
    mix,
    ragged,
    run_sums,
    shingle_sets,
    slices,
    text_bytes,
    window_hashes,
    words_of,
)

BANDS, ROWS = 10, 2
#: Words that a paragraph must have; shorter ones are headings, greetings and the like.
LEAST_WORDS = 20
#: Words of which one begins a run, words on either side of a cut that are no cut,
#: and words hashed to choose both.
RUN_STEP, CUT_REACH, CHOICE = 16, 20, 3
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=U)) | U(1)
#: Paragraphs in a block, of which two meet in one place, and in a task's group.
BLOCK, _PACKET = 2048, 4096
#: Keys of passages that a task remembers, so as to give their bands once.
_REMEMBERED = 1 << 18


def chosen_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words at which runs begin and words at which texts are cut, chosen by the
    hash of the words there alone."""
    n = len(words.hash)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(np.arange(n) + CHOICE <= words.first[1:][text])
    # no window reaches from one text into the next
    place = inside + CUT_REACH * (text[inside] + 1)
    keys = np.full(n + CUT_REACH * len(words.first), np.iinfo(U).max, U)
    word = np.full(len(keys), -1)
    keys[place], word[place] = window_hashes(words.hash, CHOICE)[inside], inside
    if not len(inside):
        return inside, inside
    least = np.lib.stride_tricks.sliding_window_view(keys, RUN_STEP).argmin(1)
    runs = np.unique(word[least + np.arange(len(least))])
    least = np.lib.stride_tricks.sliding_window_view(keys, 2 * CUT_REACH + 1).argmin(1)
    cuts = word[np.flatnonzero(least == CUT_REACH) + CUT_REACH]
    return runs[runs >= 0], cuts[cuts >= 0]


def _long_passages(words: Words, breaks: np.ndarray, cuts: np.ndarray, least: int, size: int) -> Iterator[tuple]:
    """For lines, then stretches of ``least`` or more words: their kind, first words,
    numbers of words, keys, shingles and where each one's shingles start."""
    for kind, inner in enumerate((np.searchsorted(words.start, breaks), cuts)):
        first = np.unique(np.concatenate([words.first, inner]))
        n = np.diff(first)
        long = n >= least
        values, ends = shingle_sets(words._replace(first=first), size)
        values = values[np.repeat(long, np.diff(ends))]
        ends = np.concatenate([[0], np.cumsum(np.diff(ends)[long])])
        # lines meet lines only, as a stretch is often like the line that it stands in
        keys = run_sums(mix(values + U(kind << 8)), ends)
        yield kind, first[:-1][long], n[long], keys, values, ends


def _bands(least: int, size: int) -> Callable:
    """The bands of each line and stretch with its key."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            data, at = text_bytes(batch.column("text"))
            words = find_words(data, at, SPACE)
            for kind, _, _, keys, values, ends in _long_passages(words, np.flatnonzero(data == 10), chosen_words(words)[1], least, size):
                out = np.full((len(keys), BANDS), kind << 8, U)
                for k, factor in enumerate(_FACTORS if len(values) else []):
                    least_hash = np.minimum.reduceat(reorder(values, factor), ends[:-1])
                    out[:, k // ROWS] = mix(out[:, k // ROWS] + least_hash + U(k // ROWS))
                keys, rows = np.unique(keys, return_index=True)
                new = np.array([k not in seen for k in keys.tolist()], bool)
                if len(seen) > _REMEMBERED:
                    seen.clear()
                seen.update(keys[new].tolist())
                columns = [out[rows[new]].reshape(-1), np.repeat(keys[new], BANDS)]
                yield pa.record_batch([pa.array(c.view(np.int64)) for c in columns], ["band", "pid"])

    return bands


def _places(least: int, size: int) -> Callable:
    """Where each line, stretch and run stands; ``at`` has its line and first word."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = text_bytes(batch.column("text"))
            words = find_words(data, at, SPACE)
            breaks = np.flatnonzero(data == 10)
            runs, cuts = chosen_words(words)
            runs = runs[runs + least <= words.first[np.searchsorted(words.first, runs, "right")]]
            run_keys = np.zeros(len(runs), U)
            for k in range(least):
                run_keys = mix(run_keys * U(3) + words.hash[runs + k])
            found = [(begin, n, keys) for _, begin, n, keys, _, _ in _long_passages(words, breaks, cuts, least, size)]
            found.append((runs, np.full(len(runs), least), run_keys))
            begin, n, keys = (np.concatenate(c) for c in zip(*found, strict=True))
            text = np.searchsorted(words.first, begin, "right") - 1
            line = np.searchsorted(breaks, words.start[begin]) - np.searchsorted(breaks, at[text])
            ids = [batch.column(c).take(pa.array(text)) for c in ("id", "mark")]
            place = (line << 32) + begin - words.first[text]
            columns = [pa.array(keys.view(np.int64)), *ids, pa.array(place), pa.array(n.astype(np.int32))]
            yield pa.record_batch(columns, ["pid", "id", "mark", "at", "n_words"])

    return places


def reorder(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One of many orders of the same hashes."""
    values = values * factor
    return values ^ (values >> U(31))


def _wanted_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted passages of each text, a row for each."""
    for batch in slices(batches):
        data, at = text_bytes(batch.column("text"))
        words, wanted = find_words(data, at, SPACE), batch.column("wanted")
        pid, word, n = wanted.flatten().to_numpy().reshape(-1, 3).T
        first = np.repeat(words.first[:-1], wanted.value_lengths().to_numpy() // 3) + word
        spans = zip(words.start[first].tolist(), words.end[first + n - 1].tolist(), strict=True)
        yield pa.record_batch([pa.array(pid), pa.array([data[a:b].tobytes() for a, b in spans], pa.binary())], ["pid", "passage"])


def spanning_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set with those that it is the first to reach, so that the links
    join all sets that any links join. Every set reached is compared with all
    that are not."""
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    left, held = np.ones(len(sets), bool), len(sets)
    for start in range(len(sets)):
        queue = [start] if left[start] else []
        left[start] = False
        while queue:
            q = queue.pop()
            low, high = np.searchsorted(tokens, sets[q], "left"), np.searchsorted(tokens, sets[q], "right")
            both = np.bincount(owner[ragged(low, high - low)], minlength=len(sets))
            near = np.flatnonzero(left & (100 * both >= percent * (sizes[q] + sizes - both)))
            if len(near):
                yield q, near
                left[near] = False
                queue += near.tolist()
            count = np.count_nonzero(left)
            if not count:
                return
            if 2 * count < held:  # look no longer at sets that are reached
                tokens, owner, held = tokens[left[owner]], owner[left[owner]], count


def _verify(percent: int, size: int) -> Callable:
    """Links between the paragraphs that meet in one place."""

    def links(table: pa.Table) -> pa.Table:
        pid, place = table.column("pid").to_numpy(), table.column("place").to_numpy()
        values, at = shingle_sets(words_of(table.column("passage").cast(pa.string()), SPACE), size)
        order = np.argsort(place, kind="stable")
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
            for q, near in spanning_links([values[at[i] : at[i + 1]] for i in rows], percent):
                a.append(np.full(len(near), pid[rows[q]]))
                b.append(pid[rows[near]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return links


def _meetings(bands: DataFrame, block: int) -> DataFrame:
    """(place, pid): where the paragraphs of each band meet. A band of more than
    ``block`` is cut into blocks, and every two of these have a place."""
    same = Window.partitionBy("band")
    shared = bands.withColumn("other", F.min("pid").over(same) != F.max("pid").over(same)).where("other")
    bands = stored(shared.select("band", "pid").distinct(), "passage-bands")
    names = [F.bit_xor(F.xxhash64(F.lit(k), "pid")).alias(f"s{k}") for k in (1, 2)]
    sizes = bands.groupBy("band").agg(F.count("pid").alias("n"), *names).groupBy("n", "s1", "s2").agg(F.min("band").alias("band"))
    # blocks differ in size, so they are planned a little smaller
    blocks = sizes.select("band", F.when(F.col("n") <= block, 1).otherwise(F.ceil(F.col("n") * 1.1 / block)).cast("int").alias("blocks"))
    met = bands.join(blocks, "band").withColumn("own", F.pmod(F.xxhash64("pid"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("blocks = 1 or own != other")
    return met.select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("place"), "pid")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, percent: int = 75, size: int = 5
) -> DataFrame:
    """(doc_id, line, word, n_words, first_doc_id, first_line, first_word, removed, mark):
    a row for each passage of ``least_words`` or more words that stands in several places.

    A passage begins at ``word`` of its text, which is in ``line``; both count from
    0. Passages can overlap and run over line breaks. The first place, by document
    and word, is kept and ``removed`` is true for all others, also within one
    document. Null, empty and unique texts give no rows. Rows with a null id are
    ignored; rows that repeat an id and a text are one document, and ``mark``, a
    hash of the text, tells different texts of one id apart. Other columns are
    ignored.
    """
    text = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text).alias("mark"), text.alias("text")).where("id is not null and text is not null")
    met = stored(_meetings(docs.select("text").mapInArrow(_bands(least_words, size), "band long, pid long"), BLOCK), "passage-meetings")

    places = docs.mapInArrow(_places(least_words, size), "pid long, id long, mark int, at long, n_words int")
    places = places.join(met.select("pid", F.lit(True).alias("met")).distinct(), "pid", "left")
    places = places.withColumn("again", F.count("id").over(Window.partitionBy("pid")) > 1).where("again or met")
    places = stored(places.drop("again"), "passage-places")

    word = F.col("at").bitwiseAND(0x7FFFFFFF)
    wanted = places.where("met").groupBy("pid").agg(F.min(F.struct("id", "mark", word.alias("word"), "n_words")).alias("p")).select("pid", "p.*")
    wanted = wanted.groupBy("id", "mark").agg(F.flatten(F.collect_list(F.array("pid", "word", "n_words"))).alias("wanted"))
    texts = docs.join(wanted, ["id", "mark"]).select("wanted", "text").mapInArrow(_wanted_texts, "pid long, passage binary")
    packets = F.pmod(F.xxhash64("place"), F.lit(1 + met.count() // _PACKET))
    links = met.join(texts.dropDuplicates(["pid"]), "pid").groupBy(packets.alias("packet")).applyInArrow(_verify(percent, size), "a long, b long")

    parts = connected_components(links).toDF("pid", "component")
    linked = places.where("met").join(parts, "pid", "left").withColumn("passage", F.coalesce("component", "pid"))
    place = ["id", "mark", "at", "n_words", "passage"]
    placed = linked.select(place).union(places.where("met is null").withColumn("passage", F.col("pid")).select(place)).distinct()
    placed = placed.select("id", word.alias("word"), "mark", F.shiftright("at", 32).alias("line"), "n_words", "passage")
    first = placed.groupBy("passage").agg(F.min(F.struct("id", "word", "mark", "line")).alias("first"), F.count("id").alias("places")).where("places > 1")
    return placed.join(first, "passage").select(
        F.col("id").alias("doc_id"),
        "line",
        "word",
        "n_words",
        F.col("first.id").alias("first_doc_id"),
        F.col("first.line").alias("first_line"),
        F.col("first.word").alias("first_word"),
        (F.struct("id", "word", "mark", "line") != F.col("first")).alias("removed"),
        "mark",
    )


def cut_words(text: bytes, start: np.ndarray, gone: np.ndarray) -> bytes:
    """``text`` less the words marked in ``gone``, and less lines of which no
    word is left; ``start`` has the first byte of each word."""
    data = np.frombuffer(text, np.uint8)
    edges = np.concatenate([[0], start, [len(data)]])
    keep = np.repeat(np.concatenate([[True], ~gone]), np.diff(edges)) | (data == 10)
    line = np.searchsorted(np.flatnonzero(data == 10), start)
    lines = text.count(b"\n") + 1
    held, left = np.bincount(line, minlength=lines), np.bincount(line[~gone], minlength=lines)
    kept = data[keep].tobytes().split(b"\n")
    return b"\n".join(t if h == n else t.rstrip() for t, h, n in zip(kept, held.tolist(), left.tolist(), strict=True) if n or not h)


def _cut(text_col: str) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            column = batch.schema.get_field_index(text_col)
            words, texts = words_of(batch.column(column), SPACE), batch.column(column).to_pylist()
            _, at = text_bytes(batch.column(column))
            keep = np.ones(len(batch), bool)
            for i, ranges in enumerate(batch.column("_gone")):
                if ranges.is_valid:
                    first, n = ranges.values.to_numpy().reshape(-1, 2).T
                    own = slice(words.first[i], words.first[i + 1])
                    edge = np.zeros(own.stop - own.start + 1, np.int64)
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + n, -1)
                    texts[i] = cut_words(texts[i].encode(), words.start[own] - at[i], np.cumsum(edge[:-1]) > 0).decode()
                    keep[i] = bool(texts[i].strip())
            batch = batch.set_column(column, text_col, pa.array(texts, batch.schema.field(column).type))
            yield batch.drop_columns(["_gone"]).filter(pa.array(keep))

    return cut


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the removed ``passages`` cut out of their texts.

    Lines and rows of which nothing is left go; all other rows and all columns stay.
    """
    gone = passages.where("removed").groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"))
    gone = gone.agg(F.flatten(F.collect_list(F.array("word", "n_words"))).alias("_gone"))
    joined = docs.join(gone, (docs[id_col] == gone["_id"]) & (F.hash(docs[text_col].cast("string")) == gone["_mark"]), "left")
    return joined.select(*(docs[c] for c in docs.columns), "_gone").mapInArrow(_cut(text_col), docs.schema)
