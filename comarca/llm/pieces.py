"""Encoding into the pieces of a SentencePiece vocabulary, and decoding.

All ways to cut a word into pieces form a lattice. A forward Viterbi pass gives
the best score up to each place. These scores are the exact remaining cost of a
search that goes backward from the end, so A-star takes the n best segmentations
one after the other without a detour. No piece has a letter before a space, so
words are cut on their own and the n best cuts of a whole text combine theirs.

The forward pass runs over all words of a batch at once, and one backward tells how
much a word's second-best cut loses. A-star is left to the few words of a text whose
other cuts lose least, as only these make the text's next best segmentations.
Bytes that no piece covers have pieces of their own, so every text comes back
unchanged.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from comarca.llm.words import U, list_column, mix, ragged, slices, text_bytes

#: Log-probability of a piece for a single byte that no other piece covers.
BYTE_SCORE = -20.0
#: Bytes of the longest word that is cut together with others.
LONGEST = 128
_SLOTS = 22
_BASE = 0x9E3779B97F4A7C15
_UP = np.cumprod(np.append(U(1), np.full(LONGEST, _BASE, U)), dtype=U)
_DOWN = np.cumprod(np.append(U(1), np.full(LONGEST, pow(_BASE, -1, 1 << 64), U)), dtype=U)
_CODE = mix(np.arange(1, 257, dtype=U))


class Table(NamedTuple):
    """Pieces, and what pieces begin with, by the hash of their bytes. Each stands in
    its slot of the first table or, if that is taken, of the second."""

    slots: tuple[np.ndarray, np.ndarray]
    hashes: np.ndarray
    ids: np.ndarray  # -1 where pieces only begin
    scores: np.ndarray


class Vocabulary(NamedTuple):
    pieces: dict[bytes, tuple[int, float] | None]  # spaces as themselves; None where pieces only begin
    single: list[int]  # the piece of each byte
    texts: list[bytes]  # what each piece stands for
    table: Table


def _hashed(sums: np.ndarray, start: np.ndarray, length: int, inside: np.ndarray) -> np.ndarray:
    """Hash of the ``length`` bytes from each start, which is ``inside`` its word."""
    return mix((sums[start + length] - sums[start]) * _DOWN[inside] + U(length))


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> U(64 - _SLOTS)).astype(np.int64), (hashes & U((1 << _SLOTS) - 1)).astype(np.int64)


def _table(pieces: dict[bytes, tuple[int, float] | None]) -> Table:
    hashes = np.array([int(mix(np.array([sum(int(_CODE[b]) * int(_UP[i]) for i, b in enumerate(p)) + len(p) & (1 << 64) - 1], U))[0]) for p in pieces], U)
    slots = np.full(1 << _SLOTS, -1, np.int32), np.full(1 << _SLOTS, -1, np.int32)
    for k, places in enumerate(zip(*(s.tolist() for s in _slots(hashes)), strict=True)):
        free = next((i for i in (0, 1) if slots[i][places[i]] < 0), None)
        if free is None:
            raise ValueError("two pieces have the same places in the table")
        slots[free][places[free]] = k
    found = [piece or (-1, 0.0) for piece in pieces.values()]
    return Table(slots, hashes, np.array([i for i, _ in found]), np.array([s for _, s in found]))


def _look_up(table: Table, hashes: np.ndarray) -> np.ndarray:
    """The entry of each hash, or -1."""
    a, b = (slots[places] for slots, places in zip(table.slots, _slots(hashes), strict=True))
    return np.where(table.hashes[a] == hashes, a, np.where(table.hashes[b] == hashes, b, -1))


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Pieces and scores of a model file, by default the 32,000 pieces in the
    folder that TOKENIZER_DIR names.

    A BPE model scores a piece by its rank only; its log-probability is then
    taken to fall with the rank, as word frequencies do. Texts come back unchanged,
    but most are cut otherwise than by the merges of that model, so a model trained
    on those ids can't read these.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces, single, texts = {}, [0] * 256, []
    scores = [model.get_score(i) for i in range(len(model))]
    ranked = all(s == int(s) for s in scores)
    for i, score in enumerate(scores):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            texts.append(bytes([int(name[3:5], 16)]))
            single[texts[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            texts.append(name.replace("▁", " ").encode())
            pieces[texts[-1]] = (i, -math.log(2 - score) - 2 if ranked else score)
    # others would run over the words that texts are cut into
    pieces = {p: piece for p, piece in pieces.items() if b" " not in p.lstrip(b" ")}
    begins = {p[:i]: None for p in pieces for i in range(1, len(p))}
    known = begins | pieces
    return Vocabulary(known, single, texts, _table({p: k for p, k in known.items() if len(p) <= LONGEST}))


def segment(word: bytes, vocabulary: Vocabulary, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best (score, pieces) of a word, best first."""
    known, size = vocabulary.pieces, len(word)
    best, into = [0.0] + [-math.inf] * size, [[] for _ in range(size + 1)]
    for i in range(size):
        base = best[i]
        for j in range(i + 1, size + 1):
            piece = known.get(word[i:j], False)
            if piece:
                into[j].append((i, *piece))
                if base + piece[1] > best[j]:
                    best[j] = base + piece[1]
            elif piece is False:
                break
        if not known.get(word[i : i + 1]):
            into[i + 1].append((i, vocabulary.single[word[i]], BYTE_SCORE))
            best[i + 1] = max(best[i + 1], base + BYTE_SCORE)
    out, heap, turn = [], [(-best[size], 0, size, 0.0, None)], 0
    while heap and len(out) < n:
        cost, _, at, after, path = heapq.heappop(heap)
        if not at:
            ids = []
            while path:
                ids.append(path[0])
                path = path[1]
            out.append((-cost, ids))
            continue
        for i, piece, score in into[at]:
            turn += 1
            heapq.heappush(heap, (-(best[i] + score + after), turn, i, after + score, (piece, path)))
    return out


def _lattice(data: np.ndarray, start: np.ndarray, size: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Every piece that stands in a word: where it begins and ends, its id and score.
    Places count the ends of words too, so word ``i`` begins at ``start[i] + i``."""
    word = np.repeat(np.arange(len(size)), size)
    inside = np.arange(len(data)) - start[word]
    left = size[word] - inside
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_CODE[data] * _UP[inside], out=sums[1:])
    at, length, parts = np.arange(len(data)), 0, []
    covered = np.zeros(len(data), bool)
    while len(at):
        length += 1
        at = at[left[at] >= length]
        entry = _look_up(vocabulary.table, _hashed(sums, at, length, inside[at]))
        at, entry = at[entry >= 0], entry[entry >= 0]
        whole = vocabulary.table.ids[entry] >= 0
        begin, entry = at[whole], entry[whole]
        parts.append((begin, np.full(len(begin), length), vocabulary.table.ids[entry], vocabulary.table.scores[entry]))
        if length == 1:
            covered[begin] = True
    alone = np.flatnonzero(~covered)
    parts.append((alone, np.ones(len(alone), np.int64), np.array(vocabulary.single)[data[alone]], np.full(len(alone), BYTE_SCORE)))
    begin, length, ids, scores = (np.concatenate(c) for c in zip(*parts, strict=True))
    return begin + word[begin], begin + word[begin] + length, ids, scores, inside[begin], inside[begin] + length


def _best(from_: np.ndarray, to: np.ndarray, scores: np.ndarray, step: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Fill in the best score of every place ``to``, step by step, from places that are
    ``known`` by then. Returns the piece by which each is reached, the first of equals."""
    step = step.astype(np.uint8)
    order = np.argsort(step, kind="stable")
    via = np.full(len(known), -1)
    for edges in np.split(order, np.cumsum(np.bincount(step))[:-1]) if len(order) else ():
        ends = to[edges]
        total = known[from_[edges]] + scores[edges]
        np.maximum.at(known, ends, total)
        hit = np.flatnonzero(total == known[ends])[::-1]
        via[ends[hit]] = edges[hit]
    return via


def best_cuts(data: np.ndarray, start: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best cut of each word: all pieces joined, how many each word has, its score,
    and how much its second-best cut loses. ``start`` has where words begin, and the end."""
    size = np.diff(start)
    from_, to, ids, scores, inside, until = _lattice(data, start[:-1], size, vocabulary)
    first = start[:-1] + np.arange(len(size))
    last = first + size
    before, after = np.full(len(data) + len(size), -np.inf), np.full(len(data) + len(size), -np.inf)
    before[first] = after[last] = 0
    via = _best(from_, to, scores, until, before)
    _best(to, from_, scores, LONGEST - inside, after)

    spare = np.ones(len(ids), bool)
    word, at, taken = np.arange(len(size)), last, [(last[:0], last[:0])]
    while len(word):
        word, at = word[at > first[word]], at[at > first[word]]
        edge = via[at]
        spare[edge] = False
        taken.append((word, edge))
        at = from_[edge]
    words, edges = (np.concatenate(c)[::-1] for c in zip(*taken, strict=True))
    order = np.argsort(words, kind="stable")
    total = before[last]
    second = np.full(len(size), -np.inf)
    owner = np.searchsorted(first, from_[spare], "right") - 1
    np.maximum.at(second, owner, before[from_[spare]] + scores[spare] + after[to[spare]])
    return ids[edges[order]], np.bincount(words, minlength=len(size)), total, np.maximum(total - second, 0)


def best_changes(losses: list[tuple[float, int, int]], n: int) -> list[tuple[float, list[tuple[int, int]]]]:
    """The ``n`` cheapest ways to replace words' best cuts, the first being to
    replace none. ``losses`` has (loss, word, which cut); each word changes once."""
    ways: list[tuple[float, list[tuple[int, int]]]] = [(0.0, [])]
    by_word: dict[int, list[tuple[float, int]]] = {}
    for loss, word, cut in heapq.nsmallest((n - 1) * n, losses):
        by_word.setdefault(word, []).append((loss, cut))
    for word, cuts in by_word.items():
        more = [(loss + add, [*changed, (word, cut)]) for loss, changed in ways for add, cut in cuts]
        ways = heapq.nsmallest(n, ways + more)
    return ways


def word_cuts(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``best_cuts`` of a column of distinct words; very long ones are cut one by one."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
    at = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    size = np.diff(at)
    short = np.flatnonzero(size <= LONGEST)
    data = np.frombuffer(words.buffers()[2], np.uint8)[ragged(at[short], size[short])]
    ids, count, score, loss = best_cuts(data, np.append(0, np.cumsum(size[short])), vocabulary)
    if len(short) == len(words):
        return ids, count, score, loss
    cuts = {i: segment(words[i].as_py(), vocabulary, 2) for i in np.flatnonzero(size > LONGEST).tolist()}
    rest = np.array(list(cuts), np.int64)
    counts, scores, losses = np.zeros(len(words), np.int64), np.zeros(len(words)), np.full(len(words), np.inf)
    counts[short], scores[short], losses[short] = count, score, loss
    counts[rest], scores[rest] = [len(c[0][1]) for c in cuts.values()], [c[0][0] for c in cuts.values()]
    losses[rest] = [c[0][0] - c[1][0] if len(c) > 1 else np.inf for c in cuts.values()]
    begins, all_ids = np.cumsum(counts) - counts, np.empty(counts.sum(), np.int64)
    all_ids[ragged(begins[short], count)] = ids
    for i, cut in cuts.items():
        all_ids[begins[i] : begins[i] + counts[i]] = cut[0][1]
    return all_ids, counts, scores, losses


def _encode(sent, n: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sent.value
        for batch in slices(batches):
            data, at = text_bytes(batch.column("text"))
            begins = data == 32
            begins[1:] &= data[:-1] != 32
            begins[at[:-1][np.diff(at) > 0]] = True
            begins = np.flatnonzero(begins)
            ends = pa.py_buffer(np.append(begins, len(data)).astype(np.int64))
            distinct = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, ends, pa.py_buffer(data)]).dictionary_encode()
            place, first = distinct.indices.to_numpy(), np.searchsorted(begins, at)
            flat, sizes, scores, losses = word_cuts(distinct.dictionary, vocabulary)
            count = sizes[place]
            ids = flat[ragged((np.cumsum(sizes) - sizes)[place], count)]
            ends = np.append(0, np.cumsum(count))[first]
            totals = np.append(0.0, np.cumsum(scores[place]))[first]
            loss, begin, others = losses[place], np.cumsum(sizes) - sizes, []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                near = a + np.argpartition(loss[a:b], n - 1)[: n - 1] if b - a >= n else np.arange(a, b)
                cuts = {}
                for w in near.tolist() if n > 1 else []:
                    k = place[w]
                    best = flat[begin[k] : begin[k] + sizes[k]].tolist()
                    cuts[w - a] = [c for c in segment(distinct.dictionary[k].as_py(), vocabulary, n) if c[1] != best]
                ways = best_changes([(max(0.0, scores[place[a + w]] - s), w, c) for w, found in cuts.items() for c, (s, _) in enumerate(found)], n)[1:]
                others.append([{"loss": x, "words": [{"word": w, "ids": cuts[w][c][1]} for w, c in changed]} for x, changed in ways])
            yield pa.record_batch([batch.column("id"), list_column(ids, ends), pa.array(np.diff(totals)), pa.array(others, _OTHERS)], ["doc_id", "ids", "score", "others"])

    return encode


_OTHERS = pa.list_(pa.struct([("loss", pa.float64()), ("words", pa.list_(pa.struct([("word", pa.int64()), ("ids", pa.list_(pa.int64()))])))]))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, n: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, score, others), a row for each of ``docs``.

    ``ids`` is the best segmentation, ``others`` the next ``n - 1``: how much
    each loses, and the words it cuts otherwise with their pieces. Words are
    counted from 0 and begin at spaces. Of cuts with the same score, any can be the
    best, but always the same one. Null and empty texts have no pieces.
    Repeated rows each get a row; other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    text = F.when(F.length(text) > 0, F.concat(F.lit(" "), text))  # the vocabulary marks a text's start like a word's
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = "array<struct<loss double, words array<struct<word long, ids array<long>>>>>"
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).mapInArrow(
        _encode(sent, n), f"doc_id long, ids array<long>, score double, others {kind}"
    )


def _decode(sent) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sent.value.texts
        flat, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
        begins = np.cumsum(sizes) - sizes
        for batch in batches:
            for i in range(0, len(batch), 512):
                part = batch.slice(i, 512)
                column = part.column("ids")
                ids, at = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
                data = flat[ragged(begins[ids], sizes[ids])].tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])[at]
                back = [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield pa.record_batch([*part.columns, pa.array(back, pa.string())], [*part.schema.names, "text"])

    return decode


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with a last column ``text`` that its ``ids`` spell; null and
    empty lists spell an empty text."""
    encoded = encoded.drop("text")
    schema = StructType([*encoded.schema, StructField("text", StringType())])
    return encoded.mapInArrow(_decode(encoded.sparkSession.sparkContext.broadcast(vocabulary)), schema)
