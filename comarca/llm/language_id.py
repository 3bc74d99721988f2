"""Language identification with a linear-chain conditional random field.

The field labels every word of a text, so it reads text that switches between
languages. A word's evidence comes from character n-grams within it, from those
that touch its ends (affixes) and from the word itself (lexicon); learned
transitions link neighbours, and forward-backward gives each word's label
probabilities. A text's language is the one with the largest share of its letters.

Training takes a bounded sample of labelled texts and cuts them into pieces, which
it mixes into sequences that switch languages, so that the transitions are
learned from switches too. Prediction reads every text whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.words import LOWER, U, find_words, ragged, run_sums, slices, text_bytes

#: Labelled texts sampled of each language.
SAMPLE = 300
#: Pieces taken from a sampled text, and the most words in one.
PIECES, PIECE_WORDS = 6, 30
BITS = 16
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_CODES = np.where(NOT_LETTER, 0, LOWER).astype(np.uint32)
#: Words in a block of forward-backward.
_BLOCK = 64


class Model(NamedTuple):
    labels: list[str]
    grams: np.ndarray  # (3 << BITS, labels): 2-, 3- and 4-grams
    lexicon: np.ndarray  # (1 << BITS, labels)
    transitions: np.ndarray  # (labels, labels), logarithms


def padded(texts: pa.Array) -> pa.Array:
    """Texts whose n-grams never touch the text before or after."""
    return pc.binary_join_element_wise("   ", pc.fill_null(texts, ""), " ", "")


def gram_codes(data: np.ndarray) -> list[np.ndarray]:
    """For each byte the rows of the 2-, 3- and 4-gram that end there."""
    b = _CODES[data]
    before = [np.concatenate([np.zeros(k, np.uint32), b[: len(b) - k]]) for k in (1, 2, 3)]
    two = b | before[0] << np.uint32(8)
    three = (two | before[1] << np.uint32(16)) * np.uint32(2654435761)
    four = ((two | before[1] << np.uint32(16) | before[2] << np.uint32(24)) ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519)
    down = np.uint32(32 - BITS)
    return [two, (three >> down) + np.uint32(1 << BITS), (four >> down) + np.uint32(2 << BITS)]


def word_scores(model: Model, codes: list[np.ndarray], start: np.ndarray, end: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Evidence for each label of each word, the byte after it included."""
    scores = model.lexicon[entry].astype(np.float64)
    total = sum(model.grams[c] for c in codes)
    sums = np.zeros((len(total) + 1, total.shape[1]))
    np.cumsum(total, axis=0, out=sums[1:])
    return scores + sums[end + 1] - sums[start]


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray, pairs: bool = False):
    """Forward-backward over many sequences: each word's label probabilities,
    and with ``pairs`` also the expected number of each transition.

    Sequences are cut into blocks. The product of a block's steps carries the
    sums across it, so all blocks of all sequences go on at once, and the
    result is that of the plain recursion.
    """
    k, n = scores.shape[1], np.diff(first)
    count = -(-n // _BLOCK)
    ends = np.cumsum(count)
    step = np.exp(transitions - transitions.max())
    owner = np.repeat(np.arange(len(n)), count)
    turn = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)
    begin = first[owner] + turn * _BLOCK
    size = np.minimum(n[owner] - turn * _BLOCK, _BLOCK)
    places = np.minimum(begin[:, None] + np.arange(_BLOCK), max(len(scores) - 1, 0))
    live = np.arange(_BLOCK) < size[:, None]
    e = np.exp(scores - scores.max(1, keepdims=True))[places]

    whole = np.tile(np.eye(k), (len(owner), 1, 1))
    for j in range(_BLOCK):
        moved = (whole.reshape(-1, k) @ step).reshape(-1, k, k) * e[:, j, None, :]
        moved /= moved.sum((1, 2), keepdims=True)
        whole = np.where(live[:, j, None, None], moved, whole)
    into, out = np.full((len(owner), k), 1 / k), np.ones((len(owner), k))
    for t in range(1, int(count.max(initial=0))):
        at = np.flatnonzero(turn == t)
        x = np.einsum("bi,bij->bj", into[at - 1], whole[at - 1])
        into[at] = x / x.sum(1, keepdims=True)
        at = np.flatnonzero(turn == (np.repeat(count, count) - 1 - t))
        x = np.einsum("bij,bj->bi", whole[at + 1], out[at + 1])
        out[at] = x / x.sum(1, keepdims=True)

    forward = np.empty((len(owner), _BLOCK, k))
    a = into
    for j in range(_BLOCK):
        x = (a @ step) * e[:, j]
        forward[:, j] = a = np.where(live[:, j, None], x / x.sum(1, keepdims=True), a)
    moves, b, chance = np.zeros((k, k)), out, np.empty_like(forward)
    for j in reversed(range(_BLOCK)):
        x = forward[:, j] * b
        chance[:, j] = x / x.sum(1, keepdims=True)
        ahead = e[:, j] * b
        if pairs:
            prior = forward[:, j - 1] if j else into
            x = prior[:, :, None] * step * ahead[:, None, :]
            x = x / x.sum((1, 2), keepdims=True)
            moves += x[live[:, j]].sum(0)
        x = ahead @ step.T
        b = np.where(live[:, j, None], x / x.sum(1, keepdims=True), b)
    return (chance[live], moves) if pairs else chance[live]


def lexicon_rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U(64 - BITS)).astype(np.int64)


def train(texts: pa.Array, langs: list[str], rounds: int = 4, seed: int = 5) -> Model:
    """Fit the field to texts by stochastic gradient steps."""
    labels = sorted(set(langs))
    k, rng = len(labels), np.random.default_rng(seed)
    model = Model(labels, np.zeros((3 << BITS, k), np.float32), np.zeros((1 << BITS, k), np.float32), np.zeros((k, k)))
    data, at = text_bytes(padded(texts))
    words, codes = find_words(data, at, NOT_LETTER), gram_codes(data)
    gold_of = np.searchsorted(labels, langs)
    size = np.diff(words.first)
    text = np.repeat(np.flatnonzero(size), PIECES)
    length = np.minimum(rng.integers(4, PIECE_WORDS + 1, len(text)), size[text])
    begin = words.first[text] + (rng.random(len(text)) * (size[text] - length + 1)).astype(np.int64)
    spread = [np.full_like(w, 1e-3, dtype=np.float64) for w in model[1:]]

    def update(which: int, gradient: np.ndarray) -> None:
        spread[which] += gradient**2
        model[which + 1][...] += (0.3 * gradient / np.sqrt(spread[which])).astype(model[which + 1].dtype)

    for _ in range(rounds if k > 1 else 0):
        order = rng.permutation(len(text))
        for batch in np.array_split(order, max(1, len(order) // 800)):
            at = ragged(begin[batch], length[batch])
            gold = np.repeat(gold_of[text[batch]], length[batch])
            joined = np.concatenate([[0], np.cumsum(length[batch])])
            first = np.unique(np.append(joined[::8], joined[-1]))  # eight pieces make a sequence
            reach = words.end[at] + 1 - words.start[at]
            used = ragged(words.start[at], reach)
            now = [c[used] for c in codes]
            ends = np.cumsum(reach)
            entry = lexicon_rows(words.hash[at])
            scores = word_scores(model, now, ends - reach, ends - 1, entry)
            chance, moves = marginals(scores, first, model.transitions, pairs=True)
            wrong = np.eye(k)[gold] - chance
            each = np.repeat(wrong, reach, 0)
            update(0, np.stack([sum(np.bincount(c, each[:, j], 3 << BITS) for c in now) for j in range(k)], 1))
            update(1, np.stack([np.bincount(entry, wrong[:, j], 1 << BITS) for j in range(k)], 1))
            inner = np.ones(len(gold), bool)
            inner[first[:-1]] = False
            seen = np.zeros((k, k))
            np.add.at(seen, (np.append(gold[:1], gold[:-1])[inner], gold[inner]), 1)
            update(2, seen - moves * seen.sum() / moves.sum())
    return model


def fit(docs: DataFrame, id_col: str, text_col: str, lang_col: str, sample: int = SAMPLE) -> Model:
    """Train on at most about ``sample`` texts of each language, picked by a
    hash of their id."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return Model([], np.zeros((3 << BITS, 0)), np.zeros((1 << BITS, 0)), np.zeros((0, 0)))
    every = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, max(1, n // sample))])
    picked = known.where(F.pmod(F.xxhash64(id_col), every[F.col(lang_col)]) == 0)
    picked = picked.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = picked.toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    return train(rows.column("text"), rows.column("lang").to_pylist())


def label_texts(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's best label, -1 without letters, and all labels' shares."""
    data, at = text_bytes(padded(texts))
    words = find_words(data, at, NOT_LETTER)
    scores = word_scores(model, gram_codes(data), words.start, words.end, lexicon_rows(words.hash))
    chance = marginals(scores, words.first, model.transitions)
    letters = (words.end - words.start)[:, None] * chance
    share = np.stack([run_sums(letters[:, j], words.first) for j in range(len(model.labels))], 1)
    share /= np.maximum(share.sum(1), 1e-9)[:, None]
    known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
    share[~known] = 0
    return np.where(known, share.argmax(1), -1), share


def _label(sent) -> Callable:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in slices(batches, most=1 << 19):
            best, share = label_texts(model, batch.column("text"))
            names = pa.array([*model.labels, "und"]).take(pa.array(best % (len(model.labels) + 1)))
            shares = pa.FixedSizeListArray.from_arrays(pa.array(share.reshape(-1)), len(model.labels)).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("id"), names, pa.array(share.max(1)), shares], ["doc_id", "lang_pred", "score", "shares"])

    return label


def _keep(sent, text_col: str, least: float) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, most=1 << 19):
            best, share = label_texts(sent.value, batch.column(text_col))
            yield batch.filter(pa.array((best >= 0) & (share.max(1) >= least)))

    return keep


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, shares), a row for each of ``docs``.

    ``score`` is the share of the text's letters in words of the predicted
    language, ``shares`` that of every language in the model's order. Texts that
    are null or have no letter get ``und`` and score 0, and so does every text
    if the model knows no language. Repeated rows each get a row; other columns
    are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    if not model.labels:
        none = F.array().cast("array<double>").alias("shares")
        return docs.select(F.col("id").alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), none)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_label(sent), "doc_id long, lang_pred string, score double, shares array<double>")


def with_language(docs: DataFrame, model: Model, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one language by at least the share
    ``least``, with all columns. A model without languages keeps none."""
    if not model.labels:
        return docs.limit(0)
    return docs.mapInArrow(_keep(docs.sparkSession.sparkContext.broadcast(model), text_col, least), docs.schema)
