"""Quality scores from pairwise preferences (Bradley-Terry model).

A text's strength is a weighted sum of features of its form: shares of kinds of
characters, repeated words, lengths. The weights make a preferred text likely to
beat the other one of its pair, by logistic loss on the difference of their
features. All labelled texts take part, in parts that are trained side by side and
averaged. The strength at the quantile that the worse label's share sets becomes the
cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from comarca.llm.tables import stored
from comarca.llm.words import SPACE, distinct, run_sums, slices, text_bytes, find_words

#: Labelled texts trained on together, pairs drawn from them, and the score at the cut.
PART, PAIRS, CUT = 6000, 60_000, 0.7
_KINDS = [np.isin(np.arange(256), list(k)) for k in (b"#$%&*@^~", b"|<>{}[]\\_=/", b"!?", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:", b"\n", b" ")]


class Model(NamedTuple):
    low: np.ndarray  # features' range
    high: np.ndarray
    weights: np.ndarray
    cut: float
    scale: float


def features(texts: pa.Array) -> np.ndarray:
    """A row of features for each text; all are 0 for an empty one."""
    data, at = text_bytes(texts)
    words = find_words(data, at, SPACE)
    size, n = np.diff(at), np.diff(words.first)
    share = lambda hit, places, total: run_sums(hit.astype(np.int64), places) / np.maximum(total, 1)
    columns = [share(kind[data], at, size) for kind in _KINDS]
    columns += [share(kind[data[words.end - 1]], words.first, n) for kind in (_KINDS[0], _KINDS[1], _KINDS[2], _KINDS[5])]
    columns.append(share(_KINDS[4][data[words.start]], words.first, n))
    text = np.repeat(np.arange(len(n)), n)
    for lag in (1, 2, 3, 4):
        same = np.zeros(len(text), bool)
        same[lag:] = (words.hash[lag:] == words.hash[: len(text) - lag]) & (text[lag:] == text[: len(text) - lag])
        columns.append(share(same, words.first, n))
    _, kinds = distinct(words.hash.copy(), words.first)
    columns += [np.diff(kinds) / np.maximum(n, 1), size / np.maximum(n, 1), np.log1p(n), np.log1p(size)]
    return np.stack(columns, 1)


def expand(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Features within their range, their roots, and whether they are there."""
    x = np.clip((x - low) / np.maximum(high - low, 1e-9), 0, 1)
    return np.concatenate([x, np.sqrt(x), x > 0.02, x > 0.1], 1)


def feature_range(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Where nearly all features lie: a row of low ends and one of high ends."""
    return np.quantile(x, [0.005, 0.995], axis=0)


def train(z: np.ndarray, good: np.ndarray, pairs: int = PAIRS, seed: int = 3) -> np.ndarray:
    """Weights of expanded features by pairs of a better and a worse text."""
    w = np.zeros(z.shape[1])
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return np.full_like(w, np.nan)
    rng = np.random.default_rng(seed)
    ahead = z[rng.choice(better, pairs)] - z[rng.choice(worse, pairs)]
    spread = np.full_like(w, 1e-6)
    for _ in range(12):
        for part in np.array_split(rng.permutation(pairs), 60):
            d = ahead[part]
            slope = d.T @ (1 / (1 + np.exp(np.clip(d @ w, -30, 30)))) / len(part) - 1e-4 * w
            spread += slope**2
            w += 0.2 * slope / np.sqrt(spread)
    return w


def score(model: Model, x: np.ndarray) -> np.ndarray:
    """Chance-like score: CUT at the cut, rising with the strength."""
    strength = expand(x, model.low, model.high) @ model.weights
    lift = np.log(CUT / (1 - CUT))
    return 1 / (1 + np.exp(-np.clip(4 * (strength - model.cut) / model.scale + lift, -30, 30)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        x = features(batch.column("text"))
        rows = pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.record_batch([batch.column("id"), rows], ["id", "x"])


def _mean_of_parts(rows: DataFrame, find: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The mean of what ``find`` gets from the features and labels of each part,
    or None if it gets nothing from any."""

    def found(table: pa.Table) -> pa.Table:
        good = table.column("good").to_numpy().astype(bool)
        x = table.column("x").combine_chunks().flatten().to_numpy().reshape(len(good), -1)
        order = np.lexsort((*x.T, good))  # the same model whatever order the rows came in
        return pa.table({"part": table.column("part")[:1], "found": pa.array([find(x[order], good[order]).reshape(-1)])})

    parts = rows.groupBy("part").applyInArrow(found, "part long, found array<double>").toArrow().sort_by("part")
    values = np.array(parts.column("found").to_pylist(), float)
    values = values[~np.isnan(values).any(1)] if len(values) else values
    return values.mean(0) if len(values) else None


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", part_rows: int = PART) -> Model:
    """Train on every labelled text, in parts of about ``part_rows`` picked by a
    hash of their id: each part gives weights and a cut, and the model has their
    means. Labels that are null are left out; without two kinds of labels all
    texts get the same score."""
    labels = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).where("id is not null and good is not null")
    parts = max(1, labels.count() // part_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.mapInArrow(_features, texts.select("id").schema.add("x", ArrayType(DoubleType()))).join(labels, "id")
    rows = stored(rows.select("good", "x", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")), "quality-features")

    ends = _mean_of_parts(rows, feature_range)
    low, high = np.zeros((2, features(pa.array([""])).shape[1])) if ends is None else ends.reshape(2, -1)
    weights = _mean_of_parts(rows, lambda x, good: train(expand(x, low, high), good))
    if weights is None:
        return Model(low, high, np.zeros(4 * len(low)), 0.0, 1.0)

    def cut(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        strength = expand(x, low, high) @ weights
        return np.array([np.quantile(strength, 1 - good.mean()), strength.std()])

    at, scale = _mean_of_parts(rows, cut)
    return Model(low, high, weights, float(at), float(max(scale, 1e-9)))


def _score(model: Model) -> Callable:
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(score(model, features(batch.column("text"))))], ["doc_id", "score"])

    return scores


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score), a row for each of ``docs``; a score of CUT or more
    predicts the better label. Null texts score like empty ones; repeated rows
    each get a row and other columns are ignored."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(_score(model), "doc_id long, score double")
