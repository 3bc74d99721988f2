"""Benchmark decontamination with an index of the training texts' word windows.

Each task takes its share of the texts as shards of a few MB. A shard's index
lists all its word positions, sorted by a hash of the ten words that follow. Every
window of every benchmark item is looked up there by binary search; a match
gives the places where the item's words stand verbatim. No text leaves its task.

A match is ten words, hashed to 64 bits; longer ones show as runs of neighbouring
places. The benchmark is sent to the
executors in blocks of bounded size, with one pass over the texts per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.words import NON_ALNUM, Words, list_column, ragged, slices, window_hashes, words_of

#: Bytes of benchmark text sent to the executors at once.
BLOCK_BYTES = 64 << 20
FOUND = "id long, mark long, n_words long, spans array<long>, items array<string>"


def window_index(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places from which a text has ``size`` more words, sorted by these words'
    hash, and the hashes."""
    count = np.maximum(np.diff(words.first) - size + 1, 0)
    places = ragged(words.first[:-1], count)
    keys = window_hashes(words.hash, size)[places]
    order = np.argsort(keys, kind="stable")
    return keys[order], places[order]


def test_windows(texts: pa.Array, size: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Window length: the windows' hashes and their items. Items of fewer
    words than ``size`` are one window."""
    words, out = words_of(texts, NON_ALNUM), {}
    lengths = np.minimum(np.diff(words.first), size)
    for k in sorted(set(lengths.tolist()) - {0}):
        items = np.flatnonzero(lengths == k)
        count = np.diff(words.first)[items] - k + 1
        hashes = window_hashes(words.hash, k)[ragged(words.first[items], count)]
        out[k] = (hashes, np.repeat(items, count))
    return out


def find_items(words: Words, tests: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words stand in a match, and the distinct (text, item) pairs."""
    edge, pairs = np.zeros(len(words.hash) + 1, np.int64), [np.zeros((0, 2), np.int64)]
    for size, (hashes, items) in tests.items():
        keys, places = window_index(words, size)
        distinct, which = np.unique(hashes, return_inverse=True)
        low, high = np.searchsorted(keys, distinct, "left"), np.searchsorted(keys, distinct, "right")
        hit = places[ragged(low, high - low)]
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + size, -1)
        text = np.searchsorted(words.first, hit, "right") - 1
        at = np.concatenate([[0], np.cumsum(high - low)])
        known = np.unique(np.stack([which, items], 1), axis=0)
        known = known[high[known[:, 0]] > low[known[:, 0]]]
        for window, item in known.tolist():
            texts = np.unique(text[at[window] : at[window + 1]])
            pairs.append(np.stack([texts, np.full(len(texts), item)], 1))
    found = np.unique(np.concatenate(pairs), axis=0)
    return np.cumsum(edge[:-1]) > 0, found[:, 0], found[:, 1]


def _search(sent) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests, names = sent.value
        for batch in slices(batches):
            words = words_of(batch.column("text"), NON_ALNUM)
            hit, texts, items = find_items(words, tests)
            n = np.diff(words.first)
            step = np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))
            begin, end = step[:-1] == 1, step[1:] == -1
            heads = words.first[:-1][n > 0]
            begin[heads] = hit[heads]  # a match ends with its text
            end[heads[1:] - 1] = hit[heads[1:] - 1]
            begins, ends = np.flatnonzero(begin), np.flatnonzero(end)
            text = np.searchsorted(words.first, begins, "right") - 1
            spans = np.stack([begins, ends + 1], 1) - words.first[text][:, None]
            count = np.bincount(text, minlength=len(n))
            listed = pa.array([names[i] for i in items.tolist()], pa.string())
            at = np.searchsorted(texts, np.arange(len(n) + 1)).astype(np.int32)
            columns = [
                batch.column("id"),
                batch.column("mark"),
                pa.array(n),
                list_column(spans.reshape(-1).astype(np.int64), np.concatenate([[0], np.cumsum(2 * count)])),
                pa.ListArray.from_arrays(pa.array(at), listed),
            ]
            yield pa.record_batch(columns, ["id", "mark", "n_words", "spans", "items"])

    return search


def _clean(sent, text_col: str) -> Callable:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests, _ = sent.value
        for batch in slices(batches, text_col):
            _, texts, _ = find_items(words_of(batch.column(text_col), NON_ALNUM), tests)
            keep = np.ones(len(batch), bool)
            keep[texts] = False
            yield batch.filter(pa.array(keep))

    return clean


def _test_blocks(benchmark: DataFrame, window: int, item_col: str, text_col: str, block_bytes: int) -> Iterator:
    """The benchmark's windows and item ids, broadcast in blocks."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow()
        tests = test_windows(block.column("text").combine_chunks(), window)
        yield benchmark.sparkSession.sparkContext.broadcast((tests, block.column("item").to_pylist()))


def _merge(table: pa.Table) -> pa.Table:
    """Join what the blocks of a large benchmark found in one text."""
    rows = table.to_pylist()
    covered: list[list[int]] = []
    for a, b in sorted((a, b) for r in rows for a, b in zip(r["spans"][::2], r["spans"][1::2], strict=True)):
        if covered and a <= covered[-1][1]:
            covered[-1][1] = max(b, covered[-1][1])
        else:
            covered.append([a, b])
    one = rows[0] | {"spans": [x for s in covered for x in s], "items": sorted({i for r in rows for i in r["items"] if i})}
    return pa.Table.from_pylist([one] * sum(r["block"] == 0 for r in rows), table.schema)


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(doc_id, n_words, n_hit, longest_stretch, items, spans), a row for each of ``docs``.

    ``n_hit`` counts the text's words inside any occurrence of ``window``
    consecutive item words; ``longest_stretch`` is the longest stretch of such words, which
    can hold several passages that touch,
    ``spans`` holds each stretch's first word and the one after its last,
    ``items`` the ids of the items found, as sorted text. An item of fewer
    words counts as a whole. Null and empty texts have no words, and items
    without words match nothing. An item with a null id is found but not listed;
    items that share an id are listed once. Repeated rows each get a row.
    """
    text = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    blocks = _test_blocks(benchmark, window, item_col, item_text_col, block_bytes)
    parts = [docs.mapInArrow(_search(sent), FOUND).withColumn("block", F.lit(k)) for k, sent in enumerate(blocks)]
    found = parts[0]
    if len(parts) > 1:
        found = reduce(DataFrame.union, parts).groupBy("id", "mark").applyInArrow(_merge, f"{FOUND}, block int")
    lengths = F.expr("transform(sequence(1, size(spans) div 2), i -> spans[2 * i - 1] - spans[2 * i - 2])")
    lengths = F.when(F.size("spans") > 0, lengths).otherwise(F.array().cast("array<long>"))
    return found.withColumn("lengths", lengths).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("n_hit"),
        F.coalesce(F.array_max("lengths"), F.lit(0).cast("long")).alias("longest_stretch"),
        F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"),
        "spans",
    )


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` less the rows in which ``find_benchmark`` finds an item; all
    columns stay."""
    for sent in _test_blocks(benchmark, window, item_col, item_text_col, block_bytes):
        docs = docs.mapInArrow(_clean(sent, text_col), docs.schema)
    return docs
