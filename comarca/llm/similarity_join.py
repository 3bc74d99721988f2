"""Similarity join of texts on word shingles, by a token-group matrix.

Two texts link when the Jaccard similarity of their shingle sets reaches the
threshold. Similar texts are put into small groups; the matrix says which
groups hold a shingle. A text looks a few of its shingles up there, and a group
it meets is only opened if enough of the text's shingles are in the union of
the group's shingles. Every link found is exact.

Steps, each a Spark job over all rows:

1. Texts with equal shingle sets become one class, so copies cost a row each.
2. Each set names the shingles of smallest hash. Two linked sets share fewer than
   SHARED of them with a chance of MISS, less than that of a hash collision.
   Shingles that very many texts hold are named apart from the
   rest, and only by texts that consist of them for the most part.
3. Classes with the same first shingle form a group, in parts of bounded size.
4. The matrix keeps shingles that several groups hold. It is joined with the named
   shingles of every class, less its most widespread ones. Classes meet a group
   that holds enough of these and is larger than their own: of two groups, only
   the smaller one's classes look the other up.
5. Each group is opened in one place with the classes that met it. A group
   met by very many is opened in several places. Only texts of opened groups and
   of classes that met one are shuffled.
6. Components of the links give each text the smallest id it reaches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.components import connected_components
from comarca.llm.tables import stored
from comarca.llm.words import SPACE, U, list_column, ragged, run_sums, set_keys, shingle_sets, slices, words_of

#: Texts in a group, and texts that meet it in one place.
GROUP = 512
#: Named shingles that linked texts share, and the chance that two share fewer.
SHARED, MISS = 5, 1e-12
#: The largest bitmap of ids has 2^MOST_BITS bits, which are 16 MB.
MOST_BITS = 27
#: Texts that hold a frequent shingle: at least so many, and this share of all.
FREQUENT, SHARE = 8, 1 / 1024
#: Shingles are counted in 2^SLOT_BITS slots by their hash, which are summed up by ranges.
SLOT_BITS, RANGE = 20, 4096


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, size: int = 5
) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links, itself
    included. A text of fewer than ``size`` words has its whole sequence as
    its one shingle. Null and empty texts have none and link with nothing.
    Rows that repeat an id count as one document with several texts. Rows
    with a null id get the component of their copies, if these have one.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, size))

    facts = docs.mapInArrow(_facts(frequent, size, percent), "id long, n long, k1 long, k2 long, head long, named array<long>, least int")
    facts = stored(facts, "shingle-facts")
    keys = ["k1", "k2"]
    classes = facts.where("n > 0 and id is not null").groupBy(*keys).agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("head").alias("head"))
    classes = stored(classes, "shingle-classes")
    crowds = classes.groupBy("head").agg(F.ceil(F.count("id") / GROUP).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    grouped = classes.join(crowds, "head", "left").select("id", *keys, "n", F.xxhash64("head", part).alias("g"))
    held = F.count("id").over(Window.partitionBy("g"))  # leads the group's number, so larger groups have larger ones
    grouped = stored(grouped.withColumn("g", F.shiftleft(held, 48) + F.pmod("g", F.lit(1 << 48))), "shingle-groups")

    named = facts.select("id", *keys, "named", "least").join(grouped, ["id", *keys])
    asked = stored(_asked(named.select(F.explode("named").alias("token"), "id", "g", "n", "least")), "shingle-names")
    matrix = asked.groupBy("token", F.col("g").alias("h")).agg(F.min("n").alias("low"), F.max("n").alias("high"))
    met = asked.where("not spared").join(matrix, "token").where(f"g < h and low * {percent} <= n * 100 and high * 100 >= n * {percent}")
    met = stored(met.groupBy(F.col("h").alias("g"), "id").agg(F.count("token").alias("both"), F.min("least").alias("least")).where("both >= least").select("g", "id"), "shingle-met")

    places = grouped.groupBy("g").agg(F.count("id").alias("held")).join(met.groupBy("g").agg(F.count("id").alias("asks")), "g", "left")
    places = places.where("held > 1 or asks > 0").select("g", F.ceil(F.coalesce("asks", F.lit(1)) / (2 * GROUP)).cast("int").alias("places"))
    held = grouped.join(places, "g").select("id", "g", F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place"), F.lit(True).alias("held"))
    asks = met.join(places, "g").select("id", "g", F.pmod(F.xxhash64("id"), "places").cast("int").alias("place"), F.lit(False).alias("held"))
    opened = stored(held.union(asks), "shingle-opened")
    rows = opened.count()
    packets = 1 + rows // (2 * GROUP)
    texts = opened.join(_with_ids(docs, opened, rows), "id").withColumn("packet", F.pmod(F.xxhash64("g", "place"), F.lit(packets)))
    links = texts.groupBy("packet").applyInArrow(_open(size, percent), "a long, b long")

    found = connected_components(links)
    found = classes.join(found, "id", "left").select(*keys, F.coalesce("component", "id").alias("component"))
    out = facts.join(found, keys, "left")
    return out.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def without_similar(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` less those that ``groups`` gives another document's component.

    Different texts of a repeated id all stay and equal ones stay once, as do
    rows without an id. All columns stay.
    """
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct()
    kept = docs.join(first, docs[id_col] == first["_id"], "left_semi").union(docs.where(F.col(id_col).isNull()))
    kept = kept.withColumn("_text", F.xxhash64(text_col))
    return kept.dropDuplicates([id_col, "_text"]).drop("_text")


def _asked(named: DataFrame) -> DataFrame:
    """The named shingles that more than one group holds, and which of them their texts spare.

    A text doesn't look up its most widespread shingles, and has to share as many
    fewer with a group. It spares less than it has to share, so no link is lost.
    """
    token, text = Window.partitionBy("token"), Window.partitionBy("id")
    named = named.withColumn("nth", F.dense_rank().over(token.orderBy("g"))).withColumn("groups", F.max("nth").over(token))
    shared = named.where("groups > 1").withColumn("nth", F.row_number().over(text.orderBy(F.desc("groups"), "token")))
    shared = shared.withColumn("spared", F.col("nth") < F.col("least"))
    least = F.col("least") - F.count_if("spared").over(text)
    return shared.select("token", "id", "g", "n", least.alias("least"), "spared")


def _with_ids(docs: DataFrame, wanted: DataFrame, count: int) -> DataFrame:
    """``docs`` less nearly all whose id is not among the ``count`` ones of ``wanted``.

    Ids are marked in a bitmap by their hash, so other texts need not be shuffled
    to be joined with ``wanted``. Its size is bounded; a full one only drops less.
    """
    size = 1 << min(MOST_BITS, max(15, (16 * count).bit_length()))
    place = F.pmod(F.xxhash64("id"), F.lit(size)) + 1  # Spark's bitmaps start at 1
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marked = np.zeros((size >> 15, 1 << 12), np.uint8)
    for part, found in zip(*bits.toArrow().to_pydict().values(), strict=True):
        marked[part - 1] = np.frombuffer(found, np.uint8)
    marked = docs.sparkSession.sparkContext.broadcast(marked.ravel())

    @F.arrow_udf("boolean")
    def is_marked(place: pa.Array) -> pa.Array:
        at = place.to_numpy(zero_copy_only=False) - 1
        return pa.array(marked.value[at >> 3] >> (at & 7) & 1 > 0)

    return docs.where(is_marked(place))


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """For each slot of shingle hashes, whether it has one that very many texts hold.

    Every text is counted. Each task sums its texts up in one table of slots, and a
    slot is frequent by what it has above the usual count of its range.
    """
    least = max(FREQUENT, docs.count() * SHARE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in slices(batches):
            values, _ = shingle_sets(words_of(batch.column("text"), SPACE), size)
            np.add.at(counts, slot(values), 1)
        ranges = [part.astype(np.min_scalar_type(part.max())).tobytes() for part in counts.reshape(-1, RANGE)]
        yield pa.record_batch([pa.array(np.arange(len(ranges))), pa.array(ranges, pa.binary())], ["range", "counts"])

    def judge(table: pa.Table) -> pa.Table:
        total = np.zeros(RANGE, np.int64)
        for part in table.column("counts"):
            total += np.frombuffer(part.as_buffer(), f"u{len(part.as_buffer()) // RANGE}")
        often = np.flatnonzero(total - np.median(total) >= least)
        return pa.table({"slot": pa.array(often + table.column("range")[0].as_py() * RANGE, pa.int64())})

    counts = docs.select("text").mapInArrow(count, "range long, counts binary")
    found = np.zeros(1 << SLOT_BITS, bool)
    found[counts.groupBy("range").applyInArrow(judge, "slot long").toArrow().column("slot").to_numpy()] = True
    return found


def slot(values: np.ndarray) -> np.ndarray:
    return (values >> U(64 - SLOT_BITS)).astype(np.int64)


def smallest(values: np.ndarray, at: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` values of each run, and how many these are."""
    count = np.minimum(count, np.diff(at))
    return values[ragged(at[:-1], count)], count


@cache
def named_count(similarity: float) -> int:
    """How many shingles of smallest hash hold SHARED common ones, but for a
    chance of MISS, if each is common with the chance ``similarity``."""
    for n in range(SHARED, 10_000):
        if sum(comb(n, k) * similarity**k * (1 - similarity) ** (n - k) for k in range(SHARED)) <= MISS:
            return n
    raise ValueError("the similarity is too low for this join")


def named_shingles(values: np.ndarray, at: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles under which each set is found, where each set's start, and
    how many of them it shares with a linked one.

    ``common`` marks frequent shingles. If these are a share f of a set, a linked
    one has at least a similarity of (t - f) / (1 - f) on the rest. Sets with a
    larger f than two thirds of t name frequent shingles too: of two such sets
    either the frequent ones or the rest reach the similarity t.
    """
    n, t, steps = np.diff(at), percent / 100, 20
    limit = t / 1.5
    held = run_sums(common.astype(np.int64), at)
    share = np.minimum(held / np.maximum(n, 1), limit)
    counts = np.array([named_count((t - f) / (1 - f)) for f in np.linspace(0, limit, steps + 1)])
    rest_at, held_at = (np.concatenate([[0], np.cumsum(c)]) for c in (n - held, held))
    rest, rests = smallest(values[~common], rest_at, counts[np.ceil(share / limit * steps).astype(np.int64)])
    often, oftens = smallest(values[common], held_at, np.where(held > limit * n, counts[0], 0))
    out, ends = np.empty(len(rest) + len(often), U), np.concatenate([[0], np.cumsum(rests + oftens)])
    out[ragged(ends[:-1], oftens)] = often  # first, as they say best what such texts are alike in
    out[ragged(ends[:-1] + oftens, rests)] = rest
    return out, ends, np.minimum(SHARED, np.ceil((t - share) * n - 1e-9)).astype(np.int32)


def _facts(frequent, size: int, percent: int) -> Callable:
    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequent.value
        for batch in slices(batches):
            values, at = shingle_sets(words_of(batch.column("text"), SPACE), size)
            common = often[slot(values)]
            named, ends, least = named_shingles(values, at, common, percent)
            head = np.append(named, U(0))[ends[:-1]].view(np.int64)
            columns = [batch.column("id"), pa.array(np.diff(at)), *set_keys(values, at), pa.array(head), list_column(named, ends), pa.array(least)]
            yield pa.record_batch(columns, ["id", "n", "k1", "k2", "head", "named", "least"])

    return facts


def _open(size: int, percent: int) -> Callable:
    """Compare the texts of each group, and those that met it, with the
    group's; give links that join them as well as all links would."""

    def links(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).combine_chunks() for c in ("id", "g", "place", "held", "text")}
        ids, g, place = (columns[c].to_numpy() for c in ("id", "g", "place"))
        held = columns["held"].to_numpy(zero_copy_only=False)
        values, at = shingle_sets(words_of(columns["text"], SPACE), size)
        order = np.lexsort((~held, place, g))
        cuts = np.flatnonzero(np.diff(g[order]) | np.diff(place[order])) + 1
        a, b = [], []
        for rows in np.split(order, cuts):
            for x, y in _group_links([values[at[i] : at[i + 1]] for i in rows], int(held[rows].sum()), percent):
                a.append(ids[rows[x]])
                b.append(ids[rows[y]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def _group_links(sets: list[np.ndarray], held: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links of any set with the first ``held`` ones, less those between sets
    that earlier links already join."""
    if not held or len(sets) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets[:held])
    owner = np.repeat(np.arange(held), sizes[:held])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    root = np.arange(len(sets))
    for q, own in enumerate(sets):
        low, high = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
        if np.count_nonzero(high > low) * 100 < percent * len(own):
            continue  # too few of its shingles are anywhere in the group
        count = high - low
        ends = np.cumsum(count)
        hits = owner[np.arange(ends[-1]) + np.repeat(low - (ends - count), count)]
        both = np.bincount(hits, minlength=held)
        for m in np.flatnonzero(100 * both >= percent * (len(own) + sizes[:held] - both)).tolist():
            if root[m] != root[q]:
                yield q, m
                root[root == root[q]] = root[m]
