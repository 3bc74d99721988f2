"""Near-duplicate links between embeddings, by a pruned neighbour graph.

Vectors are dealt to overlapping cells around sampled centres. Each cell is one
task: it splits into overlapping cluster shards, links every vector of a shard to
its nearest ones, prunes these links so that a few in different directions stay
(robust pruning), and takes the union of the shards' adjacency lists as the
cell's flat graph. A search for each vector starts at the shards' medoids, walks
greedily towards it, and then expands over everything within range. Every link is
verified in double precision. An audit compares the links of sampled vectors with a
scan of all rows; too low a recall repeats the search with wider overlap. Every
sampled vector that has links counts alike, and those with few links on their own.

Equal vectors are one row with a count. Cells that are too large, such as those of
one huge group of near copies, are split into parts, and every vector of the cell
searches each part. Tasks give the number of links of each vector and links that
join what all links would join, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.components import connected_components
from comarca.llm.tables import stored
from comarca.llm.words import ragged

#: Vectors for which a cell has a centre, and most in a part of a cell.
CELL, PART = 2048, 16384
#: Shard size, nearest vectors looked at, links kept, and width of the walk.
SHARD, NEAR, DEGREE, WIDTH = 1024, 48, 16, 24
#: How far below the wanted cosine the expansion still goes on from a vector.
SLACK = 0.03
#: Vectors sampled for the audit, and again if fewer than ENOUGH have few links.
AUDIT, LARGE_AUDIT, ENOUGH = 4096, 16384, 256
#: Links that are few, and the recall that the audit asks for.
FEW, RECALL = 64, 0.97


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest(x: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centres of each row, nearest first."""
    near = x @ centres.T
    top = np.argpartition(-near, min(count, near.shape[1]) - 1, axis=1)[:, :count]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)


def prune(x: np.ndarray, rows: np.ndarray, near: np.ndarray, slack: float = 1.2) -> np.ndarray:
    """Of each row's ``near`` vectors, nearest first, keep those that no kept
    one is closer to by ``slack``; -1 fills up."""
    out = np.full((len(rows), DEGREE), -1)
    vectors, at = x[near], np.arange(len(rows))
    far = 1 - np.einsum("nd,nld->nl", x[rows], vectors)
    open_ = near != rows[:, None]
    for k in range(DEGREE):
        first = open_.argmax(1)
        some = open_[at, first]
        out[some, k] = near[at, first][some]
        between = 1 - np.einsum("nd,nld->nl", vectors[at, first], vectors)
        open_ &= slack * between > far
        open_[at, first] = False
        if not open_.any():
            break
    return out


class Graph(NamedTuple):
    """Adjacency lists: a few for the walk, filled up with -1, and all links in
    both directions for the expansion, those of ``i`` in
    ``links[first[i]:first[i + 1]]``. A vector at the centre of many near copies
    is often all that links them, so no way back may be missing there."""

    lists: np.ndarray
    first: np.ndarray
    links: np.ndarray
    medoids: np.ndarray


def build_graph(x: np.ndarray, seed: int = 1) -> Graph:
    """The union of the shards' adjacency lists, and the shards' medoids."""
    n, rng = len(x), np.random.default_rng(seed)
    k = -(-n // SHARD)
    shards = nearest(x, x[rng.choice(n, k, replace=False)], min(2, k))
    lists, medoids = np.full((n, DEGREE * shards.shape[1]), -1), []
    for s in range(k):
        members = np.flatnonzero((shards == s).any(1))
        if not len(members):
            continue
        medoids.append(members[(x[members] @ x[members].mean(0)).argmax()])
        for block in np.array_split(members, -(-len(members) // 512)):
            kept = prune(x, block, members[nearest(x[block], x[members], NEAR)])
            turn = (shards[block] == s).argmax(1)
            lists[block[:, None], turn[:, None] * DEGREE + np.arange(DEGREE)] = kept
    a, b = np.repeat(np.arange(n), lists.shape[1]), lists.reshape(-1)
    a, b = a[b >= 0], b[b >= 0]
    a, b = np.divmod(np.unique(np.concatenate([a * n + b, b * n + a])), n)
    first = np.searchsorted(a, np.arange(n + 1))
    rank = np.arange(len(a)) - first[a]
    walk = np.full((n, 2 * lists.shape[1]), -1)
    walk[:, : lists.shape[1]] = lists
    back = rank < lists.shape[1]
    walk[a[back], lists.shape[1] + rank[back]] = b[back]
    return Graph(walk, first, b, np.array(medoids))


def search(x: np.ndarray, graph: Graph, q: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of ``least`` or more that a greedy
    walk and then an expansion within range reach."""
    x32, q32, at = x.astype(np.float32), q.astype(np.float32), np.arange(len(q))[:, None]
    seen = np.zeros((len(q), len(x) + 1), bool)
    seen[:, -1] = True  # where -1 leads
    medoids = graph.medoids
    ids = np.tile(medoids, (len(q), 1))
    near, done = q32 @ x32[medoids].T, np.zeros(ids.shape, bool)
    seen[:, medoids] = True
    found = [np.stack(np.nonzero(near >= least - SLACK))]
    found[0][1] = medoids[found[0][1]]
    while True:
        order = np.argsort(-near, 1)[:, :WIDTH]
        ids, near, done = (np.take_along_axis(v, order, 1) for v in (ids, near, done))
        pick = np.argsort(done, 1, kind="stable")[:, :2]
        fresh = ~np.take_along_axis(done, pick, 1)
        if not fresh.any():
            break
        np.put_along_axis(done, pick, True, 1)
        new = np.where(fresh[:, :, None], graph.lists[np.take_along_axis(ids, pick, 1)], -1).reshape(len(q), -1)
        new.sort(1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[at, new]] = -1
        seen[at, new] = True
        some = new >= 0
        reach = np.full(new.shape, -2, np.float32)
        row, col = np.nonzero(some)
        reach[row, col] = np.einsum("nd,nd->n", q32[row], x32[new[row, col]])
        hit = np.nonzero(reach >= least - SLACK)
        found.append(np.stack([hit[0], new[hit]]))
        ids, near, done = np.hstack([ids, new]), np.hstack([near, reach]), np.hstack([done, ~some])
    edge = np.concatenate(found, 1)
    found = [edge]
    while edge.shape[1]:
        fresh = []
        for part in np.array_split(edge, -(-edge.shape[1] // 20_000), axis=1):
            begin, count = graph.first[part[1]], graph.first[part[1] + 1] - graph.first[part[1]]
            row, new = np.repeat(part[0], count), graph.links[ragged(begin, count)]
            fresh_ones = ~seen[row, new]
            row, new = row[fresh_ones], new[fresh_ones]
            row, new = np.divmod(np.unique(row * len(x) + new), len(x))
            seen[row, new] = True
            close = np.einsum("nd,nd->n", q32[row], x32[new]) >= least - SLACK
            fresh.append(np.stack([row[close], new[close]]))
        edge = np.concatenate(fresh, 1)
        found.append(edge)
    row, new = np.concatenate(found, 1)
    sure = np.concatenate([np.einsum("nd,nd->n", q[a], x[b]) >= least for a, b in zip(np.array_split(row, 1 + len(row) // 50_000), np.array_split(new, 1 + len(row) // 50_000), strict=True)])
    return row[sure], new[sure]


def _cell_links(least: float) -> Callable:
    """Per vector of a cell its number of links (``b`` null), and links that
    join what all its links would join (``n`` 0)."""

    def links(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        member, asks = (table.column(c).to_numpy().astype(bool) for c in ("member", "asks"))
        x = unit_rows(table.column("embedding"))
        order = np.argsort(ids[member], kind="stable")
        m = np.flatnonzero(member)[order]
        a, b, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(m) and asks.any():
            graph = build_graph(x[m])
            for block in np.array_split(np.flatnonzero(asks), -(-int(asks.sum()) // 512)):
                row, hit = search(x[m], graph, x[block], least)
                other = ids[block[row]] != ids[m[hit]]
                row, hit = row[other], hit[other]
                a.append(ids[block])
                b.append(np.full(len(block), -1))
                n.append(np.bincount(row, copies[m[hit]], len(block)).astype(np.int64))
                one, two = _spanning(row, hit, len(block), len(m))
                a.append(ids[block[one]])
                b.append(ids[m[two]])
                n.append(np.zeros(len(one), np.int64))
        a, b, n = map(np.concatenate, (a, b, n))
        return pa.table({"a": a, "b": pa.array(b, mask=b == -1), "n": n})

    return links


def _spanning(row: np.ndarray, hit: np.ndarray, rows: int, hits: int) -> tuple[np.ndarray, np.ndarray]:
    """Of many (query, vector) links, the first of each query and the first of
    each vector, and any others that join what these leave apart."""
    first = np.zeros(len(row), bool)
    first[np.unique(row, return_index=True)[1]] = True
    first[np.unique(hit, return_index=True)[1]] = True
    label = np.arange(rows + hits)
    while True:
        before = label.copy()
        low = np.minimum(label[row[first]], label[rows + hit[first]])
        np.minimum.at(label, row[first], low)
        np.minimum.at(label, rows + hit[first], low)
        label = label[label]
        if (label == before).all():
            apart = np.flatnonzero(label[row] != label[rows + hit])
            if not len(apart):
                return row[first], hit[first]
            key = label[row[apart]] * (rows + hits) + label[rows + hit[apart]]
            first[apart[np.unique(key, return_index=True)[1]]] = True


def _cells(centres, count: int) -> Callable:
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 2048):
                part = batch.slice(i, 2048)
                near = nearest(unit_rows(part.column("embedding")).astype(np.float32), centres.value, count)
                rows = np.repeat(np.arange(len(part)), near.shape[1])
                home = np.tile(np.arange(near.shape[1]) == 0, len(part))
                yield pa.record_batch([part.column("id").take(pa.array(rows)), pa.array(near.reshape(-1)), pa.array(home)], ["id", "cell", "home"])

    return cells


def _audit(sample, least: float) -> Callable:
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = sample.value
        n = np.zeros(len(ids), np.int64)
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.slice(i, 1024)
                row, hit = np.nonzero(unit_rows(part.column("embedding")).astype(np.float32) @ x.T >= least)
                other = part.column("id").to_numpy()[row] != ids[hit]
                n += np.bincount(hit[other], part.column("copies").to_numpy()[row[other]], len(ids)).astype(np.int64)
        some = n > 0
        yield pa.record_batch([pa.array(ids[some]), pa.array(n[some])], ["id", "n"])

    return audit


def recall(truth: dict[int, int], got: dict[int, int]) -> float:
    """The mean share of its links that a vector got, for vectors with few links
    or for those with many, whichever is lower."""
    shares: dict[bool, list[float]] = {True: [], False: []}
    for i, n in truth.items():
        if n:
            shares[n <= FEW].append(min(got.get(i, 0), n) / n)
    return min((sum(s) / len(s) for s in shares.values() if s), default=1.0)


def link_embeddings(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept), a row for each of ``vectors``.

    Two vectors of the same length link with a cosine of ``least`` or more;
    ``component_id`` is the smallest id reachable over links, itself included, and
    ``kept`` says whether it is the vector's own. Each length is searched on its own.
    Vectors that are null, empty or zero, or hold null or non-finite components link
    with nothing. Repeated ids each get a row. Other columns are ignored.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    fit = F.expr("exists(embedding, v -> v != 0) and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('inf'))")
    given = given.withColumn("fit", F.coalesce(fit & F.col("id").isNotNull(), F.lit(False)))
    keys = [F.when(F.col("fit"), F.xxhash64(F.lit(k), "embedding")).alias(f"k{k}") for k in (1, 2)]
    keyed = stored(given.select("id", *keys), "vector-keys")
    classes = keyed.where("k1 is not null").groupBy("k1", "k2").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    rows = given.where("fit").select("id", "embedding", *keys).join(classes, ["id", "k1", "k2"]).dropDuplicates(["id"])
    rows = stored(rows.select("id", "copies", "embedding", F.size("embedding").alias("size")), "vectors")

    found = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    for size, total in sorted(map(tuple, rows.groupBy("size").count().collect())):
        found = found.union(_links(rows.where(F.col("size") == size).drop("size"), size, total, least))
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    parts = connected_components(found.where("b is not null").select("a", "b"))
    classes = classes.join(counts.withColumnRenamed("a", "id"), "id", "left").join(parts, "id", "left")
    classes = classes.select("k1", "k2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "id").alias("component"))
    out = keyed.join(classes, ["k1", "k2"], "left").withColumn("component", F.coalesce("component", "id"))
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"), F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def _links(rows: DataFrame, size: int, total: int, least: float) -> DataFrame:
    """Links between the ``total`` vectors of one length, searched in more and more
    cells until the audited ones have their links. A null ``b`` has the number of
    links of ``a``."""
    spark, overlap = rows.sparkSession, 4
    picked = lambda n, seed, col="id": F.pmod(F.xxhash64(F.lit(seed), col), F.lit(max(1, total // n))) == 0
    sample = lambda n, seed: rows.where(picked(n, seed)).orderBy("id").select("id", "embedding").toArrow()
    centres = unit_rows(sample(-(-total // CELL), 1).column("embedding")) if total > CELL else np.ones((1, size))
    if not len(centres):
        centres = np.ones((1, size))
    truth: dict[int, int] = {}
    for audited in (AUDIT, LARGE_AUDIT) if overlap < len(centres) else ():
        audit = sample(audited, 2)
        sent = spark.sparkContext.broadcast((audit.column("id").to_numpy(), unit_rows(audit.column("embedding")).astype(np.float32)))
        truth = {r.id: r.n for r in rows.mapInArrow(_audit(sent, least), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
        if audited >= total or sum(n <= FEW for n in truth.values()) >= ENOUGH:
            break
    while True:
        found = stored(_search_cells(rows, centres.astype(np.float32), overlap, least), "vector-links")
        if overlap >= len(centres):
            return found
        counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
        if recall(truth, {r.a: r.n for r in counts.where(picked(audited, 2, "a")).collect()}) >= RECALL:
            return found
        overlap *= 2


def _search_cells(rows: DataFrame, centres: np.ndarray, overlap: int, least: float) -> DataFrame:
    """Deal vectors to the cells of their nearest centres and search each cell."""
    sent = rows.sparkSession.sparkContext.broadcast(centres)
    dealt = stored(rows.mapInArrow(_cells(sent, min(overlap, len(centres))), "id long, cell long, home boolean"), "vector-cells")
    sizes = dealt.groupBy("cell").agg(F.ceil(F.count("id") / PART).cast("int").alias("parts"))
    dealt = dealt.join(sizes, "cell").withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    all_parts = F.explode(F.expr("sequence(0, parts - 1)"))
    # part (i, j) of a cell has the i-th part of its vectors and the j-th of those that search
    held = dealt.select("id", "cell", F.col("own").alias("i"), all_parts.alias("j"), F.lit(True).alias("member"), F.lit(False).alias("asks"))
    asks = dealt.where("home").select("id", "cell", all_parts.alias("i"), F.col("own").alias("j"), F.lit(False).alias("member"), F.lit(True).alias("asks"))
    roles = held.union(asks).groupBy("id", "cell", "i", "j").agg(F.max("member").alias("member"), F.max("asks").alias("asks"))
    return roles.join(rows, "id").groupBy("cell", "i", "j").applyInArrow(_cell_links(least), "a long, b long, n long")
