"""Order-dependent operators against brute-force Python, with buckets of a
few rows so values carried across bucket edges and offsets of earlier
buckets are exercised."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from comarca.operators.ordered import carry_forward, row_id, take_prefix

from .compare import multiset


def _rows(seed: int, sources=("a.xlsx", "b.xlsx", "c.xlsx"), n=40):
    rnd = random.Random(seed)
    rows = []
    for s in sources:
        positions = sorted(rnd.sample(range(n * 2), n))
        for p in positions:
            mark = rnd.choice([None, None, None, f"m{p}"])
            rows.append((s, p, mark))
    # Repeated rows: exact copies at the same position.
    rows.append(rows[5])
    rows.append(rows[-2])
    rnd.shuffle(rows)
    return rows


def _brute_carry(rows):
    out = []
    for s in sorted({r[0] for r in rows}):
        last = None
        for r in sorted((r for r in rows if r[0] == s), key=lambda r: r[1]):
            if r[2] is not None:
                last = r[2]
            out.append((r[0], r[1], r[2], last))
    return out


@pytest.mark.parametrize("bucket_rows", [1, 3, 7, 1000])
def test_carry_forward_matches_brute_force(spark, bucket_rows):
    rows = _rows(bucket_rows)
    df = spark.createDataFrame(rows, "source string, pos long, mark string").repartition(5)
    got = carry_forward(df, ["source"], "pos", {"label": F.col("mark")}, bucket_rows)
    assert multiset([tuple(r) for r in got.select("source", "pos", "mark", "label").collect()]) == multiset(
        _brute_carry(rows)
    )


def test_carry_forward_keeps_struct_fields_together(spark):
    # A later marker with a NULL name must not inherit the earlier name.
    rows = [("s", 0, "1", "one"), ("s", 1, None, None), ("s", 2, "2", None), ("s", 3, None, None)]
    df = spark.createDataFrame(rows, "source string, pos long, code string, name string")
    value = F.when(F.col("code").isNotNull(), F.struct("code", "name"))
    got = carry_forward(df, ["source"], "pos", {"area": value}, 2).select("pos", "area.code", "area.name")
    assert sorted(tuple(r) for r in got.collect()) == [(0, "1", "one"), (1, "1", "one"), (2, "2", None), (3, "2", None)]


def test_carry_forward_crosses_many_buckets_without_values(spark):
    # One marker, then a long run of unmarked buckets; a second source has
    # none at all, and a third starts with unmarked rows.
    rows = [("a", 0, "x")] + [("a", p, None) for p in range(1, 30)]
    rows += [("b", p, None) for p in range(10)]
    rows += [("c", p, None) for p in range(7)] + [("c", 7, "y"), ("c", 20, None)]
    df = spark.createDataFrame(rows, "source string, pos long, mark string").repartition(3)
    got = carry_forward(df, ["source"], "pos", {"label": F.col("mark")}, 2)
    assert multiset([tuple(r) for r in got.select("source", "pos", "mark", "label").collect()]) == multiset(
        _brute_carry(rows)
    )


@pytest.mark.parametrize("bucket_rows", [1, 4, 1000])
def test_row_id_is_gap_free_in_file_order(spark, bucket_rows):
    rows = list({(r[0], r[1]): r for r in _rows(bucket_rows + 10)}.values())
    df = spark.createDataFrame(rows, "source string, pos long, mark string").repartition(4)
    got = row_id(df, ["source"], "pos", "rid", bucket_rows).select("source", "pos", "rid").collect()
    want = {(s, p): i for i, (s, p) in enumerate(sorted((r[0], r[1]) for r in rows))}
    assert {(r["source"], r["pos"]): r["rid"] for r in got} == want
    assert len(got) == len(rows)


@pytest.mark.parametrize("n", [0, 1, 17, 500])
def test_take_prefix_keeps_the_first_rows(spark, n):
    rows = list({(r[0], r[1]): r for r in _rows(n)}.values())
    df = spark.createDataFrame(rows, "source string, pos long, mark string")
    got = take_prefix(df, ["source"], "pos", n, 5).select("source", "pos").collect()
    assert sorted(tuple(r) for r in got) == sorted((r[0], r[1]) for r in rows)[:n]


@pytest.mark.parametrize("checkpoint", [True, False])
def test_prefix_offsets_with_and_without_checkpoint(spark, checkpoint):
    from comarca.operators.ordered import _prefix_offsets

    rnd = random.Random(5)
    rows = [(f"f{s:03d}", b, rnd.randint(1, 9)) for s in range(60) for b in range(rnd.randint(1, 4))]
    counts = spark.createDataFrame(rows, "source string, b long, _n long").repartition(7)
    got = {(r["source"], r["b"]): r["_offset"] for r in _prefix_offsets(counts, ["source", "b"], 6, checkpoint).collect()}
    total, want = 0, {}
    for s, b, n in sorted(rows):
        want[(s, b)] = total
        total += n
    assert got == want


def test_carry_forward_keeps_its_partitions_apart(spark):
    rows = spark.range(2000).select(F.concat(F.lit("s"), F.col("id") % 40).alias("source"), F.floor(F.col("id") / 40).alias("pos"))
    filled = carry_forward(rows, ["source"], "pos", {"v": F.when(F.col("pos") % 7 == 0, F.col("pos"))})
    assert filled.where("v is distinct from pos - pos % 7").count() == 0
    filled = filled.withColumn("part", F.spark_partition_id()).cache()
    assert filled.select("part").distinct().count() > 4  # of 8, for 40 sources
