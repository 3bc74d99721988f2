"""Readers of raw deliveries on small hand-built files.

All names, codes and addresses below are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from comarca.sources import tables

from .workbooks import  write


def write_text(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_parquet_tables_widen_narrower_numbers(spark, scratch_dir):
    # A census table whose positions were stored as 32-bit integers.
    cells = pa.table(
        {
            "source": ["a.xlsx", "a.xlsx"],
            "pos": pa.array([0, 1], pa.int32()),
            "c0": pa.array([None, None], pa.string()),
            "c1": ["AREA # 01", "3"],
            "c2": ["Villa", "5"],
            "c3": pa.array([None, None], pa.string()),
        }
    )
    pq.write_table(cells, os.path.join(scratch_dir, "census_cells.parquet"))
    df = tables.census_cells(spark, scratch_dir)
    assert dict(df.dtypes)["pos"] == "bigint"
    assert sorted(r["pos"] for r in df.collect()) == [0, 1]

    # A position stored as text is another kind of column: the read fails.
    wrong = cells.set_column(1, "pos", pa.array(["0", "1"]))
    other = os.path.join(scratch_dir, "text_pos")
    os.makedirs(other)
    pq.write_table(wrong, os.path.join(other, "census_cells.parquet"))
    with pytest.raises(Exception):
        tables.census_cells(spark, other).collect()
