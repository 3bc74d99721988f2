"""Headed CSV files of any size and column order, with each row's place in its file.

Files are read as lines, so a large one is read by many tasks, each a part of it. A
first pass counts the rows of every part; the counts of the parts before give a part's
rows their positions. Each file's own header tells where its columns are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca.sources.workspace import new_folder

# A field with the comma before it: quoted, with inner quotes doubled, or plain.
_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+)'
_PART = ["source", "part"]


def _fields(row: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), row), F.lit(_FIELD), F.lit(0))


def _text(field: Column) -> Column:
    """The text of a field as matched above; empty text is NULL."""
    plain = F.substring(field, F.lit(2), F.length(field) - 1)
    inner = F.replace(F.substring(field, F.lit(3), F.length(field) - 3), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(plain.startswith('"'), inner).otherwise(plain), F.lit(""))


def _before(c: Column) -> Column:
    """Sum over the earlier parts of the file."""
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(c).over(earlier), F.lit(0))


def _stored(parts: DataFrame) -> DataFrame:
    """The part table, one row for each part, written so that its size is known."""
    path = new_folder(parts.sparkSession, "csv-parts")
    parts.write.parquet(path)
    return parts.sparkSession.read.schema(parts.schema).parquet(path)


def _numbered_lines(lines: DataFrame, heads: Column) -> tuple[DataFrame, DataFrame]:
    """(source, row, value) of files whose every row is one line, and their parts."""
    lines = lines.where(F.rtrim("value", F.lit("\r")) != "").withColumn("line", F.monotonically_increasing_id())
    parts = lines.groupBy(*_PART).agg(F.min("line").alias("first"), F.count("line").alias("n"), heads)
    parts = _stored(parts.withColumn("earlier", _before(F.col("n"))))
    row = F.col("line") - F.col("first") + F.col("earlier")
    return lines.join(parts.drop("heads"), _PART).select("source", row.alias("row"), "value"), parts


def _numbered_rows(lines: DataFrame, heads: Column) -> tuple[DataFrame, DataFrame]:
    """The same for files whose quoted fields can hold line breaks.

    A line is inside a field if an odd number of quotes stands before it. Whether a part
    begins inside one is known once the parts before are counted, so its rows are
    numbered for both cases. Only rows of several lines are put together again.
    """
    filled = F.rtrim("value", F.lit("\r")) != ""
    upto = Window.partitionBy(*_PART).orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    lines = lines.withColumn("line", F.monotonically_increasing_id()).withColumn("quotes", quotes)
    lines = lines.withColumn("inside", (F.sum("quotes").over(upto) - F.col("quotes")) % 2)
    lines = lines.select("*", *(F.sum(F.when(filled & (F.col("inside") == k), 1).otherwise(0)).over(upto).alias(f"row{k}") for k in (0, 1)))

    parts = lines.groupBy(*_PART).agg(F.sum("quotes").alias("quotes"), F.max("row0").alias("row0"), F.max("row1").alias("row1"), F.min(F.when(filled, F.col("line"))).alias("first"), heads)
    parts = parts.withColumn("open", _before(F.col("quotes")) % 2)
    parts = parts.withColumn("earlier", _before(F.when(F.col("open") == 0, F.col("row0")).otherwise(F.col("row1"))))
    parts = _stored(parts)

    row = F.when(F.col("open") == 0, F.col("row0")).otherwise(F.col("row1")) + F.col("earlier") - 1
    placed = lines.join(parts.select(*_PART, "open", "earlier"), _PART)
    placed = placed.select("source", row.alias("row"), "part", "line", "value", "quotes", ((F.col("inside") + F.col("open")) % 2).alias("inside"))
    whole = (F.col("inside") == 0) & (F.col("quotes") == 0)
    several = placed.where(~whole).groupBy("source", "row").agg(F.sort_array(F.collect_list(F.struct("part", "line", "value"))).alias("lines"))
    rows = placed.where(whole & filled).select("source", "row", "value")
    return rows.union(several.select("source", "row", F.array_join("lines.value", "\n"))), parts


def read_headed_csv(spark: SparkSession, folder: str, headers: Mapping[str, str], line_breaks: bool = True) -> DataFrame:
    """source, pos and a text column for each key of ``headers``, whose value is the
    column's name in the files.

    Every CSV file of the folder is read, whatever the order of its columns and whatever
    others it has; white space around header names doesn't matter. ``pos`` counts a
    file's rows from 0 below its header; blank lines are no rows. Quoted fields can hold
    commas, doubled quotes and line breaks; empty fields are NULL. Without
    ``line_breaks`` each line is a row, which saves a shuffle of the lines. A file
    whose first row lacks a needed header fails the read, and so does a row with more or
    fewer fields than its header when it is read.
    """
    files = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.[cC][sS][vV]").text(folder)
    lines = files.select(F.col("_metadata.file_name").alias("source"), F.col("_metadata.file_block_start").alias("part"), "value")
    # the header is sought among the lines that hold all names, which few others do
    names = [name.strip() for name in headers.values()]
    named = reduce(and_, [F.col("value").contains(name) for name in names])
    heads = F.collect_list(F.when(named, F.struct("line", "value"))).alias("heads")
    rows, parts = (_numbered_rows if line_breaks else _numbered_lines)(lines, heads)

    top = F.array_min("heads")
    first = parts.where("part = 0").select("source", F.when(top["line"] == F.col("first"), top["value"]).alias("value"))
    clean = F.regexp_replace(F.rtrim("value", F.lit("\r")), "^\ufeff", "")
    columns = F.transform(_fields(clean), lambda f: F.trim(_text(f)))
    header = first.select("source", columns.alias("columns"))
    header = header.select("source", F.size("columns").alias("width"), *(F.array_position("columns", n).alias(f"at_{c}") for c, n in zip(headers, names, strict=True)))
    lacking = header.where(~reduce(and_, [F.coalesce(F.col(f"at_{c}") > 0, F.lit(False)) for c in headers])).select("source").first()
    if lacking:
        raise ValueError(f"{lacking['source']}: the header lacks one of {names}")

    fields = rows.where("row > 0").join(header, "source").select("source", (F.col("row") - 1).alias("pos"), _fields(F.rtrim("value", F.lit("\r"))).alias("fields"), F.rtrim("value", F.lit("\r")).alias("value"), *header.columns[1:])
    sound = (F.size("fields") == F.col("width")) & (F.array_join("fields", "") == F.concat(F.lit(","), F.col("value")))
    broken = F.raise_error(F.concat("source", F.lit(": row "), F.col("pos").cast("string"), F.lit(" doesn't fit the header")))
    fields = fields.where(F.when(sound, True).otherwise(broken.cast("boolean")))
    return fields.select("source", "pos", *(_text(F.get("fields", F.col(f"at_{c}") - 1)).alias(c) for c in headers))
