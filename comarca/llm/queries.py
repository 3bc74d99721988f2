"""Corpus jobs over a folder of Parquet tables.

Each job takes the session and the folder, applies one operator to its whole
table and returns the result. Models learn from three quarters of the rows,
picked by a checksum of their id; the last quarter is held out, so that a model
can be judged on texts it has never seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm import (
    chat_format,
    conversation_repair,
    conversation_trie,
    decontamination,
    embedding_links,
    language_id,
    licenses,
    pieces,
    quality,
    repeated_passages,
    sharding,
    similarity_join,
    url_filter,
)
from comarca.llm.turns import joined_sha256

#: (verdict, host, path): which pages to take or leave, whatever their text.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
SHARDS = 16
#: Digest of a text without characters.
NO_TEXT = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
#: Conversation ids that are joined to one text before texts are digested.
ID_RANGE = 4096


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return similarity_join.similar_texts(read(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's best and second-best pieces, and the text they spell."""
    vocabulary = pieces.read_vocabulary()
    return pieces.decode_ids(pieces.encode_texts(read(spark, tables_dir, "documents"), vocabulary), vocabulary)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to take, by rules and else by a model of their URLs."""
    return url_filter.filter_urls(read(spark, tables_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores, learned from the labels of documents not held out."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = quality.score_quality(docs, quality.fit(docs, labels))
    predicted = (F.col("score") >= quality.CUT).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand verbatim in benchmark items."""
    found = decontamination.find_benchmark(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_stretch",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that documents name or quote, and where."""
    found = licenses.scan_licenses(read(spark, tables_dir, "documents"))
    labels = F.array_sort(F.array_distinct(F.concat("phrases", "spans.label")))
    named = F.when(F.size("places") > 0, 1.0).otherwise(0.0)
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("phrases", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.greatest(named, F.array_max("spans.score")).alias("score"),
        "spans",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to shards whose row counts differ by one at most."""
    placed = sharding.shard_rows(read(spark, tables_dir, "documents"), SHARDS)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)


def passage_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs that stand in several places, and which of them go."""
    return repeated_passages.repeated_passages(read(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that point the same way."""
    return embedding_links.link_embeddings(read(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from documents not held out."""
    docs = read(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def conversation_repairs(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The faults of each conversation, the cheapest edits that mend its structure and
    a digest of the repaired turns; ``ids`` has all conversations, also without rows."""
    repair = conversation_repair.repair_conversations(rows)
    said = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    digests = joined_sha256(repair.turns.withColumn("repaired", said), ["conv_id"], ["step"], ["repaired"], "\n")
    found = ids.select("conv_id").where("conv_id is not null").distinct().join(repair.report, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(NO_TEXT)).alias("repaired_sha256"),
    )


def conversation_prefixes(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Each sequence of first turns with its conversations, continuations and the text
    that sharing it saves; ``ids`` has all conversations, also without rows."""
    trie = conversation_trie.conversation_trie(rows, ids)
    # many copies are joined range by range first, as a digest is made in one task
    ranges = trie.members.groupBy("h", "g", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
    ranges = ranges.agg(F.min("conv_id").alias("first_end"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ends"))
    digests = joined_sha256(ranges, ["h", "g"], ["range"], ["ends"], ",").select("h", "g", "ends_sha256")
    digests = ranges.groupBy("h", "g").agg(F.min("first_end").alias("first_end")).join(digests, ["h", "g"]).select("first_end", "ends_sha256")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256"]
    ended = trie.nodes.where("first_end is not null").join(digests, "first_end").select(columns)
    return ended.union(trie.nodes.where("first_end is null").withColumn("ends_sha256", F.lit(NO_TEXT)).select(columns))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Each conversation as it reads back from its pack: its turns, what a model learns
    from it, and its length. Equal conversations of a pack are read once."""
    packed = chat_format.format_conversations(rows)
    key = ["pack", "last"]
    conversations = packed.conversations.withColumn("last", F.element_at("turns", -1)["end"] - 1)
    turns = conversations.dropDuplicates(key).select(*key, F.explode("turns").alias("t"))
    turns = turns.select(*key, F.explode(F.sequence(F.col("t.start"), F.col("t.end") - 1)).alias("turn")).join(packed.turns, ["pack", "turn"])
    role, text = chat_format.read_turn(F.col("text"))
    learned = F.substring("text", F.col("learn.start") - F.col("start") + 1, F.col("learn.end") - F.col("learn.start"))
    turns = turns.select(*key, "turn", F.length("text").alias("size"), F.concat(role, F.lit("\n"), text, F.lit("\n")).alias("turns"), chat_format.unescape(learned).alias("loss"))
    sums = turns.groupBy(*key).agg(F.sum("size").alias("formatted_chars"), F.coalesce(F.sum(F.length("loss")), F.lit(0)).alias("loss_chars"))
    found = joined_sha256(turns, key, ["turn"], ["turns", "loss"]).join(sums, key)
    return conversations.select("conv_id", *key).join(found, key).select(
        "conv_id", F.col("turns_rows").alias("n_turns"), "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"
    )
