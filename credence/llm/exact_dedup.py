"""Exact deduplication by content-defined chunk recipes, in DataFrame functions only.

A text is cut where its own content says so (at the first line end after a
minimum length), so equal passages give equal chunks wherever they stand.  Each
distinct chunk, verified by its SHA-256 digest and length, gets one number, and
a document becomes its ordered list of numbers.  Equal texts are equal lists.
The texts themselves are read once and never shuffled: only digests and numbers
move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.rows import keep_rows
from credence.session import staged


def content_chunks(text: Column, least: int = 1024, most: int = 8192) -> Column:
    """The text in pieces that end at the first line end after ``least`` characters, or after ``most``.

    Joined in order the pieces are the text.  An empty text is one empty piece.
    """
    pattern = rf"(?s).{{{least},{most - 1}}}?\n|.{{1,{most}}}"
    return F.when(F.length(text) <= least, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    )


def text_recipes(docs: DataFrame) -> DataFrame:
    """One row per document: row number, doc_id, text_sha256 and ``recipe``, its chunks' numbers in order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = F.transform(
        content_chunks(text),
        lambda chunk: F.struct(F.unhex(F.sha2(chunk, 256)).alias("digest"), F.length(chunk).alias("length")),
    )
    read = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.sha2(text, 256).alias("text_sha256"),
            digests.alias("chunks"),
        ),
        "chunk-digests",
    )
    uses = read.select("row", "doc_id", "text_sha256", F.posexplode("chunks").alias("at", "chunk")).select(
        "row", "doc_id", "text_sha256", "at", "chunk.digest", "chunk.length"
    )
    # As a table of its own, so that Spark can split the join where many documents share a chunk.
    numbers = staged(
        uses.withColumn("number", F.monotonically_increasing_id())
        .groupBy("digest", "length")
        .agg(F.min("number").alias("number")),
        "chunk-numbers",
    )
    ordered = F.sort_array(F.collect_list(F.struct("at", "number")))
    return (
        uses.join(numbers, ["digest", "length"])
        .groupBy("row", "doc_id", "text_sha256")
        .agg(ordered.getField("number").alias("recipe"))
    )


def find_copies(docs: DataFrame) -> DataFrame:
    """Which documents have the same text, and which one of them stays.

    Texts are compared unchanged; NULL counts as empty.  Of equal texts the row
    with the largest doc_id stays (of equal ids, one row).  Returns one row per
    document: doc_id, keep_id, group_size, kept, text_sha256.  Columns of
    ``docs`` other than doc_id and text are not read.
    """
    recipes = staged(text_recipes(docs), "recipes")
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")
    )
    groups = staged(groups, "copy-groups")  # so that Spark can split the join at a large group
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the largest doc_id; different texts may share an id."""
    decided = find_copies(docs).select(F.xxhash64("doc_id", "text_sha256").alias("key"), F.col("kept").alias("stays"))
    return keep_rows(docs, F.xxhash64("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)), decided)
