"""Ready-made runs of the operators over stored tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import (
    alignment,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    neighbours,
    packing,
    simhash,
    substring_dedup,
    surrogates,
    token_counts,
    toxicity,
    vector_codes,
)
from credence.sources.catalog import read_table


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a hidden Markov model; a tenth of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_texts(read_table(spark, folder, "documents"), held_out)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), length=2048)
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: shingles of 4 words, up to 4 differing bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, radius=4)


def run_surrogates(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced; without a ``key``, surrogates change from run to run."""
    return surrogates.replace_checked(read_table(spark, folder, "documents"), key or secrets.token_bytes(32))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document: sources weigh 3, 1, 2 in turn and fill 150% of the corpus."""
    return mixing.take_words(read_table(spark, folder, "documents"))


def run_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    machine = toxicity.fit_on(docs, read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.score(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that stand elsewhere too, and what is left."""
    kept = substring_dedup.remove_repeats(read_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line up to two edits, and how many those were."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"), edits=2)
    return kept.select("doc_id", "text", "removed_lines")


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codes of 16 entries each, with its squared error and that of all with its label."""
    coded = vector_codes.compress(read_table(spark, folder, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    return vector_codes.with_group_error(coded.rows, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        F.col("group_error").alias("label_error"),
        F.lit(coded.digest()).alias("codebooks_sha256"),
    )


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 512 tokens."""
    counts = token_counts.token_counts(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def run_tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are."""
    return alignment.align_tokenizers(read_table(spark, folder, "documents")).withColumnRenamed("groups", "groups_sha256")
