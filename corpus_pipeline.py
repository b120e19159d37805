"""From raw documents to packed training sequences, one written table per stage.

``run`` applies ``STAGES`` in order to the table ``documents`` of a folder.
Every stage takes (spark, docs, folder) and works on all that the one before it
kept; all but the last return the columns of ``documents``.  A stopped run
loses no finished stage's work to a lost executor: each stage reads the table
that the last one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credence.llm import line_dedup, mixing, packing, simhash, toxicity
from credence.session import staged
from credence.sources.catalog import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a classifier fitted on the folder's labels finds toxic."""
    machine = toxicity.fit_on(docs, read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, machine)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat an earlier line up to two edits."""
    return line_dedup.drop_repeated_lines(docs, edits=2).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the sources stand in their target proportions."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of at most 2048."""
    return packing.pack_documents(docs, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
