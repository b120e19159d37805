"""Count the tokens of every text by looking up the lengths of its pre-tokens.

A byte-level tokenizer first splits a text into pre-tokens and then merges
bytes within each, so a text's token count is the sum over its pre-tokens.  The
most frequent pre-tokens of the whole corpus are found with mergeable sketches
of a fixed size; their lengths travel to every task as one compact table.
Others are encoded where they occur and remembered by the worker.  Only
sketches move between tasks, no pre-token does.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.byte_bpe import PATTERN, SPECIAL, full_tokenizer, stretches
from credence.llm.text import map_batches
from credence.session import staged

#: Pre-tokens in the shared table, and those that a sketch keeps track of.
SHARED, TRACKED = 1 << 14, 1 << 15
#: Longer pre-tokens are encoded each time, so that the worker's memory stays bounded.
LONG = 64
PRE_TOKEN = regex.compile(PATTERN)
SPECIAL_TOKEN = regex.compile("|".join(map(regex.escape, SPECIAL)))


def encoded_length(text: str, folder: str | None) -> int:
    """Number of tokens by the tokenizer itself."""
    return len(full_tokenizer(folder).encode(text, add_special_tokens=False).ids)


remembered_length = lru_cache(maxsize=1 << 18)(encoded_length)


class Lengths(dict):
    """Token counts of frequent pre-tokens; others are worked out on demand and remembered by the worker."""

    def __init__(self, folder: str | None, pieces: list[str]):
        self.folder = folder
        super().__init__((piece, encoded_length(piece, folder)) for piece in pieces)

    def __reduce__(self) -> tuple:
        return _restored, (self.folder, dict(self))

    def __missing__(self, piece: str) -> int:
        return (remembered_length if len(piece) <= LONG else encoded_length)(piece, self.folder)


def _restored(folder: str | None, lengths: dict[str, int]) -> Lengths:
    found = Lengths(folder, [])
    found.update(lengths)
    return found


def count_tokens(text: str, lengths: Lengths) -> int:
    """Number of tokens of a text; a special token's string counts as that one token."""
    plain = SPECIAL_TOKEN.split(text)
    total = len(plain) - 1
    for part in plain:
        for some in stretches(part):
            # Libraries may class characters that are newer than their tables differently.
            if not some.isascii() and any(unicodedata.category(character) == "Cn" for character in set(some)):
                total += encoded_length(some, lengths.folder)
            else:
                total += sum(map(lengths.__getitem__, PRE_TOKEN.findall(some)))
    return total


def frequent_pieces(docs: DataFrame) -> list[str]:
    """The most frequent pre-tokens over all texts, by sketches that are merged in two steps."""
    pieces = docs.select(F.explode(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))).alias("piece"))
    short = pieces.filter(F.length("piece") <= LONG)
    part = F.pmod(F.spark_partition_id(), F.lit(256)).alias("part")
    sketches = short.groupBy(part).agg(F.expr(f"approx_top_k_accumulate(piece, {TRACKED})").alias("sketch"))
    combined = F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch")
    merged = staged(sketches, "piece-sketches").groupBy(F.lit("all")).agg(combined)  # without a group, it fails on no rows
    return [row.item for row in merged.selectExpr(f"inline(approx_top_k_estimate(sketch, {SHARED}))").collect()]


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_bytes (in UTF-8) and n_tokens of every text, none added, by the 50k byte-level tokenizer.

    A NULL text counts as empty: no bytes, no tokens.  Repeated rows are each
    returned; an empty table gives no rows.  Texts of any length are counted
    whole, a stretch at a time.  Columns besides doc_id and text are not read.
    """
    lengths = docs.sparkSession.sparkContext.broadcast(Lengths(tokenizer_dir, frequent_pieces(docs)))

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [text or "" for text in batch["text"].to_pylist()]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": [count_tokens(text, lengths.value) for text in texts],
        }

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    rows = docs.select(F.col("doc_id").cast("bigint"), size.alias("n_bytes"), "text")
    return map_batches(rows, step, "doc_id bigint, n_bytes bigint, n_tokens bigint")
