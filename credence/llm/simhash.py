"""SimHash near-duplicates by covering locality-sensitive hashing.

A text's fingerprint has 64 bits, each the majority vote of its shingles'
hashes.  Two fingerprints link if they differ in at most ``radius`` bits.  To
find all such pairs, every bit position gets a vector of radius + 1 binary
coordinates, and for each nonzero vector v one table keeps the bits whose
vectors are not orthogonal to v.  Up to ``radius`` differing bits span too few
dimensions to rule out every v, so in some table all of them are masked away
and the pair collides: no pair within the radius is missed.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.buckets import near_links
from credence.llm.components import components
from credence.llm.rows import keep_rows
from credence.llm.text import as_bytes, map_batches
from credence.session import staged

SEED = 42
#: Tells documents apart, also where ids repeat.
KEY = "xxhash64(cast(doc_id as bigint), text)"


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a text: bit i is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    number = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, number)
    votes = np.zeros(64, np.int64)
    for start in range(0, number, 4096):
        octets = hashes[start : start + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > number, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id, key (a hash of id and text) and fingerprint (bigint, the 64 bits as they are) of every document.

    Words are lowered in A-Z.  A text of fewer words than a shingle is one
    shingle; a NULL text or one without words has fingerprint 0.
    """

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        prints = np.array([simhash(text, shingle) for text in as_bytes(batch["text"])], np.uint64)
        return {"doc_id": batch["doc_id"], "key": batch["key"], "fingerprint": pa.array(prints.view(np.int64))}

    keyed = docs.select(F.col("doc_id").cast("bigint"), F.expr(KEY).alias("key"), "text")
    return map_batches(keyed, step, "doc_id bigint, key bigint, fingerprint bigint")


def covering_masks(radius: int) -> list[int]:
    """The bits that each table keeps, as signed 64-bit masks: 2 ** (radius + 1) - 1 tables."""
    vectors = 2 ** (radius + 1) - 1
    own = [1 + bit % vectors for bit in range(64)]
    masks = [sum(1 << bit for bit in range(64) if (own[bit] & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all values of ``fingerprint`` within ``radius`` bits of each other."""
    kept = [F.xxhash64(F.lit(table), F.col("item").bitwiseAND(mask)) for table, mask in enumerate(covering_masks(radius))]
    members = prints.select(F.col("fingerprint").alias("item")).distinct().select(
        F.explode(F.array(*kept)).alias("bucket"), "item"
    )

    def near(columns: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((columns["item"][a] ^ columns["item"][b]).view(np.uint64)) <= radius

    return near_links(members, near)


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """doc_id, key and fingerprint of every document, and doc_id and key of the ``first`` one in its group.

    Equal fingerprints are joined first, so a large group of copies is one node
    of the search.  Documents without an id come last.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    joined = components(near_fingerprints(prints, radius))
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    values = prints.groupBy("fingerprint").agg(F.min(place).alias("first"))
    values = values.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    values = staged(values, "fingerprint-groups")
    # As a table of its own, so that Spark can split the join where many fingerprints hang together.
    smallest = staged(values.groupBy("component").agg(F.min("first").alias("first")), "first-documents")
    groups = values.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "first")
    return prints.join(groups, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint, component_id.

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is the
    smallest doc_id reachable over links, the document's own included.  Rows
    with equal ids are each returned; columns besides doc_id and text are not read.
    """
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return _grouped(docs, shingle, radius).select(
        "doc_id", digits.alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id.

    Different texts may share an id; each is judged by itself.
    """
    decided = _grouped(docs, shingle, radius).select("key", (F.col("key") == F.col("first.key")).alias("stays"))
    return keep_rows(docs, F.expr(KEY), decided)
