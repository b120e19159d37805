"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms' 32-bit hashes; terms are its words and their
stems, the first letters, which inflected and joined forms share.  The machine gives each term a
weight and a short vector; the inner product of two vectors is the weight of
the pair, so a harmless word next to a harmless mention can still score high
where the pair was toxic in training.  It is fitted on a bounded sample of
labelled documents; scoring is one pass over all texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.text import as_bytes, map_batches

#: Terms end at ASCII characters other than letters and digits.
BREAKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Bytes of a stem.
STEM = 4
#: Labelled documents that a fit reads at most, taken in the order of a hash of their id.
SAMPLE = 20_000


def terms(text: bytes) -> np.ndarray:
    """Hashes of the distinct words of a text and of their stems, in lower case."""
    words = set(text.lower().translate(BREAKS).split())
    stems = {word[:STEM] for word in words}
    hashes = chain(map(crc32, words), map(crc32, stems, repeat(1)))
    return np.unique(np.fromiter(hashes, np.uint32, len(words) + len(stems)))


@dataclass
class FactorizationMachine:
    """Bias, and per known term (sorted hashes) a weight and a vector."""

    known: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-odds of each set of terms; unknown terms count for nothing."""
        sizes = [len(text) for text in texts]
        of, flat = np.repeat(np.arange(len(texts)), sizes), np.concatenate([np.zeros(0, np.uint32), *texts])
        at = np.minimum(np.searchsorted(self.known, flat), max(len(self.known) - 1, 0))
        hit = self.known[at] == flat if len(self.known) else np.zeros(len(flat), bool)
        return self._sum(of[hit], at[hit], len(texts))[0]

    def _sum(self, of: np.ndarray, at: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sum of its vectors; ``of``: the text of each occurrence ``at``."""
        vectors, sums = self.vectors[at], np.zeros((number, self.vectors.shape[1]))
        np.add.at(sums, of, vectors)
        own = np.bincount(of, (vectors**2).sum(axis=1), number)
        linear = np.bincount(of, self.weights[at], number)
        return self.bias + linear + ((sums**2).sum(axis=1) - own) / 2, sums


def _excess(bad: np.ndarray, seen: np.ndarray, share: np.ndarray | float) -> np.ndarray:
    """By how many standard deviations the toxic ones among ``seen`` texts exceed the expected share."""
    return (bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)


def _beyond_chance(tests: int) -> float:
    """The deviation that the largest of so many chance results hardly reaches."""
    return float(np.sqrt(2 * np.log(max(tests, 2))))


def telling_terms(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Terms whose share of toxic texts differs from the overall share."""
    known, seen = np.unique(np.concatenate(texts), return_counts=True)
    found, times = np.unique(np.concatenate([text for text, y in zip(texts, toxic, strict=True) if y]), return_counts=True)
    bad = np.zeros(len(known))
    bad[np.searchsorted(known, found)] = times
    return known[np.abs(_excess(bad, seen, toxic.mean())) >= _beyond_chance(len(known))]


def telling_pairs(texts: list[np.ndarray], toxic: np.ndarray, least: float) -> np.ndarray:
    """Terms of pairs that are toxic far more often than either term is by itself, harmless as each may be.

    A pair counts if it stands in at least ``least`` toxic texts, and at most
    half as many of its texts are harmless as either term alone would suggest.
    """
    if toxic.sum() < least:
        return np.zeros(0, np.uint32)
    found, times = np.unique(np.concatenate([text for text, y in zip(texts, toxic, strict=True) if y]), return_counts=True)
    found = found[times >= least]
    if len(found) < 2:
        return found[:0]
    together = np.zeros((2, len(found), len(found)), np.float32)  # texts with both terms: harmless, toxic
    for label in (0, 1):
        own = [text for text, y in zip(texts, toxic, strict=True) if y == label]
        for start in range(0, len(own), 1024):
            some = own[start : start + 1024]
            of, flat = np.repeat(np.arange(len(some)), [len(text) for text in some]), np.concatenate(some)
            at = np.minimum(np.searchsorted(found, flat), len(found) - 1)
            hit = found[at] == flat
            block = np.zeros((len(some), len(found)), np.float32)
            block[of[hit], at[hit]] = 1
            together[label] += block.T @ block
    bad, seen = together[1], together[0] + together[1]
    alone = np.diag(bad) / np.diag(seen)
    alone = np.maximum(alone[:, None], alone)
    common = bad >= least
    clear = common & (seen - bad <= seen * (1 - alone) / 2) & (alone < 1)
    return found[(clear & (_excess(bad, seen, alone) >= _beyond_chance(int(common.sum()) // 2))).any(axis=1)]


def fit(texts: list[np.ndarray], toxic: np.ndarray, rank: int = 8, rounds: int = 100) -> FactorizationMachine:
    """Fit on the terms that tell toxic texts apart; without both labels, a constant score.

    If toxic texts are missed that way, words that are harmless alone may be
    toxic together: terms of such pairs join, and the machine is fitted anew.
    """
    if not 0 < toxic.sum() < len(toxic):
        return _descended(np.zeros(0, np.uint32), texts, toxic, rank, 0)
    known = telling_terms(texts, toxic)
    machine = _descended(known, texts, toxic, rank, rounds)
    left = np.flatnonzero((toxic == 0) | (machine.margins(texts) < 0))
    pairs = telling_pairs([texts[i] for i in left], toxic[left], max(5, toxic.sum() / 100))
    if np.isin(pairs, known).all():
        return machine
    return _descended(np.union1d(known, pairs), texts, toxic, rank, rounds)


def _descended(
    known: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray, rank: int, rounds: int
) -> FactorizationMachine:
    """Gradient steps with per-parameter rates over all texts, for the ``known`` terms."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    start = np.random.default_rng(1).normal(0, 0.05, (len(known), rank))
    machine = FactorizationMachine(known, float(np.log(share / (1 - share))), np.zeros(len(known)), start)
    if not len(known):
        return machine
    texts = [np.searchsorted(known, text[np.isin(text, known)]) for text in texts]
    of, at = np.repeat(np.arange(len(texts)), [len(text) for text in texts]), np.concatenate(texts)
    paces = [np.zeros(()), np.zeros(len(known)), np.zeros((len(known), rank))]
    for _ in range(rounds):
        margin, sums = machine._sum(of, at, len(texts))
        off = 1 / (1 + np.exp(-margin.clip(-30, 30))) - toxic
        pair = np.zeros_like(machine.vectors)
        np.add.at(pair, at, off[of, None] * (sums[of] - machine.vectors[at]))
        slopes = (off.sum(), np.bincount(at, off[of], len(known)), pair)
        parts = (machine.bias, machine.weights, machine.vectors)
        moved = []
        for part, slope, pace in zip(parts, slopes, paces, strict=True):
            slope = slope / len(texts) + 1e-5 * np.asarray(part)
            pace += slope**2
            moved.append(part - 0.3 * slope / (np.sqrt(pace) + 1e-9))
        machine.bias, machine.weights, machine.vectors = float(moved[0]), moved[1], moved[2]
    return machine


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on the documents of all ``labels`` (doc_id, toxic), or of ``sample`` of them in the order of a hash of doc_id.

    The sample is drawn before the texts are read; being bounded, it is sent to
    the documents, which are not shuffled.
    """
    drawn = labels.select("doc_id", "toxic", F.xxhash64("doc_id").alias("draw")).dropna().orderBy("draw").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = (
        map_batches(
            labelled.select("draw", "toxic", "text"),
            lambda batch: {
                "draw": batch["draw"],
                "toxic": batch["toxic"],
                "terms": [terms(text).tobytes() for text in as_bytes(batch["text"])],
            },
            "draw bigint, toxic int, terms binary",
        )
        .toArrow()
        .sort_by("draw")
    )
    texts = [np.frombuffer(found.as_buffer(), np.uint32) for found in rows["terms"]]
    return fit(texts, rows["toxic"].to_numpy().astype(np.float64))


def score(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1; a NULL or empty text gets the bias alone.

    A column named score is replaced.  The machine travels with the tasks; it
    holds the telling terms only.
    """
    others = docs.drop("score")
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in others.schema)

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        margin = machine.margins([terms(text) for text in as_bytes(batch["text"])])
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        return columns | {"score": 1 / (1 + np.exp(-margin.clip(-500, 500)))}

    return map_batches(others, step, f"{schema}, score double")


def drop_toxic(docs: DataFrame, machine: FactorizationMachine, limit: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``limit`` or more."""
    return score(docs, machine).filter(F.col("score") < limit).select(docs.columns)
