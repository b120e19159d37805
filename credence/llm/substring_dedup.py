"""Remove passages that stand elsewhere too, with a count-min prefilter.

A passage is a window of consecutive words.  Each window is represented by its
anchor, the run of a few words with the smallest hash in it; equal windows have
equal anchors, so an anchor's count is at least the window's count.  Every
partition counts its anchors in a count-min sketch; the merged sketch can only
overestimate.  A second pass sends the windows whose estimate is two or more to
an exact count, and what turns out to be alone is kept.  No repeated window is
lost, and most of the others never leave their task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.bitmaps import is_set, merged_bitmap
from credence.llm.text import as_bytes, map_batches
from credence.session import staged

#: Words of an anchor.
ANCHOR = 8
#: The sketch has two rows of 2 ** 27 counters. Only "two or more" is asked, so a task receives 32 MB of bits.
ROW_BITS = 27
BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def run_hashes(values: np.ndarray, size: int, base: int) -> np.ndarray:
    """Polynomial hash, modulo 2 ** 64, of every run of ``size`` consecutive values."""
    out, done, step, length = None, 0, values, 1
    number = max(len(values) - size + 1, 0)
    while True:
        if size & length:
            part = step[done : done + number]
            out = part if out is None else out * np.uint64(pow(base, length, 1 << 64)) + part
            done += length
        if done == size:
            return out
        step = step[: len(step) - length] * np.uint64(pow(base, length, 1 << 64)) + step[length:]
        length *= 2


def _over_runs(values: np.ndarray, size: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` consecutive values."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = pick(values[:-step], values[step:])
        length += step
    return values


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(BASES[1])
    return values ^ values >> np.uint64(29)


def word_hashes(text: bytes) -> tuple[list[bytes], np.ndarray]:
    words = text.split()
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and the anchors of all places that some window has chosen."""
    grams = _mixed(run_hashes(hashes, ANCHOR, BASES[0]))
    reach = window - ANCHOR + 1
    smallest = _over_runs(grams, reach, np.minimum)
    edge = np.zeros(reach - 1, np.uint64)
    chosen = _over_runs(np.concatenate([edge, smallest, edge]), reach, np.maximum) == grams
    return smallest, grams[chosen]


def _cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each value in either row of the sketch."""
    return values >> np.uint64(64 - ROW_BITS), (values & np.uint64((1 << ROW_BITS) - 1)) + np.uint64(1 << ROW_BITS)


def repeat_sketch(docs: DataFrame, window: int) -> np.ndarray:
    """The merged count-min sketch of all anchors, as one bit per counter: two or more."""

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        found = [np.zeros(0, np.uint64)]
        for text in as_bytes(batch["text"]):
            _, hashes = word_hashes(text)
            if len(hashes) >= window:
                found.append(anchors(hashes, window)[1])
        cells, counts = np.unique(np.concatenate(_cells(np.concatenate(found))), return_counts=True)
        return {"cell": cells, "n": np.minimum(counts, 2)}

    counters = map_batches(docs.select("text"), step, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    return merged_bitmap(counters.filter("n > 1"), ROW_BITS + 1)


def _estimated(sketch: np.ndarray, hashes: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that the sketch takes for repeated."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    first, second = _cells(anchors(hashes, window)[0])
    return np.flatnonzero(is_set(sketch, first) & is_set(sketch, second))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word covered by a window of words that also starts anywhere else, in any document.

    Returns doc_id, text (the kept words, joined by one space), n_words and
    n_removed for every row.  All occurrences go, the first one too; windows are
    judged on the input.  Texts are compared word by word as they are; NULL has
    no words.  Window equality is that of 96 hash bits.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(repeat_sketch(docs, window))
    # Rows with the same id and the same text are repeats of each other, so the key need not tell them apart.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("bigint"), "text")

    def windows(batch: pa.RecordBatch) -> dict[str, object]:
        first, second, keys, starts = [], [], [], []
        for key, text in zip(batch["key"].to_numpy(), as_bytes(batch["text"]), strict=True):
            _, hashes = word_hashes(text)
            at = _estimated(sketch.value, hashes, window)
            if len(at):
                first.append(run_hashes(hashes, window, BASES[0])[at])
                second.append(run_hashes(_mixed(hashes), window, BASES[1])[at] >> np.uint64(32))
                keys.append(np.full(len(at), key))
                starts.append(at)
        flat = [np.concatenate([np.zeros(0, np.int64), *(x.view(np.int64) for x in xs)]) for xs in (first, second, keys, starts)]
        return {
            "first": flat[0],
            "second": flat[1].astype(np.uint32).view(np.int32),
            "key": flat[2],
            "start": flat[3],
        }

    alone = (
        map_batches(keyed.select("key", "text"), windows, "first bigint, second int, key bigint, start int")
        .groupBy("first", "second")
        .agg(F.count("*").alias("n"), F.max("key").alias("key"), F.max("start").alias("start"))
        .filter("n = 1")
        .groupBy("key")
        .agg(F.collect_list("start").alias("alone"))
    )
    alone = staged(alone, "lone-windows")

    def kept(batch: pa.RecordBatch) -> dict[str, object]:
        texts, counts, gone = [], [], []
        for text, lone in zip(as_bytes(batch["text"]), batch["alone"], strict=True):
            words, hashes = word_hashes(text)
            repeated = np.zeros(len(words) + 1, np.int64)
            at = _estimated(sketch.value, hashes, window)
            repeated[at] = 1
            if lone.is_valid:
                repeated[lone.values.to_numpy()] = 0
            starts = np.flatnonzero(repeated)
            edges = np.zeros(len(words) + 1, np.int64)
            edges[starts] += 1
            edges[starts + window] -= 1
            covered = np.cumsum(edges)[:-1] > 0
            texts.append(b" ".join([words[i] for i in np.flatnonzero(~covered)]) if len(starts) else b" ".join(words))
            counts.append(len(words))
            gone.append(int(covered.sum()))
        return {"doc_id": batch["doc_id"], "text": texts, "n_words": counts, "n_removed": gone}

    return map_batches(
        keyed.join(alone, "key", "left").select("doc_id", "text", "alone"),
        kept,
        "doc_id bigint, text string, n_words bigint, n_removed bigint",
    )
