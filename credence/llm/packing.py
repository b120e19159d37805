"""Pack documents into training sequences with dynamic programming over cut positions.

The documents of a partition form one stream of token ids in their order.  A
stream may be cut at document ends, at sentence ends, and, where neither comes
for long, inside a sentence; each kind of cut has a penalty in tokens.  The
cheapest cuts minimise padding plus penalties.  The cost of a window is the
same for every start within reach, so the best start is the minimum of a
sliding range, kept in a monotone queue: one step per position.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.byte_bpe import SPECIAL, encode, token_ranks
from credence.llm.text import as_bytes

#: Added after each document's ids.
END = 1
#: Penalties of a cut, in tokens of padding that would be accepted to avoid it.
AT_SENTENCE, INSIDE_SENTENCE = 4, 16
#: Longest stretch without a cut position, in tokens.
STRETCH = 32
#: Tokens that are packed at a time; bounds a task's memory.
BLOCK = 1 << 20


@cache
def sentence_ends(folder: str | None) -> np.ndarray:
    """Per id of the byte-level tokenizer, whether it ends a sentence."""
    ranks = token_ranks(folder)
    ends = np.zeros(max([*ranks.values(), *SPECIAL.values()]) + 1, bool)
    ends[[rank for token, rank in ranks.items() if re.search(rb"[.!?\n]$", token)]] = True
    return ends


class Piece(NamedTuple):
    """Part of a document: its ids from ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def cut_positions(pieces: list[Piece], ends: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and the penalty of each position; the first is 0, the last the end."""
    stream = np.concatenate([piece.ids for piece in pieces])
    penalty = np.full(len(stream) + 1, -1, np.int64)
    penalty[1:][ends[stream]] = AT_SENTENCE
    penalty[np.cumsum([0, *(len(piece.ids) for piece in pieces)])] = 0
    at = np.flatnonzero(penalty >= 0)
    gaps = np.diff(at)
    more = [np.arange(at[i] + stretch, at[i + 1], stretch) for i in np.flatnonzero(gaps > stretch)]
    if more:
        penalty[np.concatenate(more)] = INSIDE_SENTENCE
        at = np.flatnonzero(penalty >= 0)
    return at, penalty[at]


def best_windows(at: np.ndarray, penalty: np.ndarray, length: int, last: bool) -> list[int]:
    """Edges of the cheapest windows of at most ``length`` tokens over the positions ``at``.

    The windows end at the last position if ``last``, else at the cheapest of
    the positions within one window of it.
    """
    positions, penalties = at.tolist(), penalty.tolist()
    # cost[j]: windows up to position j times their length, plus penalties; less the tokens, that is the padding.
    cost, best = [0] * len(positions), [0] * len(positions)
    queue: deque[int] = deque([0])
    for j in range(1, len(positions)):
        reach = positions[j] - length
        while positions[queue[0]] < reach:
            queue.popleft()
        i = best[j] = queue[0]
        value = cost[j] = cost[i] + length + penalties[j]
        while queue and cost[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    j = len(positions) - 1
    if not last:
        near = range(int(np.searchsorted(at, positions[-1] - length)), len(positions))
        j = min(near, key=lambda k: cost[k] - positions[k])
    edges = [positions[j]]
    while j:
        j = best[j]
        edges.append(positions[j])
    return edges[::-1]


def _last_windows(edges: list[int], length: int) -> list[int]:
    """Split the final, partly filled window into powers of two, which need no padding, if that is cheaper."""
    size = edges[-1] - edges[-2]
    bits = [1 << b for b in range(size.bit_length() - 1, -1, -1) if size >> b & 1]
    if (len(bits) - 1) * INSIDE_SENTENCE < length - size:
        edges[-1:] = (edges[-2] + np.cumsum(bits)).tolist()
    return edges


def pack(pieces: list[Piece], ends: np.ndarray, length: int, last: bool) -> tuple[list[tuple], list[Piece]]:
    """Rows (piece, start in it, size, window number, offset in the window), and the pieces left for the next block."""
    edges = best_windows(*cut_positions(pieces, ends, min(STRETCH, length)), length, last)
    if last:
        edges = _last_windows(edges, length)
    rows, left, begin, window = [], [], 0, 0
    for piece in pieces:
        end, at = begin + len(piece.ids), begin
        while at < end and window < len(edges) - 1:
            to = min(end, edges[window + 1])
            rows.append((piece, at - begin, to - at, window, at - edges[window]))
            at = to
            window += at == edges[window + 1]
        if at < end:
            left.append(piece._replace(start=piece.start + at - begin, ids=piece.ids[at - begin :]))
        begin = end
    return rows, left


def pack_documents(docs: DataFrame, length: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Packed sequences of at most ``length`` tokens, one row per piece of a document.

    Every id of every document, and the end id after it, lies in exactly one
    piece.  Columns: doc_id, start (ids of the document before the piece),
    doc_tokens, sequence_id, offset (place in the sequence, without gaps), and
    ids (little-endian unsigned 32-bit).  A NULL or empty text is its end id
    alone.  The order of documents is that of the input's partitions; each
    partition packs its own stream, and only its last sequence may be short.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = sentence_ends(tokenizer_dir)
        number = TaskContext.get().partitionId() << 33
        waiting: list[Piece] = []
        tokens = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, tokens, number
            rows, waiting = pack(waiting, ends, length, last)
            tokens = sum(len(piece.ids) for piece in waiting)
            for i in range(0, len(rows), 4096):
                some = rows[i : i + 4096]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([piece.doc_id for piece, *_ in some], pa.int64()),
                        "start": [piece.start + start for piece, start, *_ in some],
                        "doc_tokens": [piece.doc_tokens for piece, *_ in some],
                        "sequence_id": [number + window for *_, window, _ in some],
                        "offset": [offset for *_, offset in some],
                        "ids": [piece.ids[start : start + size].tobytes() for piece, start, size, *_ in some],
                    }
                )
            number += rows[-1][3] + 1 if rows else 0

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"]), strict=True):
                ids = encode(text.decode(), tokenizer_dir)
                ids.append(END)
                waiting.append(Piece(doc_id, 0, np.array(ids, "<u4"), len(ids)))
                tokens += len(ids)
                if tokens >= BLOCK:
                    yield from packed(last=False)
        if waiting:
            yield from packed(last=True)

    schema = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
