"""Compress vectors to one byte per part, with the nearest entries remembered by grid cell.

A vector is cut into equal parts, and each part becomes the number of the
nearest entry in the codebook of its position.  To find it, the part is hashed
to a coarse grid cell.  Over a cell's box, an entry whose least distance exceeds
another entry's greatest one can never be nearest; the entries that remain are
worked out once per cell and remembered, and only those are compared exactly.
Codebooks are fitted in rounds: tasks sum the parts of each entry, Spark merges
the sums.  All arithmetic is in whole numbers, so results do not depend on
partitions or the order of rows.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.text import map_batches
from credence.session import staged

#: Scaled components beyond this are set to it, so that distances fit into 64 bits.
LIMIT = 1 << 26
#: Grid cells that a task remembers per part before it starts anew.
REMEMBERED = 1 << 16


class PartCodebook:
    """The entries of one part position, and which of them can be nearest in each grid cell met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(axis=2)[np.triu_indices(len(entries), 1)])
        # A cell's diagonal is half the usual distance of two entries: small enough to rule some of them out.
        typical = float(np.median(apart)) if len(apart) else 0.0
        self.width = max(int(typical / (2 * np.sqrt(entries.shape[1]))), 1)
        self._forget()

    def _forget(self) -> None:
        self.cells: dict[bytes, int] = {}
        self.possible = np.zeros((0, len(self.entries)), bool)

    def _not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """Per cell, the entries whose least distance to its box is within every entry's greatest one."""
        low = (cells * self.width)[:, None]
        before, after = low - self.entries, self.entries - (low + self.width - 1)
        least = (np.maximum(np.maximum(before, after), 0) ** 2).sum(axis=2)
        greatest = (np.maximum(np.abs(before), np.abs(after)) ** 2).sum(axis=2)
        return least <= greatest.min(axis=1, keepdims=True)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each row (ties to the lower one), and the squared distance to it."""
        cells = parts // self.width
        keys = np.ascontiguousarray(cells, np.int32).view(f"V{4 * cells.shape[1]}").ravel().tolist()
        if len(self.cells) > REMEMBERED:
            self._forget()
        new = {key: row for row, key in enumerate(keys) if key not in self.cells}
        if new:
            self.cells.update(zip(new, range(len(self.cells), len(self.cells) + len(new)), strict=True))
            self.possible = np.concatenate([self.possible, self._not_dominated(cells[list(new.values())])])
        possible = self.possible[np.fromiter(map(self.cells.__getitem__, keys), np.int64, len(keys))]
        code, error = np.zeros(len(parts), np.uint8), np.full(len(parts), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            rows = np.flatnonzero(possible[:, number])
            apart = ((parts[rows] - entry) ** 2).sum(axis=1)
            nearer = apart < error[rows]
            code[rows[nearer]], error[rows[nearer]] = number, apart[nearer]
        return code, error


def _parts(column: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """The vectors of a batch as an array (part, row, component)."""
    values = column.flatten().to_numpy().astype(np.int64)
    return values.reshape(len(column), len(codebooks), -1).transpose(1, 0, 2)


def whole_vectors(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """``vectors`` with ``embedding`` as whole numbers floor(scale * x), all of one length that ``parts`` divides.

    Rows whose vector is NULL or holds NULL or non-finite components are left
    out; vectors shorter than the longest one are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x):
        scaled = F.greatest(F.least(x.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))
        return F.floor(scaled).cast("int")

    rows = staged(vectors.filter(finite).withColumn("embedding", F.transform("embedding", whole)), "whole-vectors")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    missing = F.array_repeat(F.lit(0), F.lit(-(-longest // parts) * parts) - F.size("embedding"))
    return rows.withColumn("embedding", F.concat("embedding", missing))


def fit_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component), from the vectors with the smallest vec_ids and ``rounds`` rounds over all."""
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    width = len(first[0].embedding) if first else parts
    books = np.array([row.embedding for row in first], np.int64).reshape(len(first), parts, width // parts)
    books = np.ascontiguousarray(books.transpose(1, 0, 2))

    for _ in range(rounds if first else 0):
        positions = [PartCodebook(book) for book in books]

        def summed(batch: pa.RecordBatch, positions=positions, books=books) -> dict[str, object]:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # the last component counts rows
            for book, part, sums in zip(positions, _parts(batch["embedding"], books), total, strict=True):
                np.add.at(sums, book.nearest(part)[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
            return {"place": np.arange(total.size), "total": total.ravel()}

        sums = map_batches(rows.select("embedding"), summed, "place int, total bigint")
        merged = sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow().sort_by("place")
        total = merged["total"].to_numpy().reshape(*books.shape[:2], -1)
        used = total[..., -1:] > 0
        books = np.where(used, total[..., :-1] // np.maximum(total[..., -1:], 1), books)
    return books


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``rows`` with ``code`` (a byte per part) and ``error`` (squared distance) in place of ``embedding``."""
    positions = [PartCodebook(book) for book in codebooks]
    others = rows.drop("embedding", "code", "error").schema
    names, schema = others.names, "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in others)

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        found = [book.nearest(part) for book, part in zip(positions, _parts(batch["embedding"], codebooks), strict=True)]
        codes = np.stack([code for code, _ in found], axis=1)
        kept = {name: batch[name] for name in names}
        return kept | {"code": [code.tobytes() for code in codes], "error": sum(error for _, error in found)}

    return map_batches(rows.drop("code", "error"), step, f"{schema}code binary, error bigint")


class Compressed(NamedTuple):
    """Coded vectors and the codebooks (part, entry, component) that turn codes back into vectors."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components as decimal numbers in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Compressed:
    """Code every vector of ``vectors`` (vec_id, embedding) by ``parts`` codebooks of up to ``entries`` (at most 256).

    Returned rows keep the other columns; those named code or error are
    replaced.  See ``whole_vectors`` for NULL, odd and unequal vectors.  With
    fewer vectors than entries there is an entry for each; repeated ids and
    rows are coded like others.  An empty table gives no rows.
    """
    rows = whole_vectors(vectors, parts, scale)
    codebooks = fit_codebooks(rows, parts, entries, rounds)
    return Compressed(staged(encode(rows, codebooks), "vector-codes"), codebooks)


def restored(code: bytes, codebooks: np.ndarray, scale: int = 4096) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[number] for book, number in zip(codebooks, code, strict=True)]) / scale


def with_group_error(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``group_error``: the sum of ``error`` over all rows with an equal ``group``, NULLs together."""
    of = f"same {group}"
    # As a table of its own, so that Spark knows its size and can split the join where a group is large.
    sums = staged(rows.groupBy(F.col(group).alias(of)).agg(F.sum("error").alias("group_error")), "group-errors")
    return rows.drop("group_error").join(sums, F.col(group).eqNullSafe(F.col(of))).drop(of)
