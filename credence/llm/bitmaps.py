"""Bitmaps of a fixed size over hashed keys, merged from all partitions and shared with every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_bitmap(cells: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of 2 ** ``bits`` cells with the values of ``cells.cell`` set.

    Spark merges the cells into 64-bit words, so the driver receives at most
    2 ** (bits - 6) words, whatever the size of the table.
    """
    one = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    words = cells.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def is_set(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell (unsigned) is set."""
    return (bitmap[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)
