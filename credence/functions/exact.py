"""Sums and means of amounts that do not depend on the order of rows.

Sums of doubles differ in the last digits with the order in which Spark merges
them, so two builds of one table would differ.  Here each value is split into
whole numbers, its integer part and two finer parts of 20 bits, whose sums are
exact in any order.  What is lost of a value is below 2 ** -40.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART = float(1 << 20)


def _part_sums(column: str) -> tuple[Column, Column, Column]:
    """Sums of the integer part and of the two finer parts."""
    value = F.col(column)
    whole = F.floor(value)
    finer = (value - whole) * PART
    first = F.floor(finer)
    return F.sum(whole), F.sum(first), F.sum(F.floor((finer - first) * PART))


def exact_sum(column: str) -> Column:
    """Sum of a column of finite doubles; NULL without values."""
    whole, first, second = _part_sums(column)
    return whole + first / PART + second / PART**2


def exact_mean(column: str) -> Column:
    """Mean of a column of finite doubles; NULL without values.

    Each part is divided by itself, so any number of equal values has the same mean.
    """
    number = F.nullif(F.count(column), F.lit(0))
    whole, first, second = _part_sums(column)
    return whole / number + first / number / PART + second / number / PART**2
