"""Words of a text, in SQL and inside tasks, and the Arrow plumbing that the operators share.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; a NULL text has no words.  ``bytes.split`` and
``bytes.lower`` follow exactly these rules on UTF-8 (only ASCII blanks split,
only A-Z are lowered), so tasks work on bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text, as bigint; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``step`` to each Arrow batch; it returns the columns of ``schema`` by name, as arrays or lists."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def column(values: object, kind: pa.DataType) -> pa.Array:
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = step(batch)
                yield pa.RecordBatch.from_arrays([column(found[f.name], f.type) for f in fields], schema=fields)

    return df.mapInArrow(run, schema)
