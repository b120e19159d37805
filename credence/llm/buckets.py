"""Link near items that share a bucket, without listing the pairs of a bucket.

Candidate searches put items into buckets; items in one bucket may be near.
Small buckets are compared pair by pair, many buckets at once.  A larger bucket
yields a spanning forest of its near items: at most one link per item, whatever
its size.  A task reads its buckets one after another from sorted rows and
holds a bounded number of them.  A bucket too large for that is dealt out again
in blocks, each pair of blocks to its own task, so no bucket is cut short and
none has to fit one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.session import staged

#: Tells which pairs of rows are near: (columns, row numbers, row numbers) -> mask.
Near = Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray]
#: Buckets up to this size are compared pair by pair.
SMALL = 8


def spanning_links(columns: dict[str, np.ndarray], rows: np.ndarray, near: Near) -> Iterator[tuple[int, int]]:
    """Links (row, row) that connect exactly what the near pairs among ``rows`` connect.

    Breadth-first search in which a found row is never compared again: a dense
    bucket costs a few comparisons per row.
    """
    while len(rows) > 1:
        front, rows = [rows[0]], rows[1:]
        while front and len(rows):
            at = front.pop()
            hit = near(columns, np.full(len(rows), at), rows)
            yield from ((at, other) for other in rows[hit])
            front.extend(rows[hit])
            rows = rows[~hit]


def linked(table: pa.Table, near: Near) -> dict[str, np.ndarray]:
    """Links between the items of whole buckets in ``table``, which is sorted by bucket."""
    columns = {name: table[name].to_numpy() for name in table.column_names}
    bucket = columns["bucket"]
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    pairs = [np.zeros((0, 2), np.int64)]
    for size in range(2, SMALL + 1):
        first, second = np.triu_indices(size, 1)
        some = starts[sizes == size][:, None]
        pairs.append(np.stack([(some + first).ravel(), (some + second).ravel()], axis=1))
    a, b = np.concatenate(pairs).T
    differ = columns["item"][a] != columns["item"][b]
    a, b = a[differ], b[differ]
    hit = near(columns, a, b) if len(a) else np.zeros(0, bool)
    links = [np.stack([a[hit], b[hit]], axis=1)]
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL], strict=True):
        _, once = np.unique(columns["item"][start : start + size], return_index=True)
        links.append(np.array([*spanning_links(columns, start + once, near)], np.int64).reshape(-1, 2))
    found = columns["item"][np.concatenate(links)]
    return {"a": found[:, 0], "b": found[:, 1]}


def _bucket_links(batches: Iterator[pa.RecordBatch], near: Near, most: int | None) -> Iterator[pa.RecordBatch]:
    """Links of each bucket of rows sorted by bucket; the rows of buckets over ``most`` rows come back unlinked."""
    schema, held, returning = None, None, None

    def out(table: pa.Table | None, links: dict[str, np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
        number = len(table) if links is None else len(links["a"])
        links = links or dict.fromkeys("ab", pa.nulls(number, pa.int64()))
        columns = {f.name: pa.nulls(number, f.type) if table is None else table[f.name] for f in schema}
        yield from pa.table(columns | links).combine_chunks().to_batches()

    def whole(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Link complete buckets, but return those that are too large."""
        _, which, sizes = np.unique(table["bucket"].to_numpy(), return_inverse=True, return_counts=True)
        large = sizes[which] > (most or len(table))
        if large.any():
            yield from out(table.filter(pa.array(large)))
            table = table.filter(pa.array(~large))
        if len(table):
            yield from out(None, linked(table.combine_chunks(), near))

    for batch in batches:
        schema, table = batch.schema, pa.Table.from_batches([batch])
        if returning is not None:
            same = int((table["bucket"].to_numpy() == returning).sum())
            yield from out(table.slice(0, same))
            table = table.slice(same)
        if not len(table):
            continue
        returning = None
        table = table if held is None else pa.concat_tables([held, table])
        bucket = table["bucket"].to_numpy()
        last = len(bucket) - int((bucket == bucket[-1]).sum())
        if last:
            yield from whole(table.slice(0, last))
        held = table.slice(last)
        if most is not None and len(held) > most:
            yield from out(held)
            returning, held = bucket[-1], None
    if held is not None:
        yield from whole(held)


def near_links(members: DataFrame, near: Near, most: int = 4096) -> DataFrame:
    """Links (a, b) between the items of ``members`` that connect all near items sharing a bucket.

    ``members``: bucket (bigint), item (bigint), and what ``near`` compares.
    Repeated rows are harmless.  Links may repeat across buckets; here each
    stands once, with a < b.
    """
    columns = members.columns
    schema = ", ".join(f"`{name}` {kind}" for name, kind in members.dtypes) + ", a bigint, b bigint"

    def by_bucket(rows: DataFrame, bound: int | None) -> DataFrame:
        return (
            rows.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: _bucket_links(batches, near, bound), schema)
        )

    first = staged(by_bucket(members, most), "bucket-links")
    large = first.filter("a IS NULL").select(columns)
    # Each block of a large bucket meets every other block in a bucket of their own.
    blocks = F.ceil(F.count("*") / F.lit(most / 2)).cast("int")
    dealt = (
        large.join(large.groupBy("bucket").agg(blocks.alias("blocks")), "bucket")
        .withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter((F.col("own") != F.col("other")) | (F.col("blocks") == 1))
        .withColumn("bucket", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
        .select(columns)
    )
    links = first.filter("a IS NOT NULL").select("a", "b").union(by_bucket(dealt, None).select("a", "b"))
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
