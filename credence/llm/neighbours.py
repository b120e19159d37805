"""Approximate nearest neighbours by few stable projections, a kd-tree and a chi-square stopping test.

Vectors are projected to a few dimensions with normally distributed weights.
There a squared distance is the true one times a chi-square variable, so true
neighbours are likely near.  A query visits the leaves of a kd-tree over the
projections from near to far and checks each vector there in full.  It stops
when the next leaf lies so far out that a better neighbour would be there only
with a small, chosen probability.

Tables of more than one block are divided by a coarse tree over the same
projections.  A query is searched in its own block first; what it finds there
bounds the distance of the other blocks that can still hold a neighbour, and it
is sent to those alone.

The largest inner product becomes the smallest distance once every vector has
one more coordinate that lifts it to the block's greatest length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.text import map_batches
from credence.session import staged

#: Vectors that the coarse tree is fitted on, and its most levels; every vector is then placed.
SAMPLE, LEVELS = 1 << 16, 12
#: Projected dimensions, vectors in a leaf, and the chance that a neighbour at the current bound is still found.
DIMENSIONS, LEAF, SURE = 8, 128, 0.98


def chi_square(share: float, freedom: int) -> float:
    """The value that a chi-square variable stays below with probability ``share`` (Wilson and Hilferty)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(share) * part**0.5) ** 3


def weights(size: int) -> np.ndarray:
    """The projection of vectors of ``size`` components; the last row belongs to the lifting coordinate."""
    return np.random.default_rng(11).normal(size=(size + 1, DIMENSIONS))


def projected(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Stored vectors in few dimensions, each lifted to the squared length ``reach``."""
    lifted = np.sqrt(np.maximum(reach - (vectors**2).sum(axis=1), 0))
    return vectors @ (own := weights(vectors.shape[1]))[:-1] + lifted[:, None] * own[-1]


class ProjectedTree:
    """One block of vectors, ordered by the leaves of a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.reach = (vectors**2).sum(axis=1).max()
        self.weights = weights(vectors.shape[1])
        low = projected(vectors, self.reach)
        order, leaves, open_ = np.arange(len(ids)), [], [(0, len(ids))]
        while open_:
            start, end = open_.pop()
            if end - start <= LEAF:
                leaves.append((start, end))
                continue
            part = order[start:end]
            middle = (end - start) // 2
            wide = np.argmax(np.ptp(low[part], axis=0))
            order[start:end] = part[np.argpartition(low[part, wide], middle)]
            open_ += [(start, start + middle), (start + middle, end)]
        self.leaves = np.array(leaves)
        self.ids, self.vectors, low = ids[order], vectors[order], low[order]
        self.least = np.array([low[a:b].min(axis=0) for a, b in leaves])
        self.most = np.array([low[a:b].max(axis=0) for a, b in leaves])

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores of the k largest inner products found, without the query itself; ties to smaller ids."""
        at = query @ self.weights[:-1]
        apart = (np.maximum(np.maximum(self.least - at, at - self.most), 0) ** 2).sum(axis=1)
        order = np.argsort(apart, kind="stable")
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        limit, done, step = np.inf, 0, 4
        while done < len(order) and apart[order[done]] <= limit:
            rows = np.concatenate([np.arange(*self.leaves[leaf]) for leaf in order[done : done + step]])
            rows = rows[self.ids[rows] != query_id]
            rough = self.vectors[rows] @ query
            if len(rows) > k:  # sums in one fixed order, for exact ties, are only needed near the top
                least = np.partition(rough, len(rows) - k)[len(rows) - k]
                rows = rows[rough >= least - 1e-9 * (abs(least) + 1)]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, (self.vectors[rows] * query).sum(axis=1)])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                bound = max((query**2).sum() + self.reach - 2 * scores[-1], 0)
                limit = chi_square(SURE, DIMENSIONS) * bound + 1e-9
            done, step = done + step, step * 2
        return ids, scores


def _without_repeats(batch: pa.RecordBatch, last: tuple | None) -> tuple[pa.RecordBatch, tuple | None]:
    """The first row of each (block, is_query, vec_id), given the last one of the batch before, and this one's last."""
    if not batch.num_rows:
        return batch, last
    keys = [batch[name].to_numpy(zero_copy_only=False) for name in ("block", "is_query", "vec_id")]
    new = np.r_[last != tuple(key[0] for key in keys), np.any([key[1:] != key[:-1] for key in keys], axis=0)]
    return batch.filter(pa.array(new)), tuple(key[-1] for key in keys)


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block, its vectors before its queries, and id: build each block's tree, then stream the queries."""
    block, tree, parts, last = None, None, [], None
    for batch in batches:
        batch, last = _without_repeats(batch, last)
        if not batch.num_rows:
            continue
        blocks, asks = batch["block"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
        ids = batch["vec_id"].to_numpy()
        vectors = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        edges = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
        for start, end in zip([0, *edges], [*edges, len(ids)], strict=True):
            if blocks[start] != block:
                block, tree, parts = blocks[start], None, []
            if not asks[start]:
                parts.append((ids[start:end], vectors[start:end]))
                continue
            if tree is None and parts:
                tree, parts = ProjectedTree(*(np.concatenate(part) for part in zip(*parts, strict=True))), []
            if tree is None:
                continue
            found = [tree.nearest(ids[i], vectors[i], k) for i in range(start, end)]
            yield pa.RecordBatch.from_pydict(
                {
                    "query_id": np.repeat(ids[start:end], [len(near) for near, _ in found]),
                    "vec_id": np.concatenate([near for near, _ in found]),
                    "score": np.concatenate([scores for _, scores in found]),
                }
            )


class CoarseTree(NamedTuple):
    """Halvings of the projected space: the axis and the cut of every inner node, level by level."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, low: np.ndarray, levels: int) -> CoarseTree:
        """Halve the widest axis of each node at its median."""
        axes, cuts, nodes = [], [], [low]
        for _ in range(levels):
            below = []
            for part in nodes:
                axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
                cut = float(np.median(part[:, axis])) if len(part) else 0.0
                axes.append(axis)
                cuts.append(cut)
                below += [part[part[:, axis] <= cut], part[part[:, axis] > cut]]
            nodes = below
        return cls(np.array(axes, np.int64), np.array(cuts))

    def leaf(self, low: np.ndarray) -> np.ndarray:
        node = np.zeros(len(low), np.int64)
        for _ in range(len(self.axes).bit_length()):
            node = 2 * node + 1 + (low[np.arange(len(low)), self.axes[node]] > self.cuts[node])
        return node - len(self.axes)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


def divided(usable: DataFrame, number: int, block: int) -> tuple[DataFrame, float]:
    """One row per vec_id with its projection ``low`` and its ``block`` of near vectors, and the greatest squared length.

    A leaf of the coarse tree with too many vectors, such as those that are
    equal, is dealt out to several blocks.
    """
    rows = usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query"))
    rows = staged(rows, "vectors")
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    reach = rows.agg(F.max(length)).first()[0]
    some = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(number)) < SAMPLE).select("embedding").limit(2 * SAMPLE)
    sample = projected(np.array([*map(list, some.toPandas()["embedding"])], np.float64), reach)
    tree = CoarseTree.fit(sample, min(math.ceil(math.log2(number / block)), LEVELS))

    def place(batch: pa.RecordBatch) -> dict[str, object]:
        low = projected(_matrix(batch), reach)
        return {name: batch[name] for name in batch.schema.names} | {"low": list(low), "leaf": tree.leaf(low)}

    kind = dict(rows.dtypes)["embedding"]
    schema = f"vec_id bigint, embedding {kind}, is_query boolean, low array<double>, leaf bigint"
    placed = staged(map_batches(rows, place, schema), "placed-vectors")
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * block)).alias("parts"))  # a row per leaf at most
    own = F.struct("leaf", F.pmod(F.hash("vec_id"), F.col("parts")).alias("part"))
    return placed.join(F.broadcast(parts), "leaf").withColumn("block", F.xxhash64(own)).drop("leaf", "parts"), reach


def further_blocks(stored: DataFrame, reach: float, found: DataFrame, k: int) -> DataFrame:
    """Each query with every other block that can hold a better neighbour than the ``k`` it has ``found`` at home."""
    ends = [end(F.col("low")[i]) for end in (F.min, F.max) for i in range(DIMENSIONS)]
    boxes = stored.groupBy("block").agg(F.array(*ends).alias("box")).toPandas()  # a row per block of thousands of vectors
    blocks, box = boxes["block"].to_numpy(), np.array([*map(list, boxes["box"])])
    least, most, sure = box[:, :DIMENSIONS], box[:, DIMENSIONS:], chi_square(SURE, DIMENSIONS)

    def route(batch: pa.RecordBatch) -> dict[str, object]:
        queries, homes, wide = _matrix(batch), batch["block"].to_numpy(), []
        worst = batch["worst"].to_numpy(zero_copy_only=False).astype(np.float64)  # NaN: too few found
        bounds = np.maximum((queries**2).sum(axis=1) + reach - 2 * worst, 0) * sure + 1e-9
        for at, home, bound in zip(queries @ weights(queries.shape[1])[:-1], homes, bounds, strict=True):
            apart = (np.maximum(np.maximum(least - at, at - most), 0) ** 2).sum(axis=1)
            wide.append(blocks[~(apart > bound) & (blocks != home)])
        return {"vec_id": batch["vec_id"], "embedding": batch["embedding"], "blocks": wide}

    worst = F.when(F.count("*") >= k, F.min("score")).alias("worst")
    known = found.groupBy(F.col("query_id").alias("vec_id")).agg(worst)
    asked = stored.filter("is_query").select("vec_id", "embedding", "block").join(known, "vec_id", "left")
    schema = f"vec_id bigint, embedding {dict(stored.dtypes)['embedding']}, blocks array<bigint>"
    return map_batches(asked, route, schema).select("vec_id", "embedding", F.explode("blocks").alias("block"))


def _search(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of its block for each row of ``asked``; both hold vec_id, embedding and block."""
    columns = ["vec_id", "embedding", "block"]
    return (
        stored.select(*columns, F.lit(False).alias("is_query"))
        .unionByName(asked.select(*columns, F.lit(True).alias("is_query")))
        .repartition("block")
        .sortWithinPartitions("block", "is_query", "vec_id", "embedding")
        .mapInArrow(lambda batches: _searched(batches, k), "query_id bigint, vec_id bigint, score double")
    )


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, block: int = 1 << 14) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product found, itself left out.

    ``vectors``: vec_id and embedding, all of one dimension; ``is_query`` marks
    the rows to search for.  Every vector is indexed, in blocks of about
    ``block``; a query goes to the blocks that can hold a neighbour, and a task
    streams queries past its tree.  NULL and zero vectors, and those with NULL or
    non-finite components, take no part.  Of rows that share a vec_id one
    counts.  Returns query_id, rank (from 1), vec_id, score; ties go to the
    smaller vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    usable = usable.select(F.col("vec_id").cast("bigint"), "embedding", is_query.alias("is_query"))
    number = usable.count()
    if number <= block:
        stored = usable.withColumn("block", F.lit(0).cast("bigint"))
        found = _search(stored, stored.filter("is_query"), k)
    else:
        stored, reach = divided(usable, number, block)
        stored = staged(stored, "blocks")
        at_home = staged(_search(stored, stored.filter("is_query"), k), "found-at-home")
        found = at_home.union(_search(stored, further_blocks(stored, reach, at_home, k), k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
