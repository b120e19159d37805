"""Remove lines that repeat another line up to a few edits, by a segment-partition edit join.

A line is cut into one segment more than the edits allowed, so a line within
reach still holds one of the segments unchanged, shifted by a few places at
most.  Each line stands in the index under its segments and probes it with its
own substrings at the places where a segment of a line of each possible length
can lie.  Only lines that meet there are compared, by an edit distance that
keeps a narrow band of the table as bits and steps many pairs at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.bitmaps import is_set, merged_bitmap
from credence.llm.buckets import near_links
from credence.llm.components import components
from credence.llm.text import as_bytes, map_batches
from credence.session import staged

#: In shorter lines (in characters) a few edits make another word, so these repeat a line only if they equal it.
LEAST = 20
#: A task receives two rows of 2 ** 27 bits that tell which index entries several lines share.
ROW_BITS = 27


@cache
def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of the segments of a line of ``length`` characters; the longer ones come last."""
    size, longer = divmod(length, edits + 1)
    sizes = [size + (i > edits - longer) for i in range(edits + 1)]
    return [(sum(sizes[:i]), sizes[i]) for i in range(edits + 1)]


@cache
def entries(length: int, edits: int) -> list[tuple[int, int, int]]:
    """What a line of ``length`` characters looks up and is found under: start, end, and a seed for (length, segment).

    For an indexed line of the same length or up to ``edits`` shorter, segment i
    can have moved by i places if counted from the left, and by what the length
    difference leaves if counted from the right; both bounds hold at once.
    """
    found = set()
    for other in range(max(length - edits, 1), length + 1):
        more = length - other
        for i, (start, size) in enumerate(segments(other, edits)):
            left = max(start - i, start + more - (edits - i), 0)
            right = min(start + i, start + more + (edits - i), length - size)
            found |= {(at, at + size, other * (edits + 1) + i) for at in range(left, right + 1)}
    return sorted(found)


def characters(line: bytes) -> np.ndarray:
    """The code points of a line; a byte each suffices for ASCII."""
    return np.frombuffer(line, np.uint8) if line.isascii() else np.frombuffer(line.decode().encode("utf-32-le"), np.uint32)


def keyed_parts(line: bytes, edits: int) -> list[int]:
    """The index buckets of a line."""
    text, digest = line if line.isascii() else line.decode(), xxhash.xxh3_64_intdigest
    return [digest(text[a:b], seed) for a, b, seed in entries(len(text), edits)]


def without_common_ends(a: bytes, b: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The characters of two lines without those shared at the start and then at the end; the edit distance stays."""
    left, right = characters(a), characters(b)
    for _ in range(2):  # the second time from the end, which leaves both in their order again
        size = min(len(left), len(right))
        differ = left[:size] != right[:size]
        same = int(differ.argmax()) if differ.any() else size
        left, right = left[same:][::-1], right[same:][::-1]
    return left, right


def within_edits(a: list[bytes], b: list[bytes], edits: int) -> np.ndarray:
    """Whether each pair of lines differs by at most ``edits`` inserted, deleted or replaced characters.

    Bit k of word e tells that the first j characters of ``b`` and the first
    j + k - edits characters of ``a`` are within e edits.  One step moves j for all pairs.
    A pair without a bit left is out of reach.
    """
    lines = [without_common_ends(x, y) for x, y in zip(a, b, strict=True)]
    sizes = np.array([len(y) for _, y in lines], np.int64)
    shift = np.array([len(x) for x, _ in lines], np.int64) - sizes
    near = np.zeros(len(a), bool)
    order = np.argsort(sizes, kind="stable")
    order = order[np.abs(shift[order]) <= edits]
    band = np.uint64((1 << 2 * edits + 1) - 1)
    most = 1 << 24  # characters of one grid
    while len(order):
        longest = int(sizes[order[-1]]) + 1
        some, order = order[-max(most // longest, 1) :], order[: -max(most // longest, 1)]
        kind = np.result_type(*{part.dtype for pair in some for part in lines[pair]})
        none = np.iinfo(kind).max  # this and the value below it are no characters
        left = np.full((len(some), longest + 3 * edits), none, kind)
        right = np.full((len(some), longest), none - 1, kind)
        for row, pair in enumerate(some):
            x, y = lines[pair]
            left[row, edits : edits + len(x)] = x
            right[row, : len(y)] = y
        left, right = np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)
        words = [np.full(len(some), ((1 << e + 1) - 1) << edits, np.uint64) for e in range(edits + 1)]
        for j in range(longest):
            first, end = np.searchsorted(sizes[some], [j, j + 1])  # the pairs that end here; they are in order of length
            goal = np.uint64(1) << (shift[some[first:end]] + edits).astype(np.uint64)
            near[some[first:end]] = (words[edits][first:end] & goal) > 0
            going = words[edits] > 0
            going[:end] = False
            if 2 * np.count_nonzero(going) <= len(some):
                some, left, right = some[going], left[:, going], right[:, going]
                words = [word[going] for word in words]
            if not len(some):
                break
            same = np.zeros(len(some), np.uint64)
            for k in range(2 * edits + 1):
                same |= (left[j + k] == right[j]).astype(np.uint64) << np.uint64(k)
            last = words[0] & same
            moved = [last]
            for e in range(1, edits + 1):
                fewer = words[e - 1]
                last = (words[e] & same | fewer | fewer >> np.uint64(1) | last << np.uint64(1)) & band
                moved.append(last)
            words = moved
    return near


def letters(line: bytes) -> np.ndarray:
    """How often each character occurs, those that are equal modulo 64 taken together."""
    return np.bincount(characters(line) & 63, minlength=64).astype(np.int32)


def _takes_edits(line: bytes) -> bool:
    """Whether a line is long enough to repeat one that differs from it, in any script."""
    return len(line) >= LEAST and (line.isascii() or len(line.decode()) >= LEAST)


def _lines(text: bytes) -> list[tuple[int, bytes]]:
    """Place and content of the lines; blank ones only set paragraphs apart and are no content to repeat."""
    return [(at, line) for at, line in enumerate(text.split(b"\n")) if line.strip()]


def _number(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line)


def _members(texts: list[bytes], edits: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct lines long enough for edits, and every index entry: line number in the list, bucket."""
    lines = list({line for text in texts for _, line in _lines(text) if _takes_edits(line)})
    found = [keyed_parts(line, edits) for line in lines]
    buckets = np.array([bucket for parts in found for bucket in parts], np.uint64)
    return lines, np.repeat(np.arange(len(lines)), [len(parts) for parts in found]), buckets


def _cells(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.uint64(1 << ROW_BITS)
    return buckets >> np.uint64(64 - ROW_BITS), (buckets & (row - np.uint64(1))) + row


def line_links(docs: DataFrame, edits: int) -> DataFrame:
    """Links (a, b) between the numbers of different lines that connect all lines within ``edits`` edits."""

    def entry_rows(batch: pa.RecordBatch) -> dict[str, object]:
        lines, of, buckets = _members(as_bytes(batch["text"]), edits)
        items = np.array([_number(line) for line in lines], np.uint64)
        return {"bucket": buckets.view(np.int64), "item": items[of].view(np.int64)}

    shared = (
        map_batches(docs.select("text"), entry_rows, "bucket bigint, item bigint")
        .groupBy("bucket")
        .agg(F.min("item").alias("least"), F.max("item").alias("most"))
        .filter("least <> most")
    )
    first = F.shiftrightunsigned("bucket", 64 - ROW_BITS)
    second = F.col("bucket").bitwiseAND((1 << ROW_BITS) - 1) + F.lit(1 << ROW_BITS)
    bitmap = merged_bitmap(shared.select(F.explode(F.array(first, second)).alias("cell")), ROW_BITS + 1)
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def shared_rows(batch: pa.RecordBatch) -> dict[str, object]:
        lines, of, buckets = _members(as_bytes(batch["text"]), edits)
        one, two = _cells(buckets)
        hit = np.flatnonzero(is_set(bitmap.value, one) & is_set(bitmap.value, two))
        some = [lines[i] for i in of[hit]]
        return {
            "bucket": buckets[hit].view(np.int64),
            "item": np.array([_number(line) for line in some], np.uint64).view(np.int64),
            "line": some,
        }

    def near(columns: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if "letters" not in columns:
            columns["letters"] = np.array([letters(line) for line in columns["line"]])
        # An edit changes at most two letter counts by one, which rules out most pairs at once.
        near = np.abs(columns["letters"][a] - columns["letters"][b]).sum(axis=1) <= 2 * edits
        some = np.flatnonzero(near)
        near[some] = within_edits(columns["line"][a[some]].tolist(), columns["line"][b[some]].tolist(), edits)
        return near

    return near_links(map_batches(docs.select("text"), shared_rows, "bucket bigint, item bigint, line binary"), near)


class Standing:
    """The lines of one component that stay, found by their index buckets."""

    def __init__(self, edits: int):
        self.edits, self.under = edits, defaultdict(list)

    def near(self, item: int, line: bytes) -> int:
        """The number of a line that stays within reach of ``line``; if there is none, ``line`` stays itself."""
        parts = set(keyed_parts(line, self.edits))
        others = dict(other for part in parts for other in self.under.get(part, ()))
        hit = within_edits([line] * len(others), list(others.values()), self.edits)
        if hit.any():
            return list(others)[int(hit.argmax())]
        for part in parts:
            self.under[part].append((item, line))
        return item


def near_standing(docs: DataFrame, edits: int) -> DataFrame:
    """``item`` and ``stands``: for each line with near ones, the line within ``edits`` edits that stays for it.

    Lines that hang together are taken in the order of their first places.  A
    line stays if none that stays is near, so a chain of small changes is not
    cut down to its first line.  Most lines are near the first of their
    component and are settled by a join; a task goes through the others.
    """
    groups = components(line_links(docs, edits)).withColumnRenamed("node", "item")
    groups = staged(groups.union(groups.select("component", "component").distinct()), "line-groups")
    cell = F.shiftrightunsigned("item", 64 - ROW_BITS).alias("cell")
    bitmap = docs.sparkSession.sparkContext.broadcast(merged_bitmap(groups.select(cell), ROW_BITS))

    def linked_rows(batch: pa.RecordBatch) -> dict[str, object]:
        found = [
            (key, doc_id, at, _number(line), line)
            for key, doc_id, text in zip(
                batch["key"].to_pylist(), batch["doc_id"].to_pylist(), as_bytes(batch["text"]), strict=True
            )
            for at, line in _lines(text)
            if _takes_edits(line)
        ]
        items = np.array([row[3] for row in found], np.uint64)
        found = [found[i] for i in np.flatnonzero(is_set(bitmap.value, items >> np.uint64(64 - ROW_BITS)))]
        keys, ids, ats, items, lines = zip(*found, strict=True) if found else ((),) * 5
        items = np.array(items, np.uint64).view(np.int64)
        return {"key": keys, "doc_id": ids, "at": ats, "item": items, "line": lines}

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, standing = None, None
        for batch in batches:
            found = []
            for of, item, line in zip(*(batch[name].to_pylist() for name in ("component", "item", "line")), strict=True):
                if of != component:
                    component, standing = of, Standing(edits)
                found.append(standing.near(item, line))
            yield pa.RecordBatch.from_pydict({"item": batch["item"], "stands": pa.array(found, pa.int64())})

    def near_first(batch: pa.RecordBatch) -> dict[str, object]:
        near = within_edits(batch["line"].to_pylist(), batch["first_line"].to_pylist(), edits)
        return {name: batch[name] for name in ("component", "item", "place", "line", "first_item")} | {"near": near}

    place = "struct<doc_id: bigint, key: bigint, at: int>"
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("bigint"), "text")
    lines = (
        map_batches(rows, linked_rows, "key bigint, doc_id bigint, at int, item bigint, line binary")
        .groupBy("item")
        .agg(F.min(F.struct("doc_id", "key", "at", "line")).alias("use"))
        .join(groups, "item")
        .select("component", "item", F.struct("use.doc_id", "use.key", "use.at").alias("place"), "use.line")
    )
    lines = staged(lines, "linked-lines")
    first = lines.groupBy("component").agg(F.min(F.struct("place", "item", "line")).alias("first"))
    first = first.select("component", F.col("first.item").alias("first_item"), F.col("first.line").alias("first_line"))
    first = staged(first, "first-lines")
    schema = f"component bigint, item bigint, place {place}, line binary, first_item bigint, near boolean"
    compared = staged(map_batches(lines.join(first, "component"), near_first, schema), "compared-lines")
    others = compared.filter("not near").repartition("component").sortWithinPartitions("component", "place")
    others = others.select("component", "item", "line").mapInArrow(settled, "item bigint, stands bigint")
    return compared.filter("near").select("item", F.col("first_item").alias("stands")).union(others)


def drop_repeated_lines(docs: DataFrame, edits: int = 2) -> DataFrame:
    """``docs`` without lines that repeat an earlier one, and ``removed_lines``, their number.

    In the order of doc_id and place, a line stays unless it is within ``edits``
    edits (characters) of one that stays.  Lines under 20
    characters go only if they equal an earlier one, blank lines always stay.  Every document is returned, with an empty text if all its lines
    were repeats; a NULL text stays NULL.  Rows with equal id and text count as
    one row.  A column named removed_lines is replaced.
    """
    key = F.xxhash64("doc_id", "text")

    def places(batch: pa.RecordBatch) -> dict[str, object]:
        found = [
            (key, doc_id, at, _number(line))
            for key, doc_id, text in zip(
                batch["key"].to_pylist(), batch["doc_id"].to_pylist(), as_bytes(batch["text"]), strict=True
            )
            for at, line in _lines(text)
        ]
        keys, ids, ats, items = zip(*found, strict=True) if found else ((), (), (), ())
        return {"key": keys, "doc_id": ids, "at": ats, "item": np.array(items, np.uint64).view(np.int64)}

    uses = staged(
        map_batches(
            docs.select(key.alias("key"), F.col("doc_id").cast("bigint"), "text"),
            places,
            "key bigint, doc_id bigint, at int, item bigint",
        ),
        "line-places",
    )
    uses = uses.join(near_standing(docs, edits), "item", "left").withColumn("stands", F.coalesce("stands", "item"))
    place = F.struct("doc_id", "key", "at")
    firsts = uses.groupBy("stands").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = staged(firsts.filter("first <> last"), "first-lines")  # so that Spark can split the join at a common line
    repeats = uses.join(firsts, "stands").filter(place != F.col("first"))
    dropped = staged(repeats.groupBy("key").agg(F.collect_set("at").alias("dropped")), "repeated-lines")

    others = docs.drop("removed_lines")
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in others.schema)
    names = others.columns

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch["text"].to_pylist()
        gone = [set(places or ()) for places in batch[batch.num_columns - 1].to_pylist()]
        for row, places in enumerate(gone):
            if places:
                texts[row] = "\n".join(line for at, line in enumerate(texts[row].split("\n")) if at not in places)
        kept = {name: batch[name] for name in names}
        return kept | {"text": texts, "removed_lines": [len(places) for places in gone]}

    rows = others.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"), key.alias("key"))
    joined = rows.join(dropped, "key", "left").select("row.*", "dropped")
    return map_batches(joined, cut, f"{schema}, removed_lines int")
