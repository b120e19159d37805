"""Align two tokenizers' tokens of the same texts, and count which tokens stand for each other.

Both tokenizers cover the same bytes.  The cumulative ends of each one's tokens
become a dictionary from end to index; the ends in both are the places where
the text can be cut for both, and the sorted common ends slice the two id lists
into groups.  Within a slice, tokens are linked where their bytes overlap.

Links are counted over all texts.  The counts of frequent pairs travel with the
tasks; only the links of rarer pairs are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.byte_bpe import SPECIAL, encode, stretches, token_ranks, tokenizer_file
from credence.llm.text import map_batches
from credence.session import staged

#: Pairs whose counts travel with the tasks.
CARRIED = 1 << 20
#: A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 16


class Vocabulary(NamedTuple):
    """A token's bytes, their number, and its decimal id, by id."""

    tokens: list[bytes]
    sizes: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(tokens, np.array([len(token) for token in tokens]), [str(i) for i in range(len(tokens))])


@cache
def byte_vocabulary(folder: str | None) -> Vocabulary:
    """The byte-level tokenizer's tokens."""
    tokens = {rank: token for token, rank in token_ranks(folder).items()} | {at: name.encode() for name, at in SPECIAL.items()}
    return Vocabulary.of([tokens[i] for i in range(len(tokens))])


@cache
def piece_model(folder: str | None) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """The piece tokenizer and its tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model", folder))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [
        bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]
    return model, Vocabulary.of(tokens)


def linked(left: list[int], right: list[int]) -> Iterator[tuple[int, int]]:
    """Indexes of tokens that overlap; both lists hold cumulative ends and share only the last one."""
    i = j = 0
    while True:
        yield i, j
        if left[i] == right[j]:
            return
        if left[i] < right[j]:
            i += 1
        else:
            j += 1


def common_cuts(left: list[int], right: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes at which both token lists can be cut, 0 and their lengths included, given their cumulative byte ends."""
    at_left, at_right = dict(zip(left, range(1, len(left) + 1))), dict(zip(right, range(1, len(right) + 1)))
    common = sorted(at_left.keys() & at_right.keys())
    return np.array([0, *map(at_left.__getitem__, common)]), np.array([0, *map(at_right.__getitem__, common)])


def _aligned_text(text: str, folder: str | None) -> dict[str, object]:
    """Figures of one text, and the pair numbers of its links in order of size."""
    none = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "", "pairs": b""}
    if not text:
        return none
    first, (model, second) = byte_vocabulary(folder), piece_model(folder)
    digest, pairs, sizes = sha256(), [], np.zeros(3, np.int64)
    for part in stretches(f" {text}"):
        ids = encode(part, folder, plain=True), model.encode(part[1:])  # the model puts a blank in front
        whole = part.encode()
        if any(b"".join(map(side.tokens.__getitem__, own)) != whole for side, own in zip((first, second), ids, strict=True)):
            return none
        left, right = map(np.array, ids)
        ends = first.sizes[left].cumsum().tolist(), second.sizes[right].cumsum().tolist()
        lefts, rights = common_cuts(*ends)
        # Most groups are one token on either side; the others are then put in their place.
        heads = left[lefts[:-1]], right[rights[:-1]]
        names = map(first.names.__getitem__, heads[0].tolist()), map(second.names.__getitem__, heads[1].tolist())
        written = list(map("|".join, zip(*names, strict=True)))
        single = (np.diff(lefts) == 1) & (np.diff(rights) == 1)
        pairs.append(heads[0][single] * PAIR + heads[1][single])
        linked_ids: list[int] = []
        several = np.flatnonzero(~single)
        edges = (cuts.tolist() for cuts in (lefts[several], lefts[several + 1], rights[several], rights[several + 1]))
        for group, a, b, c, d in zip(several.tolist(), *edges, strict=True):
            own, other = ids[0][a:b], ids[1][c:d]
            written[group] = f"{','.join(map(str, own))}|{','.join(map(str, other))}"
            if len(own) == 1 or len(other) == 1:  # the one token overlaps all those of the other side
                linked_ids += [x * PAIR + y for x in own for y in other]
            else:
                linked_ids += [own[i] * PAIR + other[j] for i, j in linked(ends[0][a:b], ends[1][c:d])]
        digest.update((";" * any(sizes) + ";".join(written)).encode())
        pairs.append(np.array(linked_ids, np.int64))
        sizes += len(left), len(right), len(written)
    links = np.sort(np.concatenate(pairs)).astype(np.uint32)
    figures = dict(zip(("n_a", "n_b", "n_groups"), sizes.tolist(), strict=True))
    return figures | {"n_links": len(links), "groups": digest.hexdigest(), "pairs": links.tobytes()}


def aligned_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: row number, doc_id, n_a, n_b, n_groups, n_links, groups (a digest) and pairs."""

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        found = [_aligned_text(text or "", tokenizer_dir) for text in batch["text"].to_pylist()]
        columns = {name: [row[name] for row in found] for name in ("n_a", "n_b", "n_groups", "n_links", "groups", "pairs")}
        return {"row": batch["row"], "doc_id": batch["doc_id"]} | columns

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    schema = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs binary"
    return staged(map_batches(rows, step, schema), "aligned-texts")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, n (its links over all texts) and best: whether no other pair with its second id has more."""

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        pairs, counts = np.unique(np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.uint32), return_counts=True)
        return {"pair": pairs.astype(np.int64), "n": counts}

    counts = map_batches(aligned.select("pairs"), step, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = staged(counts, "pair-counts")
    second = F.col("pair") % PAIR
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    joined = counts.join(F.broadcast(most), second == F.col("second"))  # at most a row per id of the second tokenizer
    return staged(joined.select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "best-pairs")


def frequent_pairs(counts: DataFrame, most: int = CARRIED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """pair (in order), n and best of all pairs above a count that at most ``most`` pairs reach."""
    size = F.floor(F.log2("n") * 8).cast("int")  # a few hundred sizes at any scale
    sizes = counts.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
    fits = sizes["size"][sizes["count"].cumsum() <= most]
    found = counts.filter(size >= (int(fits.min()) if len(fits) else 1 << 30)).toArrow().sort_by("pair")
    return found["pair"].to_numpy(), found["n"].to_numpy(), found["best"].to_numpy()


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None, carried: int = CARRIED) -> DataFrame:
    """How the byte-level tokenizer (a) and the piece tokenizer (b) cut every text, and how usual its links are.

    Returns doc_id, n_a and n_b (tokens), n_groups (between common ends),
    n_links (overlapping tokens), n_best (links whose pair is the most frequent
    one of its b id over all texts, ties included), count_sum (over links, how
    often their pair is linked over all texts) and groups (SHA-256 of
    ``a1,a2|b1;a3|b2,b3``: the ids in order).  A text that is NULL, empty, or not
    covered byte by byte by both tokenizers has no tokens: zeros and an empty
    digest.  Repeated rows count each time; an empty table gives no rows.
    """
    aligned = aligned_texts(docs, tokenizer_dir)
    counts = pair_counts(aligned)
    shared = docs.sparkSession.sparkContext.broadcast(frequent_pairs(counts, carried))

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        known, times, best = shared.value
        sums, bests, rare = [], [], []
        for text in batch["pairs"].to_pylist():
            pairs = np.frombuffer(text, np.uint32).astype(np.int64)
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums.append(int(times[at[hit]].sum()))
            bests.append(int(best[at[hit]].sum()))
            others, uses = np.unique(pairs[~hit], return_counts=True)
            rare.append([{"pair": pair, "uses": use} for pair, use in zip(others.tolist(), uses.tolist(), strict=True)])
        kept = {name: batch[name] for name in batch.schema.names if name != "pairs"}
        return kept | {"count_sum": sums, "n_best": bests, "rare": rare}

    fields = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
    schema = f"{fields}, count_sum bigint, n_best bigint, rare array<struct<pair: bigint, uses: bigint>>"
    scored = staged(map_batches(aligned, step, schema), "scored-texts")
    rest = (
        scored.select("row", F.explode("rare").alias("use"))
        .select("row", "use.pair", "use.uses")
        .join(counts, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("uses") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("uses"))).alias("more_best"))
    )
    none = F.lit(0)
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", none)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", none)).alias("count_sum"),
        "groups",
    )
