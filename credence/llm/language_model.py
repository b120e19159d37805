"""A hidden Markov language model, trained by Baum-Welch over all partitions.

A text is a row of symbols: each frequent word is its own symbol, every other
word is represented by the class of its ending.  Latent states emit symbols; a
closing state emits the end of a text and leads to the first state of the next,
so any number of texts is one chain.  Each partition computes expected counts
with the scaled forward-backward recursion and the sums give the next model.

The probability of a text is the exact forward probability of its symbols times
the probability of each rarer word within its class.  Counts cover the whole
vocabulary: the frequent words travel with the tasks, the others are joined.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.text import as_bytes, map_batches
from credence.session import staged

#: Words with a symbol of their own, classes of other words, and latent states besides the closing one.
OWN, CLASSES, STATES = 4096, 2048, 12
#: The most frequent words, whose counts travel with the tasks.
CARRIED = 200_000
#: Tokens, about, from which the first model is fitted on the driver, and rounds there and over the whole corpus.
FIRST_TOKENS, FIRST_ROUNDS, ROUNDS = 1 << 18, 12, 3
END = OWN + CLASSES
#: Added to the count of every word, seen or not.
ADDED = 0.1


def word_class(word: bytes) -> int:
    """Class of a word: a hash of its last three bytes."""
    return crc32(word[-3:]) % CLASSES


@dataclass
class Model:
    """Transition and emission probabilities; the last state is the closing one."""

    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def of(cls, move: np.ndarray, emit: np.ndarray) -> Model:
        """From expected counts, lightly smoothed so that everything but a misplaced end stays possible."""
        shares = emit.sum(axis=0) + ADDED
        shares[END] = 0
        emit = emit + shares / shares.sum()
        emit[:, END], emit[-1] = 0, 0
        emit[-1, END] = 1
        move = move + 0.01
        return cls(move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))

    @classmethod
    def first(cls, symbols: np.ndarray) -> Model:
        """States that tend to stay, each with its own random leaning: they soon settle on kinds of text."""
        noise = np.random.default_rng(7)
        move = noise.uniform(1, 2, (STATES + 1, STATES + 1)) + 10 * (STATES + 1) * np.eye(STATES + 1)
        leaning = noise.exponential(1, (STATES + 1, END + 1))
        return cls.of(move, leaning * (np.bincount(symbols, minlength=END + 1) + ADDED))


def expected_counts(model: Model, symbols: np.ndarray, steps: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Expected transitions and emissions of a long chain, cut into rows that are stepped through together.

    The last row is filled up; what follows the chain's end counts for nothing.
    """
    states = STATES + 1
    rows = -(-len(symbols) // steps)
    grid = np.full(rows * steps, END, np.uint16)
    grid[: len(symbols)] = symbols
    grid = np.ascontiguousarray(grid.reshape(rows, steps).T)
    used = len(symbols) - (rows - 1) * steps  # symbols of the last row
    move, emit = model.move.astype(np.float32), np.ascontiguousarray(model.emit.T, np.float32)
    ahead, scale = np.empty((steps, rows, states), np.float32), np.empty((steps, rows, 1), np.float32)
    now = np.full((rows, states), 1 / states, np.float32)  # what a row continues is unknown to it
    for t in range(steps):
        now = (now @ move if t else now) * emit[grid[t]]
        scale[t] = now.sum(axis=1, keepdims=True)
        now = now / scale[t]
        ahead[t] = now
    back, moves = np.ones((rows, states), np.float32), np.zeros((states, states))
    for t in range(steps - 1, 0, -1):
        later = emit[grid[t]] * back / scale[t]
        if t >= used:
            later[-1], ahead[t, -1] = 0, 0
        moves += ahead[t - 1].T @ later
        ahead[t] *= back
        back = later @ move.T
        if t >= used:
            back[-1] = 1
    ahead[0] *= back
    flat, weights = grid.ravel(), ahead.reshape(-1, states)
    emits = np.stack([np.bincount(flat, weights[:, state], END + 1) for state in range(states)])
    emits[:, END] = 0
    return moves * model.move, emits


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for part in batch["counts"]:
            values = np.frombuffer(part.as_buffer(), np.float64)
            total = values if total is None else total + values
    if total is not None:
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})


def baum_welch(encoded: DataFrame, model: Model, block: int = 1 << 19) -> Model:
    """One round over the symbols of all texts; partitions send one sum each, merged in Spark before the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((STATES + 1) * (STATES + END + 2))
        for batch in batches:
            chain = np.frombuffer(b"".join(as_bytes(batch["symbols"])), np.uint16)
            for start in range(0, len(chain), block):
                moves, emits = expected_counts(model, chain[start : start + block])
                total += np.concatenate([moves.ravel(), emits.ravel()])
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    parts = encoded.select("symbols").mapInArrow(count, "counts binary")
    merged = parts.repartition(8).mapInArrow(_sum_counts, "counts binary").toArrow()
    total = sum(np.frombuffer(part.as_buffer(), np.float64) for part in merged["counts"])
    split = (STATES + 1) ** 2
    return Model.of(total[:split].reshape(STATES + 1, -1), total[split:].reshape(STATES + 1, -1))


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each text's symbols, by the scaled forward recursion.

    The texts are dealt to lanes that step forward together.  Each ends in the
    closing state, so the next one in its lane starts afresh.
    """
    sizes = np.array([len(text) for text in texts])
    lanes = [(0, lane) for lane in range(min(512, -(-int(sizes.sum()) // int(sizes.max()))))]
    place = np.zeros((len(texts), 2), np.int64)
    for text in np.argsort(-sizes, kind="stable"):
        filled, lane = lanes[0]
        place[text] = lane, filled
        heapq.heapreplace(lanes, (filled + int(sizes[text]), lane))
    steps = max(filled for filled, _ in lanes)
    grid = np.full((steps, len(lanes)), END, np.uint16)
    for (lane, start), text in zip(place, texts, strict=True):
        grid[start : start + len(text), lane] = text
    emit = np.ascontiguousarray(model.emit.T)
    now = np.zeros((len(lanes), STATES + 1))
    now[:, -1] = 1
    scale = np.empty(grid.shape)
    for t in range(steps):
        now = now @ model.move * emit[grid[t]]
        scale[t] = now.sum(axis=1)
        now /= scale[t][:, None]
    logs = np.log10(scale)
    return np.array([logs[start : start + size, lane].sum() for (lane, start), size in zip(place, sizes, strict=True)])


def word_counts(texts: DataFrame) -> DataFrame:
    """word, class and n over all texts; the empty word is the end of a text."""

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        counts: Counter[bytes] = Counter()
        for text in as_bytes(batch["text"]):
            counts.update(text.lower().split())
        counts[b""] = batch.num_rows
        return {"word": list(counts), "class": [word_class(word) for word in counts], "n": list(counts.values())}

    counted = map_batches(texts.select("text"), step, "word string, class int, n bigint")
    return counted.groupBy("word", "class").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = CARRIED) -> pd.DataFrame:
    """The words above a count that at most ``most`` words reach, the most frequent first."""
    size = F.floor(F.log2("n") * 8).cast("int")  # a few hundred sizes at any scale
    words = counts.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
    fits = words["size"][words["count"].cumsum() <= most]
    least = int(fits.min()) if len(fits) else 1 << 30
    return counts.filter(size >= least).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all of them.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a
    unigram model's log10 probability) and score (the hidden Markov model's).
    Words are lowered in A-Z, and the end of a text is a token, so an empty or
    NULL text has one.  Without training texts every word is unknown.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", held_out.alias("held_out"))
    counts = staged(word_counts(docs.filter("not held_out")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    carried = frequent_words(counts)
    own = carried.word[carried.word != ""].head(OWN)

    # Within a class, a word's probability is its smoothed share of the class; own symbols need none.
    in_class = counts.filter("word <> ''").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    owned = carried[carried.word.isin(set(own))].groupby("class").n.agg(["sum", "size"])
    sizes = np.full(CLASSES, ADDED)
    sizes[in_class["class"]] += in_class.n + ADDED * in_class.words
    sizes[owned.index] -= owned["sum"] + ADDED * owned["size"]
    whole = tokens + ADDED * (distinct + 1)
    seen = np.log10(carried.n.to_numpy() + ADDED)
    symbol = OWN + carried["class"].to_numpy()
    within = seen - np.log10(sizes[carried["class"]])
    symbol[own.index], within[own.index] = np.arange(len(own)), 0
    ends = carried.index[carried.word == ""]
    symbol[ends], within[ends] = END, 0
    table = {word.encode(): at for at, word in enumerate(carried.word)}
    shared = docs.sparkSession.sparkContext.broadcast(
        (table, symbol.astype(np.uint16), seen - np.log10(whole), within)
    )

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        table, symbol, base, within = shared.value
        out: dict[str, list] = {name: [] for name in ("symbols", "n_tokens", "n_known", "base", "within", "rare")}
        for text in as_bytes(batch["text"]):
            words = text.lower().split()
            words.append(b"")
            at = np.fromiter(map(table.get, words, repeat(-1)), np.int64, len(words))
            known = at[at >= 0]
            symbols = symbol[at] if len(symbol) else np.full(len(at), END, np.uint16)
            rare = np.flatnonzero(at < 0)
            symbols[rare] = [OWN + word_class(words[i]) if words[i] else END for i in rare]
            out["symbols"].append(symbols.tobytes())
            out["n_tokens"].append(len(words))
            out["n_known"].append(len(known))
            out["base"].append(float(base[known].sum()))
            out["within"].append(float(within[known].sum()))
            others = Counter([words[i] for i in rare])
            out["rare"].append([{"word": word.decode(), "times": times} for word, times in others.items()])
        kept = {name: batch[name] for name in ("row", "doc_id", "held_out")}
        return kept | out

    encoded = map_batches(
        docs.withColumn("row", F.monotonically_increasing_id()),
        encode,
        "row bigint, doc_id bigint, held_out boolean, symbols binary, n_tokens bigint, n_known bigint, "
        "base double, within double, rare array<struct<word: string, times: int>>",
    )
    encoded = staged(encoded, "encoded-texts")
    model = train(encoded.filter("not held_out"), tokens)

    def likelihood(batch: pa.RecordBatch) -> dict[str, object]:
        names = [name for name in batch.schema.names if name != "symbols"]
        texts = [np.frombuffer(text, np.uint16) for text in as_bytes(batch["symbols"])]
        return {name: batch[name] for name in names} | {"chain": log_likelihoods(model, texts)}

    scored = map_batches(
        encoded.drop("rare"),
        likelihood,
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, within double, "
        "chain double",
    )
    classes = docs.sparkSession.createDataFrame(
        [(i, float(np.log10(size))) for i, size in enumerate(sizes)], "class int, class_size double"
    )
    rare = encoded.select("row", F.explode("rare").alias("use")).select("row", "use.word", "use.times")
    ending = F.crc32(F.expr("substring(cast(word as binary), greatest(length(cast(word as binary)) - 2, 1), 3)"))
    log_count = F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED))
    rest = (
        rare.join(counts.select("word", "n"), "word", "left")
        .withColumn("class", (ending % CLASSES).cast("int"))
        .join(F.broadcast(classes), "class")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("word") != "", F.col("times") * (log_count - F.col("class_size")))).alias("rare_within"),
            F.sum(F.col("times") * (log_count - F.lit(float(np.log10(whole))))).alias("rare_base"),
            F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare_known"),
        )
    )
    none = F.lit(0)
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", none)).alias("base_score"),
        (F.col("chain") + F.col("within") + F.coalesce("rare_within", none)).alias("score"),
    )


def train(encoded: DataFrame, tokens: int) -> Model:
    """A first model from a bounded share of the ``tokens``, then Baum-Welch rounds over all texts.

    A hash of the id decides which texts the first model sees; single texts
    beyond the bound are left to the rounds.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(min(FIRST_TOKENS / max(tokens, 1), 1) * (1 << 32))
    first = encoded.filter(part & (F.col("n_tokens") <= FIRST_TOKENS)).select("symbols").toArrow()["symbols"].to_pylist()
    chain = np.frombuffer(b"".join(first), np.uint16)
    model = Model.first(chain)
    if not tokens:
        return model
    for _ in range(FIRST_ROUNDS if len(chain) else 0):
        model = Model.of(*expected_counts(model, chain))
    for _ in range(ROUNDS):
        model = baum_welch(encoded, model)
    return model
