"""Mix sources to target weights with nested hash thresholds, without sorting documents.

Each document draws a fixed 64-bit hash.  Words are summed by source and by the
hash's leading bits; a running sum over that small histogram finds the bucket
in which the source's budget runs out.  Only that boundary bucket is split
further by the next bits, and a plain filter on the hash then decides every
document.  Nothing is sorted, and a source with a third of all rows is only a
larger sum in the same histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.text import word_count
from credence.session import staged

#: Hash bits read per pass over the boundary buckets, and the number of passes.
STEP_BITS, STEPS = 12, 3


def source_targets(
    sized: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source its size and target.

    Sources in code-point order, NULL last, take the weights in turn.  They
    share ``share`` times the total size by weight, but none gets more than
    ``most`` times its own size; what a full source leaves is shared again by
    weight among the others.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(in_order) - 1) % len(weights)))
        .withColumn("room", F.col("source_size") * most)
    )
    everything = Window.partitionBy()
    # Sources fill up in the order of room per weight. Were the ones before a source full, the rest would get
    # ``level`` per weight; the level rises while sources fill and falls afterwards, so its maximum is the answer.
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("room").over(before), F.lit(0.0))
    waiting = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - full) / waiting
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least("room", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _leading(draw: Column, bits: int) -> Column:
    return F.shiftrightunsigned(draw, 64 - bits)


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source how its target is met: whole copies of every document, then a hash cut.

    ``copies``: times every document is taken.  Documents whose leading hash
    bits lie below ``cut`` are taken once more; those exactly on the cut (one
    document, or rows with equal ids) give ``rest`` of their ``cut_size`` words.
    """
    budget = F.floor("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    cuts = targets.select(
        "*",
        F.floor(budget / size).alias("copies"),
        (budget % size).alias("rest"),
        F.lit(0).cast("bigint").alias("cut"),
        F.lit(1).cast("bigint").alias("cut_size"),
    )
    for step in range(1, STEPS + 1):
        cuts = staged(cuts, "source-cuts")
        at = cuts.select(F.col("source").alias("of"), F.col("cut").alias("inside"), F.col("rest").alias("wanted"))
        inside = sized.join(at, F.col("source").eqNullSafe(F.col("of")))
        if step > 1:
            inside = inside.filter(_leading(F.col("draw"), STEP_BITS * (step - 1)) == F.col("inside"))
        histogram = inside.groupBy("of", "wanted", _leading(F.col("draw"), STEP_BITS * step).alias("bucket")).agg(
            F.sum("size").alias("in_bucket")
        )
        so_far = Window.partitionBy("of").orderBy("bucket")
        boundary = (
            histogram.withColumn("before", F.sum("in_bucket").over(so_far) - F.col("in_bucket"))
            .filter((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("in_bucket") >= F.col("wanted")))
            .select("of", "bucket", "before", "in_bucket")
        )
        cuts = cuts.join(boundary, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source",
            "source_size",
            "target",
            "copies",
            (F.col("rest") - F.coalesce("before", F.lit(0))).alias("rest"),
            F.coalesce("bucket", F.lit(0)).alias("cut"),
            F.coalesce("in_bucket", F.lit(1)).alias("cut_size"),
        )
    return staged(cuts, "source-cuts")


def take_words(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """doc_id, source, size, source_size, target and the words taken of each of ``docs`` (doc_id, source, text).

    ``size`` is a document's words; ``taken`` counts repeats and is at most
    ``most`` (2 here, rounded up to whole copies) times the size.  Reruns give
    the same result.  Empty documents take 0; an empty table gives no rows.
    """
    size, draw = word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw")
    sized = staged(docs.select("doc_id", "source", size, draw), "sizes")
    cuts = source_cuts(sized, source_targets(sized, weights, share, most))
    return _decided(sized, cuts).select("doc_id", "source", "size", "source_size", "target", "taken")


def _decided(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Join each row to its source's cut and derive ``taken``."""
    at = _leading(F.col("draw"), STEP_BITS * STEPS)
    on_cut = F.round(F.col("size") * F.col("rest") / F.col("cut_size")).cast("bigint")
    once_more = F.when(at < F.col("cut"), F.col("size")).when(at == F.col("cut"), on_cut).otherwise(0)
    cuts = cuts.withColumnRenamed("source", "of")
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "taken", F.col("copies") * F.col("size") + once_more
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The mixed corpus itself: ``docs`` with each document as often as the mix takes it.

    Columns stay as they are.  The one document on a source's cut is taken in
    part, as its first words with the blanks before them; its other columns
    keep their values.  Documents without words carry nothing to the mix and
    are left out.
    """
    names = docs.columns
    row = F.struct(*[F.col(f"`{name}`") for name in names]).alias("document")
    whole = docs.select(
        row, "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw")
    )
    sized = staged(whole.select("source", "size", "draw"), "sizes")
    taken = _decided(whole, source_cuts(sized, source_targets(sized, weights, share, most)))
    times = F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    pieces = taken.filter("taken > 0").select(
        "document", "size", "taken", F.explode(F.sequence(F.lit(1), times)).alias("copy")
    )
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    words = F.regexp_extract_all(F.col("document.text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(left >= F.col("size"), F.col("document.text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    )
    return pieces.select(
        *[text.alias(name) if name == "text" else F.col(f"document.`{name}`").alias(name) for name in names]
    )
