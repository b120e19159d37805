"""Keep some rows of a table of documents, also where ids repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.session import staged


def keep_rows(docs: DataFrame, key: Column, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay by ``decided`` (key, stays), which has a row for each row of ``docs``.

    ``key`` is a hash of id and text.  Rows with the same key are repeats of one
    document: if it stays, one of them does.
    """
    marked = decided.groupBy("key").agg(F.bool_or("stays").alias("stays"), F.count("*").alias("rows"))
    marked = staged(marked.filter("not stays or rows > 1"), "decisions")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"), key.alias("key"))
    once = rows.join(marked, "key", "left_anti")
    # Without repeats, Spark sees that this part is empty and does not read the documents for it.
    repeated = rows.join(marked.filter("stays"), "key", "left_semi").groupBy("key").agg(F.first("document").alias("document"))
    return once.select("document.*").union(repeated.select("document.*"))
