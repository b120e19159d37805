"""Incremental refresh of a feature snapshot when new applications or history rows arrive.

Only clients touched by the new rows are recomputed: the clients of new
applications and client-keyed rows, plus the clients owning credits that received new bureau
months.  Their feature rows are rebuilt from the current tables (the stored
rows plus the new ones) restricted to those clients by semi-joins, with the
snapshot's stored vocabulary, and replace their old rows; every other row is
carried over unchanged.  Because every rollup is a function of one client's
rows, the result equals a full rebuild over the combined tables with the same
vocabulary.

``refresh_snapshot`` publishes the result as a new snapshot that writes only the
parts with affected clients; a table is never rewritten while it is being read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators.quality import distinct_keys_without_nulls
from credence.plans import credit
from credence.plans.jobs import CLIENT_HISTORY
from credence.session import staged
from credence.sources import snapshots


def combine(stored: dict[str, DataFrame], arrived: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The current tables: stored rows plus newly arrived ones, table by table."""
    out = dict(stored)
    for name, rows in arrived.items():
        out[name] = stored[name].unionByName(rows)
    return out


def affected_clients(current: dict[str, DataFrame], arrived: dict[str, DataFrame]) -> DataFrame:
    """Distinct SK_ID_CURR whose features can change because of the arrived rows."""
    parts = [
        distinct_keys_without_nulls(arrived[name], credit.CLIENT_KEY)
        for name in ("application", *CLIENT_HISTORY)
        if name in arrived
    ]
    if "bureau_balance" in arrived:
        credits = distinct_keys_without_nulls(arrived["bureau_balance"], credit.CREDIT_KEY)
        owners = current["bureau"].select(credit.CREDIT_KEY, credit.CLIENT_KEY).join(
            credits, credit.CREDIT_KEY, "left_semi"
        )
        parts.append(distinct_keys_without_nulls(owners, credit.CLIENT_KEY))
    if not parts:
        return current["application"].select(credit.CLIENT_KEY).limit(0)
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def refresh_features(
    snapshot: DataFrame,
    vocabulary: DataFrame,
    stored: dict[str, DataFrame],
    arrived: dict[str, DataFrame],
    touched: DataFrame | None = None,
) -> DataFrame:
    """The snapshot with the feature rows of affected clients recomputed; ``touched`` names them if known already."""
    current = combine(stored, arrived)
    touched = touched or affected_clients(current, arrived)
    touched_credits = current["bureau"].join(touched, credit.CLIENT_KEY, "left_semi").select(
        credit.CREDIT_KEY
    )
    restricted = {
        name: (
            df.join(touched_credits, credit.CREDIT_KEY, "left_semi")
            if name == "bureau_balance"
            else df.join(touched, credit.CLIENT_KEY, "left_semi")
        )
        for name, df in current.items()
    }
    if "application" in arrived:  # no key matches NULL, so new applications without a client are added here
        nameless = arrived["application"].where(F.col(credit.CLIENT_KEY).isNull())
        restricted["application"] = restricted["application"].unionByName(nameless)
    recomputed = credit.feature_table(restricted, vocabulary).select(*snapshot.columns)
    kept = snapshot.join(touched, credit.CLIENT_KEY, "left_anti")
    return kept.unionByName(recomputed)


def refresh_snapshot(
    spark: SparkSession,
    root: str,
    since: dt.date | str,
    day: dt.date | str,
    stored: dict[str, DataFrame],
    arrived: dict[str, DataFrame],
) -> snapshots.Snapshot:
    """Publish the snapshot of ``day``: that of ``since``, which covers ``stored``, brought up to date with ``arrived``.

    Only parts that hold an affected client are read and written; the new
    snapshot names the folders of all others as they are.  Without arrivals it
    consists of those alone.
    """
    old = snapshots.read_snapshot(spark, root, since)
    number = len(old.parts)
    touched = staged(affected_clients(combine(stored, arrived), arrived), "affected-clients")
    clients = touched
    if "application" in arrived:  # applications without a client add rows, too
        clients = clients.unionByName(arrived["application"].select(credit.CLIENT_KEY))
    part = snapshots.part_of(credit.CLIENT_KEY, number).alias("part")
    changed = {row["part"] for row in clients.select(part).distinct().collect()}
    return snapshots.write_snapshot(
        spark,
        root,
        day,
        lambda: old.vocabulary,
        lambda vocabulary: refresh_features(
            snapshots.read_parts(spark, root, old, changed), vocabulary, stored, arrived, touched
        ),
        key=credit.CLIENT_KEY,
        parts=number,
        kept={i: folder for i, folder in enumerate(old.parts) if i not in changed},
    )
