"""Filtering, membership and deduplication helpers that jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range filter, pushed down to the scan."""
    return df.filter(F.col(col).between(lo, hi))


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Keep one row per key: the first by ``order`` ((column, descending) pairs).

    Columns sorted ascending must be numeric.  This is one aggregation (a max
    over a struct), so it is combined on the map side and a key with very many
    rows never sits whole in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    sort = [(F.col(c) if desc else -F.col(c)).alias(f"_o{i}") for i, (c, desc) in enumerate(order)]
    best = F.max(F.struct(*sort, F.struct(*[F.col(c) for c in payload]).alias("_row")))
    out = df.groupBy(*keys).agg(best.alias("_b"))
    return out.select(*keys, *[F.col(f"_b._row.{c}").alias(c) for c in payload]).select(*df.columns)


def join_required_dimension(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Keep fact rows whose ``key`` exists in a dimension that supplies no column.

    An inner join on a unique key would do the same; a semi-join says so and
    never multiplies rows if the dimension repeats a key.
    """
    return fact.join(dimension.select(key), key, "left_semi")


def semi_join_subquery(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """``key IN (SELECT key FROM members)`` as a left semi-join (NULL keys never match)."""
    return df.join(members.select(key), key, "left_semi")
