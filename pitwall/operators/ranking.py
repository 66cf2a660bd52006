"""Competition ranks, top-k with ties and grouped statistics.

Ranks are computed without putting a whole season (or a whole leaderboard)
into one window partition: rows are first reduced to a histogram of distinct
ranking values, the running count over that histogram gives each value its
standard competition rank, and the rank is joined back.  A leaderboard over
everything cuts its histogram into ranges of the first ranking value; each range
is ranked by itself and adds the counts of the ranges ahead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[tuple[str, bool]]  # (numeric column, descending); NULLs always sort last
RANGES = 16                         # ranges of a leaderboard over everything


def _sort(col: str, desc: bool) -> Column:
    return F.col(col).desc_nulls_last() if desc else F.col(col).asc_nulls_last()


def _ranges(hist: DataFrame, col: str, desc: bool) -> Column:
    """The range of ``col`` a row belongs to, best range first; equal values share one."""
    value = F.col(col).cast("double")
    cuts = hist.select(F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)])).scalar()
    below = sum(((F.get(cuts, F.lit(i)) < value).cast("int") for i in range(RANGES - 1)), F.lit(0))
    return F.when(F.col(col).isNull(), RANGES).otherwise(RANGES - 1 - below if desc else below)


def rank_histogram(df: DataFrame, order: Order, partition_by: Sequence[str] = (),
                   name: str = "rank") -> DataFrame:
    """Distinct (partition, ranking values) with their standard competition rank."""
    hist = df.groupBy(*partition_by, *[c for c, _ in order]).agg(F.count(F.lit(1)).alias("_ties"))
    groups, before = list(partition_by), F.lit(0)
    if not groups:
        hist = hist.withColumn("_range", _ranges(hist, *order[0]))
        ahead = [F.coalesce(F.sum(F.when(F.col("_range") < i, F.col("_ties"))), F.lit(0)) for i in range(RANGES + 1)]
        counts = hist.groupBy("_range").agg(F.sum("_ties").alias("_ties"))      # one row per range
        before = F.get(counts.agg(F.array(*ahead)).scalar(), F.col("_range"))
        groups = ["_range"]
    ahead = (Window.partitionBy(*groups).orderBy(*[_sort(c, d) for c, d in order])
             .rowsBetween(Window.unboundedPreceding, -1))
    rank = (before + F.coalesce(F.sum("_ties").over(ahead), F.lit(0)) + 1).cast("int")
    return hist.withColumn(name, rank).drop("_ties", "_range")


def competition_rank(df: DataFrame, order: Order, partition_by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add the standard competition rank (1, 1, 3) of ``order`` within ``partition_by``, or over everything."""
    keys = [*partition_by, *[c for c, _ in order]]
    hist = rank_histogram(df, order, partition_by, name)
    hist = hist.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], name)
    cond = [df[k].eqNullSafe(hist[f"_k{i}"]) for i, k in enumerate(keys)]
    return df.join(hist, cond, "inner").drop(*[f"_k{i}" for i in range(len(keys))])


def top_k_with_ties(df: DataFrame, order: Order, k: int, partition_by: Sequence[str] = (),
                    name: str = "rank") -> DataFrame:
    """Rows ranked ``<= k``; a tie at rank k keeps every tied row.

    Each task keeps the rows ranked ``<= k`` among its own before any are shuffled.
    """
    if partition_by:
        ranked = F.rank().over(Window.partitionBy(*partition_by).orderBy(*[_sort(c, d) for c, d in order]))
        return df.withColumn(name, ranked).filter(F.col(name) <= k)
    place = F.struct(*[part for c, desc in order for part in (F.col(c).isNull(), -F.col(c) if desc else F.col(c))])
    kth = df.select(place.alias("_place")).orderBy("_place").limit(k).agg(F.max("_place")).scalar()
    return competition_rank(df.filter(place <= kth), order, name=name)


def exact_sum(value: str) -> Column:
    """Sum of a decimal quantity held as doubles, the same in whatever order rows arrive.

    Ranks join back on such sums, so computing one twice must give equal values.
    """
    return F.sum(F.col(value).cast("decimal(20,6)")).cast("double")


def conditional_count(cond: Column) -> Column:
    """Count of rows meeting ``cond``; 0 when none do."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def group_count_sum_avg(df: DataFrame, keys: Sequence[str], value: str,
                        names: tuple[str, str, str] = ("total_races", "total_points", "avg_points")) -> DataFrame:
    """Row count, sum and mean of ``value`` per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(names[0]),
                                 F.sum(value).cast("bigint").alias(names[1]),
                                 F.avg(value).alias(names[2]))


def reaggregate(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Sum per-period totals into multi-period totals: {output: input column}."""
    return df.groupBy(*keys).agg(*[F.sum(src).alias(out) for out, src in measures.items()])
