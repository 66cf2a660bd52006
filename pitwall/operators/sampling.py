"""Exact-size stratified sampling without sorting a whole stratum in one task.

Each row gets a pseudo-random key from a seeded 64-bit hash of its identity,
so the draw is repeatable and independent of partitioning.  A stratum of m rows
keeps the k = ceil(fraction * m) rows with the smallest keys, which is a
uniformly random k-subset.  To find them, keys are bucketed into ``buckets``
ranges; a running count over the (small) per-stratum bucket histogram finds
the bucket where the k-th key falls, rows below it are taken whole and that
one bucket - about m / buckets rows - gives up its smallest keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, strata: Sequence[str], identity: Sequence[str], fraction: float,
                      seed: int = 0, buckets: int = 1024) -> DataFrame:
    """Exactly ceil(fraction * m) rows from each stratum of m rows, uniformly at random."""
    per_mille = int(round(fraction * 1_000_000))
    key = F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]))
    rows = df.withColumn("_u", key).withColumn("_b", F.pmod(F.col("_u"), F.lit(buckets)))
    sizes = rows.groupBy(*strata).agg(F.count(F.lit(1)).alias("_m"))
    sizes = sizes.withColumn("_k", F.floor((F.col("_m") * per_mille + 999_999) / 1_000_000))
    hist = rows.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(upto)).join(sizes, list(strata))
    # The boundary bucket is the first whose running count reaches k.
    boundary = (hist.filter(F.col("_cum") >= F.col("_k")).groupBy(*strata)
                .agg(F.min(F.struct("_b", (F.col("_k") - F.col("_cum") + F.col("_c")).alias("_need"))).alias("_x"))
                .select(*strata, F.col("_x._b").alias("_edge"), F.col("_x._need").alias("_need")))
    # Rows beyond the boundary bucket go before anything is ranked.
    near = rows.join(boundary, list(strata)).filter(F.col("_b") <= F.col("_edge"))
    order = Window.partitionBy(*strata, "_b").orderBy("_u", *identity)
    near = near.withColumn("_r", F.row_number().over(order))
    return near.filter((F.col("_b") < F.col("_edge")) | (F.col("_r") <= F.col("_need"))).select(*df.columns)
