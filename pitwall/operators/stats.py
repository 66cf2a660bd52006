"""Exact order statistics, spread and regression helpers.

Medians use Spark's exact ``percentile`` (a mergeable value->count map, so a
large group is combined on the map side).  Nearest-rank percentiles are taken
from a histogram of distinct values with a running count, which is exact in
integer arithmetic and never sorts a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def median(col: str | Column, frequency: str | int = 1) -> Column:
    """Middle value, or the mean of the two middle values for an even count.

    ``frequency``: how often a row counts, or the column that says so.
    """
    return F.percentile(col, F.lit(0.5), F.col(frequency) if isinstance(frequency, str) else frequency).cast("double")


def nearest_rank(df: DataFrame, keys: Sequence[str], value: str,
                 percents: dict[str, int]) -> DataFrame:
    """Nearest-rank percentiles per group: the k-th smallest value, k = ceil(p * n).

    ``percents`` maps output name -> p in whole percent.  Returns keys, ``n``
    and one column per percentile.
    """
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    hist = (hist.withColumn("_cum", F.sum("_c").over(upto))
            .withColumn("n", F.sum("_c").over(whole)))
    picks = []
    for name, pct in percents.items():
        k = F.floor((F.col("n") * pct + 99) / 100)          # ceil(p * n) in integers
        picks.append(F.min(F.when(F.col("_cum") >= k, F.col(value))).alias(name))
    return hist.groupBy(*keys).agg(F.first("n").alias("n"), *picks)


def pearson(x: str, y: str, min_n: int = 3) -> Column:
    """Sample Pearson correlation; NULL below ``min_n`` pairs or with zero variance."""
    ok = (F.count(F.lit(1)) >= min_n) & (F.var_samp(x) > 0) & (F.var_samp(y) > 0)
    return F.when(ok, F.corr(x, y))


def ols(y: str, x: str, min_n: int = 3) -> tuple[Column, Column]:
    """Least-squares slope and intercept of y on x; NULL below ``min_n`` points."""
    ok = F.count(y) >= min_n
    return (F.when(ok, F.regr_slope(y, x)), F.when(ok, F.regr_intercept(y, x)))
