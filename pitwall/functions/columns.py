"""Scalar column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text forms of timing values.  Lap and qualifying times are "m:ss.mmm"; a lap
# time's seconds must be below 60, a qualifying time only needs two digits.
LAP_TIME_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"
SESSION_TIME_PATTERN = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"

# Points for positions 1 to 10 under the modern (2010 onward) points system.
MODERN_POINTS = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]


def struct_field(col: str | Column, name: str) -> Column:
    """A field of a struct column, e.g. ``name.forename``."""
    col = F.col(col) if isinstance(col, str) else col
    return col.getField(name)


def concat_strings(*cols: str | Column, sep: str = " ") -> Column:
    """Join strings with a separator; NULL if any part is NULL (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*parts)


def parse_timestamp(date: str | Column, time: str | Column) -> Column:
    """Race start as a UTC instant from 'yyyy-MM-dd' and 'HH:mm:ss' text.

    NULL when either part is NULL, is the literal \\N or does not parse; never
    raises, even under ANSI mode.
    """
    text = concat_strings(date, time, F.lit("+0000"), sep=" ")
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))


def parse_date(text: str | Column) -> Column:
    """A 'yyyy-MM-dd' date, NULL when it does not parse."""
    text = F.col(text) if isinstance(text, str) else text
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def timing_ms(text: str | Column, pattern: str = LAP_TIME_PATTERN) -> Column:
    """Milliseconds of an 'm:ss.mmm' text, NULL unless it matches ``pattern`` exactly."""
    text = F.col(text) if isinstance(text, str) else text
    matches = text.rlike(pattern)

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).try_cast("bigint")

    value = part(1) * 60000 + part(2) * 1000 + part(3)
    return F.when(matches, value.try_cast("int"))


def position_score(position: str | Column, cutoff: int = 10) -> Column:
    """Era-neutral score of a finish: ``cutoff + 1 - position``."""
    position = F.col(position) if isinstance(position, str) else position
    return (F.lit(cutoff + 1) - position).cast("int")


def modern_points(position: str | Column) -> Column:
    """Points a finishing position earns under :data:`MODERN_POINTS`; 0 outside the top ten."""
    position = F.col(position) if isinstance(position, str) else position
    table = F.array(*[F.lit(p) for p in MODERN_POINTS])
    in_table = position.between(1, len(MODERN_POINTS))
    return F.when(in_table, F.element_at(table, position)).otherwise(F.lit(0)).cast("int")


def aggregate_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Ratio of two aggregates, NULL instead of an error when the divisor is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def stamp_batch(df: DataFrame, file_date: str) -> DataFrame:
    """Add the landing batch id as STRING ``file_date``."""
    return df.withColumn("file_date", F.lit(file_date).cast("string"))


def stamp_ingestion(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``ingestion_date``: one instant for every row written by one query."""
    return df.withColumn("ingestion_date", F.current_timestamp() if now is None else now)
