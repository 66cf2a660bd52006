"""Shared text helpers: word boundaries and span hashes of UTF-8 text as NumPy arrays.

Words are runs of bytes other than ASCII white space.  A span's 64-bit hash does
not depend on where the span stands, so equal spans of any two texts hash alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\r\x0b\x0c"
IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class SpanHasher:
    """Hashes any spans of a text after one pass over it."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        codes = np.frombuffer(text, np.uint8)
        self._grow(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[codes] * self._powers[:len(codes)], out=self.sums[1:])

    @classmethod
    def _grow(cls, length: int) -> None:
        if len(cls._powers) < length:
            for name, factor in (("_powers", BASE), ("_inverses", INVERSE)):
                steps = np.full(2 * length, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` bytes."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self._inverses[:n])


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the words of a text, in bytes."""
    space = IS_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    return edges[::2], edges[1::2]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(BASE) + words[i:i + n])
    return out


def map_texts(docs: DataFrame, function: Callable[[list, list[bytes]], dict[str, object]], schema,
              *columns: str, id_column: str = "doc_id") -> DataFrame:
    """Apply ``function`` to (ids, texts, *columns) of each batch; a null text counts as empty.

    The function returns the output columns of ``schema`` by name, with any number of rows.
    """
    rows = docs.select(F.col(id_column), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), *columns)
    out_schema = docs.sparkSession.createDataFrame([], schema).schema

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out_schema)
        for batch in source:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                out = function(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return rows.mapInArrow(batches, out_schema)
