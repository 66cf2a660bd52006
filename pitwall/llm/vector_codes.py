"""Compresses vectors to short codes: one codebook entry for each part of a vector.

Codebooks are fitted by ball k-means.  The parts that an entry holds form a ball around
it.  Only entries at most twice the ball's radius away can take a part over, a part in the
stable core (nearer to its entry than half the way to any other) stays without a look at
others, and a part further out is compared only with the entries whose ring it reaches.
All arithmetic is on integers, so the codes do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 4096        # vector components are rounded down to this fraction
STATE = "vec_id long, label int, vector array<int>, entries array<int>, error long"


def whole_number_vectors(rows: DataFrame) -> DataFrame:
    """The usable vectors in whole numbers, every part starting in the ball of entry 0."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return (rows.filter(F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("int"), vector.alias("vector")))


def reassign(points: np.ndarray, entries: np.ndarray, held_by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance) of each point, given the entry that holds it so far.

    Of equally near entries the first counts.  An entry further from a point's present one
    than twice the point's distance to that is further from the point as well.
    """
    nearest = held_by.copy()
    distance = ((points - entries[held_by]) ** 2).sum(axis=1)
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    for entry in np.unique(held_by):
        members = np.flatnonzero(held_by == entry)
        reach = 4 * distance[members]
        neighbours = np.flatnonzero(apart[entry] <= reach.max())
        for other in neighbours[np.argsort(apart[entry, neighbours], kind="stable")]:
            if other == entry:
                continue
            ring = members[apart[entry, other] <= reach]
            found = ((points[ring] - entries[other]) ** 2).sum(axis=1)
            closer = (found < distance[ring]) | ((found == distance[ring]) & (other < nearest[ring]))
            nearest[ring[closer]], distance[ring[closer]] = other, found[closer]
    return nearest, distance


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def assign(state: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Move each part to its nearest entry of ``codebooks`` (part, entry, component)."""
    parts = len(codebooks)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), batch.num_rows).astype(np.int64)
            vectors = vectors.reshape(batch.num_rows, parts, -1)
            held = np.zeros((batch.num_rows, parts), np.int64)
            if "entries" in batch.schema.names:
                held = _matrix(batch.column("entries"), batch.num_rows).astype(np.int64)
            error = np.zeros(batch.num_rows, np.int64)
            for part in range(parts):
                held[:, part], distance = reassign(vectors[:, part], codebooks[part], held[:, part])
                error += distance
            offsets = pa.array(np.arange(0, held.size + 1, parts), pa.int32())
            entries = pa.ListArray.from_arrays(offsets, pa.array(held.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"), entries, pa.array(error)],
                names=["vec_id", "label", "vector", "entries", "error"])

    return state.mapInArrow(batches, STATE)


def moved_entries(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the rounded-down mean of the parts that it holds; without any it stays.

    Tasks add up their rows first, so one row per component and task is shuffled.
    """
    parts, entries, width = codebooks.shape

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width), np.int64)
        counts = np.zeros((parts, entries), np.int64)
        for batch in source:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), batch.num_rows).reshape(batch.num_rows, parts, width)
            held = _matrix(batch.column("entries"), batch.num_rows)
            for part in range(parts):
                np.add.at(sums[part], held[:, part], vectors[:, part])
                counts[part] += np.bincount(held[:, part], minlength=entries)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size)), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), width))],
            names=["place", "total", "count"])

    added = (state.select("vector", "entries").mapInArrow(batches, "place long, total long, count long")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
             .filter(F.col("count") > 0).collect())
    moved = codebooks.copy().ravel()
    for row in added:
        moved[row["place"]] = row["total"] // row["count"]
    return moved.reshape(codebooks.shape)


def encode(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors in ``rows`` (vec_id, embedding, label) and the codebooks (part, entry, component).

    Vectors that are null or hold a null, infinite or undefined component have no code.  The rest must have
    one length that ``parts`` divides, and components below 2 ** 17.  Codebooks start as the vectors of the
    ``entries`` smallest ids (a null id comes last, equal ids by vector), fewer if there are fewer.  Repeated
    rows each count.  Without any vector there are no codes and the codebooks are empty.

    The codes are (vec_id, label, entries, error): the entry of each part and the sum of squared distances.
    Only codebooks and their sums reach the driver.
    """
    vectors = whole_number_vectors(rows)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        empty = vectors.sparkSession.createDataFrame([], "vec_id long, label int, entries array<int>, error long")
        return empty, np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([row.vector for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    state = vectors
    held = []
    for _ in range(rounds):
        state = assign(state, codebooks).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(state)
        codebooks = moved_entries(state, codebooks)
        if len(held) > 1:
            held.pop(0).unpersist()
    codes = assign(state, codebooks).select("vec_id", "label", "entries", "error").checkpoint()
    for frame in held:
        frame.unpersist()
    return codes, codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with their errors alone and summed by label."""
    codes, codebooks = encode(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
