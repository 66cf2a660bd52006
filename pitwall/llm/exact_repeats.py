"""Removal of every byte covered by a 100-byte string that occurs earlier in the corpus.

1. Each text yields *anchors*: 32-byte strings chosen by their hash alone, so that any
   100-byte string holds at least one and equal strings hold the same ones.
2. Anchors are grouped by hash.  One whose whole surroundings (every 100-byte string
   around it) already occurred is covered outright; most repeats end here.
3. Where surroundings differ, at the edges of repeated passages, both sides of the
   anchors are put in suffix order.  Neighbours' common prefixes then tell which
   100-byte strings around an anchor are equal, and which of them came first.
4. Covered stretches return to their documents, which are cut and hashed.

Documents are ordered by id (null first), then rows that share an id by text; identical
rows are one document and get the same result.  Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.suffix_array import suffix_array
from pitwall.llm.text import SpanHasher, map_texts, mix

LENGTH = 100
ANCHOR = 32
SIDE = LENGTH - ANCHOR       # bytes beside an anchor that a 100-byte string can reach
BLOCK_ROWS = 40_000          # surroundings put in suffix order at once
# A larger group of differing surroundings (one short phrase in many texts) is not held by
# one task: its 100-byte strings are compared one by one through their hashes instead.
GROUP_ROWS = 100_000
NO_ID = -(1 << 63)


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions, hashes, hashes of the surroundings) of a text's anchors."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 2)
    hasher = SpanHasher(text)
    hashes = hasher.windows(ANCHOR)
    edge = np.zeros(SIDE, np.uint64)
    least = np.concatenate((edge, _slide(hashes, SIDE + 1, np.minimum), edge))
    positions = np.flatnonzero(_slide(least, SIDE + 1, np.maximum) == hashes)
    starts = np.maximum(positions - SIDE, 0)
    around = hasher.spans(starts, np.minimum(positions + LENGTH, len(text)))
    return positions, hashes[positions], mix(around + (positions - starts).astype(np.uint64))


def _anchor_rows(ids, texts, copies):
    """Anchors of a batch; repeats inside the batch are marked at once and need no partner elsewhere."""
    found = [anchors(text) for text in texts]
    counts = [len(positions) for positions, _, _ in found]
    positions, hashes, around = (np.concatenate(part) for part in zip(*found))
    doc, copy = np.repeat(np.array(ids, np.int64), counts), np.repeat(np.array(copies, np.int32), counts)
    order = np.lexsort((positions, copy, doc))
    again = np.ones(len(doc), bool)
    again[order[np.unique(around[order], return_index=True)[1]]] = False
    hashes = np.where(again, mix(around + order.astype(np.uint64)), hashes)
    return {"doc_id": doc, "copy": copy, "position": positions, "anchor": hashes.view(np.int64),
            "around": around.view(np.int64), "again": again}


def _side_classes(anchor: np.ndarray, side: np.ndarray) -> np.ndarray:
    """[depth, row]: rows have equal numbers if they share the anchor and ``depth`` bytes of this side."""
    n, half = len(anchor), SIDE // 2
    heads = np.concatenate((anchor.astype(">u8").view(np.uint8).reshape(n, 8), side[:, :half]), axis=1)
    tails = np.ascontiguousarray(side[:, half:])
    head = np.unique(np.ascontiguousarray(heads).view(f"S{half + 8}").reshape(-1), return_inverse=True)[1]
    tail = np.unique(tails.view(f"S{SIDE - half}").reshape(-1), return_inverse=True)[1]
    order = suffix_array(np.stack((head + n, tail), axis=1).reshape(-1))
    order = order[order % 2 == 0] // 2
    differs = side[order[1:]] != side[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), SIDE)
    common[anchor[order[1:]] != anchor[order[:-1]]] = -1
    classes = np.zeros((SIDE + 1, n), np.int64)
    for depth in range(SIDE + 1):
        classes[depth, order[1:]] = np.cumsum(common < depth)
    return classes


def earlier_strings(anchor, left, right, left_length, right_length) -> tuple[np.ndarray, np.ndarray]:
    """The least and most bytes before each anchor at which a 100-byte string starts that an earlier row has too.

    Rows stand in corpus order within an anchor; ``left`` is reversed.  Both are -1 without such a string.
    """
    n = len(anchor)
    before, after = _side_classes(anchor, left), _side_classes(anchor, right)
    least, most = np.full(n, -1), np.full(n, -1)
    for offset in range(SIDE + 1):
        rows = np.flatnonzero((left_length >= offset) & (right_length >= SIDE - offset))
        keys = before[offset, rows] * n + after[SIDE - offset, rows]
        order = np.argsort(keys, kind="stable")
        repeated = rows[order[1:][keys[order[1:]] == keys[order[:-1]]]]
        least[repeated] = np.where(least[repeated] < 0, offset, least[repeated])
        most[repeated] = offset
    return least, most


def _surroundings(ids, texts, copies, marks):
    """The bytes on both sides of each marked anchor."""
    out = {name: [] for name in ("doc_id", "copy", "position", "anchor", "left", "right")}
    for doc, text, copy, positions in zip(ids, texts, copies, marks):
        at = np.array(sorted(positions), np.int64)
        out["anchor"].extend(SpanHasher(text).spans(at, at + ANCHOR).view(np.int64).tolist())
        for p in at.tolist():
            out["left"].append(text[max(p - SIDE, 0):p][::-1])
            out["right"].append(text[p + ANCHOR:p + LENGTH])
        out["doc_id"].extend([doc] * len(at))
        out["copy"].extend([copy] * len(at))
        out["position"].extend(at.tolist())
    return out


def _string_hashes(ids, texts, copies, marks):
    """The hash of every 100-byte string around each marked anchor."""
    out = {name: [] for name in ("doc_id", "copy", "start", "string")}
    for doc, text, copy, positions in zip(ids, texts, copies, marks):
        hashes = SpanHasher(text).windows(LENGTH).view(np.int64)
        starts = np.unique(np.concatenate([np.arange(max(p - SIDE, 0), min(p + 1, len(hashes))) for p in positions]))
        out["string"].extend(hashes[starts].tolist())
        out["start"].extend(starts.tolist())
        out["doc_id"].extend([doc] * len(starts))
        out["copy"].extend([copy] * len(starts))
    return out


def _padded(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(v.ljust(SIDE, b"\0") for v in values), np.uint8).reshape(-1, SIDE)


def _edge_spans(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Covered stretches from rows sorted by anchor and corpus order, a block of whole anchors at a time."""
    def resolve(table: pa.Table) -> pa.RecordBatch:
        left, right = table["left"].to_pylist(), table["right"].to_pylist()
        least, most = earlier_strings(table["anchor"].to_numpy(), _padded(left), _padded(right),
                                      np.array([len(x) for x in left]), np.array([len(x) for x in right]))
        rows = np.flatnonzero(most >= 0)
        position = table["position"].to_numpy()[rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(table["doc_id"].to_numpy()[rows]), pa.array(table["copy"].to_numpy()[rows], pa.int32()),
             pa.array(position - most[rows]), pa.array(position - least[rows] + LENGTH)],
            names=["doc_id", "copy", "start", "end"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= block_rows:
            table = pa.Table.from_batches(held).combine_chunks()
            anchor = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))   # the last anchor may go on in the next batch
            if whole:
                yield resolve(table.slice(0, whole))
            held, size = table.slice(whole).combine_chunks().to_batches(), table.num_rows - whole
    if size:
        yield resolve(pa.Table.from_batches(held))


def covered_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, start, end) stretches that together hold exactly the covered bytes.

    ``docs`` has (doc_id, copy, text), each pair of doc_id and copy once.
    """
    found = map_texts(docs, _anchor_rows, "doc_id long, copy int, position long, anchor long, around long, again boolean",
                      "copy")
    in_order = Window.partitionBy("anchor").orderBy("around", "doc_id", "copy", "position")
    group = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marks = (found.withColumn("again", F.col("again") | F.coalesce(F.lag("around").over(in_order) == F.col("around"),
                                                                   F.lit(False)))
             .withColumn("differ", F.first("around").over(group) != F.last("around").over(group))
             .withColumn("large", F.count("*").over(group) > GROUP_ROWS)
             .filter("again or differ").select("doc_id", "copy", "position", "again", "large").checkpoint())
    outright = marks.filter("again").select("doc_id", "copy", F.greatest(F.col("position") - SIDE, F.lit(0)).alias("start"),
                                            (F.col("position") + LENGTH).alias("end"))

    def marked(large: bool) -> DataFrame:
        positions = (marks.filter(~F.col("again") & (F.col("large") == large)).groupBy("doc_id", "copy")
                     .agg(F.collect_list("position").alias("marks")))
        return docs.join(positions, ["doc_id", "copy"])

    block_rows = BLOCK_ROWS
    edges = (map_texts(marked(False), _surroundings, "doc_id long, copy int, position long, anchor long, left binary, "
                       "right binary", "copy", "marks")
             .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "copy", "position")
             .mapInArrow(lambda batches: _edge_spans(batches, block_rows), "doc_id long, copy int, start long, end long"))
    spans = outright.union(edges)
    if marks.filter("large and not again").limit(1).count():
        strings = map_texts(marked(True), _string_hashes, "doc_id long, copy int, start long, string long", "copy", "marks")
        place = F.struct("doc_id", "copy", "start")
        first = strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
        spans = spans.union(strings.join(first, "string").filter(place != F.col("first"))
                            .select("doc_id", "copy", "start", (F.col("start") + LENGTH).alias("end")))
    return spans


def _cut(text: bytes, spans) -> tuple[bytes, int]:
    """The text without its covered bytes, and the number of stretches removed."""
    if not spans:
        return text, 0
    kept, runs, at = [], 0, -1
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at:
            kept.append(text[max(at, 0):start])
            runs += 1
        at = max(at, end)
    kept.append(text[at:])
    return b"".join(kept), runs


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept, others) for every row.

    ``kept`` holds the remaining bytes, ``others`` the row's further columns.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(True).alias("none")]
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.struct(*others).alias("others"))
    if rows.groupBy("doc_id").count().filter("count > 1").limit(1).count():
        rows = (rows.groupBy("doc_id", "text").agg(F.collect_list("others").alias("others"))
                .withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))).checkpoint())
    else:
        rows = rows.withColumn("copy", F.lit(0)).withColumn("others", F.array("others"))
    spans = covered_spans(rows.select("doc_id", "copy", "text")).groupBy("doc_id", "copy").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(ids, texts, spans, others):
        out = {name: [] for name in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "others")}
        for doc, text, covered, repeats in zip(ids, texts, spans, others):
            kept, runs = _cut(text, covered)
            row = (None if doc == NO_ID else doc, len(text), len(text) - len(kept), runs,
                   hashlib.sha256(kept).hexdigest(), kept)
            for other in repeats:
                for name, value in zip(out, (*row, other)):
                    out[name].append(value)
        return out

    schema = (T.StructType().add("doc_id", "long").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
              .add("kept_sha256", "string").add("kept", "binary").add("others", rows.schema["others"].dataType.elementType))
    return map_texts(rows.join(spans, ["doc_id", "copy"], "left"), cut, schema, "spans", "others")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing earlier 100-byte strings leaves of each row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).drop("kept", "others")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated strings cut from their texts; ``n_chars``, if there, is counted anew.

    A character that a cut splits is dropped.  A text that is all repeats is left empty.
    """
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    out = without_repeats(docs).withColumn("text", F.coalesce(text, whole))
    columns = {c: F.col("others").getField(c) for c in docs.columns if c not in ("doc_id", "text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns])
