"""Near-duplicate documents by SimHash, searched in a grid of segment bit counts.

A fingerprint's 16 four-bit segments are mapped to their bit counts.  Two fingerprints
that differ in d bits lie at most d apart in Manhattan distance between these count
vectors, so near pairs meet in a grid cell at most d/2 from either one.  Pairs that
meet are verified exactly.  The vector is one long: four bits hold each count.

All tables here grow with the documents, so joins merge sorted rows and broadcast none.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.text import map_texts

SHINGLE_WORDS = 3
MAX_BITS = 2
# Cells with more fingerprints than this link them through shared one-bit variants instead of pairs.
PAIRED_CELL = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles (XXH64, seed 42); zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(word) + 1 for word in words], out=starts[1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), (starts[size:] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    return map_texts(docs, lambda ids, texts: {"doc_id": ids, "bits": [fingerprint(t, shingle_words) for t in texts]},
                     "doc_id long, bits long")


def segment_counts(bits):
    """Column: the bit count of each four-bit segment, packed in place."""
    ones = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(bits, i).bitwiseAND(ones) for i in range(1, 4)), bits.bitwiseAND(ones))


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints within ``max_bits`` of each other.

    ``distinct`` holds each fingerprint (``bits``) once.  ``max_bits`` must be even: pairs
    meet half-way.  In an overfull cell, fingerprints are linked through every value half
    the distance away from them, which are exact meeting points too and need no pairs.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")
    steps = [sign << (4 * i) for i in range(16) for sign in (1, -1)] + [0]
    moves = sorted({sum(parts) for parts in combinations_with_replacement(steps, max_bits // 2)})
    cells = distinct.select("bits", F.explode(F.transform(F.array(*[F.lit(m) for m in moves]),
                                                          lambda m: F.col("vector") + m)).alias("cell"))
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
    members = cells.join(shared.hint("merge"), "cell").checkpoint()
    small = members.filter(F.col("n") <= PAIRED_CELL).select("cell", "bits")
    pairs = (small.withColumnRenamed("bits", "a").join(small.withColumnRenamed("bits", "b").hint("merge"), "cell")
             .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))
    flips = [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)] + [F.lit(0)]
    variants = members.filter(F.col("n") > PAIRED_CELL).select("bits").distinct().withColumn("near", F.col("bits"))
    for _ in range(max_bits // 2):
        variants = variants.select("bits", F.explode(F.transform(F.array(*flips), lambda f: F.col("near").bitwiseXOR(f)))
                                   .alias("near")).distinct()
    meeting = variants.groupBy("near").agg(F.min("bits").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return pairs.union(variants.join(meeting.hint("merge"), "near").select(F.col("bits").alias("a"), "b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest document id linked directly or through others.
    Null and empty texts have fingerprint zero and are linked like any other; rows with
    a null id take part and get their component's id.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    vectors = first.select("bits", segment_counts(F.col("bits")).alias("vector"))
    linked = components(near_links(vectors, max_bits)).withColumnRenamed("node", "bits")
    grouped = first.join(linked.hint("merge"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least.hint("merge"), "component").select("bits", "component_id")
    return (prints.join(named.hint("merge"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_first_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without all but the smallest id of each near-duplicate component."""
    later = (near_duplicates(docs, shingle_words, max_bits).filter("doc_id <> component_id")
             .select("doc_id").distinct())
    return docs.join(later.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
