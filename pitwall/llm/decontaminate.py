"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items that share a run of five words are tiled: the longest
common run not yet covered is marked first, then the next, until only shorter runs
are left.  A document is contaminated by an item when the tiles cover enough of the
item's words, in whatever order the passages stand.  Runs are found by rolling
(Karp-Rabin) hashes of the words.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text import SpanHasher, map_texts, shingle_hashes, word_bounds

MIN_MATCH = 5        # words in the shortest tile
MIN_COVERAGE = 0.5   # covered share of an item's words that makes a leak
BLOCK_WORDS = 4_000_000  # benchmark words held by a task at once; a larger benchmark is matched block by block

# Lower-cases A-Z and turns other ASCII characters than letters and digits into spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def word_hashes(text: bytes) -> np.ndarray:
    plain = text.translate(PLAIN)
    return SpanHasher(plain).spans(*word_bounds(plain))


def tile(matches: np.ndarray, item_length: int) -> int:
    """The number of item words covered by greedy tiling.

    ``matches`` holds (item position, document position) of every shared run of MIN_MATCH words.
    """
    diagonal = matches[:, 1] - matches[:, 0]
    order = np.lexsort((matches[:, 0], diagonal))
    item, diagonal = matches[order, 0], diagonal[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(item) != 1) | (np.diff(diagonal) != 0))))
    lengths = np.diff(np.concatenate((first, [len(item)]))) + MIN_MATCH - 1
    heap = [(-length, int(p), int(p + d)) for length, p, d in zip(lengths.tolist(), item[first], diagonal[first])]
    heapq.heapify(heap)
    item_marks, doc_marks = np.zeros(item_length, bool), set()
    while heap:
        length, p, t = heapq.heappop(heap)
        free = ~item_marks[p:p - length]
        if doc_marks:
            free &= np.fromiter((t + i not in doc_marks for i in range(-length)), bool, -length)
        if free.all():
            item_marks[p:p - length] = True
            doc_marks.update(range(t, t - length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([False], free, [False]))))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= MIN_MATCH:
                heapq.heappush(heap, (a - b, p + a, t + a))
    return int(item_marks.sum())


class Seeds:
    """The shared-word runs of a block of benchmark items, sorted for look-up."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [item_id for item_id, _ in items]
        self.lengths = [len(words) for _, words in items]
        runs = [shingle_hashes(words, MIN_MATCH) for _, words in items]
        hashes = np.concatenate([np.zeros(0, np.uint64), *runs])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), [len(r) for r in runs])[order]
        self.position = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(r)) for r in runs)])[order]

    def leaks(self, text: bytes):
        """(item id, covered words, item words) of every item that shares a run with the text."""
        runs = shingle_hashes(word_hashes(text), MIN_MATCH)
        low = np.searchsorted(self.hashes, runs)
        hits = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == runs)
        if not len(hits):
            return
        low = low[hits]
        count = np.searchsorted(self.hashes, runs[hits], side="right") - low
        seeds = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        matches = np.stack([self.position[seeds], np.repeat(hits, count)], axis=1)
        items = self.item[seeds]
        order = np.argsort(items, kind="stable")
        found, starts = np.unique(items[order], return_index=True)
        for number, rows in zip(found, np.split(order, starts[1:])):
            length = self.lengths[number]
            yield self.ids[number], tile(matches[rows], length), length


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, covered_words, item_words, coverage) of every leak of ``benchmark`` (item_id, text).

    Items of fewer than five words can't leak; null and empty texts share nothing.  Repeated
    benchmark rows count once, repeated documents are reported row by row.
    """
    spark = docs.sparkSession
    items = (map_texts(benchmark.select("item_id", "text").distinct(), lambda ids, texts: {
        "item_id": ids, "words": [word_hashes(t).view(np.int64) for t in texts]},
        "item_id long, words array<long>", id_column="item_id").filter(F.size("words") >= MIN_MATCH).checkpoint())
    blocks = 1 + int(items.agg(F.sum(F.size("words").cast("long"))).first()[0] or 0) // BLOCK_WORDS
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        seeds = spark.sparkContext.broadcast(Seeds([(r.item_id, np.array(r.words, np.int64).view(np.uint64))
                                                    for r in rows]))

        def leaks(ids, texts, seeds=seeds):
            found = [(i, *leak) for i, text in zip(ids, texts) for leak in seeds.value.leaks(text)]
            return dict(zip(("doc_id", "item_id", "covered_words", "item_words"), zip(*found) if found else ([],) * 4))

        part = map_texts(docs, leaks, "doc_id long, item_id long, covered_words long, item_words long")
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "doc_id long, item_id long, covered_words long, item_words long")
    return (found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))
            .filter(F.col("coverage") >= min_coverage))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaks of the ``benchmark`` table into the ``documents`` table."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
