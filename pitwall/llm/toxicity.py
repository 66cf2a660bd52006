"""Toxicity scores from character n-grams.

A logistic regression over the presence of character n-grams, each scaled by its naive
Bayes log-count ratio: how much likelier the n-gram is in a toxic text than in another.
The n-grams are chosen by how clearly the labelled texts tell them apart, so insults in
any language, inflected or joined to other words, share the n-grams that give them away.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text import BASE, map_texts

LENGTHS = (4, 5, 6)         # characters in an n-gram
HASH_BITS = 22              # n-grams are told apart by this many bits of their hash
THRESHOLD = 0.3             # a text scoring at least this much is called toxic
TEXTS_AT_ONCE = 200         # few enough for the arrays to stay in the processor's cache


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


class GramReader:
    """The n-grams of many texts at once, in lower case, each text between blanks."""

    def __init__(self, texts: list[bytes]):
        edge = " " * max(LENGTHS)
        padded = [edge + text.decode("utf-8", "replace").lower() for text in texts]
        self.codes = np.frombuffer(("".join(padded) + edge).encode("utf-32-le"), np.uint32).astype(np.uint64)
        # An n-gram belongs to the text it starts in; blanks keep it from reaching into the next one.
        self.owner = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
        self.blanks = np.cumsum((self.codes == 32) | (self.codes - 9 < 5), dtype=np.int32)

    def grams(self):
        """(text number, n-gram) arrays for one length after another; an n-gram lies in one word and the blanks at its ends."""
        hashes = np.zeros(len(self.codes), np.uint64)
        for length in range(1, max(LENGTHS) + 1):
            n = len(self.codes) - length + 1
            hashes = hashes[:n] * np.uint64(BASE) + self.codes[length - 1:]
            if length in LENGTHS:
                n = len(self.owner)
                within = np.flatnonzero(self.blanks[length - 2:length - 2 + n] == self.blanks[:n])
                spread = (hashes[within] + np.uint64(length)) * np.uint64(BASE)
                yield self.owner[within], (spread >> np.uint64(64 - HASH_BITS)).view(np.int64)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(gram, toxic, other): in how many toxic and other texts each n-gram occurs.

    An n-gram that only one text of a batch of two thousand holds tells nothing of other texts; it is not counted.
    """
    def count(ids, texts, toxic):
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        toxic = np.array(toxic)
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            found = [owner << HASH_BITS | gram for owner, gram in GramReader(texts[first:first + TEXTS_AT_ONCE]).grams()]
            pairs = distinct(np.concatenate(found))
            np.add.at(counts, (toxic[first + (pairs >> HASH_BITS)], pairs & ((1 << HASH_BITS) - 1)), 1)
        grams = np.flatnonzero(counts.sum(axis=0) > 1)
        return {"gram": grams, "toxic": counts[1, grams], "other": counts[0, grams]}

    counted = map_texts(labelled, count, "gram long, toxic long, other long", "toxic")
    return counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def telling_grams(labelled: DataFrame, toxic: int, other: int, features: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``features`` n-grams that tell toxic texts best from others, in order, with their log-count ratios."""
    p, q = (F.col("toxic") + 1) / F.lit(toxic + 2.0), (F.col("other") + 1) / F.lit(other + 2.0)
    spread = F.abs(p - q) / F.sqrt(p * (1 - p) / toxic + q * (1 - q) / other)
    best = (gram_counts(labelled).select("gram", F.log(p / q).alias("ratio"), spread.alias("spread"))
            .orderBy(F.desc("spread"), "gram").limit(features).toPandas().sort_values("gram"))
    return best["gram"].to_numpy(np.int64), best["ratio"].to_numpy(float)


def present(texts: list[bytes], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, place in ``grams``), once for each n-gram that a text holds."""
    place = np.full(1 << HASH_BITS, -1, np.int16)
    place[grams] = np.arange(len(grams))
    pairs = [np.zeros(0, np.int64)]
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        for owner, gram in GramReader(texts[first:first + TEXTS_AT_ONCE]).grams():
            found = place[gram]
            hit = np.flatnonzero(found >= 0)
            pairs.append((first + owner[hit]) * len(grams) + found[hit])
    pairs = distinct(np.concatenate(pairs))
    return pairs // len(grams), pairs % len(grams)


class ToxicityModel:
    """Weights of the chosen n-grams; without any, every text scores the labels' toxic share."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray, intercept: float):
        self.grams, self.weights, self.intercept = grams, weights, intercept

    def scores(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) of every row; a null text counts as empty."""
        grams, weights, intercept = self.grams, self.weights, self.intercept

        def score(ids, texts):
            total = np.full(len(texts), intercept)
            if len(grams):
                owner, feature = present(texts, grams)
                total += np.bincount(owner, weights[feature], minlength=len(texts))
            return {"doc_id": ids, "score": 1 / (1 + np.exp(-np.clip(total, -500, 500)))}

        return map_texts(docs, score, "doc_id long, score double")


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, features: int = 512) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most ``max_labelled`` labelled ids are used, chosen by a hash of the id; labels without an
    id or a mark are left out, and an id marked both ways counts as toxic.
    """
    marks = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # No more than max_labelled pairs of numbers, so they fit every executor.
    labelled = (docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
        toxic, other = sizes.get(1, 0), sizes.get(0, 0)
        if not toxic or not other:
            share = (toxic + 1e-6) / (toxic + other + 1e-3)
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
        grams, ratios = telling_grams(labelled, toxic, other, features)

        def scaled(ids, texts, marked):
            rows = np.zeros((len(texts), len(grams)))
            owner, feature = present(texts, grams)
            rows[owner, feature] = ratios[feature]
            return {"label": np.array(marked, float), "values": list(rows)}

        table = map_texts(labelled, scaled, "label double, values array<double>", "toxic")
        table = table.select("label", array_to_vector("values").alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            found = LogisticRegression(maxIter=40, regParam=1e-4, standardization=False).fit(table)
        finally:
            table.unpersist()
        return ToxicityModel(grams, found.coefficients.toArray() * ratios, float(found.intercept))
    finally:
        labelled.unpersist()


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learnt from ``labels`` outside the held-out quarter of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = fit(docs, labels.filter(~held_out)).scores(docs)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
