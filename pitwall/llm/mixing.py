"""Sampling rates that bring a corpus to target domain weights, with soft domain membership.

A classifier learnt from labelled documents gives every document a probability for each
domain.  Document rates are then fitted by projected gradient steps on the least-squares
distance between expected domain token totals and their targets: a step moves every rate
along the document's own probabilities and cuts it at zero.  A step is one aggregation over
a narrow table, and only as many numbers as there are domains travel to the driver.

Only built-in functions run, so all work on documents stays in the JVM.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.licences import WORD

TARGETS = {"good": 0.88, "poor": 0.09, "toxic": 0.03}   # shares of all tokens
LABELLED_ROWS = 20_000    # at most about this many labelled documents train the classifier
MARKS = 60                # words it uses, by how much more often one domain holds them
MIN_LEAD = 4.0            # a mark's share of its domain's texts, over that of any other domain
TOLERANCE = 1e-4          # of the corpus' tokens
STEPS = 60

# What words alone do not show, as further marks of a text.
SHORT, SYMBOLS = "<short>", "<symbols>"


def text_marks(docs: DataFrame, *columns) -> DataFrame:
    """(doc_id, n_tokens, marks, *columns): the distinct words of each text and its further marks."""
    text = F.lower(F.coalesce("text", F.lit("")))
    symbols = F.length("lowered") - F.length(F.translate("lowered", "#*$%&|<>", ""))
    rows = docs.select(F.col("doc_id"), text.alias("lowered"), *columns)
    rows = rows.select("doc_id", F.regexp_extract_all("lowered", F.lit(WORD), F.lit(0)).alias("words"),
                       symbols.alias("symbols"), *[c for c in rows.columns if c not in ("doc_id", "lowered")])
    size = F.size("words")
    more = F.array_compact(F.array(F.when(size < 50, SHORT), F.when(F.col("symbols") * 4 > size, SYMBOLS)))
    return rows.select("doc_id", size.cast("long").alias("n_tokens"), F.concat("words", more).alias("marks"),
                       *[c for c in rows.columns if c not in ("doc_id", "words", "symbols")])


def domain_weights(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], dict[str, dict[str, float]]]:
    """(log weight of each domain without any mark, log odds of each mark by domain), from a bounded sample of labelled documents.

    The sample is drawn by the hash of the document id.  Labels with a null are left out.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    own = labels.filter("doc_id is not null and quality is not null and toxic is not null")
    rows = own.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, LABELLED_ROWS / max(rows, 1)))
    sample = own.filter(part).groupBy("doc_id").agg(F.max(domain).alias("domain"))
    marked = text_marks(docs.join(sample, "doc_id"), F.col("domain")).select(
        "domain", F.array_distinct("marks").alias("marks")).checkpoint()
    counts = {r["domain"]: r["count"] for r in marked.groupBy("domain").count().collect()}
    total = sum(counts.values())
    domains = list(TARGETS)
    held = marked.select("domain", F.explode("marks").alias("mark")).groupBy("mark").agg(
        *[F.count_if(F.col("domain") == d).alias(d) for d in domains])
    share = {d: (F.col(d) + 0.1) / (counts.get(d, 0) + 0.2) for d in domains}
    # A word that all domains use says more about a text's length than about its domain.
    lead = {d: share[d] / F.greatest(*[share[x] for x in domains if x != d]) for d in domains}
    gain = F.greatest(*[F.when(lead[d] >= MIN_LEAD, share[d] * F.log(lead[d])) for d in domains])
    best = held.filter(gain.isNotNull()).orderBy(gain.desc(), "mark").limit(MARKS).select(
        "mark", *[share[d].alias(d) for d in domains]).collect()
    # A mark that is missing tells as much as one that is there: start from all missing.
    start = {d: math.log((counts.get(d, 0) + 1.0) / (total + len(domains))) + sum(math.log(1 - r[d]) for r in best)
             for d in domains}
    return start, {d: {r["mark"]: math.log(r[d] / (1 - r[d])) for r in best} for d in domains}


def domain_probabilities(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, one probability per domain) for every document."""
    prior, odds = domain_weights(docs, labels)
    known = sorted(next(iter(odds.values())))
    held = F.array_intersect("marks", F.array(*map(F.lit, known)).cast("array<string>"))
    rows = text_marks(docs).select("doc_id", "n_tokens", held.alias("held"))

    def score(domain: str):
        table = F.map_from_arrays(F.array(*map(F.lit, known)).cast("array<string>"),
                                  F.array(*[F.lit(float(odds[domain][m])) for m in known]).cast("array<double>"))
        return F.aggregate("held", F.lit(prior[domain]), lambda total, mark: total + table[mark])

    rows = rows.select("doc_id", "n_tokens", *[score(d).alias(d) for d in prior])
    top = F.greatest(*prior)
    rows = rows.select("doc_id", "n_tokens", *[F.exp(F.col(d) - top).alias(d) for d in prior])
    return rows.select("doc_id", "n_tokens", *[(F.col(d) / sum(F.col(x) for x in prior)).alias(d) for d in prior])


def document_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """(doc_id, n_tokens, domain probabilities, rate) for every row of ``docs``.

    A rate is how often a document should appear.  Documents without tokens get their rate
    too, though it moves no total.  Where the targets can't be met exactly, the rates come as
    near as STEPS steps lead.
    """
    rows = domain_probabilities(docs, labels).checkpoint()
    names = list(targets)
    tokens = F.col("n_tokens").cast("double")
    total = float(rows.agg(F.sum(tokens)).first()[0] or 0)
    pull = np.zeros(len(names))

    def rate(pull: np.ndarray):
        return F.greatest(F.lit(1.0) - sum(F.col(d) * float(p) for d, p in zip(names, pull)), F.lit(0.0))

    wanted = np.array([targets[d] for d in names])
    nearest, start, step = np.inf, pull, np.zeros(len(names))
    for _ in range(STEPS if total else 0):
        own = rows.withColumn("rate", rate(pull)).withColumn("free", F.when(F.col("rate") > 0, tokens).otherwise(0.0))
        sums = np.array(own.agg(*[F.sum(tokens * F.col(d) * F.col("rate")) for d in names],
                                *[F.sum(F.col("free") * F.col(a) * F.col(b)) for a in names for b in names]).first(), float)
        excess = sums[:len(names)] / total - wanted
        if np.abs(excess).max() < TOLERANCE:
            break
        if np.abs(excess).sum() < nearest:
            # The step is scaled by how the totals answer to the rates that are not cut at zero.
            answer = sums[len(names):].reshape(len(names), -1) / total
            nearest, start = np.abs(excess).sum(), pull
            step = np.linalg.solve(answer + 1e-6 * np.eye(len(names)), excess)
        else:
            step = step / 2            # it led too far
        pull = start + step
    else:
        pull = start
    return rows.withColumn("rate", rate(pull))


def corpus_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of the ``documents`` table, with domains learnt from ``labels``."""
    return document_rates(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents to train on, with ``copies``: the rate rounded up or down by the id's hash.

    Documents with no copy are left out.  Rows that share an id share its largest rate.
    """
    rates = document_rates(docs, labels).groupBy("doc_id").agg(F.max("rate").alias("_rate"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rates = rates.select(F.col("doc_id").alias("_id"), F.floor(F.col("_rate") + chance).alias("copies"))
    return (docs.drop("copies").join(rates.filter("copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id"))
