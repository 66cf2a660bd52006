"""Finds stretches of words that repeat with a period, and collapses them to one period.

A run of period q is at least four periods and six words long, so every third multiple of
q meets it.  Places on this harmonic grid whose word recurs q words on are candidates; a
recompression grammar of the texts then tells exactly how far the repetition reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.recompression import Grammar
from pitwall.llm.text import map_texts

PERIODS = 4                     # a run holds at least this many periods
MIN_WORDS = 6                   # and this many words
CANDIDATES_AT_ONCE = 2_000_000


def grid_candidates(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of grid points whose word, and one beside it, recur a period later in the same text.

    Texts lie in ``words`` from ``first`` on; a place before each text and after the last one holds no word.
    """
    periods_of = sizes // PERIODS
    text = np.repeat(np.arange(len(sizes)), periods_of)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods_of) - periods_of, periods_of) + 1
    step = np.maximum(MIN_WORDS, PERIODS * period) - period
    points = (sizes[text] - period + step - 1) // step
    ends = np.cumsum(points)
    done = 0
    while done < len(text):
        stop = max(done + 1, int(np.searchsorted(ends, ends[done] - points[done] + CANDIDATES_AT_ONCE)))
        part = slice(done, stop)
        count = points[part]
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = np.repeat(first[text[part]], count) + number * np.repeat(step[part], count)
        ahead = np.repeat(period[part], count)
        hit = np.flatnonzero(words[place] == words[place + ahead])
        place, ahead = place[hit], ahead[hit]
        beside = (words[place + 1] == words[place + ahead + 1]) | (words[place - 1] == words[place + ahead - 1])
        yield place[beside], ahead[beside]
        done = stop


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The (start, length, period) rows of each text's runs, by start, then period.  Words are numbers from 0."""
    sizes = np.array([len(text) for text in texts], np.int64)
    first = np.cumsum(sizes + 1) - sizes
    words = np.full(int(sizes.sum()) + len(texts) + 1, -1, np.int64)
    edges = np.append(first - 1, len(words) - 1)
    words[edges] = -1 - np.arange(len(edges))
    for start, text in zip(first, texts):
        words[start:start + len(text)] = text
    found = [np.zeros((0, 4), np.int64)]
    places, periods = (np.concatenate(part) for part in zip((np.zeros(0, np.int64),) * 2,
                                                            *grid_candidates(words, first, sizes)))
    if len(places):
        # Only texts with candidates go into the grammar.
        owner = np.searchsorted(first, places, "right") - 1
        chosen = np.unique(owner)
        kept = np.zeros(len(words) + 1, np.int64)
        np.add.at(kept, first[chosen] - 1, 1)
        np.add.at(kept, first[chosen] + sizes[chosen], -1)
        kept = np.cumsum(kept)[:-1] > 0
        kept[-1] = True
        grammar = Grammar(words[kept])
        moved = np.cumsum(kept) - 1
        a = moved[places]
        after, before = grammar.common_after(a, a + periods), grammar.common_before(a, a + periods)
        length = before + after + periods
        start = places - before - first[owner]
        long_enough = length >= np.maximum(MIN_WORDS, PERIODS * periods)
        rows = np.stack([owner, start, length, periods], axis=1)[long_enough]
        rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
        # A stretch found with several periods has the smallest, which divides the others.
        new = np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[:len(rows)]
        rows = rows[new]
        found.append(rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))])
    rows = np.concatenate(found)
    bounds = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1))
    return [rows[bounds[i]:bounds[i + 1], 1:] for i in range(len(texts))]


def kept_words(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of a text's words stay when every run is cut to its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:size] == 0


def split_words(texts: list[bytes]) -> tuple[list[list[bytes]], list[np.ndarray]]:
    """The words of each text, and the same words as numbers."""
    numbers: dict[bytes, int] = {}
    words = [text.split() for text in texts]
    return words, [np.array([numbers.setdefault(word, len(numbers)) for word in text], np.int64) for text in words]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed): each text's runs by start, then period, and the text with every run cut to one period.

    The collapsed text's words are joined by one space.  A null or empty text has no words and no runs.  Repeated
    rows are judged one by one.
    """
    def describe(ids, texts):
        words, numbers = split_words(texts)
        found = find_runs(numbers)
        collapsed = [b" ".join(compress(text, kept_words(len(text), runs)) if len(runs) else text)
                     for text, runs in zip(words, found)]
        runs = [[dict(zip(("start", "length", "period"), run)) for run in runs.tolist()] for runs in found]
        return {"doc_id": ids, "runs": runs, "collapsed": [text.decode() for text in collapsed]}

    return map_texts(docs, describe, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                                     "collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smaller period.  Without runs the longest one is null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start.alias("start"),
                                                                 r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    length = -F.col("longest.shorter")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
