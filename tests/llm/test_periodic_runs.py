import random

import numpy as np

from pitwall.llm.periodic_runs import find_runs, periodic_runs, run_digests
from pitwall.llm.recompression import Grammar


def plain_runs(text):
    """Runs by trying every period at every place."""
    found = {}
    for period in range(1, len(text) // 4 + 1):
        at = 0
        while at + period < len(text):
            start = at
            while at + period < len(text) and text[at] == text[at + period]:
                at += 1
            length = at + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at = max(at, start + 1) if at == start else at
    return sorted((start, period, length) for (start, length), period in found.items())


def some_text(rng):
    text = [rng.randint(0, rng.randint(1, 4)) for _ in range(rng.randint(0, 60))]
    if len(text) > 3 and rng.random() < 0.6:
        period, start = rng.randint(1, 6), rng.randint(0, len(text) - 1)
        text[start:] = [text[start + (i - start) % period] if start + period <= len(text) else text[i]
                        for i in range(start, len(text))]
        text += [rng.randint(0, 2) for _ in range(rng.randint(0, 9))]
    return text


def test_runs_equal_trying_every_period():
    rng = random.Random(7)
    texts = [some_text(rng) for _ in range(1500)] + [[], [0], [1] * 6, [1] * 5, [0, 1] * 500]
    found = find_runs([np.array(text, np.int64) for text in texts])
    for text, runs in zip(texts, found):
        assert [(s, p, n) for s, n, p in runs.tolist()] == plain_runs(text)
    assert sum(map(len, found)) > 500


def test_grammar_compares_any_two_places():
    rng = random.Random(8)
    for _ in range(60):
        text = [-1, *some_text(rng), *some_text(rng), -2]
        pairs = [(a, b) for b in range(2, len(text)) for a in range(1, b)]
        if not pairs:
            continue
        a, b = map(np.array, zip(*pairs))
        grammar = Grammar(np.array(text))
        for x, y, after, before in zip(a, b, grammar.common_after(a, b), grammar.common_before(a, b)):
            assert text[x:x + after] == text[y:y + after] and text[x + after] != text[y + after]
            assert text[x - before:x] == text[y - before:y] and text[x - before - 1] != text[y - before - 1]


def test_documents_with_odd_rows(spark):
    rows = [(1, "start\tla  la la la\nla la end", "x"), (2, None, None), (3, "", None), (None, "a b c d", None),
            (1, "a b a b a b a b", None), (4, "word " * 70_000 + "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, len(r.runs), r.collapsed): [tuple(run) for run in r.runs] for r in periodic_runs(docs).collect()}
    assert got == {(1, 1, "start la end"): [(1, 6, 1)], (2, 0, ""): [], (3, 0, ""): [], (None, 0, "a b c d"): [],
                   (1, 1, "a b"): [(0, 8, 2)], (4, 1, "word é"): [(0, 70_000, 1)]}
    digests = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs).collect()}
    assert digests == {(1, 1, 1, 6, 1, 6000), (2, 0, None, None, None, None), (3, 0, None, None, None, None),
                       (None, 0, None, None, None, None), (1, 1, 0, 8, 2, 4000), (4, 1, 0, 70_000, 1, 70_000_000)}
    assert periodic_runs(docs.limit(0)).count() == 0
