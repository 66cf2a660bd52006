import random

import pytest

from pitwall.llm import simhash
from pitwall.llm.components import _hang, components


def brute_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("paired_cell", [32, 1])
def test_components_match_brute_force(spark, monkeypatch, paired_cell):
    monkeypatch.setattr(simhash, "PAIRED_CELL", paired_cell)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = {0: "", 1: None, 2: "one", 3: "one two", 4: "ONE  two"}
    for i in range(5, 60):
        base = rng.choice([t for t in texts.values() if t] + [" ".join(rng.choices(words, k=400))] * 9).split()
        if len(base) > 100 and rng.random() < 0.8:
            base[rng.randrange(len(base))] = "changed"
        texts[i] = " ".join(base)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bits string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in texts.items()}
    assert {i: r.component_id for i, r in got.items()} == brute_components(prints, 2)
    assert got[0].fingerprint == "0" * 16 and got[1].component_id == 0 and got[4].component_id == 3
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == {i: p % 2**64 for i, p in prints.items()}


def test_repeated_null_and_empty_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (9, "other words stand here")],
                                 "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect()) == [
        (-1, 7), (7, 7), (7, 7), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.keep_first_copies(docs).filter("doc_id = 9").count() == 1


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (3, 3), (None, 4)], "a long, b long")
    got = {r.node: r.component for r in components(chain).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_rounds_of_components_broadcast_nothing(spark):
    edges = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    for both_ways in (True, False):
        assert "Broadcast" not in _hang(edges, both_ways)._jdf.queryExecution().executedPlan().toString()
