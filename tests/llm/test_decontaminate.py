import random

import numpy as np

from pitwall.llm import decontaminate as d


def plain_tiling(item: list[str], doc: list[str]) -> int:
    """Greedy string tiling by trying every pair of positions."""
    marked_item, marked_doc = set(), set()
    while True:
        best = (0, 0, 0)
        for p in range(len(item)):
            for t in range(len(doc)):
                k = 0
                while (p + k < len(item) and t + k < len(doc) and item[p + k] == doc[t + k]
                       and p + k not in marked_item and t + k not in marked_doc):
                    k += 1
                best = max(best, (k, -p, -t))
        if best[0] < d.MIN_MATCH:
            return len(marked_item)
        marked_item.update(range(-best[1], -best[1] + best[0]))
        marked_doc.update(range(-best[2], -best[2] + best[0]))


def test_tiling_matches_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        item = [rng.choice("abc") + rng.choice("xy") for _ in range(30)]
        cut = rng.randrange(5, 25)
        doc = [rng.choice("abc") for _ in range(9)] + item[cut:] + ["z"] + item[:cut] + ["q"] * 5
        if rng.random() < 0.5:
            doc[rng.randrange(len(doc))] = "changed"
        hashes = d.word_hashes(" ".join(item).encode())
        got = [covered for _, covered, _ in d.Seeds([(1, hashes)]).leaks(" ".join(doc).encode())]
        assert (got or [0])[0] == plain_tiling(item, doc)


def test_leaks_in_any_order_and_in_blocks(spark, monkeypatch):
    items = {i: [f"w{i}x{j}" for j in range(20)] for i in range(8)}
    benchmark = spark.createDataFrame([(i, " ".join(w), 1) for i, w in items.items()]
                                      + [(0, " ".join(items[0]), 2), (90, "too short", 1), (91, None, 1), (None, "", 1)],
                                      "item_id long, text string, doc_id long")
    reordered = " ".join(["start", *items[3][10:], "and", *items[3][:10], "end"]).upper() + "!"
    docs = spark.createDataFrame([(1, reordered), (2, " ".join(items[5][:7])), (3, None), (4, ""), (5, "too short"),
                                  (None, "x " * 3000 + " ".join(items[0]))], "doc_id long, text string")
    want = {(1, 3, 20), (None, 0, 20)}
    for block_words in (4_000_000, 40):
        monkeypatch.setattr(d, "BLOCK_WORDS", block_words)
        assert {(r.doc_id, r.item_id, r.covered_words) for r in d.contaminated(docs, benchmark).collect()} == want
    assert d.contaminated(docs, benchmark.limit(0)).count() == 0
    assert d.contaminated(docs.limit(0), benchmark).count() == 0
    assert sorted(r.doc_id or 0 for r in d.drop_contaminated(docs, benchmark).collect()) == [0, 2, 3, 4, 5]
    assert isinstance(d.word_hashes(b""), np.ndarray)
