import hashlib
import random

import pytest

from pitwall.llm import exact_repeats as x


def plain_removal(texts: dict[int, bytes]) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        covered = [False] * len(text)
        for i in range(len(text) - x.LENGTH + 1):
            string = text[i:i + x.LENGTH]
            if string in seen:
                covered[i:i + x.LENGTH] = [True] * x.LENGTH
            seen.add(string)
        kept = bytes(b for b, c in zip(text, covered) if not c)
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        out[doc] = (len(text), sum(covered), runs, hashlib.sha256(kept).hexdigest())
    return out


def invented_texts(seed: int) -> dict[int, str]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdé ", k=rng.randint(2, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(12, 60))) for _ in range(12)]
    texts = {}
    for i in range(80):
        parts = []
        for _ in range(rng.randint(0, 5)):
            passage = rng.choice(passages)
            a, b = sorted(rng.choices(range(len(passage)), k=2))
            parts += [passage[a:b] if rng.random() < 0.5 else passage, word()]
        texts[i * 3] = "".join(parts)
    texts[1], texts[2], texts[4] = "a" * 350, "ab" * 90, "x" + "a" * 130 + "\0" * 140
    texts[5] = texts[3] or "z" * 100
    return texts


@pytest.mark.parametrize("group_rows, block_rows", [(100_000, 40_000), (3, 40_000), (100_000, 20)])
def test_removal_matches_brute_force(spark, monkeypatch, group_rows, block_rows):
    monkeypatch.setattr(x, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(x, "BLOCK_ROWS", block_rows)
    texts = invented_texts(group_rows + block_rows)
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, copy long")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in x.without_repeats(docs.repartition(5)).collect()}
    assert got == plain_removal({i: t.encode() for i, t in texts.items()})


def test_repeated_null_and_missing_rows(spark):
    text = "".join(chr(97 + i * i % 26) for i in range(60)) + "".join(chr(97 + i * 7 % 25) for i in range(90))
    docs = spark.createDataFrame([(3, text), (3, text), (3, None), (None, text), (8, text + "tail")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_bytes, r.n_removed) for r in x.without_repeats(docs).collect()))
    assert got == [(0, 150, 0), (3, 0, 0), (3, 150, 150), (3, 150, 150), (8, 154, 150)]
    assert x.without_repeats(docs.limit(0)).count() == 0


def test_cut_documents_keep_their_columns(spark):
    passage = "é".join(random.Random(2).choices("abcdefghijklm", k=90))
    docs = spark.createDataFrame([("en", 1, passage, 5), ("de", 2, "own " + passage[:80] + "words", 5)],
                                 "lang string, doc_id long, text string, n_chars int")
    got = x.cut_repeats(docs)
    assert got.schema["n_chars"].dataType == docs.schema["n_chars"].dataType and got.columns == docs.columns
    assert {r.doc_id: (r.lang, r.text, r.n_chars) for r in got.collect()} == {
        1: ("en", passage, 179), 2: ("de", "own words", 9)}
