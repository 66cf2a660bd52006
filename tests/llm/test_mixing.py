import random

from pitwall.llm import mixing


def invented(seed: int, rows: int):
    """Made-up texts: good prose, symbol-laden junk, and prose with a marker word."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(rows):
        kind = rng.choices(["good", "poor", "toxic"], [6, 2, 2])[0]
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(60, 200))]
        if kind == "poor":
            words = [w + "###" for w in words]
        if kind == "toxic":
            words[3] = "badone"
        docs.append((i, " ".join(words), "clash"))
        if i % 2:
            labels.append((i, int(kind != "poor"), int(kind == "toxic"), kind))
    return docs, labels


def test_rates_meet_the_targets_and_classes_are_learnt(spark):
    docs, labels = invented(1, 600)
    docs += [(None, None, None), (9000, "", None), (9000, "", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, marks string")
    truth = spark.createDataFrame(labels + [(None, 1, 0, ""), (5, None, 0, "")],
                                  "doc_id long, quality int, toxic int, text string").drop("text")
    got = mixing.document_rates(table, truth).collect()
    assert len(got) == len(docs) and min(r.rate for r in got) >= 0
    tokens = sum(r.n_tokens for r in got)
    for domain, share in mixing.TARGETS.items():
        assert abs(sum(r.n_tokens * r[domain] * r.rate for r in got) / tokens - share) < 1e-3
    by_id = {r.doc_id: r for r in got}
    unseen = [i for i, *_ in docs[:600] if i % 2 == 0]
    kind = lambda text: "toxic" if "bad" in text else "poor" if "#" in text else "good"
    hits = sum(max(mixing.TARGETS, key=lambda d: by_id[i][d]) == kind(docs[i][1]) for i in unseen)
    assert hits > 0.95 * len(unseen)


def test_mixed_documents_and_empty_tables(spark):
    docs, labels = invented(3, 200)
    table = spark.createDataFrame(docs, "doc_id long, text string, copies string")
    truth = spark.createDataFrame([x[:3] for x in labels], "doc_id long, quality int, toxic int")
    kept = mixing.mixed_documents(table, truth).collect()
    good = {i for i, t, _ in docs if "bad" not in t and "#" not in t}
    assert good <= {r.doc_id for r in kept} and len(kept) < 200 and min(r.copies for r in kept) >= 1
    assert mixing.document_rates(table.limit(0), truth).count() == 0
    assert mixing.document_rates(table, truth.limit(0)).count() == 200
