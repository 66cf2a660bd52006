import random

from pitwall.llm import toxicity


def made_up_texts(count, seed):
    """Invented prose; every fourth text holds an invented insult, inflected in different ways."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("bdklmr", k=1) + rng.choices("aeiou", k=1)) * rng.randint(1, 2) for _ in range(80)]
    rows = []
    for i in range(count):
        text = rng.choices(words, k=rng.randint(20, 60))
        if i % 4 == 0:
            text.insert(rng.randint(0, len(text)), "zwogg" + rng.choice(["a", "ing", "er", "", "é"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def test_finds_unseen_toxic_texts(spark):
    train, test = made_up_texts(400, 1), made_up_texts(200, 2)
    docs = spark.createDataFrame([r[:2] for r in train], "doc_id long, text string")
    # An id without a text, one without a mark, repeated and conflicting marks.
    marks = [(r[0], r[2]) for r in train] + [(9999, 1), (None, 1), (1, None), (4, 0), (5, 0)]
    model = toxicity.fit(docs, spark.createDataFrame(marks, "doc_id long, toxic int"), features=64)
    rows = [r[:2] + ("own",) for r in test] + [(500, None, None), (501, "", None), (None, "Zwoggs!", None)]
    scores = model.scores(spark.createDataFrame(rows, "doc_id long, text string, score string")).collect()
    assert len(scores) == 203
    score = {r.doc_id: r.score for r in scores}
    assert all((score[i] >= toxicity.THRESHOLD) == bool(toxic) for i, _, toxic in test)
    assert score[None] > 0.5 and score[500] == score[501] < toxicity.THRESHOLD


def test_without_both_kinds_of_labels_every_text_scores_their_share(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for marks, low, high in (([], 0, 0.01), ([(1, 0)], 0, 0.01), ([(1, 1), (2, 1)], 0.99, 1)):
        model = toxicity.fit(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
        assert all(low <= r.score <= high for r in model.scores(docs).collect())
