import random

import numpy as np

from pitwall.llm import vector_codes


def nearest(part, book):
    distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
    return distances.index(min(distances)), min(distances)


def plain_codes(vectors, parts, entries, rounds):
    """Lloyd's rounds in plain Python integers, comparing every part with every entry."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for v in vectors] for p in range(parts)]
    books = [column[:entries] for column in cut]
    for _ in range(rounds):
        for p, column in enumerate(cut):
            held = [nearest(part, books[p])[0] for part in column]
            for e in range(len(books[p])):
                own = [part for part, h in zip(column, held) if h == e]
                if own:
                    books[p][e] = [sum(c) // len(own) for c in zip(*own)]
    found = [[nearest(part, books[p]) for part in column] for p, column in enumerate(cut)]
    return [([f[i][0] for f in found], sum(f[i][1] for f in found)) for i in range(len(vectors))], books


def test_codes_equal_plain_rounds(spark):
    rng = random.Random(3)
    vectors = [[rng.randint(-4, 4) * rng.choice([1, 9]) for _ in range(12)] for _ in range(300)]
    vectors += [vectors[5], vectors[5], [0] * 12, [7] * 12]
    rows = [(i, [x / vector_codes.SCALE for x in v], i % 3 or None, "own") for i, v in enumerate(vectors)]
    rows += [(900, None, 1, None), (901, [1.0, None] * 6, 1, None), (902, [float("nan")] * 12, 1, None),
             (903, [float("-inf")] * 12, None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error string")
    codes, books = vector_codes.encode(table.repartition(5), parts=3, entries=8, rounds=4)
    want, want_books = plain_codes(vectors, 3, 8, 4)
    assert books.tolist() == want_books
    got = {r.vec_id: (r.entries, r.error) for r in codes.collect()}
    assert got == dict(enumerate(want))


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = vector_codes.encode(spark.createDataFrame([(None, [1.0] * 8, None), (4, [-0.1] * 8, 2)], schema))
    assert books.shape == (8, 2, 1) and books[0].tolist() == [[-410], [4096]]
    assert sorted((r.entries[0], r.error) for r in codes.collect()) == [(0, 0), (1, 0)]
    codes, _ = vector_codes.encode(spark.createDataFrame([(1, None, 1)], schema))
    assert codes.count() == 0


def test_reassign_breaks_ties_by_the_first_entry():
    entries = np.array([[4], [0], [2]])
    found, distance = vector_codes.reassign(np.array([[1], [3], [2]]), entries, np.array([2, 2, 0]))
    assert found.tolist() == [1, 0, 2] and distance.tolist() == [1, 1, 0]
