import random

import numpy as np

from pitwall.llm.suffix_array import suffix_array


def test_matches_sorted_suffixes():
    rng = random.Random(1)
    texts = ["", "a", "aaaa", "banana", "abababab", "mississippi", "cabcabcab"]
    texts += ["".join(rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(1, 60))) for _ in range(400)]
    texts.append("ab" * 500 + "b" + "ab" * 500)
    for text in texts:
        got = suffix_array(np.frombuffer(text.encode(), np.uint8)).tolist()
        assert got == sorted(range(len(text)), key=lambda i: text[i:])
