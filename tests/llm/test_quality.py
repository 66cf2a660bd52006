import itertools

from pitwall.llm import quality

NAMES = ["".join(p) for p in itertools.product("bdklmr", "aeiou", "nst", "aeo")]
PROSE = " ".join(f"{a} the {b} of {c}," for a, b, c in zip(NAMES, NAMES[90:], NAMES[180:]))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")


def test_counts_and_verdicts(spark):
    symbols = " ".join(f"%%%$$${i}###&&&***{i}" for i in range(300))  # invented junk text
    rows = [(1, PROSE, "en", "x"), (2, None, None, None), (3, "", "en", None), (4, "a b c\n\na b c\nd", "en", None),
            (5, symbols, None, None), (6, PROSE, "en", "x"), (None, "é é|", None, None)]
    got = {}
    for row in quality.quality_verdicts(documents(spark, rows)).collect():
        got[row.doc_id] = row
    assert (got[1].kept, got[6].kept, got[5].base_failed, got[5].kept) == (True, True, False, False)
    assert (got[4].n_words, got[4].word_chars, got[4].n_dup_lines, got[4].n_repeat_words) == (7, 7, 1, 6)
    assert (got[None].n_words, got[None].word_chars, got[None].n_symbols) == (2, 3, 1)
    assert got[2].n_words == got[3].n_words == 0 and got[2].base_failed and not got[2].kept


def test_empty_table_and_kept_documents(spark):
    assert quality.quality_verdicts(documents(spark, [])).count() == 0
    docs = documents(spark, [(1, PROSE, "en", "own column"), (2, "short", "en", None)])
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
