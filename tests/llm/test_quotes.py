from pitwall.llm import quotes

# Invented messages.
MESSAGES = [
    (1, 0, "user", "Where is the key?\nI looked  everywhere."),
    (1, 1, "user", "> where is the KEY?\nUnder the mat."),
    (1, 2, "user", "> > Where is the key?\n> Under the mat.\nThanks!"),
    (1, 3, "user", ">I looked everywhere.\n>> unknown\nReally?"),
    (1, 4, "user", "A new topic"), (1, 5, "user", "> nobody wrote this\nHm"),
    (2, 0, "user", "> Under the mat.\nother conversation"), (2, None, None, "> x"), (None, 1, "user", None),
    (3, 0, "user", "same"), (3, 0, "user", "same"), (3, 1, "user", "> same\nreply"),
]


def test_links_threads_and_own_text(spark):
    table = spark.createDataFrame([(*m, 9) for m in MESSAGES], "conv_id long, turn long, role string, text string, depth int")
    rows = quotes.unquoted_conversations(table).collect()
    assert len(rows) == len(MESSAGES)
    got = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.depth, r.position, r.text) for r in rows}
    assert got[1, 0][:4] == (None, 0, 0, 0) and got[1, 1] == (0, 0, 1, 1, "Under the mat.")
    assert got[1, 2] == (1, 0, 2, 3, "Thanks!") and got[1, 3] == (0, 0, 1, 2, "Really?")
    assert got[1, 4][:3] == (None, 4, 0) and got[1, 5] == (None, 5, 0, 0, "Hm")
    assert got[2, 0][0] is None and got[None, 1][4] == "" and got[3, 1][:3] == (0, 0, 1)
    assert quotes.unquoted_conversations(table.limit(0)).count() == 0


def test_long_thread(spark):
    table = spark.createDataFrame([(1, i, "user", f"> line {i - 1}\nline {i}") for i in range(40)],
                                  "conv_id long, turn long, role string, text string")
    assert {r.turn: (r.thread, r.depth) for r in quotes.threads(table).collect()} == {i: (0, i) for i in range(40)}
