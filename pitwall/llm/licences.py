"""Licence notices, found through a positional index of each template's rare words.

Each licence has templates for the passages that mark its full text and its usual file headers.
Every template is indexed by its rarest words and their places in it.  The rarest word of its
key phrase shows where in a file the template would start; it is found where the key phrase
stands at the right place and enough of its rare words line up.  Plain phrases are found word
by word beside the templates.

Only built-in functions run, so the scan stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words of a text are runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

# Phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# (label, template, key phrase that must stand in it)
PUBLISHED = "as published by the free software foundation"
TEMPLATES = [
    ("agpl-3.0", "gnu affero general public license version 3 19 november 2007", "gnu affero general public license version 3"),
    ("agpl-3.0", f"under the terms of the gnu affero general public license {PUBLISHED} either version 3 of the license",
     f"affero general public license {PUBLISHED} either version 3"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("apache-2.0", "apache license version 2 0 january 2004", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "redistribution and use in source"),
    ("bsd", "use of this source code is governed by a bsd style license", "bsd style license"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license", "person or organization obtaining a copy"),
    ("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution"),
    ("cc-by-4.0", "creative commons attribution 4 0 international public license", "creative commons attribution 4 0 international"),
    ("epl-1.0", "eclipse public license v 1 0", "eclipse public license v 1 0"),
    ("epl-1.0", "under the terms of the eclipse public license v1 0", "eclipse public license v1 0"),
    ("epl-2.0", "eclipse public license v 2 0", "eclipse public license v 2 0"),
    ("epl-2.0", "under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("gpl-2.0", "gnu general public license version 2 june 1991", "gnu general public license version 2 june"),
    ("gpl-2.0", f"under the terms of the gnu general public license {PUBLISHED} either version 2 of the license",
     f"gnu general public license {PUBLISHED} either version 2"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl-3.0", "gnu general public license version 3 29 june 2007", "gnu general public license version 3"),
    ("gpl-3.0", f"under the terms of the gnu general public license {PUBLISHED} either version 3 of the license",
     f"gnu general public license {PUBLISHED} either version 3"),
    ("isc", "distribute this software for any purpose with or without fee is hereby granted provided that the above "
            "copyright notice and this permission notice appear in all copies", "for any purpose with or without fee is hereby granted"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1 february 1999", "gnu lesser general public license version 2 1"),
    ("lgpl-2.1", f"under the terms of the gnu lesser general public license {PUBLISHED} either version 2 1 of the license",
     f"lesser general public license {PUBLISHED} either version 2 1"),
    ("lgpl-3.0", "gnu lesser general public license version 3 29 june 2007", "gnu lesser general public license version 3"),
    ("lgpl-3.0", f"under the terms of the gnu lesser general public license {PUBLISHED} either version 3 of the license",
     f"lesser general public license {PUBLISHED} either version 3"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction",
     "to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("mpl-2.0", "mozilla public license version 2 0", "mozilla public license version 2 0"),
]
RARE_WORDS = 4        # of each template, by inverse document frequency over the templates and the corpus
MIN_SHARE = 0.75      # of a template's rare words that must line up


def with_words(docs: DataFrame) -> DataFrame:
    """(doc_id, words): the lower-cased words of each text; a null text has none."""
    text = F.lower(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))


def rare_words(files: DataFrame) -> dict[str, list[str]]:
    """The words of each template, key phrase and plain phrase, the one that fewest files hold first.

    Only counts for the templates' own vocabulary, a fixed list, reach the driver.
    """
    texts = {text for _, *both in TEMPLATES for text in both} | set(PHRASES)
    vocabulary = sorted({word for text in texts for word in text.split()})
    held = files.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    count = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return {text: sorted(set(text.split()), key=lambda w: (count.get(w, 0), w)) for text in texts}


def _stands_at(start, phrase: list[str]):
    return F.slice("words", start + 1, len(phrase)) == F.array(*map(F.lit, phrase))


def _starts(word: str, phrase: list[str]):
    """Where a phrase would start, by every place of one of its words in the file."""
    return F.array_distinct(F.flatten(F.array(*[
        F.transform(F.filter("places", lambda p: p["word"] == word), lambda p: p["at"] - offset)
        for offset, own in enumerate(phrase) if own == word])))


def licence_scan(docs: DataFrame) -> DataFrame:
    """One row per file: its plain phrases, their places, and the labels of all licences found.

    ``score`` is the largest share of a found template's rare words that line up, or 1 for a plain
    phrase.  Null and empty texts have no words and no label.
    """
    files = with_words(docs)
    rare = rare_words(files)
    looked_up = F.array(*map(F.lit, sorted({rare[p][0] for p in [*PHRASES, *(key for *_, key in TEMPLATES)]})))
    places = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(looked_up, w),
                                                               F.struct(w.alias("word"), i.alias("at")))),
                      lambda p: p.isNotNull())
    none = F.array().cast("array<struct<word:string,at:int>>")
    found = files.withColumn("places", F.when(F.arrays_overlap("words", looked_up), places).otherwise(none))

    phrases, shares = [], []
    for phrase in PHRASES:
        words = phrase.split()
        phrases.append(F.filter(_starts(rare[phrase][0], words), lambda s: (s >= 0) & _stands_at(s, words)))
    for _, template, phrase in TEMPLATES:
        words, key = template.split(), phrase.split()
        postings = [(word, at) for at, word in enumerate(words) if word in rare[template][:RARE_WORDS]]
        key_at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)

        def share(start):
            return sum((F.coalesce((F.get("words", start - key_at + at) == word).cast("int"), F.lit(0)) for word, at in postings),
                       F.lit(0)) / len(postings)

        verified = F.filter(_starts(rare[phrase][0], key), lambda s: (s >= 0) & _stands_at(F.greatest(s, F.lit(0)), key))
        shares.append(F.coalesce(F.array_max(F.transform(verified, share)), F.lit(0.0)))

    found = (found.withColumn("phrases", F.when(F.size("places") > 0, F.array(*phrases)))
             .withColumn("shares", F.when(F.size("places") > 0, F.array(*shares))))
    base = F.array_compact(F.array(*[F.when(F.size(F.get("phrases", F.lit(i))) > 0, F.lit(label))
                                     for i, label in enumerate(PHRASES.values())]))
    own = F.array_compact(F.array(*[F.when(F.get("shares", F.lit(i)) >= MIN_SHARE, F.lit(label))
                                    for i, (label, *_) in enumerate(TEMPLATES)]))
    starts = F.coalesce(F.flatten("phrases"), F.array().cast("array<int>"))
    best = F.coalesce(F.array_max("shares"), F.lit(0.0))
    return (found.withColumn("starts", starts).withColumn("base", base).withColumn("own", own)
            .select("doc_id", F.size("words").cast("long").alias("n_words"), F.size("starts").cast("long").alias("n_base"),
                    F.array_min("starts").cast("long").alias("first_word"),
                    F.array_max("starts").cast("long").alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("base", "own")), ",").alias("labels"),
                    F.when(F.size("base") > 0, 1.0).when(best >= MIN_SHARE, best).otherwise(0.0).alias("score")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of the ``documents`` table."""
    return licence_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
