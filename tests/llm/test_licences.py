import re

from pitwall.llm import licences


def test_phrases_match_a_plain_search_and_templates_are_labelled(spark):
    texts = {
        1: "Some words. ALL rights-reserved; all rights reserved all rights reserved",
        2: "x\nThis work is licensed under the GNU General Public License, version 3.",
        3: "Released under the MIT License.", 4: "the mit school has a license to teach", 5: None, 6: "",
        7: "cc by cc by-4.0 général public license", 8: "Licensed under the Apache License, Version 2.0. " * 2,
        9: "by cc license general public, reserved rights all " * 2000, 10: "License apache, version, licensed, under 2.0",
        11: "mit license",
    }
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in licences.licence_scan(docs).collect()}
    for i, text in texts.items():
        words = re.findall(licences.WORD, (text or "").lower())
        starts, labels = [], set()
        for phrase, label in licences.PHRASES.items():
            own = phrase.split()
            at = [k for k in range(len(words)) if words[k:k + len(own)] == own]
            starts += at
            labels |= {label} if at else set()
        want = (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == want, i
        assert labels <= set(got[i].labels.split(",")) | {""} and 0 <= got[i].score <= 1
    assert [got[i].labels for i in (2, 3, 4, 8, 10)] == ["gpl,gpl-3.0", "mit", "", "apache-2.0", ""]
    assert licences.licence_scan(docs.limit(0)).count() == 0


def test_standard_licence_texts_and_headers_are_labelled(spark):
    texts = {
        "mit": """MIT License

            Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
            documentation files (the "Software"), to deal in the Software without restriction, including without limitation""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
            hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "bsl-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
            software and accompanying documentation covered by this license (the "Software") to use, reproduce, display""",
        "apache-2.0": "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/",
        "epl-2.0": "Eclipse Public License - v 2.0\n THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS",
        "gpl,gpl-2.0": """you can redistribute it and/or modify it under the terms of the GNU General Public License
            as published by the Free Software Foundation; either version 2 of the License, or any later version.""",
        "gpl,gpl-3.0": "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007",
        "gpl,lgpl-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999",
        "agpl-3.0,gpl": """under the terms of the GNU Affero General Public License as published by the Free Software
            Foundation, either version 3 of the License, or (at your option) any later version.""",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.licence_scan(docs).collect()}
    assert [got[i].labels for i in range(len(texts))] == list(texts)
    assert all(r.score >= licences.MIN_SHARE for r in got.values())
