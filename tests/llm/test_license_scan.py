"""License phrases against a plain scan of invented texts."""

import random
import re

from tessera.llm.license_scan import NOTICES, PHRASES, find_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for k in [len(phrase.split())]
              for i in range(len(words)) if words[i:i + k] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_phrases_are_those_of_a_plain_scan(spark):
    rng = random.Random(4)
    vocabulary = "cc by by-nc general public license all rights reserved the é License. CC, of K".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(150)] + [None, "", "--", "cc", "CC-BY", " cc  by "]
    texts += ["all rights reserved " * 2000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1), (None, "cc by", "x", 1), (5, "cc by", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, at int").repartition(4)
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in find_licenses(docs).collect()]
    assert sorted(got, key=repr) == sorted(((i, *plain(t)) for i, t, *_ in rows), key=repr)
    assert find_licenses(docs.limit(0)).count() == 0


def test_notices_with_changed_words(spark):
    mit = NOTICES["MIT"].split()
    texts = ["Start. " + " ".join(mit) + " end", " ".join([*mit[:9], "really", *mit[9:]]), " ".join(mit[:6]),
             "Licensed under the Apache License, Version 2.0.", "of the terms of this license"]
    rows = {r.doc_id: r for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i].labels for i in range(5)] == ["MIT", "MIT", "", "Apache-2.0", ""]
    assert rows[0].score == 1 and 0.9 < rows[1].score < 1 and rows[2].score < 0.5 and all(r.base_labels == "" for r in rows.values())


def test_pairs_of_a_notice_count_once_and_in_order(spark):
    apache = NOTICES["Apache-2.0"].split()
    texts = ["4.0 4.0 4.0 4.0 4.0", "2.0 " * 6, "4.0 " * 5000, " ".join(" ".join(apache[i:i + 2]) for i in range(7, -1, -1)),
             " ".join(f"{a} {b} {'x ' * 9}" for a, b in zip(apache, apache[1:])),
             "licensed licensed under the very good apache license version 2.0"]
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id long, text string")
    rows = {r.doc_id: r for r in find_licenses(docs, names={}).collect()}
    assert [rows[i].labels for i in range(6)] == [""] * 5 + ["Apache-2.0"]
    assert all(rows[i].score < 0.4 for i in range(5)) and rows[5].score == 6 / 7


def test_short_names_of_licenses(spark):
    texts = {"Released under the MIT License.": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "(CC BY-SA 4.0)": "CC-BY-SA-4.0,cc-by",
             "MIT License or GPL-3.0": "GPL-3.0,MIT", "a license from MIT": "", "Mozilla Public License 1.1": "MPL-1.1", "version 3.0 of 2.0": ""}
    rows = {r.doc_id: r for r in find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [rows[i].labels for i in range(len(texts))] == list(texts.values())
    assert rows[0].score == 1 and rows[0].base_labels == "" and rows[6].score < 0.4


def test_each_notice_has_its_own_label(spark):
    work, program = "This work is licensed under a Creative Commons {} International License.", "under the terms of the GNU {} as published by"
    texts = {
        program.format("General Public License, version 2,"): "GPL-2.0,gpl", program.format("General Public License version 3"): "GPL-3.0,gpl",
        program.format("Lesser General Public License version 3"): "LGPL-3.0,gpl", program.format("Affero General Public License v3"): "AGPL-3.0,gpl",
        work.format("Attribution 4.0"): "CC-BY-4.0", work.format("Attribution 3.0"): "CC-BY-3.0", work.format("Attribution-NonCommercial 4.0"): "CC-BY-NC-4.0",
        work.format("Attribution-ShareAlike 4.0"): "CC-BY-SA-4.0", work.format("Attribution-NonCommercial-NoDerivatives 4.0"): "CC-BY-NC-ND-4.0",
        "BSD 3-Clause License": "BSD-3-Clause", f"{NOTICES['BSD-2-Clause']}: one. {NOTICES['BSD-3-Clause']}.": "BSD-3-Clause",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1", "CC0 1.0 Universal": "CC0-1.0", "Mozilla Public License, v. 2.0.": "MPL-2.0",
    }
    rows = {r.doc_id: r for r in find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [rows[i].labels for i in range(len(texts))] == list(texts.values())
