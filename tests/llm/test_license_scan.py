"""Exact phrases against a direct search, and passages with small changes."""

import re
from collections import Counter

from heliodesk.llm.license_scan import EXACT_PHRASES, PASSAGES, K, license_spans


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def places(text):
    w = words(text)
    return sorted((i, label) for p, label in EXACT_PHRASES for i in range(len(w)) if w[i : i + len(p.split())] == p.split())


def labels_of(spark, *texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [sorted({s.label for s in r.spans}) for r in sorted(license_spans(table).collect())]


def test_exact_phrases(docs, rows):
    got = Counter((r.doc_id, r.n_words, str(sorted((s.start, s.label) for s in r.spans if s.exact))) for r in license_spans(docs).collect())
    assert got == Counter((r[0], len(words(r[1])), str(places(r[1]))) for r in rows)


def test_a_passage_with_a_word_added_and_one_changed_is_found(spark):
    text = PASSAGES[2][0].replace("source and", "source or even").replace("redistribution", "sharing")
    assert labels_of(spark, f"x y {text} z", "redistribution and use in source") == [["bsd"], []]
    near = PASSAGES[2][0].replace("are permitted", "are fully permitted")
    table = spark.createDataFrame([(1, f"x y {near} z")], "doc_id long, text string")
    assert [s.label for s in license_spans(table).first().spans] == ["bsd"]


def test_a_gpl_notice_has_the_label_of_its_version_only(spark):
    notices = [(v, f"Released under the GNU General Public License, version {v}.") for v in (2, 3, 4)]
    table = spark.createDataFrame(notices, "doc_id long, text string")
    labels = {r.doc_id: [s.label for s in r.spans] for r in license_spans(table).collect()}
    assert labels == {2: ["gpl-2"], 3: ["gpl-3"], 4: []}


def test_every_passage_is_found_with_an_interior_word_changed(spark):
    texts, labels = [], []
    for passage, label, needed in PASSAGES:
        words = passage.split()
        decisive = {w for run in needed for w in run.split()}
        for i in range(K, len(words) - K):
            if words[i] not in decisive and len(words) >= 10:
                texts.append(" ".join(["so", *words[:i], "changed", *words[i + 1 :], "there"]))
                labels.append([label])
    assert len(texts) > 40
    assert labels_of(spark, *texts) == labels


def test_standard_notices(spark):
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
        "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
        "option) any later version."
    )
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    texts = [notice.format("", 3), notice.format("", 2), notice.format("Lesser ", 3), notice.format("Affero ", 3), isc]
    assert labels_of(spark, *texts) == [["gpl-3"], ["gpl-2"], ["lgpl"], [], ["isc"]]


def test_empty_table(no_docs):
    assert license_spans(no_docs).collect() == []
