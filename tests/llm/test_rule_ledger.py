"""Measurements against a direct count, and policies applied to stored failure bits."""

import re
from collections import Counter

from heliodesk.llm.rule_ledger import BASE_POLICY, FULL_POLICY, RULES, Policy, ablation, fails, ledger


def direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = list(zip(words, words[1:], words[2:]))
    often = Counter(triples)
    covered = {j for i, t in enumerate(triples) if often[t] > 1 for j in (i, i + 1, i + 2)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered),
    )


def test_measurements(docs, rows):
    got = ledger(docs).collect()
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[f] for f in fields)) for r in got) == Counter((r[0], *direct(r[1])) for r in rows)


def test_policies_and_ablation_agree_with_the_bits(docs):
    entries = ledger(docs).withColumn("base", fails(BASE_POLICY)).cache()
    for r in entries.collect():
        assert r.base == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    without = {r.rule: r for r in ablation(entries, FULL_POLICY).collect()}
    kept = entries.where(~fails(FULL_POLICY)).count()
    for rule in RULES:
        rest = Policy("trial", tuple(r for r in RULES if r != rule))
        assert without[rule].only_this == entries.where(~fails(rest)).count() - kept
        assert without[rule].failing == entries.where(RULES[rule]).count()


def test_empty_table(no_docs):
    assert ledger(no_docs).collect() == []
