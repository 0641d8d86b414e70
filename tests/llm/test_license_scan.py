import random
import re

from epitally.llm.license_scan import PHRASES, TEMPLATES, LicenseAutomaton, find_licenses
from epitally.llm.license_texts import BSD, ISC, MIT

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text):
    own = words(text)
    found = [(i, label) for label, p in PHRASES for i in range(len(own)) if own[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found] or [None]
    return len(own), len(found), min(starts), max(starts), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_brute_force(docs_of):
    rng = random.Random(2)
    parts = "cc by CC-BY general public license General All rights reserved the x é apache of license".split()
    texts = [None, "", "...", "ccby cc by", "all rights reserved"] + [" ".join(rng.choice(parts) for _ in range(n)) for n in range(200)]
    rows = {r.doc_id: r for r in find_licenses(docs_of(texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(text)
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices(docs_of):
    filler = "and so the work of many is used in the open with a license to all " * 20
    texts = [f"{filler} {t.upper()}. {filler}" for _, t in TEMPLATES] + [
        filler,
        "Permission is hereby granted, free of charge, to any person (or firm) obtaining a copy of this software and its documentation files",
    ]
    rows = {r.doc_id: r for r in find_licenses(docs_of(texts)).collect()}
    for i, (label, _) in enumerate(TEMPLATES):
        assert label in rows[i].labels.split(",")
    assert rows[len(TEMPLATES)].labels == "" and rows[len(TEMPLATES) + 1].labels == "mit"
    assert find_licenses(docs_of(texts).limit(0)).count() == 0


def test_spans_of_shortened_and_edited_licences(docs_of):
    """Licences with a clause left out, words changed and a name filled in, made up for the test."""
    before = "some words of the file itself " * 50
    shortened = MIT.replace("The above copyright notice and this permission notice shall be included in all copies or\nsubstantial portions of the Software.", "")
    edited = BSD.replace("copyright holder", "Example Company").replace("THIS SOFTWARE", "THIS PROGRAM")
    texts = [before + shortened + before, f"{edited} {before} {BSD}", before * 400 + ISC, MIT[: len(MIT) // 2]]
    found = {r.doc_id: [(s.label, s.first_word, s.end_word) for s in r.spans if s.end_word - s.first_word > 60] for r in find_licenses(docs_of(texts)).collect()}
    n = len(words(before))
    assert found[0] == [("mit", n, n + len(words(shortened)))]
    own, whole = len(words(edited)), len(words(BSD))
    assert found[1] == [("bsd", 0, own), ("bsd", own + n, own + n + whole)]
    assert found[2] == [("isc", 400 * n, 400 * n + len(words(ISC)))]
    assert found[3] == []


def test_own_templates_and_clashing_columns(docs_of):
    docs = docs_of(["Ours: you may share this report with your own team only, thanks", None]).withColumnRenamed("source", "spans").withColumnRenamed("lang", "labels")
    rows = find_licenses(docs, templates=[("internal", "you may share this report with your own team only")]).sort("doc_id").collect()
    assert [(r.labels, [tuple(s) for s in r.spans]) for r in rows] == [("internal", [("internal", 1, 11, 1.0)]), ("", [])]


def test_matching_statistics_equal_brute_force():
    automaton = LicenseAutomaton([("p", "a b")], [("s", "a b a c b a b"), ("t", "b b a a c c a b b")])
    number = {w: automaton.texts[1][i] for i, w in enumerate("a b a c b a b".split())}
    inside = {tuple(t[i:j]) for t in automaton.texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    rng = random.Random(4)
    for _ in range(200):
        run = [number[rng.choice("abc")] for _ in range(30)]
        longest = [max((n for n in range(1, i + 2) if tuple(run[i + 1 - n : i + 1]) in inside), default=0) for i in range(30)]
        expected = [(i + 1 - n, n) for i, n in enumerate(longest) if n >= 4 and (i == 29 or longest[i + 1] <= n)]
        assert [(a, n) for a, n, _ in automaton.stream(0, run)[1]] == expected
