"""Licence notices in texts, found with a suffix automaton.

All licence templates are joined into one generalised suffix automaton over words. A
text streams through it and at every word the automaton tells the longest run of words,
ending there, that some template contains (the matching statistics). Runs of at least
four words are long matches; matches that follow one another in a template and in the
text are chained, and a chain that covers enough of its template is a span of that licence. So
licences are found with a name filled in, a clause left out or a line broken elsewhere.

Fixed phrases are templates too; each place where all their words stand is reported.
Words are compared with A-Z lower-cased. Most of a text is like no template, so numpy first
cuts it to the places where a phrase or four words in a row of some template stand.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from epitally.llm import packed
from epitally.llm.license_texts import LICENSE_TEXTS

#: Phrases that are reported wherever they stand.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: Sentences by which texts name their licence.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4.0 international license"),
    ("cc-by-nc", "licensed under cc by-nc 4.0"),
    ("cc-by-sa", "licensed under cc by-sa 4.0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v. 2.0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

TEMPLATES = NOTICES + LICENSE_TEXTS

SPANS = ArrayType(StructType().add("label", "string").add("first_word", "long").add("end_word", "long").add("covered", "double"))

#: Shorter matches with a template are taken for chance.
LEAST_MATCH = 4
#: Other words that may stand between two matches of a chain.
MOST_GAP = 12
#: Share of a template's words that a chain must cover.
LEAST_COVER = 0.75


@dataclass
class State:
    length: int = 0
    link: int = -1
    after: dict[int, int] = field(default_factory=dict)
    #: (template, position of the last word) wherever this state's words stand.
    ends: list[tuple[int, int]] = field(default_factory=list)
    #: (length, phrase) of the phrases that are suffixes of this state's longest run.
    phrases: list[tuple[int, int]] = field(default_factory=list)


class LicenseAutomaton:
    def __init__(self, phrases: list[tuple[str, str]] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES):
        self.labels = [label for label, _ in phrases + templates]
        self.n_phrases = len(phrases)
        block = packed.pack(pa.array([t for _, t in phrases + templates], pa.string()))
        spans = packed.words(block, packed.ALPHANUMERIC)
        hashes = packed.word_hashes(block, spans, lower=True)
        self.vocabulary = np.unique(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes)
        self.texts = [numbers[a:b].tolist() for a, b in zip(spans.first[:-1], spans.first[1:], strict=True)]
        # Hashes of the phrases, and of all runs of the least length in any template, by their length.
        grams: dict[int, list[np.ndarray]] = defaultdict(list)
        for t, (a, b) in enumerate(zip(spans.first[:-1], spans.first[1:], strict=True)):
            size = int(b - a) if t < self.n_phrases else LEAST_MATCH
            grams[size].append(packed.windows(hashes[a:b], np.array([0, b - a]), size)[1])
        self.grams = {size: np.unique(np.concatenate(found)) for size, found in grams.items()}
        self.states = [State()]
        for t, text in enumerate(self.texts):
            last = 0
            for at, word in enumerate(text):
                last = self._extend(last, word)
                self.states[last].ends.append((t, at))
        order = sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length)
        for s in order:
            up = self.states[self.states[s].link]
            up.ends = sorted({*up.ends, *self.states[s].ends})
        for p in range(self.n_phrases):
            whole = 0
            for word in self.texts[p]:
                whole = self.states[whole].after[word]
            self.states[whole].phrases.append((len(self.texts[p]), p))
        for s in reversed(order):
            self.states[s].phrases += self.states[self.states[s].link].phrases if self.states[s].link > 0 else []

    def _extend(self, last: int, word: int) -> int:
        """Adds ``word`` behind the run of state ``last`` and returns the state of the longer run."""
        states = self.states
        if word in states[last].after:
            there = states[last].after[word]
            return there if states[there].length == states[last].length + 1 else self._clone(last, word, there)
        new = len(states)
        states.append(State(states[last].length + 1, 0))
        at = last
        while at >= 0 and word not in states[at].after:
            states[at].after[word] = new
            at = states[at].link
        if at >= 0:
            there = states[at].after[word]
            states[new].link = there if states[there].length == states[at].length + 1 else self._clone(at, word, there)
        return new

    def _clone(self, at: int, word: int, there: int) -> int:
        """Splits off the part of state ``there`` that holds the runs reached from ``at``."""
        states, old = self.states, self.states[there]
        copy = len(states)
        states.append(State(states[at].length + 1, old.link, dict(old.after)))
        old.link = copy
        while at >= 0 and states[at].after.get(word) == there:
            states[at].after[word] = copy
            at = states[at].link
        return copy

    def runs(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """(text, place, numbers of the words) of the stretches that hold all phrases and long matches."""
        edges = np.zeros(len(hashes) + 1, np.int64)
        for size, known in self.grams.items():
            starts, found = packed.windows(hashes, first, size)
            starts = starts[known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found]
            edges[starts] += 1
            edges[starts + size] -= 1
        held = np.cumsum(edges[:-1]) > 0
        cut = np.zeros(len(hashes) + 1, bool)
        cut[first] = True
        starts = np.flatnonzero(held & (cut[:-1] | ~np.append(False, held)[:-1]))
        ends = np.flatnonzero(held & (cut[1:] | ~np.append(held, False)[1:])) + 1
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            text = int(np.searchsorted(first, a, "right")) - 1
            yield text, a - int(first[text]), np.searchsorted(self.vocabulary, hashes[a:b]).tolist()

    def stream(self, place: int, numbers: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrases (start, phrase) and maximal long matches (start, length, state) in a run of words."""
        states, at, length = self.states, 0, 0
        places, matches = [], []
        for i, word in enumerate([*numbers, -1]):
            if word not in states[at].after and length >= LEAST_MATCH:
                matches.append((place + i - length, length, at))
            while at and word not in states[at].after:
                at = states[at].link
                length = states[at].length
            at = states[at].after.get(word, 0)
            length = length + 1 if at else 0
            places += [(place + i + 1 - n, p) for n, p in states[at].phrases if n <= length]
        return places, matches

    def chains(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """(template, first word, word after the last, share of the template covered) of chains of matches.

        Chains of one template do not overlap; of those that would, the one covering most stays.
        """
        best: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)  # first word: words covered, end
        open_: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)  # end in text, end in template, words covered, first word
        for start, length, state in matches:
            for t, end in self.states[state].ends:
                if t < self.n_phrases:
                    continue
                own, first = length, start
                chains = open_[t] = [c for c in open_[t] if start - c[0] <= MOST_GAP]
                for text_end, template_end, words, begin in chains:
                    more = words + min(length, end - template_end, start + length - text_end)
                    if more > own:
                        own, first = more, begin
                chains.append((start + length, end, own, first))
                best[t][first] = max(best[t].get(first, (0, 0)), (own, start + length))
        found = []
        for t, of in best.items():
            kept: list[tuple[int, int, int]] = []
            for first, (words, end) in sorted(of.items()):
                if kept and first < kept[-1][1]:
                    if words <= kept[-1][2]:
                        continue
                    kept.pop()
                kept.append((first, end, words))
            found += [(t, first, end, min(1.0, words / len(self.texts[t]))) for first, end, words in kept]
        return found


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: list[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Per document the phrases' places, the licences named and where they stand.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word`` are the
    smallest and largest of their starts (words from 0, NULL without any). ``base_labels``
    are the labels of phrases found, ``labels`` also those of templates. ``score`` is the
    largest share of a template that is covered, 1 where a phrase stands. ``spans`` has each
    place of a template: its label, its first word and the one after its last, and the share
    covered. A NULL text is empty: no words, labels or spans, score 0. Repeated rows are scanned
    one by one. ``templates`` are (label, text) pairs; every task builds their automaton once.
    """
    held: list[LicenseAutomaton] = []

    def compute(texts: packed.Texts) -> dict[str, object]:
        if not held:
            held.append(LicenseAutomaton(templates=templates))
        automaton = held[0]
        spans = packed.words(texts, packed.ALPHANUMERIC)
        places, matches = defaultdict(list), defaultdict(list)
        for text, place, numbers in automaton.runs(packed.word_hashes(texts, spans, lower=True), spans.first):
            found, long = automaton.stream(place, numbers)
            places[text] += found
            matches[text] += long
        rows = []
        for i in range(len(texts)):
            base = {automaton.labels[p] for _, p in places[i]} if i in places else set()
            chains = automaton.chains(matches[i]) if matches.get(i) else []
            licences = sorted((a, b, automaton.labels[t], share) for t, a, b, share in chains if share >= LEAST_COVER)
            more = {label for _, _, label, _ in licences}
            starts = [s for s, _ in places[i]] if base else [None]
            score = 1.0 if base else max((share for *_, share in chains), default=0.0)
            spans_found = [{"label": label, "first_word": a, "end_word": b, "covered": share} for a, b, label, share in licences]
            rows.append((len(places.get(i, ())), min(starts), max(starts), ",".join(sorted(base)), ",".join(sorted(base | more)), score, spans_found))
        names = ["n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
        return {"n_words": spans.counts()} | dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))

    fields = [StructField(n, LongType()) for n in ("n_words", "n_base", "first_word", "last_word")]
    fields += [StructField("base_labels", StringType()), StructField("labels", StringType()), StructField("score", DoubleType()), StructField("spans", SPANS)]
    return packed.map_texts(docs, compute, fields, id_col, text_col)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, their spans as ``label:first:end``."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    spans = F.transform("spans", lambda s: F.concat_ws(":", s["label"], s["first_word"], s["end_word"]))
    return found.withColumn("spans", F.array_join(spans, ","))
