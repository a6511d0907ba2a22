"""Licence texts and notices in documents, found with a generalised suffix automaton.

The automaton accepts every run of words of every template. A document is streamed
through it once; at each word it holds the longest run ending there that some
template contains (matching statistics). Long runs are placed in the templates that
contain them, and a template is reported where such runs, chained in order, cover
enough of it. Words that no template has end every run, so only stretches of known
words are streamed; chains go on from one stretch to the next. Named phrases are found beside that, wherever their words
stand consecutively.

Defined results: a missing or empty text has no words, phrases or licences.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.texts import ALPHANUMERIC, Texts, per_text

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Public licence notices and the opening grants of short licences, by label.
TEMPLATES = {
    "mit-notice": "Released under the MIT License.",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "gpl-notice": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.""",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "gpl-header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

#: Runs of fewer words are chance; a template shorter than that must match whole.
LEAST_RUN = 5
#: Share of a template's words that chained runs must cover.
LEAST_SHARE = 0.8
#: Words that may lie between two runs of one chain.
MOST_GAP = 20


def words_of(text: str) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


class SuffixAutomaton:
    """All runs of words of several sequences; ``ends`` maps a state to the places where its runs end."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        places: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for position, word in enumerate(sequence):
                last = self._extend(last, word)
                places += [[] for _ in range(len(self.next) - len(places))]
                places[last].append((number, position + 1))
        # A state's runs also end where those of the states linked to it do.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            places[self.link[state]] += places[state]
        self.ends = [sorted(set(p)) for p in places]

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of exactly the longest run of ``before`` with ``word`` after it."""
        old = self.next[before][word]
        if self.length[old] == self.length[before] + 1:
            return old
        new = self._state(self.length[before] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while before >= 0 and self.next[before].get(word) == old:
            self.next[before][word] = new
            before = self.link[before]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, words: list[int]) -> list[tuple[int, int, int]]:
        """Longest runs that cannot be continued: (end in ``words``, length, state)."""
        found, state, length = [], 0, 0
        for i, word in enumerate(words):
            if length and word not in self.next[state]:
                found.append((i, length, state))
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length:
            found.append((len(words), length, state))
        return found


class Scanner:
    """Phrases and licence spans of whole texts."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        self.labels = list(templates)
        sequences = [words_of(t) for t in templates.values()]
        self.sizes = [len(s) for s in sequences]
        numbers = {w: i for i, w in enumerate(sorted({w for s in sequences for w in s}))}
        self.automaton = SuffixAutomaton([[numbers[w] for w in s] for s in sequences])
        hashes = self.hashes(list(numbers))
        order = np.argsort(hashes)
        self.known, self.number = hashes[order], order
        self.least = min([LEAST_RUN, *self.sizes])
        self.phrases = [(label, self.hashes(words_of(phrase))) for phrase, label in phrases.items()]

    @staticmethod
    def hashes(words: list[str]) -> np.ndarray:
        data = " ".join(words).encode()
        return Texts(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)])).words(ALPHANUMERIC).hashes()

    def licences(self, stretches: list[tuple[int, list[int]]]) -> list[dict]:
        """Spans in one text, from its stretches of known words, each with the place of its first word."""
        open_: dict[int, list[tuple[int, int, int, int]]] = {}  # by template: start, end, end in the template, words covered
        full: dict[int, list[tuple[int, int, int, int]]] = {}
        for first, words in stretches:
            for end, length, state in self.automaton.runs(words):
                start, end = first + end - length, first + end
                for template, place in self.automaton.ends[state]:
                    if length < min(LEAST_RUN, self.sizes[template]):
                        continue
                    near = open_[template] = [c for c in open_.get(template, []) if start - c[1] <= MOST_GAP]
                    best = (start, end, place, length)
                    for a, b, before, covered in near:
                        # Words that the chain has already, in the text or in the template, count once.
                        again = max(0, b - start, before - (place - length))
                        if again < length and start + again - b <= MOST_GAP and covered + length - again > best[3]:
                            best = (a, end, place, covered + length - again)
                    near.append(best)
                    if best[3] >= LEAST_SHARE * self.sizes[template]:
                        mine = full.setdefault(template, [])
                        if not mine or best[0] >= mine[-1][1]:
                            mine.append(best)
                        elif best[3] > mine[-1][3]:
                            mine[-1] = best
        return [{"label": self.labels[t], "start": a, "stop": b, "share": covered / self.sizes[t]} for t, mine in full.items() for a, b, _, covered in mine]

    def __call__(self, texts: Texts) -> dict:
        words = texts.words(ALPHANUMERIC)
        hashes = words.hashes()
        phrases: list[list[dict]] = [[] for _ in range(len(texts))]
        for label, phrase in self.phrases:
            n = len(hashes) - len(phrase) + 1
            hit = np.ones(max(n, 0), dtype=bool)
            for j, h in enumerate(phrase):
                hit &= hashes[j : j + len(hit)] == h
            at = np.flatnonzero(hit)
            at = at[words.text[at] == words.text[at + len(phrase) - 1]]
            for text, place in zip(words.text[at].tolist(), (at - words.first[words.text[at]]).tolist()):
                phrases[text].append({"label": label, "start": place})

        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        slot = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        known = np.zeros(len(hashes) + 2, dtype=bool)
        known[1:-1] = self.known[slot] == hashes
        new_text = np.zeros(len(hashes) + 1, dtype=bool)
        new_text[words.first[:-1]] = True
        begin = np.flatnonzero(known[1:] & (~known[:-1] | new_text))
        end = np.flatnonzero(known[:-1] & (~known[1:] | new_text))
        long = end - begin >= self.least
        number = self.number[slot]
        stretches: dict[int, list[tuple[int, list[int]]]] = {}
        for i, j in zip(begin[long].tolist(), end[long].tolist()):
            text = int(words.text[i])
            stretches.setdefault(text, []).append((i - int(words.first[text]), number[i:j].tolist()))
        for text, known_words in stretches.items():
            spans[text] = self.licences(known_words)
        place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
        span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("share", pa.float64())]))
        return {"n_words": words.count, "phrases": pa.array(phrases, place), "licences": pa.array(spans, span)}


def scan(documents: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: ``columns``, n_words, places of phrases, and licences with their word spans and covered shares."""
    schema = "n_words bigint, phrases array<struct<label string, start bigint>>, licences array<struct<label string, start bigint, stop bigint, share double>>"
    return per_text(documents, list(columns), schema, lambda: Scanner(templates, phrases))
