"""License scan with a generalised suffix automaton of license texts.

The automaton holds the words of all templates. A text streams through it and
each word gets its matching statistic: how many words up to here stand
consecutively in some template. Long matches of one template, in order, chain
into a span, and the share of the template that a chain covers is its score.
Phrases that name a license are templates too: one ends at a word if the phrase
is a suffix of the match there, so all of their places are found as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.words import NON_ALNUM, slices, words_of

#: A license's name, and the phrase that states it wherever it stands.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Notices of common licenses, as their publishers word them.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]

SPANS = "array<struct<label string, first long, last long, score double>>"


class Automaton:
    """Suffix automaton of several word sequences. For each state: where
    words lead, the suffix link, its longest length, one place where it ends in
    each sequence, and the phrases that end there."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        last_of = []
        for k, words in enumerate(sequences):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].setdefault(k, place)
            last_of.append(last)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for k, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(k, place)
        self.last_of = last_of

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, known, word)
        return new

    def _split(self, state: int, known: int, word: int) -> int:
        """Give the shorter sequences of ``known`` a state of their own."""
        own = self._state(self.length[state] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = own
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest match ending there."""
        state = length = 0
        follow, link, longest = self.next, self.link, self.length
        for word in words:
            while state and word not in follow[state]:
                state = link[state]
                length = longest[state]
            if word in follow[state]:
                state, length = follow[state][word], length + 1
            yield state, length


class Scanner:
    """Finds phrases and chains in texts given as word hashes."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]], least: int, share: float):
        self.labels = [*phrases, *(label for label, _ in templates)]
        texts = words_of(pa.array([*phrases.values(), *(text for _, text in templates)]), NON_ALNUM)
        self.vocabulary, codes = np.unique(texts.hash, return_inverse=True)
        self.sequences = [codes[a:b].tolist() for a, b in zip(texts.first[:-1], texts.first[1:], strict=True)]
        self.phrases, self.least, self.share = len(phrases), least, share
        self.automaton = auto = Automaton(self.sequences)
        named = {auto.last_of[k]: k for k in range(self.phrases)}
        self.named: list[list[int]] = [[] for _ in auto.link]
        for state in sorted(range(1, len(auto.link)), key=auto.length.__getitem__):
            self.named[state] = self.named[auto.link[state]] + ([named[state]] if state in named else [])

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the templates, -1 for any other word."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def scan(self, words: list[int], begin: int) -> tuple[list[tuple[int, str]], list[dict]]:
        """Phrase places and covered template spans of a run of known words
        that begins at word ``begin`` of its text."""
        auto, places, pieces = self.automaton, [], defaultdict(list)
        steps = list(auto.statistics(words))
        for i, (state, length) in enumerate(steps):
            for k in self.named[state]:
                if length >= len(self.sequences[k]):
                    places.append((begin + i - len(self.sequences[k]) + 1, self.labels[k]))
            if length >= self.least and (i + 1 == len(steps) or steps[i + 1][1] <= length):
                for k, end in auto.ends[state].items():
                    if k >= self.phrases:
                        pieces[k].append((begin + i - length + 1, begin + i, end - length + 1, end))
        return places, [(k, *p) for k, found in pieces.items() for p in found]

    def chains(self, pieces: list[tuple]) -> list[dict]:
        """Join a template's pieces that follow each other in the text and in
        the template, and keep chains that cover enough of it."""
        out, by = [], defaultdict(list)
        for k, *piece in sorted(pieces):
            by[k].append(piece)
        for k, found in by.items():
            size, chain = len(self.sequences[k]), []
            for piece in [*found, None]:
                if chain and (piece is None or piece[2] <= chain[-1][3] or piece[0] - chain[-1][1] > size):
                    covered = sum(p[1] - p[0] + 1 for p in chain) / size
                    if covered >= self.share:
                        out.append({"label": self.labels[k], "first": chain[0][0], "last": chain[-1][1], "score": min(1.0, covered)})
                    chain = []
                if piece:
                    chain.append(piece)
        return out


def _scan(sent) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(*sent)
        for batch in slices(batches):
            words = words_of(batch.column("text"), NON_ALNUM)
            known = scanner.codes(words.hash)
            cut = np.zeros(len(known) + 1, bool)  # runs of template words; others lead nowhere
            cut[words.first] = True
            inside = known >= 0
            begins = np.flatnonzero(inside & (cut[:-1] | ~np.append(False, inside[:-1])))
            ends = np.flatnonzero(inside & (cut[1:] | ~np.append(inside[1:], False))) + 1
            runs = ends - begins >= 2
            phrases, pieces = defaultdict(list), defaultdict(list)
            begins, ends = begins[runs], ends[runs]
            texts = np.searchsorted(words.first, begins, "right") - 1
            for t, a, b in zip(texts.tolist(), begins.tolist(), ends.tolist(), strict=True):
                found, covered = scanner.scan(known[a:b].tolist(), a - int(words.first[t]))
                if found:
                    phrases[t] += found
                if covered:
                    pieces[t] += covered
            n = range(len(batch))
            spans = [scanner.chains(pieces[t]) if t in pieces else [] for t in n]
            columns = {
                "doc_id": batch.column("id"),
                "n_words": pa.array(np.diff(words.first)),
                "places": pa.array([[p for p, _ in sorted(phrases[t])] if t in phrases else [] for t in n], pa.list_(pa.int64())),
                "phrases": pa.array([sorted({x for _, x in phrases[t]}) if t in phrases else [] for t in n], pa.list_(pa.string())),
                "spans": pa.array(spans, pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))),
            }
            yield pa.record_batch(columns)

    return scan


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    least: int = 3,
    share: float = 0.8,
) -> DataFrame:
    """(doc_id, n_words, places, phrases, spans), a row for each of ``docs``.

    ``places`` has the first word of every phrase occurrence, ``phrases`` the
    labels of these phrases, ``spans`` the stretches that cover at least
    ``share`` of a template in matches of ``least`` words or more, with their
    label, first and last word and covered share. Words count from 0. Null and
    empty texts have no words; repeated rows each get a row, other columns are
    ignored. Phrases need two words or more.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id long, n_words long, places array<long>, phrases array<string>, spans {SPANS}"
    return docs.mapInArrow(_scan((phrases, templates, least, share)), schema)
