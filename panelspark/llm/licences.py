"""Licence scan with a generalised suffix automaton over licence texts.

The automaton knows every run of words that occurs in a template. A document's
words stream through it once; at each word it holds the longest run ending there
that some template contains. Runs of eight words or more are chained, in
template order, into the span of the template that the document covers.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame

from panelspark.llm.batches import flat_map

#: Phrases that name a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening notices of common licences, by label.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
}
#: Shortest run of words that counts as copied from a template, and how many
#: words of either text a chain may skip between two runs.
LEAST_RUN, MOST_SKIPPED = 8, 12
#: Share of a template that must be covered for its label.
LEAST_COVER = 0.5

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _SEPARATORS, bytes(range(97, 123)) + b" " * len(_SEPARATORS))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_PLAIN).split()


class SuffixAutomaton:
    """States stand for sets of word runs with the same ends in the templates."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[str, int]] = [{}]  # template -> place of the state's first end in it

    def _state(self, length: int, following: dict, link: int, ends: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(ends)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target], dict(self.ends[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes], name: str) -> None:
        last = 0
        for place, word in enumerate(words):
            target = self.next[last].get(word)
            if target is not None:
                if self.length[target] != self.length[last] + 1:
                    target = self._split(last, word, target)
                last = target
            else:
                fresh = self._state(self.length[last] + 1, {}, 0, {})
                state = last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = fresh
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][word]
                    if self.length[target] != self.length[state] + 1:
                        target = self._split(state, word, target)
                    self.link[fresh] = target
                last = fresh
            state = last
            while state > 0:
                self.ends[state].setdefault(name, place)
                state = self.link[state]

    def find(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state


class LicenceScanner:
    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        self.automaton = SuffixAutomaton()
        self.sizes = {}
        for name, text in templates.items():
            words = words_of(text)
            self.sizes[name] = len(words)
            self.automaton.add(words, name)
        for phrase in phrases:
            self.automaton.add(words_of(phrase), f"phrase {phrase}")
        named = {self.automaton.find(words_of(p)): (len(words_of(p)), label) for p, label in phrases.items()}
        #: For each state, the phrases that its runs end with.
        self.phrases: list[list[tuple[int, str]]] = []
        for state in range(len(self.automaton.next)):
            ending = []
            while state > 0:
                ending += [named[state]] if state in named else []
                state = self.automaton.link[state]
            self.phrases.append(ending)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """Phrase places (start, label), and the covered share of each template."""
        following, link, length = self.automaton.next, self.automaton.link, self.automaton.length
        places, runs = [], []
        state = size = 0
        before, start = -2, following[0]
        for at in [i for i, word in enumerate(words) if word in start]:
            word = words[at]
            if at != before + 1:
                if size >= LEAST_RUN:
                    runs.append((before, size, state))
                state = size = 0
            elif size >= LEAST_RUN and word not in following[state]:
                runs.append((before, size, state))
            while word not in following[state]:
                state = link[state]
                size = length[state]
            state = following[state][word]
            size += 1
            before = at
            for least, label in self.phrases[state]:
                if size >= least:
                    places.append((at - least + 1, label))
        if size >= LEAST_RUN:
            runs.append((before, size, state))
        return places, self._cover(runs)

    def _cover(self, runs: list[tuple[int, int, int]]) -> dict[str, float]:
        """Chain runs that follow each other in the document and in the template."""
        best: dict[str, float] = {}
        chains: dict[str, tuple[int, int, int]] = {}  # template -> last place in both, words covered
        for end, size, state in runs:
            for name, place in self.automaton.ends[state].items():
                if name not in self.sizes:
                    continue
                last, last_place, covered = chains.get(name, (-1, -1, 0))
                skipped = max(end - size - last, place - size - last_place)
                follows = covered and place > last_place and skipped <= MOST_SKIPPED
                covered = covered + min(size, place - last_place, end - last) if follows else size
                chains[name] = end, place, covered
                best[name] = max(best.get(name, 0.0), min(1.0, covered / self.sizes[name]))
        return best


@lru_cache(maxsize=1)
def scanner() -> LicenceScanner:
    return LicenceScanner(TEMPLATES, PHRASES)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Find licence phrases and copied licence text in every whole text.

    Returns one row per input row: doc_id, n_words, n_base (places of a phrase),
    first_word and last_word (their smallest and largest start, NULL without
    any), base_labels, labels (those of covered templates too; both distinct,
    sorted, comma-joined, empty without any) and score: 1 if a licence is named,
    else the largest covered share of a template. NULL counts as empty text;
    other columns are ignored.
    """
    def run(doc_id, text):
        words = words_of(text)
        places, cover = scanner().scan(words)
        base = {label for _, label in places}
        covered = {name for name, share in cover.items() if share >= LEAST_COVER}
        starts = [start for start, _ in places]
        yield (doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
               ",".join(sorted(base)), ",".join(sorted(base | covered)),
               1.0 if base else max(cover.values(), default=0.0))

    return flat_map(docs, ["doc_id", "text"],
                    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                    "labels string, score double", run)
