"""Licence texts in documents, found with one suffix automaton of all templates.

The automaton holds every run of words of every template. Reading a text word by
word gives, at each place, the longest run that ends there and occurs in a
template. Long runs that follow each other in a text as they do in a template
are chained, and a chain that covers enough of a template names its licence.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.session import ship_package

#: Digits, a-z and all non-ASCII bytes stay, A-Z become lower case, the rest separates words.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Short names of licences. Each place where one stands is counted.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices by which the licences are declared, and the labels that they add.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
            "later version"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Words of a run that counts towards a chain, words that a chain may skip, and the share of a template that names it.
LONG, SKIPPED, COVERED = 3, 6, 0.8


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class State:
    longest: int
    link: int = -1
    following: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # template -> where in it the state's runs first end
    phrases: list[tuple[int, str]] = field(default_factory=list)  # (words, label) of short names that end here


class Automaton:
    """Suffix automaton of several word sequences; states are numbered, 0 is the empty run."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.labels = [label for label, _ in templates]
        texts = [words_of(t) for _, t in templates]
        names = [words_of(p) for p in phrases]
        self.sizes = [len(t) for t in texts]
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts + names for w in t))}
        self.states, last = [State(0)], 0
        for place, text in enumerate(texts + names):
            for at, word in enumerate(text):
                last = self._extend(last, self.numbers[word])
                if place < len(texts):
                    self.states[last].ends.setdefault(place, at + 1)
            last = self._extend(last, -1 - place)  # no text has this number, so no run crosses it
        for words, label in zip(names, phrases.values()):
            state = 0
            for word in words:
                state = self.states[state].following[self.numbers[word]]
            self.states[state].phrases.append((len(words), label))
        by_length = sorted(range(1, len(self.states)), key=lambda s: self.states[s].longest)
        for s in reversed(by_length):  # what a run ends, its suffixes end too
            for place, at in self.states[s].ends.items():
                ends = self.states[self.states[s].link].ends
                ends[place] = min(at, ends.get(place, at))
        for s in by_length:
            self.states[s].phrases = self.states[s].phrases + self.states[self.states[s].link].phrases

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        new, s = len(states), last
        states.append(State(states[last].longest + 1))
        while s >= 0 and word not in states[s].following:
            states[s].following[word] = new
            s = states[s].link
        if s < 0:
            states[new].link = 0
            return new
        target = states[s].following[word]
        if states[target].longest == states[s].longest + 1:
            states[new].link = target
            return new
        twin = len(states)
        states.append(State(states[s].longest + 1, states[target].link, dict(states[target].following)))
        while s >= 0 and states[s].following.get(word) == target:
            states[s].following[word] = twin
            s = states[s].link
        states[target].link = states[new].link = twin
        return new

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Short names as (start, label), and maximal template runs as (end, words, state), in text order."""
        states, named, runs = self.states, [], []
        state, size = 0, 0
        for at, word in enumerate(map(self.numbers.get, words)):
            if state == 0 and (word is None or word not in states[0].following):
                continue
            before = (at, size, state)
            while state and word not in states[state].following:
                state = states[state].link
                size = states[state].longest
            if word in states[state].following:
                state, size = states[state].following[word], size + 1
            if size <= before[1] and before[1] >= LONG:
                runs.append(before)
            named += [(at - n + 1, label) for n, label in states[state].phrases if n <= size]
        if size >= LONG:
            runs.append((len(words), size, state))
        return named, runs

    def chains(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """(label, start, end, share of the template that is covered) of each chain of runs, by template and place."""
        found: list[tuple[int, int, int, int]] = []  # (template, start, end, words covered)
        latest: dict[int, tuple[int, int, int, int]] = {}  # template -> (start, end, end in the template, words covered)
        for end, size, state in runs:
            for place, at in self.states[state].ends.items():
                start, text_end, template_end, words = latest.get(place, (0, -SKIPPED - 1, 0, 0))
                fresh = min(size, end - text_end, at - template_end)
                if end - size - text_end > SKIPPED or at - size - template_end > SKIPPED or fresh <= 0:
                    if words:
                        found.append((place, start, text_end, words))
                    start, words, fresh = end - size, 0, size
                latest[place] = (start, end, at, words + fresh)
        found += [(place, start, end, words) for place, (start, end, _, words) in latest.items()]
        return [(self.labels[place], start, end, min(1.0, words / self.sizes[place])) for place, start, end, words in sorted(found)]


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, n_words, names, spans): where licences are named and declared in each row's text.

    ``names`` are the short licence names as (label, start). ``spans`` are the stretches that
    follow a template, as (label, start, end, share of the template that they cover); a
    notice that follows several templates has a span for each. Places count words from
    0, and ``end`` is the word after the last. Null texts have no words.
    """
    ship_package(docs.sparkSession)
    automaton = Automaton(TEMPLATES, PHRASES)
    name = pa.struct([("label", pa.string()), ("start", pa.int64())])
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])
    kind = pa.struct([("n_words", pa.int64()), ("names", pa.list_(name)), ("spans", pa.list_(span))])

    @F.arrow_udf("n_words bigint, names array<struct<label: string, start: bigint>>, "
                 "spans array<struct<label: string, start: bigint, end: bigint, share: double>>")
    def licences(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = words_of(text.as_py())
            named, runs = automaton.read(words)
            out.append({"n_words": len(words), "names": [{"label": label, "start": start} for start, label in named],
                        "spans": [dict(zip(("label", "start", "end", "share"), chain)) for chain in automaton.chains(runs)]})
        return pa.array(out, kind)

    return docs.select("doc_id", licences("text").alias("found")).select("doc_id", "found.*")


def summarize(scanned: DataFrame) -> DataFrame:
    """What ``scan`` found, in one value for each question.

    ``n_base`` counts the short names, ``first_word`` and ``last_word`` are their smallest and largest
    places (null without any), ``base_labels`` their licences. ``labels`` also holds
    those whose template is covered, and ``score`` is the largest share covered.
    """
    names, spans = F.col("names"), F.col("spans")
    declared = F.filter(spans, lambda s: s["share"] >= COVERED)["label"]
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(names["start"]).alias("first_word"),
        F.array_max(names["start"]).alias("last_word"), listed(F.array_distinct(names["label"])).alias("base_labels"),
        listed(F.array_union(names["label"], declared)).alias("labels"),
        F.coalesce(F.array_max(spans["share"]), F.lit(0.0)).alias("score"))
