"""Finding license texts in documents by winnowed fingerprints and banded alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from importlib import resources
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstar.llm.common import documents

# Notices and grants that mark a text as licensed, in the wording of the licenses.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "MIT notice": "Released under the MIT License",
    "MIT grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software',
    "BSD grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "ISC grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0",
}

WORDS = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Letters in lower case, digits and bytes beyond ASCII stay; all else becomes a space.
PLAIN = bytes(c if WORDS.fullmatch(bytes([c])) else 32 for c in range(256)).lower()
# Words a fingerprint covers and fingerprints a window has. Where four fifths of a template's words
# stand in order, one run of them is at least four words long, in templates under SHORT words at least two.
LONG_RUNS, SHORT_RUNS, SHORT = (3, 2), (2, 1), 20
BAND = 8
# Templates from this many words on are whole license texts: they take a wider band, and only
# places that share many of their runs are aligned.
LONG, LONG_BAND = 100, 16
MOST = np.iinfo(np.uint64).max


def license_texts() -> dict[str, str]:
    """Whole license texts by name, from the files in ``license_texts``."""
    files = resources.files("shopstar.llm") / "license_texts"
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files.iterdir() if file.name.endswith(".txt")}


def winnow(ids: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and fingerprints of the word runs that are least in some window.

    Id 0 is a word that no template has; runs with such a word are left out.
    """
    if len(ids) < gram:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = np.lib.stride_tricks.sliding_window_view(ids.astype(np.uint64), gram)
    marks = np.zeros(len(runs), np.uint64)
    for k in range(gram):
        marks = (marks ^ runs[:, k]) * np.uint64(0x9E3779B97F4A7C15)
    marks[(runs == 0).any(1)] = MOST
    at = np.flatnonzero(marks != MOST)
    if not len(at):
        return at, marks[at]
    padded = np.concatenate([marks, np.full(window - 1, MOST)]) if len(marks) < window else marks
    least = np.lib.stride_tricks.sliding_window_view(padded, window).min(1)
    # A run is kept if it is the least of any window that holds it.
    inside = [np.clip(at - k, 0, len(least) - 1) for k in range(window)]
    keep = np.logical_or.reduce([least[i] == marks[at] for i in inside])
    return at[keep], marks[at[keep]]


def align(words: np.ndarray, template: np.ndarray, diagonal: int, band: int = BAND) -> tuple[int, int, int]:
    """Longest common subsequence near a diagonal: matched words, first and last matched position in ``words``."""
    best: dict[int, tuple[int, int, int]] = {}  # by position in the text: matches, -gap, first position
    top = (0, 0, 0)
    for i, word in enumerate(template.tolist()):
        row, left = {}, (0, 0, -1)
        for j in range(max(0, i + diagonal - band), min(len(words), i + diagonal + band + 1)):
            above, corner = best.get(j, (0, 0, -1)), best.get(j - 1, (0, 0, -1))
            here = max(above, left)
            if words[j] == word:
                # Of equal matches the one that begins latest is the tightest.
                start = corner[1] if corner[0] else j
                here = max(here, (corner[0] + 1, start, j))
            row[j] = left = here
            if (here[0], here[1] - here[2]) > (top[0], top[1] - top[2]):
                top = here
        best = row
    return top


class TemplateIndex:
    """Inverted index from winnowed fingerprints to places in the templates."""

    def __init__(self, templates: Mapping[str, str]):
        split = {name: text.encode().translate(PLAIN).split() for name, text in templates.items()}
        self.ids = {w: i for i, w in enumerate(sorted({w for words in split.values() for w in words}), 1)}
        self.names = list(split)
        self.words = [np.array([self.ids[w] for w in words], np.int64) for words in split.values()]
        self.places: dict[tuple[int, int], dict[int, list[tuple[int, int]]]] = {LONG_RUNS: {}, SHORT_RUNS: {}}
        long: list[np.ndarray] = [np.zeros((0, 3), np.uint64)]
        for t, words in enumerate(self.words):
            if len(words) >= LONG:
                at, marks = winnow(words, LONG_RUNS[0], 1)
                long.append(np.stack([marks, np.full(len(at), t, np.uint64), at.astype(np.uint64)], 1))
                continue
            runs = SHORT_RUNS if len(words) < SHORT else LONG_RUNS
            # All runs of a template are kept, so whichever the text keeps is found.
            for at, mark in zip(*(x.tolist() for x in winnow(words, runs[0], 1))):
                self.places[runs].setdefault(mark, []).append((t, at))
        self.marks = {runs: np.array(sorted(places), np.uint64) for runs, places in self.places.items()}
        rows = np.concatenate(long)
        self.long_marks, self.long_template, self.long_at = rows[np.argsort(rows[:, 0], kind="stable")].T.copy()

    def long_candidates(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Long templates and the diagonals near which the text shares enough of their runs.

        With a fifth of a template's words missing, the others still form runs of
        which winnowing keeps one for every ten words; ``LONG_BAND`` added words
        may break one run each.
        """
        at, marks = winnow(words, *LONG_RUNS)
        first, end = (np.searchsorted(self.long_marks, marks, side) for side in ("left", "right"))
        shared = end - first
        if not shared.any():
            return []
        places = np.repeat(first - np.cumsum(shared) + shared, shared) + np.arange(shared.sum())
        template, diagonal = self.long_template[places].astype(np.int64), np.repeat(at, shared) - self.long_at[places].astype(np.int64)
        found = []
        for t in np.unique(template).tolist():
            on, hits = np.unique(diagonal[template == t], return_counts=True)
            sums = np.concatenate([[0], np.cumsum(hits)])
            near = sums[np.searchsorted(on, on + LONG_BAND, "right")] - sums[np.searchsorted(on, on - LONG_BAND, "left")]
            enough = np.flatnonzero(near >= max(1, len(self.words[t]) // 10 - LONG_BAND))
            taken: list[int] = []
            for i in enough[np.lexsort((-hits[enough], -near[enough]))].tolist():
                if all(abs(on[i] - d) > LONG_BAND for d in taken):
                    taken.append(int(on[i]))
            found += [(t, d) for d in taken]
        return found

    def search(self, text: str, least_coverage: float) -> list[tuple[str, float, int, int]]:
        """Template, coverage and character span of each match, in order of the text."""
        raw = text.encode()
        words = np.fromiter(map(self.ids.get, raw.translate(PLAIN).split(), repeat(0)), np.int64)
        hits = set()
        for runs, places in self.places.items():
            at, marks = winnow(words, *runs)
            known = np.isin(marks, self.marks[runs])
            hits |= {(t, p - q) for p, m in zip(at[known].tolist(), marks[known].tolist()) for t, q in places[m]}
        matches, last = set(), (None, 0)
        for t, diagonal in sorted(hits):
            # A band narrower than the template never reaches a second copy next to the first.
            band = min(BAND, len(self.words[t]) // 2)
            if last[0] == t and diagonal - last[1] <= band // 2:
                continue
            last = (t, diagonal)
            matched, first, end = align(words, self.words[t], diagonal, band)
            if matched >= least_coverage * len(self.words[t]):
                matches.add((t, -matched, end - first, first, end))
        for t, diagonal in self.long_candidates(words):
            matched, first, end = align(words, self.words[t], diagonal, LONG_BAND)
            if matched >= least_coverage * len(self.words[t]):
                matches.add((t, -matched, end - first, first, end))
        # Neighbouring diagonals may find parts of one place; the fullest and tightest match stands for it.
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for t, matched, _, first, end in sorted(matches):
            if not any(t == other and first <= until and start <= end for (other, start), (_, until) in found.items()):
                found[t, first] = (-matched, end)
        if not found:
            return []
        spans = [m.span() for m in WORDS.finditer(raw)]
        place = lambda i: len(raw[:i].decode())
        return sorted(((self.names[t], matched / len(self.words[t]), place(spans[first][0]), place(spans[end][1]))
                       for (t, first), (matched, end) in found.items()), key=lambda m: (m[2], m[0]))


def find_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """Every place where a document holds at least ``least_coverage`` of a template's words in order.

    Whole texts are searched; case, punctuation and line breaks do not matter,
    and up to ``BAND`` words may be added or missing, in whole licenses
    ``LONG_BAND``. Templates are a fixed list that each task holds: short
    notices, headers and grants, and whole license texts. A license's text
    matches its own template and the grant inside it; the grant alone matches
    only the grant. Two copies next to each other are two matches. Null and empty texts
    match nothing; repeated rows are reported each. Returns ``doc_id, template,
    coverage, start, end`` with character positions, ``end`` exclusive.
    """
    templates = {**TEMPLATES, **license_texts()} if templates is None else templates

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            found = [(i, *m) for i, text in enumerate(batch["text"].to_pylist()) if text for m in index.search(text, least_coverage)]
            row, name, coverage, start, end = zip(*found) if found else [()] * 5
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(row, pa.int64())), "template": pa.array(name, pa.string()),
                "coverage": pa.array(coverage, pa.float64()), "start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, template string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts in all documents, with coverage and span."""
    return find_licenses(documents(spark, data_dir))
