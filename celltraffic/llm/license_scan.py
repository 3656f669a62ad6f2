"""Find licences in documents: Dice coefficient of word bigrams between passages and licence templates.

Templates are full texts and headers (the files in ``licences/``) and the one-line notices below. A passage
is any run of words, wherever lines break and whatever surrounds it. A passage of ``n`` bigrams that shares
``c`` with a template of ``m`` reaches a coefficient ``d`` if ``c - n * d / 2 >= m * d / 2``. So each shared
bigram adds to a running sum and each word costs a little, and one pass finds where passages can end. Only
there all beginnings are compared, with each bigram counted as often as the template has it.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import chunks, hash_words, mix, text_bytes
from .work import id_and_text

MIN_DICE = 0.8

# Common one-line notices and the licences that they name.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

# Letters and digits form words; line breaks stay, everything else parts words.
_PLAIN = np.array([c if 48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c >= 128 or c == 10 else 32
                   for c in range(256)], np.uint8)


def _bigrams(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])


class Passage(NamedTuple):
    """A run of bigrams that is like a template."""

    shared: int
    score: float
    licence: str
    first: int
    last: int


class Templates:
    """Licence texts as bags of word bigrams."""

    def __init__(self, texts: list[tuple[str, str]], min_dice: float = MIN_DICE):
        self.min_dice = min_dice
        bags = []
        for _, text in texts:
            data = _PLAIN[np.frombuffer(text.encode(), np.uint8)]
            bags.append(np.unique(_bigrams(hash_words(data, np.array([0, len(data)])).hashes), return_counts=True))
        self.names = [name for name, _ in texts]
        self.sizes = [int(counts.sum()) for _, counts in bags]
        self.known = np.unique(np.concatenate([bigrams for bigrams, _ in bags]))
        self.counts = np.zeros((len(bags), len(self.known)), np.int64)
        for row, (bigrams, counts) in zip(self.counts, bags, strict=True):
            row[np.searchsorted(self.known, bigrams)] = counts
        # 2 * min(n, m) / (n + m) bounds the coefficient, and so the length of a passage.
        self.longest = [int(size * (2 - min_dice) / min_dice + 1e-9) for size in self.sizes]

    def passages(self, k: int, places: np.ndarray, codes: np.ndarray) -> list[Passage]:
        """The passages most like template ``k``, none over another, among known bigrams and their places."""
        counts, size, cost = self.counts[k], self.sizes[k], self.min_dice / 2
        mine = counts[codes] > 0
        places, codes = places[mine], codes[mine]
        nth = np.arange(len(places))
        gained = nth + 1 - cost * (places + 1) - np.minimum.accumulate(nth - cost * places)
        # The margin covers rounding; the coefficient itself decides below.
        ends = np.flatnonzero(gained >= cost * size - 0.01)
        if not len(ends):
            return []
        begins = np.searchsorted(places, places - self.longest[k] + 1)
        found = []
        new = np.ones(len(ends), bool)
        new[1:] = begins[ends[1:]] > ends[:-1]
        for group in np.split(ends, np.flatnonzero(new)[1:]):
            base, is_end = int(begins[group[0]]), set(group.tolist())
            shared, seen = np.zeros(int(group[-1]) - base + 1, np.int64), defaultdict(list)
            for i in range(base, int(group[-1]) + 1):
                code = int(codes[i])
                before, times = seen[code], int(counts[code])
                begin = int(begins[i])
                # Passages that already hold the bigram as often as the template gain nothing.
                free = max(begin, before[-times] + 1) if len(before) >= times else begin
                before.append(i)
                shared[max(free - base, 0):i - base + 1] += 1
                if i in is_end:
                    lo = max(begin - base, 0)
                    dice = 2 * shared[lo:i - base + 1] / (places[i] - places[base + lo:i + 1] + 1 + size)
                    j = int(dice.argmax())
                    if dice[j] >= self.min_dice:
                        found.append(Passage(int(shared[lo + j]), float(dice[j]), self.names[k],
                                             int(places[base + lo + j]), int(places[i])))
        return _apart(sorted(found, key=lambda p: (-p.score, -p.shared)))


def _apart(passages: list[Passage]) -> list[Passage]:
    """Passages in order of preference, without those that have a word in common with an earlier one."""
    firsts, lasts, kept = [], [], []
    for p in passages:
        i = bisect(firsts, p.first)
        if (i == 0 or lasts[i - 1] + 1 < p.first) and (i == len(firsts) or p.last + 1 < firsts[i]):
            firsts.insert(i, p.first)
            lasts.insert(i, p.last)
            kept.append(p)
    return kept


def standard_templates() -> list[tuple[str, str]]:
    """The templates that come with this package."""
    return NOTICES + [(f.stem, f.read_text()) for f in sorted((Path(__file__).parent / "licences").rglob("*.txt"))]


def scan(data: np.ndarray, bounds: np.ndarray, templates: Templates) -> Iterator[tuple[int, str, float, int, int]]:
    """``(text, licence, score, first line, last line)`` of all matches in texts; lines count from 0.

    Where passages overlap, the one that shares most with its template counts; what lies around it is
    searched again.
    """
    start, end = int(bounds[0]), int(bounds[-1])
    plain, edges = _PLAIN[data[start:end]], bounds - start
    hashes, offsets, starts = hash_words(plain, edges)
    if len(hashes) < 2:
        return
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(offsets))
    pairs = _bigrams(hashes)
    spot = np.minimum(np.searchsorted(templates.known, pairs), len(templates.known) - 1)
    at = np.flatnonzero((templates.known[spot] == pairs) & (doc[1:] == doc[:-1]))
    # A gap that no passage can bridge parts documents, and texts on both sides of a match.
    gap = int(2 * len(pairs) / templates.min_dice) + max(templates.longest) + 1
    taken, found = np.zeros(len(pairs), bool), []
    while len(at):
        part = np.cumsum(np.diff(doc[at] + np.cumsum(taken)[at], prepend=doc[at[0]]) > 0)
        places = at + part * gap
        near = []
        for k in range(len(templates.names)):
            for p in templates.passages(k, places, spot[at]):
                shift = int(part[np.searchsorted(places, p.first)]) * gap
                near.append(p._replace(first=p.first - shift, last=p.last - shift))
        new = _apart(sorted(near, key=lambda p: (-p.shared, -p.score, p.licence)))
        for p in new:
            taken[max(p.first - 1, 0):p.last + 2] = True
        found += new
        at = at[np.isin(doc[at], [doc[p.first] for p in new]) & ~taken[at]]
    breaks = np.flatnonzero(plain == 10)
    for p in sorted(found, key=lambda p: p.first):
        i = int(doc[p.first])
        first, last, top = np.searchsorted(breaks, [starts[p.first], starts[p.last + 1], edges[i]])
        yield i, p.licence, p.score, int(first - top), int(last - top)


def _scan(templates: Templates):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())]))
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for lo, hi in chunks(bounds):
                found = [[] for _ in range(hi - lo)]
                for i, *rest in scan(data, bounds[lo:hi + 1], templates):
                    found[i].append(dict(zip(("licence", "score", "first_line", "last_line"), rest, strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(found, match)], ["doc_id", "matches"])
    return run


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id, matches`` for each row: every licence in the whole text, with score and lines.

    Null and empty texts have no matches. Null ids and repeated rows are treated like any other row;
    other columns are not read. An empty table gives an empty result.
    """
    known = Templates(standard_templates() if templates is None else templates, min_dice)
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scan(known), (
        f"doc_id {kind}, matches array<struct<licence: string, score: double, first_line: int, last_line: int>>"))
