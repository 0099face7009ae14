"""Find license notices: exact phrases, and neighbouring lines that contain most of a notice's words.

The second part is a set-similarity join between runs of lines and notice
templates; notices are often wrapped, so a run may have as many lines as the
template has words.  A run ends where a line break parts two sentences, or else
a German "mit" near some other license would pass for the MIT notice.  Template words are ordered by how many lines of the whole
corpus hold them, rarest first.  A run can only reach the containment threshold
if it holds one of a template's rarest few words (its prefix), has enough
words, and if enough template words are left after each one it lacks; only
where the lines around a prefix word pass all three are runs compared in full.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Templates = Mapping[str, Sequence[tuple[str, str]]]

# Phrase -> label, in normalised words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label -> usual wordings of the notice, each after the words that tell its license from others.
TEMPLATES = {
    "mit": [("mit", "Released under the MIT License"),
            ("granted free charge obtaining",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software")],
    "apache-2": [("apache 2", "Licensed under the Apache License, Version 2.0")],
    "bsd": [("bsd", "Released under the BSD License"),
            ("redistribution source binary forms",
             "Redistribution and use in source and binary forms, with or without modification, are permitted")],
    "isc": [("isc", "Released under the ISC License"),
            ("purpose with without fee",
             "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted")],
    "mpl-2": [("mozilla 2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0")],
    "gpl-2": [("gnu general 2", "This work is licensed under the GNU General Public License, version 2")],
    "gpl-3": [("gnu general 3", "This work is licensed under the GNU General Public License, version 3")],
    "lgpl-2.1": [("gnu lesser general 2 1", "This work is licensed under the GNU Lesser General Public License, version 2.1")],
    "lgpl-3": [("gnu lesser general 3", "This work is licensed under the GNU Lesser General Public License, version 3")],
    "agpl-3": [("gnu affero general 3", "This work is licensed under the GNU Affero General Public License, version 3")],
    "cc-by": [("cc by", "Licensed under CC BY 4.0"),
              ("creative commons attribution",
               "This work is licensed under a Creative Commons Attribution 4.0 International License")],
    "cc-by-sa": [("cc by sa", "Licensed under CC BY-SA 4.0"),
                 ("creative commons attribution sharealike",
                  "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License")],
    "cc-by-nc": [("cc by nc", "Licensed under CC BY-NC 4.0"),
                 ("creative commons attribution noncommercial",
                  "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License")],
}

# Digits, letters (lower-cased) and all non-ASCII characters belong to words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
_WORD_LINES = _WORD_BYTES[:10] + b"\n" + _WORD_BYTES[11:]


def normalised_words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def word_frequencies(docs: DataFrame, words: set[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many lines of the corpus each of ``words`` stands (a bounded set, such as all template words)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for value in batch.column(0):
                data = (value.as_py() or "").encode().translate(_WORD_LINES)
                if words.isdisjoint(data.split()):
                    continue
                for line in data.split(b"\n"):
                    for word in words.intersection(line.split()):
                        found[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(found.values(), pa.int64())],
                                         names=["word", "lines"])

    counted = docs.select(text).mapInArrow(count, "word binary, lines long").groupBy("word").agg(F.sum("lines"))
    return {bytes(word): lines for word, lines in counted.collect()}


class TemplateIndex:
    """Templates as word lists in global frequency order, with an index of their prefixes."""

    def __init__(self, templates: Templates, frequency: Mapping[bytes, int], threshold: float) -> None:
        self.templates: list[tuple[str, frozenset[bytes], list[bytes], int, int]] = []
        self.prefixes: dict[bytes, list[int]] = defaultdict(list)
        for label, texts in templates.items():
            for telling, wording in texts:
                words = normalised_words(wording)
                ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
                needed = max(1, math.ceil(threshold * len(ordered) - 1e-9))
                for word in ordered[:len(ordered) - needed + 1]:
                    self.prefixes[word].append(len(self.templates))
                self.templates.append((label, frozenset(normalised_words(telling)), ordered, needed, len(words)))
        self.rare = set(self.prefixes)

    def matches(self, lines: Sequence[list[bytes]]) -> Iterator[tuple[str, float, range]]:
        """Label, containment and lines of every run that is a notice.

        It holds a template's telling words and enough of the others, and none
        of its lines is part of a notice that tells more: "Lesser General
        Public" is not also "General Public".
        """
        found = list(self._runs_of_templates(lines))
        for telling, label, share, run in found:
            if not any(telling < more and run.start < other.stop and other.start < run.stop for more, _, _, other in found):
                yield label, share, run

    def _runs_of_templates(self, lines: Sequence[list[bytes]]) -> Iterator[tuple[frozenset[bytes], str, float, range]]:
        near: dict[int, list[int]] = defaultdict(list)
        for number, line in enumerate(lines):
            for word in self.rare.intersection(line):
                for template in self.prefixes[word]:
                    near[template].append(number)
        for template, places in near.items():
            label, telling, ordered, needed, longest = self.templates[template]
            for reach in _reaches(places, longest, len(lines)):
                around = lines[reach.start:reach.stop]
                held = set().union(*around)
                if len(held) < needed or not telling <= held or not _enough_left(ordered, held, needed):
                    continue
                shared = [held.intersection(ordered).intersection(line) for line in around]
                for run, n_words in _runs(shared, needed, longest):
                    if telling <= set().union(*shared[run.start:run.stop]):
                        yield telling, label, n_words / len(ordered), range(reach.start + run.start, reach.start + run.stop)


def _passages(text: str, data: bytes) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Numbered lines with words, parted where one line ends a sentence and the next begins with a capital letter."""
    passage: list[tuple[int, list[bytes]]] = []
    ended = False
    for number, (line, words) in enumerate(zip(text.split("\n"), map(bytes.split, data.split(b"\n")), strict=True)):
        if not words:
            continue
        if ended and next(filter(str.isalnum, line), "").isupper():
            yield passage
            passage = []
        passage.append((number, words))
        ended = line.rstrip(" \t\r\"')]*/").endswith((".", "!", "?"))
    yield passage


def _reaches(places: Sequence[int], longest: int, n_lines: int) -> list[range]:
    """The lines that runs of up to ``longest`` lines around the ascending ``places`` can touch, overlaps merged."""
    merged: list[range] = []
    for place in places:
        first, end = max(0, place - longest + 1), min(n_lines, place + longest)
        if merged and first < merged[-1].stop:
            merged[-1] = range(merged[-1].start, end)
        else:
            merged.append(range(first, end))
    return merged


def _enough_left(ordered: Sequence[bytes], held: set[bytes], needed: int) -> bool:
    spare = len(ordered) - needed
    for word in ordered:
        if word not in held:
            spare -= 1
            if spare < 0:
                return False
    return True


def _runs(shared: Sequence[set[bytes]], needed: int, longest: int) -> Iterator[tuple[range, int]]:
    """The shortest runs of up to ``longest`` lines with ``needed`` distinct words, and how many words each has.

    Lines right before and after a run that add words to it are part of it.
    """
    latest: dict[bytes, int] = {}
    for number, words in enumerate(shared):
        if not words:
            continue
        latest.update(dict.fromkeys(words, number))
        if len(latest) < needed:
            continue
        first = sorted(latest.values(), reverse=True)[needed - 1]
        if first <= number - longest:
            continue
        latest.clear()  # the next run starts after this one
        end = number + 1
        held = set().union(*shared[first:end])
        while first > 0 and not shared[first - 1] <= held:
            first -= 1
            held |= shared[first]
        while end < len(shared) and not shared[end] <= held:
            held |= shared[end]
            end += 1
        yield range(first, end), len(held)


def _phrase_places(words: list[bytes], phrases: Mapping[bytes, str]) -> list[tuple[int, str]]:
    joined = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        at = joined.find(phrase)
        while at >= 0:
            places.append((joined.count(b" ", 0, at), label))
            at = joined.find(phrase, at + 1)
    return places


def scan_licenses(docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES,
                  templates: Templates = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Add to every row what license notices its text holds.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: the places of the
    exact phrases (count, smallest and largest start, null without one);
    ``base_labels``: their labels; ``labels``: those and the labels of every
    template of which a line, or a run of neighbouring lines, holds at least
    ``threshold`` of the distinct words and all of the telling ones; ``matched_lines``: the lines that do,
    from 0; ``score``: the largest containment, 1 for a phrase.  Lines without
    words neither end a run nor count as its lines; a line break between two
    sentences ends it.  A null or empty text has
    no words and no labels.  Result columns replace columns of the same names.
    """
    exact = {b" " + b" ".join(normalised_words(p)) + b" ": label for p, label in phrases.items()}
    vocabulary = {w for texts in templates.values() for _, wording in texts for w in normalised_words(wording)}
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary, text), threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(at):
                content = value.as_py() or ""
                data = content.encode().translate(_WORD_LINES)
                words = data.split()
                places = _phrase_places(words, exact)
                best: dict[str, float] = {}
                matched: set[int] = set()
                if not index.rare.isdisjoint(words):
                    for passage in _passages(content, data):
                        for label, share, run in index.matches([line for _, line in passage]):
                            matched.update(passage[i][0] for i in run)
                            best[label] = max(share, best.get(label, 0.0))
                starts = [start for start, _ in places]
                base = sorted({label for _, label in places})
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(base), ",".join(sorted({*base, *best})), sorted(matched),
                             1.0 if places else max(best.values(), default=0.0)))
            added = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)] \
                if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *new])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()),
             pa.float64()]
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "matched_lines", "score"]
    types = ["long", "long", "long", "long", "string", "string", "array<int>", "double"]
    kept = docs.drop(*new)
    at = kept.columns.index(text)
    schema = kept.select("*", *[F.lit(None).cast(t).alias(n) for n, t in zip(new, types, strict=True)]).schema
    return kept.mapInArrow(scan, schema)
