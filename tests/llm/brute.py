"""Plain, slow versions of the corpus operators, written from their definitions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def repeated(texts: dict[int, list], width: int) -> dict[int, list[bool]]:
    """For each unit of each text, whether a window that also starts elsewhere covers it."""
    seen = Counter(tuple(u[i:i + width]) for u in texts.values() for i in range(len(u) - width + 1))
    marks = {}
    for key, units in texts.items():
        mark = [False] * len(units)
        for i in range(len(units) - width + 1):
            if seen[tuple(units[i:i + width])] > 1:
                mark[i:i + width] = [True] * width
        marks[key] = mark
    return marks


def repeated_words(docs: dict[int, str | None], width: int) -> set[tuple]:
    texts = {key: WORD.findall(text or "") for key, text in docs.items()}
    marks = repeated(texts, width)
    return {(key, len(words), sum(marks[key]), sha(" ".join(w for w, gone in zip(words, marks[key], strict=True) if not gone)))
            for key, words in texts.items()}


def repeated_bytes(docs: dict[int, str | None], width: int) -> set[tuple]:
    texts = {key: (text or "").encode() for key, text in docs.items()}
    seen = Counter(d[i:i + width] for d in texts.values() for i in range(len(d) - width + 1))
    rows = set()
    for key, data in texts.items():
        mark = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if seen[data[i:i + width]] > 1:
                mark[i:i + width] = b"\1" * width
        spans = sum(m and not before for before, m in zip(b"\0" + mark, mark, strict=False))
        rows.add((key, len(data), sum(mark), spans, sha(bytes(b for b, gone in zip(data, mark, strict=True) if not gone))))
    return rows


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    again = repeated({0: words}, 5)[0]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            sum(again))


def near_copies(docs: dict[int, str | None], width: int, percent: int) -> set[tuple]:
    sets = {}
    for key, text in docs.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    least = {key: key for key in docs}

    def find(key: int) -> int:
        while least[key] != key:
            key = least[key]
        return key

    holders: dict[tuple, list[int]] = {}
    for key, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(key)
    for a, own in sets.items():
        shared = Counter(b for shingle in own for b in holders[shingle] if b > a)
        for b, both in shared.items():
            if 100 * both >= percent * (len(own) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                least[high] = low
    return {(key, len(own), find(key)) for key, own in sets.items()}
