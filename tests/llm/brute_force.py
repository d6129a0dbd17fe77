"""Plain-Python statements of what the corpus operators return."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def kept_words(texts: dict, width: int) -> dict:
    """Removed word count and kept text of each document."""
    words = {i: SPACED.findall(t or "") for i, t in texts.items()}
    first: dict = {}
    for i in sorted(words):
        for j in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][j : j + width]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for j in range(len(own) - width + 1):
            if first[tuple(own[j : j + width])] < i:
                gone |= set(range(j, j + width))
        out[i] = len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)
    return out


def contamination(texts: dict, items: list) -> dict:
    """Words, hit words and item ids of each document."""
    windows = defaultdict(set)
    for item, text in items:
        words = ALNUM.findall((text or "").translate(LOWER))
        size = min(len(words), 10)
        for j in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[j : j + size])].add(str(item))
    out = {}
    for i, text in texts.items():
        words, hit, found = ALNUM.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[j : j + size])):
                    hit |= set(range(j, j + size))
                    found |= items_here
        out[i] = len(words), len(hit), sorted(found)
    return out


def text_counts(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines, words in repeated triples."""
    words = SPACED.findall(text or "")
    lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
    triples = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {j + k for j, t in enumerate(zip(words, words[1:], words[2:], strict=False)) if triples[t] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def similar_groups(texts: dict, width: int = 5) -> dict:
    """Shingle count and smallest linked id of each document, comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[j : j + width]) for j in range(max(len(words) - width + 1, 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 5 * min(len(sets[a]), len(sets[b])) >= 4 * max(len(sets[a]), len(sets[b])) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}
