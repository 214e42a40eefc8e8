"""Plain Python versions of what the text operators count and link."""

from __future__ import annotations

import re
from itertools import combinations

SPACE = re.compile("[^ \t-\r]+")
ALNUM = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text: str | None, n: int) -> frozenset:
    words = SPACE.findall(ascii_lower(text or ""))
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def components(texts: dict[int, str | None], n: int) -> dict[int, int]:
    """Smallest id reachable over pairs whose shingle sets overlap by 80 % or more."""
    sets = {i: shingles(t, n) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in combinations(texts, 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= 80 * len(x | y):
            ra, rb = sorted((root(a), root(b)))
            parent[rb] = ra
    return {i: root(i) for i in texts}


def without_repeats(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, bytes]]:
    """Per text: bytes removed, runs removed and what is left."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for raw in data.values():
        for at in range(len(raw) - size + 1):
            seen[raw[at:at + size]] = seen.get(raw[at:at + size], 0) + 1
    out = {}
    for i, raw in data.items():
        gone = bytearray(len(raw))
        for at in range(len(raw) - size + 1):
            if seen[raw[at:at + size]] > 1:
                gone[at:at + size] = b"\x01" * size
        runs = len(re.findall(b"\x01+", bytes(gone)))
        out[i] = (sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g))
    return out


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated 8-word windows."""
    text = text or ""
    words = SPACE.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    many = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
    covered = {i + k for i, w in enumerate(windows) if w in many for k in range(8)}
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def phrase_counts(text: str | None, phrases: dict[str, str]) -> tuple[int, int, int | None, int | None, str]:
    words = ALNUM.findall(ascii_lower(text or ""))
    at = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(at), min((i for i, _ in at), default=None), max((i for i, _ in at), default=None),
            ",".join(sorted({label for _, label in at})))
