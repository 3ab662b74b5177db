"""Plain Python versions of the text operators, for small inputs."""

from __future__ import annotations

import re
import string
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k : k + size]) for k in range(len(words) - size + 1))


def similar(x: frozenset, y: frozenset, percent: int) -> bool:
    return bool(x) and bool(y) and 100 * len(x & y) >= percent * len(x | y)


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """``(number of shingles, smallest id reachable)`` of each text."""
    sets = {k: shingles(t, size) for k, t in texts.items()}
    root = {k: k for k in texts}
    for a in sets:
        for b in sets:
            if a < b and root[a] != root[b] and similar(sets[a], sets[b], percent):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in texts}


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def repeated_lines(texts: dict[int, str | None], percent: int) -> dict[int, list[int]]:
    """Per text the numbers of lines that equal or match an earlier line."""
    earlier: list[frozenset] = []
    equal: set[str] = set()
    found: dict[int, list[int]] = {}
    for key in sorted(texts):
        for number, line in enumerate((texts[key] or "").split("\n")):
            own = frozenset(WORD.findall(line.lower()))
            if own:
                repeats = line in equal or any(similar(own, other, percent) for other in earlier)
                found.setdefault(key, []).extend([number] * repeats)
                earlier.append(own)
                equal.add(line)
    return found
