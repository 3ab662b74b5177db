"""Phrases against a plain count of every text, and pair counts by tiles."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripmart.llm import collocations as module
from tripmart.llm.collocations import collocations
from tripmart.llm.tile_counts import TILE_BITS, PairCounter


def _expected(rows, least, top, percent):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[k : k + n])) for n in range(1, 5) for k in range(len(words) - n + 1))
    found, around = {}, defaultdict(int)
    for (lang, words), a in count.items():
        if len(words) > 1 and a >= least:
            parts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            score, _, (left, right) = min((2_000_000 * a // sum(p), k, p) for k, p in enumerate(parts))
            found[lang, words] = (score, a, left, right)
            for n in range(2, len(words)):
                for k in range(len(words) - n + 1):
                    around[lang, words[k : k + n]] = max(around[lang, words[k : k + n]], a)
    rows = []
    for lang in {lang for lang, _ in found}:
        own = [(-v[0], -v[1], " ".join(w).encode(), v) for (of, w), v in found.items() if of == lang and 100 * around[of, w] < percent * v[1]]
        for rank, (_, _, phrase, (score, a, left, right)) in enumerate(sorted(own)[:top], start=1):
            rows.append((lang, rank, phrase.decode(), a, left, right, total[lang], score))
    return sorted(rows)


def _texts():
    """Made-up texts of a few words with set phrases among them, and odd rows."""
    pick = random.Random(11)
    words = "the The of a new york city hall é Österreich x y z".split()
    phrases = ["new york city hall", "of the", "rise and shine", "Carpe Diem", "a a a"]
    parts = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " "]
    rows = []
    for _ in range(120):
        text = "".join(pick.choice(words + phrases) + pick.choice(parts) for _ in range(60))
        rows.append((pick.choice(["en", "de", None, "und", "EN"]), text))
    return rows + [("en", None), ("en", ""), (None, " ,.\n"), ("fr", "carpe diem"), ("fr", "x" * 100_000), ("en", "new york " * 3000)] + rows[:5]


# With few numbers, most phrases go by their hashes.
@pytest.mark.parametrize("numbered", [module.NUMBERED, 12])
def test_phrases_equal_a_plain_count(spark, monkeypatch, numbered):
    monkeypatch.setattr(module, "NUMBERED", numbered)
    rows = _texts()
    docs = spark.createDataFrame([(*row, -1, "clash") for row in rows], "lang string, text string, n int, phrase string")
    found = collocations(docs.repartition(3), least=6, top=40)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, 6, 40, 80)


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(2)
    left, right = (np.minimum(draw.zipf(1.3, 700_000) - 1, 5 << TILE_BITS) for _ in range(2))
    left[:1000] = -draw.integers(1, 50, 1000)
    counter = PairCounter()
    counts = [*counter.add(left, right), *counter.rest()]
    assert len(counts) > 1  # at least one dense tile beside the rest
    found = {(a, b): n for part in counts for a, b, n in zip(*(side.tolist() for side in part), strict=True)}
    assert found == Counter(zip(left.tolist(), right.tolist(), strict=True))
