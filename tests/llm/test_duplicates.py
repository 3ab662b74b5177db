"""Exact and near duplicates against brute force, on texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tripmart.llm.components import connected_components
from tripmart.llm.exact_dedup import drop_copies, mark_copies
from tripmart.llm.ngram_join import drop_near_duplicates, near_duplicates
from tripmart.llm.signature_tree import linking_forest
from tripmart.llm.source_mixing import mix_sources

SCHEMA = "doc_id long, text string, id string, place string"


def _texts() -> dict[int, str | None]:
    """Bases with near copies of growing distance, copies by white space, short and odd texts."""
    rng = random.Random(7)
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "TWO  words", "É a b", "é a b"]
    for _ in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(120)]
        texts += [" ".join(base), "\n".join(base), " ".join(base) + " "]
        for edits in (1, 1, 2, 3, 4, 8):
            copy = list(base)
            for at in rng.sample(range(120), edits):
                copy[at] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts.append(" ".join(f"long{k % 9000}" for k in range(20_000)))
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "clash", "clash") for k, t in _texts().items()], SCHEMA)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, size, percent):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, size, percent).collect()}
    assert found == brute_force.components(_texts(), size, percent)


def test_near_duplicates_of_a_neighbourhood_in_blocks(docs, monkeypatch):
    monkeypatch.setattr("tripmart.llm.ngram_join.BLOCK_SHINGLES", 300)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, 3, 90).collect()}
    assert found == {k: c for k, (_, c) in brute_force.components(_texts(), 3, 90).items()}


def test_one_document_of_each_near_group_stays(docs):
    expected = {k for k, (_, c) in brute_force.components(_texts(), 5, 80).items() if k == c}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == expected


def test_copies_equal_brute_force(docs):
    groups: dict[str, list[int]] = {}
    texts = _texts()
    for k, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(k)
    expected = set()
    for content, members in groups.items():
        keep = min(members, key=lambda k: (-len(texts[k] or ""), k))
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected |= {(k, keep, len(members), k == keep, digest) for k in members}
    assert {tuple(r) for r in mark_copies(docs).collect()} == expected
    twice = docs.unionByName(docs)
    assert sorted(r["doc_id"] for r in drop_copies(twice).collect()) == sorted({keep for _, keep, *_ in expected})


def test_signature_tree_connects_what_brute_force_links():
    rng = np.random.default_rng(3)
    base = rng.integers(1, 2**63, 200, dtype=np.uint64)
    sets = [np.unique(np.r_[base[k % 40 :], rng.integers(1, 2**63, k % 13, dtype=np.uint64)]) for k in range(150)]
    root = list(range(len(sets)))
    for a, b in linking_forest(sets, 85):
        assert brute_force.similar(frozenset(sets[a].tolist()), frozenset(sets[b].tolist()), 85)
        root = [root[a] if r == root[b] else r for r in root]
    for a in range(len(sets)):
        for b in range(a):
            if brute_force.similar(frozenset(sets[a].tolist()), frozenset(sets[b].tolist()), 85):
                assert root[a] == root[b]


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 140)] + [(7, 5), (5, 6), (6, 7), (3, 3), (None, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 140)} | {5: 5, 6: 5, 7: 5}
    assert {r["id"]: r["component"] for r in found} == expected
    assert len(found) == len(expected)


def test_columns_named_like_the_working_columns_stay(spark):
    rows = [(1, "one text", "a", 1.5, "x", "y"), (2, "one  text", "b", 2.5, "x", "y"), (3, None, None, None, None, None)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, _digest string, _best double, _row string, source string")
    assert sorted(map(tuple, drop_copies(docs).collect())) == [rows[1], rows[2]]
    clashing = docs.withColumnsRenamed({"_digest": "_table", "_best": "_hash", "source": "_source"}).withColumn("source", F.col("_row"))
    mixed = mix_sources(clashing, size=20.0)
    assert mixed.columns == [*clashing.columns, "copy"]
    assert {tuple(r)[:-1] for r in mixed.collect()} == {(*row, row[4]) for row in rows}
