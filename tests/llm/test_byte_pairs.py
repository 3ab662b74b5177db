"""Byte-pair ids against the tiktoken library, and their way back to the text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tripmart.llm.byte_pairs import PATTERN, decode_ids, encode_texts, read_ranks

if not os.environ.get("TOKENIZER_DIR"):
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _texts() -> list[str | None]:
    """Made-up texts: random letters of several kinds, in words short and long, and odd white space."""
    pick = random.Random(5)
    letters = ["abcdefghijklmnopqrstuvwxyz ", "ab", "aAbB0 1.,'-\n\t é中文😀\0İ▁", "the and ing er"]
    made = ["".join(pick.choices(kind, k=size)) for kind in letters for size in (3, 30, 63, 64, 700) for _ in range(6)]
    return made + [None, "", " ", "a" * 5000, "  \n\n x  ", "don't we'll", "aab" * 400, "<|endoftext|>", "word " * 20_000]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    texts = _texts()
    # A repeated and a missing id, and columns with the names of the result.
    rows = [(None if k == 3 else k // 2, text, "x", -1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens long")
    coded = encode_texts(docs, RANKS, decoded=True).collect()
    expected = [np.array(library.encode_ordinary(text or ""), dtype="<u4").tobytes() for text in texts]
    assert sorted((r["doc_id"] or -1, r["ids"], r["decoded"]) for r in coded) == sorted(
        (row[0] or -1, ids, (row[1] or "").encode()) for row, ids in zip(rows, expected, strict=True)
    )
    assert all(r["n_tokens"] * 4 == len(r["ids"]) for r in coded)
    back = decode_ids(encode_texts(docs.filter("doc_id > 3"), RANKS), RANKS).collect()
    assert sorted(bytes(r["decoded"]) for r in back) == sorted((row[1] or "").encode() for row in rows if (row[0] or 0) > 3)


def test_no_documents_give_no_rows(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), RANKS, decoded=True).count() == 0
