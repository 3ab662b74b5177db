"""Token counts, files and packing against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tripmart.llm.encoding import TextEncoder, tokenizer_file
from tripmart.llm.key_index import PerfectHash
from tripmart.llm.packing import best_fit, pack_documents, packed_sequences, plan_places
from tripmart.llm.token_counts import count_tokens
from tripmart.llm.token_files import Shard, read_token_files, write_token_files

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

#: Made up for the tests: white space of every kind, special strings, marks and accents.
TEXTS = [
    None, "", " ", "  a  b   c\n\n d \n e\t f  g  \n", "it's we'll 'tis  they're\r\n", "a... b,, c.,d .e ,f 3.5 a.b",
    "<|endoftext|> x <|endoftext|>y <s> </s> <unk>", "ÀÉ Σ ΑΣ á ́b", "\x01\x02 a", "日本 語 123", " x y ",
    "The same words and the Same words, again.", ",a", " \x1c a \x85 b", "word " * 9000,
]


def _library(name):
    if name.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, digest string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_pieces_give_the_ids_of_whole_texts(name):
    ids, offsets = TextEncoder(tokenizer_file(name)).encode(pa.array(TEXTS))
    encode = _library(name)
    for k, text in enumerate(TEXTS):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == encode(text or "")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_random_strings_have_the_ids_of_the_library(name):
    pick = random.Random(4)
    parts = ["a", "the", "İ", "I", "ß", "é", "e\u0301", "7", "▁", " ", " ", "  ", "\n", "\t", "\xa0", ",", ".", "...", "'s", "-", "中", "😀"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(30_000)]
    ids, offsets = TextEncoder(tokenizer_file(name)).encode(pa.array(texts))
    encode = _library(name)
    assert [t for k, t in enumerate(texts) if ids[offsets[k] : offsets[k + 1]].tolist() != encode(t)] == []


def test_counts_come_from_the_cache_once_stored(spark, docs, tmp_path):
    path, cache = tokenizer_file("piece_bpe_32k.model"), f"file://{tmp_path}/cache"
    encode = _library("piece_bpe_32k.model")
    expected = {(k, len((t or "").encode()), len(encode(t or "")), len(encode(t or "")) > 4096) for k, t in enumerate(TEXTS)}
    for _ in range(2):
        assert {tuple(r) for r in count_tokens(docs, path, cache, 4096).collect()} == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    assert count_tokens(docs.limit(0), path, cache, 4096).count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    encode, folder = _library("byte_bpe_50k.json"), f"file://{tmp_path}/shards"
    rows = docs.unionByName(docs.filter("doc_id = 11")).unionByName(docs.filter("doc_id = 3").selectExpr("cast(null as long) doc_id", "text", "digest"))
    manifest = write_token_files(rows, tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    found = [tuple(r) for r in read_token_files(spark, manifest).collect()]
    start, expected = 0, []
    for key in [None, *range(12), 11, *range(12, len(TEXTS))]:
        ids = np.array([*encode(TEXTS[3 if key is None else key] or ""), 2], dtype="<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(found, key=lambda r: r[1]) == expected
    shards = [Shard.open(r["path"]) for r in manifest.collect()]
    read = [ids for shard in shards if (ids := shard.tokens(5)) is not None]
    assert [ids.tolist() for ids in read] == [[*encode(TEXTS[5]), 2]]
    assert all(shard.tokens(10**9) is None for shard in shards)


def test_packing_is_gapless_and_tight(docs):
    encode = _library("word_bpe_49k.json")
    placed = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=64, with_ids=True)
    sequences = packed_sequences(placed).collect()
    ids = {k: [*encode(t or ""), 1] for k, t in enumerate(TEXTS)}
    pieces = {}
    for row in sequences:
        content = np.frombuffer(row["ids"], dtype="<u4").tolist()
        assert len(content) <= 64
        at = 0
        for p in row["pieces"]:
            assert p["offset"] == at
            pieces[p["doc_id"], p["piece"]] = content[at : at + p["length"]]
            at += p["length"]
        assert at == len(content)
    assert pieces == {(k, n): own[64 * n : 64 * n + 64] for k, own in ids.items() for n in range(-(-len(own) // 64))}
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 64) + 1


@pytest.mark.parametrize("scale", [1, 10_000])
def test_plan_uses_few_sequences_at_any_scale(scale):
    histogram = np.random.default_rng(1).integers(0, 4, 513) * scale
    length = np.repeat(np.arange(1, 513), histogram[1:] // scale)
    number = np.concatenate([np.arange(n // scale) * scale for n in histogram[1:]])
    sequence, offset = plan_places(histogram).of(length, number)
    assert ((offset + length) <= 512).all()
    # No two documents longer than half a sequence share one.
    least = max(-(-int((np.arange(513) * histogram).sum()) // 512), int(histogram[257:].sum()))
    assert sequence.max() < min(1.01 * least, sum(times for _, times in best_fit(histogram)))


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(2).integers(0, 2**63, 5000, dtype=np.uint64)
    assert sorted(PerfectHash.of(keys).slots(keys).tolist()) == list(range(5000))
    assert len(PerfectHash.of(keys[:0]).slots(keys[:0])) == 0
