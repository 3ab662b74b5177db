"""Byte-pair encoding and decoding by a table of ranks, in DuckDB queries inside each task.

A text is split by a pattern, and each part that is not a token itself starts as one row
per byte. A recursive query joins neighbouring rows with the merge table, the pairs of
tokens whose bytes together make a token, and contracts the pair of lowest rank in each
part, the leftmost if several, until no pair is left. Decoding joins ids with their bytes
and puts these together in order.

Each worker keeps the ids of the parts it has met, so that a repeated part is merged once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.encoding import TextEncoder
from tripmart.llm.word_hashes import text_slices

#: Splits texts as the public byte-level vocabularies do: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts merged by one query, and the bytes from which a part is a long one.
PARTS_AT_ONCE = 10_000
LONG_PART = 64
#: Ids decoded by one query.
IDS_AT_ONCE = 1_000_000

# Every part contracts one pair a round. ``next`` is the place of the row after, ``following`` its token.
_MERGE_SHORT = """
WITH RECURSIVE steps(round, part, place, token, next, following) AS (
    SELECT 0, part, place, token, place + 1, following FROM bytes
    UNION ALL (
    WITH lowest AS (
        SELECT min((id::BIGINT << 32) + place) AS pair
        FROM steps JOIN merges ON token = first AND following = second GROUP BY part
    ), chosen AS (
        SELECT part, place, (pair >> 32)::INT AS id, next FROM steps JOIN lowest ON place = (pair & 4294967295)::INT
    ), joined AS (
        SELECT c.*, s.next AS after, s.following FROM steps s JOIN chosen c ON s.place = c.next
    )
    SELECT round + 1, s.part, s.place, CASE WHEN s.place = j.place THEN id ELSE token END,
        CASE WHEN s.place = j.place THEN after ELSE s.next END,
        CASE WHEN s.place = j.place THEN j.following WHEN s.next = j.place THEN id ELSE s.following END
    FROM steps s JOIN joined j ON s.part = j.part WHERE s.place <> j.next)
)
SELECT part, token FROM steps JOIN (SELECT part, max(round) AS round FROM steps GROUP BY part) USING (part, round)
ORDER BY place
"""

# A long part contracts many pairs a round: each that has the lowest rank as far around it as the
# longest token reaches, which no merge from outside can pass. Of pairs with equal ranks every other
# one of a run goes, unless a merge with the new token may come before the rest (``early``).
_MERGE_LONG = """
WITH RECURSIVE steps(round, part, place, token) AS (
    SELECT 0, part, place, token FROM bytes
    UNION ALL (
    WITH pairs AS (
        SELECT s.*, id, early FROM (
            SELECT *, lead(token) OVER (PARTITION BY part ORDER BY place) AS following FROM steps
        ) s LEFT JOIN merges ON token = first AND following = second
    ), near AS (
        SELECT *, row_number() OVER w AS number, id IS DISTINCT FROM lag(id) OVER w AS begins,
            coalesce(min(id) OVER (w ROWS BETWEEN $reach PRECEDING AND 1 PRECEDING), 2147483647) AS before,
            coalesce(min(id) OVER (w ROWS BETWEEN 1 FOLLOWING AND $reach FOLLOWING), 2147483647) AS after
        FROM pairs WINDOW w AS (PARTITION BY part ORDER BY place)
    ), runs AS (
        SELECT *, max(CASE WHEN begins THEN number * 2 + (id <= before AND id <= after)::INT END) OVER (
            PARTITION BY part ORDER BY place) AS run
        FROM near
    ), marked AS (
        SELECT *, coalesce(id <= before AND id <= after AND CASE WHEN early THEN id < before
            ELSE run % 2 = 1 AND (number - run // 2) % 2 = 0 END, false) AS joined
        FROM runs
    )
    SELECT round + 1, part, place, CASE WHEN joined THEN id ELSE token END
    FROM (SELECT *, lag(joined, 1, false) OVER w AS taken, bool_or(joined) OVER (PARTITION BY part) AS any_joined
          FROM marked WINDOW w AS (PARTITION BY part ORDER BY place))
    WHERE any_joined AND NOT taken)
)
SELECT part, token FROM steps JOIN (SELECT part, max(round) AS round FROM steps GROUP BY part) USING (part, round)
ORDER BY place
"""

_DECODE = """
SELECT text, array_to_string(list(letters ORDER BY place), '') AS letters
FROM ids JOIN tokens USING (id) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: lines of a token in base 64, a space and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class BytePairs(TextEncoder):
    """Encodes texts and decodes ids by one rank file."""

    def __init__(self, path: str):
        self._ranks = read_ranks(path)
        self._bytes = np.array([self._ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._reach = max(map(len, self._ranks))
        self._split = regex.compile(PATTERN).findall
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._load()
        self._encode = self._encode_parts
        self._drops_space = False
        self._forget()

    def _load(self) -> None:
        ranks = self._ranks
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        first, second, rank = np.array(pairs, dtype=np.int32).reshape(-1, 3).T
        next_rank = np.full(max(ranks.values()) + 1, 2**31 - 1, dtype=np.int32)
        np.minimum.at(next_rank, first, rank)
        np.minimum.at(next_rank, second, rank)
        merges = pa.table({"first": first, "second": second, "id": rank, "early": next_rank[rank] < rank})
        # One letter of Latin-1 for each byte, since DuckDB puts texts together, not bytes.
        letters = [token.decode("latin-1") for token in ranks]
        tokens = pa.table({"id": pa.array(ranks.values(), pa.int32()), "letters": letters})
        for name, table in (("merges", merges), ("tokens", tokens)):
            self._db.register("given", table)
            self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self._db.unregister("given")

    def _merge(self, parts: list[bytes], query: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts from their bytes, and how many each part has."""
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        token = self._bytes[np.frombuffer(b"".join(parts), dtype=np.uint8)]
        following = np.append(token[1:], np.int32(-1))
        following[np.cumsum(sizes) - 1] = -1
        part = np.repeat(np.arange(len(parts), dtype=np.int32), sizes)
        place = np.arange(len(token), dtype=np.int32)
        self._db.register("bytes", pa.table({"part": part, "place": place, "token": token, "following": following}))
        found = self._db.execute(query.replace("$reach", str(self._reach))).fetchnumpy()
        self._db.unregister("bytes")
        return np.asarray(found["token"]), np.bincount(found["part"], minlength=len(parts))

    def _encode_parts(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self._split(piece) for piece in pieces]
        every = pa.array(chain.from_iterable(split), pa.large_string()).dictionary_encode()
        parts = [part.encode() for part in every.dictionary.to_pylist()]
        whole = np.fromiter((self._ranks.get(part, -1) for part in parts), dtype=np.int64, count=len(parts))
        short = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) < LONG_PART
        # The ids of all distinct parts, one group after the other, and where each part has its own.
        ids, lengths = [whole[whole >= 0]], np.ones(len(parts), dtype=np.int64)
        order = [np.flatnonzero(whole >= 0)]
        for query, some in ((_MERGE_SHORT, np.flatnonzero((whole < 0) & short)), (_MERGE_LONG, np.flatnonzero((whole < 0) & ~short))):
            for start in range(0, len(some), PARTS_AT_ONCE):
                now = some[start : start + PARTS_AT_ONCE]
                merged, lengths[now] = self._merge([parts[k] for k in now.tolist()], query)
                ids.append(merged)
                order.append(now)
        order, ids = np.concatenate(order), np.concatenate(ids)
        starts = np.empty(len(parts), dtype=np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        used = np.asarray(every.indices)
        ends = np.concatenate([[0], np.cumsum(lengths[used])])
        places = np.repeat(starts[used] - ends[:-1], lengths[used]) + np.arange(ends[-1])
        of_piece = np.cumsum([0, *map(len, split)])
        return ids[places].astype(np.uint32), np.diff(ends[of_piece])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes that the ids of each text stand for; ``ends`` are the offsets of the texts."""
        out = [b""] * (len(ends) - 1)
        text = np.repeat(np.arange(len(ends) - 1, dtype=np.int32), np.diff(ends))
        for start in range(0, len(ids), IDS_AT_ONCE):
            now = slice(start, start + IDS_AT_ONCE)
            table = pa.table({"text": text[now], "id": ids[now].astype(np.int32), "place": np.arange(len(ids[now]), dtype=np.int32)})
            self._db.register("ids", table)
            for number, letters in self._db.execute(_DECODE).fetchall():
                out[number] += letters.encode("latin-1")
            self._db.unregister("ids")
        return out


_CODECS: dict[str, BytePairs] = {}


def byte_pairs(path: str) -> BytePairs:
    """The codec of this worker for a rank file, kept from task to task."""
    if path not in _CODECS:
        _CODECS.clear()
        _CODECS[path] = BytePairs(path)
    return _CODECS[path]


def encode_texts(
    docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", decoded: bool = False
) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs``: its whole text as byte-pair ids.

    ``ids`` holds them as unsigned 32-bit little-endian numbers. With ``decoded``, a column of that
    name holds the bytes that the ids stand for. Strings of special tokens are ordinary text. A null
    text counts as empty and has no ids; rows without an id or with a repeated one each have their
    own row; an empty table gives an empty result; other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pairs(ranks_path)
        for batch in batches:
            start = 0
            for some in text_slices(batch.column("text")):
                ids, ends = codec.encode(some)
                packed = [part.astype("<u4").tobytes() for part in np.split(ids, ends[1:-1])]
                columns = {
                    "doc_id": batch.column("doc_id").slice(start, len(some)),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids": pa.array(packed, pa.binary()),
                }
                if decoded:
                    columns["decoded"] = pa.array(codec.decode(ids, ends), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
                start += len(some)

    key_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key_type}, n_tokens long, ids binary" + (", decoded binary" if decoded else "")
    return rows.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id, decoded`` for every row: the bytes of its packed ids; null ids count as none."""
    rows = encoded.select(F.col(key).alias("doc_id"), F.coalesce(F.col(ids), F.lit(b"")).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pairs(ranks_path)
        for batch in batches:
            packed = batch.column("ids").to_pylist()
            ends = np.cumsum([0, *(len(one) // 4 for one in packed)])
            found = codec.decode(np.frombuffer(b"".join(packed), dtype="<u4"), ends)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "decoded": pa.array(found, pa.binary())})

    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, decoded binary")
