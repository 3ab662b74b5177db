"""Packing documents into sequences of fixed length by patterns of document lengths.

Only the histogram of lengths decides the packing, and it has at most ``capacity`` bars
however many documents there are:

1. patterns of one to three lengths that fill a sequence exactly are listed;
2. non-negative least squares finds how often to repeat each so that together they use up
   the histogram; the repeats are rounded down;
3. the lengths that are left are packed by best fit, longest first, all sequences with the
   same room at once. Where best fit alone needs fewer sequences for all lengths, as it
   can for a few hundred documents, its plan is taken.

Each document then takes the place that its length and its number among documents of
that length give it. No document is compared with another, and no group of equal
lengths has to meet in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.encoding import text_encoder
from tripmart.llm.storage import stored
from tripmart.llm.word_hashes import text_slices

#: For each length, so many patterns of three lengths are tried.
TRIPLES_PER_LENGTH = 8
_STEPS = 300
_PIECES = "doc_id {key}, piece int, start long, length long, ids_crc32 long, part int, number long"


def fill_patterns(histogram: np.ndarray) -> np.ndarray:
    """Patterns of one to three present lengths that add up to the capacity, zero-padded."""
    capacity = len(histogram) - 1
    found = {(capacity, 0, 0)} if histogram[capacity] else set()
    for long in np.flatnonzero(histogram[:capacity])[::-1].tolist():
        if long == 0:
            continue
        rest = capacity - long
        if rest <= long and histogram[rest]:
            found.add((long, rest, 0))
        second = np.arange((rest + 1) // 2, min(long, rest - 1) + 1)
        if len(second):
            common = np.minimum(histogram[second], histogram[rest - second])
            best = np.argsort(-common, kind="stable")[:TRIPLES_PER_LENGTH]
            found |= {(long, int(second[k]), int(rest - second[k])) for k in best if common[k]}
    return np.array(sorted(found, reverse=True), dtype=np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats whose lengths add up to the histogram.

    Multiplicative steps keep every repeat non-negative and never raise the error.
    """
    bars = histogram.astype(float)
    bars[0] = 0

    def back(values: np.ndarray) -> np.ndarray:
        return values[patterns].sum(axis=1)

    repeats = np.full(len(patterns), 1.0)
    target = back(bars)
    for _ in range(_STEPS):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(bars))
        used[0] = 0
        repeats *= target / np.maximum(back(used), 1e-12)
    return repeats


def best_fit(left: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Best fit, longest first, over whole bars: ``[(length, times), ...], repeats``."""
    capacity = len(left) - 1
    rooms: dict[int, list[tuple[tuple, int]]] = {}
    present = np.zeros(capacity + 1, dtype=bool)

    def put(room: int, content: tuple, times: int) -> None:
        if times:
            rooms.setdefault(room, []).append((content, times))
            present[room] = True

    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            fits = int(np.argmax(present[length:])) + length
            if present[fits]:
                content, times = rooms[fits].pop()
                present[fits] = bool(rooms[fits])
            else:
                fits, content, times = capacity, (), todo
            each = min(fits // length, todo)
            used = min(times, todo // each)
            put(fits - each * length, (content, length, each), used)
            if content or fits < capacity:
                put(fits, content, times - used)
            todo -= used * each
    packed = []
    for found in rooms.values():
        for content, times in found:
            lengths = []
            while content:
                content, length, each = content
                lengths.append((length, each))
            packed.append((lengths[::-1], times))
    return packed


@dataclass(frozen=True)
class Places:
    """Where the documents of each length go, as ranges of their numbers."""

    keys: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << 44) + number
        at = np.searchsorted(self.keys, key, side="right") - 1
        return self.first_sequence[at] + key - self.keys[at], self.offset[at]


def pattern_plan(histogram: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Patterns repeated as least squares says, and best fit for the rest."""
    left = histogram.copy()
    plan: list[tuple[list[tuple[int, int]], int]] = []
    patterns = fill_patterns(left)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left) + 1e-6).astype(np.int64)
        for pattern, times in zip(patterns.tolist(), repeats.tolist(), strict=True):
            own = [length for length in pattern if length]
            times = min([times, *(left[length] // own.count(length) for length in own)])
            if times > 0:
                for length in own:
                    left[length] -= times
                plan.append(([(length, 1) for length in own], int(times)))
    return plan + best_fit(left)


def plan_places(histogram: np.ndarray) -> Places:
    """Place every length of the histogram; bar ``k`` counts documents of length ``k``."""
    bars = histogram.astype(np.int64).copy()
    bars[0] = 0
    plan = min(pattern_plan(bars), best_fit(bars), key=lambda packed: sum(times for _, times in packed))
    ranges, taken, sequence = [], np.zeros(len(histogram), dtype=np.int64), 0
    for lengths, times in plan:
        offset = 0
        for length, each in lengths:
            for _ in range(each):
                ranges.append(((length << 44) + int(taken[length]), sequence, offset))
                taken[length] += times
                offset += length
        sequence += times
    table = np.array(sorted(ranges), dtype=np.int64).reshape(-1, 3)
    return Places(table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy())


def encoded_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool, key: str, text: str
) -> DataFrame:
    """The token ids of each document in pieces of at most ``capacity``, stored.

    ``number`` counts the pieces of equal length within one stored part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                ids, offsets = encoder.encode(texts)
                rows, out = [], []
                for k, (begin, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    own = np.append(ids[begin:stop], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        data = own[start : start + capacity]
                        raw = data.tobytes()
                        rows.append(row + k)
                        out.append((piece, start, len(data), zlib.crc32(raw), part, int(seen[len(data)]), raw))
                        seen[len(data)] += 1
                row += len(texts)
                piece, start, length, crc, parts, number, raw = zip(*out, strict=True)
                columns = [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                    pa.array(parts, pa.int32()),
                    pa.array(number, pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]
                if with_ids:
                    columns, names = [*columns, pa.array(raw, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    schema = _PIECES.format(key=rows.schema["doc_id"].dataType.simpleString()) + ", ids binary" * with_ids
    return stored(rows.mapInArrow(encode, schema), "pieces")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    with_ids: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each document is its token ids and ``end_id``. Only documents longer than ``capacity``
    are cut. Pieces in a sequence follow each other without gaps from offset 0. A null or
    empty text is one piece with the end id alone; rows without an id or with a repeated
    one are packed each by itself; an empty table gives an empty result; other columns
    are ignored, whatever their names. ``with_ids`` adds the ids themselves as
    little-endian unsigned 32-bit numbers.
    """
    pieces = encoded_pieces(docs, tokenizer_path, capacity, end_id, with_ids, key, text)
    counts = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        histogram[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(plan_places(histogram))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(firsts, ["part", "length"]).withColumn("number", F.col("number") + F.col("first"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.of(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            columns = [*(batch.column(n) for n in names), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(*names).schema)
    return numbered.select(*names, "number").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id, ids, pieces``, from pieces placed with ids.

    ``ids`` joins the ids of the pieces in order; ``pieces`` tells which document and piece
    stands at which offset. A sequence has at most as many pieces as tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda out, p: F.concat(out, p["ids"]))
    return (
        placed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", joined.alias("ids"), F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))
    )
