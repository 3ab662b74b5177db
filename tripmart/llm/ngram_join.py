"""Which documents are nearly the same: a Jaccard join on word shingles.

Documents link when the share of distinct word shingles that they have in common reaches a
threshold; a component is every document that links lead to. The steps:

1. each document becomes its set of shingle hashes, of which only a digest and some
   min-hashes are kept. Documents with equal sets are represented by one of them;
2. representatives that share a band of min-hashes fall into one neighbourhood. There are
   so many bands that a pair just at the threshold is parted less than once in 10**9
   pairs, so a neighbourhood holds all links of its documents;
3. each neighbourhood is joined with itself through a signature tree, which compares
   the full sets. A neighbourhood too large for one task is cut into blocks, and every
   pair of blocks is joined;
4. the links are followed to components, which the represented documents share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.signature_tree import linking_forest
from tripmart.llm.storage import stored
from tripmart.llm.word_hashes import mix, shingle_sets

#: Min-hashes in a band: more make neighbourhoods smaller and ask for more bands.
BAND_ROWS = 4
#: The largest chance of parting two documents just at the threshold.
MISS_CHANCE = 1e-9
#: Shingles that a block of a neighbourhood holds at about the most.
BLOCK_SHINGLES = 2_000_000
#: Up to so many documents with neighbours (some 30 MB) are sent to the texts; beyond, texts
#: and neighbours are shuffled to each other.
BROADCAST_DOCUMENTS = 1_000_000


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands`` of every document, stored."""
    bands = band_count(percent)
    factors = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    weights = mix(np.arange(1001, 1001 + BAND_ROWS, dtype=np.uint64)) | np.uint64(1)
    names = np.arange(bands, dtype=np.uint64)

    def band_hashes(shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
        for k in range(0, len(shingles), 512):
            np.minimum(least, (shingles[k : k + 512] * factors[:, None]).min(axis=1), out=least)
        return mix((mix(least).reshape(bands, BAND_ROWS) * weights).sum(axis=1, dtype=np.uint64) + names)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, found = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                sizes.append(len(shingles))
                digests.append((shingles.sum(dtype=np.uint64), mix(shingles ^ weights[0]).sum(dtype=np.uint64)))
                found.append(band_hashes(shingles) if len(shingles) else names[:0])
            digests = np.array(digests, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            flat = np.concatenate([names[:0], *found]).view(np.int64)
            columns = [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests[:, 0]),
                pa.array(digests[:, 1]),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    return stored(docs.mapInArrow(sketch, schema), "sketches")


def _neighbourhoods(sketches: DataFrame) -> DataFrame:
    """``doc_id, place, block, blocks`` of representatives that share a band with another."""
    groups = sketches.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    first = sketches.join(groups, ["doc_id", "set_a", "set_b"], "left_semi")
    bands = first.select("doc_id", F.explode("bands").alias("band"))
    lowest = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    near = connected_components(bands.join(lowest, "band").select("doc_id", "low"), "doc_id", "low")
    placed = stored(
        first.join(near.withColumnRenamed("id", "doc_id"), "doc_id").select(
            "doc_id", "n_shingles", F.col("component").alias("place")
        ),
        "neighbourhoods",
    )
    weights = placed.groupBy("place").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return placed.join(weights, "place").select(
        "doc_id", "place", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"), "blocks"
    )


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of neighbouring rows with equal keys, also across batches."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(columns[:, start].tolist())
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def _links(docs: DataFrame, places: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: links that connect all similar documents of each neighbourhood."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), size)], pa.binary())
            names = ["doc_id", "place", "block", "blocks"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), sets], [*names, "shingles"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["place", "one", "other"]):
            ids = group.column("doc_id").to_pylist()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
            found = [(ids[a], ids[b]) for a, b in linking_forest(sets, percent)]
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    if places.count() <= BROADCAST_DOCUMENTS:
        places = F.broadcast(places)
    texts = docs.join(places, "doc_id").select("doc_id", "text", "place", "block", "blocks")
    sets = texts.mapInArrow(shingle, "doc_id long, place long, block int, blocks int, shingles binary")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = sets.filter(F.length("shingles") > 0).withColumn("with", others).select(
        "doc_id", "shingles", "place", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other")
    )
    grouped = pairs.repartition("place", "one", "other").sortWithinPartitions("place", "one", "other")
    return grouped.mapInArrow(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id``.

    Two documents link when ``100 * common >= percent * all`` of their distinct shingles of
    ``shingle_words`` words. A document with fewer words has its whole word sequence as one
    shingle; a null, empty or blank text has none and links with nothing.
    ``component_id`` is the smallest id that links lead to, the document's own included.
    Ids are integers and should be unique: rows that repeat an id each get the component
    of their own text, and rows without one only join a component that others form. An
    empty table gives an empty result; other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = _sketches(docs, shingle_words, percent)
    links = _links(docs, _neighbourhoods(sketches), shingle_words, percent)
    components = connected_components(links, "a", "b")
    groups = sketches.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    named = groups.join(components, F.col("first_id") == F.col("id"), "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component_id")
    )
    return sketches.join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without those whose component has a smaller id (``near_duplicates``).

    Rows without an id stay.
    """
    found = near_duplicates(docs, shingle_words, percent, key, text)
    later = found.filter("component_id < doc_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(later, F.col(key) == F.col("_later"), "left_anti")
