"""Token ids in binary files with constant-time access by document id.

Documents are dealt out in ascending id order, and each task writes one shard:

* ``NAME.ids``: the ids of its documents one after another, as little-endian unsigned numbers
  and nothing else. They take two bytes each if the whole vocabulary fits, else four;
* ``NAME.npz``: the index, NumPy arrays of a minimal perfect hash of the document ids and,
  for each of its slots, a fingerprint of the id, the first token in the shard and the
  number of tokens, and the document ids in order, and the width of an id.

A file gets its name anew in each attempt of a task, and only files of attempts that
succeeded are listed in the manifest, so a lost executor leaves no half-written shard in
use. The folder may be in any store that ``pyarrow.fs`` opens by its URI.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.encoding import text_encoder
from tripmart.llm.key_index import PerfectHash
from tripmart.llm.storage import stored
from tripmart.llm.word_hashes import mix, text_slices

_MANIFEST = "shard int, path string, n_docs long, n_ids long"
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Ids read from a shard at once.
IDS_AT_ONCE = 4_000_000


def id_width(tokenizer_path: str, end_id: int) -> int:
    """Bytes that hold every id of a vocabulary, and the end id: 2 or 4."""
    if tokenizer_path.endswith(".model"):
        import sentencepiece

        highest = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path).get_piece_size() - 1
    else:
        from tokenizers import Tokenizer

        highest = max(Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True).values())
    return 2 if max(highest, end_id) < 2**16 else 4


def _hashed(doc_ids: np.ndarray, occurrence: np.ndarray | int = 0) -> np.ndarray:
    """Distinct keys for ids, also where an id occurs more than once."""
    return mix(doc_ids.astype(np.int64).view(np.uint64)) + np.asarray(occurrence).astype(np.uint64) * _STEP


def _occurrences(doc_ids: np.ndarray) -> np.ndarray:
    """0 for the first row of an id, 1 for the second and so on; equal ids are neighbours."""
    new = np.ones(len(doc_ids), dtype=bool)
    new[1:] = doc_ids[1:] != doc_ids[:-1]
    places = np.arange(len(doc_ids))
    return places - np.maximum.accumulate(np.where(new, places, 0))


@dataclass(frozen=True)
class Shard:
    """One opened shard: ``tokens(doc_id)`` reads a document's ids without a scan."""

    files: fs.FileSystem
    path: str
    hashes: PerfectHash
    fingerprints: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    doc_ids: np.ndarray
    n_null: int
    width: int

    @classmethod
    def open(cls, path: str) -> Shard:
        files, path = fs.FileSystem.from_uri(path)
        with files.open_input_file(f"{path}.npz") as file:
            x = np.load(io.BytesIO(file.read()))
        hashes = PerfectHash(x["words"], x["before"], x["sizes"])
        return cls(files, path, hashes, x["fingerprints"], x["starts"], x["lengths"], x["doc_ids"], int(x["n_null"]), int(x["width"]))

    def find(self, doc_ids: np.ndarray, occurrence: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First token and number of tokens of each document; -1 and 0 for an unknown id."""
        keys = _hashed(doc_ids, occurrence)
        if len(self.starts) == 0:
            return np.full(len(keys), -1), np.zeros(len(keys), dtype=np.int64)
        slots = self.hashes.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == (mix(keys) >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.starts[slots], -1), np.where(known, self.lengths[slots], 0)

    def tokens(self, doc_id: int) -> np.ndarray | None:
        start, length = (int(x[0]) for x in self.find(np.array([doc_id])))
        if start < 0:
            return None
        with self.files.open_input_file(f"{self.path}.ids") as file:
            return self._read(file, start, length)

    def _read(self, file: pa.NativeFile, start: int, length: int) -> np.ndarray:
        data = file.read_at(self.width * length, self.width * start)
        return np.frombuffer(data, dtype=f"<u{self.width}").astype("<u4")

    def documents(self, starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of documents that lie one after another, read in large blocks."""
        first = 0
        with self.files.open_input_file(f"{self.path}.ids") as file:
            while first < len(starts):
                begin = int(starts[first])
                last = max(int(np.searchsorted(starts + lengths, begin + IDS_AT_ONCE, side="right")), first + 1)
                block = self._read(file, begin, int(starts[last - 1] + lengths[last - 1]) - begin)
                yield from np.split(block, starts[first + 1 : last] - begin)
                first = last


def _write_shard(folder: str, encoder, end_id: int, width: int, batches: Iterator[pa.RecordBatch]) -> tuple[str, int, int]:
    files, root = fs.FileSystem.from_uri(folder)
    name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
    files.create_dir(root, recursive=True)
    doc_ids, lengths, n_null = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    with files.open_output_stream(f"{root}/{name}.ids") as out:
        for batch in batches:
            keys = batch.column("doc_id")
            n_null += keys.null_count
            doc_ids.append(keys.fill_null(np.iinfo(np.int64).min).to_numpy())
            for texts in text_slices(batch.column("text")):
                ids, offsets = encoder.encode(texts)
                lengths.append(np.diff(offsets) + 1)
                out.write(np.insert(ids, offsets[1:], end_id).astype(f"<u{width}").tobytes())
    doc_ids, lengths = np.concatenate(doc_ids), np.concatenate(lengths)
    keys = _hashed(doc_ids, _occurrences(doc_ids))
    hashes = PerfectHash.of(keys)
    slots = hashes.slots(keys)
    table = {
        "fingerprints": (mix(keys) >> np.uint64(32)).astype(np.uint32),
        "starts": np.cumsum(lengths) - lengths,
        "lengths": lengths,
    }
    by_slot = np.argsort(slots)
    index = io.BytesIO()
    np.savez(
        index,
        words=hashes.words,
        before=hashes.before,
        sizes=hashes.sizes,
        doc_ids=doc_ids,
        n_null=n_null,
        width=width,
        **{k: v[by_slot] for k, v in table.items()},
    )
    with files.open_output_stream(f"{root}/{name}.npz") as out:
        out.write(index.getvalue())
    return f"{folder}/{name}", len(doc_ids), int(lengths.sum())


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write all documents to ``folder``; return the stored manifest, one row per shard.

    ``shard, path, n_docs, n_ids``: shards are numbered in ascending id order. Ids are integers;
    rows without one come first, and an id that repeats has its rows side by side. A null
    or empty text is written as its end id alone. An empty table writes no shard. Other
    columns are ignored, whatever their names.
    """
    width = id_width(tokenizer_path, end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        path, n_docs, n_ids = _write_shard(folder, text_encoder(tokenizer_path), end_id, width, all_batches())
        row = {"shard": TaskContext.get().partitionId(), "path": path, "n_docs": n_docs, "n_ids": n_ids}
        yield pa.RecordBatch.from_pylist(
            [row], pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
        )

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, _MANIFEST), "manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """What the files hold, one row per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it in all shards. Each document is
    found through the index of its shard; ``ids_crc32`` is that of its ids as 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard.open(row["path"])
                starts, lengths = shard.find(shard.doc_ids, _occurrences(shard.doc_ids))
                crc = [zlib.crc32(ids.tobytes()) for ids in shard.documents(starts, lengths)]
                missing = np.arange(len(starts)) < shard.n_null
                columns = [
                    pa.array(shard.doc_ids, mask=missing),
                    pa.array(starts + row["base"]),
                    pa.array(lengths),
                    pa.array(crc, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per shard, so the running sum is a small job.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    spread = bases.repartition(spark.sparkContext.defaultParallelism * 4, "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
