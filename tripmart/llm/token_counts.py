"""Token counts of texts through a stored cache, so that no text is encoded twice.

The cache is a Parquet folder of ``tokenizer, digest, n_tokens``. A text is known by the
digest of its content (a null text by that of an empty one) and a tokenizer by the
digest of its file, so an update of either never meets a stale count. A run encodes the
distinct texts that the cache lacks, appends their counts and then reads all counts from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripmart.llm.encoding import text_encoder
from tripmart.llm.word_hashes import text_slices

_CACHE = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def _cached(docs: DataFrame, cache_path: str, version: str) -> DataFrame:
    spark = docs.sparkSession
    try:
        cache = spark.read.schema(_CACHE).parquet(cache_path)
    except AnalysisException:  # nothing has been stored yet
        cache = spark.createDataFrame([], _CACHE)
    # Two runs at once may store a text twice, with the same count.
    return cache.filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_tokens, over_limit``.

    Whole texts are counted, without begin, end or other added tokens. A null text counts
    as empty: no bytes and no tokens. Rows without an id or with a repeated one each get
    their own row; an empty table gives an empty result; other columns are ignored,
    whatever their names. ``over_limit`` tells whether ``n_tokens`` is above ``limit``.
    """
    version = tokenizer_version(tokenizer_path)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("doc_id"), content.alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            lengths = [np.diff(encoder.encode(part)[1]) for part in text_slices(batch.column("text"))]
            counts = np.concatenate(lengths) if lengths else np.zeros(0, dtype=np.int64)
            names = pa.array([version] * len(counts), pa.string())
            yield pa.RecordBatch.from_arrays(
                [names, batch.column("digest"), pa.array(counts, pa.int64())], ["tokenizer", "digest", "n_tokens"]
            )

    # One text per digest is left before the cache is asked: copies end in the tasks that read them.
    misses = (
        rows.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(_cached(docs, cache_path, version), "digest", "left_anti")
    )
    misses.mapInArrow(encode, _CACHE).write.mode("append").parquet(cache_path)
    counted = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return counted.join(_cached(docs, cache_path, version), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
