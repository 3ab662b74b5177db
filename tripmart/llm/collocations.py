"""Phrases whose words occur together more often than their parts suggest, per language.

Counts grow from words to pairs and on to longer phrases. The frequent phrases of each
length are numbered by frequency; a phrase of one word more is then a pair of numbers, the
phrase without its last word and that word, and such pairs are counted by tiles. Only
phrases whose two shorter parts are frequent are counted, since no other can be.

Tasks know up to ``NUMBERED`` phrases of each length by their numbers. If more are
frequent, the rarer ones go by a hash instead: the counts stay complete, with more of them
to shuffle. Phrases are told apart by 64-bit hashes: among a billion words, one shares the
hash of one of a million frequent ones with a chance of about 1 in 20,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.storage import stored
from tripmart.llm.tile_counts import PairCounter
from tripmart.llm.word_hashes import mix, text_bytes, text_slices, word_hashes

#: Phrases of one length that every task knows by number.
NUMBERED = 2**20
LONGEST = 4
SCORE_UNIT = 2_000_000

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_PARTS = _ENDS_PIECE.copy()
_PARTS[[*b" \t"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of ids."""
    return mix(left.astype(np.uint64) * _FACTOR + mix(right.astype(np.uint64)))


@dataclass
class Numbers:
    """The frequent phrases of one length: their hashes in order and the number of each."""

    hashes: np.ndarray
    numbers: np.ndarray
    complete: bool

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id of each phrase, and whether it can be frequent.

        A phrase without a number has a negative id, made from its hash.
        """
        if len(self.hashes) == 0:
            return np.full(len(hashes), -1), np.full(len(hashes), not self.complete)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        other = (hashes | np.uint64(1 << 63)).view(np.int64)
        return np.where(known, self.numbers[at], other), known | (not self.complete)


class _Words:
    """The words of some texts in order: hashes with the language, and which follow each other."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self._data, offsets = text_bytes(texts)
        hashes, firsts = word_hashes(texts, _PARTS)
        text = np.repeat(np.arange(len(texts)), np.diff(firsts))
        names = langs.dictionary_encode()
        salts = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "little") for name in names.dictionary.to_pylist()]
        salt = np.array(salts, dtype=np.uint64)[np.asarray(names.indices)]
        self.langs, self._text = langs, text
        self.hashes = mix(hashes ^ salt[text]) if len(hashes) else hashes
        inside = np.concatenate([[False], ~_PARTS[self._data], [False]])
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(self._data))]
        begins[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        self._starts, self._ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        piece = np.cumsum(_ENDS_PIECE[self._data])[self._starts] if len(self._starts) else self._starts
        self.follows = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])

    def distinct(self) -> pa.RecordBatch:
        """``lang, word, hash, n``: the distinct words in lower case."""
        hashes, first, n = np.unique(self.hashes, return_index=True, return_counts=True)
        lengths = self._ends[first] - self._starts[first]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        letters = _LOWER[self._data[np.repeat(self._starts[first] - offsets[:-1], lengths) + np.arange(offsets[-1])]]
        words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(letters))
        langs = self.langs.take(pa.array(self._text[first]))
        return pa.RecordBatch.from_pydict(
            {"lang": langs, "word": words.cast(pa.string()), "hash": hashes.view(np.int64), "n": n}
        )

    def pairs(self, levels: list[Numbers]) -> tuple[np.ndarray, np.ndarray]:
        """Every phrase one word longer than the ``levels`` go that may be frequent, as a pair of ids."""
        words, may = levels[0].find(self.hashes)
        ids, longer = words, self.follows
        for size, level in enumerate(levels[1:], start=1):
            both = may[:-1] & may[1:] & longer
            ids, may = level.find(_joined(ids[:-1], words[size:]))
            may &= both
            longer = np.ones(max(len(may) - 1, 0), dtype=bool)  # both parts lie in one piece and overlap
        here = np.flatnonzero(may[:-1] & may[1:] & longer)
        return ids[here], words[here + len(levels)]


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, hash, n`` for every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_slices(batch.column("text")):
                yield _Words(part, batch.column("lang").slice(start, len(part))).distinct()
                start += len(part)

    counts = texts.mapInArrow(count, "lang string, word string, hash long, n long")
    return counts.groupBy("lang", "word").agg(F.first("hash").alias("hash"), F.sum("n").alias("n"))


def _pair_counts(texts: DataFrame, levels: list) -> DataFrame:
    """``left, right, n`` for every phrase that is one word longer than the last level and may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counter = [level.value for level in levels], PairCounter()

        def rows(counts) -> Iterator[pa.RecordBatch]:
            for left, right, n in counts:
                yield pa.RecordBatch.from_pydict({"left": left, "right": right, "n": n})

        for batch in batches:
            start = 0
            for part in text_slices(batch.column("text")):
                words = _Words(part, batch.column("lang").slice(start, len(part)))
                if len(words.hashes) > len(levels):
                    yield from rows(counter.add(*words.pairs(known)))
                start += len(part)
        yield from rows(counter.rest())

    counts = texts.mapInArrow(count, "left long, right long, n long")
    return counts.groupBy("left", "right").agg(F.sum("n").alias("n"))


def _number(frequent: DataFrame) -> Numbers:
    """Number the phrases of a column ``hash`` by falling ``n``: all, or the most frequent that ``NUMBERED`` allows."""
    step = F.floor(F.log2("n") * 8).cast("int")  # a few hundred steps at most
    sizes = sorted(((r["step"], r["count"]) for r in frequent.groupBy(step.alias("step")).count().collect()), reverse=True)
    total, lowest = 0, None
    for at, size in sizes:
        if total + size > NUMBERED:
            break
        total, lowest = total + size, at
    complete = total == sum(size for _, size in sizes)
    chosen = frequent.filter(step >= lowest) if lowest is not None else frequent.limit(0)
    table = chosen.select("hash", "n").toArrow()  # at most NUMBERED rows
    hashes, n = np.asarray(table.column("hash")).view(np.uint64), np.asarray(table.column("n"))
    numbers = np.empty(len(n), dtype=np.int64)
    numbers[np.lexsort((hashes, -n))] = np.arange(len(n))
    order = np.argsort(hashes)
    return Numbers(hashes[order], numbers[order], complete)


def _with_ids(phrases: DataFrame, level) -> DataFrame:
    """``phrases`` with the ``id`` that tasks give each by its ``hash``."""
    schema = phrases.withColumn("id", F.lit(0).cast("long")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, _ = level.value.find(np.asarray(batch.column("hash")).view(np.uint64))
            yield batch.append_column("id", pa.array(ids))

    return phrases.mapInArrow(add, schema)


def _with_hashes(pairs: DataFrame) -> DataFrame:
    schema = pairs.withColumn("hash", F.lit(0).cast("long")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _joined(np.asarray(batch.column("left")), np.asarray(batch.column("right")))
            yield batch.append_column("hash", pa.array(hashes.view(np.int64)))

    return pairs.mapInArrow(add, schema)


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of ``texts`` (``lang, text``) with ``least`` occurrences, and the number of words per language.

    The first table is ``lang, phrase, size, f``, for sizes from one word to ``LONGEST``; a phrase
    never reaches over the end of a piece. The second is ``lang, n``.
    """
    context = texts.sparkSession.sparkContext
    counts = stored(_word_counts(texts), "words")
    words = counts.filter(F.col("n") >= least)
    levels = [context.broadcast(_number(words))]
    words = stored(_with_ids(words.withColumnRenamed("word", "phrase"), levels[0]), "words")
    last, every = words, [words]
    for size in range(2, LONGEST + 1):
        pairs = stored(_with_hashes(_pair_counts(texts, levels).filter(F.col("n") >= least)), "pairs")
        levels.append(context.broadcast(_number(pairs)))
        begins = last.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("begin"))
        ends = words.select(F.col("id").alias("right"), F.col("phrase").alias("end"))
        named = pairs.join(begins, "left").join(ends, "right")
        named = named.select("lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "hash", "n")
        last = stored(_with_ids(named, levels[-1]), "phrases")
        every.append(last)
    found = None
    for size, level in enumerate(every, start=1):
        part = level.select("lang", "phrase", F.lit(size).alias("size"), F.col("n").alias("f"))
        found = part if found is None else found.unionByName(part)
    return found, counts.groupBy("lang").agg(F.sum("n").alias("n"))


def _scored(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, l, r, score`` of every phrase of two words or more, at its lowest-scoring cut."""
    words = F.split("phrase", " ")
    longer = phrases.filter(F.col("size") > 1).withColumnRenamed("f", "a")
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("begin", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "))
    cuts = cuts.withColumn("end", F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " "))
    for side, part in (("l", "begin"), ("r", "end")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("f").alias(side)), ["lang", part])
    wide = [F.col(name).cast("decimal(20,0)") for name in ("a", "l", "r")]
    score = F.call_function("div", F.lit(SCORE_UNIT).cast("decimal(10,0)") * wide[0], wide[1] + wide[2])
    best = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "size", "a", "best.l", "best.r", "best.score")


def _not_contained(scored: DataFrame, percent: int) -> DataFrame:
    """Phrases that do not owe ``percent`` of their occurrences to one longer phrase around them."""
    words = F.split("phrase", " ")
    places = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    parts = scored.filter(F.col("size") > 2).select("lang", "phrase", "size", "a", places)
    parts = parts.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = F.array_join(F.slice(words, F.col("start"), F.col("length")), " ")
    around = parts.groupBy("lang", inner.alias("phrase")).agg(F.max("a").alias("around"))
    joined = scored.join(around, ["lang", "phrase"], "left")
    share = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * percent
    return joined.filter(~F.coalesce(share, F.lit(False))).drop("around")


def collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, contained_percent: int = 80, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the strongest phrases of two to four words per language.

    Texts count in lower case (A-Z) and are split at ``[.,;:!?\\x0A-\\x0D]``, and at spaces and tabs into
    words. A phrase with ``a`` occurrences scores ``2,000,000 * a / (l + r)``, rounded down, where ``l`` and
    ``r`` are the occurrences of its parts at the cut that scores lowest (the first of several); ``n`` is the
    number of words in the language. Phrases with fewer than ``least`` occurrences do not count, nor those
    that one longer phrase contains in ``contained_percent`` of their occurrences. The ``top`` by score,
    then occurrences, then bytes stay. A null text is empty and a null language ``und``; an empty table gives
    an empty result; other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(texts, least)
    found = _not_contained(stored(_scored(phrases), "scores"), contained_percent)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First in shares, so that no task sorts all phrases of a common language.
    found = found.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for group in (["lang", "share"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
