"""Exact deduplication of texts that is safe against very large groups of copies.

Two texts are equal when they are identical after deleting every character of
``[\\x20\\x09-\\x0D]``; a null text counts as empty. Copies are combined in three steps,
each of which compares the full content beside its digest:

1. each task combines the copies among its own rows before anything is shuffled;
2. the winners of the tasks are merged in groups of digest and salt, so one text that
   fills a third of the table still spreads over many tasks;
3. the few winners of the salts are merged for the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks share a salt when their numbers agree modulo this.
SALTS = 32
_WHITE_SPACE = [" ", "\t", "\n", "\x0b", "\x0c", "\r"]
_ID_RANGE = "9223372036854775807"


def without_white_space(text: Column) -> Column:
    """The text without ``[\\x20\\x09-\\x0D]``; empty for a null text."""
    text = F.coalesce(text, F.lit(""))
    for char in _WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _rank(text: Column, key: Column) -> Column:
    """One number that orders copies: more code points first, then the smaller id.

    A row without an id ranks below every row with one.
    """
    chars = F.length(F.coalesce(text, F.lit(""))).cast("decimal(38,0)")
    order = F.coalesce(F.lit(_ID_RANGE).cast("decimal(38,0)") - key.cast("decimal(38,0)"), F.lit(-1))
    return (chars * F.lit("100000000000000000000").cast("decimal(21,0)") + order).cast("decimal(38,0)")


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: ``digest, content, best, group_size``.

    ``best`` ranks the row that stays; see ``keep_id_of``.
    """
    rows = docs.select(
        without_white_space(F.col(text)).alias("content"),
        _rank(F.col(text), F.col(key)).alias("best"),
        (F.spark_partition_id() % SALTS).alias("salt"),
    ).select(F.sha2("content", 256).alias("digest"), "content", "best", "salt")
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.max("best").alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    return salted.groupBy("digest", "content").agg(
        F.max("best").alias("best"), F.sum("group_size").alias("group_size")
    )


def keep_id_of(best: Column) -> Column:
    """The id inside a rank; null where no copy has an id."""
    order = F.pmod(best + F.lit(1), F.lit("100000000000000000000").cast("decimal(21,0)")) - F.lit(1)
    return F.when(order >= 0, (F.lit(_ID_RANGE).cast("decimal(38,0)") - order).cast("long"))


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the most code points in the original text stays, then
    the one with the smallest id. ``group_size`` counts all rows with that text. Null and
    empty texts are equal to each other. Rows without an id are copies like others, but
    stay (``kept`` true, ``keep_id`` null) only when no equal text has an id. Rows that
    repeat both id and text are one document told twice and are marked alike. An empty
    table gives an empty result; other columns are ignored, whatever their names.
    """
    winners = distinct_texts(docs, key, text).select(
        F.col("digest").alias("text_sha256"), keep_id_of(F.col("best")).alias("keep_id"), "group_size"
    )
    rows = docs.select(
        F.col(key).alias("doc_id"), F.sha2(without_white_space(F.col(text)), 256).alias("text_sha256")
    )
    return rows.join(winners, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text, all columns as they were.

    The choice is that of ``mark_copies``; a row repeated whole stays once.
    """
    winners = distinct_texts(docs, key, text).select(F.col("digest").alias("_digest"), F.col("best").alias("_best"))
    rows = docs.select(
        F.sha2(without_white_space(F.col(text)), 256).alias("_digest"),
        _rank(F.col(text), F.col(key)).alias("_best"),
        F.struct(*docs.columns).alias("_row"),  # so that no column of the rows can clash with those above
    )
    kept = rows.join(winners, ["_digest", "_best"]).dropDuplicates(["_digest", "_best"])
    return kept.select(*[F.col("_row").getField(name).alias(name) for name in docs.columns])
