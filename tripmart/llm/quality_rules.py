"""Line-first cleaning: judge and remove lines, then reject texts that lose too much.

Every line with a word is tried by three kinds of rules:

* punctuation: a line in which most words carry symbols or shouting marks;
* navigation: a menu or table row, that is several short items between separators;
* boilerplate: licence, copyright, cookie and script notices.

Lines that fail are removed. A text is kept when enough of its words remain. Texts with
too few words, or that repeat themselves too much, fail before their lines are tried.
All steps are column expressions on one row, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.exact_dedup import without_white_space
from tripmart.llm.storage import settled

#: White space besides the space itself.
_OTHER_SPACE = "\t\n\x0b\x0c\r"
#: How licence and copyright notices begin, whatever their length: with a sign, a year or the name of a licence.
NOTICE_OPENINGS = (
    r"(?i)^\s*(©|copyright\W{1,3}(\(c\)|©|\d{4})|\(c\)\s*(copyright\s*)?\d{4}|all rights reserved|this work is licensed|"
    r"(licensed|released) under (the |an? )?((\S+ ){0,5}?\S*licen[cs]e\b|(mit|bsd|apache|gnu|l?gpl|mozilla|mpl|cc|creative commons)\b))"
)
#: Phrases near the start of short notices that say nothing about the subject of a page.
NOTICE_PHRASES = (
    r"(?i)^\s*.{0,40}\b(enable javascript|cookie policy|accept (all )?cookies|"
    r"privacy policy|terms of (use|service)|click here|sign up for|log ?in to)\b"
)


#: A line without any of these can't break a punctuation or navigation rule.
_SIGNS = r"[#*$%&<>|»•·]|!!|\?\?"


@dataclass(frozen=True)
class Limits:
    """Limits of the rules, as shares of words unless named otherwise."""

    min_words: int = 50
    max_repeated_percent: int = 50
    #: A line fails when more of its words than this end in symbols or doubled marks.
    max_marked_words: float = 0.5
    #: A line fails with at least this many separators, and one for every four words or fewer.
    min_separators: int = 3
    #: Phrases such as 'click here' also stand in prose; a longer line is not tried for them.
    max_notice_chars: int = 200
    #: A text is rejected when less than this share of its words remains.
    min_words_left: float = 0.5


DEFAULT_LIMITS = Limits()


def words_of(text: Column) -> Column:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a text in order; none for a null text.

    Splitting at a single character takes a sixth of the time of a pattern.
    """
    spaced = F.translate(F.coalesce(text, F.lit("")), _OTHER_SPACE, " " * len(_OTHER_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def with_repeated_window_words(rows: DataFrame, words: str, out: str) -> DataFrame:
    """Add column ``out``: how many words stand in a three-word window found twice or more.

    Each window becomes one number made of its hash and its position. Sorting the numbers
    makes equal windows neighbours, so the work is one sort of numbers however long the
    text is. A hash keeps 63 bits less those of the text's length, so two different
    windows of a text of 1000 words meet once in some 10**10 texts. The helper columns
    start with ``_`` and are dropped again.
    """

    def pair(x: Column, y: Column) -> Column:
        return F.when(y - x < F.col("_n"), F.array(x, y))

    def equal(p: Column) -> Column:
        return p[0] - p[0] % F.col("_n") == p[1] - p[1] % F.col("_n")

    def rest(array: str, first: int) -> Column:
        return F.slice(array, F.lit(first), F.greatest(F.size(array) - (first - 1), F.lit(0)))

    def mix(x: Column, y: Column) -> Column:
        return F.xxhash64(x, y)

    def number(window: Column, i: Column) -> Column:
        place = F.call_function("div", F.shiftrightunsigned(window, 1), F.col("_n")) * F.col("_n") + i
        return F.coalesce(place, F.lit(0).cast("long"))  # never null, so numbers sort as primitives

    windows = F.zip_with(F.zip_with("_hashes", rest("_hashes", 2), mix), rest("_hashes", 3), mix)
    following = F.concat(F.slice("_starts", F.lit(2), F.greatest(F.size("_starts") - 1, F.lit(0))), F.array(F.lit(2**62)))
    covered = F.aggregate(
        F.zip_with("_starts", following, lambda x, y: F.least(F.lit(3).cast("long"), y - x)),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return (
        rows.withColumn("_n", F.size(words).cast("long"))
        .withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_windows", F.slice(windows, F.lit(1), F.greatest(F.col("_n") - 2, F.lit(0)).cast("int")))
        .withColumn("_places", F.sort_array(F.transform("_windows", number)))
        .withColumn("_same", F.filter(F.array_compact(F.zip_with("_places", rest("_places", 2), pair)), equal))
        .withColumn("_starts", F.sort_array(F.array_distinct(F.transform(F.flatten("_same"), lambda x: x % F.col("_n")))))
        .withColumn(out, F.when(F.size("_starts") > 0, covered).otherwise(0))
        .drop("_n", "_hashes", "_windows", "_places", "_same", "_starts")
    )


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def line_fails(line: Column, limits: Limits = DEFAULT_LIMITS) -> Column:
    """Whether a line breaks a punctuation, navigation or boilerplate rule."""
    words = F.size(words_of(line))
    marked = F.regexp_count(line, F.lit(r"(?:[#*$%&<>|]|!!|\?\?)(?:[\x20\x09-\x0D]|$)"))
    separators = F.regexp_count(line, F.lit(r"[\x20\x09][|»>•·][\x20\x09]"))
    navigation = (separators >= limits.min_separators) & (separators * 4 >= words)
    punctuation = (marked > 0) & (marked > words * limits.max_marked_words)
    phrase = (F.length(line) <= limits.max_notice_chars) & line.rlike(NOTICE_PHRASES)
    notice = line.rlike(NOTICE_OPENINGS) | phrase
    return (line.rlike(_SIGNS) & (punctuation | navigation)) | notice


def judge_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """One row per input row with the counts of its text and the verdict.

    ``doc_id``; ``n_words``; ``word_chars`` (code points in words); ``n_symbols``
    (characters of ``[#*$%&|<>]``); ``n_dup_lines`` (lines with a word that equal an earlier
    line); ``n_repeat_words``
    (words in a three-word window found twice or more); ``base_failed``;
    ``n_words_left`` (words in lines that pass) and ``kept``. A null or empty text has no
    words and is not kept. Repeated rows are judged alike; an empty table gives an empty
    result; other columns are ignored, whatever their names.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.col(key).alias("doc_id"),
        source.alias("_text"),
        words_of(source).alias("_words"),
        F.filter(F.split(source, "\n"), _has_word).alias("_lines"),
    )
    split = split.withColumn("_left", F.filter("_lines", lambda line: ~line_fails(line, limits)))
    counted = with_repeated_window_words(split, "_words", "_repeated").select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(without_white_space(F.col("_text"))).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_repeated").cast("long").alias("n_repeat_words"),
        F.when(F.size("_left") == F.size("_lines"), F.size("_words"))
        .otherwise(F.size(words_of(F.array_join("_left", "\n"))))
        .cast("long")
        .alias("n_words_left"),
    )
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words")
    )
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", settled(~F.col("base_failed") & (F.col("n_words_left") >= limits.min_words_left * F.col("n_words")))
    )


def clean_texts(docs: DataFrame, text: str = "text", limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with failing lines removed from the text.

    All other columns stay as they are; lines without a word stay where they are.
    """
    names = docs.columns
    verdict = judge_texts(docs.select(F.struct(*names).alias("_row"), F.col(text).alias("_text")), "_row", "_text", limits)
    kept = verdict.filter("kept").select("doc_id.*")
    passing = F.filter(F.split(text, "\n"), lambda line: ~_has_word(line) | ~line_fails(line, limits))
    return kept.withColumn(text, F.array_join(passing, "\n")).select(*names)
