"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: the share of the output that it should fill, over
the share of the input that it fills. Each document draws its own number of copies from a
Poisson distribution with that mean, by inverting the distribution at a number hashed
from the document and a seed. So every document is decided alone, the same seed gives the
same mixture, and no source has to be gathered, ordered or counted off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import stored

#: A mean above this is drawn as a sum of equal smaller means, whose tables stay short.
MAX_MEAN = 64.0
#: The table of rates is broadcast when it has at most this many sources (some 20 MB).
MAX_BROADCAST_SOURCES = 10_000


def _distribution(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... up to where doubles reach 1."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        total = F.least(state["sum"] + p, F.lit(1.0))
        return F.struct(p.alias("p"), total.alias("sum"), F.concat(state["all"], F.array(total)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["all"])


def source_rates(
    docs: DataFrame, weights: dict[str, float] | None, temperature: float, size: float, source: str
) -> DataFrame:
    """``source, n_docs, rate``: mean copies of a document of each source.

    With ``weights``, sources without one have rate 0. Without, a source's weight is its
    number of documents to the power ``temperature``: 1 keeps the mixture, 0 levels it.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("n_docs"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n_docs", F.lit(temperature)))
    else:
        given = F.coalesce(*[F.when(F.col("source") == k, F.lit(float(v))) for k, v in weights.items()], F.lit(0.0))
        weighted = counts.withColumn("weight", given)
    weighted = stored(weighted, "sources")
    totals = weighted.agg(F.sum("n_docs").alias("n"), F.sum("weight").alias("w")).first()
    total = float(totals["n"] or 0) * size / (totals["w"] or 1.0)
    return weighted.select("source", "n_docs", (F.col("weight") * total / F.col("n_docs")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``docs`` with each row repeated 0 or more times, in random order, and ``copy`` from 1.

    The output has about ``size`` times as many rows as the input, divided among sources
    by ``weights`` (see ``source_rates``). Rows without a source are a source of their own.
    Rows without an id or text are drawn like others; rows that repeat both draw the same
    number. An empty table gives an empty result. A column named ``copy`` is replaced.
    """
    rates = source_rates(docs, weights, temperature, size, source)
    draws = F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1)).cast("int")
    tables = stored(
        rates.select(F.col("source").alias("_source"), draws.alias("_draws"), _distribution(F.col("rate") / draws).alias("_table")),
        "rates",
    )
    if tables.count() <= MAX_BROADCAST_SOURCES:
        tables = F.broadcast(tables)
    names = [c for c in docs.columns if c != "copy"]

    def draw(total: Column, k: Column) -> Column:
        at = F.shiftrightunsigned(F.xxhash64("_hash", k), 11) / F.lit(float(2**53))
        return total + F.size(F.filter("_table", lambda p: p <= at))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), draw)
    rows = docs.select(
        F.col(source).alias("_of"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("_hash"),
        F.struct(*names).alias("_row"),  # so that no column of the rows can clash with those above
    )
    drawn = (
        rows.join(tables, F.col("_of").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .filter("_copies > 0")
        .select("_row", "_hash", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    )
    order = F.xxhash64("_hash", F.lit("order"), "copy")
    shuffled = drawn.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
    return shuffled.select(*[F.col("_row").getField(name).alias(name) for name in names], "copy")
