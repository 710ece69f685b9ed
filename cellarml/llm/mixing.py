"""Mix the sources of a corpus to target weights by repeating documents at random.

A source that should give w of the mix's text but holds s characters is
repeated at a mean rate of w * total / s. Each document draws its own number
of copies from a Poisson distribution with that mean: a hash of the document
gives a number in [0, 1), and the inverted distribution turns it into a count.
Every document decides for itself, so nothing is ranked or counted across
machines, and a second run draws the same mix. Only DataFrame expressions run
here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.llm.frames import other_columns, stored

#: Larger means are drawn as a sum of this size of draws, as exp(-mean) would vanish.
MEAN_PER_DRAW = 16

#: Cumulative probabilities of 0, 1, 2, ... copies for the mean `per_draw`, up to the last one below 1.
CUMULATIVE = """
filter(aggregate(
  sequence(1, 120),
  named_struct('p', exp(-per_draw), 'all', array(exp(-per_draw))),
  (sum, k) -> named_struct('p', sum.p * per_draw / k, 'all', concat(sum.all, array(element_at(sum.all, -1) + sum.p * per_draw / k))),
  sum -> sum.all
), c -> c < 1)"""


def tempered_weights(docs: DataFrame, source: str, temperature: float, text: str = "text") -> DataFrame:
    """(source, size, weight): each source's characters, and a weight proportional to that size to the power ``temperature``.

    1 keeps the corpus as it is, 0 gives every source an equal part.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("size"))
    return sizes.withColumn("weight", F.when(F.col("size") > 0, F.pow("size", F.lit(temperature))).otherwise(0.0))


def repetition_rates(weights: DataFrame, total_chars: int | None = None) -> DataFrame:
    """(source, rate): mean number of copies of a source's documents for a mix of ``total_chars`` (default: as much as there is).

    ``weights`` has source, size and weight; the weights need not sum to 1.
    Sources without text get rate 0.
    """
    sums = weights.agg(F.sum("size"), F.sum("weight")).first()
    total = total_chars if total_chars is not None else (sums[0] or 0)
    rate = F.col("weight") / F.lit(float(sums[1] or 1)) * F.lit(float(total)) / F.col("size")
    return weights.select("source", F.when(F.col("size") > 0, rate).otherwise(0.0).alias("rate"))


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def mix_sources(
    docs: DataFrame, rates: DataFrame, source: str, doc_id: str = "doc_id", text: str = "text", seed: int = 0
) -> DataFrame:
    """The mixed corpus in random order: every document as often as it drew, numbered by ``copy`` from 1.

    ``rates`` has source (null matches null) and rate; documents of sources
    without a rate are left out, as the mix gives them no weight. Rows equal in
    id and text draw the same count. An input column ``copy`` is replaced.
    The order is that of a hash of id, text and copy. It does not depend on the
    partitions, over which a large source or a much repeated document spreads evenly.
    """
    draws = rates.withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / MEAN_PER_DRAW)).cast("int"))
    draws = draws.withColumn("per_draw", F.col("rate") / F.col("draws")).select(
        F.col("source").alias("_source"), "draws", F.expr(CUMULATIVE).alias("cumulative")
    )
    rows = docs.select(
        F.struct(*other_columns(docs, ["copy"])).alias("_row"),
        F.col(source).alias("_from"),
        F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed)).alias("_hash"),
    ).join(stored(draws, "mix-rates"), F.col("_from").eqNullSafe(F.col("_source")))
    one_draw = lambda k: F.size(F.filter("cumulative", lambda c: c <= _uniform(F.col("_hash"), k)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, k: n + one_draw(k))
    copied = (
        rows.withColumn("_copies", copies)
        .where("_copies > 0")
        .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"), "_hash")
        .withColumn("_order", F.xxhash64("_hash", "copy", F.lit("order")))
    )
    return copied.orderBy("_order").select("_row.*", "copy")
