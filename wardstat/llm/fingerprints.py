"""Document fingerprints by consistent weighted sampling, in Spark expressions only.

Every word of a text weighs as often as it occurs.  For each of ``samples``
independent draws, a word gets a value from gamma-distributed numbers that
depend on the word and the draw alone; the word with the least value is the
sample.  Two texts draw the same sample with a probability equal to the
generalised Jaccard similarity of their weighted words (sum of the smaller over
sum of the larger weights), so the share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLES = 64
# Draws computed side by side; more of them make the generated code too long to be compiled.
TOGETHER = 8
# Size of the tables of gamma-distributed numbers; small enough to stay in a core's cache.
ENTRIES = 1 << 12
DIGITS = 4


def _gamma_tables(spark: SparkSession) -> tuple[Column, Column]:
    """A table of draws from Gamma(2, 1) and one of logarithms of such draws.

    Scalar subqueries: they are computed once and then read like constants.
    """

    def uniform(i: Column, seed: int) -> Column:
        return (F.pmod(F.xxhash64(i, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)

    def table(make) -> Column:
        return spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(ENTRIES)), make)).scalar()

    draw = lambda i, seed: -F.log(uniform(i, seed) * uniform(i, seed + 1))
    return table(lambda i: draw(i, 1)), table(lambda i: F.log(draw(i, 3)))


def _value(draw: int, rates: Column, levels: Column) -> Column:
    """Logarithm of a word's value in one draw of a ``batch``, from its hash ``word`` and log weight ``weight``.

    Equal values mean the same word at the same quantised weight, so the least
    value stands for the sample itself.
    """
    bits = F.xxhash64("word", "batch", F.lit(draw))
    rate = F.get(rates, bits.bitwiseAND(F.lit(ENTRIES - 1)).cast("int"))
    level = F.get(levels, F.shiftrightunsigned(bits, 16).bitwiseAND(F.lit(ENTRIES - 1)).cast("int"))
    shift = F.shiftrightunsigned(bits, 32) / float(1 << 32)
    return level - rate * (F.floor(F.col("weight") / rate + shift) - shift + 1)


def fingerprints(df: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """(``keys``, ``fingerprint``) with one row for each different value of ``keys``.

    The fingerprint has four hexadecimal digits for each sample; ``samples`` is
    a multiple of 8.  Words stand
    between single spaces or line breaks.  Equal texts have equal fingerprints;
    null counts as the empty text.  Rows that share all keys are taken as one
    text made of all their words.

    A frame already partitioned by a key is not shuffled again.
    """
    rates, levels = _gamma_tables(df.sparkSession)
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\r", "   ")
    words = df.select(*keys, F.explode(F.split(plain, " ")).alias("word")).select(*keys, F.xxhash64("word").alias("word"))
    weighted = words.groupBy(*keys, "word").agg(F.log(F.count("*")).alias("weight"))
    batches = samples // TOGETHER
    drawn = weighted.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    least = drawn.groupBy(*keys, "batch").agg(*(F.min(_value(i, rates, levels)).alias(f"s{i}") for i in range(TOGETHER)))
    digits = F.concat(*(F.right(F.lpad(F.hex(F.xxhash64(f"s{i}")), 16, "0"), F.lit(DIGITS)) for i in range(TOGETHER)))
    parts = least.select(*keys, "batch", digits.alias("part"))
    ordered = (F.max(F.when(F.col("batch") == i, F.col("part"))) for i in range(batches))
    return parts.groupBy(*keys).agg(F.concat(*ordered).alias("fingerprint"))


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints, from 0 to 1."""
    part = lambda mark, i: F.substring(mark, i * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: part(one, i) == part(other, i))
    return F.size(same) / F.lit(float(samples))
