"""Small-area codes grouped by what happens there, not by where they lie."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.session import materialize


def category_mixes(counts: DataFrame) -> DataFrame:
    """(code, mix): the share of every category in a code's occurrences, categories in order of name.

    Rows without a category are left out and a negative sum counts as 0.  Codes
    without any occurrence have no mix.
    """
    sums = counts.where("category is not null").groupBy("code", "category").agg(
        F.greatest(F.sum("occurrences"), F.lit(0)).alias("total")
    ).where("total > 0")
    sums = materialize(sums)
    # Categories are a short list of names, whatever the number of rows.
    names = F.array(*(F.lit(r["category"]) for r in sums.select("category").distinct().orderBy("category").collect()))
    by_code = sums.groupBy("code").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "total"))).alias("_totals"), F.sum("total").alias("_all")
    )
    share = lambda name: F.coalesce(F.try_element_at("_totals", name), F.lit(0)) / F.col("_all")
    return by_code.select("code", F.transform(names.cast("array<string>"), share).alias("mix"))


def _distance(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _grouped(mixes: DataFrame, groups: int, attempts: int) -> DataFrame:
    """(mix, group_id) for every different mix (columns mix, codes)."""
    if mixes.count() <= groups:
        every = mixes.agg(F.sort_array(F.collect_list("mix")).alias("_all"))
        return every.select(F.posexplode("_all").alias("_at", "mix")).select("mix", (F.col("_at") + 1).alias("group_id"))
    points = mixes.withColumn("_point", array_to_vector("mix"))
    means = KMeans(k=groups, featuresCol="_point", predictionCol="_group", weightCol="codes", maxIter=100, tol=1e-6)
    # A single start can end in a poor division, so the best of several is taken.
    models = [means.setSeed(seed).fit(points) for seed in range(attempts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("mix", (F.col("_group") + 1).alias("group_id"))


def group_similar_codes(counts: DataFrame, groups: int = 8, attempts: int = 10) -> DataFrame:
    """(code, group_id, distance): codes in ``groups`` groups of similar category mixes.

    ``distance`` is the Euclidean distance from a code's mix to the mean mix of
    its group, in which every code weighs the same.  With at most ``groups``
    different mixes each is a group of its own.  The groups come from k-means over
    the different mixes, weighted by their codes: the best of ``attempts`` runs.
    """
    codes = materialize(category_mixes(counts))
    mixes = materialize(codes.groupBy("mix").agg(F.count("*").cast("double").alias("codes")))
    placed = codes.join(_grouped(mixes, groups, attempts), "mix")
    means = placed.groupBy("group_id").agg(vector_to_array(Summarizer.mean(array_to_vector("mix"))).alias("_mean"))
    return placed.join(means, "group_id").select("code", "group_id", _distance(F.col("mix"), F.col("_mean")).alias("distance"))
