"""Exact grouped medians and quantiles that never hold a whole group in one task.

An exact median needs the values at ranks ``floor((n+1)/2)`` and ``ceil((n+1)/2)`` of a
group. Collecting or sorting a group that holds a third of the catalog in one task does not
scale, so the ranks are found in two passes:

1. One grouped aggregate computes the requested per-group measures together with the count
   and a narrow bracket ``[lo, hi]`` around the middle from ``percentile_approx`` (rank
   error at most ``n / accuracy``, so the bracket is widened by a few such errors).
2. A second grouped aggregate counts, in one pass, the values below ``lo`` and the
   occurrences of each distinct value inside the bracket. Only the bracket's distinct
   values (about ``n / accuracy`` of them) are ranked per group with a window, and the two
   middle ranks are read off the running counts.

Equal values of a group are combined first, and the join that brings the bracket to a group's
values deals them to several parts, so no step gathers a hot group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.skew import spread_join

DEFAULT_ACCURACY = 10_000
# How many approximation errors the bracket is widened by on each side.
BRACKET_ERRORS = 4


def _on(left: DataFrame, right: DataFrame, keys: list[str]) -> list[Column]:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def grouped_with_median(df: DataFrame, keys: list[str], value: str, median_col: str,
                        aggregates: list[Column],
                        accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``keys`` plus ``aggregates`` per group, plus the exact median of non-NULL ``value``
    as ``median_col`` (NULL for a group without values; the mean of the two middle values
    for an even count)."""
    eps = BRACKET_ERRORS / accuracy
    v = F.col(value)
    first = (df.groupBy(*keys)
             .agg(*aggregates,
                  F.count(v).alias("_n"),
                  F.percentile_approx(v, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)],
                                      accuracy).alias("_bracket")))
    bounds = first.select(*[F.col(k) for k in keys], "_n",
                          F.col("_bracket")[0].alias("_lo"), F.col("_bracket")[1].alias("_hi"))

    values = (df.filter(v.isNotNull()).groupBy(*keys, v.alias("_v"))
              .agg(F.count(F.lit(1)).alias("_copies")))
    tagged = spread_join(values, bounds, keys, by=["_v"])
    # One aggregate: values below the bracket collapse into one NULL-valued row per group,
    # values inside it into one row per distinct value; values above it are not needed.
    counted = (tagged.filter(F.col("_v") <= F.col("_hi"))
               .withColumn("_in", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")))
               .groupBy(*keys, "_in")
               .agg(F.sum("_copies").alias("_c"), F.first("_n").alias("_n")))
    group = Window.partitionBy(*keys)
    running = F.sum(F.when(F.col("_in").isNotNull(), F.col("_c")).otherwise(0)).over(
        group.orderBy(F.col("_in").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    below = F.sum(F.when(F.col("_in").isNull(), F.col("_c")).otherwise(0)).over(group)
    ranked = (counted.withColumn("_last", below + running)
              .withColumn("_first", F.col("_last") - F.col("_c") + 1)
              .filter(F.col("_in").isNotNull())
              .withColumnRenamed("_in", "_v"))
    low_rank = F.floor((F.col("_n") + 1) / 2)
    high_rank = F.ceil((F.col("_n") + 1) / 2)

    def at(rank: Column) -> Column:
        return F.min(F.when((F.col("_first") <= rank) & (rank <= F.col("_last")), F.col("_v")))

    medians = (ranked.groupBy(*keys)
               .agg(((at(low_rank) + at(high_rank)) / 2).alias(median_col)))
    result = first.drop("_bracket")
    missed = F.raise_error(F.lit("the bracket around a median missed it; raise the accuracy"))
    median = F.when(F.col("_n") > 0, F.coalesce(medians[median_col], missed.cast("double")))
    return (result.join(medians, _on(result, medians, keys), "left")
            .select(*[result[k] for k in keys],
                    *[c for c in result.columns if c not in [*keys, "_n"]], median.alias(median_col)))


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                      accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``keys`` of each group with non-NULL ``value``, the number of values as ``n``, and a
    column for each name in ``quantiles``: the exact quantile at its probability.

    A quantile between two ranks is interpolated. All of them come from the same two passes:
    brackets around each quantile, then a count of every distinct value inside the brackets and
    of each gap between them as a whole. Groups of up to ``accuracy`` values are one bracket.
    """
    eps = BRACKET_ERRORS / accuracy
    present, v = df.filter(F.col(value).isNotNull()), F.col("_v")

    def around(side: float) -> Column:
        at = [min(1.0, max(0.0, p + side * eps)) for p in quantiles.values()]
        return F.percentile_approx(value, at, accuracy)

    small = F.count(F.lit(1)) <= accuracy
    brackets = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(small, F.array(F.min(value))).otherwise(around(-1)).alias("_lows"),
        F.when(small, F.array(F.max(value))).otherwise(around(1)).alias("_highs"))
    values = present.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_copies"))
    begun = F.size(F.filter("_lows", lambda low: low <= v))
    ended = F.size(F.filter("_highs", lambda high: high < v))
    # A gap's values all lie between those of two brackets, so its least one gives its place.
    counted = (spread_join(values, brackets, keys, by=["_v"])
               .withColumn("_in", F.when(begun > ended, v)).withColumn("_gap", F.when(begun == ended, ended))
               .groupBy(*keys, "_in", "_gap")
               .agg(F.sum("_copies").alias("_copies"), F.min("_v").alias("_v"), F.first("n").alias("n")))
    order = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_last", F.sum("_copies").over(order))

    def quantile(p: float) -> Column:
        place = (F.col("n") - 1) * F.lit(float(p))  # counted from 0

        def at(rank: Column) -> Column:
            return F.min(F.when((F.col("_last") - F.col("_copies") <= rank) & (rank < F.col("_last")), F.col("_in")))

        low, high = at(F.floor(place)), at(F.ceil(place))
        found = low + (high - low) * F.max(place - F.floor(place))
        return F.coalesce(found, F.raise_error(F.lit("the bracket around a quantile missed it; raise the accuracy")).cast("double"))

    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *(quantile(p).alias(name) for name, p in quantiles.items()))
