"""Genres that movies combine more or less often than chance."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.session import new_work_dir

LEAST_SHARE = 0.01
NO_GENRE = ["", C.EMPTY_LIST, C.UNKNOWN]


def genre_combinations(m: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Every set of two or more genres that at least ``least_share`` of the movies with a genre have.

    Movies count for all combinations of their genres. lift compares a combination's share with
    what independent genres would give: 1 means chance, more a crowded niche, less an underserved
    one. avg_roi is over movies with a known ROI.
    """
    genres = F.array_sort(F.array_distinct(F.filter(C.split_trimmed(F.col("genres")), lambda g: ~g.isin(NO_GENRE))))
    # Written once, as the steps below read it several times.
    path = new_work_dir(m.sparkSession, "genre-sets")
    m.select(genres.alias("items"), "roi").where(F.size("items") > 0).write.parquet(path)
    movies = m.sparkSession.read.schema("items array<string>, roi double").parquet(path)
    total = movies.count()
    if not total:
        return m.sparkSession.createDataFrame(
            [], "genres string, genre_count int, movie_count long, share double, lift double, avg_roi double")
    # A slightly lower limit makes up for rounding; the exact one follows.
    frequent = FPGrowth(itemsCol="items", minSupport=least_share * (1 - 1e-9)).fit(movies).freqItemsets
    frequent = frequent.select(F.array_sort("items").alias("items"), F.col("freq").alias("movie_count"), (F.col("freq") / total).alias("share"))
    frequent = frequent.where(F.col("share") >= least_share)
    combined = frequent.where(F.size("items") > 1)

    singles = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("genre"), F.col("share").alias("genre_share"))
    chance = (combined.select("items", F.explode("items").alias("genre")).join(singles, "genre")
              .groupBy("items").agg(F.collect_list("genre_share").alias("shares"))
              .select("items", F.aggregate(F.array_sort("shares"), F.lit(1.0), lambda a, b: a * b).alias("chance")))

    # Movies with the same genres are summed up before they meet the combinations.
    sums = movies.groupBy("items").agg(F.sum("roi").alias("roi"), F.count("roi").alias("known"))
    per_set = (sums.withColumn("first", F.explode("items"))
               .join(combined.select(F.col("items").alias("combination"), F.col("items")[0].alias("first")), "first")
               .where(F.size(F.array_except("combination", "items")) == 0))
    roi = per_set.groupBy(F.col("combination").alias("items")).agg(F.try_divide(F.sum("roi"), F.sum("known")).alias("avg_roi"))
    return (combined.join(chance, "items").join(roi, "items")
            .select(F.array_join("items", C.LIST_SEPARATOR).alias("genres"), F.size("items").alias("genre_count"), "movie_count",
                    "share", (F.col("share") / F.col("chance")).alias("lift"), "avg_roi"))
