"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import new_work_dir


def connected(links: DataFrame) -> DataFrame:
    """One row per linked id: id and group_id, the smallest id reachable from it.

    links: two columns of non-NULL ids. Every round hangs ids from the smallest one among their
    neighbours, first the larger neighbours of each id, then the smaller ones. Long chains shrink
    to stars in a few rounds, no id ever gathers its neighbours in one place, and each round is
    written to the shared folder.
    """
    spark = links.sparkSession
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct()
    before = None
    while True:
        path = new_work_dir(spark, "groups")
        now.write.parquet(path)
        now = spark.read.schema(now.schema).parquet(path)
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "to"))).first()
        if state == before:
            break
        before = state
        both = now.unionAll(now.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), "id").alias("least"))
        down = (both.where(F.col("to") > F.col("id")).join(least, "id")
                .select(F.col("to").alias("id"), F.col("least").alias("to")).distinct())
        least = down.groupBy("id").agg(F.min("to").alias("least"))
        now = (down.join(least, "id").where(F.col("to") != F.col("least")).select(F.col("to").alias("id"), F.col("least").alias("to"))
               .unionAll(least.select("id", F.col("least").alias("to"))).distinct())
    return now.unionAll(now.select("to", "to")).distinct().select("id", F.col("to").alias("group_id"))
