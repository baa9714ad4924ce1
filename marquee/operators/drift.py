"""Changes in the format of the source's responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import new_work_dir
from marquee.sources.landed import usable_fetches

# JSON types by how the schema of a variant value begins; all other values are numbers.
JSON_TYPES = [("OBJECT<", "object"), ("ARRAY<", "array"), ("STRING", "string"), ("BOOLEAN", "boolean"), ("VOID", "null")]


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return F.coalesce(*(F.when(kind.startswith(start), name) for start, name in JSON_TYPES), F.lit("number"))


def body_paths(fetches: DataFrame) -> DataFrame:
    """run_date, fetch_id, path and json_type of every value in the fetches' JSON bodies.

    A path joins the keys that lead to the value by '.', with '[]' for each step into an array.
    Objects and arrays are opened one level at a time, each from the level written before, so only
    bodies that nest deeply cost more levels. An object with a repeated key gives no paths.
    """
    spark = fetches.sparkSession
    level = fetches.select("run_date", "fetch_id", F.lit("").alias("path"), F.from_json("body", "variant").alias("inner"))
    found = []
    while True:
        child = F.when(F.col("key").isNull(), F.concat("path", F.lit("[]"))).when(F.col("path") == "", F.col("key")).otherwise(
            F.concat_ws(".", "path", "key"))
        kind = _json_type(F.col("value"))
        below = level.lateralJoin(spark.tvf.variant_explode(F.col("inner").outer())).select(
            "run_date", "fetch_id", child.alias("path"), kind.alias("json_type"),
            F.when(kind.isin("object", "array"), F.col("value")).alias("inner"))
        path = new_work_dir(spark, "body-paths")
        below.write.parquet(path)
        below = spark.read.schema(below.schema).parquet(path)
        found.append(below.drop("inner"))
        level = below.where(F.col("inner").isNotNull()).drop("json_type")
        if level.isEmpty():
            return reduce(DataFrame.unionAll, found)


def payload_drift(payloads: DataFrame) -> DataFrame:
    """Per run day, each path and JSON type that its usable responses hold.

    responses counts the responses with such a value, each fetch once however often it was
    delivered, and share divides them by the day's usable responses. is_new marks a type that the
    path had on no earlier day; on the first day nothing is new.
    """
    fetches = usable_fetches(payloads)
    per_day = fetches.groupBy("run_date").agg(F.count_distinct("fetch_id").alias("all_responses"))
    seen = (body_paths(fetches.select("run_date", "fetch_id", "body")).distinct()
            .groupBy("run_date", "path", "json_type").agg(F.count(F.lit(1)).alias("responses")))
    first_seen = F.min("run_date").over(Window.partitionBy("path", "json_type"))
    first_day = per_day.agg(F.min("run_date")).scalar()
    return (seen.withColumn("is_new", (F.col("run_date") == first_seen) & (F.col("run_date") > first_day))
            .join(per_day, "run_date")
            .select("run_date", "path", "json_type", "responses", (F.col("responses") / F.col("all_responses")).alias("share"), "is_new"))
