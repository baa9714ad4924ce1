"""Mixing sources to target weights with capped water-filling.

Each source gets a share of the mix in proportion to its weight, but no more than a maximum
number of epochs of its own text. What a capped source can't take is shared among the others in
proportion to their weights, until no target exceeds its cap.

A source is then repeated a whole number of times, and once more in part: its documents are put
in a seeded random order and taken from the front until the target is met, which cuts at most
one document per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import read_table, written

MAX_EPOCHS = 2
MIX_SHARE = 1.5
WEIGHTS = (5, 2, 1)
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words, as runs of anything but ASCII white space; none in NULL."""
    squeezed = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(squeezed) - F.length(F.translate(squeezed, "w", "")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """sources (source_size, weight and other columns) with each source's target.

    A source of no positive weight gets nothing. If the caps leave less than total, every
    source gets its cap. Rounds end when none is above its cap, after one for each source at
    most; the driver holds two sums, whatever the number of sources.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    level = 0.0  # words for each unit of weight
    while True:
        full = weight * level > cap
        left, free = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                 F.sum(F.when(full, 0.0).otherwise(weight))).first()
        raised = (total - (left or 0.0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(weight * level, cap).cast("double"))


def mix_sources(docs: DataFrame, weights: DataFrame, mix_size: float | None = None, *,
                max_epochs: float = MAX_EPOCHS, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per document: its id, size, source_size, target (its source's) and taken.

    weights: source and weight; sources that it lacks get nothing. mix_size: words in the mix,
    1.5 times those of docs unless given. taken: the words that the mix holds of the document,
    repeats counted, so taken / size is its number of repetitions. The same seed gives the same
    mix. A NULL source is a source; a NULL or empty text has size 0 and is never taken. Copies
    of a row are documents of their own, which may share a place in the order and then are
    taken in turn.
    """
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size"))
                    .withColumn("place", F.xxhash64(F.lit(seed), F.col("id")))
                    .withColumn("slice", F.pmod("place", F.lit(SLICES)).cast("int")), "mixing")
    slices = written(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mixing-slices")
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    known = weights.select(F.col("source").alias("_source"), "weight")
    sources = written(sizes.join(known, sizes.source.eqNullSafe(known._source), "left").drop("_source")
                      .withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))), "mixing-sources")
    if mix_size is None:
        mix_size = MIX_SHARE * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = (water_fill(sources, mix_size, max_epochs)
               .withColumn("repeats", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
               .withColumn("rest", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long"))
               .drop("weight").withColumnRenamed("source", "_source"))

    # Where each slice of the seeded order begins; only documents of the slice that holds the
    # end of the partial repetition have to be ordered among themselves.
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    begun = slices.withColumn("begins", before)
    places = (begun.join(targets, begun.source.eqNullSafe(targets._source)).drop("_source")
              .withColumn("room", F.greatest(F.lit(0), F.least("slice_size", F.col("rest") - F.col("begins"))))
              .withColumnsRenamed({"source": "_source", "slice": "_slice"}))
    placed = (sized.join(places, sized.source.eqNullSafe(places._source) & (sized.slice == places._slice))
              .drop("_source", "_slice"))
    cut = (F.col("room") > 0) & (F.col("room") < F.col("slice_size"))
    order = Window.partitionBy("source", "slice").orderBy("place", "size", "id")
    ended = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    part = F.greatest(F.lit(0), F.least("size", F.col("room") - (ended - F.col("size"))))
    columns = [F.col("id").alias(id_col), "size", "source_size", "target",
               (F.col("repeats") * F.col("size") + F.col("part")).cast("long").alias("taken")]
    whole = placed.where(~cut).withColumn("part", F.when(F.col("room") > 0, F.col("size")).otherwise(0))
    return whole.select(columns).unionAll(placed.where(cut).withColumn("part", part).select(columns))


def rotating_weights(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, source_col: str = "source") -> DataFrame:
    """The given weights dealt in turn to the sources in code point order, NULL last."""
    order = Window.orderBy(F.col(source_col).asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    return (docs.groupBy(source_col).agg(F.lit(0)).select(
        F.col(source_col).alias("source"),
        F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double").alias("weight")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, rotating_weights(docs))
