"""Movies that the catalog lists more than once under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions import similar
from marquee.functions.components import connected
from marquee.operators.clean import clean_movies, valid_rows

MAX_DAYS = 7
NO_TITLE = ["", "unknown"]


def folded_title(title: Column | str) -> Column:
    """A title in lower case with only its letters, marks and digits."""
    return F.regexp_replace(F.lower(title), r"[^\p{L}\p{M}\p{N}]", "")


def linked_listings(raw: DataFrame, max_days: int = MAX_DAYS, per_edit: int = similar.PER_EDIT) -> DataFrame:
    """Pairs of movie ids (id, other_id) whose groups are those of double listings.

    Ids with the same title and date, and neighbouring dates of one title, are linked in chains
    rather than in all pairs. Different titles meet only within a span of days and through a piece
    of text they share.
    """
    rows = (valid_rows(raw).where(F.col("id").isNotNull())
            .select("id", folded_title("title").alias("title"), C.strict_date(F.col("release_date")).alias("day"))
            .where(F.col("day").isNotNull() & ~F.col("title").isin(NO_TITLE)).distinct())
    listings = rows.groupBy("title", "day").agg(F.min("id").alias("first_id"))
    alike = rows.join(listings, ["title", "day"]).select("id", F.col("first_id").alias("other_id"))
    earlier = Window.partitionBy("title").orderBy("day")
    next_days = (listings.select(F.col("first_id").alias("id"), F.lag("first_id").over(earlier).alias("other_id"),
                                 F.date_diff("day", F.lag("day").over(earlier)).alias("days"))
                 .where(F.col("days") <= max_days).select("id", "other_id"))

    span = F.floor(F.unix_date("day") / (max_days + 1)).cast("int")
    short = (listings.withColumn("key", F.explode(similar.pieces("title", per_edit)))
             .select("key", F.explode(F.array(span - 1, span, span + 1)).alias("span"), "title", "day", "first_id"))
    long = (listings.withColumn("key", F.explode(similar.places("title", per_edit)))
            .select("key", span.alias("span"), F.col("title").alias("other_title"), F.col("day").alias("other_day"),
                    F.col("first_id").alias("other_id")))
    near = (short.join(long, ["key", "span"])
            .where((F.abs(F.date_diff("day", "other_day")) <= max_days) & (F.col("title") != F.col("other_title"))
                   & similar.are_near("title", "other_title", per_edit))
            .select(F.col("first_id").alias("id"), "other_id"))
    return alike.unionAll(next_days).unionAll(near).where(F.col("id") != F.col("other_id"))


def double_listings(raw: DataFrame, max_days: int = MAX_DAYS, per_edit: int = similar.PER_EDIT) -> DataFrame:
    """Groups of ids that seem to be one movie: group_id, id, group_size, title and release_date.

    Two ids belong together if any of their observations have release dates at most ``max_days``
    apart and nearly the same title: one edit for every ``per_edit`` characters, without regard to
    case, punctuation and spaces. Groups also hold ids linked only through others. Title and date
    are those that silver shows.
    """
    groups = connected(linked_listings(raw, max_days, per_edit))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    shown = clean_movies(raw).select("id", "title", "release_date")
    return groups.join(sizes, "group_id").join(shown, "id").select("group_id", "id", "group_size", "title", "release_date")
