"""Bronze to silver: validity filter, best observation per movie, typing and derived measures;
plus the compaction of the raw table and the audits that compare the two.

Both deduplications keep one row per ``id`` (NULL ids form one group) with a window
``row_number() = 1``. Spark plans that as a per-partition group limit before the shuffle and
another after it, so a movie observed millions of times is reduced to one row per input
partition before it is shuffled: a hot id costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import columns as C

_RANK = "_rank"


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows silver accepts: a non-NULL title and a raw release date that is neither NULL nor ''."""
    return raw.filter(F.col("title").isNotNull() & F.col("release_date").isNotNull()
                      & (F.col("release_date") != ""))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows silver rejects, each with its reason (the complement of :func:`valid_rows`)."""
    reason = (F.when(F.col("title").isNull(), "missing_title")
              .when(F.col("release_date").isNull() | (F.col("release_date") == ""),
                    "missing_release_date"))
    return (raw.withColumn("reject_reason", reason)
            .filter(F.col("reject_reason").isNotNull())
            .select("reject_reason", *schemas.RAW_COLUMNS))


# Final tie-breaks, so that the choice never depends on partitioning or arrival order. Rows
# that tie on these too are identical in every column the result shows.
SILVER_TIE_BREAK = [
    "budget", "revenue", "title", "release_date", "popularity", "vote_average", "vote_count",
    "original_language", "genres", "production_companies", "production_countries", "adult",
]
COMPACTION_TIE_BREAK = [
    "budget", "revenue", "title", "release_date", "runtime", "popularity", "vote_average",
    "vote_count", "status", "tagline", "overview", "original_language", "adult", "genres",
    "production_companies", "production_countries",
]


def silver_total() -> Column:
    """Silver's ranking total: unknown money counts as 0."""
    return F.coalesce(F.col("budget"), F.lit(0)) + F.coalesce(F.col("revenue"), F.lit(0))


def compaction_total() -> Column:
    """Compaction's ranking total: a NULL budget or revenue makes it NULL."""
    return F.col("budget") + F.col("revenue")


def silver_rank_key() -> list[Column]:
    """Silver's preference, largest first: total, then latest load (as text), then ties."""
    return [silver_total(), F.col("ingested_at")] + [F.col(c) for c in SILVER_TIE_BREAK]


def compaction_rank_key() -> list[Column]:
    """Compaction's preference, largest first; a NULL total ranks below every number."""
    return [compaction_total(), F.col("ingested_at")] + [F.col(c) for c in COMPACTION_TIE_BREAK]


def keep_best(df: DataFrame, key_parts: list[Column], key: str = "id") -> DataFrame:
    """One row per ``key`` value: the largest under ``key_parts`` compared in order, NULLs
    lowest. NULL keys form one group.

    ``row_number() = 1`` lets Spark insert a group limit on both sides of the shuffle.
    """
    window = Window.partitionBy(key).orderBy(*[part.desc_nulls_last() for part in key_parts])
    return (df.withColumn(_RANK, F.row_number().over(window))
            .filter(F.col(_RANK) == 1)
            .drop(_RANK))


def best_record(raw: DataFrame) -> DataFrame:
    """Silver's deduplication of already-valid rows."""
    return keep_best(raw, silver_rank_key())


def conform_types(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed release date, money defaults, list placeholders and the adult flag as text.
    ``keep`` names further columns to leave as they are."""
    return df.select(
        "id", "title",
        C.strict_date(F.col("release_date")).alias("release_date"),
        F.coalesce("budget", F.lit(0)).alias("budget"),
        F.coalesce("revenue", F.lit(0)).alias("revenue"),
        "popularity", "original_language", "ingested_at",
        F.coalesce("genres", F.lit(C.UNKNOWN)).alias("genres"),
        F.coalesce("production_companies", F.lit(C.UNKNOWN)).alias("production_companies"),
        F.coalesce("production_countries", F.lit(C.UNKNOWN)).alias("production_countries"),
        F.when(F.col("adult"), "true").otherwise("false").alias("is_adult_content"),
        "vote_average", "vote_count", *keep,
    )


def with_financials(df: DataFrame) -> DataFrame:
    """net_profit = revenue - budget; roi = net_profit / budget when budget > 0, else NULL."""
    net = F.col("revenue") - F.col("budget")
    roi = F.when(F.col("budget") > 0, F.try_divide(net.cast("double"), F.col("budget")))
    return df.withColumn("net_profit", net).withColumn("roi", roi)


def with_language_name(df: DataFrame) -> DataFrame:
    return df.withColumn("language_name", C.language_name(F.col("original_language")))


def to_silver_columns(best: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive the 17 silver columns from chosen raw rows; ``keep`` names columns to add."""
    return (best.transform(conform_types, keep)
            .transform(with_financials)
            .transform(with_language_name)
            .select(*schemas.SILVER_COLUMNS, *keep))


def clean_movies(raw: DataFrame, compacted: bool = False) -> DataFrame:
    """The silver movie table: valid rows, best observation per id, typed and derived columns.

    One shuffle (on ``id``) for the deduplication; everything else is narrow. ``compacted``
    says that ``raw`` has one row per id already: there is nothing to choose or to shuffle.
    """
    valid = valid_rows(raw)
    return to_silver_columns(valid if compacted else best_record(valid))


def compact_bronze(raw: DataFrame) -> DataFrame:
    """One raw row per id by compaction's preference, all 18 columns unchanged, no filter.

    Idempotent, and compacting batches then their union equals compacting once.
    """
    return keep_best(raw, compaction_rank_key()).select(*schemas.RAW_COLUMNS)


def dedup_disagreements(raw: DataFrame) -> DataFrame:
    """Movies where silver's and compaction's choices differ, or silver keeps no row.

    Both choices are window group limits partitioned by id, and the join of their results
    reuses that partitioning, so no third shuffle is needed.
    """
    with_id = raw.filter(F.col("id").isNotNull())
    silver = (best_record(valid_rows(with_id))
              .select("id",
                      F.col("ingested_at").alias("silver_ingested_at"),
                      F.col("budget").alias("_s_budget"),
                      F.col("revenue").alias("_s_revenue"),
                      silver_total().alias("silver_total")))
    compact = (keep_best(with_id, compaction_rank_key())
               .select("id",
                       F.col("ingested_at").alias("compact_ingested_at"),
                       F.col("budget").alias("_c_budget"),
                       F.col("revenue").alias("_c_revenue"),
                       compaction_total().alias("compact_total")))
    joined = compact.join(silver, "id", "left")
    same = (F.col("silver_ingested_at").eqNullSafe(F.col("compact_ingested_at"))
            & F.col("_s_budget").eqNullSafe(F.col("_c_budget"))
            & F.col("_s_revenue").eqNullSafe(F.col("_c_revenue")))
    return (joined.filter(F.col("silver_ingested_at").isNull() | ~same)
            .select("id", "silver_ingested_at", "compact_ingested_at",
                    "silver_total", "compact_total"))


# Reference SQL (DuckDB dialect) over the raw table registered as ``movies_raw``. The tests
# compare the operators above with these statements.

def _order_sql(total: str, tie_break: list[str]) -> str:
    parts = [total, "ingested_at"] + tie_break
    return ", ".join(f"{part} DESC NULLS LAST" for part in parts)


SILVER_COLUMNS_SQL = f"""id, title,
       CASE WHEN regexp_matches(release_date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
            THEN TRY_CAST(release_date AS DATE) END AS release_date,
       coalesce(budget, 0) AS budget,
       coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0) - coalesce(budget, 0) AS net_profit,
       CASE WHEN coalesce(budget, 0) > 0
            THEN (coalesce(revenue, 0) - coalesce(budget, 0)) / coalesce(budget, 0) END AS roi,
       popularity, original_language, ingested_at,
       coalesce(genres, 'Unknown') AS genres,
       coalesce(production_companies, 'Unknown') AS production_companies,
       coalesce(production_countries, 'Unknown') AS production_countries,
       CASE WHEN adult THEN 'true' ELSE 'false' END AS is_adult_content,
       vote_average, vote_count,
       {C.language_name_sql("original_language")} AS language_name"""

SILVER_SQL = f"""
SELECT {SILVER_COLUMNS_SQL}
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY {_order_sql("coalesce(budget, 0) + coalesce(revenue, 0)", SILVER_TIE_BREAK)}
    ) AS rn
    FROM movies_raw
    WHERE title IS NOT NULL AND release_date IS NOT NULL AND release_date <> ''
) WHERE rn = 1
"""

def compacted_sql(source: str = "movies_raw") -> str:
    """Compaction of the raw rows in ``source`` (a table, view or CTE name)."""
    return f"""
SELECT {", ".join(schemas.RAW_COLUMNS)} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY {_order_sql("budget + revenue", COMPACTION_TIE_BREAK)}
    ) AS rn
    FROM {source}
) WHERE rn = 1
"""


COMPACTED_SQL = compacted_sql()


def over_silver(select: str) -> str:
    """A statement that reads the silver table as ``silver``."""
    return f"WITH silver AS ({SILVER_SQL})\n{select}"


REJECTED_ROWS_SQL = f"""
SELECT CASE WHEN title IS NULL THEN 'missing_title' ELSE 'missing_release_date' END
           AS reject_reason,
       {", ".join(schemas.RAW_COLUMNS)}
FROM movies_raw
WHERE title IS NULL OR release_date IS NULL OR release_date = ''
"""

DEDUP_DISAGREEMENTS_SQL = f"""
WITH s AS (
    SELECT id, ingested_at, budget, revenue FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY {_order_sql("coalesce(budget, 0) + coalesce(revenue, 0)", SILVER_TIE_BREAK)}
        ) AS rn
        FROM movies_raw
        WHERE id IS NOT NULL AND title IS NOT NULL AND release_date IS NOT NULL
          AND release_date <> ''
    ) WHERE rn = 1
), c AS (
    SELECT id, ingested_at, budget, revenue FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY {_order_sql("budget + revenue", COMPACTION_TIE_BREAK)}
        ) AS rn
        FROM movies_raw WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.id,
       s.ingested_at AS silver_ingested_at,
       c.ingested_at AS compact_ingested_at,
       CASE WHEN s.id IS NOT NULL
            THEN coalesce(s.budget, 0) + coalesce(s.revenue, 0) END AS silver_total,
       c.budget + c.revenue AS compact_total
FROM c LEFT JOIN s ON c.id = s.id
WHERE s.id IS NULL
   OR s.ingested_at IS DISTINCT FROM c.ingested_at
   OR s.budget IS DISTINCT FROM c.budget
   OR s.revenue IS DISTINCT FROM c.revenue
"""


def downward_revisions(raw: DataFrame) -> DataFrame:
    """Movies whose latest valid observation reports less money than the one silver keeps.

    Silver keeps the largest total, so a later downward correction never reaches it; this
    audit lists where that happened. Totals count unknown money as 0, as silver does. Both
    picks are ``max_by`` aggregates per id, combined map-side before the one shuffle.
    """
    valid = valid_rows(raw).filter(F.col("id").isNotNull())
    ties = [F.col(c) for c in SILVER_TIE_BREAK]
    observed = F.struct(F.col("ingested_at"), silver_total().alias("total"))
    picks = valid.groupBy("id").agg(
        F.max_by(observed, F.struct(*silver_rank_key())).alias("kept"),
        F.max_by(observed, F.struct(F.col("ingested_at"), *ties)).alias("latest"),
    )
    return (picks.filter(F.col("latest.total") < F.col("kept.total"))
            .select("id",
                    F.col("kept.ingested_at").alias("kept_ingested_at"),
                    F.col("kept.total").alias("kept_total"),
                    F.col("latest.ingested_at").alias("latest_ingested_at"),
                    F.col("latest.total").alias("latest_total"),
                    (F.col("kept.total") - F.col("latest.total")).alias("shortfall")))


DOWNWARD_REVISIONS_SQL = f"""
WITH v AS (
    SELECT *, coalesce(budget, 0) + coalesce(revenue, 0) AS total FROM movies_raw
    WHERE id IS NOT NULL AND title IS NOT NULL AND release_date IS NOT NULL
      AND release_date <> ''
), kept AS (
    SELECT id, ingested_at, total FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY
            {_order_sql("total", SILVER_TIE_BREAK)}) AS rn FROM v) WHERE rn = 1
), latest AS (
    SELECT id, ingested_at, total FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY
            {", ".join(f"{c} DESC NULLS LAST" for c in ["ingested_at"] + SILVER_TIE_BREAK)}
        ) AS rn FROM v) WHERE rn = 1
)
SELECT k.id, k.ingested_at AS kept_ingested_at, k.total AS kept_total,
       l.ingested_at AS latest_ingested_at, l.total AS latest_total,
       k.total - l.total AS shortfall
FROM kept k JOIN latest l ON k.id = l.id
WHERE l.total < k.total
"""
