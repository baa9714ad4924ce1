"""Dashboard measures over the silver movie table: headline figures, language and genre
reach, ratios, heatmap, trend line, leaderboards, scatter data and cohort filters.

All are aggregates with map-side partial aggregation or top-k selections that Spark runs as
a per-partition top-k plus a final merge. Shares of a total divide by the sum over the
already aggregated groups (one row per language or genre), so the input is read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions.quantiles import grouped_with_median
from marquee.operators.clean import over_silver


def with_share(groups: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Aggregated ``groups`` with each one's share of the sum of ``count_col``.

    The sum is a scalar subquery over the same aggregation, whose shuffle Spark reuses.
    """
    return groups.withColumn(share_col, F.col(count_col) / groups.select(F.sum(count_col)).scalar())


def market_kpis(m: DataFrame) -> DataFrame:
    """Movies tracked (distinct non-NULL ids), mean popularity and mean rating.

    Silver holds one row per id, so counting non-NULL ids counts distinct movies without a
    distinct aggregation.
    """
    return m.agg(F.count("id").alias("movie_count"),
                 F.avg("popularity").alias("avg_popularity"),
                 F.avg("vote_average").alias("avg_rating"))


def language_market(m: DataFrame) -> DataFrame:
    """Per original language as stored: means, movie count and share of the catalog."""
    languages = (m.groupBy("original_language")
                 .agg(F.avg("popularity").alias("avg_popularity"),
                      F.avg("vote_average").alias("avg_rating"),
                      F.count(F.lit(1)).alias("movie_count")))
    return (with_share(languages, "movie_count", "catalog_share")
            .orderBy(F.col("movie_count").desc(), F.col("original_language").asc_nulls_first()))


def genre_bridge(m: DataFrame) -> DataFrame:
    """One row per silver movie and trimmed part of its genre string, placeholders kept."""
    return m.withColumn("individual_genre", F.explode(C.split_trimmed(F.col("genres"))))


def genre_saturation(bridge: DataFrame) -> DataFrame:
    """Movie-genre pairs per single genre, share of all pairs and mean ROI."""
    genres = (bridge.groupBy("individual_genre")
              .agg(F.count(F.lit(1)).alias("pair_count"), F.avg("roi").alias("avg_roi")))
    return (with_share(genres, "pair_count", "pair_share")
            .select("individual_genre", "pair_count", "pair_share", "avg_roi")
            .orderBy(F.col("pair_count").desc(), "individual_genre"))


def financial_kpis(m: DataFrame) -> DataFrame:
    """Total revenue, total net profit (exact 64-bit sums) and mean ROI (not a ratio of sums)."""
    return m.agg(F.sum("revenue").alias("total_revenue"),
                 F.sum("net_profit").alias("total_net_profit"),
                 F.avg("roi").alias("avg_roi"))


def portfolio_ratios(m: DataFrame, by: tuple[str, ...] = ("language_name",)) -> DataFrame:
    """Ratios of sums at any grouping, or of the whole portfolio without one: ROI multiplier,
    profit margin, popularity index."""
    ratios = (m.groupBy(*by)
            .agg(F.try_divide(F.sum("net_profit").cast("double"), F.sum("budget"))
                 .alias("roi_multiplier"),
                 F.try_divide(F.sum("net_profit").cast("double"), F.sum("revenue"))
                 .alias("profit_margin"),
                 F.avg("popularity").alias("popularity_index"),
                 F.count(F.lit(1)).alias("movie_count")))
    return ratios.orderBy(*by) if by else ratios


def release_heatmap(m: DataFrame) -> DataFrame:
    """Mean ROI by release month and English weekday name."""
    return (m.filter(F.col("release_date").isNotNull() & F.col("roi").isNotNull())
            .groupBy(F.month("release_date").alias("release_month"),
                     F.date_format("release_date", "EEEE").alias("weekday"))
            .agg(F.avg("roi").alias("avg_roi"), F.count(F.lit(1)).alias("movie_count"))
            .orderBy("release_month", "weekday"))


def audience_kpis(m: DataFrame) -> DataFrame:
    """Mean rating, mean vote count and total votes."""
    return m.agg(F.avg("vote_average").alias("avg_rating"),
                 F.avg("vote_count").alias("avg_vote_count"),
                 F.sum("vote_count").alias("total_votes"))


def rating_roi_trend(m: DataFrame) -> DataFrame:
    """Ordinary least squares of ROI on rating, with Pearson correlation and point count.

    NULL slope and intercept when there are fewer than two points or the rating is constant.
    """
    y, x = "roi", "vote_average"
    slope = F.when(C.varies(x, y), F.try_divide(F.expr(f"regr_sxy({y}, {x})"), F.expr(f"regr_sxx({y}, {x})")))
    intercept = F.expr(f"regr_avgy({y}, {x})") - slope * F.expr(f"regr_avgx({y}, {x})")
    return m.agg(slope.alias("slope"), intercept.alias("intercept"),
                 C.pearson(x, y).alias("correlation"),
                 F.expr(f"regr_count({y}, {x})").alias("n"))


def yearly_financials(m: DataFrame) -> DataFrame:
    """Per release year: movies, exact money totals, ROI multiplier and mean ROI."""
    return (m.filter(F.col("release_date").isNotNull())
            .groupBy(F.year("release_date").alias("release_year"))
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 F.sum("budget").alias("total_budget"),
                 F.sum("revenue").alias("total_revenue"),
                 F.sum("net_profit").alias("total_net_profit"),
                 F.avg("roi").alias("avg_roi"))
            .select("release_year", "movie_count", "total_budget", "total_revenue",
                    "total_net_profit",
                    F.try_divide(F.col("total_net_profit").cast("double"),
                                 F.col("total_budget")).alias("roi_multiplier"),
                    "avg_roi")
            .orderBy("release_year"))


def _leaders(m: DataFrame, by: list, k: int, cols: list[str]) -> DataFrame:
    return m.orderBy(*by, F.col("id").asc_nulls_last()).limit(k).select(*cols)


def profit_leaders(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest net profit."""
    return _leaders(m, [F.col("net_profit").desc_nulls_last()], k,
                    ["id", "title", "budget", "revenue", "net_profit", "roi"])


def roi_leaders(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest ROI (tiny budgets included)."""
    return _leaders(m.filter(F.col("roi").isNotNull()), [F.col("roi").desc()], k,
                    ["id", "title", "budget", "revenue", "net_profit", "roi"])


def popularity_leaders(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular titles."""
    return _leaders(m.filter(F.col("popularity").isNotNull()), [F.col("popularity").desc()], k,
                    ["id", "title", "popularity", "vote_average", "vote_count"])


def prestige_leaders(m: DataFrame, k: int = 10, min_votes: int = 0) -> DataFrame:
    """The ``k`` best-rated titles with at least ``min_votes`` votes; more votes break ties."""
    rated = m.filter(F.col("vote_average").isNotNull() & (F.col("vote_count") >= min_votes))
    return _leaders(rated, [F.col("vote_average").desc(), F.col("vote_count").desc_nulls_last()],
                    k, ["id", "title", "vote_average", "vote_count", "popularity"])


def budget_revenue_points(m: DataFrame) -> DataFrame:
    """Scatter data: budget against revenue for every movie with an ROI."""
    return m.filter(F.col("roi").isNotNull()).select("id", "title", "budget", "revenue", "roi")


def rating_roi_points(m: DataFrame) -> DataFrame:
    """Scatter data: rating against ROI, sized by votes, for every movie with an ROI."""
    return (m.filter(F.col("roi").isNotNull())
            .select("id", "title", "vote_average", "roi", "vote_count"))


DEFAULT_COHORT = dict(start=dt.date(2020, 1, 1), end=dt.date(2026, 6, 30),
                      languages=("Hindi", "Tamil"), genre="Drama")


def cohort_filter(m: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                  languages=None, genre: str | None = None, original_languages=None) -> DataFrame:
    """Silver movies within an optional date range, language set and single genre.

    Each given parameter must hold; NULL release dates fail a given range. ``languages`` are
    market language names, ``original_languages`` codes as stored. The genre must equal one of
    the trimmed parts of the genre string exactly.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("release_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("release_date") <= F.lit(end))
    if languages is not None:
        cond = cond & F.col("language_name").isin(list(languages))
    if original_languages is not None:
        cond = cond & F.col("original_language").isin(list(original_languages))
    if genre is not None:
        cond = cond & F.array_contains(C.split_trimmed(F.col("genres")), genre)
    return m.filter(F.coalesce(cond, F.lit(False)))


def cohort_kpis(m: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The headline figures for every choice of the filter panel that holds movies: one original
    language or all, with one genre or all, within an optional release-date range.

    Movies are summed per language and genre once; the rows for all languages add those up.
    """
    means = {"avg_popularity": "popularity", "avg_rating": "vote_average", "avg_vote_count": "vote_count", "avg_roi": "roi"}
    sums = {"total_votes": "vote_count", "total_revenue": "revenue", "total_net_profit": "net_profit", "_budget": "budget"}
    own_genres = F.transform(F.array_distinct(C.split_trimmed(F.col("genres"))), lambda g: F.struct(
        F.lit(False).alias("all_genres"), g.alias("genre")))
    all_genres = F.array(F.struct(F.lit(True).alias("all_genres"), F.lit(None).cast("string").alias("genre")))
    parts = (cohort_filter(m, start, end).withColumn("_g", F.explode(F.concat(all_genres, own_genres)))
             .groupBy("_g", "original_language")
             .agg(F.count(F.lit(1)).alias("movie_count"), *(F.sum(c).alias(name) for name, c in sums.items()),
                  *(f(c).alias(f"{kind}_{name}") for name, c in means.items() for kind, f in (("_sum", F.sum), ("_n", F.count)))))
    languages = F.array(F.struct(F.lit(False).alias("all_languages"), F.col("original_language").alias("original_language")),
                        F.struct(F.lit(True).alias("all_languages"), F.lit(None).cast("string").alias("original_language")))
    added = [c for c in parts.columns if c not in ("_g", "original_language")]
    totals = (parts.withColumn("_l", F.explode(languages)).groupBy("_l", "_g")
              .agg(*(F.sum(c).alias(c) for c in added)))

    def mean(name: str):
        return F.try_divide(F.col(f"_sum_{name}").cast("double"), F.col(f"_n_{name}")).alias(name)

    profit = F.col("total_net_profit").cast("double")
    return totals.select(
        "_l.*", "_g.*", "movie_count", mean("avg_popularity"), mean("avg_rating"), mean("avg_vote_count"),
        "total_votes", "total_revenue", "total_net_profit", mean("avg_roi"),
        F.try_divide(profit, "_budget").alias("roi_multiplier"),
        F.try_divide(profit, "total_revenue").alias("profit_margin"))


def genre_language_roi(bridge: DataFrame) -> DataFrame:
    """Per single genre and market language: bridge rows, mean and exact median ROI."""
    return (grouped_with_median(bridge, ["individual_genre", "language_name"], "roi",
                                "median_roi",
                                [F.count(F.lit(1)).alias("movie_count"),
                                 F.avg("roi").alias("avg_roi")])
            .orderBy("individual_genre", "language_name"))


def tier_language_matrix(x: DataFrame) -> DataFrame:
    """Per short budget tier and market language: count, mean ROI and hit rate.

    ``x`` is the spreadsheet export. The hit rate is the share of profitable movies among
    those with a known budget.
    """
    funded = F.col("budget") > 0
    return (x.groupBy("budget_tier", "language_name")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 F.avg("roi").alias("avg_roi"),
                 F.try_divide(F.count_if(funded & (F.col("net_profit") > 0)).cast("double"),
                              F.count_if(funded)).alias("hit_rate"))
            .orderBy("budget_tier", "language_name"))


# Reference SQL (DuckDB dialect) over ``movies_raw``; tests compare each measure with it.

MARKET_KPIS_SQL = over_silver("""
SELECT count(DISTINCT id) AS movie_count, avg(popularity) AS avg_popularity,
       avg(vote_average) AS avg_rating
FROM silver
""")

LANGUAGE_MARKET_SQL = over_silver("""
SELECT original_language, avg(popularity) AS avg_popularity, avg(vote_average) AS avg_rating,
       count(*) AS movie_count, count(*) / (SELECT count(*) FROM silver) AS catalog_share
FROM silver GROUP BY original_language
""")

_BRIDGE_SELECT = (
    "SELECT silver.*, regexp_replace(p.part, '{pattern}', '', 'g') AS individual_genre "
    "FROM silver, unnest(string_split(genres, ',')) AS p(part)"
).format(pattern=C.EDGE_SPACE)


def over_bridge(select: str) -> str:
    """A statement that reads the movie-genre bridge as ``bridge``."""
    return over_silver(f", bridge AS ({_BRIDGE_SELECT})\n{select}")


GENRE_BRIDGE_SQL = over_silver(_BRIDGE_SELECT)

GENRE_SATURATION_SQL = over_bridge("""
SELECT individual_genre, count(*) AS pair_count,
       count(*) / (SELECT count(*) FROM bridge) AS pair_share, avg(roi) AS avg_roi
FROM bridge GROUP BY individual_genre
""")

FINANCIAL_KPIS_SQL = over_silver("""
SELECT CAST(sum(revenue) AS BIGINT) AS total_revenue,
       CAST(sum(net_profit) AS BIGINT) AS total_net_profit, avg(roi) AS avg_roi
FROM silver
""")

PORTFOLIO_RATIOS_SQL = over_silver("""
SELECT language_name,
       sum(net_profit) / nullif(sum(budget), 0) AS roi_multiplier,
       sum(net_profit) / nullif(sum(revenue), 0) AS profit_margin,
       avg(popularity) AS popularity_index, count(*) AS movie_count
FROM silver GROUP BY language_name
""")

RELEASE_HEATMAP_SQL = over_silver("""
SELECT CAST(month(release_date) AS INTEGER) AS release_month,
       strftime(release_date, '%A') AS weekday, avg(roi) AS avg_roi, count(*) AS movie_count
FROM silver WHERE release_date IS NOT NULL AND roi IS NOT NULL
GROUP BY 1, 2
""")

AUDIENCE_KPIS_SQL = over_silver("""
SELECT avg(vote_average) AS avg_rating, avg(vote_count) AS avg_vote_count,
       CAST(sum(vote_count) AS BIGINT) AS total_votes
FROM silver
""")

RATING_ROI_TREND_SQL = over_silver("""
SELECT regr_sxy(roi, vote_average) / nullif(regr_sxx(roi, vote_average), 0) AS slope,
       regr_avgy(roi, vote_average)
           - regr_sxy(roi, vote_average) / nullif(regr_sxx(roi, vote_average), 0)
             * regr_avgx(roi, vote_average) AS intercept,
       regr_sxy(roi, vote_average)
           / nullif(sqrt(regr_sxx(roi, vote_average) * regr_syy(roi, vote_average)), 0)
           AS correlation,
       CAST(regr_count(roi, vote_average) AS BIGINT) AS n
FROM silver
""")

YEARLY_FINANCIALS_SQL = over_silver("""
SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS movie_count,
       CAST(sum(budget) AS BIGINT) AS total_budget,
       CAST(sum(revenue) AS BIGINT) AS total_revenue,
       CAST(sum(net_profit) AS BIGINT) AS total_net_profit,
       sum(net_profit) / nullif(sum(budget), 0) AS roi_multiplier, avg(roi) AS avg_roi
FROM silver WHERE release_date IS NOT NULL GROUP BY 1
""")

PROFIT_LEADERS_SQL = over_silver("""
SELECT id, title, budget, revenue, net_profit, roi FROM silver
ORDER BY net_profit DESC NULLS LAST, id ASC NULLS LAST LIMIT 10
""")

ROI_LEADERS_SQL = over_silver("""
SELECT id, title, budget, revenue, net_profit, roi FROM silver WHERE roi IS NOT NULL
ORDER BY roi DESC, id ASC NULLS LAST LIMIT 10
""")

POPULARITY_LEADERS_SQL = over_silver("""
SELECT id, title, popularity, vote_average, vote_count FROM silver
WHERE popularity IS NOT NULL ORDER BY popularity DESC, id ASC NULLS LAST LIMIT 10
""")

PRESTIGE_LEADERS_SQL = over_silver("""
SELECT id, title, vote_average, vote_count, popularity FROM silver
WHERE vote_average IS NOT NULL AND vote_count >= 0
ORDER BY vote_average DESC, vote_count DESC NULLS LAST, id ASC NULLS LAST LIMIT 10
""")

BUDGET_REVENUE_POINTS_SQL = over_silver(
    "SELECT id, title, budget, revenue, roi FROM silver WHERE roi IS NOT NULL")

RATING_ROI_POINTS_SQL = over_silver(
    "SELECT id, title, vote_average, roi, vote_count FROM silver WHERE roi IS NOT NULL")

COHORT_FILTER_SQL = over_silver(f"""
SELECT * FROM silver
WHERE release_date BETWEEN DATE '2020-01-01' AND DATE '2026-06-30'
  AND language_name IN ('Hindi', 'Tamil')
  AND list_contains(
        list_transform(string_split(genres, ','),
                       lambda p: regexp_replace(p, '{C.EDGE_SPACE}', '', 'g')),
        'Drama')
""")

COHORT_KPIS_SQL = over_silver(f"""
, by_genre AS (
    SELECT silver.*, true AS all_genres, CAST(NULL AS VARCHAR) AS genre FROM silver
    UNION ALL
    SELECT silver.*, false, g.genre
    FROM silver, unnest(list_distinct(list_transform(
        string_split(genres, ','), lambda p: regexp_replace(p, '{C.EDGE_SPACE}', '', 'g')))) AS g(genre)
), choices AS (
    SELECT *, false AS all_languages, original_language AS chosen FROM by_genre
    UNION ALL SELECT *, true, NULL FROM by_genre
)
SELECT all_languages, chosen AS original_language, all_genres, genre, count(*) AS movie_count,
       avg(popularity) AS avg_popularity, avg(vote_average) AS avg_rating,
       avg(vote_count) AS avg_vote_count, CAST(sum(vote_count) AS BIGINT) AS total_votes,
       CAST(sum(revenue) AS BIGINT) AS total_revenue,
       CAST(sum(net_profit) AS BIGINT) AS total_net_profit, avg(roi) AS avg_roi,
       sum(net_profit) / nullif(sum(budget), 0) AS roi_multiplier,
       sum(net_profit) / nullif(sum(revenue), 0) AS profit_margin
FROM choices GROUP BY all_languages, chosen, all_genres, genre
""".replace("\n, by_genre", ", by_genre", 1))

GENRE_LANGUAGE_ROI_SQL = over_bridge("""
SELECT individual_genre, language_name, count(*) AS movie_count, avg(roi) AS avg_roi,
       median(roi) AS median_roi
FROM bridge GROUP BY individual_genre, language_name
""")


def language_year_trend(m: DataFrame) -> DataFrame:
    """Per release year and market language: movies, total revenue and mean ROI, for the
    dashboard's trend lines."""
    return (m.filter(F.col("release_date").isNotNull())
            .groupBy(F.year("release_date").alias("release_year"), "language_name")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 F.sum("revenue").alias("total_revenue"),
                 F.avg("roi").alias("avg_roi"))
            .orderBy("release_year", "language_name"))


LANGUAGE_YEAR_TREND_SQL = over_silver("""
SELECT CAST(year(release_date) AS INTEGER) AS release_year, language_name,
       count(*) AS movie_count, CAST(sum(revenue) AS BIGINT) AS total_revenue,
       avg(roi) AS avg_roi
FROM silver WHERE release_date IS NOT NULL GROUP BY 1, 2
""")


# Weekday names in calendar order, Monday first: the columns of the heatmap grid.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def release_heatmap_grid(m: DataFrame) -> DataFrame:
    """The release heatmap as a grid: one row per release month, one mean-ROI column per
    weekday (NULL where no movie of that month and weekday has an ROI).

    The weekday names are given to the pivot, so Spark needs no extra pass to find them.
    """
    dated = (m.filter(F.col("release_date").isNotNull() & F.col("roi").isNotNull())
             .select(F.month("release_date").alias("release_month"),
                     F.date_format("release_date", "EEEE").alias("weekday"), "roi"))
    return (dated.groupBy("release_month").pivot("weekday", WEEKDAYS)
            .agg(F.avg("roi"))
            .orderBy("release_month"))


RELEASE_HEATMAP_GRID_SQL = over_silver(
    "SELECT CAST(month(release_date) AS INTEGER) AS release_month, "
    + ", ".join(f"avg(roi) FILTER (WHERE strftime(release_date, '%A') = '{day}') AS {day}"
                for day in WEEKDAYS)
    + " FROM silver WHERE release_date IS NOT NULL AND roi IS NOT NULL GROUP BY 1")
