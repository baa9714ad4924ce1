"""Workbook sheets over the spreadsheet export: filter lists and per-genre, per-country,
per-language and per-tier summaries with exact medians.

The genre and country sheets count a movie under every listed name its list string
contains, ignoring case (so 'Music' also matches 'Musical'). The matching runs once per
distinct list string (see :mod:`marquee.functions.matching`) and is joined back to the
movies by the whole string.

Medians are exact and computed without holding a group in one task (see
:mod:`marquee.functions.quantiles`); ``approx=True`` swaps in one ``percentile_approx``
pass where an estimate is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions.matching import match_values
from marquee.functions.quantiles import grouped_quantiles, grouped_with_median
from marquee.functions.skew import spread_join
from marquee.operators.reports import known_financials, over_dashboard_export

FILTER_DIMENSIONS = ["genres", "production_countries", "production_companies",
                     "language_name", "budget_tier", "release_year"]
MEASURES = ["budget", "revenue", "net_profit", "roi"]
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def summarize(df: DataFrame, keys: list[str], value: str, median_col: str,
              aggregates: list[Column], approx: bool = False) -> DataFrame:
    """Per group of ``keys``: ``aggregates`` and the median of ``value``."""
    if approx:
        median = F.percentile_approx(value, 0.5, 10000).cast("double").alias(median_col)
        return df.groupBy(*keys).agg(*aggregates, median)
    return grouped_with_median(df, keys, value, median_col, aggregates)


def filter_domains(x: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL values of six export dimensions as ``dimension, value``.

    Years sort descending by number; every other dimension ascending by text.
    """
    values = x.select(*[F.col(c).cast("string").alias(c) for c in FILTER_DIMENSIONS])
    long = values.unpivot([], FILTER_DIMENSIONS, "dimension", "value")
    year_order = F.when(F.col("dimension") == "release_year", -F.col("value").cast("int"))
    return (long.filter(F.col("value").isNotNull()).distinct()
            .orderBy("dimension", year_order.asc_nulls_first(), "value"))


def summary_by_match(x: DataFrame, values: DataFrame, list_col: str, value_col: str,
                     measure: str, median_col: str, aggregates: list[Column],
                     approx: bool = False) -> DataFrame:
    """Aggregate the export rows matched by each value (substring, ignoring case).

    Every value appears once; values without a match get count 0 and NULL measures.
    """
    names = values.select(F.col(value_col)).filter(F.col(value_col).isNotNull()).distinct()
    pairs = match_values(x.select(list_col), list_col, names, value_col)
    matched = spread_join(x, pairs, [list_col], by=["id"])
    summary = summarize(matched, [value_col], measure, median_col, aggregates, approx)
    return (names.join(summary, value_col, "left")
            .fillna(0, subset=["movie_count"])
            .orderBy(value_col))


def genre_summary(x: DataFrame, genre_names: DataFrame, approx: bool = False) -> DataFrame:
    """Per genre name: exact median ROI, mean profit and matched movie count."""
    return summary_by_match(
        x, genre_names, "genres", "genre_name", "roi", "median_roi",
        [F.avg("net_profit").alias("avg_profit"), F.count(F.lit(1)).alias("movie_count")],
        approx,
    ).select("genre_name", "median_roi", "avg_profit", "movie_count")


def country_summary(x: DataFrame, country_names: DataFrame, approx: bool = False) -> DataFrame:
    """Per country name: exact median revenue (zeros included) and matched movie count."""
    return summary_by_match(
        x, country_names, "production_countries", "country_name", "revenue", "median_revenue",
        [F.count(F.lit(1)).alias("movie_count")], approx,
    ).select("country_name", "median_revenue", "movie_count")


def language_summary(x: DataFrame, approx: bool = False) -> DataFrame:
    """Per market language: exact median ROI, mean profit and movie count."""
    return (summarize(x, ["language_name"], "roi", "median_roi",
                      [F.avg("net_profit").alias("avg_profit"),
                       F.count(F.lit(1)).alias("movie_count")], approx)
            .select("language_name", "median_roi", "avg_profit", "movie_count")
            .orderBy("language_name"))


def budget_tier_summary(x: DataFrame, approx: bool = False) -> DataFrame:
    """Per short budget tier: exact median ROI, mean revenue and movie count."""
    return (summarize(x, ["budget_tier"], "roi", "median_roi",
                      [F.avg("revenue").alias("avg_revenue"),
                       F.count(F.lit(1)).alias("movie_count")], approx)
            .select("budget_tier", "median_roi", "avg_revenue", "movie_count")
            .orderBy("budget_tier"))


def language_spread(x: DataFrame) -> DataFrame:
    """How budget, revenue, profit and ROI spread per market language: exact percentiles.

    Only movies of known budget and revenue count, as a zero stands for an unknown amount.
    """
    amounts = known_financials(x).select("language_name", *(F.col(c).cast("double").alias(c) for c in MEASURES))
    return (grouped_quantiles(amounts.unpivot("language_name", MEASURES, "measure", "amount"),
                              ["language_name", "measure"], "amount", PERCENTILES)
            .withColumnRenamed("n", "movie_count").orderBy("language_name", "measure"))


# Reference SQL (DuckDB dialect) over ``movies_raw``; tests compare each sheet with it.

FILTER_DOMAINS_SQL = over_dashboard_export("""
SELECT DISTINCT dimension, value FROM (
    SELECT 'genres' AS dimension, genres AS value FROM x
    UNION ALL SELECT 'production_countries', production_countries FROM x
    UNION ALL SELECT 'production_companies', production_companies FROM x
    UNION ALL SELECT 'language_name', language_name FROM x
    UNION ALL SELECT 'budget_tier', budget_tier FROM x
    UNION ALL SELECT 'release_year', CAST(release_year AS VARCHAR) FROM x
) WHERE value IS NOT NULL
ORDER BY dimension, CASE WHEN dimension = 'release_year' THEN -CAST(value AS INTEGER) END,
         value
""")


def _names_sql(column: str, name: str) -> str:
    return (f"SELECT DISTINCT regexp_replace(p.part, '{C.EDGE_SPACE}', '', 'g') AS {name} "
            f"FROM silver, unnest(string_split({column}, ',')) AS p(part)")


GENRE_SUMMARY_SQL = over_dashboard_export(f"""
, names AS ({_names_sql("genres", "genre_name")})
SELECT n.genre_name, median(x.roi) AS median_roi, avg(x.net_profit) AS avg_profit,
       count(x.genres) AS movie_count
FROM names n LEFT JOIN x ON contains(lower(x.genres), lower(n.genre_name))
GROUP BY n.genre_name
""".replace("\n, names", ", names", 1))

COUNTRY_SUMMARY_SQL = over_dashboard_export(f"""
, names AS ({_names_sql("production_countries", "country_name")})
SELECT n.country_name, median(x.revenue) AS median_revenue,
       count(x.production_countries) AS movie_count
FROM names n LEFT JOIN x ON contains(lower(x.production_countries), lower(n.country_name))
GROUP BY n.country_name
""".replace("\n, names", ", names", 1))

LANGUAGE_SUMMARY_SQL = over_dashboard_export("""
SELECT language_name, median(roi) AS median_roi, avg(net_profit) AS avg_profit,
       count(*) AS movie_count
FROM x GROUP BY language_name
""")

BUDGET_TIER_SUMMARY_SQL = over_dashboard_export("""
SELECT budget_tier, median(roi) AS median_roi, avg(revenue) AS avg_revenue,
       count(*) AS movie_count
FROM x GROUP BY budget_tier
""")

LANGUAGE_SPREAD_SQL = over_dashboard_export(f"""
SELECT language_name, measure, count(*) AS movie_count,
       {", ".join(f"quantile_cont(amount, {p}) AS {name}" for name, p in PERCENTILES.items())}
FROM ({" UNION ALL ".join(
    f"SELECT language_name, '{c}' AS measure, CAST({c} AS DOUBLE) AS amount FROM x WHERE budget > 0 AND revenue > 0"
    for c in MEASURES)})
WHERE amount IS NOT NULL GROUP BY language_name, measure
""")

TIER_LANGUAGE_MATRIX_SQL = over_dashboard_export("""
SELECT budget_tier, language_name, count(*) AS movie_count, avg(roi) AS avg_roi,
       count(*) FILTER (WHERE budget > 0 AND net_profit > 0)
           / nullif(count(*) FILTER (WHERE budget > 0), 0) AS hit_rate
FROM x GROUP BY budget_tier, language_name
""")
