"""The saved reports over the silver movie table, and the spreadsheet export.

Every report is a grouped or global aggregate that Spark runs as a partial aggregate before
the shuffle and a final one after it, so hot groups are combined map-side. Group counts
here are small (tiers, months, languages, list strings) and final sorts run over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.clean import over_silver


def known_financials(m: DataFrame, budget: bool = True, revenue: bool = True) -> DataFrame:
    """Keep movies with a positive budget and/or a positive revenue."""
    cond = F.lit(True)
    if budget:
        cond = cond & (F.col("budget") > 0)
    if revenue:
        cond = cond & (F.col("revenue") > 0)
    return m.filter(cond)


def with_budget_tier(m: DataFrame, labels=C.LONG_TIER_LABELS) -> DataFrame:
    return m.withColumn("budget_tier", C.budget_band(F.col("budget"), labels))


def genre_profitability(m: DataFrame, more_than: int = 20) -> DataFrame:
    """Profit and ROI per whole genre string (not split), for strings with more than
    ``more_than`` movies of known budget and revenue."""
    return (known_financials(m)
            .groupBy("genres")
            .agg(F.count(F.lit(1)).alias("total_movies"),
                 C.round2(F.avg("budget")).alias("avg_budget"),
                 C.round2(F.avg("revenue")).alias("avg_revenue"),
                 C.round2(F.avg("net_profit")).alias("avg_profit"),
                 C.round2(F.avg("roi")).alias("avg_roi"))
            .filter(F.col("total_movies") > more_than)
            .orderBy(F.col("avg_profit").desc_nulls_last(), "genres"))


def budget_tier_efficiency(m: DataFrame) -> DataFrame:
    """Movie count, mean ROI and mean popularity per long-label budget tier."""
    return (with_budget_tier(m)
            .groupBy("budget_tier")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 C.round2(F.avg("roi")).alias("avg_roi"),
                 C.round2(F.avg("popularity")).alias("avg_popularity_score"))
            .orderBy(F.col("avg_roi").desc_nulls_last(), "budget_tier"))


def above_mean(m: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is strictly above the whole-table mean (an uncorrelated scalar
    subquery, evaluated once)."""
    return m.filter(F.col(col) > m.select(F.avg(col)).scalar())


def popular_underperformers(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` least profitable movies among those more popular than average."""
    return (above_mean(m, "popularity")
            .orderBy(F.col("net_profit").asc_nulls_last(), F.col("id").asc_nulls_last())
            .limit(k)
            .select("title", "popularity", "net_profit", "roi"))


def revenue_correlations(m: DataFrame) -> DataFrame:
    """Pearson correlation of popularity and of rating with revenue, over earning movies."""
    return (m.filter(F.col("revenue") > 0)
            .agg(C.pearson("popularity", "revenue").alias("popularity_revenue_correlation"),
                 C.pearson("vote_average", "revenue").alias("rating_revenue_correlation")))


def seasonal_roi(m: DataFrame) -> DataFrame:
    """Releases, mean revenue and mean ROI per release month (NULL month is its own group)."""
    return (m.groupBy(F.month("release_date").alias("release_month"))
            .agg(F.count(F.lit(1)).alias("release_count"),
                 C.round2(F.avg("revenue")).alias("avg_revenue"),
                 C.round2(F.avg("roi")).alias("avg_roi"))
            .orderBy(F.col("avg_revenue").desc_nulls_last(),
                     F.col("release_month").asc_nulls_last()))


def studio_efficiency(m: DataFrame, more_than: int = 10) -> DataFrame:
    """Profit and ROI per whole production-company string, for strings with more than
    ``more_than`` movies of known budget and revenue."""
    return (known_financials(m)
            .groupBy("production_companies")
            .agg(F.count(F.lit(1)).alias("total_movies"),
                 C.round2(F.avg("net_profit")).alias("avg_profit"),
                 C.round2(F.avg("roi")).alias("avg_roi"))
            .filter(F.col("total_movies") > more_than)
            .orderBy(F.col("avg_profit").desc_nulls_last(), "production_companies"))


def language_efficiency(m: DataFrame, more_than: int = 10) -> DataFrame:
    """Profit and ROI per market language for movies with a known budget."""
    return (known_financials(m, budget=True, revenue=False)
            .groupBy("language_name")
            .agg(F.count(F.lit(1)).alias("total_movies"),
                 C.round2(F.avg("net_profit")).alias("avg_profit"),
                 C.round2(F.avg("roi")).alias("avg_roi"))
            .filter(F.col("total_movies") > more_than)
            .orderBy(F.col("avg_profit").desc_nulls_last(), "language_name"))


def export_rows(m: DataFrame) -> DataFrame:
    """The spreadsheet export's rows, unordered (the input of the workbook sheets)."""
    return m.select(
        "id", "title", "release_date",
        F.year("release_date").alias("release_year"),
        F.month("release_date").alias("release_month"),
        "budget", "revenue", "net_profit", "roi", "popularity", "original_language",
        "language_name", "genres", "production_companies", "production_countries",
        "is_adult_content", "vote_average", "vote_count",
        C.budget_band(F.col("budget"), C.SHORT_TIER_LABELS).alias("budget_tier"),
    )


def dashboard_export(m: DataFrame) -> DataFrame:
    """Every silver movie with release year, month number and short tier, newest first."""
    return export_rows(m).orderBy(F.col("release_date").desc_nulls_last(),
                                  F.col("id").asc_nulls_last())


def _list_parts(m: DataFrame, col: str, out: str) -> DataFrame:
    return m.select(F.explode(C.split_trimmed(F.col(col))).alias(out))


def genre_names(m: DataFrame) -> DataFrame:
    """Distinct trimmed genre names, placeholders included, unordered."""
    return _list_parts(m, "genres", "genre_name").distinct()


def country_names(m: DataFrame) -> DataFrame:
    """Distinct trimmed production country names, placeholders included, unordered."""
    return _list_parts(m, "production_countries", "country_name").distinct()


def genre_list(m: DataFrame) -> DataFrame:
    """Distinct trimmed genre names, placeholders included, ascending."""
    return genre_names(m).orderBy("genre_name")


def country_list(m: DataFrame) -> DataFrame:
    """Distinct trimmed production country names, placeholders included, ascending."""
    return country_names(m).orderBy("country_name")


def company_list(m: DataFrame, at_least: int = 5) -> DataFrame:
    """Credits per trimmed company name, for names with at least ``at_least`` credits."""
    return (_list_parts(m, "production_companies", "company_name")
            .groupBy("company_name").agg(F.count(F.lit(1)).alias("movie_count"))
            .filter(F.col("movie_count") >= at_least)
            .orderBy(F.col("movie_count").desc(), "company_name"))


# Reference SQL (DuckDB dialect) over ``movies_raw``; tests compare each report with it.
# Rounding goes through DECIMAL so that halves round away from zero on the decimal form.

def _r2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 9)), 2) AS DOUBLE)"


GENRE_PROFITABILITY_SQL = over_silver(f"""
SELECT genres, count(*) AS total_movies,
       {_r2("avg(budget)")} AS avg_budget, {_r2("avg(revenue)")} AS avg_revenue,
       {_r2("avg(net_profit)")} AS avg_profit, {_r2("avg(roi)")} AS avg_roi
FROM silver WHERE budget > 0 AND revenue > 0
GROUP BY genres HAVING count(*) > 20
ORDER BY avg_profit DESC NULLS LAST, genres
""")

BUDGET_TIER_EFFICIENCY_SQL = over_silver(f"""
SELECT {C.budget_band_sql("budget")} AS budget_tier,
       count(*) AS movie_count,
       {_r2("avg(roi)")} AS avg_roi, {_r2("avg(popularity)")} AS avg_popularity_score
FROM silver GROUP BY 1 ORDER BY avg_roi DESC NULLS LAST, budget_tier
""")

POPULAR_UNDERPERFORMERS_SQL = over_silver("""
SELECT title, popularity, net_profit, roi FROM silver
WHERE popularity > (SELECT avg(popularity) FROM silver)
ORDER BY net_profit ASC NULLS LAST, id ASC NULLS LAST LIMIT 10
""")

REVENUE_CORRELATIONS_SQL = over_silver("""
SELECT regr_sxy(revenue, popularity)
           / nullif(sqrt(regr_sxx(revenue, popularity) * regr_syy(revenue, popularity)), 0)
           AS popularity_revenue_correlation,
       regr_sxy(revenue, vote_average)
           / nullif(sqrt(regr_sxx(revenue, vote_average) * regr_syy(revenue, vote_average)), 0)
           AS rating_revenue_correlation
FROM silver WHERE revenue > 0
""")

SEASONAL_ROI_SQL = over_silver(f"""
SELECT CAST(month(release_date) AS INTEGER) AS release_month, count(*) AS release_count,
       {_r2("avg(revenue)")} AS avg_revenue, {_r2("avg(roi)")} AS avg_roi
FROM silver GROUP BY 1 ORDER BY avg_revenue DESC NULLS LAST, release_month
""")

STUDIO_EFFICIENCY_SQL = over_silver(f"""
SELECT production_companies, count(*) AS total_movies,
       {_r2("avg(net_profit)")} AS avg_profit, {_r2("avg(roi)")} AS avg_roi
FROM silver WHERE budget > 0 AND revenue > 0
GROUP BY production_companies HAVING count(*) > 10
ORDER BY avg_profit DESC NULLS LAST, production_companies
""")

LANGUAGE_EFFICIENCY_SQL = over_silver(f"""
SELECT language_name, count(*) AS total_movies,
       {_r2("avg(net_profit)")} AS avg_profit, {_r2("avg(roi)")} AS avg_roi
FROM silver WHERE budget > 0
GROUP BY language_name HAVING count(*) > 10
ORDER BY avg_profit DESC NULLS LAST, language_name
""")

DASHBOARD_EXPORT_SELECT = f"""
SELECT id, title, release_date,
       CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(month(release_date) AS INTEGER) AS release_month,
       budget, revenue, net_profit, roi, popularity, original_language, language_name,
       genres, production_companies, production_countries, is_adult_content,
       vote_average, vote_count,
       {C.budget_band_sql("budget", C.SHORT_TIER_LABELS)} AS budget_tier
FROM silver
"""

DASHBOARD_EXPORT_SQL = over_silver(
    DASHBOARD_EXPORT_SELECT + "ORDER BY release_date DESC NULLS LAST, id ASC NULLS LAST")


def over_dashboard_export(select: str) -> str:
    """A statement that reads the spreadsheet export as ``x``."""
    return over_silver(f", x AS ({DASHBOARD_EXPORT_SELECT})\n{select}")


def _trimmed_parts_sql(column: str, name: str) -> str:
    trim = f"regexp_replace(p.part, '{C.EDGE_SPACE}', '', 'g')"
    return (f"SELECT {trim} AS {name} FROM silver, "
            f"unnest(string_split({column}, ',')) AS p(part)")


GENRE_LIST_SQL = over_silver(f"""
SELECT DISTINCT genre_name FROM ({_trimmed_parts_sql("genres", "genre_name")})
ORDER BY genre_name
""")

COUNTRY_LIST_SQL = over_silver(f"""
SELECT DISTINCT country_name FROM ({_trimmed_parts_sql("production_countries", "country_name")})
ORDER BY country_name
""")

COMPANY_LIST_SQL = over_silver(f"""
SELECT company_name, count(*) AS movie_count
FROM ({_trimmed_parts_sql("production_companies", "company_name")})
GROUP BY company_name HAVING count(*) >= 5
ORDER BY movie_count DESC, company_name
""")
