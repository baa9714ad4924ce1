"""Jobs over the silver movie table: saved reports, lists and the audits of the raw table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import (
    clean, combinations, companies, dashboard, forecast, history, listings, monitor, reports, scenarios, versions,
    workbook,
)
from marquee.plans import stored_silver
from marquee.plans.views import BRIDGE_VIEW, SCORECARD_VIEW, SILVER_VIEW
from marquee.session import new_work_dir, use_utc
from marquee.sources.tables import read_table


def raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "movies_raw")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver movie table: valid rows, best observation per id, typed and derived
    columns."""
    return clean.clean_movies(raw_movies(spark, data_dir))


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and register it as the SQL view ``dim_movies_cleaned``."""
    m = silver(spark, data_dir)
    m.createOrReplaceTempView(SILVER_VIEW)
    return m


def rejected_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows silver rejects, each with its reason (the complement of :func:`valid_rows`)."""
    return clean.rejected_rows(raw_movies(spark, data_dir))


def dedup_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies where silver's and compaction's choices differ, or silver keeps no row."""
    return clean.dedup_disagreements(raw_movies(spark, data_dir))


def genre_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and ROI per whole genre string (not split), for strings with more than
    twenty movies of known budget and revenue."""
    return reports.genre_profitability(silver(spark, data_dir))


def budget_tier_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie count, mean ROI and mean popularity per long-label budget tier."""
    return reports.budget_tier_efficiency(silver(spark, data_dir))


def popular_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten least profitable movies among those more popular than average."""
    return reports.popular_underperformers(silver(spark, data_dir))


def revenue_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of popularity and of rating with revenue, over earning movies."""
    return reports.revenue_correlations(silver(spark, data_dir))


def seasonal_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases, mean revenue and mean ROI per release month (NULL month is its own group)."""
    return reports.seasonal_roi(silver(spark, data_dir))


def studio_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and ROI per whole production-company string, for strings with more than
    ten movies of known budget and revenue."""
    return reports.studio_efficiency(silver(spark, data_dir))


def language_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and ROI per market language for movies with a known budget."""
    return reports.language_efficiency(silver(spark, data_dir))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver movie with release year, month number and short tier, newest first."""
    return reports.dashboard_export(silver(spark, data_dir))


def genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed genre names, placeholders included, ascending."""
    return reports.genre_list(silver(spark, data_dir))


def country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed production country names, placeholders included, ascending."""
    return reports.country_list(silver(spark, data_dir))


def company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per trimmed company name, for names with at least ``at_least`` credits."""
    return reports.company_list(silver(spark, data_dir))


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.export_rows(silver(spark, data_dir))


def _bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.genre_bridge(silver(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies tracked (distinct non-NULL ids), mean popularity and mean rating."""
    return dashboard.market_kpis(silver(spark, data_dir))


def language_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original language as stored: means, movie count and share of the catalog."""
    return dashboard.language_market(silver(spark, data_dir))


def genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie-genre bridge and register it as the SQL view ``lk_genre_analysis``."""
    bridge = _bridge(spark, data_dir)
    bridge.createOrReplaceTempView(BRIDGE_VIEW)
    return bridge


def genre_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-genre pairs per single genre, share of all pairs and mean ROI."""
    return dashboard.genre_saturation(_bridge(spark, data_dir))


def financial_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, total net profit (exact 64-bit sums) and mean ROI (not a ratio of
    sums)."""
    return dashboard.financial_kpis(silver(spark, data_dir))


def portfolio_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of sums at any grouping: ROI multiplier, profit margin, popularity index."""
    return dashboard.portfolio_ratios(silver(spark, data_dir))


def release_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROI by release month and English weekday name."""
    return dashboard.release_heatmap(silver(spark, data_dir))


def audience_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating, mean vote count and total votes."""
    return dashboard.audience_kpis(silver(spark, data_dir))


def rating_roi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of ROI on rating, with Pearson correlation and point count."""
    return dashboard.rating_roi_trend(silver(spark, data_dir))


def yearly_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: movies, exact money totals, ROI multiplier and mean ROI."""
    return dashboard.yearly_financials(silver(spark, data_dir))


def profit_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies with the highest net profit."""
    return dashboard.profit_leaders(silver(spark, data_dir))


def roi_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies with the highest ROI (tiny budgets included)."""
    return dashboard.roi_leaders(silver(spark, data_dir))


def popularity_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular titles."""
    return dashboard.popularity_leaders(silver(spark, data_dir))


def prestige_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated titles; more votes break ties."""
    return dashboard.prestige_leaders(silver(spark, data_dir))


def budget_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter data: budget against revenue for every movie with an ROI."""
    return dashboard.budget_revenue_points(silver(spark, data_dir))


def rating_roi_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter data: rating against ROI, sized by votes, for every movie with an ROI."""
    return dashboard.rating_roi_points(silver(spark, data_dir))


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver movies within an optional date range, language set and single genre."""
    return dashboard.cohort_filter(silver(spark, data_dir), **dashboard.DEFAULT_COHORT)


def genre_language_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single genre and market language: bridge rows, mean and exact median ROI."""
    return dashboard.genre_language_roi(_bridge(spark, data_dir))


def tier_language_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per short budget tier and market language: count, mean ROI and hit rate."""
    return dashboard.tier_language_matrix(_export(spark, data_dir))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct non-NULL values of six export dimensions as ``dimension, value``."""
    return workbook.filter_domains(_export(spark, data_dir))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre name: exact median ROI, mean profit and matched movie count."""
    m = silver(spark, data_dir)
    return workbook.genre_summary(reports.export_rows(m), reports.genre_names(m))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country name: exact median revenue (zeros included) and matched movie count."""
    m = silver(spark, data_dir)
    return workbook.country_summary(reports.export_rows(m), reports.country_names(m))


def language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market language: exact median ROI, mean profit and movie count."""
    return workbook.language_summary(_export(spark, data_dir))


def language_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of budget, revenue, profit and ROI per market language."""
    return workbook.language_spread(_export(spark, data_dir))


def budget_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per short budget tier: exact median ROI, mean revenue and movie count."""
    return workbook.budget_tier_summary(_export(spark, data_dir))


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_aliases")


def sync_genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published genre list, ascending."""
    return companies.sync_genre_list(silver(spark, data_dir))


def sync_country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published country list, ascending."""
    return companies.sync_country_list(silver(spark, data_dir))


def sync_company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published company list, most credits first."""
    return companies.sync_company_list(silver(spark, data_dir), _aliases(spark, data_dir))


def canonical_company_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and credited company (repeats kept), with its parent studio."""
    return companies.canonical_company_credits(silver(spark, data_dir), _aliases(spark, data_dir))


def parent_studio_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital efficiency per parent studio over movies with known budget and revenue."""
    return companies.parent_studio_efficiency(silver(spark, data_dir), _aliases(spark, data_dir))


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per proposal: comparable count, mean ROI, expected profit and revenue, and
    success rate. No comparables gives count 0 and NULL measures."""
    return scenarios.score_scenarios(silver(spark, data_dir),
                                     read_table(spark, data_dir, "scenarios"))


def ingest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard and register it as the SQL view ``v_automation_scorecard``."""
    raw = raw_movies(spark, data_dir)
    card = monitor.ingest_scorecard(spark, raw, clean.clean_movies(raw))
    card.createOrReplaceTempView(SCORECARD_VIEW)
    return card


def approx_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct movies per UTC load day, from one HyperLogLog sketch per day."""
    return monitor.approx_distinct_movies(raw_movies(spark, data_dir))


def approx_roi_quantiles_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROI quartiles per market language (rank error at most 1/``accuracy``)."""
    return monitor.approx_roi_quantiles_by_language(silver(spark, data_dir))


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies holding at least ``min_share`` of all company credits, with their counts."""
    return monitor.top_companies(silver(spark, data_dir))


def downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose latest valid observation reports less money than the one silver keeps."""
    return clean.downward_revisions(raw_movies(spark, data_dir))


def language_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year and market language: movies, total revenue and mean ROI, for the
    dashboard's trend lines."""
    return dashboard.language_year_trend(silver(spark, data_dir))


def cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures for every choice of original language and genre."""
    return dashboard.cohort_kpis(silver(spark, data_dir))


def backtest_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the investment simulator would have expected of each past movie."""
    return scenarios.backtest_scenarios(silver(spark, data_dir))


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecasts for later movies, learned from those released before 2024."""
    return forecast.forecast_revenue(silver(spark, data_dir))


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures at the end of each load day."""
    return history.kpi_history(raw_movies(spark, data_dir))


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows before and after compaction per load day."""
    return history.compaction_savings(raw_movies(spark, data_dir))


def popularity_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each movie's popularity changes between its two latest observed days."""
    return history.popularity_velocity(raw_movies(spark, data_dir))


def release_heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release heatmap as a month-by-weekday grid of mean ROI."""
    return dashboard.release_heatmap_grid(silver(spark, data_dir))


def double_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of movie ids with nearly the same title and release date."""
    return listings.double_listings(raw_movies(spark, data_dir))


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names that the alias table should fold into a studio it knows or a bigger one."""
    return companies.suggest_aliases(silver(spark, data_dir), read_table(spark, data_dir, "company_aliases"))


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every silver movie with the time it was valid."""
    return versions.movie_history(raw_movies(spark, data_dir))


def update_silver(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Store silver as of the day before, update it with the day's load, and return what changed."""
    raw = raw_movies(spark, data_dir)
    work = new_work_dir(spark, "update-silver")
    before = stored_silver.loaded_until(raw, day, including=False)
    stored_silver.store_silver(clean.clean_movies(before), f"{work}/silver")
    loaded = raw.where(history.load_day() == day.isoformat())
    return stored_silver.update_silver(spark, f"{work}/silver", loaded, f"{work}/changes")


def unusual_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded on each day against what is usual for its weekday."""
    return monitor.unusual_load_days(raw_movies(spark, data_dir))


def genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres that movies combine, how that compares with chance, and their mean ROI."""
    return combinations.genre_combinations(silver(spark, data_dir))
