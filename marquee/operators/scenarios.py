"""Batch scoring of investment proposals against comparable past movies.

A proposal names a budget and optional criteria (market language, genre, company). Its
comparables are silver movies with known budget and revenue in the same budget band that
meet every given criterion: the language equal, the genre and company contained in the
movie's list strings ignoring case. The proposal's score is the comparables' count, mean
ROI, expected profit and revenue at its budget, and share of profitable movies.

Plan, chosen so that no proposal is ever paired with individual movies:

1. Movies are reduced to sums per (band, language, genre string, company string).
2. Each reduced row is expanded to the criteria it satisfies: its language or any, each
   proposal genre its genre string contains or any, each proposal company its company
   string contains or any. The containment pairs come from the substring equi-join in
   :mod:`marquee.functions.matching`, computed once per distinct string.
3. The expanded rows are summed per criteria key, and proposals join that result on
   (band, language, genre, company) with NULL meaning "any".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions.matching import match_values
from marquee.operators.clean import over_silver

_KEY = ["_band", "_lang", "_genre", "_company"]


def _band(budget):
    return F.when(budget.isNotNull(), C.budget_band(budget))


def _with_any(reduced: DataFrame, string_col: str, pairs: DataFrame, value_col: str,
              out: str) -> DataFrame:
    """Rows once per matching value of ``value_col`` in ``pairs``, plus once with NULL."""
    # A string contains only so many values, so their list is short.
    values = pairs.groupBy(string_col).agg(F.collect_set(value_col).alias("_values"))
    choices = F.concat(F.coalesce("_values", F.array().cast("array<string>")),
                       F.array(F.lit(None).cast("string")))
    return (reduced.join(values, string_col, "left")
            .withColumn(out, F.explode(choices)).drop("_values"))


def score_scenarios(m: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One row per proposal: comparable count, mean ROI, expected profit and revenue, and
    success rate. No comparables gives count 0 and NULL measures."""
    funded = m.filter((F.col("budget") > 0) & (F.col("revenue") > 0))
    reduced = (funded.groupBy(_band(F.col("budget")).alias("_band"),
                              F.col("language_name").alias("_movie_lang"),
                              "genres", "production_companies")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.sum("roi").alias("_roi_sum"),
                    F.count_if(F.col("net_profit") > 0).alias("_wins")))

    proposals = scenarios.select("scenario_id", "budget",
                                 _band(F.col("budget")).alias("_band"),
                                 F.col("language_name").alias("_lang"),
                                 F.col("genre").alias("_genre"),
                                 F.col("company").alias("_company"))
    genre_pairs = match_values(reduced.select("genres"), "genres",
                               proposals.select("_genre"), "_genre")
    company_pairs = match_values(reduced.select("production_companies"), "production_companies",
                                 proposals.select("_company"), "_company")

    wanted = proposals.select(*_KEY).distinct()
    by_lang = reduced.withColumn("_lang", F.explode(F.array("_movie_lang", F.lit(None))))
    by_genre = _with_any(by_lang, "genres", genre_pairs, "_genre", "_genre")
    # Keep only (band, language, genre) combinations some proposal asks for before the
    # company expansion multiplies the rows.
    asked = wanted.select("_band", "_lang", "_genre").distinct()
    by_genre = by_genre.join(
        asked, [by_genre[k].eqNullSafe(asked[k]) for k in ("_band", "_lang", "_genre")],
        "left_semi")
    by_company = _with_any(by_genre, "production_companies", company_pairs, "_company",
                           "_company")
    totals = (by_company.join(wanted, [by_company[k].eqNullSafe(wanted[k]) for k in _KEY],
                              "left_semi")
              .groupBy(*_KEY)
              .agg(F.sum("_n").alias("_n"), F.sum("_roi_sum").alias("_roi_sum"),
                   F.sum("_wins").alias("_wins")))

    joined = proposals.join(totals, [proposals[k].eqNullSafe(totals[k]) for k in _KEY], "left")
    count = F.coalesce(totals["_n"], F.lit(0))
    avg_roi = F.try_divide(totals["_roi_sum"], totals["_n"])
    expected_profit = proposals["budget"] * avg_roi
    return (joined.select(
        proposals["scenario_id"],
        count.alias("comparable_count"),
        avg_roi.alias("avg_roi"),
        expected_profit.alias("expected_profit"),
        (proposals["budget"] + expected_profit).alias("expected_revenue"),
        F.try_divide(totals["_wins"].cast("double"), totals["_n"]).alias("success_rate"),
    ).orderBy("scenario_id"))


def backtest_scenarios(m: DataFrame) -> DataFrame:
    """What the simulator would have expected of each past movie, from earlier releases only.

    One row per movie of known budget, revenue and release date and distinct genre of it.
    Comparables were released before the movie, in its budget band and market language, and
    their genre string contains the genre, ignoring case. They are summed per release day and
    then over the days, so movies are never paired with each other.
    """
    known = (m.filter((F.col("budget") > 0) & (F.col("revenue") > 0) & F.col("release_date").isNotNull())
             .withColumn("_band", _band(F.col("budget"))))
    rated = known.select("id", "budget", "revenue", "_band", "language_name", "release_date",
                         F.explode(F.array_distinct(C.split_trimmed(F.col("genres")))).alias("genre"))
    pairs = match_values(known.select("genres"), "genres", rated.select("genre"), "genre")
    group = ["_band", "language_name", "genre"]
    daily = (known.groupBy("_band", "language_name", "genres", "release_date")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("roi").alias("_roi_sum"),
                  F.count_if(F.col("net_profit") > 0).alias("_wins"))
             .join(pairs, "genres").groupBy(*group, "release_date")
             .agg(*(F.sum(c).alias(c) for c in ("_n", "_roi_sum", "_wins"))))
    earlier = Window.partitionBy(*group).orderBy("release_date").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.select(*group, "release_date", *(F.sum(c).over(earlier).alias(c) for c in ("_n", "_roi_sum", "_wins")))
    return (rated.join(before, [*group, "release_date"], "left")
            .select("id", "genre", F.coalesce("_n", F.lit(0)).alias("comparable_count"),
                    (F.col("budget") + F.col("budget") * F.try_divide("_roi_sum", "_n")).alias("expected_revenue"),
                    F.col("revenue").alias("actual_revenue"),
                    F.try_divide(F.col("_wins").cast("double"), "_n").alias("success_rate")))


BACKTEST_SCENARIOS_SQL = over_silver(f"""
, known AS (
    SELECT *, {C.budget_band_sql("budget", (0, 1, 2, 3))} AS b
    FROM silver WHERE budget > 0 AND revenue > 0 AND release_date IS NOT NULL
), rated AS (
    SELECT DISTINCT id, budget, revenue, b, language_name, release_date,
           regexp_replace(p.part, '{C.EDGE_SPACE}', '', 'g') AS genre
    FROM known, unnest(string_split(genres, ',')) AS p(part)
)
SELECT r.id, r.genre, count(k.b) AS comparable_count,
       r.budget + r.budget * avg(k.roi) AS expected_revenue, r.revenue AS actual_revenue,
       CASE WHEN count(k.b) > 0
            THEN count(k.b) FILTER (WHERE k.net_profit > 0) / count(k.b) END AS success_rate
FROM rated r LEFT JOIN known k
  ON k.b = r.b AND k.language_name = r.language_name AND k.release_date < r.release_date
 AND contains(lower(k.genres), lower(r.genre))
GROUP BY r.id, r.genre, r.budget, r.revenue
""".replace("\n, known", ", known", 1))


# Reference SQL (DuckDB dialect): each proposal checked against each movie directly.
SCORE_SCENARIOS_SQL = over_silver(f"""
, band AS (
    SELECT *, {C.budget_band_sql("budget", (0, 1, 2, 3))} AS b
    FROM silver WHERE budget > 0 AND revenue > 0
), props AS (
    SELECT *, CASE WHEN budget IS NOT NULL THEN {C.budget_band_sql("budget", (0, 1, 2, 3))}
              END AS b
    FROM scenarios
)
SELECT p.scenario_id, count(m.b) AS comparable_count, avg(m.roi) AS avg_roi,
       p.budget * avg(m.roi) AS expected_profit,
       p.budget + p.budget * avg(m.roi) AS expected_revenue,
       CASE WHEN count(m.b) > 0
            THEN count(m.b) FILTER (WHERE m.net_profit > 0) / count(m.b) END AS success_rate
FROM props p LEFT JOIN band m
  ON m.b = p.b
 AND (p.language_name IS NULL OR m.language_name = p.language_name)
 AND (p.genre IS NULL OR contains(lower(m.genres), lower(p.genre)))
 AND (p.company IS NULL OR contains(lower(m.production_companies), lower(p.company)))
GROUP BY p.scenario_id, p.budget
ORDER BY p.scenario_id
""".replace("\n, band", ", band", 1))
