"""The named SQL views over the raw table, for users who query with SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import clean, dashboard, monitor

SILVER_VIEW = "dim_movies_cleaned"
BRIDGE_VIEW = "lk_genre_analysis"
SCORECARD_VIEW = "v_automation_scorecard"


def register_views(spark: SparkSession, raw: DataFrame,
                   as_of: dt.datetime = monitor.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Create or replace the silver view, the movie-genre bridge view and the scorecard
    view over ``raw``; returns them by name. Views are plans, evaluated when queried."""
    silver = clean.clean_movies(raw)
    views = {
        SILVER_VIEW: silver,
        BRIDGE_VIEW: dashboard.genre_bridge(silver),
        SCORECARD_VIEW: monitor.ingest_scorecard(spark, raw, silver, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
