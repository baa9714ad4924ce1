"""Silver and the saved reports against their reference SQL, on two scales and the odd tables."""

from __future__ import annotations

import os

import pytest
from marquee.jobs import silver as jobs
from marquee.operators import (
    clean, reports,
)

from oracle import assert_same_rows

CASES = [
    ("clean_movies", jobs.clean_movies, clean.SILVER_SQL),
    ("rejected_raw_rows", jobs.rejected_raw_rows, clean.REJECTED_ROWS_SQL),
    ("dedup_disagreements", jobs.dedup_disagreements, clean.DEDUP_DISAGREEMENTS_SQL),
    ("genre_profitability", jobs.genre_profitability, reports.GENRE_PROFITABILITY_SQL),
    ("budget_tier_efficiency", jobs.budget_tier_efficiency, reports.BUDGET_TIER_EFFICIENCY_SQL),
    ("popular_underperformers", jobs.popular_underperformers,
     reports.POPULAR_UNDERPERFORMERS_SQL),
    ("revenue_correlations", jobs.revenue_correlations, reports.REVENUE_CORRELATIONS_SQL),
    ("seasonal_roi", jobs.seasonal_roi, reports.SEASONAL_ROI_SQL),
    ("studio_efficiency", jobs.studio_efficiency, reports.STUDIO_EFFICIENCY_SQL),
    ("language_efficiency", jobs.language_efficiency, reports.LANGUAGE_EFFICIENCY_SQL),
    ("dashboard_export", jobs.dashboard_export, reports.DASHBOARD_EXPORT_SQL),
    ("genre_list", jobs.genre_list, reports.GENRE_LIST_SQL),
    ("country_list", jobs.country_list, reports.COUNTRY_LIST_SQL),
    ("company_list", jobs.company_list, reports.COMPANY_LIST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
