"""The scheduled daily job, its restart and its replay over a range of days.

In order: discover the day's recent releases and append their enriched observations to the
raw table; replace the raw table with its compaction; write the silver table of the
compacted table and publish the four extracts from it; then append fresh observations of
recent releases.

Every step records that it finished with a marker under the raw table's ``_runs`` folder.
Running the job again for the same day skips finished steps, so a run that stopped
part-way ends as if it had finished once. Appends are keyed by day and step and replace
their own batch, so a step repeated after a stop between its write and its marker does not
add rows twice; compaction and publishing are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.operators import clean, ingest
from marquee.plans import bronze as bronze_plans
from marquee.plans import publish
from marquee.sources.tables import TableStore, path_exists, touch

STEPS = ("append_enriched", "compact", "publish", "refresh")


def _marker(store: TableStore, day: dt.date, step: str) -> str:
    return f"{store.root}/_runs/{day:%Y-%m-%d}/{step}.done"


def daily_ingest_run(spark: SparkSession, store: TableStore, pages: DataFrame,
                     payloads: DataFrame, aliases: DataFrame, extracts_root: str,
                     as_of: dt.datetime = ingest.DEFAULT_AS_OF,
                     stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the daily job for ``as_of``'s UTC day and return the raw table.

    ``stop_after`` ends the run after the named step, leaving the rest for a later call.
    If publishing fails the refresh does not run and the error propagates.
    """
    day = ingest.run_day(as_of)

    def run(step: str, action) -> bool:
        marker = _marker(store, day, step)
        if not path_exists(spark, marker):
            action()
            touch(spark, marker)
        return stop_after == step

    def append_enriched():
        ids = ingest.discover_recent(pages, as_of)
        enriched = ingest.enrich_ids(ids, payloads, as_of).select(*schemas.RAW_COLUMNS)
        store.append(enriched, f"enriched-{day:%Y%m%d}")

    def compact():
        bronze_plans.compact(store)

    def publish_all():
        # Silver is written once per run; the extracts are derived from the written table.
        silver = publish.materialize_silver(spark, bronze_plans.silver_rows(store),
                                            f"{store.root}/_silver")
        publish.publish_extracts(spark, silver, aliases, extracts_root, persist=False)

    def refresh():
        bronze_plans.refresh_recent(store, payloads, as_of, candidates_from_batches=False)

    for step, action in zip(STEPS, (append_enriched, compact, publish_all, refresh)):
        if run(step, action):
            break
    return store.read()


def replay_daily_runs(spark: SparkSession, store: TableStore, pages: DataFrame,
                      payloads: DataFrame, aliases: DataFrame, extracts_root: str,
                      first: dt.date, last: dt.date) -> DataFrame:
    """Run the daily job for every day from ``first`` to ``last`` in order, each day on the
    table the previous day left; returns the final raw table."""
    day = first
    while day <= last:
        as_of = dt.datetime(day.year, day.month, day.day, 3, 0, 0, tzinfo=dt.timezone.utc)
        daily_ingest_run(spark, store, pages, payloads, aliases, extracts_root, as_of)
        day += dt.timedelta(days=1)
    return store.read()


# Reference SQL (DuckDB dialect) for the daily job and its replay.

def daily_run_sql(day: dt.date, source: str = "movies_raw") -> str:
    """The raw table after the daily job for ``day`` over the raw rows in ``source``."""
    raw = ", ".join(schemas.RAW_COLUMNS)
    return f"""
WITH b1 AS (
    SELECT {raw} FROM {source}
    UNION ALL SELECT {raw} FROM ({ingest.enrich_ids_sql(day)})
), b2 AS ({clean.compacted_sql("b1")})
SELECT * FROM b2
UNION ALL {ingest.refresh_rows_sql(day, "b2")}
"""


def replay_sql(first: dt.date, last: dt.date) -> str:
    """The raw table after the daily job for every day from ``first`` to ``last``."""
    steps, source, day = [], "movies_raw", first
    while day <= last:
        name = f"day_{day:%Y%m%d}"
        steps.append(f"{name} AS ({daily_run_sql(day, source)})")
        source, day = name, day + dt.timedelta(days=1)
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {source}"


DAILY_INGEST_RUN_SQL = daily_run_sql(ingest.DEFAULT_AS_OF.date())
REPLAY_DAILY_RUNS_SQL = replay_sql(dt.date(2026, 6, 24), dt.date(2026, 6, 30))
