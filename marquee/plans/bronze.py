"""Keeping the raw (bronze) table current: appends, compaction and merges.

The raw table is a :class:`~marquee.sources.tables.TableStore`. Each step reads what the
previous step wrote, so every step starts from written data rather than a growing lineage,
and a lost executor only repeats the current step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import clean, ingest
from marquee.sources import landed
from marquee.sources.tables import PARQUET_OPTIONS, TableStore


def bronze_store(spark: SparkSession, root: str, base: str | None = None) -> TableStore:
    """The raw table kept at ``root``; ``base`` is an existing raw dataset it starts from,
    read in place."""
    return TableStore(spark, root, schemas.MOVIES_RAW, options=PARQUET_OPTIONS, base=base)


def seed_bronze(spark: SparkSession, root: str, raw: DataFrame) -> TableStore:
    """A raw table at ``root`` whose first snapshot is a copy of ``raw``."""
    store = bronze_store(spark, root)
    store.replace(raw)
    return store


# Marks a snapshot whose replacement wrote one row per id (appended batches may add more).
COMPACTED = "_COMPACTED"


def compacted_rows(store: TableStore, extra: DataFrame | None = None) -> DataFrame:
    """The compaction of the current snapshot (plus ``extra`` rows), as a plan.

    When the snapshot was itself written by a compaction, only ids that have rows appended
    since (or in ``extra``) can change: those ids are compacted again from their kept row
    and their new rows, and every other kept row passes through a join with the changed
    ids (broadcast when that set is small), so the bulk of the table is not shuffled.
    Otherwise the whole snapshot is compacted. Both give the same table.
    """
    version = store.current_version()
    if version is None or not store.has_mark(version, COMPACTED):
        rows = store.read()
        if extra is not None:
            rows = rows.unionByName(extra.select(*schemas.RAW_COLUMNS))
        return clean.compact_bronze(rows)
    kept = store.read(version, batches=False)
    new = store.read(version, replaced=False)
    if extra is not None:
        new = new.unionByName(extra.select(*schemas.RAW_COLUMNS))
    changed = new.select("id").distinct()
    same_id = kept["id"].eqNullSafe(changed["id"])
    unchanged = kept.join(changed, same_id, "left_anti")
    revisited = kept.join(changed, same_id, "left_semi").unionByName(new)
    return unchanged.unionByName(clean.compact_bronze(revisited))


def _replace_compacted(store: TableStore, rows: DataFrame) -> DataFrame:
    number = store.replace(rows)
    store.mark(number, COMPACTED)
    return store.read(number)


def compact(store: TableStore) -> DataFrame:
    """Replace the raw table with its compaction; the old snapshot stays readable until the
    new one is complete. Returns the new table."""
    return _replace_compacted(store, compacted_rows(store))


def silver_rows(store: TableStore) -> DataFrame:
    """Silver of the current snapshot, as a plan. Until something is appended to a compacted
    snapshot it has one row per id, and the table isn't shuffled."""
    version = store.current_version()
    compacted = (version is not None and store.has_mark(version, COMPACTED)
                 and not store.has_batches(version))
    return clean.clean_movies(store.read(version), compacted=compacted)


def merge_batch(store: TableStore, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw rows: the new table is the compaction of the table and the batch.

    Merging the same batch twice, or batches in another order, gives the same table (up to
    tied rows), because compaction is idempotent and order-free.
    """
    return _replace_compacted(store, compacted_rows(store, batch))


def day_batch(payloads: DataFrame, day: dt.date) -> DataFrame:
    """The raw rows a day's usable detail fetches give."""
    return landed.flatten_details(payloads.filter(F.col("run_date") == F.lit(day))) \
        .select(*schemas.RAW_COLUMNS)


def backfill_load(store: TableStore, pages: DataFrame,
                  as_of: dt.datetime = ingest.DEFAULT_AS_OF) -> DataFrame:
    """Append the thin backfill rows (first arrival per movie) and return them."""
    rows = ingest.backfill_rows(pages, as_of)
    key = f"backfill-{as_of.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S}"
    return store.append(rows, key)


def enrich_backlog(store: TableStore, exports: DataFrame, payloads: DataFrame, path: str,
                   as_of: dt.datetime = ingest.DEFAULT_AS_OF) -> DataFrame:
    """Append the observations of the movies that wait for enrichment; return them with the
    requested ids and reasons, as written to the new table at ``path``."""
    key = f"backlog-{ingest.run_day(as_of):%Y%m%d}"
    # A retried run replaces its own batch, so that batch doesn't shorten the backlog.
    found = ingest.backlog_observations(exports, store.read(exclude=(key,)), payloads, as_of)
    found.write.parquet(path)
    found = found.sparkSession.read.schema(found.schema).parquet(path)
    store.append(found.select(*schemas.RAW_COLUMNS), key)
    return found


def refresh_recent(store: TableStore, payloads: DataFrame,
                   as_of: dt.datetime = ingest.DEFAULT_AS_OF,
                   candidates_from_batches: bool = True) -> DataFrame:
    """Append a fresh observation per raw row of a recent or future release; return them.

    Candidates are the current snapshot's rows (with ``candidates_from_batches=False``, only
    the rows its replacement wrote, as right after a compaction).
    """
    day = ingest.run_day(as_of)
    key = f"refresh-{day:%Y%m%d}"
    # A retried refresh replaces its own batch, so that batch is not a candidate source.
    current = store.read(batches=candidates_from_batches, exclude=(key,))
    rows = ingest.refresh_rows(ingest.refresh_candidates(current, as_of), payloads, as_of)
    return store.append(rows, key)


# Reference SQL (DuckDB dialect): the merge of the default day's fetches into the raw table.
MERGE_BATCH_SQL = f"""
WITH movies_raw AS (
    SELECT {", ".join(schemas.RAW_COLUMNS)} FROM movies_raw
    UNION ALL
    SELECT {", ".join(schemas.RAW_COLUMNS)} FROM ({landed.FLATTENED_FETCHES_SQL})
    WHERE run_date = DATE '{ingest.DEFAULT_AS_OF.date().isoformat()}'
)
{clean.COMPACTED_SQL}
"""
