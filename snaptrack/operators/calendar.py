"""Snapshot calendars: the small, bounded metadata every job plans around.

A calendar lists the distinct ``(source_type, snapshot_date)`` pairs of a
snapshot table with each date's neighbours. A source has at most one entry
for each day, however many rows it has, so the calendar is collected and
broadcast as a literal relation; joining it onto the large table never
shuffles the large table by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def source_dates(snapshots: DataFrame, include_merged: bool = True) -> DataFrame:
    """Distinct ``(source_type, snapshot_date)`` as a small local relation."""
    df = snapshots
    if not include_merged:
        df = df.where(F.col("source_type") != "merged")
    dates = df.select("source_type", "snapshot_date").distinct()
    return df.sparkSession.createDataFrame(dates.collect(), dates.schema)


CALENDAR_SCHEMA = ("source_type string, snapshot_date date, prev_date date, next_date date, "
                   "date_idx int, is_latest int")


def calendar(snapshots: DataFrame, include_merged: bool = True) -> DataFrame:
    """Per source: each snapshot date with its previous and next date.

    The neighbours of this small list are worked out locally.
    """
    dates = source_dates(snapshots, include_merged).collect()
    by_source: dict = {}
    for r in dates:
        by_source.setdefault(r["source_type"], []).append(r["snapshot_date"])
    rows = []
    for src, ds in sorted(by_source.items()):
        ds = sorted(ds)
        for i, d in enumerate(ds):
            rows.append((src, d, ds[i - 1] if i > 0 else None,
                         ds[i + 1] if i + 1 < len(ds) else None, i + 1,
                         1 if i + 1 == len(ds) else 0))
    return snapshots.sparkSession.createDataFrame(rows, CALENDAR_SCHEMA)


def pair_calendar(spark, source_type: str, before, after) -> DataFrame:
    """Calendar of a single chosen date pair of one source."""
    rows = [(source_type, before, None, after, 1, 0), (source_type, after, before, None, 2, 1)]
    return spark.createDataFrame(
        rows, "source_type string, snapshot_date date, prev_date date, next_date date, "
              "date_idx int, is_latest int")


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Each source's distinct dates in order, the latest one marked."""
    return (calendar(snapshots).select("source_type", "snapshot_date", "is_latest")
            .orderBy("source_type", "snapshot_date"))


def merged_dates(snapshots: DataFrame) -> DataFrame:
    """The merged dates: every distinct date of the real sources."""
    return (source_dates(snapshots, include_merged=False)
            .select(F.col("snapshot_date").alias("merged_date")).distinct())


def asof_align(snapshots: DataFrame) -> DataFrame:
    """For each merged date, each source's latest snapshot date on or before it.

    A source with no snapshot yet is absent for that date; nothing expires.
    Each source's last date is carried forward over the calendar.
    """
    dates: dict = {}
    for r in source_dates(snapshots, include_merged=False).collect():
        dates.setdefault(r["snapshot_date"], []).append(r["source_type"])
    rows, latest = [], {}
    for day in sorted(dates):
        latest.update(dict.fromkeys(dates[day], day))
        rows += [(day, source, last) for source, last in sorted(latest.items())]
    return snapshots.sparkSession.createDataFrame(
        rows, "merged_date date, source_type string, snapshot_date date")
