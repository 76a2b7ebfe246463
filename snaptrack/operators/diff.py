"""Change detection between consecutive snapshots.

Plan: the snapshot table is joined with its broadcast calendar (each
date's previous and next date of the same source), shuffled once by
``(source_type, postal_code)`` and scanned with one window ordered by
date. A window group holds at most one row per date, so no code can skew
it. For a row at date ``d`` with calendar neighbours ``p`` and ``n``:

* ``added`` (p -> d) when ``p`` exists and the code's previous row is not
  at ``p``;
* ``removed`` (d -> n) when ``n`` exists and the code's next row is not at
  ``n``; its province is this (earlier) row's;
* city, CSD and location changes (p -> d) when the previous row is at
  ``p``: city compared case-insensitively with null as ``''``, CSD
  case-sensitively with null as ``''``, location when a coordinate moves
  by more than 0.009 (latitude) or 0.012 (longitude) degrees.

A code that leaves and comes back is removed, then added; it is never
compared across the gap. All events of all pairs and sources come out of
one pass, exploded from an array of optional event structs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrack.functions.text import format_double, pair_label
from snaptrack.operators import calendar as cal
from snaptrack.operators.classify import with_subtype
from snaptrack.schemas import CHANGE_COLUMNS, CHANGES
from snaptrack.session import work_folder
from snaptrack.sources.rules import RuleSet

LAT_THRESHOLD = 0.009
LON_THRESHOLD = 0.012

_SIDE = ["province_abbr", "city_name", "csd_code", "latitude", "longitude"]


def _event(kind: str, before, after, old, new, province) -> F.Column:
    return F.struct(F.lit(kind).alias("change_type"), before.alias("snapshot_before"),
                    after.alias("snapshot_after"), old.cast("string").alias("old_value"),
                    new.cast("string").alias("new_value"), province.alias("province_abbr"))


def _location(lat, lon) -> F.Column:
    return F.concat(format_double(lat), F.lit(","), format_double(lon))


def diff_added(before: DataFrame, after: DataFrame, key: str = "postal_code") -> DataFrame:
    """Keys only in the later snapshot (key EXCEPT)."""
    return after.join(before.select(key), key, "left_anti")


def diff_removed(before: DataFrame, after: DataFrame, key: str = "postal_code") -> DataFrame:
    """Keys only in the earlier snapshot."""
    return before.join(after.select(key), key, "left_anti")


def diff_common(before: DataFrame, after: DataFrame, key: str = "postal_code") -> DataFrame:
    """Keys in both snapshots, each side's attributes prefixed ``old_`` and ``new_``."""
    b = before.select(key, *[F.col(c).alias("old_" + c) for c in before.columns if c != key])
    a = after.select(key, *[F.col(c).alias("new_" + c) for c in after.columns if c != key])
    return b.join(a, key)


def unlabelled_events(snapshots: DataFrame, dates: DataFrame,
                      lat_threshold: float = LAT_THRESHOLD,
                      lon_threshold: float = LON_THRESHOLD) -> DataFrame:
    """All change events of the consecutive date pairs in ``dates``, without city-change subtypes.

    ``dates`` is a calendar (``source_type, snapshot_date, prev_date,
    next_date``); only snapshot rows at its dates take part.
    """
    rows = snapshots.select("source_type", "snapshot_date", "postal_code", *_SIDE)
    # NaN coordinates compare like missing ones.
    rows = rows.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double"))
                             for c in ("latitude", "longitude")})
    rows = rows.join(F.broadcast(dates.select("source_type", "snapshot_date", "prev_date",
                                              "next_date")),
                     ["source_type", "snapshot_date"])
    w = Window.partitionBy("source_type", "postal_code").orderBy("snapshot_date")
    rows = rows.select("*", F.lag("snapshot_date").over(w).alias("l_date"),
                       F.lead("snapshot_date").over(w).alias("n_date"),
                       *[F.lag(c).over(w).alias("l_" + c) for c in _SIDE])
    d, p, n = F.col("snapshot_date"), F.col("prev_date"), F.col("next_date")
    common = p.isNotNull() & F.col("l_date").eqNullSafe(p)
    city_diff = (F.lower(F.coalesce("l_city_name", F.lit(""))) !=
                 F.lower(F.coalesce("city_name", F.lit(""))))
    csd_diff = F.coalesce("l_csd_code", F.lit("")) != F.coalesce("csd_code", F.lit(""))
    moved = (F.coalesce(F.abs(F.col("l_latitude") - F.col("latitude")) > lat_threshold, F.lit(False))
             | F.coalesce(F.abs(F.col("l_longitude") - F.col("longitude")) > lon_threshold,
                          F.lit(False)))
    nul = F.lit(None).cast("string")
    prov = F.col("province_abbr")
    candidates = F.array(
        F.when(p.isNotNull() & ~F.col("l_date").eqNullSafe(p), _event("added", p, d, nul, nul, prov)),
        F.when(n.isNotNull() & ~F.col("n_date").eqNullSafe(n),
               _event("removed", d, n, nul, nul, prov)),
        F.when(common & city_diff, _event("city_changed", p, d, F.col("l_city_name"),
                                          F.col("city_name"), prov)),
        F.when(common & csd_diff, _event("csd_changed", p, d, F.col("l_csd_code"),
                                         F.col("csd_code"), prov)),
        F.when(common & moved, _event("location_shifted", p, d,
                                      _location(F.col("l_latitude"), F.col("l_longitude")),
                                      _location(F.col("latitude"), F.col("longitude")), prov)),
    )
    return rows.select("postal_code", "source_type",
                       F.explode(F.array_compact(candidates)).alias("e")).select(
        "postal_code", "source_type", "e.*", F.substring("postal_code", 1, 3).alias("fsa"))


def events_from_calendar(snapshots: DataFrame, dates: DataFrame, rules: RuleSet,
                         **thresholds) -> DataFrame:
    """All change events of the consecutive date pairs listed in ``dates``, with subtypes.

    The events are written to the shared work folder before they are labelled: labelling reads
    them twice, and the snapshots must not be shuffled twice for it.
    """
    found = unlabelled_events(snapshots, dates, **thresholds)
    path = work_folder(found.sparkSession, "events")
    found.write.parquet(path)
    events = found.sparkSession.read.schema(found.schema).parquet(path)
    events = with_subtype(events, rules, only_when=F.col("change_type") == "city_changed")
    return events.select(*CHANGE_COLUMNS)


def diff_all_pairs(snapshots: DataFrame, rules: RuleSet, sources: list[str] | None = None,
                   **thresholds) -> DataFrame:
    """Events of every consecutive date pair of each source (all sources by default)."""
    if sources is not None:
        snapshots = snapshots.where(F.col("source_type").isin(sources))
    dates = cal.calendar(snapshots)
    return events_from_calendar(snapshots, dates, rules, **thresholds)


def latest_pair(snapshots: DataFrame, source_type: str):
    """The two latest snapshot dates of a source, or None if it has fewer."""
    dates = sorted(r["snapshot_date"] for r in cal.source_dates(
        snapshots.where(F.col("source_type") == source_type)).collect())
    return (dates[-2], dates[-1]) if len(dates) >= 2 else None


def diff_snapshots(snapshots: DataFrame, rules: RuleSet, source_type: str, before=None,
                   after=None, **thresholds) -> DataFrame:
    """Events between two snapshots of one source (default: its two latest).

    If either snapshot is empty the result is empty, rather than a mass of
    additions or removals.
    """
    spark = snapshots.sparkSession
    src = snapshots.where(F.col("source_type") == source_type)
    if before is None or after is None:
        pair = latest_pair(snapshots, source_type)
        if pair is None:
            return spark.createDataFrame([], CHANGES)
        before, after = pair
    present = {r["snapshot_date"] for r in cal.source_dates(
        src.where(F.col("snapshot_date").isin([F.lit(before).cast("date"),
                                                F.lit(after).cast("date")]))).collect()}
    dates = cal.pair_calendar(spark, source_type, _as_date(before), _as_date(after))
    if len(present) < 2:
        return spark.createDataFrame([], CHANGES)
    return events_from_calendar(src, dates, rules, **thresholds)


def _as_date(v) -> datetime.date:
    if isinstance(v, datetime.date):
        return v
    return datetime.date.fromisoformat(str(v))


def pair_counts(events: DataFrame) -> DataFrame:
    """Event count per source and date pair, labelled ``before->after``."""
    return (events.groupBy("source_type", "snapshot_before", "snapshot_after")
            .agg(F.count("*").alias("changes"))
            .withColumn("pair", pair_label("snapshot_before", "snapshot_after"))
            .orderBy("source_type", "snapshot_before"))
