"""Lifecycle summary: one row per code ever seen.

One ``groupBy('postal_code')`` folds first/last seen, the newest row's
attributes and the contributing sources into a single aggregate; only the
event count needs a join (a pre-aggregated count per code, so the join is
one-to-one). If merged snapshots exist, the lifespan, attributes and event
count use only merged rows and merged events; ``sources`` always lists the
real sources seen over all time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrack.functions.postal import with_code_parts
from snaptrack.operators import calendar as cal
from snaptrack.operators.merge import priority_rank
from snaptrack.schemas import SUMMARY_COLUMNS


def has_merged(snapshots: DataFrame) -> bool:
    return len(snapshots.where(F.col("source_type") == "merged").limit(1).collect()) > 0


def latest_date(snapshots: DataFrame):
    dates = cal.source_dates(snapshots).agg(F.max("snapshot_date").alias("d")).first()
    return dates["d"] if dates else None


def lifecycle_summary(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    merged = has_merged(snapshots)
    newest = latest_date(snapshots)
    in_scope = F.col("source_type") == "merged" if merged else F.lit(True)
    # Newest row wins; same-date ties go to the source with the best priority.
    rank = priority_rank("source_type")
    order = F.struct(F.col("snapshot_date"), F.negative(rank["rank"]).alias("r"),
                     F.col("source_type"))
    attrs = F.struct("province_abbr", "city_name", "latitude", "longitude")
    scoped = F.when(in_scope, F.lit(True))
    agg = snapshots.groupBy("postal_code").agg(
        F.min(F.when(in_scope, F.col("snapshot_date"))).alias("first_seen"),
        F.max(F.when(in_scope, F.col("snapshot_date"))).alias("last_seen"),
        F.max_by(attrs, F.when(in_scope, order)).alias("_latest"),
        F.array_sort(F.collect_set(F.when(F.col("source_type") != "merged",
                                          F.col("source_type")))).alias("_real"),
        F.max(scoped).alias("_in_scope"))
    agg = agg.where(F.col("_in_scope"))
    event_scope = changes.where(F.col("source_type") == "merged") if merged else changes
    counts = event_scope.groupBy("postal_code").agg(F.count("*").alias("total_changes"))
    out = agg.join(counts, "postal_code", "left").select(
        "postal_code", "first_seen", "last_seen",
        F.when(F.col("last_seen") == F.lit(newest), 1).otherwise(0).cast("int").alias("is_active"),
        "_latest.*",
        F.coalesce("total_changes", F.lit(0)).cast("long").alias("total_changes"),
        F.when(F.size("_real") > 0, F.array_join("_real", ",")).otherwise(F.lit("merged"))
        .alias("sources"))
    return with_code_parts(out).select(*SUMMARY_COLUMNS)
