"""Data-quality audits over stored snapshots and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrack.functions.postal import expected_province
from snaptrack.functions.text import name_key
from snaptrack.operators import calendar as cal
from snaptrack.operators.diff import unlabelled_events
from snaptrack.operators.merge import merge_snapshots
from snaptrack.schemas import CHANGE_COLUMNS


def reappeared_codes(snapshots: DataFrame) -> DataFrame:
    """Codes that vanish from a source and come back, one row per gap.

    Each row is placed on its source's calendar (date index and next
    date); a window per (source, code), at most one row per date, finds
    rows whose previous appearance is more than one date back.
    """
    dates = cal.calendar(snapshots)
    rows = (snapshots.select("source_type", "postal_code", "snapshot_date")
            .join(F.broadcast(dates.select("source_type", "snapshot_date", "date_idx",
                                           "next_date")), ["source_type", "snapshot_date"]))
    w = Window.partitionBy("source_type", "postal_code").orderBy("date_idx")
    rows = rows.select("*", F.lag("date_idx").over(w).alias("l_idx"),
                       F.lag("next_date").over(w).alias("gone_date"))
    return (rows.where(F.col("date_idx") - F.col("l_idx") > 1)
            .select("source_type", "postal_code", "gone_date",
                    F.col("snapshot_date").alias("back_date"),
                    (F.col("date_idx") - F.col("l_idx") - 1).cast("long").alias("missed")))


def carried_forward_codes(snapshots: DataFrame) -> DataFrame:
    """Codes active only through an older source snapshot carried forward.

    A code qualifies when it is in at least one source's latest snapshot
    but has no row on the table's newest date.
    """
    dates = cal.calendar(snapshots)
    newest = dates.agg(F.max("snapshot_date").alias("d")).first()["d"]
    rows = snapshots.join(F.broadcast(dates.select("source_type", "snapshot_date", "is_latest")),
                          ["source_type", "snapshot_date"])
    per_code = rows.groupBy("postal_code").agg(
        F.max("snapshot_date").alias("last_seen"),
        F.max((F.col("snapshot_date") == F.lit(newest)).cast("int")).alias("_on_newest"),
        F.array_sort(F.collect_set(F.when(F.col("is_latest") == 1, F.col("source_type"))))
        .alias("_latest_in"))
    return (per_code.where((F.size("_latest_in") > 0) & (F.col("_on_newest") == 0))
            .select("postal_code", "last_seen", F.array_join("_latest_in", ",").alias("sources")))


def city_change_pairs(changes: DataFrame, source: str = "merged") -> DataFrame:
    """Recurring city-name changes by name key, ranked by codes affected."""
    rows = changes.where((F.col("source_type") == source)
                         & (F.col("change_type") == "city_changed")
                         & F.col("old_value").isNotNull() & (F.col("old_value") != "")
                         & F.col("new_value").isNotNull() & (F.col("new_value") != ""))
    keyed = rows.select(name_key("old_value").alias("old_key"), name_key("new_value").alias("new_key"),
                        "postal_code", "province_abbr").where(F.col("old_key") != F.col("new_key"))
    p = F.col("province_abbr")
    return (keyed.groupBy("old_key", "new_key").agg(
        F.count("*").alias("events"), F.count_distinct("postal_code").alias("codes"),
        F.count_distinct(F.when(p.isNotNull() & (p != ""), p)).alias("provinces"))
        .orderBy(F.col("codes").desc(), "old_key", "new_key"))


def fsa_churn(changes: DataFrame) -> DataFrame:
    """Additions and removals per source, FSA and date pair."""
    t = F.col("change_type")
    return (changes.where(t.isin("added", "removed"))
            .groupBy("source_type", "fsa", "snapshot_before", "snapshot_after")
            .agg(F.count_if(t == "added").alias("added"), F.count_if(t == "removed").alias("removed"))
            .withColumn("net", F.col("added") - F.col("removed")))


def duplicate_events(changes: DataFrame) -> DataFrame:
    """Event rows stored more than once (all columns equal, nulls equal)."""
    return (changes.groupBy(*CHANGE_COLUMNS).agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def province_mismatch(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows whose province is missing or differs from the code's."""
    exp = expected_province("postal_code")
    p = F.col("province_abbr")
    return (snapshots.select("source_type", "snapshot_date", "postal_code", "province_abbr",
                             exp.alias("expected"))
            .where(p.isNull() | (p == "") | ~p.eqNullSafe(F.col("expected"))))


def reconcile_changes(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Events that are not stored exactly once although the snapshots imply them, or the reverse.

    ``status``: ``missing``, ``unexpected`` or ``repeated``. Expected and stored events are
    counted together by one aggregate; events are the same if all but subtype, province and FSA
    are equal. After a rebuild of the events there are no rows.
    """
    same = ["postal_code", "source_type", "snapshot_before", "snapshot_after", "change_type",
            "old_value", "new_value"]
    real = snapshots.where(F.col("source_type") != "merged")
    merged_dates = cal.calendar(cal.merged_dates(real).select(
        F.lit("merged").alias("source_type"), F.col("merged_date").alias("snapshot_date")))
    expected = (unlabelled_events(real, cal.calendar(real))
                .unionByName(unlabelled_events(merge_snapshots(real), merged_dates)))
    count = lambda rows, implied, stored: rows.select(
        *same, F.lit(implied).alias("implied"), F.lit(stored).cast("long").alias("stored"))
    both = (count(expected, 1, 0).unionByName(count(changes, 0, 1)).groupBy(*same)
            .agg(F.max("implied").alias("implied"), F.sum("stored").alias("stored_rows")))
    status = (F.when(F.col("implied") == 0, "unexpected").when(F.col("stored_rows") == 0, "missing")
              .when(F.col("stored_rows") > 1, "repeated"))
    return both.select(*same, "stored_rows", status.alias("status")).where("status IS NOT NULL")
