"""Merging sources as of every date.

For every date any real source has a snapshot (a *merged date*), each
source contributes its latest snapshot on or before it; nothing expires.
The as-of alignment runs on the bounded calendar only. The rows are dealt
out by code, joined to the broadcast alignment (each snapshot row is carried
to every merged date it covers) and reduced per ``(merged date, code)``: each
field takes, on its own, the first non-null value by source priority. A group
holds at most one row per source, so codes cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrack.functions.postal import with_code_parts
from snaptrack.operators import calendar as cal
from snaptrack.schemas import SNAPSHOT_COLUMNS

# Field priority of the sources when merging: lower wins; unknown sources
# come last, in name order.
SOURCE_PRIORITY = {"geocoder": 0, "geonames": 1, "nar": 2}
OTHER_PRIORITY = 99

MERGED_FIELDS = ["province_abbr", "city_name", "latitude", "longitude", "csd_code",
                 "address_count"]


def priority_rank(source, priority: dict | None = None) -> F.Column:
    """Sortable priority of a source: (rank, name)."""
    priority = priority or SOURCE_PRIORITY
    src = F.col(source) if isinstance(source, str) else source
    rank = F.lit(OTHER_PRIORITY)
    for name, r in sorted(priority.items(), key=lambda kv: kv[1], reverse=True):
        rank = F.when(src == name, F.lit(r)).otherwise(rank)
    return F.struct(rank.alias("rank"), src.alias("name"))


def carried_rows(snapshots: DataFrame, aligned: DataFrame | None = None) -> DataFrame:
    """Real-source snapshot rows, each repeated for every merged date it covers."""
    real = snapshots.where(F.col("source_type") != "merged")
    if aligned is None:
        aligned = cal.asof_align(snapshots)
    return real.join(F.broadcast(aligned), ["source_type", "snapshot_date"])


def priority_coalesce(rows: DataFrame, keys: list[str], fields: list[str] | None = None,
                      priority: dict | None = None) -> DataFrame:
    """Per key, each field's first non-null value by source priority ('' counts)."""
    fields = fields or MERGED_FIELDS
    rank = priority_rank("source_type", priority)
    return rows.groupBy(*keys).agg(*[
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c) for c in fields])


def merge_snapshots(snapshots: DataFrame, priority: dict | None = None,
                    from_date=None) -> DataFrame:
    """Merged snapshots for every merged date (from ``from_date`` on), labelled ``merged``."""
    aligned = cal.asof_align(snapshots)
    if from_date is not None:
        aligned = aligned.where(F.col("merged_date") >= F.lit(from_date).cast("date"))
    # Dealt out before they are carried: fewer rows move, and they are sorted only once.
    rows = carried_rows(snapshots.repartition("postal_code"), aligned)
    merged = priority_coalesce(rows, ["merged_date", "postal_code"], priority=priority)
    out = merged.select("postal_code", F.col("merged_date").alias("snapshot_date"),
                        F.lit("merged").alias("source_type"), *MERGED_FIELDS)
    return with_code_parts(out).select(*SNAPSHOT_COLUMNS)


def carry_ends(snapshots: DataFrame) -> DataFrame:
    """Per real (source, date): the last merged date its snapshot is carried to.

    A snapshot at date ``d`` is the source's latest on or before every merged
    date from ``d`` up to (not including) the source's next date; the latest
    snapshot of a source carries to the newest merged date. Computed on the
    bounded calendar.
    """
    dates = cal.calendar(snapshots, include_merged=False)
    merged = sorted({r["snapshot_date"] for r in dates.collect()})
    rows = []
    for r in dates.collect():
        nxt = r["next_date"]
        covered = [m for m in merged if m >= r["snapshot_date"] and (nxt is None or m < nxt)]
        rows.append((r["source_type"], r["snapshot_date"], covered[-1]))
    return snapshots.sparkSession.createDataFrame(
        rows, "source_type string, snapshot_date date, carried_until date")


def latest_merged_values(snapshots: DataFrame, fields: list[str],
                         priority: dict | None = None) -> DataFrame:
    """Each code's field values in its newest merged snapshot, without building the merge.

    The newest merged date of a code is the latest ``carried_until`` of its
    rows; the sources carrying the code there are exactly the rows with
    that ``carried_until``. Each field is the first non-null among them by
    priority, or null when all are null. One aggregate per code over the
    snapshot rows, which are never repeated per merged date.
    """
    real = snapshots.where(F.col("source_type") != "merged")
    rows = real.join(F.broadcast(carry_ends(snapshots)), ["source_type", "snapshot_date"])
    rank = priority_rank("source_type", priority)

    def newest(c: str) -> F.Column:
        # Newest carry end first; there, a non-null value by source priority
        # (ties by source name, as in the merge).
        key = F.struct(F.negative(F.unix_date("carried_until")).alias("_d"),
                       F.col(c).isNull().alias("_null"), rank["rank"].alias("_r"),
                       rank["name"].alias("_n"))
        return F.min_by(F.col(c), key).alias(c)

    return rows.groupBy("postal_code").agg(
        F.max("carried_until").alias("merged_date"), *[newest(c) for c in fields])


def source_disagreement(snapshots: DataFrame) -> DataFrame:
    """Codes whose carried-forward sources name different cities at a merged date.

    Cities are compared lower-cased with null as ``''``; the result shows
    each source's original value and how many sources have the code.
    """
    rows = carried_rows(snapshots)
    key = F.lower(F.coalesce("city_name", F.lit("")))

    def city_of(src):
        return F.max(F.when(F.col("source_type") == src, F.col("city_name"))).alias(f"{src}_city")

    grouped = rows.groupBy("merged_date", "postal_code").agg(
        city_of("geocoder"), city_of("geonames"), city_of("nar"),
        F.count("*").cast("int").alias("n_sources"),
        F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    return (grouped.where((F.col("n_sources") >= 2) & (F.col("_lo") != F.col("_hi")))
            .drop("_lo", "_hi"))
