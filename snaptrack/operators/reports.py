"""Reports over stored snapshots and events: filters, rollups, pivots, feeds.

Every report is a lazy DataFrame. Scalars a report depends on (a source's
latest date) come from the bounded calendar and enter the plan as
literals, so they prune partitions. One-row headline reports fold all
their counts into a single global aggregate over a tagged union rather
than joining one-row frames.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrack.functions.postal import province_name
from snaptrack.functions.text import REAL_SUBTYPES, pair_label, period_label, subtype_group
from snaptrack.operators import calendar as cal
from snaptrack.operators.merge import latest_merged_values
from snaptrack.schemas import CHANGE_COLUMNS

HEADLINE_TYPES = ["added", "removed", "city_changed"]


def _given(v) -> bool:
    return v is not None and v != ""


# ------------------------------------------------------------------ filters

def filter_changes(changes: DataFrame, source: str | None = "nar", change_type=None,
                   change_subtype=None, province=None, fsa=None, from_date=None,
                   to_date=None) -> DataFrame:
    """Events matching every given filter; ``''`` or None means absent.

    ``fsa`` is upper-cased; ``province`` is exact. Date bounds are
    inclusive and apply to ``snapshot_after``.
    """
    cond = F.lit(True)
    if _given(source):
        cond = cond & (F.col("source_type") == source)
    if _given(change_type):
        cond = cond & (F.col("change_type") == change_type)
    if _given(change_subtype):
        cond = cond & (F.col("change_subtype") == change_subtype)
    if _given(province):
        cond = cond & (F.col("province_abbr") == province)
    if _given(fsa):
        cond = cond & (F.col("fsa") == fsa.upper())
    if _given(from_date):
        cond = cond & (F.col("snapshot_after") >= F.lit(from_date).cast("date"))
    if _given(to_date):
        cond = cond & (F.col("snapshot_after") <= F.lit(to_date).cast("date"))
    return changes.where(cond)


def substantive_only(changes: DataFrame) -> DataFrame:
    """Drop city changes labelled as technical noise; keep everything else."""
    sub = F.col("change_subtype")
    return changes.where(sub.isNull() | sub.isin(REAL_SUBTYPES))


def filter_substantive(changes: DataFrame, source: str = "nar") -> DataFrame:
    return substantive_only(filter_changes(changes, source))


def code_pattern(text: str) -> str:
    """LIKE pattern for a code search: ``%`` and ``_`` stay wildcards."""
    t = text.upper().replace(" ", "").replace("\\", "\\\\")
    return f"%{t}%"


def search_code(changes: DataFrame, text: str, source: str = "nar") -> DataFrame:
    return filter_changes(changes, source).where(F.col("postal_code").like(code_pattern(text)))


# -------------------------------------------------------------------- feeds

def city_change_feed(changes: DataFrame) -> DataFrame:
    """Merged city changes as ``pc, date, prov, fsa, old, new, sub``."""
    return (changes.where((F.col("source_type") == "merged")
                          & (F.col("change_type") == "city_changed"))
            .select(F.col("postal_code").alias("pc"), F.col("snapshot_after").alias("date"),
                    F.col("province_abbr").alias("prov"), "fsa",
                    F.coalesce("old_value", F.lit("")).alias("old"),
                    F.coalesce("new_value", F.lit("")).alias("new"),
                    F.coalesce("change_subtype", F.lit("")).alias("sub"))
            .orderBy("date", "pc"))


def search_feed(changes: DataFrame, text: str = "", province=None, subtype=None) -> DataFrame:
    """City-change feed rows containing ``text`` (case-insensitive) in any field."""
    feed = city_change_feed(changes)
    t = (text or "").lower()
    cond = F.lit(True)
    if t:
        cond = F.coalesce(F.exists(
            F.array("pc", "old", "new", "prov", "fsa"),
            lambda v: F.coalesce(F.lower(v).contains(t), F.lit(False))), F.lit(False))
    if _given(province):
        cond = cond & (F.col("prov") == province)
    if _given(subtype):
        cond = cond & (F.col("sub") == subtype)
    return feed.where(cond).orderBy("date", "pc")


def latest_merged_city(snapshots: DataFrame, merged: DataFrame | None = None) -> DataFrame:
    """Each code's city in its newest merged snapshot.

    From stored merged snapshots when given; otherwise derived from the
    source snapshots directly, without building every merged date.
    """
    if merged is None:
        return latest_merged_values(snapshots, ["city_name"]).select(
            "postal_code", F.col("city_name").alias("city"))
    return merged.groupBy("postal_code").agg(
        F.max_by("city_name", "snapshot_date").alias("city"))


def _event_feed(changes: DataFrame, snapshots: DataFrame, kind: str, null_city: str | None,
                merged: DataFrame | None = None) -> DataFrame:
    events = changes.where((F.col("source_type") == "merged") & (F.col("change_type") == kind))
    cities = latest_merged_city(snapshots, merged).withColumn("_known", F.lit(True))
    out = events.join(cities, "postal_code", "left")
    city = F.when(F.col("_known").isNull(), F.lit(""))
    city = city.otherwise(F.coalesce("city", F.lit(null_city)) if null_city is not None
                          else F.col("city"))
    return (out.select(F.col("postal_code").alias("pc"), F.col("snapshot_after").alias("date"),
                       F.col("province_abbr").alias("prov"), city.alias("city"), "fsa")
            .orderBy("date", "pc"))


def added_feed(changes: DataFrame, snapshots: DataFrame, merged: DataFrame | None = None):
    """Merged additions with the code's latest merged city (null stays null)."""
    return _event_feed(changes, snapshots, "added", None, merged)


def removed_feed(changes: DataFrame, snapshots: DataFrame, merged: DataFrame | None = None):
    """Merged removals with the code's last merged city (null gives '')."""
    return _event_feed(changes, snapshots, "removed", "", merged)


def feed_provinces(changes: DataFrame, change_type: str = "city_changed") -> DataFrame:
    p = F.col("province_abbr")
    return (changes.where((F.col("source_type") == "merged")
                          & (F.col("change_type") == change_type) & p.isNotNull() & (p != ""))
            .select("province_abbr").distinct().orderBy("province_abbr"))


def attach_province_name(snapshots: DataFrame) -> DataFrame:
    return (snapshots.select("province_abbr").distinct()
            .withColumn("province_name", province_name("province_abbr")))


# ------------------------------------------------------------------ paging

def page_order() -> list:
    """Newest first, then type and code, then the other columns for a total order."""
    return [F.col("snapshot_after").desc(), F.col("change_type"), F.col("postal_code")] + [
        F.col(c).asc_nulls_last() for c in CHANGE_COLUMNS
        if c not in ("snapshot_after", "change_type", "postal_code")]


def page_changes(changes: DataFrame, page: int = 1, per_page: int = 50, search: str = "",
                 **filters) -> DataFrame:
    """One page of matching events, newest first, with ``total`` and ``pages``.

    The page is a top-k (sort limited to ``page * per_page`` rows per
    task); the total is a count of the same filter.
    """
    if page < 1:
        raise ValueError("page must be >= 1")
    if not 1 <= per_page <= 500:
        raise ValueError("per_page must be between 1 and 500")
    rows = filter_changes(changes, **filters)
    if _given(search):
        rows = rows.where(F.col("postal_code").like(code_pattern(search)))
    total = rows.count()
    pages = math.ceil(total / per_page)
    return (rows.orderBy(*page_order()).offset((page - 1) * per_page).limit(per_page)
            .withColumn("total", F.lit(total).cast("long"))
            .withColumn("pages", F.lit(pages).cast("long")))


def page_export(changes: DataFrame, search: str = "", limit: int = 500, **filters) -> DataFrame:
    """The quick export of a filtered view: its first ``limit`` events, newest first.

    Eight columns (the province named ``province``, missing old and new
    values as ``''``), in page order; ``limit`` is at most 500, one page.
    """
    page = page_changes(changes, page=1, per_page=limit, search=search, **filters)
    return page.select("postal_code", "change_type", F.col("province_abbr").alias("province"),
                       "fsa", "snapshot_before", "snapshot_after",
                       F.coalesce("old_value", F.lit("")).alias("old_value"),
                       F.coalesce("new_value", F.lit("")).alias("new_value"))


# ----------------------------------------------------------------- lookups

def code_history(snapshots: DataFrame, changes: DataFrame, code: str,
                 summary: DataFrame | None = None) -> dict[str, DataFrame]:
    """A code's snapshots in every source, its events and its summary row.

    Without a stored summary, the code's summary row is derived from its
    own snapshots and events (the filter on the code reaches the scans).
    """
    code = code.replace(" ", "").upper()
    snaps = snapshots.where(F.col("postal_code") == code)
    events = changes.where(F.col("postal_code") == code)
    if summary is None:
        from snaptrack.operators.lifecycle import lifecycle_summary

        summary = lifecycle_summary(snapshots, changes)
    return {
        "snapshots": snaps.orderBy("snapshot_date", "source_type"),
        "changes": events.orderBy("snapshot_after"),
        "summary": summary.where(F.col("postal_code") == code),
    }


def fsa_drilldown(snapshots: DataFrame, changes: DataFrame, fsa: str, source: str = "nar",
                  snapshot_date=None) -> dict:
    """An FSA's codes at one date (default: the source's latest) and all its events."""
    fsa = fsa.upper()
    if snapshot_date is None:
        latest = (cal.source_dates(snapshots.where(F.col("source_type") == source))
                  .agg(F.max("snapshot_date").alias("d")).first())
        snapshot_date = latest["d"] if latest else None
    codes = (snapshots.where((F.col("source_type") == source) & (F.col("fsa") == fsa)
                             & (F.col("snapshot_date") == F.lit(snapshot_date).cast("date")))
             .select("postal_code", "province_abbr", "city_name", "csd_code", "latitude",
                     "longitude", "address_count").orderBy("postal_code"))
    events = (changes.where((F.col("source_type") == source) & (F.col("fsa") == fsa))
              .orderBy(F.col("snapshot_after").desc(), "postal_code"))
    totals = codes.agg(F.count("*").alias("total_codes")).crossJoin(
        events.agg(F.count("*").alias("total_changes")))
    return {"codes": codes, "changes": events, "snapshot_date": snapshot_date, "totals": totals}


def lookup(snapshots: DataFrame, changes: DataFrame, text: str, source: str = "nar",
           limit: int = 100) -> dict:
    """One search box: up to 3 characters drill into an FSA, longer text opens a code."""
    t = "".join(text.split()).upper()
    if len(t) <= 3:
        d = fsa_drilldown(snapshots, changes, t, source)
        return {"kind": "fsa", "codes": d["codes"].limit(limit),
                "changes": d["changes"].limit(limit), "total_codes": d["codes"],
                "total_changes": d["changes"]}
    h = code_history(snapshots, changes, t)
    return {"kind": "code", **h}


# ---------------------------------------------------------------- rollups

def snapshot_counts(snapshots: DataFrame) -> DataFrame:
    return (snapshots.groupBy("source_type", "snapshot_date")
            .agg(F.count("*").alias("postal_code_count")).orderBy("source_type", "snapshot_date"))


def load_audit(snapshots: DataFrame) -> DataFrame:
    """Per stored snapshot: rows it represents (sum of address counts) and codes."""
    return snapshots.groupBy("source_type", F.col("snapshot_date").alias("reference_date")).agg(
        F.sum("address_count").cast("long").alias("row_count"),
        F.count_distinct("postal_code").alias("unique_pc_count"))


def source_overview(snapshots: DataFrame, source: str = "nar", province=None) -> DataFrame:
    """Distinct codes and dates of a source (optionally one province), and its latest date.

    Codes are counted after a per-code pre-aggregate (combined map-side);
    dates come from the bounded calendar, so no multi-distinct expansion
    of the rows is planned.
    """
    rows = snapshots.where(F.col("source_type") == source)
    latest = cal.source_dates(rows).agg(F.max("snapshot_date").alias("d")).first()["d"]
    if _given(province):
        rows = rows.where(F.col("province_abbr") == province)
    per_code = rows.groupBy("postal_code").agg(F.count("*").alias("_n"))
    n_dates = len(cal.source_dates(rows).collect())
    return per_code.agg(F.count("*").alias("total_codes")).select(
        "total_codes", F.lit(n_dates).cast("long").alias("total_snapshots"),
        F.lit(latest).cast("date").alias("latest_snapshot"))


def changes_by_type(changes: DataFrame, source: str = "nar", province=None) -> DataFrame:
    return (filter_changes(changes, source, province=province).groupBy("change_type")
            .agg(F.count("*").alias("count")).orderBy(F.col("count").desc(), "change_type"))


def _latest_rows(snapshots: DataFrame, source: str) -> DataFrame:
    rows = snapshots.where(F.col("source_type") == source)
    latest = cal.source_dates(rows).agg(F.max("snapshot_date").alias("d")).first()
    d = latest["d"] if latest else None
    return rows.where(F.col("snapshot_date") == F.lit(d).cast("date"))


def codes_by_province(snapshots: DataFrame, source: str = "nar", province=None) -> DataFrame:
    rows = _latest_rows(snapshots, source)
    if _given(province):
        rows = rows.where(F.col("province_abbr") == province)
    return (rows.groupBy("province_abbr").agg(F.count("*").alias("count"))
            .orderBy(F.col("count").desc(), F.col("province_abbr").asc_nulls_first()))


def changes_by_fsa(changes: DataFrame, source: str = "nar", change_type=None, from_date=None,
                   to_date=None) -> DataFrame:
    rows = filter_changes(changes, source, change_type=change_type, from_date=from_date,
                          to_date=to_date)
    return (rows.groupBy("fsa").agg(F.min("province_abbr").alias("province_abbr"),
                                    F.count("*").alias("change_count"))
            .orderBy(F.col("change_count").desc(), "fsa"))


def change_timeline(changes: DataFrame, source: str = "nar", province=None) -> DataFrame:
    return (filter_changes(changes, source, province=province)
            .groupBy("snapshot_before", "snapshot_after", "change_type")
            .agg(F.count("*").alias("count"))
            .orderBy("snapshot_after", "change_type", "snapshot_before"))


def active_timeline(snapshots: DataFrame, source: str = "nar", province=None) -> DataFrame:
    rows = snapshots.where(F.col("source_type") == source)
    if _given(province):
        rows = rows.where(F.col("province_abbr") == province)
    return (rows.groupBy("snapshot_date").agg(F.count("*").alias("active_count"))
            .orderBy("snapshot_date"))


def province_profile(snapshots: DataFrame, source: str = "nar") -> DataFrame:
    rows = _latest_rows(snapshots, source)
    return (rows.groupBy("province_abbr").agg(F.count("*").alias("code_count"),
                                              F.sum("is_rural").cast("long").alias("rural_count"))
            .select("province_abbr", province_name("province_abbr").alias("province_name"),
                    "code_count", "rural_count")
            .orderBy(F.col("code_count").desc(), F.col("province_abbr").asc_nulls_first()))


def _headline_counts(changes: DataFrame) -> list:
    merged = F.col("source_type") == "merged"
    return [F.count_if(merged & (F.col("change_type") == t)).alias(t) for t in HEADLINE_TYPES]


def headline_summary(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Codes, active codes, merged dates and merged headline event counts, one row.

    A code is active when it is in some source's latest snapshot (older
    snapshots carry forward into the latest merged date). Codes are
    counted from one per-code aggregate, events from one global aggregate,
    and dates from the bounded calendar; the one-row results are joined.
    """
    dates = cal.calendar(snapshots, include_merged=False)
    n_dates = len(dates.select("snapshot_date").distinct().collect())
    per_code = (snapshots.where(F.col("source_type") != "merged")
                .join(F.broadcast(dates.select("source_type", "snapshot_date", "is_latest")),
                      ["source_type", "snapshot_date"])
                .groupBy("postal_code").agg(F.max("is_latest").alias("_active")))
    codes = per_code.agg(F.count("*").alias("total_codes"),
                         F.coalesce(F.sum("_active"), F.lit(0)).cast("long").alias("active_codes"))
    events = changes.agg(*_headline_counts(changes))
    return codes.crossJoin(events).select(
        "total_codes", "active_codes", F.lit(n_dates).cast("long").alias("snapshots"),
        *HEADLINE_TYPES,
        (F.col("added") + F.col("removed") + F.col("city_changed")).alias("total_changes"))


def store_totals(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Codes, codes present on the newest date of the table, and all events."""
    newest = cal.source_dates(snapshots).agg(F.max("snapshot_date").alias("d")).first()["d"]
    per_code = snapshots.groupBy("postal_code").agg(F.max("snapshot_date").alias("last_seen"))
    codes = per_code.agg(F.count("*").alias("total_codes"),
                         F.count_if(F.col("last_seen") == F.lit(newest)).alias("active_codes"))
    events = changes.agg(F.count("*").alias("total_changes"))
    return codes.crossJoin(events)


def _pivot(changes: DataFrame, key) -> DataFrame:
    rows = changes.where((F.col("source_type") == "merged")
                         & F.col("change_type").isin(HEADLINE_TYPES))
    return rows.groupBy(key).agg(*[F.count_if(F.col("change_type") == t).alias(t)
                                   for t in HEADLINE_TYPES])


def timeline_pivot(changes: DataFrame) -> DataFrame:
    """Merged added/removed/city-change counts per period, zero-filled."""
    return _pivot(changes, period_label("snapshot_before", "snapshot_after").alias("period")
                  ).orderBy("period")


def province_pivot(changes: DataFrame) -> DataFrame:
    p = F.col("province_abbr")
    return _pivot(changes.where(p.isNotNull() & (p != "")), "province_abbr").orderBy(
        "province_abbr")


def period_labels(changes: DataFrame) -> DataFrame:
    return (changes.select("snapshot_before", "snapshot_after").distinct()
            .withColumn("period", period_label("snapshot_before", "snapshot_after"))
            .withColumn("pair_label", pair_label("snapshot_before", "snapshot_after")))


def subtype_groups(changes: DataFrame) -> DataFrame:
    return (changes.select("change_subtype").distinct()
            .withColumn("group", subtype_group("change_subtype")))
