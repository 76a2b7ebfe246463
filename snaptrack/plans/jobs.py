"""Jobs that read raw releases and keep a snapshot store up to date.

* :func:`load_nar`, :func:`load_geocoder`, :func:`load_geonames` ingest
  releases into their snapshot partitions and record the load ledger;
* :func:`diff_source` replaces a source's events (all pairs in one pass);
* :func:`build_merged` replaces the merged snapshots;
* :func:`rebuild_summary` replaces the lifecycle summary;
* :func:`diff_merged` runs merge, the per-source and merged diffs and the
  summary, in that order;
* :func:`refresh` loads releases that have arrived but are not loaded,
  oldest first, and re-diffs only the date pairs they touch;
* :func:`reprocess` discards derived data and rebuilds from raw files.

Stages hand over through the store, so each job cuts lineage at a written
table and a lost executor only repeats the stage it was running.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrack import schemas
from snaptrack.operators import calendar as cal
from snaptrack.operators import ingest
from snaptrack.operators.classify import backfill_subtypes
from snaptrack.operators.diff import diff_snapshots, events_from_calendar, pair_counts
from snaptrack.operators.lifecycle import lifecycle_summary
from snaptrack.operators.merge import merge_snapshots
from snaptrack.operators.repairs import count_repairs, repair_names
from snaptrack.operators.reports import (added_feed, city_change_feed, headline_summary,
                                         load_audit, province_pivot, removed_feed, timeline_pivot)
from snaptrack.plans.store import Store
from snaptrack.sources.rules import RuleSet

log = logging.getLogger(__name__)

REAL_SOURCES = ["nar", "geocoder", "geonames"]


@dataclass
class RawTables:
    """Raw release lines and the release catalogue."""

    address_rows: DataFrame
    gazetteer_rows: DataFrame
    geonames_rows: DataFrame
    catalog: DataFrame


def raw_tables_from_files(spark, catalog: DataFrame, nar_root: str | None = None,
                          geocoder_dir: str | None = None, geonames_dir: str | None = None,
                          parse_to: str | None = None) -> RawTables:
    """Raw lines read from the landing folders of the releases a catalogue lists.

    With ``parse_to`` (a folder that must not exist yet), the files are
    parsed once into Parquet raw-lines tables there and the jobs read
    those, instead of parsing the CSV files again in every stage.
    """
    from snaptrack.sources import files

    periods = []
    for r in catalog.where((F.col("source_type") == "nar")
                           & F.col("reference_date").isNotNull()).collect() if nar_root else ():
        try:
            files.find_address_files(spark, f"{nar_root}/{r['period']}")
            periods.append(r["period"])
        except FileNotFoundError as error:  # this release fails; the others still load
            log.error("%s", error)
    addresses = (files.read_address_releases(spark, nar_root, periods) if nar_root and periods
                 else spark.createDataFrame([], files.ADDRESS_ROWS_SCHEMA))
    geo_files = [f for f in (files.list_files(spark, geocoder_dir, recursive=False)
                             if geocoder_dir else []) if f.lower().endswith(".csv")]
    gazetteer = (files.read_geocoder_files(spark, geo_files) if geo_files
                 else spark.createDataFrame([], files.GAZETTEER_ROWS_SCHEMA))
    gn = files.find_geonames_file(spark, geonames_dir) if geonames_dir else None
    geonames = (files.read_geonames_file(spark, gn) if gn
                else spark.createDataFrame([], files.GEONAMES_ROWS_SCHEMA))
    if parse_to:
        parsed = []
        for name, df in [("address_rows", addresses), ("gazetteer_rows", gazetteer),
                         ("geonames_rows", geonames)]:
            path = f"{parse_to.rstrip('/')}/{name}.parquet"
            df.write.mode("errorifexists").parquet(path)
            parsed.append(spark.read.parquet(path))
        addresses, gazetteer, geonames = parsed
    return RawTables(addresses, gazetteer, geonames, catalog)


@dataclass
class LoadResult:
    """What a load did: its ledger rows, and releases that failed or were skipped."""

    ledger: list = field(default_factory=list)
    failed: list = field(default_factory=list)
    skipped: list = field(default_factory=list)

    def add(self, other: LoadResult) -> None:
        self.ledger += other.ledger
        self.failed += other.failed
        self.skipped += other.skipped


# ------------------------------------------------------------------ ledger

def ledger_rows(snapshot_rows: DataFrame, locations: dict) -> list:
    audit = load_audit(snapshot_rows).collect()
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    return [(r["source_type"], r["reference_date"], locations.get(r["reference_date"]), now,
             int(r["row_count"]), int(r["unique_pc_count"])) for r in audit]


def record_ledger(store: Store, rows: list) -> None:
    if rows:
        store.record_loads(store.spark.createDataFrame(rows, schemas.LOADS))


def loaded_keys(store: Store) -> set:
    return {(r["source_type"], r["reference_date"])
            for r in store.loads().select("source_type", "reference_date").collect()}


def _catalog_rows(catalog: DataFrame, source: str) -> list:
    return sorted(catalog.where(F.col("source_type") == source).collect(),
                  key=lambda r: (r["reference_date"] is None, r["reference_date"], r["period"]))


# --------------------------------------------------------------- ingestion

def load_nar(store: Store, raw: RawTables, periods: list[str] | None = None,
             force: bool = False) -> LoadResult:
    """Ingest address-register releases (all catalogued ones by default).

    All chosen releases are rolled up in one job and written with dynamic
    partition overwrite, so each replaces only its own (nar, date)
    partition. Releases already in the ledger are skipped unless forced; a
    release that yields no valid rows fails on its own and the others
    still load.
    """
    result = LoadResult()
    done = set() if force else loaded_keys(store)
    todo = []
    for r in _catalog_rows(raw.catalog, "nar"):
        if periods is not None and r["period"] not in periods:
            continue
        if r["reference_date"] is None:
            result.skipped.append(r["period"])
        elif ("nar", r["reference_date"]) in done:
            result.skipped.append(r["period"])
        else:
            todo.append(r)
    if not todo:
        return result
    prefixes = [f"{r['period']}/" for r in todo]
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("file_path").startswith(p)
    lines = raw.address_rows.where(cond)
    dates = store.spark.createDataFrame([(r["period"], r["reference_date"]) for r in todo],
                                        "period string, reference_date date")
    # One pass over the raw lines: the roll-up is staged, the snapshots are derived from the
    # staged copy, and the unique-code tables are copied from the stored snapshots.
    rollup, staging = store.stage(ingest.rollup_addresses(lines), "rollup")
    try:
        store.replace_snapshots(ingest.conform_nar(rollup, dates))
        # The roll-up tells which releases have rows; the store may still hold an older load.
        valid = {r["release"] for r in rollup.select("release").distinct().collect()}
    finally:
        store.unstage(staging)
    written = store.snapshots().where(
        (F.col("source_type") == "nar")
        & F.col("snapshot_date").isin([r["reference_date"] for r in todo if r["period"] in valid]))
    store.write_unique(written.join(F.broadcast(dates), F.col("snapshot_date")
                                    == F.col("reference_date")).drop("reference_date"))
    ledger = ledger_rows(written, {r["reference_date"]: r["location"] for r in todo})
    for r in todo:
        if r["period"] not in valid:
            log.error("release %s yields no valid rows", r["period"])
            result.failed.append(r["period"])
    record_ledger(store, ledger)
    store.write_quarantine("address", ingest.rejected_address_lines(lines), "release")
    result.ledger.extend(ledger)
    return result


def load_geocoder(store: Store, raw: RawTables, file_names: list[str] | None = None,
                  all_files: bool = False, force: bool = False) -> LoadResult:
    """Ingest dated geocoder files; by default only the latest one.

    A file whose name is not a valid ``YYYY-MM-DD.csv`` date is rejected.
    """
    result = LoadResult()
    if file_names is None:
        # Listing the files needs one pass over the lines (a per-file count).
        files = ingest.scan_dated_files(raw.gazetteer_rows).collect()
        dated = {r["file_name"]: r["file_date"] for r in files}
        result.skipped += sorted(f for f, d in dated.items() if d is None)
        chosen = ([f for f, d in dated.items() if d is not None] if all_files else
                  [r["file_name"] for r in files if r["is_latest"] == 1])
    else:
        # Named files are dated by their names alone.
        chosen = list(file_names)
        dated = {f: ingest.date_of_file_name(f) for f in chosen}
    done = set() if force else loaded_keys(store)
    todo = []
    for f in sorted(chosen):
        d = dated.get(f)
        if d is None:
            result.failed.append(f)
            log.error("geocoder file %s is not named by a valid date", f)
        elif ("geocoder", d) in done:
            result.skipped.append(f)
        else:
            todo.append((f, d))
    if not todo:
        return result
    rows = raw.gazetteer_rows.where(F.col("file_name").isin([f for f, _ in todo]))
    snaps = ingest.ingest_geocoder(rows)
    store.replace_snapshots(snaps)
    written = store.snapshots().where((F.col("source_type") == "geocoder")
                                      & F.col("snapshot_date").isin([d for _, d in todo]))
    ledger = ledger_rows(written, {d: f for f, d in todo})
    record_ledger(store, ledger)
    result.failed += [f for f, d in todo if d not in {row[1] for row in ledger}]
    store.write_quarantine("gazetteer", ingest.dropped_gazetteer_lines(rows), "file_name")
    result.ledger.extend(ledger)
    return result


def load_geonames(store: Store, raw: RawTables, force: bool = False) -> LoadResult:
    """Ingest the GeoNames-style file as the only geonames snapshot."""
    result = LoadResult()
    rows = [r for r in _catalog_rows(raw.catalog, "geonames") if r["reference_date"] is not None]
    if not rows:
        return result
    latest = rows[-1]
    if not force and ("geonames", latest["reference_date"]) in loaded_keys(store):
        result.skipped.append(latest["period"])
        return result
    snaps = ingest.ingest_geonames(raw.geonames_rows, latest["reference_date"])
    store.replace_source(snaps, "geonames")
    ledger = ledger_rows(store.snapshots().where(F.col("source_type") == "geonames"),
                          {latest["reference_date"]: latest["location"]})
    record_ledger(store, ledger)
    result.ledger.extend(ledger)
    return result


def load_release_files(store: Store, catalog: DataFrame, landing: str) -> LoadResult:
    """Load all dated releases below ``landing`` into the store's snapshots.

    The folders are ``nar/PERIOD``, ``geocoder`` and ``geonames``. The files are parsed once, into
    a staging copy. Each release replaces its own snapshot; one without valid rows fails alone.
    """
    root, parsed = landing.rstrip("/"), store.staging_path("parsed")
    result = LoadResult()
    try:
        raw = raw_tables_from_files(store.spark, catalog, f"{root}/nar", f"{root}/geocoder",
                                    f"{root}/geonames", parse_to=parsed)
        result.add(load_nar(store, raw, force=True))
        result.add(load_geocoder(store, raw, all_files=True, force=True))
        result.add(load_geonames(store, raw, force=True))
    finally:
        store.unstage(parsed)
    for name in result.skipped:
        log.warning("%s has no date and was skipped", name)
    return result


# ------------------------------------------------------------ derivations

def diff_source(store: Store, rules: RuleSet, source: str) -> DataFrame:
    """Replace all events of a source with a fresh diff of its snapshots.

    Returns the event count per date pair, labelled ``before->after``.
    """
    snaps = store.snapshots().where(F.col("source_type") == source)
    dates = cal.calendar(snaps)
    events = events_from_calendar(snaps, dates, rules)
    store.store_changes(events, source)
    return pair_counts(store.changes().where(F.col("source_type") == source))


def diff_all_sources(store: Store, rules: RuleSet) -> None:
    """Replace the events of every source with a fresh diff, all found in one pass."""
    snaps = store.snapshots()
    dates = cal.calendar(snaps)
    events, staging = store.stage(events_from_calendar(snaps, dates, rules), "events")
    try:
        for source in sorted({r["source_type"] for r in dates.collect()}):
            store.store_changes(events, source)
    finally:
        store.unstage(staging)


def diff_two_dates(store: Store, rules: RuleSet, source: str, before, after) -> int:
    """Compare two dates of a source and store the events in place of that pair's older ones.

    Returns the number of events; the summary follows.
    """
    events = diff_snapshots(store.snapshots(), rules, source, before, after)
    stored = store.store_changes(events, source, pairs=[(before, after)])
    rebuild_summary(store)
    return stored


def build_merged(store: Store, from_date=None) -> int | None:
    """Replace the merged snapshots with a fresh merge of the real sources.

    With ``from_date``, only merged dates on or after it are rebuilt (a
    snapshot at date ``d`` only affects merged dates from ``d`` on); the
    earlier merged partitions stay as stored.
    """
    real = store.snapshots().where(F.col("source_type") != "merged")
    if from_date is None:
        return store.replace_source(merge_snapshots(real), "merged")
    store.replace_snapshots(merge_snapshots(real, from_date=from_date))
    return None


def rebuild_summary(store: Store) -> int:
    return store.replace_summary(lifecycle_summary(store.snapshots(), store.changes()))


def diff_merged(store: Store, rules: RuleSet, sources=("nar", "geocoder")) -> DataFrame:
    """Merge, diff each real source and the merged snapshots, rebuild the summary."""
    build_merged(store)
    for s in sources:
        diff_source(store, rules, s)
    diff_source(store, rules, "merged")
    rebuild_summary(store)
    return store.changes().where(F.col("source_type") == "merged")


def rediff_dates(store: Store, rules: RuleSet, source: str, changed: set,
                 old_pairs: set | None = None) -> list:
    """Recompute only the date pairs of a source that touch ``changed`` dates.

    Pairs that are no longer consecutive (a new date arrived between them)
    are emptied. Returns the pairs written.
    """
    snaps = store.snapshots().where(F.col("source_type") == source)
    full = cal.calendar(snaps).collect()
    pairs = {(r["prev_date"], r["snapshot_date"]) for r in full if r["prev_date"] is not None}
    # A changed date that is gone affects the pair around it.
    gone = changed - {r["snapshot_date"] for r in full}
    affected = {(b, a) for b, a in pairs
                if b in changed or a in changed or any(b < d < a for d in gone)}
    if old_pairs is None:
        old_pairs = {(r["snapshot_before"], r["snapshot_after"]) for r in store.changes()
                     .where(F.col("source_type") == source)
                     .select("snapshot_before", "snapshot_after").distinct().collect()}
    obsolete = old_pairs - pairs
    if not affected and not obsolete:
        return []
    prev_of = {a: b for b, a in affected}
    next_of = {b: a for b, a in affected}
    keep = sorted(set(prev_of) | set(next_of))
    dates = store.spark.createDataFrame(
        [(source, d, prev_of.get(d), next_of.get(d)) for d in keep],
        "source_type string, snapshot_date date, prev_date date, next_date date")
    events = events_from_calendar(snaps.where(F.col("snapshot_date").isin(keep)), dates, rules)
    written = sorted(affected | obsolete)
    store.store_changes(events, source, pairs=written)
    return written


def _alignment(store: Store) -> dict:
    snaps = store.snapshots()
    if snaps.where(F.col("source_type") != "merged").isEmpty():
        return {}
    out: dict = {}
    for r in cal.asof_align(snaps).collect():
        out.setdefault(r["merged_date"], {})[r["source_type"]] = r["snapshot_date"]
    return out


def update_after_load(store: Store, rules: RuleSet, changed: dict,
                      before_align: dict | None = None) -> None:
    """Bring events, merged snapshots and the summary up to date after loads.

    ``changed`` maps a source to the snapshot dates just (re)loaded. Only
    the date pairs touching them are re-diffed, for that source and for
    the merged dates whose alignment moved.
    """
    if not changed:
        return
    for source, dates in changed.items():
        rediff_dates(store, rules, source, dates)
    update_merged(store, rules, changed, before_align)


def update_merged(store: Store, rules: RuleSet, changed: dict, before_align: dict | None) -> None:
    """Bring merged snapshots, merged events and the summary up to date with changed snapshots."""
    before, after = before_align or {}, _alignment(store)
    # Merged dates whose alignment moved, and those built on a snapshot that was just
    # (re)loaded at an unchanged date.
    moved = {m for m, own in after.items() if before.get(m) != own
             or any(own.get(s) in dates for s, dates in changed.items())}
    stored = not store.snapshots().where(F.col("source_type") == "merged").isEmpty()
    # A merged date that no source has any more can only go with a full rebuild.
    gone = before.keys() - after.keys()
    partly = stored and moved and before and not gone
    build_merged(store, from_date=min(moved) if partly else None)
    rediff_dates(store, rules, "merged", moved | gone)
    rebuild_summary(store)


def refresh(store: Store, raw: RawTables, rules: RuleSet, source: str | None = None) -> DataFrame:
    """Load every arrived, not yet loaded release (of one source), oldest first, and catch up.

    A release counts as arrived once the catalogue lists it (releases are
    catalogued only when complete, since removals are inferred from
    absence). A release already in the store's ledger is never loaded
    twice. Releases count as underived until the summary is written, so the
    next run after a stop completes what is missing. Only date pairs
    touched by a new release are re-diffed, for its source and for the
    merged snapshots; merged snapshots and the summary are rebuilt.
    Returns the ledger rows this run added; undated releases are skipped.
    """
    finish_rebuild(store, raw, rules)
    before_align = _alignment(store)
    done = loaded_keys(store)
    pending = (raw.catalog.where(F.col("loaded_at").isNull() & F.col("reference_date").isNotNull())
               .orderBy("reference_date", "source_type", "period").collect())
    todo: dict = {}
    for r in pending:
        if source in (None, r["source_type"]) and (r["source_type"], r["reference_date"]) not in done:
            todo.setdefault(r["source_type"], []).append(r)
    unfinished = store.underived()
    store.mark_underived(unfinished | {(name, r["reference_date"])
                                       for name, rows in todo.items() for r in rows})
    added, changed = [], {}
    for name, date in unfinished:
        changed.setdefault(name, set()).add(date)
    # Sources in the order of their oldest pending release; all pending
    # releases of one source load in one job (one scan of its raw lines),
    # oldest first in the ledger.
    for name, rows in sorted(todo.items(), key=lambda kv: kv[1][0]["reference_date"]):
        if name == "nar":
            res = load_nar(store, raw, periods=[r["period"] for r in rows])
        elif name == "geocoder":
            res = load_geocoder(store, raw, file_names=[r["location"] for r in rows])
        elif name == "geonames":
            res = load_geonames(store, raw)
        else:
            continue
        added.extend(sorted(res.ledger, key=lambda row: row[1]))
        for row in res.ledger:
            changed.setdefault(row[0], set()).add(row[1])
    update_after_load(store, rules, changed, None if unfinished else before_align)
    store.mark_underived(set())
    return store.spark.createDataFrame(added, schemas.LOADS).select(
        "source_type", "reference_date", "row_count", "unique_pc_count")


def withdraw_release(store: Store, rules: RuleSet, source: str, date: datetime.date) -> DataFrame:
    """Take back a loaded release, as if it had never been loaded; returns the source's events.

    The source's dates before and after it are compared in its place. A release that isn't stored
    changes nothing. The release counts as underived until all is up to date, so running this
    again after a stop, or the next refresh, completes what is missing.
    """
    events = store.changes().where(F.col("source_type") == source)
    unfinished = store.underived()
    stopped = (source, date) in unfinished
    if not stopped and store.snapshots().where((F.col("source_type") == source) & (
            F.col("snapshot_date") == F.lit(date))).isEmpty():
        return events
    before_align = None if stopped else _alignment(store)
    store.mark_underived(unfinished | {(source, date)})
    store.remove_release(source, date)
    touching = {(r["snapshot_before"], r["snapshot_after"]) for r in events.where(
        (F.col("snapshot_before") == F.lit(date)) | (F.col("snapshot_after") == F.lit(date)))
        .select("snapshot_before", "snapshot_after").distinct().collect()}
    rediff_dates(store, rules, source, {date}, old_pairs=touching)
    update_merged(store, rules, {source: {date}}, before_align)
    store.mark_underived(unfinished - {(source, date)})
    return store.changes().where(F.col("source_type") == source)


def repair_encoding(store: Store, rules: RuleSet) -> DataFrame:
    """Make mis-decoded names in the store readable and derive events, merge and summary anew.

    Returns the number of repaired names per source and date. Only snapshots that hold such names are
    written again. They count as underived until all is up to date, so running this again after a
    stop, or the next refresh, completes what is missing.
    """
    snaps = store.snapshots().where(F.col("source_type") != "merged")
    repairs = count_repairs(snaps).collect()
    report = store.spark.createDataFrame(
        repairs, "source_type string, snapshot_date date, cities long, csds long")
    store.mark_underived(store.underived() | {(r["source_type"], r["snapshot_date"])
                                              for r in repairs})
    if repairs:
        store.replace_snapshots(repair_names(snaps).join(
            F.broadcast(report), ["source_type", "snapshot_date"], "left_semi"))
    build_merged(store)
    diff_all_sources(store, rules)
    rebuild_summary(store)
    store.mark_underived(set())
    return report


def _rebuild(store: Store, raw: RawTables, rules: RuleSet, sources: list[str],
             everything: bool, finished: list[str]) -> None:
    """Empty the sources, load them again and derive all that depends on them.

    Every stage replaces what it writes, and the journal tells which are finished, so a run that
    was stopped goes on with the stage it was in.
    """
    def empty() -> None:
        if everything:
            store.reset()
            return
        for s in sources:
            store.forget_loads(s)
            store.purge_source(s)
        store.purge_source("merged")

    stages = {"empty": empty}
    if "nar" in sources:
        stages["nar"] = lambda: load_nar(store, raw, force=True)
    if "geocoder" in sources:
        stages["geocoder"] = lambda: load_geocoder(store, raw, all_files=True, force=True)
    if "geonames" in sources:
        stages["geonames"] = lambda: load_geonames(store, raw, force=True)
    stages["merged"] = lambda: build_merged(store)
    for s in [*(s for s in ("nar", "geocoder") if s in sources), "merged"]:
        stages[f"{s} events"] = lambda s=s: diff_source(store, rules, s)
    stages["summary"] = lambda: rebuild_summary(store)
    for name, stage in stages.items():
        if name not in finished:
            stage()
            finished = [*finished, name]
            store.write_journal(sources, everything, finished)
    store.mark_underived(set())
    store.clear_journal()


def finish_rebuild(store: Store, raw: RawTables, rules: RuleSet) -> None:
    """Complete a rebuild that was stopped, if there is one."""
    journal = store.journal()
    if journal:
        _rebuild(store, raw, rules, journal["sources"], journal["everything"],
                 journal["finished"])


def reprocess(store: Store, raw: RawTables, rules: RuleSet, source: str | None = None) -> DataFrame:
    """Discard derived data for one source (or all) and rebuild from raw files.

    If an earlier rebuild was stopped, that one is completed first.
    """
    finish_rebuild(store, raw, rules)
    sources = [source] if source else REAL_SOURCES
    store.write_journal(sources, False, [])
    _rebuild(store, raw, rules, sources, False, [])
    return store.loads()


def reset_store(store: Store, raw: RawTables, rules: RuleSet) -> DataFrame:
    """Drop every stored table, the load ledger included, and rebuild all from raw releases.

    Returns the new summary. A run after a stop goes on where the stopped one was.
    """
    journal = store.journal()
    finished = journal["finished"] if journal and journal["everything"] else []
    store.write_journal(REAL_SOURCES, True, finished)
    _rebuild(store, raw, rules, REAL_SOURCES, True, finished)
    return store.summary()


def relabel_changes(store: Store, rules: RuleSet) -> DataFrame:
    """Recompute the subtype of every stored city change; other events stay as stored."""
    changes = store.changes()
    for source in [r["source_type"] for r in changes.select("source_type").distinct().collect()]:
        store.store_changes(backfill_subtypes(
            changes.where(F.col("source_type") == source), rules), source)
    return store.changes()


# --------------------------------------------------------------- publishing

REPORTS = ["summary", "timeline", "by_province", "added", "removed", "city_changed"]


def publish_report_files(snaps: DataFrame, changes: DataFrame, out_dir: str) -> dict:
    """Write the six static report datasets as JSON records.

    ``summary`` (headline), ``timeline`` and ``by_province`` pivots, and
    the ``added``, ``removed`` and ``city_changed`` feeds, all from the
    merged events. Feed cities come from stored merged snapshots when the
    store has them, else from a merge of the real sources.
    """
    merged = snaps.where(F.col("source_type") == "merged")
    merged = None if merged.isEmpty() else merged
    real = snaps.where(F.col("source_type") != "merged")
    datasets = {
        "summary": headline_summary(real, changes),
        "timeline": timeline_pivot(changes),
        "by_province": province_pivot(changes),
        "added": added_feed(changes, real, merged),
        "removed": removed_feed(changes, real, merged),
        "city_changed": city_change_feed(changes),
    }
    paths = {}
    for name, df in datasets.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        (df.write.mode("overwrite").option("ignoreNullFields", False)
         .option("dateFormat", "yyyy-MM-dd").json(path))
        paths[name] = path
    return paths


def publish_reports(store: Store, out_dir: str) -> dict:
    """Publish the report datasets of a store."""
    return publish_report_files(store.snapshots(), store.changes(), out_dir)
