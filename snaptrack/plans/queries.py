"""Named queries over a table folder.

Each function takes a session and the folder holding the tables (one
``<name>.parquet`` each) and returns a lazy DataFrame; it reads the whole
tables, so its work grows with them. Parameters the reports accept keep
their documented defaults here; the operators in ``snaptrack.operators``
take them all as arguments.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrack.functions import text
from snaptrack.operators import audits, calendar as cal, classify, diff, ingest
from snaptrack.operators import histories, merge, reports
from snaptrack.plans import jobs
from snaptrack.plans.store import csv_export_reader, export_changes_csv as write_changes_csv
from snaptrack.plans.store import export_changes_json as write_changes_json
from snaptrack.plans.store import Store, new_store
from snaptrack.schemas import EXPORT_COLUMNS
from snaptrack.session import work_folder
from snaptrack.sources import rules as rule_sources
from snaptrack.sources import tables

# --------------------------------------------------------------- helpers


def _snaps(spark, root) -> DataFrame:
    return tables.snapshots(spark, root)


def _changes(spark, root) -> DataFrame:
    return tables.changes(spark, root)


def _table(spark, root, name) -> DataFrame:
    return tables.read_table(spark, root, name)


def rule_keys_of(spark: SparkSession, root: str) -> DataFrame:
    return rule_sources.rule_keys(*tables.rule_tables(spark, root))


def rules_of(spark: SparkSession, root: str) -> rule_sources.RuleSet:
    return rule_sources.load_rule_set(rule_keys_of(spark, root))


def raw_tables(spark: SparkSession, root: str) -> jobs.RawTables:
    return jobs.RawTables(_table(spark, root, "address_rows"), _table(spark, root, "gazetteer_rows"),
                          _table(spark, root, "geonames_rows"), _table(spark, root, "release_catalog"))


def _filled_store(spark, root, label: str, changes: bool = False) -> Store:
    """A fresh store with the stored snapshots and, if asked for, the stored events."""
    store = new_store(spark, label)
    store.import_tables(_snaps(spark, root), _changes(spark, root) if changes else None)
    return store


def _example_code(spark, root) -> str:
    """A code to open in the lookup reports: the smallest code with events."""
    row = _changes(spark, root).agg(F.min("postal_code").alias("c")).first()
    return row["c"] or ""


# ----------------------------------------------------------------- diffs

def diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Events between the two latest address-register snapshots."""
    return diff.diff_snapshots(_snaps(spark, root), rules_of(spark, root), "nar")


def diff_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Events of every consecutive date pair of every source, stored in place of older ones."""
    store = _filled_store(spark, root, "diff-all-pairs")
    jobs.diff_all_sources(store, rules_of(spark, root))
    return store.changes()


def diff_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event count of every consecutive date pair of every source, labelled ``before->after``.

    The per-pair report of the full diff: how many events each pair of
    consecutive snapshots produced.
    """
    return diff.pair_counts(diff.diff_all_pairs(_snaps(spark, root), rules_of(spark, root)))


def asof_align_sources(spark: SparkSession, root: str) -> DataFrame:
    return cal.asof_align(_snaps(spark, root))


def merge_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Merged snapshots of all dates, stored in place of older ones."""
    store = _filled_store(spark, root, "merge-snapshots")
    jobs.build_merged(store)
    return store.snapshots().where(F.col("source_type") == "merged")


def diff_merged(spark: SparkSession, root: str) -> DataFrame:
    """Events between consecutive merged snapshots, after the full diff of a store."""
    return jobs.diff_merged(_filled_store(spark, root, "diff-merged"), rules_of(spark, root))


def lifecycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """The lifecycle row of every code, as stored."""
    store = _filled_store(spark, root, "lifecycle", changes=True)
    jobs.rebuild_summary(store)
    return store.summary()


def classify_city_changes(spark: SparkSession, root: str) -> DataFrame:
    return classify.classify_city_changes(_changes(spark, root), rules_of(spark, root))


def backfill_subtypes(spark: SparkSession, root: str) -> DataFrame:
    """The event store after all its city changes were labelled anew."""
    store = _filled_store(spark, root, "backfill", changes=True)
    return jobs.relabel_changes(store, rules_of(spark, root))


def reprocess(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild a fresh store from the raw files; returns its load ledger."""
    store = new_store(spark, "reprocess")
    return jobs.reprocess(store, raw_tables(spark, root), rules_of(spark, root))


def reset_store(spark: SparkSession, root: str) -> DataFrame:
    """Reset a store and rebuild it from the raw releases; returns its lifecycle summary."""
    store = new_store(spark, "reset")
    return jobs.reset_store(store, raw_tables(spark, root), rules_of(spark, root))


# --------------------------------------------------------------- filters

def filter_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_changes(_changes(spark, root))


def filter_substantive(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_substantive(_changes(spark, root))


def search_code(spark: SparkSession, root: str) -> DataFrame:
    """Events of codes containing the example code's FSA (spaces ignored)."""
    code = _example_code(spark, root)
    return reports.search_code(_changes(spark, root), f"{code[:2]} {code[2:3]}".lower())


def search_feed(spark: SparkSession, root: str) -> DataFrame:
    return reports.search_feed(_changes(spark, root), "fort")


def added_feed(spark: SparkSession, root: str) -> DataFrame:
    return reports.added_feed(_changes(spark, root), _snaps(spark, root))


def removed_feed(spark: SparkSession, root: str) -> DataFrame:
    return reports.removed_feed(_changes(spark, root), _snaps(spark, root))


def city_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_change_feed(_changes(spark, root))


def attach_province_name(spark: SparkSession, root: str) -> DataFrame:
    return reports.attach_province_name(_snaps(spark, root))


def page_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.page_changes(_changes(spark, root))


def code_history(spark: SparkSession, root: str) -> DataFrame:
    code = _example_code(spark, root)
    return reports.code_history(_snaps(spark, root), _changes(spark, root), code)["snapshots"]


def fsa_drilldown(spark: SparkSession, root: str) -> DataFrame:
    code = _example_code(spark, root)
    return reports.fsa_drilldown(_snaps(spark, root), _changes(spark, root), code[:3])["codes"]


def lookup(spark: SparkSession, root: str) -> DataFrame:
    code = _example_code(spark, root)
    return reports.lookup(_snaps(spark, root), _changes(spark, root), code[:3].lower())["codes"]


# ------------------------------------------------------------ functions

def normalize_code(spark: SparkSession, root: str) -> DataFrame:
    raw = (_table(spark, root, "address_rows").where(F.col("mail_postal_code").isNotNull())
           .select(F.col("mail_postal_code").alias("raw")).distinct())
    code = text.normalize_code("raw")
    return raw.select("raw", code.alias("postal_code"),
                      (F.length(code) == 6).cast("int").alias("valid"))


def format_code(spark: SparkSession, root: str) -> DataFrame:
    codes = _snaps(spark, root).select("postal_code").distinct()
    return codes.withColumn("display", text.format_code("postal_code"))


def title_case_city(spark: SparkSession, root: str) -> DataFrame:
    raw = (_table(spark, root, "address_rows").where(F.col("mail_mun_name").isNotNull())
           .select(F.col("mail_mun_name").alias("raw")).distinct())
    return raw.withColumn("city", text.title_case("raw"))


def _cities(spark, root) -> DataFrame:
    return _snaps(spark, root).where(F.col("city_name").isNotNull()).select("city_name").distinct()


def strip_accents(spark: SparkSession, root: str) -> DataFrame:
    return _cities(spark, root).withColumn("plain", text.strip_accents("city_name"))


def normalize_name(spark: SparkSession, root: str) -> DataFrame:
    return _cities(spark, root).withColumn("name_key", text.name_key("city_name"))


def period_label(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_labels(_changes(spark, root))


def subtype_group(spark: SparkSession, root: str) -> DataFrame:
    return reports.subtype_groups(_changes(spark, root))


# ------------------------------------------------------------- ingestion

def ingest_nar(spark: SparkSession, root: str) -> DataFrame:
    """All address-register releases, loaded into a store."""
    store = new_store(spark, "ingest-nar")
    jobs.load_nar(store, raw_tables(spark, root), force=True)
    return store.snapshots()


def ingest_geocoder(spark: SparkSession, root: str) -> DataFrame:
    """All dated geocoder files, loaded into a store."""
    store = new_store(spark, "ingest-geocoder")
    jobs.load_geocoder(store, raw_tables(spark, root), all_files=True, force=True)
    return store.snapshots()


def ingest_geonames(spark: SparkSession, root: str) -> DataFrame:
    """The GeoNames-style file, loaded into a store."""
    store = new_store(spark, "ingest-geonames")
    jobs.load_geonames(store, raw_tables(spark, root), force=True)
    return store.snapshots()


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.load_audit(_snaps(spark, root))


def scan_dated_files(spark: SparkSession, root: str) -> DataFrame:
    return ingest.scan_dated_files(_table(spark, root, "gazetteer_rows"))


def rollup_addresses(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rollup_addresses(_table(spark, root, "address_rows")).select(
        "release", "postal_code", "prov_code", F.col("prov_abvn"), "city", "csd",
        "address_count")


def resolve_province(spark: SparkSession, root: str) -> DataFrame:
    return ingest.resolve_provinces(ingest.rollup_addresses(_table(spark, root, "address_rows")))


def override_territory(spark: SparkSession, root: str) -> DataFrame:
    return ingest.override_territories(_table(spark, root, "gazetteer_rows"))


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return ingest.gazetteer_kept_lines(_table(spark, root, "gazetteer_rows")).select(
        "file_name", "postal_code", "line_no")


def address_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected address lines per release and reason, counted in the quarantine they are kept in."""
    store = new_store(spark, "address-rejects")
    store.write_quarantine("address", ingest.rejected_address_lines(
        _table(spark, root, "address_rows")), "release")
    return (store.quarantine("address").groupBy("release", "reason")
            .agg(F.count("*").alias("lines")))


def gazetteer_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ingest.gazetteer_rejects(_table(spark, root, "gazetteer_rows"))


# --------------------------------------------------------------- rollups

def snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    return cal.snapshot_dates(_snaps(spark, root))


def snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.snapshot_counts(_snaps(spark, root))


def source_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_overview(_snaps(spark, root))


def changes_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.changes_by_type(_changes(spark, root))


def codes_by_province(spark: SparkSession, root: str) -> DataFrame:
    return reports.codes_by_province(_snaps(spark, root))


def changes_by_fsa(spark: SparkSession, root: str) -> DataFrame:
    return reports.changes_by_fsa(_changes(spark, root))


def change_timeline(spark: SparkSession, root: str) -> DataFrame:
    return reports.change_timeline(_changes(spark, root))


def active_timeline(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_timeline(_snaps(spark, root))


def province_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.province_profile(_snaps(spark, root))


def headline_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.headline_summary(_snaps(spark, root), _changes(spark, root))


def timeline_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.timeline_pivot(_changes(spark, root))


def province_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.province_pivot(_changes(spark, root))


def subtype_counts(spark: SparkSession, root: str) -> DataFrame:
    return classify.subtype_counts(_changes(spark, root))


def store_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_totals(_snaps(spark, root), _changes(spark, root))


def feed_provinces(spark: SparkSession, root: str) -> DataFrame:
    return reports.feed_provinces(_changes(spark, root))


def scan_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_snapshot(_snaps(spark, root), "nar", "2024-12-01")


def scan_rules(spark: SparkSession, root: str) -> DataFrame:
    return rule_keys_of(spark, root)


# ----------------------------------------------------------------- audits

def reappeared_codes(spark: SparkSession, root: str) -> DataFrame:
    return audits.reappeared_codes(_snaps(spark, root))


def source_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return merge.source_disagreement(_snaps(spark, root))


def carried_forward_codes(spark: SparkSession, root: str) -> DataFrame:
    return audits.carried_forward_codes(_snaps(spark, root))


def city_change_pairs(spark: SparkSession, root: str) -> DataFrame:
    return audits.city_change_pairs(_changes(spark, root))


def fsa_churn(spark: SparkSession, root: str) -> DataFrame:
    return audits.fsa_churn(_changes(spark, root))


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_events(_changes(spark, root))


def province_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return audits.province_mismatch(_snaps(spark, root))


# ---------------------------------------------------------------- exports

def export_changes_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the address-register events as CSV and read the file back."""
    path = work_folder(spark, "export-csv")
    if not write_changes_csv(_changes(spark, root), path, "nar"):
        return spark.createDataFrame([], csv_export_schema())
    return csv_export_reader(spark, path)


def csv_export_schema() -> str:
    return ", ".join(f"{c} {'date' if c.startswith('snapshot_') else 'string'}"
                     for c in EXPORT_COLUMNS)


def export_changes_json(spark: SparkSession, root: str) -> DataFrame:
    """Export the address-register events as JSON records and read them back."""
    path = work_folder(spark, "export-json")
    write_changes_json(_changes(spark, root), path, "nar")
    return spark.read.schema(csv_export_schema()).json(path)


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the six report datasets; returns each dataset's name and record count."""
    out = work_folder(spark, "reports")
    paths = jobs.publish_report_files(_snaps(spark, root), _changes(spark, root), out)
    frames = [spark.read.text(p).agg(F.count("*").alias("records"))
              .select(F.lit(name).alias("dataset"), "records") for name, p in paths.items()]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


# ------------------------------------------------------- store operations

def store_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per store table and source after all snapshots and events were stored."""
    return _filled_store(spark, root, "row-counts", changes=True).row_counts()


def diff_two_dates(spark: SparkSession, root: str) -> DataFrame:
    """The event store after the address register's first and last date were compared."""
    store = _filled_store(spark, root, "two-dates", changes=True)
    dates = sorted(r["snapshot_date"] for r in cal.source_dates(
        _snaps(spark, root).where(F.col("source_type") == "nar")).collect())
    if len(dates) > 1:
        jobs.diff_two_dates(store, rules_of(spark, root), "nar", dates[0], dates[-1])
    return store.changes()


def refresh_source(spark: SparkSession, root: str) -> DataFrame:
    """The events that the address register's new releases bring to a store."""
    store = _filled_store(spark, root, "refresh-source")
    loads = jobs.refresh(store, raw_tables(spark, root), rules_of(spark, root), source="nar")
    new = [r["reference_date"] for r in loads.collect()]
    return store.changes().where((F.col("source_type") == "nar") & (
        F.col("snapshot_before").isin(new) | F.col("snapshot_after").isin(new)))


# -------------------------------------------------------------- histories

def dominant_city(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent city of each code in every address release."""
    return histories.dominant_city(_table(spark, root, "address_rows"))


def code_versions(spark: SparkSession, root: str) -> DataFrame:
    """The stretches of dates at which each code keeps its attributes."""
    return histories.code_versions(_snaps(spark, root))


def urbanized_codes(spark: SparkSession, root: str) -> DataFrame:
    """Retired rural codes of the address register and the urban codes that follow them."""
    return histories.urbanized_codes(_snaps(spark, root))


# ---------------------------------------------------------- address lines


def reconcile_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stored events that differ from those that the stored snapshots imply."""
    return audits.reconcile_changes(_snaps(spark, root), _changes(spark, root))


def withdraw_release(spark: SparkSession, root: str) -> DataFrame:
    """The address register's events after its release of December 2022 was taken back."""
    store = _filled_store(spark, root, "withdraw", changes=True)
    return jobs.withdraw_release(store, rules_of(spark, root), "nar", datetime.date(2022, 12, 1))


def repair_encoding(spark: SparkSession, root: str) -> DataFrame:
    """The stored snapshots after names read in the wrong encoding were repaired."""
    store = _filled_store(spark, root, "repair-encoding", changes=True)
    jobs.repair_encoding(store, rules_of(spark, root))
    return store.snapshots().where(F.col("source_type") != "merged")
