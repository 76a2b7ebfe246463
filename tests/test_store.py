"""The snapshot store: partition replacement, idempotence and incremental refresh."""

from __future__ import annotations

import dataclasses
import datetime
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snaptrack import schemas
from snaptrack.operators import classify, ingest
from snaptrack.plans import jobs
from snaptrack.plans import store as store_module
from snaptrack.plans.queries import raw_tables, rules_of
from snaptrack.plans.store import Store
from snaptrack.sources import tables
from tests.conftest import data_dir
from tests.helpers import rule_set, snapshots

ROWS = [
    ("nar", "2022-01-01", "A1A1A1", "NL", "X", None, None, None),
    ("nar", "2022-01-01", "B1B1B1", "NS", "Y", None, None, None),
    ("nar", "2023-01-01", "A1A1A1", "NL", "X2", None, None, None),
    ("geocoder", "2023-01-01", "A1A1A1", "NL", "X", None, 47.5, -52.75),
]


def _store(spark) -> Store:
    return Store(spark, tempfile.mkdtemp(prefix="store-test-"))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_replace_snapshot_touches_only_its_partition_and_is_idempotent(spark):
    store = _store(spark)
    snaps = snapshots(spark, ROWS)
    store.replace_snapshots(snaps)
    new = snaps.where((F.col("source_type") == "nar")
                      & (F.col("snapshot_date") == datetime.date(2022, 1, 1))).withColumn(
        "city_name", F.upper("city_name"))
    assert store.replace_snapshot(new, "nar", "2022-01-01") == 2
    first = _bag(store.snapshots())
    assert store.replace_snapshot(new, "nar", "2022-01-01") == 2
    assert _bag(store.snapshots()) == first
    cities = {(r["source_type"], str(r["snapshot_date"]), r["city_name"])
              for r in store.snapshots().collect()}
    assert ("nar", "2022-01-01", "Y".upper()) in cities and ("nar", "2023-01-01", "X2") in cities
    # An empty replacement empties the partition.
    assert store.replace_snapshot(new.limit(0), "nar", "2022-01-01") == 0
    assert store.snapshots().where(F.col("snapshot_date") == datetime.date(2022, 1, 1)).where(
        F.col("source_type") == "nar").count() == 0


def test_replace_source_and_purge(spark):
    store = _store(spark)
    snaps = snapshots(spark, ROWS)
    store.replace_snapshots(snaps)
    assert store.replace_source(snaps.where(F.col("source_type") == "nar").limit(0), "nar") == 0
    assert {r["source_type"] for r in store.snapshots().collect()} == {"geocoder"}
    store.purge_source("geocoder")
    assert store.snapshots().count() == 0


def test_store_changes_replaces_and_fills_missing_subtype(spark):
    store = _store(spark)
    snaps = snapshots(spark, ROWS)
    events = jobs.events_from_calendar(snaps, jobs.cal.calendar(snaps), rule_set(spark))
    n = store.store_changes(events.drop("change_subtype"), "nar")
    assert n == store.changes().where(F.col("source_type") == "nar").count() > 0
    assert store.changes().where(F.col("change_subtype").isNotNull()).count() == 0
    again = store.store_changes(events.drop("change_subtype"), "nar")
    assert again == n


def test_backfill_rewrites_the_event_store_in_place(spark):
    store = _store(spark)
    rows = [("A1A1A1", "city_changed", "stale", "nar", datetime.date(2022, 1, 1),
             datetime.date(2023, 1, 1), "Ottawa", "OTTAWA", "ON", "A1A")] * 2
    store.store_changes(spark.createDataFrame(rows, schemas.CHANGES), "nar")
    relabelled = classify.backfill_subtypes(store.changes(), rule_set(spark))
    assert store.reads_table(relabelled, "changes")
    store.store_changes(relabelled, "nar")
    assert [r["change_subtype"] for r in store.changes().collect()] == ["spacing", "spacing"]


def _state(store: Store):
    snaps = _bag(store.snapshots())
    events = _bag(store.changes())
    summary = _bag(store.summary())
    loads = _bag(store.loads().drop("processed_at", "file_path"))
    return snaps, events, summary, loads


def test_refresh_equals_full_rebuild(spark):
    root = data_dir("sf0.001")
    raw = raw_tables(spark, root)
    rules = rules_of(spark, root)
    incremental = _store(spark)
    loaded = raw.catalog.where(F.col("loaded_at").isNotNull())
    jobs.load_nar(incremental, raw, periods=[r["period"] for r in loaded.collect()
                                             if r["source_type"] == "nar"])
    jobs.load_geocoder(incremental, raw, file_names=[r["location"] for r in loaded.collect()
                                                     if r["source_type"] == "geocoder"])
    jobs.load_geonames(incremental, raw)
    jobs.diff_merged(incremental, rules)
    added = jobs.refresh(incremental, raw, rules)
    assert {(r["source_type"], str(r["reference_date"])) for r in added.collect()} == {
        (r["source_type"], str(r["reference_date"])) for r in raw.catalog.where(
            F.col("loaded_at").isNull() & F.col("reference_date").isNotNull()).collect()}
    # A second refresh finds nothing to load.
    assert jobs.refresh(incremental, raw, rules).count() == 0
    rebuilt = _store(spark)
    jobs.reprocess(rebuilt, raw, rules)
    assert _state(incremental) == _state(rebuilt)


def test_ingested_snapshots_match_stored_tables_shape(spark):
    root = data_dir("sf0.001")
    store = _store(spark)
    res = jobs.load_nar(store, raw_tables(spark, root), force=True)
    assert not res.failed
    got = store.snapshots()
    assert [(f.name, f.dataType) for f in got.schema] == [
        (f.name, f.dataType) for f in schemas.SNAPSHOTS]
    assert got.count() == got.select("postal_code", "snapshot_date").distinct().count()
    assert tables.snapshots(spark, root).columns == got.columns


def test_store_changes_by_pair_empties_pairs_without_new_events(spark):
    store = _store(spark)
    d1, d2, d3 = (datetime.date(2022, 1, 1), datetime.date(2023, 1, 1),
                  datetime.date(2024, 1, 1))
    old = [("A1A1A1", "added", None, "nar", d1, d3, None, None, "NL", "A1A"),
           ("B1B1B1", "added", None, "nar", d1, d2, None, None, "NS", "B1B")]
    store.store_changes(spark.createDataFrame(old, schemas.CHANGES), "nar")
    # A snapshot arrived at d2: the pair (d1, d3) is obsolete, (d2, d3) is new.
    new = [("C1C1C1", "added", None, "nar", d2, d3, None, None, "PE", "C1C")]
    n = store.store_changes(spark.createDataFrame(new, schemas.CHANGES), "nar",
                            pairs=[(d1, d3), (d2, d3)])
    assert n == 1
    got = {(r["postal_code"], str(r["snapshot_before"]), str(r["snapshot_after"]))
           for r in store.changes().collect()}
    assert got == {("B1B1B1", "2022-01-01", "2023-01-01"), ("C1C1C1", "2023-01-01", "2024-01-01")}


def test_reprocessing_one_source_gives_the_same_store(spark):
    root = data_dir("sf0.001")
    raw = raw_tables(spark, root)
    rules = rules_of(spark, root)
    store = _store(spark)
    jobs.reprocess(store, raw, rules)
    before = _state(store)
    jobs.reprocess(store, raw, rules, source="geocoder")
    assert _state(store) == before


def _later_geonames(raw, date):
    """The same raw lines with a GeoNames release at ``date`` in place of the catalogued one."""
    catalog = (raw.catalog.withColumn("reference_date", F.when(
        F.col("source_type") == "geonames", F.lit(date)).otherwise(F.col("reference_date")))
        .withColumn("loaded_at", F.when(F.col("source_type") == "geonames", F.lit(None))
                    .otherwise(F.col("loaded_at"))))
    return dataclasses.replace(raw, catalog=catalog)


def test_refresh_completes_a_stopped_run_and_follows_a_new_geonames_release(spark, monkeypatch):
    root = data_dir("sf0.001")
    raw, rules = raw_tables(spark, root), rules_of(spark, root)
    store = _store(spark)
    jobs.reprocess(store, raw, rules)
    later = _later_geonames(raw, datetime.date(2025, 8, 20))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "update_after_load", stop)
        with pytest.raises(RuntimeError):
            jobs.refresh(store, later, rules)
    assert store.underived() == {("geonames", datetime.date(2025, 8, 20))}
    jobs.refresh(store, later, rules)
    assert store.underived() == set()
    rebuilt = _store(spark)
    jobs.reprocess(rebuilt, later, rules)
    assert _state(store)[:3] == _state(rebuilt)[:3]


def test_a_release_that_lost_its_rows_fails_and_dropped_lines_are_kept(spark):
    root = data_dir("sf0.001")
    raw = raw_tables(spark, root)
    store = _store(spark)
    jobs.load_nar(store, raw)
    unique = spark.read.parquet(store.path("unique"))
    assert unique.count() == store.snapshots().count() and "province_abbr" in unique.columns
    period = next(r["period"] for r in raw.catalog.where("source_type = 'nar'").collect())
    emptied = dataclasses.replace(raw, address_rows=raw.address_rows.where(
        ~F.col("file_path").startswith(period + "/")))
    assert jobs.load_nar(store, emptied, periods=[period], force=True).failed == [period]
    lines = raw.gazetteer_rows
    token = lines.limit(1).withColumn("postcode", F.lit("NA"))
    assert ingest.dropped_gazetteer_lines(token).count() == 1


def test_relabelling_rewrites_the_stored_city_changes(spark):
    root = data_dir("sf0.001")
    store, rules = _store(spark), rules_of(spark, root)
    changes = tables.changes(spark, root)
    store.import_tables(tables.snapshots(spark, root), changes)
    want = _bag(classify.backfill_subtypes(changes, rules).select(*schemas.CHANGE_COLUMNS))
    assert _bag(jobs.relabel_changes(store, rules).select(*schemas.CHANGE_COLUMNS)) == want


def test_a_reset_stopped_at_every_stage_is_completed(spark, monkeypatch):
    root = data_dir("sf0.001")
    raw, rules = raw_tables(spark, root), rules_of(spark, root)
    whole, store = _store(spark), _store(spark)
    jobs.reset_store(whole, raw, rules)
    store.import_tables(snapshots(spark, [
        ("other", "2001-01-01", "K1A0A1", "ON", "Old", None, None, None)]))

    def stop(*_, **__):
        raise InterruptedError("stopped")

    for stage in ("reset", "load_geocoder", "build_merged", "diff_source", "rebuild_summary"):
        with monkeypatch.context() as stopped:
            stopped.setattr(Store if stage == "reset" else jobs, stage, stop)
            with pytest.raises(InterruptedError):
                jobs.reset_store(store, raw, rules)
    jobs.refresh(store, raw, rules)  # a refresh completes it as well
    assert store.journal() is None and _state(store) == _state(whole)


def test_refreshing_one_source_brings_only_its_events(spark):
    from snaptrack.operators import diff
    from snaptrack.plans import queries

    root = data_dir("sf0.001")
    raw, rules = raw_tables(spark, root), rules_of(spark, root)
    new = [r.reference_date for r in raw.catalog.where(
        "source_type = 'nar' AND loaded_at IS NULL AND reference_date IS NOT NULL").collect()]
    touches = F.col("snapshot_before").isin(new) | F.col("snapshot_after").isin(new)
    kept = tables.snapshots(spark, root).where(
        (F.col("source_type") == "nar") & ~F.col("snapshot_date").isin(new))
    loaded = ingest.ingest_nar(raw.address_rows, raw.catalog).where(
        F.col("snapshot_date").isin(new))
    want = _bag(diff.diff_all_pairs(kept.unionByName(loaded), rules).where(touches))
    assert _bag(queries.refresh_source(spark, root)) == want and want


@pytest.mark.parametrize("stopped_at", [None, "rediff_dates", "update_merged"])
def test_withdrawn_release_leaves_no_trace_even_after_a_stop(spark, monkeypatch, stopped_at):
    rows = [(source, f"{year}-01-01", code, "NL", f"City {year}", None, None, None)
            for source, year, code in [
                ("nar", 2021, "A1A1A1"), ("nar", 2021, "A1A1B2"), ("nar", 2022, "A1A1A1"),
                ("nar", 2023, "A1A1A1"), ("nar", 2023, "A1A1B2"), ("geocoder", 2023, "A1A1C3")]]
    rules, faulty = rule_set(spark), datetime.date(2022, 1, 1)
    stores = []
    for kept in (rows, [r for r in rows if r[1] != "2022-01-01"]):
        store = _store(spark)
        store.import_tables(snapshots(spark, kept))
        jobs.diff_merged(store, rules)
        stores.append(store)
    store, never = stores
    if stopped_at:
        def stop(*args, **kwargs):
            raise RuntimeError("stopped")
        with monkeypatch.context() as patch:
            patch.setattr(jobs, stopped_at, stop)
            with pytest.raises(RuntimeError):
                jobs.withdraw_release(store, rules, "nar", faulty)
    for _ in range(2):
        jobs.withdraw_release(store, rules, "nar", faulty)
        for table in (Store.snapshots, Store.changes, Store.summary):
            assert _bag(table(store)) == _bag(table(never))
        assert not store.underived()


def test_merged_snapshots_are_written_once_unless_they_are_read(spark, monkeypatch):
    store = _store(spark)
    store.import_tables(snapshots(spark, ROWS))
    removed = []
    monkeypatch.setattr(store_module, "remove_own", lambda _, path: removed.append(path))
    assert jobs.build_merged(store) == 3 and not removed
    merged = store.snapshots().where("source_type = 'merged'")
    assert store.replace_source(merged.where("postal_code = 'A1A1A1'"), "merged") == 2
    assert len(removed) == 1
    assert store.snapshots().where("source_type <> 'merged'").count() == len(ROWS)
