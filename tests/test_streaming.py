"""Streaming ingest of address lines equals the batch ingest, whatever the batching."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from snaptrack.operators import ingest
from snaptrack.plans.store import Store
from snaptrack.sources import tables
from snaptrack.streaming import releases
from tests.conftest import data_dir
from tests.helpers import d, rule_set


def _landing(spark, rows, pieces: int, seed: int) -> str:
    """Write the lines as ``pieces`` files in a shuffled order."""
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = rows.withColumn("_p", (F.rand(seed) * pieces).cast("int"))
    for i in range(pieces):
        (parts.where(F.col("_p") == i).drop("_p").coalesce(1).write
         .parquet(os.path.join(folder, f"batch-{i:03d}")))
    return folder


def _watcher(spark, store, rows, catalog, state, feed=None, merge=False):
    feed = feed or releases.address_feed()
    dates = catalog if "lines" in catalog.columns else releases.delivery_list(
        feed, rows, ingest.nar_release_dates(catalog))
    return releases.ReleaseWatcher(store, feed, lambda: dates, rule_set(spark), state, merge)


def _run(spark, landing, store, rows, catalog, ckpt, state, per_batch, **options):
    watcher = _watcher(spark, store, rows, catalog, state, **options)
    releases.watch(spark, landing, watcher, ckpt, per_batch).awaitTermination()


def test_stream_equals_batch_for_any_batching(spark):
    root = data_dir("sf0.001")
    rows = tables.read_table(spark, root, "address_rows")
    catalog = tables.read_table(spark, root, "release_catalog")
    want = Counter(tuple(r) for r in ingest.ingest_nar(rows, catalog).collect())
    for pieces, per_batch, seed in [(3, 1, 1), (5, 2, 7)]:
        store = Store(spark, tempfile.mkdtemp(prefix="stream-store-"))
        landing = _landing(spark, rows, pieces, seed)
        _run(spark, landing + "/*", store, rows, catalog, tempfile.mkdtemp(), tempfile.mkdtemp(), per_batch)
        got = Counter(tuple(r) for r in store.snapshots().collect())
        assert got == want


def test_stream_restarts_without_double_counting(spark):
    root = data_dir("sf0.001")
    rows = tables.read_table(spark, root, "address_rows")
    catalog = tables.read_table(spark, root, "release_catalog")
    want = Counter(tuple(r) for r in ingest.ingest_nar(rows, catalog).collect())
    folder = tempfile.mkdtemp(prefix="landing-")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    store = Store(spark, tempfile.mkdtemp(prefix="stream-store-"))
    ckpt, state = tempfile.mkdtemp(), tempfile.mkdtemp()
    first.coalesce(1).write.parquet(os.path.join(folder, "part-a"))
    _run(spark, folder + "/*", store, rows, catalog, ckpt, state, 1)
    # The same query started again with the same folders: only new files count.
    second.coalesce(1).write.parquet(os.path.join(folder, "part-b"))
    _run(spark, folder + "/*", store, rows, catalog, ckpt, state, 1)
    _run(spark, folder + "/*", store, rows, catalog, ckpt, state, 1)
    assert Counter(tuple(r) for r in store.snapshots().collect()) == want


def test_only_catalogued_releases_are_published(spark):
    root = data_dir("sf0.001")
    rows = tables.read_table(spark, root, "address_rows")
    catalog = tables.read_table(spark, root, "release_catalog").where(F.col("period") != "2021")
    store = Store(spark, tempfile.mkdtemp(prefix="stream-store-"))
    landing = _landing(spark, rows, 2, 5)
    _run(spark, landing + "/*", store, rows, catalog, tempfile.mkdtemp(), tempfile.mkdtemp(), 1)
    dates = {str(r[0]) for r in store.snapshots().select("snapshot_date").distinct().collect()}
    assert "2021-12-01" not in dates and "2022-12-01" in dates


def test_stream_keeps_derived_tables_current(spark):
    from snaptrack.operators import diff

    root = data_dir("sf0.001")
    rows = tables.read_table(spark, root, "address_rows")
    catalog = tables.read_table(spark, root, "release_catalog")
    store = Store(spark, tempfile.mkdtemp(prefix="stream-store-"))
    landing = _landing(spark, rows, 2, 11)
    _run(spark, landing + "/*", store, rows, catalog, tempfile.mkdtemp(), tempfile.mkdtemp(), 1,
         merge=True)
    nar = store.snapshots().where(F.col("source_type") == "nar")
    want = Counter(tuple(r) for r in diff.diff_all_pairs(nar, rule_set(spark)).collect())
    got = Counter(tuple(r) for r in store.changes().where(F.col("source_type") == "nar").collect())
    assert got == want
    merged_dates = {r[0] for r in store.snapshots().where(F.col("source_type") == "merged")
                    .select("snapshot_date").distinct().collect()}
    assert merged_dates == {r[0] for r in nar.select("snapshot_date").distinct().collect()}
    assert store.summary().count() == store.snapshots().where(
        F.col("source_type") == "merged").select("postal_code").distinct().count()


def _lines(spark, release: str, codes: list[str]):
    """Address lines of a release, some without a valid code."""
    return spark.createDataFrame([(f"{release}/Addresses/a.csv", n, code, "35", "Place", "ON", "P",
                                   "1", "Road") for n, code in enumerate(codes, 2)],
                                 releases.ADDRESS_ROWS_SCHEMA)


def _codes(store):
    return {(str(r.snapshot_date)[:4], r.postal_code) for r in store.snapshots().collect()}


def test_releases_are_published_once_complete_and_listed(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="stream-store-"))
    listed = [("2020", d("2020-12-01"), 3)]
    schema = "period string, reference_date date, lines long"
    watcher = releases.ReleaseWatcher(store, releases.address_feed(),
                                      lambda: spark.createDataFrame(listed, schema),
                                      rule_set(spark), tempfile.mkdtemp(), merge=True)
    # A first batch without any valid code; the release is listed, but two lines are missing.
    watcher.process_batch(_lines(spark, "2020", ["bad"]), 0)
    assert not _codes(store)
    watcher.process_batch(_lines(spark, "2020", ["K1A0A1"]), 1)
    assert not _codes(store)
    watcher.process_batch(_lines(spark, "2020", ["K1A0A2"]).union(
        _lines(spark, "2021", ["K1A0A2"])), 2)
    assert _codes(store) == {("2020", "K1A0A1"), ("2020", "K1A0A2")}
    # The same batch once more, as after a restart, changes nothing.
    watcher.process_batch(_lines(spark, "2020", ["K1A0A2"]).union(
        _lines(spark, "2021", ["K1A0A2"])), 2)
    assert {r.address_count for r in store.snapshots().collect()} == {1}
    # Listed after its last line: published without a further one.
    listed.append(("2021", d("2021-12-01"), 1))
    assert watcher.publish() == [d("2021-12-01")] and watcher.publish() == []
    assert ("2021", "K1A0A2") in _codes(store)
    events = store.changes().where(F.col("source_type") == "nar").collect()
    assert [(e.postal_code, e.change_type) for e in events] == [("K1A0A1", "removed")]


def test_late_gazetteer_files_split_a_pair(spark):
    root = data_dir("sf0.001")
    rows = tables.read_table(spark, root, "gazetteer_rows")
    feed = releases.gazetteer_feed()
    dates = rows.select(F.col("file_name").alias("period"),
                        ingest.file_date("file_name").alias("reference_date")).distinct()
    listed = releases.delivery_list(feed, rows, dates)
    names = sorted(r.period for r in dates.collect())
    from snaptrack.operators import diff
    want = Counter(map(tuple, diff.diff_all_pairs(ingest.ingest_geocoder(rows),
                                                  rule_set(spark)).collect()))
    store = Store(spark, tempfile.mkdtemp(prefix="stream-store-"))
    watcher = _watcher(spark, store, rows, listed, tempfile.mkdtemp(), feed)
    for batch, name in enumerate([*names[::2], *names[1::2]]):
        watcher.process_batch(rows.where(F.col("file_name") == name), batch)
    assert Counter(map(tuple, store.changes().collect())) == want and want
