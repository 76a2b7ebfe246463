"""Merging sources as of each date, the merged diff and the lifecycle summary."""

from __future__ import annotations

from pyspark.sql import functions as F

from snaptrack import schemas
from snaptrack.operators import calendar as cal
from snaptrack.operators import diff, lifecycle, merge
from tests.helpers import rule_set

SOURCES = [
    ("nar", "2022-01-01", "M5V1J2", "York", None, "Toronto", 40),
    ("nar", "2022-01-01", "K0A1A0", "Almonte", None, "Mills", 7),
    ("nar", "2022-01-01", "P0T1A0", "Armstrong", None, "Bay", 2),
    ("nar", "2023-01-01", "M5V1J2", "York", None, "Toronto", 42),
    ("geonames", "2023-06-01", "M5V1J2", "Toronto", 43.5, None, 1),
    ("geonames", "2023-06-01", "L4M1A1", "Barrie", 44.5, None, 1),
    ("nar", "2024-06-01", "K0A1A0", "Carp", None, "Mills", 8),
]

MERGED = {
    ("2022-01-01", "M5V1J2", "York", None, "Toronto", 40),
    ("2022-01-01", "K0A1A0", "Almonte", None, "Mills", 7),
    ("2022-01-01", "P0T1A0", "Armstrong", None, "Bay", 2),
    ("2023-01-01", "M5V1J2", "York", None, "Toronto", 42),
    ("2023-06-01", "M5V1J2", "Toronto", 43.5, "Toronto", 1),
    ("2023-06-01", "L4M1A1", "Barrie", 44.5, None, 1),
    ("2024-06-01", "M5V1J2", "Toronto", 43.5, None, 1),
    ("2024-06-01", "L4M1A1", "Barrie", 44.5, None, 1),
    ("2024-06-01", "K0A1A0", "Carp", None, "Mills", 8),
}


def _snaps(spark):
    import datetime
    rows = [(code, datetime.date.fromisoformat(dt), src, "ON", city, lat, None if lat is None
             else -79.5, csd, n, code[:3], 1 if code[1] == "0" else 0)
            for src, dt, code, city, lat, csd, n in SOURCES]
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


def test_asof_alignment(spark):
    got = {(str(r["merged_date"]), r["source_type"], str(r["snapshot_date"]))
           for r in cal.asof_align(_snaps(spark)).collect()}
    assert ("2023-06-01", "nar", "2023-01-01") in got
    assert ("2022-01-01", "geonames", "2022-01-01") not in got
    assert ("2024-06-01", "geonames", "2023-06-01") in got
    assert len(got) == 4 + 2


def test_merged_snapshots(spark):
    merged = merge.merge_snapshots(_snaps(spark))
    got = {(str(r["snapshot_date"]), r["postal_code"], r["city_name"], r["latitude"],
            r["csd_code"], r["address_count"]) for r in merged.collect()}
    assert got == MERGED
    assert {r["source_type"] for r in merged.collect()} == {"merged"}


def test_merge_from_a_date_rebuilds_only_later_dates(spark):
    part = merge.merge_snapshots(_snaps(spark), from_date="2023-06-01")
    assert {str(r["snapshot_date"]) for r in part.collect()} == {"2023-06-01", "2024-06-01"}


def test_merged_events_and_summary(spark):
    snaps = _snaps(spark)
    merged = merge.merge_snapshots(snaps)
    events = diff.diff_all_pairs(merged, rule_set(spark))
    got = {(str(r["snapshot_after"]), r["postal_code"], r["change_type"]) for r in events.collect()}
    assert got == {("2023-01-01", "K0A1A0", "removed"), ("2023-01-01", "P0T1A0", "removed"),
                   ("2023-06-01", "L4M1A1", "added"), ("2023-06-01", "M5V1J2", "city_changed"),
                   ("2024-06-01", "K0A1A0", "added"), ("2024-06-01", "M5V1J2", "csd_changed")}
    summary = lifecycle.lifecycle_summary(snaps.unionByName(merged), events)
    rows = {r["postal_code"]: r for r in summary.collect()}
    assert {c: (str(r["first_seen"]), str(r["last_seen"]), r["is_active"], r["city_name"],
                r["total_changes"], r["sources"]) for c, r in rows.items()} == {
        "M5V1J2": ("2022-01-01", "2024-06-01", 1, "Toronto", 2, "geonames,nar"),
        "K0A1A0": ("2022-01-01", "2024-06-01", 1, "Carp", 2, "nar"),
        "P0T1A0": ("2022-01-01", "2022-01-01", 0, "Armstrong", 1, "nar"),
        "L4M1A1": ("2023-06-01", "2024-06-01", 1, "Barrie", 1, "geonames"),
    }


def test_summary_without_merged_rows(spark):
    snaps = _snaps(spark)
    empty = spark.createDataFrame([], schemas.CHANGES)
    summary = lifecycle.lifecycle_summary(snaps, empty).where(F.col("is_active") == 1)
    assert [r["postal_code"] for r in summary.collect()] == ["K0A1A0"]


def test_single_source_merge_changes_only_the_label(spark):
    snaps = _snaps(spark).where(F.col("source_type") == "nar")
    merged = merge.merge_snapshots(snaps).drop("source_type")
    assert sorted(map(tuple, merged.collect())) == sorted(
        map(tuple, snaps.drop("source_type").collect()))


def test_latest_merged_values_equal_the_newest_merged_row(spark):
    from pyspark.sql import Window

    from snaptrack.sources import tables
    from tests.conftest import data_dir

    for folder in ("sf0.01", "odd"):
        snaps = tables.snapshots(spark, data_dir(folder))
        fields = merge.MERGED_FIELDS
        fast = merge.latest_merged_values(snaps, fields).select(
            "postal_code", F.col("merged_date").alias("snapshot_date"), *fields)
        w = Window.partitionBy("postal_code").orderBy(F.col("snapshot_date").desc())
        full = (merge.merge_snapshots(snaps).withColumn("_r", F.row_number().over(w))
                .where("_r = 1").select("postal_code", "snapshot_date", *fields))
        assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, full.collect()))
