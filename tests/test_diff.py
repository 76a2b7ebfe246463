"""Change detection: worked pair, properties, and the all-pairs plan."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from snaptrack.operators import calendar as cal
from snaptrack.operators import diff
from tests.helpers import d, rule_set, snapshots

B, A = "2023-01-01", "2024-01-01"
PAIR = [
    ("nar", A, "T2P1A1", "AB", "Calgary", None, None, None),
    ("nar", B, "G0N3M0", "QC", "Coleraine", None, None, None),
    ("nar", B, "M5V1J2", "ON", "Toronto", "Toronto", 43.5, -79.5),
    ("nar", A, "M5V1J2", "ON", "TORONTO", "TORONTO", 43.5, -79.5),
    ("nar", B, "K1A0B1", "ON", None, None, None, None),
    ("nar", A, "K1A0B1", "QC", "", "", 45.5, -75.75),
    ("nar", B, "R3N1W7", "MB", None, None, None, None),
    ("nar", A, "R3N1W7", "MB", "Winnipeg", None, None, None),
    ("nar", B, "V9B1A1", "BC", "Victoria", "A", 48.5, -123.5),
    ("nar", A, "V9B1A1", "BC", "Langford", "B", 48.5, -123.25),
    ("nar", B, "S4P1A1", "SK", "Regina", None, 50.0, -104.0),
    ("nar", A, "S4P1A1", "SK", "Regina", None, 50.008, -104.011),
    ("nar", B, "K0C1A0", "ON", "Avonmore", None, 45.0, -75.0),
    ("nar", A, "K0C1A0", "ON", "Avonmore", None, 45.009, -75.0),
    ("nar", B, "L4M1A1", "ON", "Barrie", None, None, -79.5),
    ("nar", A, "L4M1A1", "ON", "Barrie", None, 44.5, -79.75),
]

EXPECTED = {
    ("T2P1A1", "added", None, None, "AB"),
    ("G0N3M0", "removed", None, None, "QC"),
    ("M5V1J2", "csd_changed", "Toronto", "TORONTO", "ON"),
    ("R3N1W7", "city_changed", None, "Winnipeg", "MB"),
    ("V9B1A1", "city_changed", "Victoria", "Langford", "BC"),
    ("V9B1A1", "csd_changed", "A", "B", "BC"),
    ("V9B1A1", "location_shifted", "48.5,-123.5", "48.5,-123.25", "BC"),
    ("K0C1A0", "location_shifted", "45.0,-75.0", "45.009,-75.0", "ON"),
    ("L4M1A1", "location_shifted", "nan,-79.5", "44.5,-79.75", "ON"),
}


def _events(df):
    return {(r["postal_code"], r["change_type"], r["old_value"], r["new_value"],
             r["province_abbr"]) for r in df.collect()}


def test_worked_pair(spark):
    snaps = snapshots(spark, PAIR)
    out = diff.diff_snapshots(snaps, rule_set(spark), "nar", B, A)
    assert _events(out) == EXPECTED
    subtypes = {r["postal_code"]: r["change_subtype"] for r in out.collect()
                if r["change_type"] == "city_changed"}
    assert subtypes == {"R3N1W7": "substantive", "V9B1A1": "boundary"}
    assert {r["fsa"] for r in out.collect()} == {r[0][:3] for r in EXPECTED}


def test_same_snapshot_gives_no_events(spark):
    snaps = snapshots(spark, [r for r in PAIR if r[1] == B])
    both = snaps.unionByName(snaps.withColumn("snapshot_date", F.lit(d(A))))
    assert diff.diff_snapshots(both, rule_set(spark), "nar", B, A).count() == 0


def test_empty_side_gives_no_events(spark):
    snaps = snapshots(spark, [r for r in PAIR if r[1] == B])
    assert diff.diff_snapshots(snaps, rule_set(spark), "nar", B, A).count() == 0


def test_counts_add_up_and_swapping_swaps(spark):
    snaps = snapshots(spark, PAIR)
    rules = rule_set(spark)
    fwd = Counter(r["change_type"] for r in diff.diff_snapshots(snaps, rules, "nar", B, A).collect())
    n_b = snaps.where(F.col("snapshot_date") == d(B)).count()
    n_a = snaps.where(F.col("snapshot_date") == d(A)).count()
    assert n_a == n_b + fwd["added"] - fwd["removed"]
    # Swap the dates by relabelling them.
    swapped = snaps.withColumn("snapshot_date", F.when(F.col("snapshot_date") == d(B), d(A))
                               .otherwise(d(B)))
    back = Counter(r["change_type"] for r in
                   diff.diff_snapshots(swapped, rules, "nar", B, A).collect())
    assert (back["added"], back["removed"]) == (fwd["removed"], fwd["added"])


GAPPY = [
    ("nar", "2020-01-01", "A1A1A1", "ON", "X", None, None, None),
    ("nar", "2021-01-01", "A1A1A1", "ON", "Y", None, None, None),
    ("nar", "2023-01-01", "A1A1A1", "ON", "Z", None, None, None),
    ("nar", "2022-01-01", "B2B2B2", "ON", "Q", None, None, None),
    ("geocoder", "2021-06-01", "A1A1A1", "ON", "X", None, 45.0, -75.0),
    ("geocoder", "2022-06-01", "A1A1A1", "ON", "X", None, 45.5, -75.0),
]


def test_all_pairs_equals_each_pair_and_never_compares_across_gaps(spark):
    snaps = snapshots(spark, GAPPY)
    rules = rule_set(spark)
    allp = diff.diff_all_pairs(snaps, rules)
    each = None
    for r in cal.calendar(snaps).collect():
        if r["prev_date"] is None:
            continue
        one = diff.diff_snapshots(snaps, rules, r["source_type"], r["prev_date"],
                                  r["snapshot_date"])
        each = one if each is None else each.unionByName(one)
    assert Counter(map(tuple, allp.collect())) == Counter(map(tuple, each.collect()))
    got = {(r["postal_code"], r["change_type"], str(r["snapshot_after"])) for r in allp.collect()
           if r["source_type"] == "nar"}
    assert ("A1A1A1", "removed", "2022-01-01") in got
    assert ("A1A1A1", "added", "2023-01-01") in got
    assert not any(t == "city_changed" and a == "2023-01-01" for c, t, a in got)


def test_all_pairs_plan_shuffles_once_and_has_no_python(spark):
    snaps = snapshots(spark, GAPPY)
    events = diff.unlabelled_events(snaps, cal.calendar(snaps))
    text = events._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text
    # One exchange, on (source_type, postal_code), for the window.
    assert text.count("Exchange hashpartitioning") == 1


def test_set_building_blocks(spark):
    snaps = snapshots(spark, PAIR)
    before = snaps.where(F.col("snapshot_date") == d(B)).select("postal_code", "city_name")
    after = snaps.where(F.col("snapshot_date") == d(A)).select("postal_code", "city_name")
    assert [r[0] for r in diff.diff_added(before, after).collect()] == ["T2P1A1"]
    assert [r[0] for r in diff.diff_removed(before, after).collect()] == ["G0N3M0"]
    common = diff.diff_common(before, after)
    assert common.columns == ["postal_code", "old_city_name", "new_city_name"]
    assert common.count() == 7
