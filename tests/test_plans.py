"""Plan properties: pruning reaches the store, results do not depend on partitioning."""

from __future__ import annotations

import datetime
import tempfile
from collections import Counter

from snaptrack.operators import diff, ingest, merge
from snaptrack.plans.store import Store
from snaptrack.sources import tables
from tests.conftest import data_dir
from tests.helpers import rule_set, snapshots


def test_snapshot_scan_prunes_partitions(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="plan-store-"))
    store.replace_snapshots(tables.snapshots(spark, data_dir("sf0.001")))
    one = tables.scan_snapshot(store.snapshots(), "nar", "2024-12-01")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source_type" in plan
    assert "(source_type#" in plan and "= nar)" in plan
    assert one.count() == tables.snapshots(spark, data_dir("sf0.001")).where(
        "source_type = 'nar' AND snapshot_date = DATE'2024-12-01'").count()


def test_results_do_not_depend_on_partition_count(spark):
    snaps = tables.snapshots(spark, data_dir("sf0.001"))
    rules = rule_set(spark)
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append((Counter(map(tuple, diff.diff_all_pairs(snaps, rules).collect())),
                            Counter(map(tuple, merge.merge_snapshots(snaps).collect()))))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merging_moves_and_sorts_rows_once(spark):
    plan = _plan(merge.merge_snapshots(snapshots(spark, [
        ("nar", "2022-01-01", "A1A1A1", "NL", "X", None, None, None),
        ("geocoder", "2023-01-01", "A1A1A1", "NL", "X", None, 47.5, -52.75)])))
    assert plan.count("Exchange hashpartitioning(postal_code") == 1
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("- Sort [") == 1


def test_rolling_up_address_lines_sorts_them_once(spark):
    columns = ["file_path", "mail_postal_code", "prov_code", "mail_prov_abvn", "mail_mun_name",
               "csd_eng_name"]
    lines = spark.createDataFrame(
        [(1, "r/1.csv", "A1A 1A1", None, "NL", "X", None),
         (2, "r/1.csv", "A1A1A1", "10", "NL", "Y", "Z")],
        ", ".join(["line_no long", *(f"{c} string" for c in columns)]))
    rolled_up = ingest.rollup_addresses(lines)
    plan = _plan(rolled_up)
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("- Sort [") == 1
    assert [tuple(r) for r in rolled_up.collect()] == [("r", "A1A1A1", "10", "NL", "X", "Z", 2)]
