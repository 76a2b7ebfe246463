"""Published report files and event exports."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from snaptrack.operators import reports
from snaptrack.plans import jobs
from snaptrack.plans.store import export_changes_json
from snaptrack.sources import tables
from tests.conftest import data_dir


def _records(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(json.loads(line) for line in fh if line.strip())
    return out


def test_six_report_datasets(spark):
    root = data_dir("sf0.01")
    snaps, changes = tables.snapshots(spark, root), tables.changes(spark, root)
    out = tempfile.mkdtemp(prefix="reports-") + "/site"
    paths = jobs.publish_report_files(snaps, changes, out)
    assert sorted(paths) == sorted(jobs.REPORTS)
    summary = _records(paths["summary"])
    assert len(summary) == 1
    head = reports.headline_summary(snaps, changes).first().asDict()
    assert summary[0] == head
    timeline = _records(paths["timeline"])
    assert sum(r["added"] for r in timeline) == head["added"]
    city = _records(paths["city_changed"])
    assert city and all(set(r) == {"pc", "date", "prov", "fsa", "old", "new", "sub"} for r in city)
    added = _records(paths["added"])
    # Null fields are written, not dropped; dates as YYYY-MM-DD.
    assert all("city" in r for r in added)
    assert all(len(r["date"]) == 10 for r in added)


def test_json_export_writes_nulls(spark):
    changes = tables.changes(spark, data_dir("odd"))
    path = tempfile.mkdtemp(prefix="export-") + "/json"
    export_changes_json(changes, path, "nar")
    recs = _records(path)
    assert len(recs) == changes.where("source_type = 'nar'").count()
    assert all(len(r) == 9 for r in recs)
    assert any(r["old_value"] is None for r in recs)
