"""Names whose UTF-8 was read as Latin-1, against a plain version in Python."""

from __future__ import annotations

import pytest

from snaptrack.functions.text import repair_encoding
from snaptrack.plans import jobs, queries
from snaptrack.plans.store import new_store
from tests.conftest import data_dir
from tests.helpers import rule_set, snapshots


def decoded(name: str) -> str | None:
    try:
        return None if name.isascii() else name.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return None


def repaired(name: str | None) -> str | None:
    while name:
        raised = "".join(c.upper() if c in "âãäå" and "\x80" <= after <= "\xbf" else c
                         for c, after in zip(name, name[1:] + " "))
        better = decoded(name) or decoded(raised)
        if better is None:
            break
        name = better
    return name


def garbled(name: str, times: int = 1) -> str:
    for _ in range(times):
        name = name.encode("utf-8").decode("latin-1")
    return name


# Made up for the test: right names, names garbled once or more, and some that only look garbled.
NAMES = [None, "", "Laval", "CHÂTEAUGUAY", "Québec", "Ã", "Ã©Ã", "â€™", "Łódź Ã©", "\x85", "Â\xa0",
         *[garbled("Trois-Rivières, L'Île-d'Orléans", n) for n in (1, 2, 3, 6)],
         garbled("Québec").lower(), garbled("Québec", 2).lower(), garbled("Łódź"), garbled("日本 😀", 2),
         "a" * 5000 + garbled("é")]


def test_repair_equals_plain_version(spark):
    rows = [(i, n) for i, n in enumerate(NAMES)]
    got = {r.i: r.n for r in spark.createDataFrame(rows, "i int, name string")
           .select("i", repair_encoding("name").alias("n")).collect()}
    assert got == {i: repaired(n) for i, n in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_snapshots_are_repaired(spark, folder):
    key = ("postal_code", "snapshot_date", "source_type")
    before = spark.read.parquet(data_dir(folder) + "/code_snapshots.parquet").collect()

    def expected(row):
        city = repaired(row.city_name)
        if city != row.city_name:
            city = city.strip().title()
        return tuple(row[k] for k in key) + (city, repaired(row.csd_code), row.address_count)

    got = queries.repair_encoding(spark, data_dir(folder)).collect()
    assert sorted(map(repr, {expected(r) for r in before})) == sorted(
        map(repr, {tuple(r[k] for k in key) + (r.city_name, r.csd_code, r.address_count) for r in got}))
    assert len(got) == len(before)


def test_repaired_names_are_no_changes_even_after_a_stop(spark, monkeypatch):
    rows = [("nar", "2021-01-01", "G1A1A1", "QC", "Québec", "Québec", None, None),
            ("nar", "2022-01-01", "G1A1A1", "QC", garbled("Québec").title(), garbled("Québec"), None, None)]
    store, rules = new_store(spark, "repair"), rule_set(spark)
    store.import_tables(snapshots(spark, rows))
    jobs.diff_merged(store, rules)
    assert store.changes().count() == 4

    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "diff_all_sources", stop)
        with pytest.raises(RuntimeError):
            jobs.repair_encoding(store, rules)
    assert store.underived()
    assert jobs.repair_encoding(store, rules).count() == 0
    assert store.changes().count() == 0 and not store.underived()
    assert {r.city_name for r in store.snapshots().collect()} == {"Québec"}
