"""Readers of the original release files, end to end into snapshots."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from snaptrack.operators import ingest
from snaptrack.sources import files

# Address lines of one release (made-up places and values); BG_X is ignored.
NAR_A = """MAIL_POSTAL_CODE,PROV_CODE,MAIL_MUN_NAME,MAIL_PROV_ABVN,CSD_ENG_NAME,BG_X
m5v 1j2,35,,on,Toronto,1
M5V1J2,35,TORONTO,ON,York,2
M5V1J2,35,NORTH YORK,ON,York,3
J9P1A1,24,VAL-D'OR,Que,Val-d'Or,4
A1C5M2,,ST. JOHN'S,,NA,5
X0A0H0,61,IQALUIT,,Iqaluit,6
W1A1A1,99,NOWHERE,,,7
K1A0B1,35,OTTAWA
M5V,35,TORONTO,ON,Toronto,9
M5V-1J2,35,TORONTO,ON,Toronto,10
,35,TORONTO,ON,Toronto,11
"""
# A second file of the release with its columns in another order.
NAR_B = """CSD_ENG_NAME,MAIL_PROV_ABVN,MAIL_MUN_NAME,PROV_CODE,MAIL_POSTAL_CODE
Montréal,QC,MONTRÉAL,24,H2X1Y4
"""


def _release_root() -> str:
    root = tempfile.mkdtemp(prefix="releases-")
    folder = os.path.join(root, "2022", "Addresses")
    os.makedirs(folder)
    with open(os.path.join(folder, "address_35_part_1.csv"), "w", encoding="latin-1") as f:
        f.write(NAR_A)
    # UTF-8 bytes, which a Latin-1 reader turns into mis-decoded text.
    with open(os.path.join(folder, "address_24_part_1.csv"), "wb") as f:
        f.write(NAR_B.encode("utf-8"))
    os.makedirs(os.path.join(root, "2023", "other"))
    return root


def test_address_release_files(spark):
    root = _release_root()
    lines = files.read_address_release(spark, root, "2022")
    got_lines = {(r["file_path"], r["line_no"], r["mail_postal_code"]) for r in lines.collect()}
    assert ("2022/Addresses/address_35_part_1.csv", 2, "m5v 1j2") in got_lines
    assert ("2022/Addresses/address_35_part_1.csv", 12, None) in got_lines
    assert ("2022/Addresses/address_24_part_1.csv", 2, "H2X1Y4") in got_lines
    catalog = spark.createDataFrame([("nar", "2022", datetime.date(2022, 12, 1))],
                                    "source_type string, period string, reference_date date")
    snaps = {r["postal_code"]: r for r in ingest.ingest_nar(lines, catalog).collect()}
    assert set(snaps) == {"M5V1J2", "J9P1A1", "A1C5M2", "X0A0H0", "W1A1A1", "K1A0B1", "H2X1Y4"}
    assert (snaps["M5V1J2"]["city_name"], snaps["M5V1J2"]["csd_code"],
            snaps["M5V1J2"]["address_count"]) == ("Toronto", "Toronto", 3)
    assert snaps["K1A0B1"]["province_abbr"] == "ON"
    # UTF-8 "É" read as Latin-1 is "Ã" and the control character U+0089.
    assert snaps["H2X1Y4"]["city_name"] == "Montrã\x89Al"
    assert snaps["H2X1Y4"]["province_abbr"] == "QC"


def test_release_without_address_files_is_an_error(spark):
    root = _release_root()
    with pytest.raises(FileNotFoundError):
        files.read_address_release(spark, root, "2023")


def test_geocoder_file_binds_headers_by_name(spark):
    folder = tempfile.mkdtemp(prefix="geocoder-")
    path = os.path.join(folder, "2026-02-01.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Postal Code,LATITUDE,Longitude,City,Province\n"
                "m5v 1j2,bad,-79.5,toronto,on\nM5V1J2,43.5,-79.25,York,ON\n"
                "X0A0H0,63.75,-68.5,IQALUIT,NT\nX1A2P3,62.5,-114.25,yellowknife,AB\n"
                "K1A,45.5,-75.75,ottawa,\nH2X1Y4,45.5,-73.5,Montreal,QC,extra\n"
                ",1,2,Nowhere,ON\n")
    lines = files.read_geocoder_files(spark, [path])
    assert lines.count() == 7
    assert {r["line_no"] for r in lines.collect()} == set(range(2, 9))
    snaps = {r["postal_code"]: (r["province_abbr"], r["city_name"], r["latitude"], r["longitude"])
             for r in ingest.ingest_geocoder(lines).collect()}
    assert snaps == {"M5V1J2": ("ON", "Toronto", None, -79.5),
                     "X0A0H0": ("NU", "Iqaluit", 63.75, -68.5),
                     "X1A2P3": ("NT", "Yellowknife", 62.5, -114.25),
                     "K1A": (None, "Ottawa", 45.5, -75.75)}


def test_geocoder_file_without_coordinates_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="geocoder-")
    path = os.path.join(folder, "2026-02-01.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("postcode,city\nA1A1A1,x\n")
    with pytest.raises(ValueError):
        files.read_geocoder_files(spark, [path])


def test_geonames_file(spark):
    folder = tempfile.mkdtemp(prefix="geonames-")
    with open(os.path.join(folder, "CA_full.txt"), "w", encoding="utf-8") as f:
        f.write("CA\tG9A 1A1\tTROIS-RIVIÈRES\tQuebec\tqc\t\t\t\t\t46.25\t-72.5\t6\n"
                "CA\tG9A 1A1\tOther\tQuebec\tQC\t\t\t\t\t46.5\t-72.75\t6\n"
                "CA\tX0C 0G0\tRankin Inlet\tNunavut\t\t\t\t\t\t62.75\t-92.0\t1\n")
    path = files.find_geonames_file(spark, folder)
    lines = files.read_geonames_file(spark, path)
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == [1, 2, 3]
    snaps = {r["postal_code"]: (r["province_abbr"], r["city_name"])
             for r in ingest.ingest_geonames(lines, datetime.date(2025, 6, 15)).collect()}
    assert snaps == {"G9A1A1": ("QC", "Trois-Rivières"), "X0C0G0": ("NU", "Rankin Inlet")}


def test_line_numbers_across_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="split-")
    path = os.path.join(folder, "2026-02-01.csv")
    n = 20000
    with open(path, "w", encoding="utf-8") as f:
        f.write("postcode,latitude,longitude\n")
        for i in range(n):
            f.write(f"A{i:05d},45.{i},-75.0\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = files.read_geocoder_files(spark, [path])
        got = {r["postcode"]: r["line_no"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {f"A{i:05d}": i + 2 for i in range(n)}


def test_latest_dated_file(spark):
    folder = tempfile.mkdtemp(prefix="dated-")
    for name in ["2024-03-01.csv", "2025-09-01.csv", "latest.csv", "2025-02-30.csv"]:
        with open(os.path.join(folder, name), "w") as f:
            f.write("postcode,latitude,longitude\n")
    assert files.latest_dated_file(spark, folder).endswith("2025-09-01.csv")
    assert [str(d) for _, d in files.dated_files(spark, folder)] == ["2024-03-01", "2025-09-01"]


def test_rules_json(spark):
    from snaptrack.sources import rules

    path = os.path.join(tempfile.mkdtemp(prefix="rules-"), "rules.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"known_renames": [{"old": "Asbestos", "new": "Val-des-Sources", "year": 2020}],'
                ' "abbreviation_patterns": [{"short": "St-", "long": "Saint-"}]}')
    ren, bnd, abb = rules.read_rules_json(spark, path)
    keys = {(r["kind"], r["a"], r["b"]) for r in rules.rule_keys(ren, bnd, abb).collect()}
    assert keys == {("rename", "asbestos", "val des sources"), ("abbreviation", "st-", "saint-")}


def test_jobs_run_from_landing_folders(spark):
    from pyspark.sql import functions as F

    from snaptrack.plans import jobs
    from snaptrack.plans.store import Store
    from tests.helpers import rule_set

    nar_root = _release_root()
    geo = tempfile.mkdtemp(prefix="geocoder-")
    for name, rows in [("2024-03-01.csv", "M5V1J2,43.5,-79.25,Toronto,ON\n"),
                       ("2024-09-01.csv", "M5V1J2,43.6,-79.25,Toronto,ON\nK1A0B1,45.5,-75.7,,\n"),
                       ("latest.csv", "M5V1J2,1,2,x,ON\n")]:
        with open(os.path.join(geo, name), "w", encoding="utf-8") as f:
            f.write("postcode,latitude,longitude,city,province\n" + rows)
    gn = tempfile.mkdtemp(prefix="geonames-")
    with open(os.path.join(gn, "CA_full.txt"), "w", encoding="utf-8") as f:
        f.write("CA\tM5V 1J2\tToronto\tOntario\tON\t\t\t\t\t43.5\t-79.25\t6\n")
    catalog = files.release_catalog(spark, nar_root, {"2022": datetime.date(2022, 12, 1)},
                                    geo, gn, datetime.date(2025, 6, 15))
    got = {(r["source_type"], r["period"], str(r["reference_date"])) for r in catalog.collect()}
    assert got == {("nar", "2022", "2022-12-01"), ("nar", "2023", "None"),
                   ("geocoder", "2024-03-01", "2024-03-01"), ("geocoder", "2024-09-01", "2024-09-01"),
                   ("geocoder", "latest", "None"), ("geonames", "CA_full", "2025-06-15")}
    raw = jobs.raw_tables_from_files(spark, catalog.where(F.col("reference_date").isNotNull()),
                                     nar_root, geo, gn,
                                     parse_to=tempfile.mkdtemp(prefix="parsed-") + "/raw")
    store = Store(spark, tempfile.mkdtemp(prefix="files-store-"))
    jobs.reprocess(store, raw, rule_set(spark))
    per_source = {(r["source_type"], str(r["snapshot_date"])): r["count"] for r in
                  store.snapshots().groupBy("source_type", "snapshot_date").count().collect()}
    assert per_source[("nar", "2022-12-01")] == 7
    assert per_source[("geocoder", "2024-09-01")] == 2
    assert per_source[("geonames", "2025-06-15")] == 1
    shifted = store.changes().where(F.col("change_type") == "location_shifted").collect()
    # The geocoder's move shows in its own events and in the merged ones.
    assert sorted((r["source_type"], r["postal_code"]) for r in shifted) == [
        ("geocoder", "M5V1J2"), ("merged", "M5V1J2")]
    assert jobs.refresh(store, raw, rule_set(spark)).count() == 0
