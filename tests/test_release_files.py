"""Release files with line breaks in quotes, accents in paths, mixed headers and odd records."""

from __future__ import annotations

import os
import tempfile

from snaptrack.plans import jobs
from snaptrack.plans.store import Store
from snaptrack.sources import files
from tests.helpers import d

# Made-up release files. The first address has a street name over two lines.
FILES = {
    "nar/2020/Données complètes/Address_1.csv":
        ("CIVIC_NO,OFFICIAL_STREET_NAME,CSD_ENG_NAME,MAIL_MUN_NAME,MAIL_PROV_ABVN,"
         "MAIL_POSTAL_CODE,PROV_CODE\r\n"
         '1,"Long, ""old""\r\nK9Z9Z9,1,2 Road",Csd,MONTRÉAL,QC,h2x1y4,24\r\n'
         "2,Rue,,Second,QC,H2X 1Y4,24,too,many\r\n"
         "3,Rue\r\n").encode("latin-1"),
    "nar/2020/Locations/Location_1.csv": b"LOC_GUID,MAIL_POSTAL_CODE\nL1,Z9Z9Z9\n",
    "nar/2021/ADDRESSES/b.csv":
        (b"PROV_CODE,MAIL_POSTAL_CODE,MAIL_PROV_ABVN,MAIL_MUN_NAME,CSD_ENG_NAME\n"
         b"35,K1A0A2,ON,Ottawa,Ottawa\n"),
    "nar/2021/ADDRESSES/a.csv":
        (b"MAIL_POSTAL_CODE,PROV_CODE,MAIL_MUN_NAME,MAIL_PROV_ABVN,CSD_ENG_NAME\n"
         b"K1A0A2,35,First,ON,\n"),
    "nar/2022/Addresses/a.csv":
        (b"MAIL_POSTAL_CODE,PROV_CODE,MAIL_MUN_NAME,MAIL_PROV_ABVN,CSD_ENG_NAME\nbad,,,,\n"),
    "geocoder/2024-03-01.csv":
        ('Postal Code,LATITUDE,Longitude,city\nK1A0A1,45.1,-75.5,"Two\nlines"\n'
         "K1A0A1,1,2,Later\nK1A0A2,45,-75,Québec,extra\nK1A0A3,45\n").encode(),
    "geocoder/latest.csv": b"postcode,latitude,longitude\nK1A0A9,1,2\n",
    "geonames/CA_full.txt":
        '\t'.join(["CA", "K1A 0A1", 'Say "hi', "Ontario", "ON", "", "", "", "", "45", "-75", "6"]
                  ).encode() + b"\n",
}


def test_release_files_load_into_snapshots(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    for path, content in FILES.items():
        os.makedirs(os.path.dirname(f"{landing}/{path}"), exist_ok=True)
        with open(f"{landing}/{path}", "wb") as file:
            file.write(content)
    catalog = spark.createDataFrame(
        [("nar", p, d(f"{p}-12-01"), f"{p}/", None, None) for p in ("2020", "2021", "2022", "2023")]
        + [("geonames", "CA_full", d("2025-06-15"), "CA_full.txt", None, None)],
        files.CATALOG_SCHEMA)
    store = Store(spark, tempfile.mkdtemp(prefix="store-test-"))
    result = jobs.load_release_files(store, catalog, landing)
    found = {(r.source_type, str(r.snapshot_date), r.postal_code, r.city_name, r.csd_code,
              r.address_count, r.latitude) for r in store.snapshots().collect()}
    assert found == {
        ("nar", "2020-12-01", "H2X1Y4", "Montréal", "Csd", 2, None),
        ("nar", "2021-12-01", "K1A0A2", "First", "Ottawa", 2, None),
        ("geocoder", "2024-03-01", "K1A0A1", "Two\nLines", None, 1, 45.1),
        ("geocoder", "2024-03-01", "K1A0A3", None, None, 1, 45.0),
        ("geonames", "2025-06-15", "K1A0A1", 'Say "Hi', None, 1, 45.0)}
    assert set(result.failed) == {"2022", "2023"} and result.skipped == ["latest.csv"]
    assert {(r.source_type, str(r.reference_date), r.row_count) for r in store.loads().collect()} == {
        ("nar", "2020-12-01", 2), ("nar", "2021-12-01", 2), ("geocoder", "2024-03-01", 2),
        ("geonames", "2025-06-15", 1)}
    dropped = spark.read.parquet(store.path("quarantine", "gazetteer")).collect()
    assert [(r.postcode, r.extra_field) for r in dropped] == [("K1A0A2", "extra")]
    assert not os.listdir(store.path("_staging"))


def test_only_files_with_broken_records_are_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    texts = {"plain.csv": 'a,b\n1,"x, ""y"""\n', "broken é.csv": 'a,b\n1,"x\ny"\n'}
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", encoding="latin-1") as file:
            file.write(text)
    paths = files.list_files(spark, folder)
    assert files.with_quoted_breaks(spark, paths) == {f"{folder}/broken é.csv"}
    rows = files.read_by_header(spark, paths, {"a": "a", "b": "b"}, ["a"], encoding="ISO-8859-1")
    assert {(r.b, r.line_no) for r in rows.collect()} == {('x, "y"', 2), ("x\ny", 2)}
