"""Raw release lines to snapshots: address register, geocoder and GeoNames lines."""

from __future__ import annotations

import datetime

from snaptrack.operators import ingest

ADDRESS_SCHEMA = ("file_path string, line_no bigint, mail_postal_code string, prov_code string, "
                  "mail_mun_name string, mail_prov_abvn string, csd_eng_name string, "
                  "civic_no string, street_name string")

# Address lines of one release file (made-up places and values).
F1 = "2022/Addresses/address_35_part_1.csv"
ADDRESS_LINES = [
    (F1, 2, "m5v 1j2", "35", None, "on", "Toronto"),
    (F1, 3, "M5V1J2", "35", "TORONTO", "ON", "York"),
    (F1, 4, "M5V1J2", "35", "NORTH YORK", "ON", "York"),
    (F1, 5, "J9P1A1", "24", "VAL-D'OR", "Que", "Val-d'Or"),
    (F1, 6, "A1C5M2", None, "ST. JOHN'S", None, "NA"),
    (F1, 7, "X0A0H0", "61", "IQALUIT", None, "Iqaluit"),
    (F1, 8, "W1A1A1", "99", "NOWHERE", None, None),
    (F1, 9, "K1A0B1", "35", "OTTAWA", None, None),
    (F1, 10, "M5V", "35", "TORONTO", "ON", "Toronto"),
    (F1, 11, "M5V-1J2", "35", "TORONTO", "ON", "Toronto"),
    (F1, 12, None, "35", "TORONTO", "ON", "Toronto"),
    (F1, 13, "\tN/A ", "35", "TORONTO", "ON", "Toronto"),
]


def _addresses(spark):
    return spark.createDataFrame([r + ("1", "Main St") for r in ADDRESS_LINES], ADDRESS_SCHEMA)


def _catalog(spark):
    return spark.createDataFrame(
        [("nar", "2022", datetime.date(2022, 12, 1), "2022/")],
        "source_type string, period string, reference_date date, location string")


def test_address_release_rollup(spark):
    out = ingest.ingest_nar(_addresses(spark), _catalog(spark))
    got = {r["postal_code"]: (r["province_abbr"], r["city_name"], r["csd_code"],
                              r["address_count"]) for r in out.collect()}
    assert got == {
        "M5V1J2": ("ON", "Toronto", "Toronto", 3),
        "J9P1A1": ("QC", "Val-D'Or", "Val-d'Or", 1),
        "A1C5M2": ("NL", "St. John'S", None, 1),
        "X0A0H0": ("NU", "Iqaluit", "Iqaluit", 1),
        "W1A1A1": ("", "Nowhere", None, 1),
        "K1A0B1": ("ON", "Ottawa", None, 1),
    }
    assert {str(r["snapshot_date"]) for r in out.collect()} == {"2022-12-01"}
    audit = out.groupBy().agg({"address_count": "sum", "postal_code": "count"}).first()
    assert tuple(audit) in {(8, 6), (6, 8)}


def test_address_rejects(spark):
    got = {(r["release"], r["reason"]): r["lines"]
           for r in ingest.address_rejects(_addresses(spark)).collect()}
    # "\tN/A " is not exactly a missing token: it normalises to a 3-character code.
    assert got == {("2022", "length"): 3, ("2022", "missing"): 1}


def test_first_values_follow_file_order_not_arrival(spark):
    rows = [("2022/b.csv", 2, "A1A1A1", None, "Second", None, None),
            ("2022/a.csv", 9, "A1A1A1", None, None, "qc", None),
            ("2022/a.csv", 3, "A1A1A1", None, "First", None, None)]
    df = spark.createDataFrame([r + ("1", "x") for r in rows], ADDRESS_SCHEMA)
    out = ingest.rollup_addresses(df.repartition(3)).first()
    assert (out["city"], out["prov_abvn"], out["address_count"]) == ("First", "qc", 3)


GAZ_SCHEMA = ("file_name string, line_no bigint, postcode string, latitude string, "
              "longitude string, city string, province string, extra_field string")


def test_geocoder_file(spark):
    name = "2026-02-01.csv"
    rows = [(name, 1, "m5v 1j2", "bad", "-79.5", "toronto", "on", None),
            (name, 2, "M5V1J2", "43.5", "-79.25", "York", "ON", None),
            (name, 3, "X0A0H0", "63.75", "-68.5", "IQALUIT", "NT", None),
            (name, 4, "X1A2P3", "62.5", "-114.25", "yellowknife", "AB", None),
            (name, 5, "K1A", "45.5", "-75.75", "ottawa", None, None),
            (name, 6, "H2X1Y4", "45.5", "-73.5", "Montreal", "QC", "extra"),
            (name, 7, None, "1", "2", "Nowhere", "ON", None),
            ("latest.csv", 8, "A1A1A1", "1", "2", "x", "NL", None),
            ("2025-02-30.csv", 9, "A1A1A1", "1", "2", "x", "NL", None)]
    out = ingest.ingest_geocoder(spark.createDataFrame(rows, GAZ_SCHEMA))
    got = {r["postal_code"]: (r["province_abbr"], r["city_name"], r["latitude"], r["longitude"],
                              str(r["snapshot_date"])) for r in out.collect()}
    assert got == {
        "M5V1J2": ("ON", "Toronto", None, -79.5, "2026-02-01"),
        "X0A0H0": ("NU", "Iqaluit", 63.75, -68.5, "2026-02-01"),
        "X1A2P3": ("NT", "Yellowknife", 62.5, -114.25, "2026-02-01"),
        "K1A": (None, "Ottawa", 45.5, -75.75, "2026-02-01"),
    }
    files = {r["file_name"]: (r["file_date"], r["is_latest"]) for r in
             ingest.scan_dated_files(spark.createDataFrame(rows, GAZ_SCHEMA)).collect()}
    assert files["latest.csv"] == (None, 0) and files["2025-02-30.csv"] == (None, 0)
    assert files[name] == (datetime.date(2026, 2, 1), 1)


def test_geonames_file(spark):
    cols = [
        "line_no bigint", "country_code string", "postal_code string", "place_name string",
        "admin_name1 string", "admin_code1 string", "admin_name2 string", "admin_code2 string",
        "admin_name3 string", "admin_code3 string", "latitude string", "longitude string",
        "accuracy string"]
    rows = [(1, "CA", "G9A 1A1", "TROIS-RIVIÈRES", "Quebec", "qc", "", "", "", "", "46.25",
             "-72.5", "6"),
            (2, "CA", "G9A 1A1", "Other", "Quebec", "QC", "", "", "", "", "46.5", "-72.75", "6"),
            (3, "CA", "X0C 0G0", "Rankin Inlet", "Nunavut", "", "", "", "", "", "62.75",
             "-92.0", "1")]
    out = ingest.ingest_geonames(spark.createDataFrame(rows, ", ".join(cols)),
                                 datetime.date(2025, 6, 15))
    got = {r["postal_code"]: (r["province_abbr"], r["city_name"], r["latitude"], r["longitude"])
           for r in out.collect()}
    assert got == {"G9A1A1": ("QC", "Trois-Rivières", 46.25, -72.5),
                   "X0C0G0": ("NU", "Rankin Inlet", 62.75, -92.0)}
