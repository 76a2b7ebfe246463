"""Schemas of the stored tables and the raw inputs."""

from pyspark.sql import types as T

SNAPSHOT_COLUMNS = [
    "postal_code", "snapshot_date", "source_type", "province_abbr", "city_name",
    "latitude", "longitude", "csd_code", "address_count", "fsa", "is_rural",
]

SNAPSHOTS = T.StructType([
    T.StructField("postal_code", T.StringType(), False),
    T.StructField("snapshot_date", T.DateType(), False),
    T.StructField("source_type", T.StringType(), False),
    T.StructField("province_abbr", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("csd_code", T.StringType()),
    T.StructField("address_count", T.LongType()),
    T.StructField("fsa", T.StringType()),
    T.StructField("is_rural", T.IntegerType()),
])

CHANGE_COLUMNS = [
    "postal_code", "change_type", "change_subtype", "source_type", "snapshot_before",
    "snapshot_after", "old_value", "new_value", "province_abbr", "fsa",
]

CHANGES = T.StructType([
    T.StructField("postal_code", T.StringType(), False),
    T.StructField("change_type", T.StringType(), False),
    T.StructField("change_subtype", T.StringType()),
    T.StructField("source_type", T.StringType(), False),
    T.StructField("snapshot_before", T.DateType(), False),
    T.StructField("snapshot_after", T.DateType(), False),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("province_abbr", T.StringType()),
    T.StructField("fsa", T.StringType()),
])

# The nine columns of the change exports (no subtype).
EXPORT_COLUMNS = [c for c in CHANGE_COLUMNS if c != "change_subtype"]

SUMMARY_COLUMNS = [
    "postal_code", "first_seen", "last_seen", "is_active", "province_abbr", "city_name",
    "latitude", "longitude", "fsa", "is_rural", "total_changes", "sources",
]

SUMMARY = T.StructType([
    T.StructField("postal_code", T.StringType(), False),
    T.StructField("first_seen", T.DateType()),
    T.StructField("last_seen", T.DateType()),
    T.StructField("is_active", T.IntegerType()),
    T.StructField("province_abbr", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("fsa", T.StringType()),
    T.StructField("is_rural", T.IntegerType()),
    T.StructField("total_changes", T.LongType()),
    T.StructField("sources", T.StringType()),
])

LOADS = T.StructType([
    T.StructField("source_type", T.StringType(), False),
    T.StructField("reference_date", T.DateType(), False),
    T.StructField("file_path", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("unique_pc_count", T.LongType()),
])

# Raw address-register CSV: the five columns the roll-up needs.
NAR_CSV_COLUMNS = ["MAIL_POSTAL_CODE", "PROV_CODE", "MAIL_MUN_NAME", "MAIL_PROV_ABVN",
                   "CSD_ENG_NAME"]

# Raw GeoNames TSV: twelve positional columns.
GEONAMES_COLUMNS = [
    "country_code", "postal_code", "place_name", "admin_name1", "admin_code1",
    "admin_name2", "admin_code2", "admin_name3", "admin_code3", "latitude",
    "longitude", "accuracy",
]

GEONAMES_TSV = T.StructType(
    [T.StructField(c, T.StringType()) for c in GEONAMES_COLUMNS]
    + [T.StructField("extra_field", T.StringType())]
)

# Loaded releases whose events and merged snapshots are not stored yet.
UNDERIVED = LOADS[:2]

# A rebuild under way: what it covers and which of its stages are finished.
JOURNAL = "sources array<string>, everything boolean, finished array<string>"
