"""Raw release lines to stored snapshots.

Address register: one line per address, many files per release. Lines are
cleaned, codes normalised, and the release is rolled up to one row per code
with a partial + final aggregate: each attribute is the first non-null
value in file order (``file_path``, ``line_no``), taken on its own, and
``address_count`` is the number of lines. A delivery point that holds a
large share of a release's lines is reduced map-side before the shuffle,
so it never lands whole in one task.

Gazetteers: about one line per code per file. The first *whole* line per
(file, code) wins, again as an aggregate (the minimum of a struct led by
``line_no``) rather than a window, so repeated codes are reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from snaptrack.functions.postal import override_territory, resolve_province, with_code_parts
from snaptrack.functions.text import (normalize_code, null_missing, title_case, to_coordinate,
                                      is_plain_decimal)
from snaptrack.schemas import SNAPSHOT_COLUMNS

ADDRESS_ATTRIBUTES = ["prov_code", "prov_abvn", "city", "csd"]
DATED_FILE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$"


def release_of(path) -> F.Column:
    """A release is the first path segment of an address file."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", 1)


def address_lines(rows: DataFrame) -> DataFrame:
    """Clean address lines: missing tokens nulled, code normalised.

    Keeps the file order columns and adds ``release`` and ``postal_code``.
    """
    return rows.select(
        "file_path", "line_no",
        release_of("file_path").alias("release"),
        null_missing("mail_postal_code").alias("raw_code"),
        null_missing("prov_code").alias("prov_code"),
        null_missing("mail_prov_abvn").alias("prov_abvn"),
        null_missing("mail_mun_name").alias("city"),
        null_missing("csd_eng_name").alias("csd"),
    ).withColumn("postal_code", normalize_code("raw_code"))


def equal_address_lines(rows: DataFrame) -> DataFrame:
    """Lines with a valid code, those of a file with equal attributes as one.

    ``line_no`` is the first of them and ``lines`` their number. Numbers are all this keeps for a
    group, so it runs as a hash aggregate; what comes after sorts only the groups.
    """
    return (address_lines(rows).where(F.length("postal_code") == 6)
            .groupBy("release", "postal_code", "file_path", *ADDRESS_ATTRIBUTES)
            .agg(F.min("line_no").alias("line_no"), F.count("*").alias("lines")))


def _first_non_null(c: str, order: F.Column) -> F.Column:
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)


def rollup_addresses(rows: DataFrame) -> DataFrame:
    """One row per (release, valid code): first non-null raw attributes and the line count."""
    order = F.struct("file_path", "line_no")
    # Few groups are left of a code, so they are dealt out as they are and sorted only once.
    lines = equal_address_lines(rows).repartition("release", "postal_code")
    return lines.groupBy("release", "postal_code").agg(
        *[_first_non_null(c, order) for c in ADDRESS_ATTRIBUTES],
        F.sum("lines").alias("address_count"))


def resolve_provinces(rollup: DataFrame) -> DataFrame:
    """Province per (release, code) from abbreviation, number or first letter."""
    return rollup.select("release", "postal_code",
                         resolve_province("prov_abvn", "prov_code", "postal_code")
                         .alias("province_abbr"))


def conform_nar(rollup: DataFrame, release_dates: DataFrame) -> DataFrame:
    """Stored snapshot rows of the address register.

    ``release_dates`` maps ``period`` (the release folder) to its
    ``reference_date``; it is one row per release and is broadcast.
    Title-casing runs after the roll-up, once per code.
    """
    dates = F.broadcast(release_dates.select(F.col("period").alias("release"),
                                             F.col("reference_date").alias("snapshot_date")))
    out = rollup.join(dates, "release").select(
        "postal_code", "snapshot_date", F.lit("nar").alias("source_type"),
        resolve_province("prov_abvn", "prov_code", "postal_code").alias("province_abbr"),
        title_case("city").alias("city_name"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.col("csd").alias("csd_code"),
        F.col("address_count").cast("long").alias("address_count"))
    return with_code_parts(out).select(*SNAPSHOT_COLUMNS)


def nar_release_dates(catalog: DataFrame) -> DataFrame:
    return (catalog.where((F.col("source_type") == "nar") & F.col("reference_date").isNotNull())
            .select("period", "reference_date").distinct())


def ingest_nar(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every address-register release as snapshot rows, one per (date, code)."""
    return conform_nar(rollup_addresses(rows), nar_release_dates(catalog))


def reject_reason(mail_postal_code) -> F.Column:
    """Why an address line is rejected before roll-up, or null if it is kept.

    ``missing`` when the code is null or a missing-value token, ``length``
    when the normalised code does not have exactly six characters.
    """
    raw = null_missing(mail_postal_code)
    return (F.when(raw.isNull(), F.lit("missing"))
            .when(F.length(normalize_code(raw)) != 6, F.lit("length")))


def address_rejects(rows: DataFrame) -> DataFrame:
    """Lines rejected before roll-up, per release and reason (missing, length)."""
    return (rows.select(release_of("file_path").alias("release"),
                        reject_reason("mail_postal_code").alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("release", "reason").agg(F.count("*").alias("lines")))


def rejected_address_lines(rows: DataFrame) -> DataFrame:
    """The rejected lines themselves, unchanged, with release and reason (a quarantine table).

    The reason is computed on each line as it is read, so the quarantine
    costs a filter, not a join back to the raw lines.
    """
    return (rows.withColumn("release", release_of("file_path"))
            .withColumn("reason", reject_reason("mail_postal_code"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- gazetteers

_GAZ_RAW = ["postcode", "latitude", "longitude", "city", "province", "extra_field"]


def gazetteer_lines(rows: DataFrame) -> DataFrame:
    """Geocoder lines with missing tokens nulled and the code normalised."""
    cols = [null_missing(c).alias(c) for c in _GAZ_RAW]
    return (rows.select("file_name", "line_no", *cols)
            .withColumn("postal_code", normalize_code("postcode", strip_outer=False)))


def override_territories(rows: DataFrame) -> DataFrame:
    """Per line with a code: normalised code and normalised province."""
    lines = gazetteer_lines(rows).where(F.col("postcode").isNotNull())
    return lines.select("line_no", "postal_code",
                        override_territory("postal_code", "province").alias("province_abbr"))


def dedupe_keep_first(lines: DataFrame, keys: list[str], order: str = "line_no") -> DataFrame:
    """The first whole line per key, in file order; later lines never fill gaps.

    An aggregate over a struct led by the order column, so a key repeated
    many times is reduced map-side instead of gathered in one task.
    """
    rest = [c for c in lines.columns if c not in keys and c != order]
    first = F.min(F.struct(order, *rest)).alias("_first")
    return lines.groupBy(*keys).agg(first).select(*keys, "_first.*")


def gazetteer_kept_lines(rows: DataFrame) -> DataFrame:
    """Geocoder lines that load: not over-long, with a code, first per (file, code)."""
    lines = gazetteer_lines(rows).where(F.col("extra_field").isNull()
                                        & F.col("postcode").isNotNull())
    return dedupe_keep_first(lines, ["file_name", "postal_code"])


def dropped_gazetteer_lines(rows: DataFrame) -> DataFrame:
    """The over-long lines and those without a code, unchanged (a quarantine table)."""
    return rows.where(null_missing("extra_field").isNotNull() | null_missing("postcode").isNull())


def date_of_file_name(name: str):
    """The date a ``YYYY-MM-DD.csv`` file name stands for, or None (same rule as :func:`file_date`)."""
    import datetime
    import re

    base = name.rsplit("/", 1)[-1]
    if not re.fullmatch(DATED_FILE[1:-1], base):
        return None
    try:
        return datetime.date.fromisoformat(base[:10])
    except ValueError:
        return None


def file_date(name) -> F.Column:
    """Snapshot date named by a ``YYYY-MM-DD.csv`` file, null if not a valid date."""
    name = F.col(name) if isinstance(name, str) else name
    stem = F.regexp_extract(name, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1)
    parsed = F.try_to_timestamp(stem, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(name.rlike(DATED_FILE) & (F.date_format(parsed, "yyyy-MM-dd") == stem), parsed)


def conform_gazetteer(kept: DataFrame, source_type: str, date_col: F.Column) -> DataFrame:
    out = kept.select(
        "postal_code", date_col.alias("snapshot_date"), F.lit(source_type).alias("source_type"),
        override_territory("postal_code", "province").alias("province_abbr"),
        title_case("city").alias("city_name"),
        to_coordinate("latitude").alias("latitude"), to_coordinate("longitude").alias("longitude"),
        F.lit(None).cast("string").alias("csd_code"), F.lit(1).cast("long").alias("address_count"))
    return with_code_parts(out).select(*SNAPSHOT_COLUMNS)


def ingest_geocoder(rows: DataFrame) -> DataFrame:
    """Every dated geocoder file as snapshot rows, one per (file date, code)."""
    kept = gazetteer_kept_lines(rows).withColumn("_date", file_date("file_name"))
    return conform_gazetteer(kept.where(F.col("_date").isNotNull()), "geocoder", F.col("_date"))


def scan_dated_files(rows: DataFrame) -> DataFrame:
    """Geocoder files with their dates and line counts, the latest dated one marked."""
    files = rows.groupBy("file_name").agg(F.count("*").alias("line_count"))
    files = files.withColumn("file_date", file_date("file_name"))
    # One row per file: the global maximum over this small frame is cheap.
    latest = F.max("file_date").over(Window.partitionBy())
    return files.select("file_name", "file_date", "line_count",
                        F.when(F.col("file_date") == latest, 1).otherwise(0)
                        .cast("int").alias("is_latest"))


def gazetteer_rejects(rows: DataFrame) -> DataFrame:
    """Dropped lines and lines with unusable coordinates, per file and reason."""
    lines = gazetteer_lines(rows)
    bad_coord = ~(F.coalesce(is_plain_decimal("latitude"), F.lit(False))
                  & F.coalesce(is_plain_decimal("longitude"), F.lit(False)))
    reason = (F.when(F.col("extra_field").isNotNull(), F.lit("overlong"))
              .when(F.col("postcode").isNull(), F.lit("missing_code"))
              .when(bad_coord, F.lit("bad_coordinates")))
    return (lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("file_name", "reason").agg(F.count("*").alias("lines")))


_GEONAMES_RAW = ["postal_code", "place_name", "admin_code1", "latitude", "longitude"]


def geonames_lines(rows: DataFrame) -> DataFrame:
    cols = [null_missing(c).alias(c) for c in _GEONAMES_RAW]
    lines = rows.select("line_no", *cols).where(F.col("postal_code").isNotNull())
    return lines.withColumn("postal_code", normalize_code("postal_code", strip_outer=False))


def ingest_geonames(rows: DataFrame, snapshot_date) -> DataFrame:
    """The GeoNames-style file as the single geonames snapshot."""
    kept = dedupe_keep_first(geonames_lines(rows), ["postal_code"])
    kept = kept.withColumnsRenamed({"place_name": "city", "admin_code1": "province"})
    return conform_gazetteer(kept, "geonames", F.lit(snapshot_date).cast("date"))


def geonames_date(catalog: DataFrame):
    """Reference date of the geonames release (the latest one catalogued)."""
    row = (catalog.where((F.col("source_type") == "geonames") & F.col("reference_date").isNotNull())
           .agg(F.max("reference_date").alias("d")).first())
    return row["d"] if row else None
