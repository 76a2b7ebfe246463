"""Readers for the original release files: address-register CSV folders,
dated geocoder CSV files and the GeoNames-style TSV file.

Each reader returns the raw-lines table the ingest operators take
(``address_rows``, ``gazetteer_rows`` or ``geonames_rows``): every field a
string exactly as read, plus the file and the line number.

* Columns are bound by header name, never by position across files: files
  are grouped by their header line (read from the first line of each file)
  and each group is read with its own schema, then the groups are unioned
  by name. A file whose columns come in another order is read correctly.
* Short rows are padded with nulls and long rows keep a spare trailing
  field (``extra_field``), so the ingest can drop over-long gazetteer lines.
* Quoted fields may hold commas, doubled quotes and line breaks. One scan
  finds the files with a break inside quotes; only those are read whole by
  one task each, all others stay splittable.
* ``line_no`` is the record's position in its file (the header is 1). It
  is computed without gathering a file in one task: rows are numbered
  within each file split, and every split is offset by the row counts of
  the earlier splits of the same file (a small per-split aggregate).
"""

from __future__ import annotations

import csv
import io
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrack import schemas

# Address-register columns the ingest reads, by header name, and the names
# they take in the raw-lines table; civic number and street are kept too.
NAR_HEADER_COLUMNS = {
    "MAIL_POSTAL_CODE": "mail_postal_code", "PROV_CODE": "prov_code",
    "MAIL_MUN_NAME": "mail_mun_name", "MAIL_PROV_ABVN": "mail_prov_abvn",
    "CSD_ENG_NAME": "csd_eng_name", "CIVIC_NO": "civic_no", "STREET_NAME": "street_name",
    "OFFICIAL_STREET_NAME": "street_name",
}
NAR_REQUIRED = ["mail_postal_code", "prov_code", "mail_mun_name", "mail_prov_abvn",
                "csd_eng_name"]

# Geocoder header names, matched lower-cased with spaces removed.
GEOCODER_ALIASES = {
    "postcode": "postcode", "postalcode": "postcode", "postal_code": "postcode",
    "latitude": "latitude", "longitude": "longitude", "city": "city", "province": "province",
}
GEOCODER_REQUIRED = ["postcode", "latitude", "longitude"]

# Schemas of the raw-lines tables the readers produce.
ADDRESS_ROWS_SCHEMA = ("file_path string, line_no bigint, mail_postal_code string, "
                       "prov_code string, mail_mun_name string, mail_prov_abvn string, "
                       "csd_eng_name string, civic_no string, street_name string")
GAZETTEER_ROWS_SCHEMA = ("file_name string, line_no bigint, postcode string, latitude string, "
                         "longitude string, city string, province string, extra_field string")
GEONAMES_ROWS_SCHEMA = "line_no bigint, " + ", ".join(
    f"{c} string" for c in schemas.GEONAMES_COLUMNS)

SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

# File names tried, in order, for the GeoNames-style file in a folder.
GEONAMES_FILE_NAMES = ["CA_full.txt", "CA_full.csv", "CA.txt"]


# ------------------------------------------------------------- listing

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> list[str]:
    """Fully qualified paths of the files below ``folder``."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, recursive)
    out = []
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return sorted(out)


def find_address_files(spark: SparkSession, release_folder: str) -> list[str]:
    """The CSV files of one address-register release folder.

    ``*.csv`` directly in a subfolder named ``addresses`` (in any case);
    if there is none, any ``*ddress*.csv`` anywhere below the folder. A
    release with no such file is an error.
    """
    fs, p = _fs_path(spark, release_folder)
    if not fs.exists(p):
        raise FileNotFoundError(f"release folder {release_folder} does not exist")
    for status in fs.listStatus(p):
        if status.isDirectory() and status.getPath().getName().lower() == "addresses":
            found = [f for f in list_files(spark, status.getPath().toString(), recursive=False)
                     if f.lower().endswith(".csv")]
            if found:
                return found
    found = [f for f in list_files(spark, release_folder)
             if re.search(r"ddress[^/]*\.csv$", f.rsplit("/", 1)[-1].lower())]
    if not found:
        raise FileNotFoundError(f"no address CSV files under {release_folder}")
    return found


def dated_files(spark: SparkSession, folder: str) -> list[tuple[str, object]]:
    """``(path, date)`` of the ``YYYY-MM-DD.csv`` files in a folder, by date; others skipped."""
    from snaptrack.operators.ingest import date_of_file_name

    out = [(f, date_of_file_name(f)) for f in list_files(spark, folder, recursive=False)]
    return sorted([(f, d) for f, d in out if d is not None], key=lambda fd: fd[1])


def latest_dated_file(spark: SparkSession, folder: str) -> str | None:
    """The geocoder file with the latest valid date in its name, if any."""
    files = dated_files(spark, folder)
    return files[-1][0] if files else None


def find_geonames_file(spark: SparkSession, folder: str) -> str | None:
    """The first of the known GeoNames file names that exists in ``folder``."""
    for name in GEONAMES_FILE_NAMES:
        fs, p = _fs_path(spark, f"{folder.rstrip('/')}/{name}")
        if fs.exists(p):
            return p.toString()
    return None


def first_line(spark: SparkSession, path: str, encoding: str) -> str:
    """The first line of a file, read on the driver (one line per file)."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
        line = reader.readLine()
        reader.close()
    finally:
        stream.close()
    return (line or "").lstrip("\ufeff")


def _header_fields(line: str, sep: str) -> list[str]:
    return next(csv.reader(io.StringIO(line), delimiter=sep)) if line else []


# ------------------------------------------------------------- reading

def with_line_numbers(df: DataFrame, first: int) -> DataFrame:
    """Add ``line_no``: the row's number in its file, the first row being ``first``.

    ``df`` must come straight from a file scan. Rows are numbered within
    each file split by their scan order, and each split is offset by the
    rows of the earlier splits of the same file, from a per-split count.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id"))
    splits = rows.groupBy("_file", "_block").agg(F.min("_id").alias("_first_id"),
                                                 F.count("*").alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_block", "_first_id",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    out = rows.join(splits, ["_file", "_block"])
    return out.withColumn("line_no", (F.col("_offset") + F.col("_id") - F.col("_first_id")
                                      + F.lit(first)).cast("long")).drop(
        "_block", "_id", "_first_id", "_offset")


def with_quoted_breaks(spark: SparkSession, paths: list[str]) -> set[str]:
    """The files with a line break inside quotes, as paths without scheme.

    A line where such a field begins or ends has an odd number of quotes.
    Bytes are counted, so the encoding does not matter.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    odd = spark.read.text(paths).where(quotes % 2 == 1)
    found = odd.select(_no_scheme(_decoded(F.col("_metadata.file_path"))).alias("f")).distinct()
    return {r["f"] for r in found.collect()}


def _read_group(spark: SparkSession, paths: list[str], names: list[str], sep: str,
                encoding: str, header: bool, multiline: bool) -> DataFrame:
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))]
                          + [T.StructField("extra_field", T.StringType())])
    df = (spark.read.schema(schema).option("header", header).option("sep", sep)
          .option("encoding", encoding).option("escape", '"').option("mode", "PERMISSIVE")
          .option("multiLine", multiline).option("enforceSchema", True).csv(paths))
    return df.select(*[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)], "extra_field",
                     "_metadata")


def read_by_header(spark: SparkSession, paths: list[str], rename: dict, required: list[str],
                   key=lambda h: h, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Read CSV files with headers, binding columns by (normalised) header name.

    ``rename`` maps a normalised header name to an output column; other
    columns are ignored, missing optional ones are null, and a missing
    ``required`` output column is an error. Adds ``_file`` (the file path) and ``line_no``.
    """
    groups: dict = {}
    broken = with_quoted_breaks(spark, paths) if paths else set()
    for p in paths:
        fields = _header_fields(first_line(spark, p, encoding), sep)
        whole = re.sub(SCHEME, "", p) in broken
        groups.setdefault((tuple(fields), whole), []).append(p)
    frames = []
    for (fields, multiline), files in groups.items():
        keys = [key(f) for f in fields]
        present = {rename.get(k) for k in keys}
        missing = [r for r in required if r not in present]
        if missing:
            raise ValueError(f"{files[0]}: missing required columns {missing}")
        names = [f"_h{i}" for i in range(len(fields))]
        df = _read_group(spark, files, names, sep, encoding, True, multiline)
        cols = []
        for out in dict.fromkeys(rename.values()):
            idx = [i for i, k in enumerate(keys) if rename.get(k) == out]
            cols.append((F.col(names[idx[0]]) if idx else F.lit(None).cast("string")).alias(out))
        frames.append(with_line_numbers(df.select(*cols, "extra_field", "_metadata"), 2)
                      .drop("_metadata"))
    if not frames:
        raise FileNotFoundError("no files to read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_address_release(spark: SparkSession, releases_root: str, period: str,
                         encoding: str = "ISO-8859-1") -> DataFrame:
    """One address-register release folder as ``address_rows`` lines."""
    return read_address_releases(spark, releases_root, [period], encoding)


def read_address_releases(spark: SparkSession, releases_root: str,
                          periods: list[str], encoding: str = "ISO-8859-1") -> DataFrame:
    """The lines of several address-register releases, files of one layout in one scan.

    ``file_path`` is relative to ``releases_root`` (so its first segment is
    the release period). Files are decoded as Latin-1 by default.
    """
    root = releases_root.rstrip("/")
    files = [f for period in periods for f in find_address_files(spark, f"{root}/{period}")]
    df = read_by_header(spark, files, NAR_HEADER_COLUMNS, NAR_REQUIRED, encoding=encoding)
    fs, p = _fs_path(spark, root)
    base = _no_scheme(F.lit(fs.makeQualified(p).toString()))
    path = _no_scheme(_decoded(F.col("_file")))
    rel = F.substring(path, F.length(base) + 2, 1 << 30)
    return df.select(rel.alias("file_path"), "line_no",
                     *dict.fromkeys(NAR_HEADER_COLUMNS.values()))


def _decoded(uri):
    """A file's URI with blanks and accents as they are written on disk."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _no_scheme(c):
    """A path or URI without its scheme and authority (``file:///a/b`` -> ``/a/b``)."""
    return F.regexp_replace(c, SCHEME, "")


def read_geocoder_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Geocoder CSV files as ``gazetteer_rows`` lines (UTF-8, header names vary)."""
    df = read_by_header(spark, paths, GEOCODER_ALIASES, GEOCODER_REQUIRED,
                        key=lambda h: h.lower().replace(" ", ""))
    return df.select(F.element_at(F.split(_decoded(F.col("_file")), "/"), -1).alias("file_name"), "line_no",
                     "postcode", "latitude", "longitude", "city", "province", "extra_field")


def read_geonames_file(spark: SparkSession, path: str) -> DataFrame:
    """The headerless 12-column GeoNames TSV as ``geonames_rows`` lines.

    Over-long lines (a thirteenth field) are dropped.
    """
    df = (spark.read.schema(schemas.GEONAMES_TSV).option("sep", "\t").option("header", False)
          .option("quote", "\u0000").option("mode", "PERMISSIVE").csv(path)
          .select("*", "_metadata"))
    df = with_line_numbers(df, 1).where(F.col("extra_field").isNull())
    return df.select("line_no", *schemas.GEONAMES_COLUMNS)


# ----------------------------------------------------------- catalogue

CATALOG_SCHEMA = ("source_type string, period string, reference_date date, location string, "
                  "arrived_at timestamp, loaded_at timestamp")


def _modified(spark: SparkSession, path: str):
    import datetime

    fs, p = _fs_path(spark, path)
    ms = fs.getFileStatus(p).getModificationTime()
    return datetime.datetime.fromtimestamp(ms / 1000, datetime.timezone.utc).replace(tzinfo=None)


def release_catalog(spark: SparkSession, nar_root: str | None = None,
                    nar_dates: dict | None = None, geocoder_dir: str | None = None,
                    geonames_dir: str | None = None, geonames_date=None) -> DataFrame:
    """The releases that have arrived in landing folders, as a release catalogue.

    * address register: one row per subfolder of ``nar_root`` (the period);
      its reference date comes from ``nar_dates`` (period -> date), null if
      not given;
    * geocoder: one row per ``*.csv`` of ``geocoder_dir``, dated by its name
      (null when the name is not a valid ``YYYY-MM-DD.csv``);
    * GeoNames: the GeoNames file of ``geonames_dir``, dated ``geonames_date``.

    ``arrived_at`` is the modification time; ``loaded_at`` is null (the
    store's own ledger records loads).
    """
    from snaptrack.operators.ingest import date_of_file_name

    rows = []
    if nar_root:
        fs, p = _fs_path(spark, nar_root)
        for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
            if st.isDirectory():
                period = st.getPath().getName()
                rows.append(("nar", period, (nar_dates or {}).get(period), f"{period}/",
                             _modified(spark, st.getPath().toString()), None))
    if geocoder_dir:
        for f in list_files(spark, geocoder_dir, recursive=False):
            name = f.rsplit("/", 1)[-1]
            if name.lower().endswith(".csv"):
                rows.append(("geocoder", name[:-4], date_of_file_name(name), name,
                             _modified(spark, f), None))
    if geonames_dir:
        path = find_geonames_file(spark, geonames_dir)
        if path:
            name = path.rsplit("/", 1)[-1]
            rows.append(("geonames", name.rsplit(".", 1)[0], geonames_date, name,
                         _modified(spark, path), None))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
