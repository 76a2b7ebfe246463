"""The snapshot store: partitioned Parquet tables with replace semantics.

Layout under a store root::

    snapshots/source_type=S/snapshot_date=D/part-*.parquet
    changes/source_type=S/snapshot_after=A/snapshot_before=B/part-*.parquet
    summary/part-*.parquet
    loads/source_type=S/reference_date=D/part-*.parquet
    unique/period=P/part-*.parquet          (one unique-code table per release)
    quarantine/<kind>/...

Every write replaces exactly the partitions it names: one (source, date)
snapshot, all of a source, one date pair of events, or all events of a
source. Replacing writes the exact partition folder with a static
overwrite, so an empty result empties the partition instead of leaving
the old one in place (dynamic overwrite would skip partitions with no
rows). Rewrites of a table the job also reads go through a staging copy
made in the same run, so no files are read and overwritten at once.
"""

from __future__ import annotations

import datetime
import re
import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrack import schemas
from snaptrack.session import work_folder

SNAPSHOT_PARTS = ["source_type", "snapshot_date"]
CHANGE_PARTS = ["source_type", "snapshot_after", "snapshot_before"]


def _date_text(d) -> str:
    if isinstance(d, datetime.date):
        return d.isoformat()
    return str(d)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created (never a caller's path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class Store:
    """A snapshot store rooted at a folder (local, HDFS or object storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ paths
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def snapshot_path(self, source: str, date=None) -> str:
        p = self.path("snapshots", f"source_type={source}")
        return p if date is None else f"{p}/snapshot_date={_date_text(date)}"

    def change_path(self, source: str, before=None, after=None) -> str:
        p = self.path("changes", f"source_type={source}")
        if after is None:
            return p
        return f"{p}/snapshot_after={_date_text(after)}/snapshot_before={_date_text(before)}"

    # ------------------------------------------------------------ reads
    def _read(self, sub: str, schema) -> DataFrame:
        path = self.path(sub)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", path).parquet(path)
                .select(*[f.name for f in schema.fields]))

    def snapshots(self) -> DataFrame:
        return self._read("snapshots", schemas.SNAPSHOTS)

    def changes(self) -> DataFrame:
        return self._read("changes", schemas.CHANGES)

    def summary(self) -> DataFrame:
        return self._read("summary", schemas.SUMMARY)

    def loads(self) -> DataFrame:
        return self._read("loads", schemas.LOADS)

    # ----------------------------------------------------------- writes
    def _write_exact(self, df: DataFrame, path: str, drop: list[str],
                     partition_by: list[str] | None = None) -> None:
        out = df.drop(*drop)
        w = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    def _count(self, path: str) -> int:
        """Rows stored under ``path`` (0 if nothing was written there)."""
        if not path_exists(self.spark, path):
            return 0
        # A stated schema, so a folder left empty by an empty write counts 0.
        return self.spark.read.schema("_ string").parquet(path).count()

    def replace_snapshot(self, df: DataFrame, source: str, date) -> int:
        """Store one (source, date) snapshot, replacing only that partition.

        Returns the number of rows written; with no rows the partition ends
        up empty.
        """
        rows = df.where((F.col("source_type") == source)
                        & (F.col("snapshot_date") == F.lit(_date_text(date)).cast("date")))
        rows = rows.select(*schemas.SNAPSHOT_COLUMNS)
        target = self.snapshot_path(source, date)
        with self._safe_input(rows, "snapshots") as safe:
            self._write_exact(safe, target, SNAPSHOT_PARTS)
        return self._count(target)

    def replace_snapshots(self, df: DataFrame) -> None:
        """Store several snapshots at once, each replacing only its own partition.

        Partitions absent from ``df`` are left alone (dynamic overwrite).
        """
        rows = df.select(*schemas.SNAPSHOT_COLUMNS)
        with self._safe_input(rows, "snapshots") as safe:
            (safe.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*SNAPSHOT_PARTS).parquet(self.path("snapshots")))

    def replace_source(self, df: DataFrame, source: str) -> int:
        """Store all snapshots of a source; no older date of it survives."""
        rows = df.where(F.col("source_type") == source).select(*schemas.SNAPSHOT_COLUMNS)
        target = self.snapshot_path(source)
        # Only this source's files go; a plan may read those of the others meanwhile.
        with self._safe_input(rows, f"snapshots/source_type={source}") as safe:
            self._write_exact(safe, target, ["source_type"], ["snapshot_date"])
        return self._count(target)

    def store_changes(self, events: DataFrame, source: str, pairs=None) -> int:
        """Replace a source's events (all of them, or only the given date pairs).

        Returns the number of events now stored for what was replaced.
        """
        if "change_subtype" not in events.columns:
            events = events.withColumn("change_subtype", F.lit(None).cast("string"))
        rows = events.where(F.col("source_type") == source).select(*schemas.CHANGE_COLUMNS)
        if pairs is None:
            target = self.change_path(source)
            with self._safe_input(rows, "changes") as safe:
                self._write_exact(safe, target, ["source_type"],
                                  ["snapshot_after", "snapshot_before"])
            return self._count(target)
        wanted = {(_date_text(b), _date_text(a)) for b, a in pairs}
        in_pairs = F.lit(False)
        for b, a in sorted(wanted):
            in_pairs = in_pairs | ((F.col("snapshot_before") == F.lit(b).cast("date"))
                                   & (F.col("snapshot_after") == F.lit(a).cast("date")))
        # The events are computed once into a staging copy; from it come a
        # small count per pair and one write of all pairs (each pair's
        # partition replaced); pairs left without events are then emptied.
        safe, staging = self.stage(rows.where(in_pairs), "events")
        try:
            counts = {(_date_text(r["snapshot_before"]), _date_text(r["snapshot_after"])): r["n"]
                      for r in safe.groupBy("snapshot_before", "snapshot_after")
                      .agg(F.count("*").alias("n")).collect()}
            if counts:
                (safe.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*CHANGE_PARTS).parquet(self.path("changes")))
            for b, a in sorted(wanted - set(counts)):
                self._write_exact(safe.limit(0), self.change_path(source, b, a), CHANGE_PARTS)
        finally:
            self.unstage(staging)
        return sum(counts.values())

    def purge_source(self, source: str | None = None) -> None:
        """Remove one source's (or every source's) snapshots and events."""
        empty_s = self.spark.createDataFrame([], schemas.SNAPSHOTS)
        empty_c = self.spark.createDataFrame([], schemas.CHANGES)
        if source is None:
            self._write_exact(empty_s, self.path("snapshots"), [], SNAPSHOT_PARTS)
            self._write_exact(empty_c, self.path("changes"), [], CHANGE_PARTS)
            return
        self._write_exact(empty_s, self.snapshot_path(source), ["source_type"], ["snapshot_date"])
        self._write_exact(empty_c, self.change_path(source), ["source_type"],
                          ["snapshot_after", "snapshot_before"])

    def replace_summary(self, summary: DataFrame) -> int:
        target = self.path("summary")
        with self._safe_input(summary, "summary") as safe:
            safe.write.mode("overwrite").parquet(target)
        return self._count(target)

    def record_loads(self, ledger: DataFrame) -> None:
        """Add or replace load-ledger rows, one partition per (source, date)."""
        rows = ledger.select(*[f.name for f in schemas.LOADS.fields])
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_type", "reference_date").parquet(self.path("loads")))

    def forget_loads(self, source: str) -> None:
        """Remove one source's rows from the load ledger."""
        self._write_exact(self.spark.createDataFrame([], schemas.LOADS),
                          self.path("loads", f"source_type={source}"), ["source_type"],
                          ["reference_date"])

    def remove_release(self, source: str, date) -> None:
        """Remove one release's snapshot and its row in the load ledger."""
        self._write_exact(self.spark.createDataFrame([], schemas.SNAPSHOTS),
                          self.snapshot_path(source, date), SNAPSHOT_PARTS)
        self._write_exact(self.spark.createDataFrame([], schemas.LOADS),
                          self.path("loads", f"source_type={source}",
                                    f"reference_date={_date_text(date)}"),
                          ["source_type", "reference_date"])

    def mark_underived(self, loads: set) -> None:
        """Note the (source, date) loads whose events and merged rows are not stored yet."""
        self._write_exact(self.spark.createDataFrame(sorted(loads), schemas.UNDERIVED),
                          self.path("underived"), [])

    def underived(self) -> set:
        """What :meth:`mark_underived` noted last."""
        return {tuple(r) for r in self._read("underived", schemas.UNDERIVED).collect()}

    def reset(self) -> None:
        """Empty every table of the store."""
        self.purge_source()
        self.replace_summary(self.spark.createDataFrame([], schemas.SUMMARY))
        self._write_exact(self.spark.createDataFrame([], schemas.LOADS), self.path("loads"), [],
                          ["source_type", "reference_date"])
        self.mark_underived(set())
        for folder in ("unique", "quarantine/address", "quarantine/gazetteer"):
            if path_exists(self.spark, self.path(folder)):
                self._write_exact(self.spark.createDataFrame([], "emptied string"),
                                  self.path(folder), [])

    def write_journal(self, sources: list[str], everything: bool, finished: list[str]) -> None:
        """Note a rebuild that is under way and its finished stages.

        Each note is a new folder, so a stop while writing leaves the one before it in force.
        """
        number = max(self.numbered_folders(self.path("journal")), default=0) + 1
        (self.spark.createDataFrame([(sources, everything, finished)], schemas.JOURNAL)
         .coalesce(1).write.mode("overwrite").parquet(self.path("journal", str(number))))

    def clear_journal(self) -> None:
        """Note that no rebuild is under way."""
        self.write_journal([], False, [])

    def numbered_folders(self, folder: str, prefix: str = "") -> list[int]:
        """The numbers of completely written tables ``PREFIX<number>`` in a folder."""
        fs, p = _fs(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix)
                      and path_exists(self.spark, f"{folder}/{n}/_SUCCESS"))

    def journal(self) -> dict | None:
        """The rebuild that is under way: its ``sources``, ``everything`` and ``finished``."""
        notes = self.numbered_folders(self.path("journal"))
        if not notes:
            return None
        note = (self.spark.read.schema(schemas.JOURNAL)
                .parquet(self.path("journal", str(notes[-1]))).first())
        return note.asDict() if note["sources"] else None

    def write_unique(self, snapshots: DataFrame) -> None:
        """Keep one table of finished rows, one per code, for each address-register release."""
        (snapshots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(self.path("unique")))

    def write_quarantine(self, kind: str, rows: DataFrame, partition: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(self.path("quarantine", kind)))

    def quarantine(self, kind: str) -> DataFrame:
        """The lines kept back by loads: ``address`` or ``gazetteer``."""
        path, names = self.path("quarantine", kind), ("release", "file_name")
        found = self.spark.read.parquet(path).schema
        # Stated, so that the names of partitions stay text.
        schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in names else f
                               for f in found])
        return self.spark.read.schema(schema).parquet(path)

    def import_tables(self, snapshots: DataFrame, changes: DataFrame | None = None) -> None:
        """Fill the store from snapshot and event tables (an initial import)."""
        self.replace_snapshots(snapshots)
        if changes is not None:
            if "change_subtype" not in changes.columns:
                changes = changes.withColumn("change_subtype", F.lit(None).cast("string"))
            (changes.select(*schemas.CHANGE_COLUMNS).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*CHANGE_PARTS)
             .parquet(self.path("changes")))

    def row_counts(self) -> DataFrame:
        """Rows per store table and source, sources with no rows left out."""
        snaps = self.snapshots().groupBy("source_type").agg(F.count("*").alias("row_count"))
        events = self.changes().groupBy("source_type").agg(F.count("*").alias("row_count"))
        return (snaps.select(F.lit("snapshots").alias("store"), "source_type", "row_count")
                .unionByName(events.select(F.lit("changes").alias("store"), "source_type",
                                           "row_count")))

    # ---------------------------------------------------------- staging
    def reads_table(self, df: DataFrame, table: str) -> bool:
        """Whether the plan of ``df`` reads any file of one of this store's tables.

        ``table`` can also be one partition folder of a table.
        """
        target = _plain(self.path(table)).rstrip("/") + "/"
        return any(_plain(name).startswith(target) for f in df.inputFiles()
                   for name in (f, unquote(f)))

    @contextmanager
    def _safe_input(self, df: DataFrame, table: str):
        """``df`` itself, or a staged copy when its plan reads the table it replaces.

        Overwriting files that the same job reads is unsafe, so such a
        result is first written to a staging folder made in this run, read
        back (which also cuts its lineage) and the staging folder removed
        once the final write is done. Results computed from other tables
        are written once, directly.
        """
        if not self.reads_table(df, table):
            yield df
            return
        staging = self.path("_staging", uuid.uuid4().hex)
        df.write.mode("errorifexists").parquet(staging)
        try:
            yield self.spark.read.schema(df.schema).parquet(staging)
        finally:
            remove_own(self.spark, staging)

    def staging_path(self, label: str) -> str:
        """A fresh, not yet existing staging folder."""
        return self.path("_staging", f"{label}-{uuid.uuid4().hex}")

    def stage(self, df: DataFrame, label: str) -> tuple[DataFrame, str]:
        """Write ``df`` to a fresh staging folder of this run; the copy and its path."""
        staging = self.staging_path(label)
        df.write.mode("errorifexists").parquet(staging)
        return self.spark.read.schema(df.schema).parquet(staging), staging

    def unstage(self, path: str) -> None:
        """Remove a staging folder made by :meth:`stage`."""
        remove_own(self.spark, path)


def _plain(path: str) -> str:
    """A path without a local-filesystem scheme, for prefix comparison."""
    return re.sub(r"^file:(//)?", "", path)


def new_store(spark: SparkSession, label: str = "store") -> Store:
    """A fresh store under the shared checkpoint folder."""
    return Store(spark, work_folder(spark, label))


def export_changes_csv(changes: DataFrame, path: str, source: str = "nar") -> bool:
    """Write one source's events as CSV with a header; no rows, no file.

    Values are written unchanged: ``''`` is an empty quoted field distinct
    from null, outer spaces are kept, quotes are doubled.
    """
    rows = (changes.where(F.col("source_type") == source).select(*schemas.EXPORT_COLUMNS)
            .orderBy("snapshot_after", "change_type", "postal_code"))
    if rows.isEmpty():
        return False
    (rows.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").csv(path))
    return True


def export_changes_json(changes: DataFrame, path: str, source: str = "nar") -> bool:
    """Write one source's events as JSON records, nulls written as null."""
    rows = (changes.where(F.col("source_type") == source).select(*schemas.EXPORT_COLUMNS)
            .orderBy("snapshot_after", "change_type", "postal_code"))
    (rows.write.mode("errorifexists").option("ignoreNullFields", False)
     .option("dateFormat", "yyyy-MM-dd").json(path))
    return True


def csv_export_reader(spark: SparkSession, path: str) -> DataFrame:
    """Read a change export back with its exact types (for round trips).

    An empty quoted field reads as ``''`` and an empty unquoted one as null,
    as written.
    """
    schema = ", ".join(f"{c} {'date' if c.startswith('snapshot_') else 'string'}"
                       for c in schemas.EXPORT_COLUMNS)
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))

