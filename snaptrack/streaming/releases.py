"""Streaming ingest of release lines into snapshots, for releases that arrive in pieces.

Lines arrive as files in a landing folder, in any order and batching. Per micro-batch, a
Structured Streaming query:

1. reduces the batch to *partial* rows, at most one per (release, code), and writes them under
   ``partials/batch_id=N/release=R``. A replayed batch replaces its own folder, so nothing counts
   twice, and a hot delivery point contributes one row per batch, never its lines;
2. adds the batch's lines to the *progress* of each release: how many lines have arrived and how
   many were there when it was last published. Batch ``N`` writes ``progress/batch_id=N`` from the
   one before it;
3. publishes every release that is complete: it is listed with a date, and as many lines have
   arrived as the list says. Its partials are folded into its snapshot, which replaces that one
   partition, and the events around it are brought up to date.

Folding is a minimum over file positions and a sum of counts, so neither order of arrival nor
batch boundaries matter. Lines that arrive late publish their release again. A release that is
listed after its last line is published by the next batch, or by ``publish`` without one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrack.operators import ingest
from snaptrack.plans import jobs
from snaptrack.plans.queries import rules_of
from snaptrack.plans.store import Store, new_store
from snaptrack.session import work_folder
from snaptrack.sources import tables
from snaptrack.sources.files import ADDRESS_ROWS_SCHEMA, GAZETTEER_ROWS_SCHEMA
from snaptrack.sources.rules import RuleSet

log = logging.getLogger(__name__)

PROGRESS = "release string, lines long, published long"
FILES_PER_BATCH = 256


def partial_rollup(rows: DataFrame) -> DataFrame:
    """Per (release, valid code): each attribute's first non-null value with its position."""
    firsts = [F.min(F.when(F.col(c).isNotNull(),
                           F.struct("file_path", "line_no", F.col(c).alias("v")))).alias(c)
              for c in ingest.ADDRESS_ATTRIBUTES]
    return ingest.equal_address_lines(rows).groupBy("release", "postal_code").agg(
        *firsts, F.sum("lines").alias("address_count"))


def fold_partials(partials: DataFrame) -> DataFrame:
    """Combine partial rows into the roll-up (same columns as the batch roll-up)."""
    folded = partials.groupBy("release", "postal_code").agg(
        *[F.min(c).alias(c) for c in ingest.ADDRESS_ATTRIBUTES],
        F.sum("address_count").cast("long").alias("address_count"))
    return folded.select("release", "postal_code", *[F.col(c)["v"].alias(c) for c in ingest.ADDRESS_ATTRIBUTES],
                         "address_count")


def _address_snapshots(partials: DataFrame, dates: DataFrame) -> DataFrame:
    return ingest.conform_nar(fold_partials(partials), dates)


def _first_lines(rows: DataFrame) -> DataFrame:
    return ingest.gazetteer_kept_lines(rows).withColumnRenamed("file_name", "release")


def _gazetteer_snapshots(partials: DataFrame, dates: DataFrame) -> DataFrame:
    first = ingest.dedupe_keep_first(partials, ["release", "postal_code"])
    dates = dates.withColumnRenamed("period", "release")
    return ingest.conform_gazetteer(first.join(F.broadcast(dates), "release"), "geocoder",
                                    F.col("reference_date"))


@dataclass(frozen=True)
class Feed:
    """How lines of one source become snapshots.

    ``reduce`` turns lines into partial rows with a ``release``; ``finish`` turns the partials of
    releases and their dates (``period, reference_date``) into snapshot rows.
    """

    source: str
    lines_schema: str
    release: Column
    reduce: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame, DataFrame], DataFrame]


def address_feed() -> Feed:
    """Address-register lines; the release is the first segment of the file's path."""
    return Feed("nar", ADDRESS_ROWS_SCHEMA, ingest.release_of("file_path"), partial_rollup,
                _address_snapshots)


def gazetteer_feed() -> Feed:
    """Geocoder lines; each file is a release."""
    return Feed("geocoder", GAZETTEER_ROWS_SCHEMA, F.col("file_name"), _first_lines,
                _gazetteer_snapshots)


def delivery_list(feed: Feed, lines: DataFrame, dates: DataFrame) -> DataFrame:
    """The list of complete releases, from a table of all their lines: ``period, reference_date,
    lines``. ``dates`` has the first two."""
    return (lines.groupBy(feed.release.alias("period")).agg(F.count("*").alias("lines"))
            .join(dates, "period").select("period", "reference_date", "lines"))


class ReleaseWatcher:
    """Keeps a store's snapshots of one source current as lines arrive.

    ``listed`` returns the releases known at the moment: ``period, reference_date, lines``. With
    ``merge``, merged snapshots and the summary follow the source's events.
    """

    def __init__(self, store: Store, feed: Feed, listed: Callable[[], DataFrame], rules: RuleSet,
                 state_dir: str, merge: bool = True):
        self.store, self.feed, self.listed, self.rules = store, feed, listed, rules
        self.state_dir, self.merge = state_dir.rstrip("/"), merge

    def _progress_before(self, batch_id: int | None = None) -> tuple[int, dict]:
        """The latest progress (before a batch), by release: lines arrived, lines published."""
        path = f"{self.state_dir}/progress"
        numbers = [n for n in self.store.numbered_folders(path, "batch_id=")
                   if batch_id is None or n < batch_id]
        if not numbers:
            return -1, {}
        rows = self.store.spark.read.schema(PROGRESS).parquet(f"{path}/batch_id={max(numbers)}")
        return max(numbers), {r["release"]: (r["lines"], r["published"]) for r in rows.collect()}

    def _write_progress(self, batch_id: int, progress: dict) -> None:
        rows = [(release, *counts) for release, counts in sorted(progress.items())]
        (self.store.spark.createDataFrame(rows, PROGRESS).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.state_dir}/progress/batch_id={batch_id}"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch and publish the releases that are complete with it."""
        (self.feed.reduce(batch).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("release")
         .parquet(f"{self.state_dir}/partials/batch_id={batch_id}"))
        _, progress = self._progress_before(batch_id)
        for r in batch.groupBy(self.feed.release.alias("release")).count().collect():
            lines, published = progress.get(r["release"], (0, 0))
            progress[r["release"]] = (lines + r["count"], published)
        # Written first, so that a release listed later finds its lines; then what was published.
        self._write_progress(batch_id, progress)
        self.publish()

    def publish(self) -> list:
        """Store every complete release with lines that are not published yet; their dates."""
        batch_id, progress = self._progress_before()
        waiting = {release for release, (lines, published) in progress.items()
                   if lines > published}
        ready = [r for r in self.listed().where(F.col("reference_date").isNotNull()).collect()
                 if r["period"] in waiting and progress[r["period"]][0] >= r["lines"]]
        if not ready:
            return []
        spark, path = self.store.spark, f"{self.state_dir}/partials"
        schema = self.feed.reduce(spark.createDataFrame([], self.feed.lines_schema)).schema
        partials = (spark.read.schema(schema).option("basePath", path).parquet(path)
                    .where(F.col("release").isin([r["period"] for r in ready])))
        dates = spark.createDataFrame([(r["period"], r["reference_date"]) for r in ready],
                                      "period string, reference_date date")
        self.store.replace_snapshots(self.feed.finish(partials.select(schema.names), dates))
        written = {r["reference_date"] for r in ready}
        stored = self.store.snapshots().where((F.col("source_type") == self.feed.source)
                                              & F.col("snapshot_date").isin(sorted(written)))
        jobs.record_ledger(self.store, jobs.ledger_rows(
            stored, {r["reference_date"]: r["period"] for r in ready}))
        if self.merge:
            jobs.update_after_load(self.store, self.rules, {self.feed.source: written})
        else:
            jobs.rediff_dates(self.store, self.rules, self.feed.source, written)
        for r in ready:
            progress[r["period"]] = (progress[r["period"]][0],) * 2
        self._write_progress(batch_id, progress)
        log.info("published releases %s", sorted(r["period"] for r in ready))
        return sorted(written)


def is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def watch(spark: SparkSession, landing: str, watcher: ReleaseWatcher, checkpoint: str,
          files_per_batch: int = FILES_PER_BATCH, available_now: bool = True):
    """Start the streaming ingest of a landing folder (or glob) of Parquet files with lines.

    ``checkpoint`` and the watcher's state must be on shared storage; the query can be stopped and
    started again with the same folders. Releases listed since the last run are published first.
    """
    watcher.publish()
    reader = (spark.readStream.schema(watcher.feed.lines_schema)
              .option("maxFilesPerTrigger", files_per_batch))
    if is_single_file(spark, landing):
        # A single Parquet file: watch its folder for files of that name only.
        folder, name = landing.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(landing)
    writer = (stream.writeStream.foreachBatch(watcher.process_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _watched(spark: SparkSession, root: str, table: str, feed: Feed, dates: DataFrame,
             merge: bool) -> Store:
    """Stream a table into a fresh store."""
    store = new_store(spark, f"watch-{feed.source}")
    listed = delivery_list(feed, tables.read_table(spark, root, table), dates)
    listed = spark.createDataFrame(listed.collect(), listed.schema)  # one row for each release
    watcher = ReleaseWatcher(store, feed, lambda: listed, rules_of(spark, root),
                             work_folder(spark, "watch-state"), merge)
    watch(spark, tables.table_path(root, table), watcher,
          work_folder(spark, "watch-ckpt")).awaitTermination()
    return store


def watch_releases(spark: SparkSession, root: str) -> DataFrame:
    """Stream the address-register lines into a store; its snapshots after the stream."""
    dates = ingest.nar_release_dates(tables.read_table(spark, root, "release_catalog"))
    store = _watched(spark, root, "address_rows", address_feed(), dates, merge=True)
    return store.snapshots().where(F.col("source_type") == "nar")


def monitor_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """Stream the geocoder lines into a store; the events between consecutive files."""
    files = tables.read_table(spark, root, "gazetteer_rows").select("file_name").distinct()
    dates = files.select(F.col("file_name").alias("period"),
                         ingest.file_date("file_name").alias("reference_date"))
    store = _watched(spark, root, "gazetteer_rows", gazetteer_feed(), dates, merge=False)
    return store.changes().where(F.col("source_type") == "geocoder")
