"""Readers for the tables the library works on.

A *table folder* holds one Parquet dataset per table (``<name>.parquet``):
the raw release lines (``address_rows``, ``gazetteer_rows``,
``geonames_rows``), the stored ``code_snapshots`` and ``change_log``, the
rule tables and the ``release_catalog``. Raw file readers for the original
CSV/TSV layouts live in :mod:`snaptrack.sources.files`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrack import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(root, name))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "code_snapshots").select(*schemas.SNAPSHOT_COLUMNS)


def changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_log").select(*schemas.CHANGE_COLUMNS)


def rule_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rename, boundary and abbreviation rule tables."""
    return (read_table(spark, root, "rename_rules"), read_table(spark, root, "boundary_rules"),
            read_table(spark, root, "abbrev_rules"))


def scan_snapshot(snaps: DataFrame, source_type: str, snapshot_date) -> DataFrame:
    """One stored snapshot with only the columns a comparison needs.

    Both predicates reach the Parquet scan (partition pruning on a
    partitioned store, row-group statistics otherwise).
    """
    return (snaps.where((F.col("source_type") == source_type)
                        & (F.col("snapshot_date") == F.lit(snapshot_date).cast("date")))
            .select("postal_code", "province_abbr", "city_name", "csd_code", "latitude",
                    "longitude"))
