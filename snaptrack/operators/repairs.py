"""Repairs of stored snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrack.functions.text import repair_encoding, title_case


def repair_names(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose mis-decoded city and CSD names are readable again.

    Cities are stored in title case, which wrong characters had put in the wrong places; a repaired
    one takes it anew. All other names stay as they are.
    """
    city = repair_encoding("city_name")
    return snapshots.withColumns({
        "city_name": F.when(city != F.col("city_name"), title_case(city))
        .otherwise(F.col("city_name")),
        "csd_code": repair_encoding("csd_code")})


def count_repairs(snapshots: DataFrame) -> DataFrame:
    """How many names :func:`repair_names` changes: ``source_type, snapshot_date, cities, csds``."""
    changed = {"cities": "city_name", "csds": "csd_code"}
    return (snapshots.groupBy("source_type", "snapshot_date")
            .agg(*[F.count_if(repair_encoding(c) != F.col(c)).alias(n) for n, c in changed.items()])
            .where("cities + csds > 0"))
