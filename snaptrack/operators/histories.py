"""How codes develop over releases: steady city names, versions, and what follows retired codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrack.functions.text import title_case
from snaptrack.operators import calendar as cal
from snaptrack.operators.ingest import address_lines


def dominant_city(rows: DataFrame) -> DataFrame:
    """The city on most lines of each (release, valid code), with how many lines and cities.

    Of equally frequent cities, the first by file and line. Lines are counted by city before
    anything is ordered, so a delivery point with many lines is reduced in every task.
    """
    first = F.min(F.struct("file_path", "line_no")).alias("first")
    spelled = (address_lines(rows).where(F.length("postal_code") == 6)
               .groupBy("release", "postal_code", "file_path", "city")
               .agg(F.min("line_no").alias("line_no"), F.count("*").alias("lines"))
               .withColumn("city", title_case("city")))
    cities = spelled.groupBy("release", "postal_code", "city").agg(
        F.sum("lines").alias("lines"), first)
    best = F.min(F.when(F.col("city").isNotNull(), F.struct(
        (-F.col("lines")).alias("n"), "first", "city")))
    return (cities.groupBy("release", "postal_code")
            .agg(best.alias("best"), F.count("city").alias("cities"),
                 F.sum("lines").alias("address_count"))
            .select("release", "postal_code", F.col("best.city").alias("city_name"),
                    F.coalesce(-F.col("best.n"), F.lit(0)).alias("city_lines"), "cities",
                    "address_count"))


def code_versions(snapshots: DataFrame) -> DataFrame:
    """Stretches of a source's dates at which a code keeps its province, city and CSD.

    ``valid_to`` is the source's next date after the last one of the stretch.
    """
    attributes = ["province_abbr", "city_name", "csd_code"]
    dates = cal.calendar(snapshots).select("source_type", "snapshot_date", "date_idx", "next_date")
    rows = (snapshots.select("source_type", "postal_code", "snapshot_date", *attributes)
            .join(F.broadcast(dates), ["source_type", "snapshot_date"]))
    code = Window.partitionBy("source_type", "postal_code").orderBy("snapshot_date")
    same = F.lag("date_idx").over(code) == F.col("date_idx") - 1
    for c in attributes:
        same = same & F.lag(c).over(code).eqNullSafe(F.col(c))
    rows = (rows.withColumn("starts", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
            .withColumn("version", F.sum("starts").over(code)))
    return (rows.groupBy("source_type", "postal_code", "version", *attributes)
            .agg(F.min("snapshot_date").alias("valid_from"),
                 F.max(F.struct("snapshot_date", "next_date")).alias("last"),
                 F.count("*").alias("snapshots"))
            .select("source_type", "postal_code", *attributes, "valid_from",
                    F.col("last.next_date").alias("valid_to"), "snapshots"))


def urbanized_codes(snapshots: DataFrame, source: str = "nar") -> DataFrame:
    """Rural codes that a source retired, with the urban codes new in the same city and release.

    New codes are counted per city first, so a city with many of both is joined as one row.
    """
    rows = snapshots.where(F.col("source_type") == source)
    dates = cal.calendar(rows).select("snapshot_date", "prev_date", "next_date")
    code = Window.partitionBy("postal_code").orderBy("snapshot_date")
    rows = (rows.select("postal_code", "snapshot_date", "province_abbr", "city_name")
            .join(F.broadcast(dates), "snapshot_date")
            .withColumn("was_there", F.lag("snapshot_date").over(code).eqNullSafe(
                F.col("prev_date")) | F.col("prev_date").isNull())
            .withColumn("stays", F.lead("snapshot_date").over(code).eqNullSafe(
                F.col("next_date")) | F.col("next_date").isNull())
            .withColumn("rural", F.substring("postal_code", 2, 1) == "0")
            .withColumn("place", F.when((F.col("province_abbr") != "") & (F.col("city_name") != ""),
                                        F.struct("province_abbr", F.lower("city_name")))))
    new = (rows.where(~F.col("rural") & ~F.col("was_there") & F.col("place").isNotNull())
           .groupBy(F.col("snapshot_date").alias("snapshot_after"), "place")
           .agg(F.count("*").alias("new_codes"), F.array_join(F.array_sort(F.collect_set(
               F.substring("postal_code", 1, 3))), ",").alias("new_fsas")))
    retired = rows.where(F.col("rural") & ~F.col("stays")).select(
        "postal_code", F.col("snapshot_date").alias("snapshot_before"),
        F.col("next_date").alias("snapshot_after"), "province_abbr", "city_name", "place")
    return (retired.join(new, ["snapshot_after", "place"], "left")
            .select("postal_code", "snapshot_before", "snapshot_after", "province_abbr",
                    "city_name", F.coalesce("new_codes", F.lit(0)).alias("new_codes"),
                    F.coalesce("new_fsas", F.lit("")).alias("new_fsas")))
