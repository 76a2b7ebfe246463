"""City-change rules as match keys.

Rules come as three small tables (or one nested JSON file): directed
renames ``(old, new)``, unordered boundary pairs ``cities`` and
abbreviation prefixes ``(short, long)``. They are reduced to match keys:

* ``rename``: ``(name_key(old), name_key(new))``, direction kept;
* ``boundary``: for every two distinct names of one entry, their keys
  ordered so that ``a <= b``;
* ``abbreviation``: the lower-cased prefixes, trailing space or hyphen kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrack.functions.text import name_key

RULES_JSON = T.StructType([
    T.StructField("known_renames", T.ArrayType(T.StructType([
        T.StructField("old", T.StringType()), T.StructField("new", T.StringType()),
        T.StructField("year", T.IntegerType()), T.StructField("note", T.StringType())]))),
    T.StructField("known_boundary_pairs", T.ArrayType(T.StructType([
        T.StructField("cities", T.ArrayType(T.StringType())),
        T.StructField("province", T.StringType()), T.StructField("note", T.StringType())]))),
    T.StructField("abbreviation_patterns", T.ArrayType(T.StructType([
        T.StructField("short", T.StringType()), T.StructField("long", T.StringType()),
        T.StructField("note", T.StringType())]))),
])

def rule_keys(renames: DataFrame, boundaries: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """All rule match keys as ``(kind, a, b)``, one row per distinct key."""
    rename = renames.select(F.lit("rename").alias("kind"), name_key("old").alias("a"),
                            name_key("new").alias("b"))
    names = F.array_distinct(F.col("cities"))
    pairs = F.flatten(F.transform(
        names, lambda x, i: F.transform(F.slice(names, i + 2, F.greatest(F.size(names), F.lit(1))),
                                        lambda y: F.struct(x.alias("x"), y.alias("y")))))
    boundary = (boundaries.select(F.explode(pairs).alias("p"))
                .select(name_key("p.x").alias("kx"), name_key("p.y").alias("ky"))
                .where("kx is not null and ky is not null")
                .select(F.lit("boundary").alias("kind"), F.least("kx", "ky").alias("a"),
                        F.greatest("kx", "ky").alias("b")))
    abbrev = abbreviations.select(F.lit("abbreviation").alias("kind"),
                                  F.lower("short").alias("a"), F.lower("long").alias("b"))
    return (rename.unionByName(boundary).unionByName(abbrev)
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())


def read_rules_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read a nested rules file into the three rule tables.

    A missing section gives an empty table.
    """
    doc = spark.read.schema(RULES_JSON).json(path, multiLine=True)
    renames = doc.select(F.inline(F.coalesce("known_renames", F.array().cast(
        RULES_JSON["known_renames"].dataType))))
    bounds = doc.select(F.inline(F.coalesce("known_boundary_pairs", F.array().cast(
        RULES_JSON["known_boundary_pairs"].dataType))))
    abbrev = doc.select(F.inline(F.coalesce("abbreviation_patterns", F.array().cast(
        RULES_JSON["abbreviation_patterns"].dataType))))
    return renames, bounds, abbrev


@dataclass(frozen=True)
class RuleSet:
    """Rule keys to join with, and the length of the longest abbreviation prefix."""

    keys: DataFrame
    longest: int


def load_rule_set(keys: DataFrame) -> RuleSet:
    """Prepare rule keys for classification; any number of rules works."""
    longest = (keys.where(F.col("kind") == "abbreviation")
               .agg(F.max(F.greatest(F.length("a"), F.length("b"))).alias("n")).first()["n"])
    return RuleSet(keys, longest or 0)
