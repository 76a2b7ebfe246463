"""City-change classification as one Spark expression.

A city-name change is labelled with the first subtype whose test matches:

1. ``substantive`` when either side is null or empty;
2. ``encoding`` when both sides are equal once stripped, or either side
   shows mojibake (a C1 control character, or one of the characters UTF-8
   text decoded as Latin-1 produces right before an upper-case letter);
3. ``accent_normalization`` when equal lower-cased without accents but not
   lower-cased alone;
4. ``punctuation`` when equal once trailing periods are removed;
5. ``spacing`` when equal lower-cased with ``-`` read as a space and one
   pass of double spaces made single;
6. ``abbreviation`` when one side starts with a rule's short form, the
   other with its long form, and the remainders match;
7. ``rename`` when the name keys are a known directed rename;
8. ``boundary`` when the name keys are a known neighbouring pair;
9. ``substantive`` otherwise.

Each distinct pair of names is classified once and the labels are joined
back to the events. Pairs that the text tests leave open look up their rule
keys with one join, whatever the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrack.functions.text import MOJIBAKE_PATTERN, name_key, strip, strip_accents
from snaptrack.sources.rules import RuleSet

SUBTYPES = ["encoding", "accent_normalization", "punctuation", "spacing", "abbreviation",
            "rename", "boundary", "substantive"]

def _spacing_form(c: Column) -> Column:
    s = F.replace(F.replace(F.lower(c), F.lit("-"), F.lit(" ")), F.lit("  "), F.lit(" "))
    return strip(s)


# The individual tests, on stripped values (and their lower-cased forms).

def has_mojibake(c) -> Column:
    """UTF-8 text decoded as Latin-1: a C1 control character, or a telltale
    lead character right before an upper-case letter."""
    return F.col(c).rlike(MOJIBAKE_PATTERN) if isinstance(c, str) else c.rlike(MOJIBAKE_PATTERN)


def is_accent_change(o: Column, n: Column) -> Column:
    """Equal lower-cased once accents are removed, but not lower-cased alone."""
    return ((F.lower(strip_accents(o)) == F.lower(strip_accents(n)))
            & (F.lower(o) != F.lower(n)))


def is_punctuation_change(o: Column, n: Column) -> Column:
    """Equal, case-sensitively, once trailing periods are removed."""
    return F.regexp_replace(o, r"\.+\z", "") == F.regexp_replace(n, r"\.+\z", "")


def is_spacing_change(o: Column, n: Column) -> Column:
    """Equal lower-cased, with '-' as a space and one pass of double spaces made single."""
    return _spacing_form(o) == _spacing_form(n)


def text_subtype(o: Column, n: Column) -> Column:
    """The subtype that the names alone decide, else null; both are stripped."""
    return (F.when(o == n, F.lit("encoding"))
            .when(has_mojibake(o) | has_mojibake(n), F.lit("encoding"))
            .when(is_accent_change(o, n), F.lit("accent_normalization"))
            .when(is_punctuation_change(o, n), F.lit("punctuation"))
            .when(is_spacing_change(o, n), F.lit("spacing")))


def _lookups(o: Column, n: Column, longest: int) -> Column:
    """The rule keys that would explain a change: structs of ``kind, a, b``.

    Abbreviations leave the rest of the name alone, so each way to cut off equal endings gives two
    prefixes to look up, in either order. ``longest`` is the length of the longest rule prefix.
    """
    def key(kind: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"))

    lo, ln, ko, kn = F.lower(o), F.lower(n), name_key(o), name_key(n)
    longer = F.length(ln) - F.length(lo)
    cuts = F.filter(F.sequence(F.lit(0), F.least(F.length(lo), F.lit(longest))),
                    lambda i: (i + longer >= 0) & (i + longer <= longest)
                    & (F.substring(lo, i + 1, F.length(lo))
                       == F.substring(ln, i + longer + 1, F.length(ln))))
    prefixes = F.transform(cuts, lambda i: F.struct(
        F.substring(lo, F.lit(1), i).alias("o"), F.substring(ln, F.lit(1), i + longer).alias("n")))
    return F.concat(
        F.array(key("rename", ko, kn), key("boundary", F.least(ko, kn), F.greatest(ko, kn))),
        F.transform(prefixes, lambda p: key("abbreviation", p["o"], p["n"])),
        F.transform(prefixes, lambda p: key("abbreviation", p["n"], p["o"])))


def pair_subtypes(pairs: DataFrame, rules: RuleSet) -> DataFrame:
    """The subtype of each distinct pair of names ``old, new`` (neither null nor empty)."""
    decided = (pairs.withColumns({"o": strip("old"), "n": strip("new")})
               .withColumn("by_text", text_subtype(F.col("o"), F.col("n"))))
    # A decided pair looks up itself as a kind that no rule has.
    own = F.array(F.struct(F.lit("").alias("kind"), F.col("old").alias("a"),
                           F.col("new").alias("b")))
    lookups = F.when(F.col("by_text").isNull(), _lookups(F.col("o"), F.col("n"), rules.longest))
    found = (decided.select("old", "new", "by_text",
                            F.inline(F.coalesce(lookups, own)))
             .join(rules.keys.withColumn("found", F.lit(True)), ["kind", "a", "b"], "left"))
    # The kinds apply in alphabetical order but for boundary, which comes last.
    kind = F.when(F.col("found"), F.when(F.col("kind") == "boundary", "z").otherwise(F.col("kind")))
    return found.groupBy("old", "new", "by_text").agg(F.min(kind).alias("kind")).select(
        "old", "new", F.coalesce("by_text", F.when(F.col("kind") == "z", "boundary")
                                 .otherwise(F.col("kind")), F.lit("substantive")).alias("subtype"))


def with_subtype(df: DataFrame, rules: RuleSet, old: str = "old_value", new: str = "new_value",
                 out: str = "change_subtype", only_when: Column | None = None) -> DataFrame:
    """Add the city-change subtype of ``(old, new)`` as column ``out``.

    ``only_when`` limits classification to matching rows; others get null.
    """
    gate = F.lit(True) if only_when is None else F.coalesce(only_when, F.lit(False))
    open_ = gate & (F.coalesce(old, F.lit("")) != "") & (F.coalesce(new, F.lit("")) != "")
    pairs = df.where(open_).select(F.col(old).alias("old"), F.col(new).alias("new")).distinct()
    # Rows without a pair get keys of their own, which spread evenly and match nothing.
    key = F.when(open_, F.concat(F.lit("p"), F.col(old), F.lit("\u0000"), F.col(new))).otherwise(
        F.concat(F.lit("-"), F.xxhash64(*df.columns).cast("string")))
    labels = pair_subtypes(pairs, rules).select(
        F.concat(F.lit("p"), "old", F.lit("\u0000"), "new").alias("_pair"),
        F.col("subtype").alias("_subtype"))
    label = F.when(gate, F.coalesce("_subtype", F.lit("substantive")))
    return (df.withColumn("_pair", key).join(labels, "_pair", "left")
            .withColumn(out, label).drop("_pair", "_subtype"))


def classify_city_changes(changes: DataFrame, rules: RuleSet) -> DataFrame:
    """Distinct stored city changes, each with its recomputed subtype."""
    base = (changes.where(F.col("change_type") == "city_changed")
            .select("postal_code", "source_type", "snapshot_before", "snapshot_after",
                    "old_value", "new_value").distinct())
    return with_subtype(base, rules)


def backfill_subtypes(changes: DataFrame, rules: RuleSet) -> DataFrame:
    """Every stored event, city changes relabelled, everything else as stored.

    A store written before the subtype column existed gets it as null.
    """
    if "change_subtype" not in changes.columns:
        changes = changes.withColumn("change_subtype", F.lit(None).cast("string"))
    is_city = F.col("change_type") == "city_changed"
    relabelled = with_subtype(changes, rules, out="_sub", only_when=is_city)
    cols = [F.when(is_city, F.col("_sub")).otherwise(F.col("change_subtype")).alias(c)
            if c == "change_subtype" else F.col(c) for c in changes.columns]
    return relabelled.select(*cols)


def subtype_counts(changes: DataFrame) -> DataFrame:
    """City changes per stored subtype, largest first (null first on ties)."""
    return (changes.where(F.col("change_type") == "city_changed").groupBy("change_subtype")
            .agg(F.count("*").alias("count"))
            .orderBy(F.col("count").desc(), F.col("change_subtype").asc_nulls_first()))
