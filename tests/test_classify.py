"""City-change classification: worked examples and large rule sets."""

from __future__ import annotations

import pytest

from snaptrack.operators import classify
from snaptrack.sources import rules as rule_sources
from tests.helpers import rule_set, rules

# (old, new, subtype). Some values are deliberately mis-decoded text, made up
# for the test.
CASES = [
    (None, "Ottawa", "substantive"),
    ("Ottawa", "", "substantive"),
    ("Ottawa ", "Ottawa", "encoding"),
    ("Montrã\x89Al", "Montréal", "encoding"),
    ("MontrãAl", "Laval", "encoding"),
    ("CHÂTEAUGUAY", "Chateauguay", "encoding"),
    ("Montrã©Al", "Montréal", "substantive"),
    ("Montréal", "Montreal", "accent_normalization"),
    ("Sacré-Cœur", "Sacre-Coeur", "substantive"),
    ("Ottawa..", "Ottawa", "punctuation"),
    ("Ottawa.", "OTTAWA", "substantive"),
    ("St. Albert", "St Albert", "substantive"),
    ("Trois-Rivieres", "Trois Rivieres", "spacing"),
    ("Ottawa", "OTTAWA", "spacing"),
    ("Grand - Sault", "Grand Sault", "substantive"),
    ("St-Hubert", "Saint-Hubert", "abbreviation"),
    ("Fort Erie", "Ft Erie", "abbreviation"),
    ("Sault Ste Marie", "Sault Sainte Marie", "substantive"),
    ("St-Jérôme", "Saint-Jerome", "substantive"),
    ("Asbestos", "Val des Sources", "rename"),
    ("Val-Des-Sources", "Asbestos", "substantive"),
    ("Langford", "Victoria", "boundary"),
    ("Grand-Mère", "Shawinigan", "boundary"),
    ("Langford", "Esquimalt", "substantive"),
]


def _classify(spark, rules):
    df = spark.createDataFrame([(i, o, n) for i, (o, n, _) in enumerate(CASES)],
                               "i int, old_value string, new_value string")
    out = classify.with_subtype(df, rules).orderBy("i").collect()
    return [r["change_subtype"] for r in out]


def test_examples(spark):
    assert _classify(spark, rule_set(spark)) == [c[2] for c in CASES]


def test_thousands_of_rules(spark):
    word = lambda n: "".join(chr(97 + int(x)) for x in str(n))
    many = rules(spark, renames=[(f"Old {word(n)}", f"New {word(n)}") for n in range(25_000)],
                 boundaries=[(f"East {word(n)}", f"West {word(n)}") for n in range(100)],
                 abbreviations=[(f"{word(n)}. ", f"{word(n)}xx ") for n in range(5_000)])
    pairs = [("Old " + word(24_999), "New " + word(24_999), "rename"),
             ("New " + word(24_999), "Old " + word(24_999), "substantive"),
             ("West " + word(7), "East " + word(7), "boundary"),
             (word(4_999) + ". Hill", word(4_999).upper() + "XX HILL", "abbreviation"),
             (word(4_999) + "xx Hill", word(4_999) + ". Hill", "abbreviation"),
             (word(4_999) + "xx Hill", word(4_999) + ". Mill", "substantive"),
             ("x" * 5_000 + word(3), "x" * 5_000 + word(4), "substantive")]
    df = spark.createDataFrame(pairs, "old_value string, new_value string, wanted string")
    found = classify.with_subtype(df, many)
    assert all(r.change_subtype == r.wanted for r in found.collect())
    few = classify.with_subtype(df, rule_set(spark))
    joins = [f._jdf.queryExecution().optimizedPlan().toString().count("Join") for f in (found, few)]
    assert joins[0] == joins[1]


def test_plan_has_no_python_udf(spark):
    df = spark.createDataFrame([("a", "b")], "old_value string, new_value string")
    plan = classify.with_subtype(df, rule_set(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_backfill_keeps_other_rows_and_adds_missing_column(spark):
    rows = [("A1A1A1", "city_changed", "Ottawa", "OTTAWA"), ("A1A1A1", "added", None, None),
            ("A1A1A1", "city_changed", "Ottawa", "OTTAWA")]
    df = spark.createDataFrame(rows, "postal_code string, change_type string, "
                                     "old_value string, new_value string")
    out = classify.backfill_subtypes(df, rule_set(spark)).collect()
    assert [r["change_subtype"] for r in out] == ["spacing", None, "spacing"]
    assert len(out) == 3


@pytest.mark.parametrize("cities,expected", [
    (["Victoria", "Langford"], {("langford", "victoria")}),
    (["A", "B", "C"], {("a", "b"), ("a", "c"), ("b", "c")}),
    (["Same", "same", None], {("same", "same")}),
])
def test_boundary_keys_pair_every_two_names(spark, cities, expected):
    ren = spark.createDataFrame([], "old string, new string, year int, note string")
    bnd = spark.createDataFrame([(cities, None, None)],
                                "cities array<string>, province string, note string")
    abb = spark.createDataFrame([], "short string, long string, note string")
    keys = rule_sources.rule_keys(ren, bnd, abb).collect()
    assert {(r["a"], r["b"]) for r in keys} == expected


def test_individual_tests(spark):
    from pyspark.sql import functions as F

    rows = [("Montréal", "Montreal"), ("Ottawa..", "Ottawa"), ("Trois-Rivieres", "Trois Rivieres"),
            ("St-Hubert", "Saint-Hubert"), ("Asbestos", "Val des Sources"),
            ("Langford", "Victoria")]
    df = spark.createDataFrame(rows, "o string, n string")
    o, n = F.col("o"), F.col("n")
    r = df.select(classify.is_accent_change(o, n).alias("acc"),
                  classify.is_punctuation_change(o, n).alias("pun"),
                  classify.is_spacing_change(o, n).alias("spa")).collect()
    assert [[k for k, v in x.asDict().items() if v] for x in r] == [
        ["acc"], ["pun"], ["spa"], [], [], []]
    found = classify.with_subtype(df, rule_set(spark), "o", "n").collect()
    label = {(x.o, x.n): x.change_subtype for x in found}
    assert [label[pair] for pair in rows[3:]] == ["abbreviation", "rename", "boundary"]
