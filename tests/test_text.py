"""Column functions against Python's own string semantics (a brute-force check)."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from snaptrack.functions import postal, text

# Odd spellings of the kind raw releases carry; all made up for the test.
SAMPLES = [
    "VAL-D'OR", "st. john's", "  Trois-Rivières\t", " Montréal\u001f", "Ã‰COLE",
    "MontrÃ©al", "ǆemal", "ßerg", "Sacré-Cœur", "Øster", "l'île-perrot", "ST-JEAN--SUR  RICHELIEU",
    "a1b2", "", " ", "123 main", "ÉCOLE ÉLÉMENTAIRE", "o'neil's", " mid　", "İstanbul",
]


def _python_strip_accents(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def _python_name_key(s: str) -> str:
    s = _python_strip_accents(s.lower()).replace("-", " ").replace(".", "").replace("'", "")
    return " ".join(s.split())


def _apply(spark, fn):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    return {r["s"]: r["v"] for r in df.select("s", fn(F.col("s")).alias("v")).collect()}


def test_strip_matches_python(spark):
    got = _apply(spark, text.strip)
    assert got == {s: s.strip() for s in SAMPLES}


def test_title_case_matches_python(spark):
    got = _apply(spark, text.title_case)
    assert got == {s: s.strip().title() for s in SAMPLES}


def test_title_case_examples(spark):
    got = _apply(spark, text.title_case)
    assert got["VAL-D'OR"] == "Val-D'Or"
    assert got["st. john's"] == "St. John'S"
    assert got["Ã‰COLE"] == "Ã‰Cole"
    assert got["ǆemal"] == "ǅemal"


def test_strip_accents_matches_python(spark):
    got = _apply(spark, text.strip_accents)
    assert got == {s: _python_strip_accents(s) for s in SAMPLES}
    assert got["Sacré-Cœur"] == "Sacre-Cœur"
    assert got["Øster"] == "Øster"


def test_name_key_matches_python(spark):
    got = _apply(spark, text.name_key)
    assert got == {s: _python_name_key(s) for s in SAMPLES}


def test_name_key_laws(spark):
    df = spark.createDataFrame([("Saint-Jean",), ("SAINT JEAN",), ("saint  jean ",),
                                ("Sàint-Jéan",)], "s string")
    keys = {r[0] for r in df.select(text.name_key(F.col("s"))).collect()}
    assert keys == {"saint jean"}


def test_normalize_and_format_code(spark):
    rows = [(" m5v 1j2\t",), ("M5V-1J2",), ("k1a",), (" h2x 1y4",)]
    df = spark.createDataFrame(rows, "c string")
    out = df.select(text.normalize_code(F.col("c")).alias("n")).select(
        "n", text.format_code(F.col("n")).alias("f")).collect()
    assert [tuple(r) for r in out] == [("M5V1J2", "M5V 1J2"), ("M5V-1J2", "M5V-1J2"),
                                       ("K1A", "K1A"), ("H2X1Y4", "H2X 1Y4")]


@pytest.mark.parametrize("value,ok", [("45.5", True), ("-79", True), ("+1.25", True),
                                      ("NaN", False), ("1d", False), ("bad", False),
                                      ("", False), (" 45.5", False), ("1e5", False)])
def test_coordinates_parse_only_plain_decimals(spark, value, ok):
    got = spark.createDataFrame([(value,)], "v string").select(
        text.to_coordinate(F.col("v"))).first()[0]
    assert (got is not None) == ok


def test_missing_tokens_become_null(spark):
    vals = ["", "NA", "N/A", "NULL", "null", "None", "nan", "NaN", "#N/A", "n/a", "Na", "0"]
    out = spark.createDataFrame([(v,) for v in vals], "v string").select(
        text.null_missing(F.col("v"))).collect()
    assert [r[0] for r in out] == [None] * 10 + ["Na", "0"]


def test_province_rules(spark):
    rows = [("on", None, "M5V1J2"), ("Que", "24", "J9P1A1"), (None, None, "A1C5M2"),
            (None, "61", "X0A0H0"), (None, "99", "W1A1A1"), (" ont. ", "35", "K1A0B1"),
            ("qc ", None, "K1A0B1")]
    df = spark.createDataFrame(rows, "a string, n string, c string")
    got = [r[0] for r in df.select(postal.resolve_province("a", "n", "c")).collect()]
    assert got == ["ON", "QC", "NL", "NU", "", "ON", "QC"]
    terr = spark.createDataFrame([("X1A2P3", "AB"), ("X0C0G0", None), ("K1A", None),
                                  ("M5V1J2", " on ")], "c string, p string")
    got = [r[0] for r in terr.select(postal.override_territory("c", "p")).collect()]
    assert got == ["NT", "NU", None, "ON"]


def test_period_labels(spark):
    df = spark.createDataFrame([("2022-01-01", "2023-01-01")], "b string, a string").select(
        F.col("b").cast("date").alias("b"), F.col("a").cast("date").alias("a"))
    r = df.select(text.period_label("b", "a"), text.pair_label("b", "a")).first()
    assert tuple(r) == ("2022-01-01 to 2023-01-01", "2022-01-01->2023-01-01")


def test_random_strings_match_python(spark):
    import random

    # Made-up strings from an alphabet of the kinds of characters raw names carry.
    # Capital sigma and dotted capital I are left out: their lower-case forms
    # depend on context (final sigma) or expand to two characters, which
    # piecewise lower-casing does not reproduce.
    alphabet = (list("abcXYZ -.'") + list("éÉèàÂçÇœŒøØßÿ") + ["Ã", "©", "\x89", "\x9f"]
                + ["\t", "\xa0", " ", "　", "\x1f", "\n"]
                + list("ǅǆǄǈǉ") + list("σςΆά") + ["ª", "ʰ", "ᵃ", "ı"] + ["1", "0"])
    rng = random.Random(7)
    samples = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))
                      for _ in range(3000)})
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    c = F.col("s")
    rows = df.select("s", text.strip(c).alias("st"), text.title_case(c).alias("ti"),
                     text.strip_accents(c).alias("sa"), text.name_key(c).alias("nk")).collect()
    bad = [(r["s"], kind) for r in rows for kind, got, want in [
        ("strip", r["st"], r["s"].strip()), ("title", r["ti"], r["s"].strip().title()),
        ("accents", r["sa"], _python_strip_accents(r["s"])),
        ("key", r["nk"], _python_name_key(r["s"]))] if got != want]
    assert not bad, bad[:10]
