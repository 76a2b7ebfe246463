"""Postal-code rules: code parts, province resolution and province names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaptrack.functions.text import col_of, strip

# Numeric province codes of the address register.
PROVINCE_BY_NUMBER = {
    "10": "NL", "11": "PE", "12": "NS", "13": "NB", "24": "QC", "35": "ON", "46": "MB",
    "47": "SK", "48": "AB", "59": "BC", "60": "YT", "61": "NT", "62": "NU",
}

# Province implied by a code's first letter.
PROVINCE_BY_LETTER = {
    "A": "NL", "B": "NS", "C": "PE", "E": "NB", "G": "QC", "H": "QC", "J": "QC",
    "K": "ON", "L": "ON", "M": "ON", "N": "ON", "P": "ON", "R": "MB", "S": "SK",
    "T": "AB", "V": "BC", "X": "NT", "Y": "YT",
}

# FSAs of Nunavut among the X codes.
NUNAVUT_FSAS = ["X0A", "X0B", "X0C"]

# Full province and territory names.
PROVINCE_NAMES = {
    "AB": "Alberta", "BC": "British Columbia", "MB": "Manitoba", "NB": "New Brunswick",
    "NL": "Newfoundland and Labrador", "NS": "Nova Scotia",
    "NT": "Northwest Territories", "NU": "Nunavut", "ON": "Ontario",
    "PE": "Prince Edward Island", "QC": "Quebec", "SK": "Saskatchewan", "YT": "Yukon",
}


def _lit_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def fsa(code) -> Column:
    """Forward sortation area: the first three characters."""
    return F.substring(col_of(code), 1, 3)


def is_rural(code) -> Column:
    """1 when the second character is ``0`` (a rural FSA), else 0."""
    return F.when(F.substring(col_of(code), 2, 1) == "0", F.lit(1)).otherwise(F.lit(0))


def resolve_province(abbr, number, code) -> Column:
    """Province of an address-register code.

    First of: the abbreviation stripped and upper-cased when it then has
    two characters; the province of the numeric code (exact text); the
    province of the code's first letter; ``''``. Then ``NT`` becomes
    ``NU`` for the Nunavut FSAs.
    """
    a = F.upper(strip(col_of(abbr)))
    code = col_of(code)
    base = F.coalesce(
        F.when(F.length(a) == 2, a),
        F.try_element_at(_lit_map(PROVINCE_BY_NUMBER), col_of(number)),
        F.try_element_at(_lit_map(PROVINCE_BY_LETTER), F.substring(code, 1, 1)),
        F.lit(""),
    )
    return F.when((base == "NT") & fsa(code).isin(NUNAVUT_FSAS), F.lit("NU")).otherwise(base)


def override_territory(code, province) -> Column:
    """Gazetteer province: stripped and upper-cased, with X codes forced.

    Codes in the Nunavut FSAs become ``NU`` and every other ``X`` code
    ``NT``, whatever the file says. There is no fallback for other codes.
    """
    code = col_of(code)
    return (F.when(fsa(code).isin(NUNAVUT_FSAS), F.lit("NU"))
            .when(code.startswith("X"), F.lit("NT"))
            .otherwise(F.upper(strip(col_of(province)))))


def expected_province(code) -> Column:
    """Province implied by the code alone; null for unknown first letters."""
    code = col_of(code)
    return F.when(fsa(code).isin(NUNAVUT_FSAS), F.lit("NU")).otherwise(
        F.try_element_at(_lit_map(PROVINCE_BY_LETTER), F.substring(code, 1, 1)))


def province_name(abbr) -> Column:
    """Full name of a province abbreviation (exact match), else ``''``."""
    return F.coalesce(F.try_element_at(_lit_map(PROVINCE_NAMES), col_of(abbr)), F.lit(""))


def with_code_parts(df, code: str = "postal_code"):
    """Add the stored derived columns ``fsa`` and ``is_rural``."""
    return df.withColumn("fsa", fsa(code)).withColumn("is_rural", is_rural(code))
