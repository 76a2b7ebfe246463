"""Text functions as Spark column expressions.

Everything here compiles to built-in Spark expressions, so it runs in the
JVM next to the scan; none of it is a Python UDF. Where Spark's built-ins
differ from Python's string semantics (which the stored data follows), the
expression is written to match Python:

* ``strip`` removes all Unicode whitespace plus U+001C..U+001F, as
  ``str.strip()`` does, where Spark's ``trim`` removes only spaces;
* ``title_case`` capitalises after every uncased character (``Val-D'Or``),
  where ``initcap`` capitalises only after spaces;
* ``strip_accents`` is canonical decomposition followed by dropping
  nonspacing marks; Spark has no Unicode normalisation, so the
  decomposition is a ``translate`` table derived from ``unicodedata``.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw values that stand for "missing" in the source files.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "null", "None", "nan", "NaN", "#N/A", "n/a"]

# Characters Python's str.strip()/str.split() treat as whitespace: the
# Unicode White_Space set plus the four information separators.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = r"(?U)\A" + _WS + r"+|" + _WS + r"+\z"
_WS_RUN_PATTERN = r"(?U)" + _WS + r"+"

# A split point after every uncased character (not Lowercase, Uppercase or
# Titlecase), which is where Python's str.title() starts a new word.
_TITLE_SPLIT = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Characters that betray UTF-8 text decoded as Latin-1 when they sit right
# before an upper-case letter, and the C1 control range.
MOJIBAKE_LEADS = "ãÃâÂêÊîÎôÔûÛëËïÏüÜçÇ"
MOJIBAKE_PATTERN = "[\\x{80}-\\x{9f}]|[" + MOJIBAKE_LEADS + "]\\p{IsUppercase}"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing(c) -> Column:
    """Null out the raw missing-value tokens; other values pass unchanged."""
    c = col_of(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


# The same whitespace as single characters, for a cheap test of the ends.
_WS_CHARS = ["\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1d", "\x1e", "\x1f", " ",
             "\x85", "\xa0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)] + [
    "\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]


def strip(c) -> Column:
    """Python ``str.strip()``: remove leading and trailing whitespace.

    The regular expression only runs on values whose first or last
    character is whitespace (or that are empty), which most are not.
    """
    c = col_of(c)
    ws = F.lit("".join(_WS_CHARS))
    edge = ws.contains(F.substring(c, 1, 1)) | ws.contains(F.substring(c, -1, 1))
    return F.when(edge, F.regexp_replace(c, _STRIP_PATTERN, "")).otherwise(c)


def collapse_whitespace(c) -> Column:
    """Python ``" ".join(s.split())``: single spaces, no outer whitespace."""
    return strip(F.regexp_replace(col_of(c), _WS_RUN_PATTERN, " "))


def normalize_code(c, strip_outer: bool = True) -> Column:
    """Stored form of a postal code: (stripped,) spaces removed, upper-cased.

    Hyphens and inner tabs stay. The address register strips outer
    whitespace first; the gazetteers only remove spaces.
    """
    c = col_of(c)
    if strip_outer:
        c = strip(c)
    return F.upper(F.replace(c, F.lit(" "), F.lit("")))


def format_code(c) -> Column:
    """Display form ``A1A 1A1`` for six-character codes; others unchanged."""
    c = col_of(c)
    return F.when(F.length(c) == 6,
                  F.concat(F.substring(c, 1, 3), F.lit(" "), F.substring(c, 4, 3))
                  ).otherwise(c)


@lru_cache(maxsize=1)
def _title_exceptions() -> dict[str, str]:
    """Characters whose title-case form differs from their upper-case form.

    Derived from the Unicode database: the digraphs (dz, lj, nj), sharp s,
    Latin and Armenian ligatures and Greek letters with iota subscript.
    """
    out = {}
    for cp in range(0x110000):
        ch = chr(cp)
        t = ch.title()
        if t != ch.upper():
            out[ch] = t
    return out


def _title_map() -> Column:
    items = []
    for k, v in sorted(_title_exceptions().items()):
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def title_case(c) -> Column:
    """Python ``str.title()`` on stripped text.

    Every cased letter after an uncased character (or at the start) takes
    its title-case form, every cased letter after a cased one is
    lower-cased: ``VAL-D'OR`` gives ``Val-D'Or``, ``ST. JOHN'S`` gives
    ``St. John'S``.
    """
    tmap = _title_map()

    def piece(p: Column) -> Column:
        first = F.substring(p, 1, 1)
        return F.concat(F.coalesce(F.try_element_at(tmap, first), F.upper(first)),
                        F.lower(F.substring(p, 2, 1 << 30)))

    s = strip(c)
    return F.array_join(F.transform(F.split(s, _TITLE_SPLIT), piece), "")


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """``translate`` arguments that perform NFD and drop nonspacing marks.

    Every character whose canonical decomposition, minus its nonspacing
    marks, is a single other character maps to that character. Marks that
    stand alone are removed afterwards by a ``\\p{Mn}`` pattern.
    Decompositions into several base characters (Hangul syllables) are
    left unchanged.
    """
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        d = unicodedata.normalize("NFD", ch)
        if d == ch:
            continue
        base = "".join(x for x in d if unicodedata.category(x) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c) -> Column:
    """NFD, then drop nonspacing marks; case and undecomposable letters kept."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(col_of(c), src, dst), r"\p{Mn}", "")


def _decoded(c: Column) -> Column:
    """The text that the characters of ``c`` encode, taken as Latin-1 bytes; else null.

    Null unless ``c`` has a character above U+007F, none above U+00FF, and its bytes are UTF-8.
    """
    latin1 = F.when(c.rlike(r"^[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*$"), c)
    return F.try_validate_utf8(F.encode(latin1, "ISO-8859-1").cast("string"))


def repair_encoding(c) -> Column:
    """Undo the reading of UTF-8 as Latin-1, however often it happened; other text is kept.

    Lower-casing may have changed the first byte of a character, so text that can't be decoded as it
    stands is tried again with these letters capitalised.
    """
    def once(text: Column) -> Column:
        raised = text
        for low, high in ["âÂ", "ãÃ", "äÄ", "åÅ"]:
            raised = F.regexp_replace(raised, low + r"(?=[\x80-\xBF])", high)
        return F.coalesce(_decoded(text), _decoded(raised), text)

    c = col_of(c)
    # Each step at least halves the characters above U+007F, so these are enough.
    steps = F.sequence(F.lit(1), F.ceil(F.log2(F.length(c) + 1.0)).cast("int") + 1)
    return F.when(c.rlike(r"[\x80-\xFF]"),
                  F.aggregate(steps, c, lambda text, _: once(text))).otherwise(c)


def name_key(c) -> Column:
    """Match key for city names against rename and boundary rules.

    Lower-case, accents removed, ``-`` to space, ``.`` and ``'`` removed,
    whitespace runs collapsed to one space, stripped.
    """
    s = strip_accents(F.lower(col_of(c)))
    s = F.translate(F.replace(s, F.lit("-"), F.lit(" ")), ".'", "")
    return collapse_whitespace(s)


def is_plain_decimal(c) -> Column:
    return col_of(c).rlike(PLAIN_DECIMAL)


def to_coordinate(c) -> Column:
    """Parse a coordinate when it is a plain decimal number, else null."""
    c = col_of(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def format_double(c) -> Column:
    """Shortest round-trip decimal text of a double, ``nan`` for null/NaN.

    Always plain decimal with at least one fractional digit (``45.0``,
    ``-79.25``, ``0.00064``): Spark's exponent form for very small or very
    large magnitudes is expanded.
    """
    c = col_of(c)
    text = c.cast("string")
    return (F.when(c.isNull() | F.isnan(c), F.lit("nan"))
            .when(text.contains("E"), _expand_exponent(text))
            .otherwise(text))


def _expand_exponent(text: Column) -> Column:
    """``-6.42E-4`` -> ``-0.000642``; ``1.25E7`` -> ``12500000.0``."""
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(text, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.replace(mantissa, F.lit("."), F.lit("")), r"(?<=.)0+$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp + 1 - F.length(digits),
                                                              F.lit(0))))
    big = F.when(F.length(digits) <= exp + 1, F.concat(whole, F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."),
                 F.substring(digits, exp + 2, F.lit(1 << 30))))
    return F.concat(sign, F.when(exp < 0, small).otherwise(big))


def period_label(before, after) -> Column:
    """Report period text ``YYYY-MM-DD to YYYY-MM-DD``."""
    return F.concat_ws(" to ", F.date_format(col_of(before), "yyyy-MM-dd"),
                       F.date_format(col_of(after), "yyyy-MM-dd"))


def pair_label(before, after) -> Column:
    """Per-pair count label ``YYYY-MM-DD->YYYY-MM-DD``."""
    return F.concat_ws("->", F.date_format(col_of(before), "yyyy-MM-dd"),
                       F.date_format(col_of(after), "yyyy-MM-dd"))


# City-change subtypes that are technical noise rather than real change.
TECHNICAL_SUBTYPES = ["encoding", "accent_normalization", "punctuation", "spacing",
                      "abbreviation"]
# Subtypes kept by the substantive filter (besides null).
REAL_SUBTYPES = ["substantive", "boundary", "rename"]


def subtype_group(c) -> Column:
    return F.when(col_of(c).isin(TECHNICAL_SUBTYPES), F.lit("technical")).otherwise(
        F.lit("real"))
