"""Reference SQL for the named queries, as a second statement of each result.

Every constant is one DuckDB statement over the tables of a table folder
registered as views under their own names (``code_snapshots``,
``change_log``, ``address_rows``, ...). Each states, independently of the
Spark plan, what the query of the same name in :mod:`snaptrack.plans.queries`
returns with its default parameters; the test suite runs both and compares
the rows. They are written for clarity, not speed: pairs are joined
directly instead of through a calendar and window.

The small helpers below only expand repeated expressions (Python's
whitespace stripping, the missing-value tokens, the city-name match key,
title case and the city-change classification) into SQL text.
"""

from __future__ import annotations

# Raw values that stand for "missing" in the source files.
MISSING_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'None', 'nan', 'NaN', '#N/A', 'n/a')"

# Python's whitespace for str.strip()/str.split(): Unicode White_Space plus
# the information separators U+001C..U+001F.
WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
      r"\x{202f}\x{205f}\x{3000}]")

# Leading characters of UTF-8 text decoded as Latin-1, before an upper-case
# letter, or any C1 control character.
MOJIBAKE = r"[\x{80}-\x{9f}]|[ãÃâÂêÊîÎôÔûÛëËïÏüÜçÇ]\p{Lu}"

# Province of the numeric province code, of a code's first letter, and the
# full province names.
PROVINCE_BY_NUMBER = ("CASE {x} WHEN '10' THEN 'NL' WHEN '11' THEN 'PE' WHEN '12' THEN 'NS' "
                      "WHEN '13' THEN 'NB' WHEN '24' THEN 'QC' WHEN '35' THEN 'ON' WHEN '46' THEN 'MB' "
                      "WHEN '47' THEN 'SK' WHEN '48' THEN 'AB' WHEN '59' THEN 'BC' WHEN '60' THEN 'YT' "
                      "WHEN '61' THEN 'NT' WHEN '62' THEN 'NU' END")
PROVINCE_BY_LETTER = ("CASE left({x}, 1) WHEN 'A' THEN 'NL' WHEN 'B' THEN 'NS' WHEN 'C' THEN 'PE' "
                      "WHEN 'E' THEN 'NB' WHEN 'G' THEN 'QC' WHEN 'H' THEN 'QC' WHEN 'J' THEN 'QC' "
                      "WHEN 'K' THEN 'ON' WHEN 'L' THEN 'ON' WHEN 'M' THEN 'ON' WHEN 'N' THEN 'ON' "
                      "WHEN 'P' THEN 'ON' WHEN 'R' THEN 'MB' WHEN 'S' THEN 'SK' WHEN 'T' THEN 'AB' "
                      "WHEN 'V' THEN 'BC' WHEN 'X' THEN 'NT' WHEN 'Y' THEN 'YT' END")
PROVINCE_NAME = ("coalesce(CASE {x} WHEN 'AB' THEN 'Alberta' WHEN 'BC' THEN 'British Columbia' "
                 "WHEN 'MB' THEN 'Manitoba' WHEN 'NB' THEN 'New Brunswick' "
                 "WHEN 'NL' THEN 'Newfoundland and Labrador' WHEN 'NS' THEN 'Nova Scotia' "
                 "WHEN 'NT' THEN 'Northwest Territories' WHEN 'NU' THEN 'Nunavut' "
                 "WHEN 'ON' THEN 'Ontario' WHEN 'PE' THEN 'Prince Edward Island' "
                 "WHEN 'QC' THEN 'Quebec' WHEN 'SK' THEN 'Saskatchewan' WHEN 'YT' THEN 'Yukon' END, '')")

# Characters whose title-case form is not their upper-case form.
TITLE_EXCEPTIONS = ("CASE {c} WHEN 'Ǆ' THEN 'ǅ' WHEN 'ǅ' THEN 'ǅ' WHEN 'ǆ' THEN 'ǅ' "
                    "WHEN 'Ǉ' THEN 'ǈ' WHEN 'ǈ' THEN 'ǈ' WHEN 'ǉ' THEN 'ǈ' "
                    "WHEN 'Ǌ' THEN 'ǋ' WHEN 'ǋ' THEN 'ǋ' WHEN 'ǌ' THEN 'ǋ' "
                    "WHEN 'Ǳ' THEN 'ǲ' WHEN 'ǲ' THEN 'ǲ' WHEN 'ǳ' THEN 'ǲ' "
                    "WHEN 'ß' THEN 'Ss' ELSE upper({c}) END")


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def missing(x: str) -> str:
    return f"(CASE WHEN {x} IN {MISSING_TOKENS} THEN NULL ELSE {x} END)"


def code(x: str, strip_outer: bool = True) -> str:
    inner = strip(x) if strip_outer else x
    return f"upper(replace({inner}, ' ', ''))"


def name_key(x: str) -> str:
    s = f"replace(replace(replace(strip_accents(lower({x})), '-', ' '), '.', ''), '''', '')"
    return strip(f"regexp_replace({s}, '{WS}+', ' ', 'g')")


def title(x: str) -> str:
    s = strip(x)
    cased = r"'[\p{Lu}\p{Ll}\p{Lt}]'"
    piece = (f"CASE WHEN i > 1 AND regexp_matches(string_split({s}, '')[i - 1], {cased}) "
             f"THEN lower(c) ELSE {TITLE_EXCEPTIONS.format(c='c')} END")
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split({s}, ''), lambda c, i: {piece}), '') END)")


def fsa_of(x: str) -> str:
    return f"left({x}, 3)"


def rural_of(x: str) -> str:
    return f"CAST(CASE WHEN substr({x}, 2, 1) = '0' THEN 1 ELSE 0 END AS INTEGER)"


def territory(code_x: str, province_x: str) -> str:
    return (f"CASE WHEN left({code_x}, 3) IN ('X0A', 'X0B', 'X0C') THEN 'NU' "
            f"WHEN starts_with({code_x}, 'X') THEN 'NT' ELSE upper({strip(province_x)}) END")


def coordinate(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN CAST({x} AS DOUBLE) END")


# Rule keys: directed renames, unordered boundary pairs, abbreviation prefixes.
RULE_KEYS_CTE = f"""
rename_keys AS (
  SELECT DISTINCT {name_key('old')} AS a, {name_key('new')} AS b FROM rename_rules
  WHERE old IS NOT NULL AND new IS NOT NULL),
boundary_keys AS (
  SELECT DISTINCT least({name_key('x')}, {name_key('y')}) AS a,
                  greatest({name_key('x')}, {name_key('y')}) AS b
  FROM (SELECT list_distinct(cities) AS c FROM boundary_rules) r,
       unnest(r.c) AS t1(x), unnest(r.c) AS t2(y)
  WHERE x < y),
abbrev_keys AS (
  SELECT DISTINCT lower(short) AS s, lower(long) AS l FROM abbrev_rules
  WHERE short IS NOT NULL AND long IS NOT NULL)"""


def subtype(old: str, new: str) -> str:
    """The city-change subtype of ``old -> new`` (needs ``RULE_KEYS_CTE``)."""
    o, n = strip(old), strip(new)
    lo, ln = f"lower({o})", f"lower({n})"

    def spacing(x):
        return strip(f"replace(replace(lower({x}), '-', ' '), '  ', ' ')")

    ko, kn = name_key(o), name_key(n)
    abbrev = (f"EXISTS (SELECT 1 FROM abbrev_keys r WHERE "
              f"(starts_with({lo}, r.s) AND starts_with({ln}, r.l) "
              f" AND substr({lo}, length(r.s) + 1) = substr({ln}, length(r.l) + 1)) OR "
              f"(starts_with({lo}, r.l) AND starts_with({ln}, r.s) "
              f" AND substr({lo}, length(r.l) + 1) = substr({ln}, length(r.s) + 1)))")
    return f"""CASE
  WHEN {old} IS NULL OR {new} IS NULL OR {old} = '' OR {new} = '' THEN 'substantive'
  WHEN {o} = {n} THEN 'encoding'
  WHEN regexp_matches({o}, '{MOJIBAKE}') OR regexp_matches({n}, '{MOJIBAKE}') THEN 'encoding'
  WHEN lower(strip_accents({o})) = lower(strip_accents({n})) AND {lo} <> {ln}
    THEN 'accent_normalization'
  WHEN regexp_replace({o}, '\\.+$', '') = regexp_replace({n}, '\\.+$', '') THEN 'punctuation'
  WHEN {spacing(o)} = {spacing(n)} THEN 'spacing'
  WHEN {abbrev} THEN 'abbreviation'
  WHEN EXISTS (SELECT 1 FROM rename_keys r WHERE r.a = {ko} AND r.b = {kn}) THEN 'rename'
  WHEN EXISTS (SELECT 1 FROM boundary_keys r WHERE r.a = least({ko}, {kn})
                                              AND r.b = greatest({ko}, {kn})) THEN 'boundary'
  ELSE 'substantive' END"""


EVENT_COLUMNS = ("postal_code, change_type, change_subtype, source_type, snapshot_before, "
                 "snapshot_after, old_value, new_value, province_abbr, fsa")


def _location(lat: str, lon: str) -> str:
    return (f"coalesce(CAST({lat} AS VARCHAR), 'nan') || ',' || "
            f"coalesce(CAST({lon} AS VARCHAR), 'nan')")


def events_between(snaps: str, pairs: str) -> str:
    """CTEs ``ev`` of all events of the date ``pairs`` (source_type, b, a) over ``snaps``."""
    return f"""
s AS (SELECT source_type, snapshot_date, postal_code, province_abbr, city_name, csd_code,
             CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
             CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon
      FROM {snaps}),
added AS (
  SELECT n.postal_code, 'added' AS change_type, p.source_type, p.b, p.a,
         CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value, n.province_abbr
  FROM {pairs} p JOIN s n ON n.source_type = p.source_type AND n.snapshot_date = p.a
  WHERE NOT EXISTS (SELECT 1 FROM s o WHERE o.source_type = p.source_type
                    AND o.snapshot_date = p.b AND o.postal_code = n.postal_code)),
removed AS (
  SELECT o.postal_code, 'removed' AS change_type, p.source_type, p.b, p.a,
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), o.province_abbr
  FROM {pairs} p JOIN s o ON o.source_type = p.source_type AND o.snapshot_date = p.b
  WHERE NOT EXISTS (SELECT 1 FROM s n WHERE n.source_type = p.source_type
                    AND n.snapshot_date = p.a AND n.postal_code = o.postal_code)),
common AS (
  SELECT o.postal_code, p.source_type, p.b, p.a, n.province_abbr,
         o.city_name AS oc, n.city_name AS nc, o.csd_code AS od, n.csd_code AS nd,
         o.lat AS olat, o.lon AS olon, n.lat AS nlat, n.lon AS nlon
  FROM {pairs} p
  JOIN s o ON o.source_type = p.source_type AND o.snapshot_date = p.b
  JOIN s n ON n.source_type = p.source_type AND n.snapshot_date = p.a
          AND n.postal_code = o.postal_code),
changed AS (
  SELECT postal_code, 'city_changed' AS change_type, source_type, b, a, oc, nc, province_abbr
  FROM common WHERE lower(coalesce(oc, '')) <> lower(coalesce(nc, ''))
  UNION ALL
  SELECT postal_code, 'csd_changed', source_type, b, a, od, nd, province_abbr
  FROM common WHERE coalesce(od, '') <> coalesce(nd, '')
  UNION ALL
  SELECT postal_code, 'location_shifted', source_type, b, a,
         {_location('olat', 'olon')}, {_location('nlat', 'nlon')}, province_abbr
  FROM common WHERE coalesce(abs(olat - nlat) > 0.009, false)
                 OR coalesce(abs(olon - nlon) > 0.012, false)),
all_events AS (
  SELECT * FROM added UNION ALL SELECT * FROM removed UNION ALL SELECT * FROM changed),
ev AS (
  SELECT postal_code, change_type,
         CASE WHEN change_type = 'city_changed' THEN {subtype('old_value', 'new_value')} END
           AS change_subtype,
         source_type, b AS snapshot_before, a AS snapshot_after, old_value, new_value,
         province_abbr, left(postal_code, 3) AS fsa
  FROM all_events)"""


# Consecutive distinct dates of every source.
PAIRS_CTE = """
dates AS (SELECT DISTINCT source_type, snapshot_date FROM code_snapshots),
pairs AS (
  SELECT source_type, b, a FROM (
    SELECT source_type, snapshot_date AS a,
           lag(snapshot_date) OVER (PARTITION BY source_type ORDER BY snapshot_date) AS b
    FROM dates) WHERE b IS NOT NULL)"""

# Merged snapshots: each real source's latest snapshot on or before every
# date of any real source, each field the first non-null by priority.
MERGED_CTE = """
real_rows AS (SELECT * FROM code_snapshots WHERE source_type <> 'merged'),
real_dates AS (SELECT DISTINCT source_type, snapshot_date FROM real_rows),
merged_dates AS (SELECT DISTINCT snapshot_date AS merged_date FROM real_dates),
aligned AS (
  SELECT m.merged_date, d.source_type, max(d.snapshot_date) AS snapshot_date
  FROM merged_dates m JOIN real_dates d ON d.snapshot_date <= m.merged_date
  GROUP BY m.merged_date, d.source_type),
carried AS (
  SELECT al.merged_date, r.*,
         lpad(CAST(CASE r.source_type WHEN 'geocoder' THEN 0 WHEN 'geonames' THEN 1
                   WHEN 'nar' THEN 2 ELSE 99 END AS VARCHAR), 2, '0') || r.source_type AS prio
  FROM aligned al JOIN real_rows r
    ON r.source_type = al.source_type AND r.snapshot_date = al.snapshot_date),
merged AS (
  SELECT postal_code, merged_date AS snapshot_date, 'merged' AS source_type,
         arg_min(province_abbr, prio) FILTER (WHERE province_abbr IS NOT NULL) AS province_abbr,
         arg_min(city_name, prio) FILTER (WHERE city_name IS NOT NULL) AS city_name,
         arg_min(latitude, prio) FILTER (WHERE latitude IS NOT NULL) AS latitude,
         arg_min(longitude, prio) FILTER (WHERE longitude IS NOT NULL) AS longitude,
         arg_min(csd_code, prio) FILTER (WHERE csd_code IS NOT NULL) AS csd_code,
         arg_min(address_count, prio) FILTER (WHERE address_count IS NOT NULL) AS address_count,
         left(postal_code, 3) AS fsa,
         CAST(CASE WHEN substr(postal_code, 2, 1) = '0' THEN 1 ELSE 0 END AS INTEGER) AS is_rural
  FROM carried GROUP BY postal_code, merged_date)"""

SNAPSHOT_COLUMNS = ("postal_code, snapshot_date, source_type, province_abbr, city_name, "
                    "latitude, longitude, csd_code, address_count, fsa, is_rural")

# ---------------------------------------------------------------- changes

DIFF_ALL_PAIRS = f"""
WITH {PAIRS_CTE}, {RULE_KEYS_CTE}, {events_between('code_snapshots', 'pairs')}
SELECT {EVENT_COLUMNS} FROM ev"""

DIFF_SNAPSHOTS = f"""
WITH nar_dates AS (SELECT DISTINCT snapshot_date FROM code_snapshots WHERE source_type = 'nar'),
ranked AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date DESC) AS r
           FROM nar_dates),
pairs AS (SELECT 'nar' AS source_type,
                 (SELECT snapshot_date FROM ranked WHERE r = 2) AS b,
                 (SELECT snapshot_date FROM ranked WHERE r = 1) AS a
          WHERE (SELECT count(*) FROM ranked) >= 2),
{RULE_KEYS_CTE}, {events_between('code_snapshots', 'pairs')}
SELECT {EVENT_COLUMNS} FROM ev"""

DIFF_TWO_DATES = f"""
WITH pairs AS (SELECT 'nar' AS source_type, min(snapshot_date) AS b, max(snapshot_date) AS a
               FROM code_snapshots WHERE source_type = 'nar'),
{RULE_KEYS_CTE}, {events_between('code_snapshots', 'pairs')}
SELECT {EVENT_COLUMNS} FROM ev
UNION ALL
SELECT {EVENT_COLUMNS} FROM change_log WHERE NOT (source_type = 'nar'
    AND (snapshot_before, snapshot_after) IN (SELECT (b, a) FROM pairs))"""

DIFF_PAIR_COUNTS = f"""
WITH {PAIRS_CTE}, {RULE_KEYS_CTE}, {events_between('code_snapshots', 'pairs')}
SELECT source_type, snapshot_before, snapshot_after, count(*) AS changes,
       strftime(snapshot_before, '%Y-%m-%d') || '->' || strftime(snapshot_after, '%Y-%m-%d')
         AS pair
FROM ev GROUP BY source_type, snapshot_before, snapshot_after"""

MERGE_SNAPSHOTS = f"""
WITH {MERGED_CTE}
SELECT {SNAPSHOT_COLUMNS} FROM merged"""

DIFF_MERGED = f"""
WITH {MERGED_CTE},
merged_pairs AS (
  SELECT 'merged' AS source_type, b, a FROM (
    SELECT merged_date AS a, lag(merged_date) OVER (ORDER BY merged_date) AS b
    FROM merged_dates) WHERE b IS NOT NULL),
{RULE_KEYS_CTE}, {events_between('merged', 'merged_pairs')}
SELECT {EVENT_COLUMNS} FROM ev"""

ASOF_ALIGN_SOURCES = """
WITH real_dates AS (SELECT DISTINCT source_type, snapshot_date FROM code_snapshots
                    WHERE source_type <> 'merged'),
merged_dates AS (SELECT DISTINCT snapshot_date AS merged_date FROM real_dates)
SELECT m.merged_date, d.source_type, max(d.snapshot_date) AS snapshot_date
FROM merged_dates m JOIN real_dates d ON d.snapshot_date <= m.merged_date
GROUP BY m.merged_date, d.source_type"""

CLASSIFY_CITY_CHANGES = f"""
WITH {RULE_KEYS_CTE},
base AS (SELECT DISTINCT postal_code, source_type, snapshot_before, snapshot_after,
                         old_value, new_value
         FROM change_log WHERE change_type = 'city_changed')
SELECT postal_code, source_type, snapshot_before, snapshot_after, old_value, new_value,
       {subtype('old_value', 'new_value')} AS change_subtype
FROM base"""

BACKFILL_SUBTYPES = f"""
WITH {RULE_KEYS_CTE}
SELECT postal_code, change_type,
       CASE WHEN change_type = 'city_changed' THEN {subtype('old_value', 'new_value')}
            ELSE change_subtype END AS change_subtype,
       source_type, snapshot_before, snapshot_after, old_value, new_value, province_abbr, fsa
FROM change_log"""

LIFECYCLE_SUMMARY = """
WITH has_merged AS (SELECT count(*) > 0 AS m FROM code_snapshots WHERE source_type = 'merged'),
scoped AS (SELECT c.* FROM code_snapshots c, has_merged h
           WHERE NOT h.m OR c.source_type = 'merged'),
scoped_events AS (SELECT e.* FROM change_log e, has_merged h
                  WHERE NOT h.m OR e.source_type = 'merged'),
newest AS (SELECT max(snapshot_date) AS g FROM code_snapshots),
span AS (SELECT postal_code, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
         FROM scoped GROUP BY postal_code),
latest AS (
  SELECT * FROM (
    SELECT postal_code, province_abbr, city_name, latitude, longitude,
           row_number() OVER (PARTITION BY postal_code ORDER BY snapshot_date DESC,
             CASE source_type WHEN 'geocoder' THEN 0 WHEN 'geonames' THEN 1
                              WHEN 'nar' THEN 2 ELSE 99 END, source_type DESC) AS rn
    FROM scoped) WHERE rn = 1),
counts AS (SELECT postal_code, count(*) AS n FROM scoped_events GROUP BY postal_code),
srcs AS (SELECT postal_code,
                string_agg(DISTINCT source_type, ',' ORDER BY source_type)
                  FILTER (WHERE source_type <> 'merged') AS sources
         FROM code_snapshots GROUP BY postal_code)
SELECT sp.postal_code, sp.first_seen, sp.last_seen,
       CAST(CASE WHEN sp.last_seen = (SELECT g FROM newest) THEN 1 ELSE 0 END AS INTEGER)
         AS is_active,
       l.province_abbr, l.city_name, l.latitude, l.longitude,
       left(sp.postal_code, 3) AS fsa,
       CAST(CASE WHEN substr(sp.postal_code, 2, 1) = '0' THEN 1 ELSE 0 END AS INTEGER) AS is_rural,
       CAST(coalesce(c.n, 0) AS BIGINT) AS total_changes,
       coalesce(s.sources, 'merged') AS sources
FROM span sp JOIN latest l USING (postal_code)
LEFT JOIN counts c USING (postal_code) LEFT JOIN srcs s USING (postal_code)"""

# ------------------------------------------------------------ filters

FILTER_CHANGES = f"SELECT {EVENT_COLUMNS} FROM change_log WHERE source_type = 'nar'"

FILTER_SUBSTANTIVE = f"""
SELECT {EVENT_COLUMNS} FROM change_log
WHERE source_type = 'nar'
  AND (change_subtype IS NULL OR change_subtype IN ('substantive', 'boundary', 'rename'))"""

# The search text is the first three characters of the smallest code with
# events, spelled with a space and in lower case (see the query).
SEARCH_CODE = f"""
SELECT {EVENT_COLUMNS} FROM change_log
WHERE source_type = 'nar'
  AND postal_code LIKE '%' || (SELECT left(min(postal_code), 3) FROM change_log) || '%'"""

CITY_CHANGE_FEED_ROWS = """
SELECT postal_code AS pc, snapshot_after AS date, province_abbr AS prov, fsa,
       coalesce(old_value, '') AS old, coalesce(new_value, '') AS new,
       coalesce(change_subtype, '') AS sub
FROM change_log WHERE source_type = 'merged' AND change_type = 'city_changed'"""

CITY_CHANGE_FEED = CITY_CHANGE_FEED_ROWS

SEARCH_FEED = f"""
SELECT * FROM ({CITY_CHANGE_FEED_ROWS}) f
WHERE contains(lower(pc), 'fort') OR contains(lower(old), 'fort') OR contains(lower(new), 'fort')
   OR contains(lower(prov), 'fort') OR contains(lower(fsa), 'fort')"""


def _feed(kind: str, null_city: str) -> str:
    return f"""
WITH {MERGED_CTE},
last_city AS (SELECT postal_code, city_name AS city, true AS known FROM merged
              QUALIFY row_number() OVER (PARTITION BY postal_code
                                         ORDER BY snapshot_date DESC) = 1)
SELECT e.postal_code AS pc, e.snapshot_after AS date, e.province_abbr AS prov,
       CASE WHEN l.known IS NULL THEN '' ELSE {null_city} END AS city, e.fsa
FROM change_log e LEFT JOIN last_city l USING (postal_code)
WHERE e.source_type = 'merged' AND e.change_type = '{kind}'"""


ADDED_FEED = _feed("added", "l.city")
REMOVED_FEED = _feed("removed", "coalesce(l.city, '')")

FEED_PROVINCES = """
SELECT DISTINCT province_abbr FROM change_log
WHERE source_type = 'merged' AND change_type = 'city_changed'
  AND province_abbr IS NOT NULL AND province_abbr <> ''"""

ATTACH_PROVINCE_NAME = f"""
SELECT province_abbr, {PROVINCE_NAME.format(x='province_abbr')} AS province_name
FROM (SELECT DISTINCT province_abbr FROM code_snapshots)"""

PAGE_CHANGES = f"""
WITH m AS (SELECT * FROM change_log WHERE source_type = 'nar'),
t AS (SELECT count(*) AS total FROM m)
SELECT {EVENT_COLUMNS}, t.total AS total, CAST(ceil(t.total / 50.0) AS BIGINT) AS pages
FROM (SELECT * FROM m ORDER BY snapshot_after DESC, change_type, postal_code,
      change_subtype NULLS LAST, source_type NULLS LAST, snapshot_before NULLS LAST,
      old_value NULLS LAST, new_value NULLS LAST, province_abbr NULLS LAST, fsa NULLS LAST
      LIMIT 50), t"""

CODE_HISTORY = f"""
SELECT {SNAPSHOT_COLUMNS} FROM code_snapshots
WHERE postal_code = (SELECT upper(replace(min(postal_code), ' ', '')) FROM change_log)"""

FSA_DRILLDOWN = """
SELECT postal_code, province_abbr, city_name, csd_code, latitude, longitude, address_count
FROM code_snapshots
WHERE source_type = 'nar'
  AND snapshot_date = (SELECT max(snapshot_date) FROM code_snapshots WHERE source_type = 'nar')
  AND fsa = (SELECT upper(left(min(postal_code), 3)) FROM change_log)"""

# ---------------------------------------------------------- functions

NORMALIZE_CODE = f"""
SELECT raw, {code('raw')} AS postal_code,
       CAST(CASE WHEN length({code('raw')}) = 6 THEN 1 ELSE 0 END AS INTEGER) AS valid
FROM (SELECT DISTINCT mail_postal_code AS raw FROM address_rows
      WHERE mail_postal_code IS NOT NULL)"""

FORMAT_CODE = """
SELECT postal_code,
       CASE WHEN length(postal_code) = 6
            THEN left(postal_code, 3) || ' ' || substr(postal_code, 4, 3)
            ELSE postal_code END AS display
FROM (SELECT DISTINCT postal_code FROM code_snapshots)"""

TITLE_CASE_CITY = f"""
SELECT raw, {title('raw')} AS city
FROM (SELECT DISTINCT mail_mun_name AS raw FROM address_rows WHERE mail_mun_name IS NOT NULL)"""

STRIP_ACCENTS = """
SELECT city_name, strip_accents(city_name) AS plain
FROM (SELECT DISTINCT city_name FROM code_snapshots WHERE city_name IS NOT NULL)"""

NORMALIZE_NAME = f"""
SELECT city_name, {name_key('city_name')} AS name_key
FROM (SELECT DISTINCT city_name FROM code_snapshots WHERE city_name IS NOT NULL)"""

PERIOD_LABEL = """
SELECT snapshot_before, snapshot_after,
       strftime(snapshot_before, '%Y-%m-%d') || ' to ' || strftime(snapshot_after, '%Y-%m-%d')
         AS period,
       strftime(snapshot_before, '%Y-%m-%d') || '->' || strftime(snapshot_after, '%Y-%m-%d')
         AS pair_label
FROM (SELECT DISTINCT snapshot_before, snapshot_after FROM change_log)"""

SUBTYPE_GROUP = """
SELECT change_subtype,
       CASE WHEN change_subtype IN ('encoding', 'accent_normalization', 'punctuation',
                                    'spacing', 'abbreviation')
            THEN 'technical' ELSE 'real' END AS "group"
FROM (SELECT DISTINCT change_subtype FROM change_log)"""

# ---------------------------------------------------------- ingestion

ADDRESS_ROLLUP_CTE = f"""
lines AS (
  SELECT split_part(file_path, '/', 1) AS release, file_path, line_no,
         {code(missing('mail_postal_code'))} AS postal_code,
         {missing('prov_code')} AS prov_code, {missing('mail_prov_abvn')} AS prov_abvn,
         {missing('mail_mun_name')} AS city, {missing('csd_eng_name')} AS csd
  FROM address_rows),
rollup AS (
  SELECT release, postal_code,
         arg_min(prov_code, {{'f': file_path, 'l': line_no}}) FILTER (WHERE prov_code IS NOT NULL)
           AS prov_code,
         arg_min(prov_abvn, {{'f': file_path, 'l': line_no}}) FILTER (WHERE prov_abvn IS NOT NULL)
           AS prov_abvn,
         arg_min(city, {{'f': file_path, 'l': line_no}}) FILTER (WHERE city IS NOT NULL) AS city,
         arg_min(csd, {{'f': file_path, 'l': line_no}}) FILTER (WHERE csd IS NOT NULL) AS csd,
         count(*) AS address_count
  FROM lines WHERE length(postal_code) = 6
  GROUP BY release, postal_code)"""

_ABVN = f"upper({strip('prov_abvn')})"
RESOLVED_PROVINCE = f"""(CASE WHEN base = 'NT' AND left(postal_code, 3) IN ('X0A', 'X0B', 'X0C')
  THEN 'NU' ELSE base END)"""
PROVINCE_BASE = (f"coalesce(CASE WHEN length({_ABVN}) = 2 THEN {_ABVN} END, "
                 f"{PROVINCE_BY_NUMBER.format(x='prov_code')}, "
                 f"{PROVINCE_BY_LETTER.format(x='postal_code')}, '')")

ROLLUP_ADDRESSES = f"""
WITH {ADDRESS_ROLLUP_CTE}
SELECT release, postal_code, prov_code, prov_abvn, city, csd, address_count FROM rollup"""

RESOLVE_PROVINCE = f"""
WITH {ADDRESS_ROLLUP_CTE},
based AS (SELECT release, postal_code, {PROVINCE_BASE} AS base FROM rollup)
SELECT release, postal_code, {RESOLVED_PROVINCE} AS province_abbr FROM based"""

INGEST_NAR = f"""
WITH {ADDRESS_ROLLUP_CTE},
dates AS (SELECT DISTINCT period, reference_date FROM release_catalog
          WHERE source_type = 'nar' AND reference_date IS NOT NULL),
based AS (SELECT r.*, d.reference_date, {PROVINCE_BASE} AS base
          FROM rollup r JOIN dates d ON d.period = r.release)
SELECT postal_code, reference_date AS snapshot_date, 'nar' AS source_type,
       {RESOLVED_PROVINCE} AS province_abbr, {title('city')} AS city_name,
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude, csd AS csd_code,
       CAST(address_count AS BIGINT) AS address_count, {fsa_of('postal_code')} AS fsa,
       {rural_of('postal_code')} AS is_rural
FROM based"""

# The same snapshots, kept current by the streaming ingest.
WATCH_RELEASES = INGEST_NAR

DOMINANT_CITY = f"""
WITH l AS (SELECT split_part(file_path, '/', 1) AS release, file_path, line_no,
                  {code(missing('mail_postal_code'))} AS postal_code,
                  {title(missing('mail_mun_name'))} AS city FROM address_rows),
c AS (SELECT release, postal_code, city, count(*) AS n, min((file_path, line_no)) AS first
      FROM l WHERE length(postal_code) = 6 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY release, postal_code
                                   ORDER BY city IS NULL, n DESC, first) AS place FROM c)
SELECT release, postal_code, max(city) FILTER (place = 1) AS city_name,
       coalesce(max(n) FILTER (place = 1 AND city IS NOT NULL), 0) AS city_lines,
       count(city) AS cities, CAST(sum(n) AS BIGINT) AS address_count
FROM r GROUP BY release, postal_code"""

CODE_VERSIONS = """
WITH d AS (SELECT source_type, snapshot_date, row_number() OVER w AS i,
                  lead(snapshot_date) OVER w AS following
           FROM (SELECT DISTINCT source_type, snapshot_date FROM code_snapshots)
           WINDOW w AS (PARTITION BY source_type ORDER BY snapshot_date)),
r AS (SELECT s.*, d.i - row_number() OVER (
          PARTITION BY s.source_type, postal_code, province_abbr, city_name, csd_code ORDER BY d.i)
          AS run, d.following
      FROM code_snapshots s JOIN d USING (source_type, snapshot_date))
SELECT source_type, postal_code, province_abbr, city_name, csd_code,
       min(snapshot_date) AS valid_from, arg_max_null(following, snapshot_date) AS valid_to,
       count(*) AS snapshots
FROM r GROUP BY source_type, postal_code, province_abbr, city_name, csd_code, run"""

URBANIZED_CODES = """
WITH s AS (SELECT * FROM code_snapshots WHERE source_type = 'nar'),
d AS (SELECT snapshot_date AS b, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS a
      FROM (SELECT DISTINCT snapshot_date FROM s)),
gone AS (SELECT s.*, d.a FROM s JOIN d ON s.snapshot_date = d.b
         WHERE d.a IS NOT NULL AND substr(postal_code, 2, 1) = '0' AND NOT EXISTS (
             FROM s t WHERE t.postal_code = s.postal_code AND t.snapshot_date = d.a)),
fresh AS (SELECT s.* FROM s JOIN d ON s.snapshot_date = d.a
          WHERE substr(postal_code, 2, 1) <> '0' AND NOT EXISTS (
              FROM s t WHERE t.postal_code = s.postal_code AND t.snapshot_date = d.b))
SELECT g.postal_code, g.snapshot_date AS snapshot_before, g.a AS snapshot_after,
       g.province_abbr, g.city_name, count(f.postal_code) AS new_codes,
       coalesce(array_to_string(list_sort(list_distinct(
           list(left(f.postal_code, 3)) FILTER (f.postal_code IS NOT NULL))), ','), '') AS new_fsas
FROM gone g LEFT JOIN fresh f ON f.snapshot_date = g.a AND f.province_abbr = g.province_abbr
     AND lower(f.city_name) = lower(g.city_name) AND g.province_abbr <> '' AND g.city_name <> ''
GROUP BY ALL"""

STORE_ROW_COUNTS = """
SELECT 'snapshots' AS store, source_type, count(*) AS row_count FROM code_snapshots
GROUP BY source_type
UNION ALL
SELECT 'changes', source_type, count(*) FROM change_log GROUP BY source_type"""

GAZETTEER_LINES_CTE = f"""
glines AS (
  SELECT file_name, line_no, {missing('postcode')} AS postcode,
         {missing('latitude')} AS latitude, {missing('longitude')} AS longitude,
         {missing('city')} AS city, {missing('province')} AS province,
         {missing('extra_field')} AS extra_field
  FROM gazetteer_rows),
gcoded AS (SELECT *, {code('postcode', strip_outer=False)} AS postal_code FROM glines)"""

DEDUPE_KEEP_FIRST = f"""
WITH {GAZETTEER_LINES_CTE}
SELECT file_name, postal_code, min(line_no) AS line_no FROM gcoded
WHERE extra_field IS NULL AND postcode IS NOT NULL
GROUP BY file_name, postal_code"""

FILE_DATE = ("CASE WHEN regexp_matches(file_name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\.csv$') "
             "THEN CAST(try_strptime(left(file_name, 10), '%Y-%m-%d') AS DATE) END")

INGEST_GEOCODER = f"""
WITH {GAZETTEER_LINES_CTE},
kept AS (
  SELECT * FROM gcoded WHERE extra_field IS NULL AND postcode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name, postal_code ORDER BY line_no) = 1),
dated AS (SELECT *, {FILE_DATE} AS snapshot_date FROM kept)
SELECT postal_code, snapshot_date, 'geocoder' AS source_type,
       {territory('postal_code', 'province')} AS province_abbr, {title('city')} AS city_name,
       {coordinate('latitude')} AS latitude, {coordinate('longitude')} AS longitude,
       CAST(NULL AS VARCHAR) AS csd_code, CAST(1 AS BIGINT) AS address_count,
       {fsa_of('postal_code')} AS fsa, {rural_of('postal_code')} AS is_rural
FROM dated WHERE snapshot_date IS NOT NULL"""

INGEST_GEONAMES = f"""
WITH lines AS (
  SELECT line_no, {missing('postal_code')} AS code, {missing('place_name')} AS place_name,
         {missing('admin_code1')} AS admin_code1, {missing('latitude')} AS latitude,
         {missing('longitude')} AS longitude
  FROM geonames_rows),
coded AS (SELECT *, {code('code', strip_outer=False)} AS postal_code FROM lines
          WHERE code IS NOT NULL),
kept AS (SELECT * FROM coded
         QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY line_no) = 1),
d AS (SELECT max(reference_date) AS d FROM release_catalog
      WHERE source_type = 'geonames' AND reference_date IS NOT NULL)
SELECT postal_code, (SELECT d FROM d) AS snapshot_date, 'geonames' AS source_type,
       {territory('postal_code', 'admin_code1')} AS province_abbr,
       {title('place_name')} AS city_name,
       {coordinate('latitude')} AS latitude, {coordinate('longitude')} AS longitude,
       CAST(NULL AS VARCHAR) AS csd_code, CAST(1 AS BIGINT) AS address_count,
       {fsa_of('postal_code')} AS fsa, {rural_of('postal_code')} AS is_rural
FROM kept"""

OVERRIDE_TERRITORY = f"""
WITH {GAZETTEER_LINES_CTE}
SELECT line_no, postal_code, {territory('postal_code', 'province')} AS province_abbr
FROM gcoded WHERE postcode IS NOT NULL"""

SCAN_DATED_FILES = f"""
WITH files AS (SELECT file_name, {FILE_DATE} AS file_date, count(*) AS line_count
               FROM gazetteer_rows GROUP BY file_name)
SELECT file_name, file_date, line_count,
       CAST(CASE WHEN file_date = (SELECT max(file_date) FROM files) THEN 1 ELSE 0 END AS INTEGER)
         AS is_latest
FROM files"""

ADDRESS_REJECTS = f"""
WITH l AS (SELECT split_part(file_path, '/', 1) AS release,
                  {missing('mail_postal_code')} AS raw FROM address_rows),
r AS (SELECT release, CASE WHEN raw IS NULL THEN 'missing'
                           WHEN length({code('raw')}) <> 6 THEN 'length' END AS reason FROM l)
SELECT release, reason, count(*) AS lines FROM r WHERE reason IS NOT NULL
GROUP BY release, reason"""

GAZETTEER_REJECTS = f"""
WITH {GAZETTEER_LINES_CTE},
r AS (SELECT file_name,
             CASE WHEN extra_field IS NOT NULL THEN 'overlong'
                  WHEN postcode IS NULL THEN 'missing_code'
                  WHEN NOT (coalesce(regexp_matches(latitude, '^[+-]?[0-9]+(\\.[0-9]+)?$'), false)
                        AND coalesce(regexp_matches(longitude, '^[+-]?[0-9]+(\\.[0-9]+)?$'), false))
                  THEN 'bad_coordinates' END AS reason
      FROM glines)
SELECT file_name, reason, count(*) AS lines FROM r WHERE reason IS NOT NULL
GROUP BY file_name, reason"""

LOAD_AUDIT = """
SELECT source_type, snapshot_date AS reference_date,
       CAST(sum(address_count) AS BIGINT) AS row_count,
       count(DISTINCT postal_code) AS unique_pc_count
FROM code_snapshots GROUP BY source_type, snapshot_date"""

# ------------------------------------------------------------ rollups

SNAPSHOT_DATES = """
SELECT source_type, snapshot_date,
       CAST(CASE WHEN snapshot_date = max(snapshot_date) OVER (PARTITION BY source_type)
            THEN 1 ELSE 0 END AS INTEGER) AS is_latest
FROM (SELECT DISTINCT source_type, snapshot_date FROM code_snapshots)"""

SNAPSHOT_COUNTS = """
SELECT source_type, snapshot_date, count(*) AS postal_code_count
FROM code_snapshots GROUP BY source_type, snapshot_date"""

SOURCE_OVERVIEW = """
SELECT count(DISTINCT postal_code) AS total_codes,
       count(DISTINCT snapshot_date) AS total_snapshots,
       max(snapshot_date) AS latest_snapshot
FROM code_snapshots WHERE source_type = 'nar'"""

CHANGES_BY_TYPE = """
SELECT change_type, count(*) AS count FROM change_log WHERE source_type = 'nar'
GROUP BY change_type"""

_NAR_LATEST = """(SELECT * FROM code_snapshots WHERE source_type = 'nar' AND snapshot_date =
  (SELECT max(snapshot_date) FROM code_snapshots WHERE source_type = 'nar'))"""

CODES_BY_PROVINCE = f"""
SELECT province_abbr, count(*) AS count FROM {_NAR_LATEST} GROUP BY province_abbr"""

CHANGES_BY_FSA = """
SELECT fsa, min(province_abbr) AS province_abbr, count(*) AS change_count
FROM change_log WHERE source_type = 'nar' GROUP BY fsa"""

CHANGE_TIMELINE = """
SELECT snapshot_before, snapshot_after, change_type, count(*) AS count
FROM change_log WHERE source_type = 'nar'
GROUP BY snapshot_before, snapshot_after, change_type"""

ACTIVE_TIMELINE = """
SELECT snapshot_date, count(*) AS active_count FROM code_snapshots
WHERE source_type = 'nar' GROUP BY snapshot_date"""

PROVINCE_PROFILE = f"""
SELECT province_abbr, {PROVINCE_NAME.format(x='province_abbr')} AS province_name,
       count(*) AS code_count, CAST(sum(is_rural) AS BIGINT) AS rural_count
FROM {_NAR_LATEST} GROUP BY province_abbr"""

HEADLINE_SUMMARY = """
WITH latest AS (SELECT source_type, max(snapshot_date) AS d FROM code_snapshots
                WHERE source_type <> 'merged' GROUP BY source_type),
m AS (SELECT count(*) FILTER (WHERE change_type = 'added') AS added,
             count(*) FILTER (WHERE change_type = 'removed') AS removed,
             count(*) FILTER (WHERE change_type = 'city_changed') AS city_changed
      FROM change_log WHERE source_type = 'merged')
SELECT (SELECT count(DISTINCT postal_code) FROM code_snapshots) AS total_codes,
       (SELECT count(DISTINCT c.postal_code) FROM code_snapshots c
          JOIN latest l ON l.source_type = c.source_type AND l.d = c.snapshot_date)
         AS active_codes,
       (SELECT count(DISTINCT snapshot_date) FROM code_snapshots) AS snapshots,
       m.added, m.removed, m.city_changed,
       m.added + m.removed + m.city_changed AS total_changes
FROM m"""

STORE_TOTALS = """
WITH per_code AS (SELECT postal_code, max(snapshot_date) AS last_seen
                  FROM code_snapshots GROUP BY postal_code)
SELECT count(*) AS total_codes,
       count(*) FILTER (WHERE last_seen = (SELECT max(snapshot_date) FROM code_snapshots))
         AS active_codes,
       (SELECT count(*) FROM change_log) AS total_changes
FROM per_code"""


def _pivot(key: str, extra: str = "") -> str:
    return f"""
SELECT {key},
       count(*) FILTER (WHERE change_type = 'added') AS added,
       count(*) FILTER (WHERE change_type = 'removed') AS removed,
       count(*) FILTER (WHERE change_type = 'city_changed') AS city_changed
FROM change_log
WHERE source_type = 'merged' AND change_type IN ('added', 'removed', 'city_changed') {extra}
GROUP BY 1"""


TIMELINE_PIVOT = _pivot("strftime(snapshot_before, '%Y-%m-%d') || ' to ' || "
                        "strftime(snapshot_after, '%Y-%m-%d') AS period")
PROVINCE_PIVOT = _pivot("province_abbr", "AND province_abbr IS NOT NULL AND province_abbr <> ''")

SUBTYPE_COUNTS = """
SELECT change_subtype, count(*) AS count FROM change_log
WHERE change_type = 'city_changed' GROUP BY change_subtype"""

SCAN_SNAPSHOT = """
SELECT postal_code, province_abbr, city_name, csd_code, latitude, longitude
FROM code_snapshots WHERE source_type = 'nar' AND snapshot_date = DATE '2024-12-01'"""

SCAN_RULES = f"""
WITH {RULE_KEYS_CTE}
SELECT 'rename' AS kind, a, b FROM rename_keys WHERE a IS NOT NULL AND b IS NOT NULL
UNION
SELECT 'boundary', a, b FROM boundary_keys WHERE a IS NOT NULL AND b IS NOT NULL
UNION
SELECT 'abbreviation', s, l FROM abbrev_keys"""

# ------------------------------------------------------------- audits

REAPPEARED_CODES = """
WITH d AS (SELECT source_type, snapshot_date,
                  row_number() OVER (PARTITION BY source_type ORDER BY snapshot_date) AS idx
           FROM (SELECT DISTINCT source_type, snapshot_date FROM code_snapshots)),
r AS (SELECT c.source_type, c.postal_code, c.snapshot_date, d.idx
      FROM code_snapshots c JOIN d USING (source_type, snapshot_date)),
w AS (SELECT *, lag(idx) OVER (PARTITION BY source_type, postal_code ORDER BY idx) AS lidx
      FROM r)
SELECT w.source_type, w.postal_code, g.snapshot_date AS gone_date,
       w.snapshot_date AS back_date, CAST(w.idx - w.lidx - 1 AS BIGINT) AS missed
FROM w JOIN d g ON g.source_type = w.source_type AND g.idx = w.lidx + 1
WHERE w.idx - w.lidx > 1"""

SOURCE_DISAGREEMENT = """
WITH all_dates AS (SELECT DISTINCT source_type, snapshot_date FROM code_snapshots),
merged_dates AS (SELECT DISTINCT snapshot_date AS merged_date FROM all_dates),
aligned AS (SELECT m.merged_date, d.source_type, max(d.snapshot_date) AS snapshot_date
            FROM merged_dates m JOIN all_dates d ON d.snapshot_date <= m.merged_date
            GROUP BY m.merged_date, d.source_type),
carried AS (SELECT a.merged_date, c.source_type, c.postal_code, c.city_name
            FROM aligned a JOIN code_snapshots c
              ON c.source_type = a.source_type AND c.snapshot_date = a.snapshot_date)
SELECT merged_date, postal_code,
       max(city_name) FILTER (WHERE source_type = 'geocoder') AS geocoder_city,
       max(city_name) FILTER (WHERE source_type = 'geonames') AS geonames_city,
       max(city_name) FILTER (WHERE source_type = 'nar') AS nar_city,
       CAST(count(*) AS INTEGER) AS n_sources
FROM carried GROUP BY merged_date, postal_code
HAVING count(*) >= 2
   AND min(lower(coalesce(city_name, ''))) <> max(lower(coalesce(city_name, '')))"""

CARRIED_FORWARD_CODES = """
WITH latest AS (SELECT source_type, max(snapshot_date) AS d FROM code_snapshots
                GROUP BY source_type),
per_code AS (
  SELECT c.postal_code, max(c.snapshot_date) AS last_seen,
         bool_or(c.snapshot_date = (SELECT max(snapshot_date) FROM code_snapshots)) AS on_newest,
         string_agg(DISTINCT CASE WHEN c.snapshot_date = l.d THEN c.source_type END, ','
                    ORDER BY CASE WHEN c.snapshot_date = l.d THEN c.source_type END) AS sources
  FROM code_snapshots c JOIN latest l USING (source_type)
  GROUP BY c.postal_code)
SELECT postal_code, last_seen, sources FROM per_code
WHERE sources IS NOT NULL AND NOT on_newest"""

CITY_CHANGE_PAIRS = f"""
WITH k AS (
  SELECT {name_key('old_value')} AS old_key, {name_key('new_value')} AS new_key,
         postal_code, province_abbr
  FROM change_log
  WHERE source_type = 'merged' AND change_type = 'city_changed'
    AND old_value IS NOT NULL AND old_value <> '' AND new_value IS NOT NULL AND new_value <> '')
SELECT old_key, new_key, count(*) AS events, count(DISTINCT postal_code) AS codes,
       count(DISTINCT CASE WHEN province_abbr <> '' THEN province_abbr END) AS provinces
FROM k WHERE old_key <> new_key GROUP BY old_key, new_key"""

FSA_CHURN = """
SELECT source_type, fsa, snapshot_before, snapshot_after,
       count(*) FILTER (WHERE change_type = 'added') AS added,
       count(*) FILTER (WHERE change_type = 'removed') AS removed,
       count(*) FILTER (WHERE change_type = 'added')
         - count(*) FILTER (WHERE change_type = 'removed') AS net
FROM change_log WHERE change_type IN ('added', 'removed')
GROUP BY source_type, fsa, snapshot_before, snapshot_after"""

DUPLICATE_EVENTS = f"""
SELECT {EVENT_COLUMNS}, count(*) AS copies FROM change_log
GROUP BY ALL HAVING count(*) > 1"""

PROVINCE_MISMATCH = f"""
WITH e AS (SELECT source_type, snapshot_date, postal_code, province_abbr,
                  CASE WHEN left(postal_code, 3) IN ('X0A', 'X0B', 'X0C') THEN 'NU'
                       ELSE {PROVINCE_BY_LETTER.format(x='postal_code')} END AS expected
           FROM code_snapshots)
SELECT * FROM e
WHERE province_abbr IS NULL OR province_abbr = '' OR province_abbr IS DISTINCT FROM expected"""

# ------------------------------------------------------------ exports

_EXPORT = """
SELECT postal_code, change_type, source_type, snapshot_before, snapshot_after, old_value,
       new_value, province_abbr, fsa
FROM change_log WHERE source_type = 'nar'"""

EXPORT_CHANGES_CSV = _EXPORT
EXPORT_CHANGES_JSON = _EXPORT

# ------------------------------------------------------ address lines

VALIDATE_CODES = f"""
WITH raw AS (
  SELECT mail_postal_code AS raw, 'a' AS t FROM address_rows
  UNION ALL SELECT postcode, 'g' FROM gazetteer_rows
  UNION ALL SELECT postal_code, 'n' FROM geonames_rows),
codes AS (SELECT {code(missing('raw'))} AS postal_code, t FROM raw WHERE {missing('raw')} IS NOT NULL)
SELECT postal_code,
       CASE WHEN NOT regexp_full_match(postal_code, '([A-Z][0-9]){{3}}')
              OR regexp_matches(postal_code, '[DFIOQU]|^[WZ]') THEN 'invalid'
            WHEN postal_code = 'H0H0H0' THEN 'fictional'
            WHEN right(postal_code, 3) = '9Z9' THEN 'business_reply'
            WHEN left(postal_code, 3) IN ('M0R', 'T0W') THEN 'returns'
            WHEN left(postal_code, 3) = 'K1A' THEN 'government'
            WHEN right(postal_code, 1) = '0' THEN 'facility' ELSE 'ordinary' END AS kind,
       count(*) FILTER (WHERE t = 'a') AS address_lines,
       count(*) FILTER (WHERE t = 'g') AS geocoder_lines,
       count(*) FILTER (WHERE t = 'n') AS geonames_lines
FROM codes GROUP BY postal_code"""

CODE_CROSSWALK = f"""
WITH releases AS (SELECT DISTINCT period, reference_date AS d FROM release_catalog
                  WHERE source_type = 'nar' AND reference_date IS NOT NULL),
lines AS (SELECT d, {code(missing('mail_postal_code'))} AS c,
                 lower({strip(missing('civic_no'))}) AS x, lower({strip(missing('street_name'))}) AS y,
                 lower({strip(missing('csd_eng_name'))}) AS z
          FROM address_rows JOIN releases ON period = split_part(file_path, '/', 1)),
valid AS (SELECT * FROM lines WHERE length(c) = 6),
pairs AS (SELECT lag(d) OVER (ORDER BY d) AS b, d AS a FROM (SELECT DISTINCT d FROM valid)),
single AS (SELECT d, x, y, z, min(c) AS c FROM valid
           WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
           GROUP BY d, x, y, z HAVING count(DISTINCT c) = 1)
SELECT b AS snapshot_before, a AS snapshot_after, o.c AS old_code, n.c AS new_code,
       count(*) AS addresses,
       CASE WHEN (a, o.c) IN (SELECT (d, c) FROM valid) THEN 0 ELSE 1 END AS old_retired
FROM pairs JOIN single o ON o.d = b JOIN single n ON n.d = a AND (n.x, n.y, n.z) = (o.x, o.y, o.z)
WHERE o.c <> n.c GROUP BY b, a, o.c, n.c"""

GEOCODE_ADDRESSES = f"""
WITH located AS (
  SELECT postal_code, latitude, longitude FROM code_snapshots
  WHERE source_type <> 'merged' AND NOT isnan(latitude) AND NOT isnan(longitude)
  QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY snapshot_date DESC,
    CASE source_type WHEN 'geocoder' THEN 1 WHEN 'geonames' THEN 2 ELSE 3 END) = 1),
areas AS (SELECT left(postal_code, 3) AS fsa, avg(latitude) AS lat, avg(longitude) AS lon
          FROM located GROUP BY fsa),
lines AS (SELECT file_path, line_no, {code(missing('mail_postal_code'))} AS postal_code
          FROM address_rows)
SELECT file_path, line_no, l.postal_code, coalesce(latitude, lat) AS latitude,
       coalesce(longitude, lon) AS longitude,
       CASE WHEN latitude IS NOT NULL THEN 'code' WHEN lat IS NOT NULL THEN 'fsa'
            ELSE 'none' END AS matched_by
FROM lines l LEFT JOIN located p ON l.postal_code = p.postal_code
LEFT JOIN areas ON fsa = left(l.postal_code, 3)"""

_SAME_EVENT = ("postal_code, source_type, snapshot_before, snapshot_after, change_type, "
               "old_value, new_value")

RECONCILE_CHANGES = f"""
SELECT {_SAME_EVENT}, sum(stored)::BIGINT AS stored_rows,
       CASE WHEN max(implied) = 0 THEN 'unexpected' WHEN sum(stored) = 0 THEN 'missing'
            ELSE 'repeated' END AS status
FROM (SELECT {_SAME_EVENT}, 1 AS implied, 0 AS stored FROM ({DIFF_ALL_PAIRS})
      WHERE source_type <> 'merged'
      UNION ALL SELECT {_SAME_EVENT}, 1, 0 FROM ({DIFF_MERGED})
      UNION ALL SELECT {_SAME_EVENT}, 0, 1 FROM change_log)
GROUP BY {_SAME_EVENT} HAVING NOT (max(implied) = 1 AND sum(stored) = 1)"""

WITHDRAW_RELEASE = f"""
WITH dates AS (SELECT DISTINCT snapshot_date AS d FROM code_snapshots WHERE source_type = 'nar'),
pairs AS (SELECT 'nar' AS source_type, max(d) FILTER (WHERE d < DATE '2022-12-01') AS b,
                 min(d) FILTER (WHERE d > DATE '2022-12-01') AS a
          FROM dates HAVING bool_or(d = DATE '2022-12-01')),
{RULE_KEYS_CTE}, {events_between('code_snapshots', 'pairs')}
SELECT {EVENT_COLUMNS} FROM ev
UNION ALL
SELECT {EVENT_COLUMNS} FROM change_log WHERE source_type = 'nar' AND NOT EXISTS (
    SELECT 1 FROM pairs WHERE DATE '2022-12-01' IN (snapshot_before, snapshot_after)
    OR (snapshot_before = b AND snapshot_after = a))"""

# Every query with a fixed result, by name.
BY_QUERY = {
    "diff_snapshots": DIFF_SNAPSHOTS,
    "diff_all_pairs": DIFF_ALL_PAIRS,
    "diff_pair_counts": DIFF_PAIR_COUNTS,
    "asof_align_sources": ASOF_ALIGN_SOURCES,
    "dominant_city": DOMINANT_CITY,
    "code_versions": CODE_VERSIONS,
    "urbanized_codes": URBANIZED_CODES,
    "store_row_counts": STORE_ROW_COUNTS,
    "diff_two_dates": DIFF_TWO_DATES,
    "merge_snapshots": MERGE_SNAPSHOTS,
    "diff_merged": DIFF_MERGED,
    "lifecycle_summary": LIFECYCLE_SUMMARY,
    "classify_city_changes": CLASSIFY_CITY_CHANGES,
    "backfill_subtypes": BACKFILL_SUBTYPES,
    "filter_changes": FILTER_CHANGES,
    "filter_substantive": FILTER_SUBSTANTIVE,
    "search_code": SEARCH_CODE,
    "search_feed": SEARCH_FEED,
    "added_feed": ADDED_FEED,
    "removed_feed": REMOVED_FEED,
    "city_change_feed": CITY_CHANGE_FEED,
    "attach_province_name": ATTACH_PROVINCE_NAME,
    "page_changes": PAGE_CHANGES,
    "code_history": CODE_HISTORY,
    "fsa_drilldown": FSA_DRILLDOWN,
    "normalize_code": NORMALIZE_CODE,
    "format_code": FORMAT_CODE,
    "title_case_city": TITLE_CASE_CITY,
    "strip_accents": STRIP_ACCENTS,
    "normalize_name": NORMALIZE_NAME,
    "period_label": PERIOD_LABEL,
    "subtype_group": SUBTYPE_GROUP,
    "ingest_nar": INGEST_NAR,
    "ingest_geocoder": INGEST_GEOCODER,
    "ingest_geonames": INGEST_GEONAMES,
    "load_audit": LOAD_AUDIT,
    "scan_dated_files": SCAN_DATED_FILES,
    "rollup_addresses": ROLLUP_ADDRESSES,
    "resolve_province": RESOLVE_PROVINCE,
    "override_territory": OVERRIDE_TERRITORY,
    "dedupe_keep_first": DEDUPE_KEEP_FIRST,
    "address_rejects": ADDRESS_REJECTS,
    "gazetteer_rejects": GAZETTEER_REJECTS,
    "snapshot_dates": SNAPSHOT_DATES,
    "snapshot_counts": SNAPSHOT_COUNTS,
    "source_overview": SOURCE_OVERVIEW,
    "changes_by_type": CHANGES_BY_TYPE,
    "codes_by_province": CODES_BY_PROVINCE,
    "changes_by_fsa": CHANGES_BY_FSA,
    "change_timeline": CHANGE_TIMELINE,
    "active_timeline": ACTIVE_TIMELINE,
    "province_profile": PROVINCE_PROFILE,
    "headline_summary": HEADLINE_SUMMARY,
    "timeline_pivot": TIMELINE_PIVOT,
    "province_pivot": PROVINCE_PIVOT,
    "subtype_counts": SUBTYPE_COUNTS,
    "store_totals": STORE_TOTALS,
    "feed_provinces": FEED_PROVINCES,
    "scan_snapshot": SCAN_SNAPSHOT,
    "scan_rules": SCAN_RULES,
    "reappeared_codes": REAPPEARED_CODES,
    "source_disagreement": SOURCE_DISAGREEMENT,
    "carried_forward_codes": CARRIED_FORWARD_CODES,
    "city_change_pairs": CITY_CHANGE_PAIRS,
    "fsa_churn": FSA_CHURN,
    "duplicate_events": DUPLICATE_EVENTS,
    "province_mismatch": PROVINCE_MISMATCH,
    "export_changes_csv": EXPORT_CHANGES_CSV,
    "export_changes_json": EXPORT_CHANGES_JSON,
    "watch_releases": WATCH_RELEASES,
    "reconcile_changes": RECONCILE_CHANGES,
    "withdraw_release": WITHDRAW_RELEASE,
}
