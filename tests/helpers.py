"""Small builders for test inputs."""

from __future__ import annotations

import datetime

from snaptrack import schemas
from snaptrack.sources.rules import load_rule_set, rule_keys


def d(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def snapshots(spark, rows):
    """Snapshot rows from (source, date, code, province, city, csd, lat, lon[, count])."""
    out = []
    for r in rows:
        src, date, code, prov, city, csd, lat, lon = r[:8]
        count = r[8] if len(r) > 8 else 1
        out.append((code, d(date), src, prov, city, lat, lon, csd, count, code[:3],
                    1 if code[1:2] == "0" else 0))
    return spark.createDataFrame(out, schemas.SNAPSHOTS)


def rules(spark, renames=(), boundaries=(), abbreviations=()):
    ren = spark.createDataFrame([(o, n, None, None) for o, n in renames],
                                "old string, new string, year int, note string")
    bnd = spark.createDataFrame([(list(c), None, None) for c in boundaries],
                                "cities array<string>, province string, note string")
    abb = spark.createDataFrame([(s, lg, None) for s, lg in abbreviations],
                                "short string, long string, note string")
    return load_rule_set(rule_keys(ren, bnd, abb))


def rule_set(spark):
    """The rules the classification examples use."""
    return rules(spark, renames=[("Asbestos", "Val-Des-Sources")],
                 boundaries=[("Victoria", "Langford"), ("Victoria", "Esquimalt"),
                             ("Shawinigan", "Grand-Mere")],
                 abbreviations=[("St ", "Saint "), ("St-", "Saint-"), ("Ste ", "Sainte "),
                                ("Ste-", "Sainte-"), ("Mt ", "Mount "), ("Ft ", "Fort ")])
