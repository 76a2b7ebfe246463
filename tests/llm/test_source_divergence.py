"""Divergence of sources against plain arithmetic over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from snaptrack.llm import source_divergence

SCHEMA = "lang string, source string, text string, item string"


def documents() -> list[tuple]:
    rng = random.Random(3)
    words = ["Alpha", "beta", "été", "ÉTÉ", "x", "naïve", "日本", "don't", "a1b", "\x7fq", "Z-z", "omega"]
    rows = []
    for lang, sources in (("en", ["a", "b", "c", "é"]), ("fr", ["a", None]), (None, ["", "q"])):
        for _ in range(60):
            text = " ".join(rng.choices(words, weights=range(1, 13), k=rng.randrange(0, 12)))
            rows.append((lang, rng.choice(sources), text))
    rows += [("en", "b", "beta beta copy")] * 25 + [("en", "c", "beta beta copy")] * 3
    rows += [("en", "none", None), ("de", "a", "too rare"), ("de", "b", None)]
    return rows


def brute_force(rows: list[tuple], min_docs: int, top: int) -> Counter:
    docs, uses = defaultdict(Counter), defaultdict(Counter)
    lower = {c: c + 32 for c in range(65, 91)}
    rows = [tuple(v or "" for v in row) for row in rows]
    for lang, source, text in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))
        docs[lang].update(set(terms))
        uses[lang, source].update(terms)
        uses[lang, None].update(terms)
    differ = lambda p, q: (p - q) ** 2 // (p + q)
    found = Counter()
    for lang in {row[0] for row in rows}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        share = {}
        for source in [None, *{row[1] for row in rows if row[0] == lang}]:
            total = sum(uses[lang, source][t] for t in kept)
            share[source] = {t: 1 + 10 ** 9 * (uses[lang, source][t] + 2)
                             // (total + 2 * len(kept)) for t in kept}
        whole = share.pop(None)
        for source, p in share.items():
            pairs = [(-sum(differ(p[t], q[t]) for t in kept), other.encode())
                     for other, q in share.items() if other != source]
            terms = [(-differ(p[t], whole[t]), t.encode()) for t in kept
                     if uses[lang, source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found.update((lang, source, part, item.decode(), -value, rank)
                             for rank, (value, item) in enumerate(items, 1))
    return found


@pytest.mark.parametrize("held,block_rows", [(10 ** 6, 10 ** 6), (5, 7)])
def test_matches_brute_force(spark, monkeypatch, held, block_rows):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", block_rows)
    rows = documents()
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    found = Counter(map(tuple, source_divergence.source_divergence(docs, 10, 3).collect()))
    assert found == brute_force(rows, 10, 3)


def test_counts_passed_on_early_add_up():
    import pyarrow as pa
    texts = [("en", b"Aa aa b", [{"source": "s", "copies": 2}, {"source": "t", "copies": 1}]),
             ("en", b"b c", [{"source": "s", "copies": 1}])]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("lang", "text", "sources"), t))])
               for t in texts]
    sums = []
    for held in (0, 100):
        source_divergence.HELD_COUNTS, before = held, source_divergence.HELD_COUNTS
        total = Counter()
        for batch in source_divergence._counts(iter(batches)):
            for row in batch.to_pylist():
                total[row["source"], row["term"]] += row["docs"] + row["n"]
        source_divergence.HELD_COUNTS = before
        sums.append(total)
    assert sums[0] == sums[1] and sums[0][None, "b"] == 4 and sums[0]["s", "aa"] == 4


def test_empty_table(spark):
    assert not source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect()
