"""Find sources whose use of words differs from that of others in the same language.

Documents are judged by their terms: runs of letters A-Z, in lower case, and of characters beyond
ASCII. A language keeps the terms that at least ``MIN_DOCS`` of its documents hold. A source gives
each kept term the share ``p = 1 + floor(10^9 (count + 2) / (all counts + 2 terms))``, and two
distributions differ at a term by ``floor((p - q)^2 / (p + q))``. All of it is exact integer work.

Equal texts of one language are brought together first and read once, with the number of copies in
each source as weights. A term that a source lacks has the same share for all such terms, so the
difference of two sources needs only the terms that both hold, each source's own counts, and the
number of terms.

Null texts, languages and sources count as empty; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrack.llm.storage import stored

MIN_DOCS = 10
BLOCK_ROWS = 200_000     # term counts compared in one task
HELD_COUNTS = 1_500_000  # term counts that a task holds before it passes them on

# Every byte of a term as itself, with A-Z in lower case; all others as blanks.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32
                for c in range(256))
COUNTS = "lang string, source string, term string, docs long, n long"


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms over texts (``lang, text, sources``), each text read once.

    Rows without a source hold the number of documents of a language with the term.
    """
    docs: dict = defaultdict(Counter)
    uses: dict = defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for table, is_docs in ((docs, True), (uses, False)):
            for (lang, source), counts in table.items():
                numbers, none = pa.array(counts.values(), pa.int64()), pa.repeat(0, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(counts)),
                     pa.repeat(pa.scalar(source, pa.string()), len(counts)),
                     pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                     numbers if is_docs else none, none if is_docs else numbers],
                    ["lang", "source", "term", "docs", "n"])
            table.clear()

    for batch in batches:
        for lang, text, sources in zip(*(batch.column(k) for k in ("lang", "text", "sources"))):
            lang, words = lang.as_py(), text.as_py().translate(LETTERS).split()
            once = Counter(words)
            copies = sources.as_py()
            _add(docs[lang, None], once.keys(), None, sum(s["copies"] for s in copies))
            for s in copies:
                _add(uses[lang, s["source"]], words, once, s["copies"])
        if sum(map(len, uses.values())) > HELD_COUNTS:
            yield from passed_on()
    yield from passed_on()


def _add(total: Counter, words, counts: Counter | None, times: int) -> None:
    if times == 1:
        total.update(words)
    else:
        for word, n in (counts or dict.fromkeys(words, 1)).items():
            total[word] += n * times


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each text of a language once: ``lang, text, sources`` (``source, copies``).

    Sources are counted over digests, so only one copy of each text of a task is shuffled.
    """
    read = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    read = read.withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))
    sources = (read.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
               .groupBy("lang", "digest")
               .agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    return (read.groupBy("lang", "digest").agg(F.max("text").alias("text"))
            .join(sources, ["lang", "digest"])
            .select("lang", F.col("text").cast("binary").alias("text"), "sources"))


def kept_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """How often each source uses each kept term: ``lang, source, term, n, total``.

    ``total`` counts the term in the whole language; ``first`` marks one row of each term.
    """
    term = Window.partitionBy("lang", "term")
    return (distinct_texts(docs).mapInArrow(_counts, COUNTS)
            # Tasks have summed their counts, so a common term has few rows for each of them.
            .repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
            .withColumn("docs", F.sum("docs").over(term)).withColumn("total", F.sum("n").over(term))
            .filter((F.col("docs") >= min_docs) & F.col("source").isNotNull())
            .withColumn("first", F.col("source") == F.min("source").over(term))
            .select("lang", "source", "term", "n", "total", "first"))


def _share(n: str, total: str) -> Column:
    """The share of a term used ``n`` times; decimals, as a large corpus exceeds a long."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10, 0)) * ({n} + 2)) "
                  f"div cast({total} + 2 * terms as decimal(20, 0))")


def _difference(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _both_hold(rows: pd.DataFrame) -> pd.DataFrame:
    """For each pair of sources, how far terms of both change what absent terms would give.

    Rows are sorted by term, so the sources of a term meet at distances 1, 2, and so on.
    """
    names, source = np.unique(rows["source"].to_numpy(str), return_inverse=True)
    term = pd.factorize(rows["term"])[0]
    order = np.lexsort((source, term))
    source, term = source[order], term[order]
    p, rest = (rows[c].to_numpy(np.int64)[order] for c in ("p", "rest"))
    sums: Counter = Counter()
    left = np.arange(len(rows))
    for distance in range(1, len(rows)):
        left = left[left + distance < len(rows)]
        left = left[term[left] == term[left + distance]]
        if not len(left):
            break
        right = left + distance
        change = (_differences(p[left], p[right]) - _differences(p[left], rest[right])
                  - _differences(rest[left], p[right]) + _differences(rest[left], rest[right]))
        pairs, own = np.unique(source[left] * len(names) + source[right], return_inverse=True)
        found = np.zeros(len(pairs), np.int64)
        np.add.at(found, own, change)
        for pair, value in zip(pairs.tolist(), found.tolist()):
            sums[pair] += value
    a, b = np.divmod(np.fromiter(sums, np.int64, len(sums)), max(len(names), 1))
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[a], "other": names[b],
                         "value": np.fromiter(sums.values(), np.int64, len(sums))})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = 10) -> DataFrame:
    """How far each source of ``docs`` (``lang, source, text``) is from others, and by which terms.

    Returns ``lang, source, part, item, value, rank``. In part ``pair``, ``item`` is another source
    of the language and ``value`` their difference over all terms. In part ``term`` it is one of the
    ``top_terms`` terms that set the source apart from its language by being more frequent.
    """
    counts = stored(kept_counts(docs, min_docs), "term-counts")
    langs = counts.groupBy("lang").agg(F.count_if("first").alias("terms"),
                                       F.sum("n").alias("lang_total"))
    empty = {"terms": 0, "lang_total": 0, "total": 0}
    groups = (docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
              .distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")),
                               ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(empty)
              .withColumn("rest", F.when(F.col("terms") > 0, _share("0", "total"))))
    groups = stored(groups, "source-totals")
    shares = (counts.withColumnRenamed("total", "in_lang").join(groups, ["lang", "source"])
              .withColumn("p", _share("n", "total")))

    blocks = counts.count() // BLOCK_ROWS + 1
    both = (shares.select("lang", "source", "term", "p", "rest",
                          F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
            .groupBy("lang", "block")
            .applyInPandas(_both_hold, "lang string, source string, other string, value long"))
    others = groups.select("lang", F.col("source").alias("other"), F.col("rest").alias("q"))
    # Terms that a source uses equally often have equal shares.
    alone = (shares.groupBy("lang", "source", "rest", "p").agg(F.count("*").alias("terms"))
             .join(others, "lang").filter("source != other")
             .withColumn("value", F.expr(f"terms * ({_difference('p', 'q')} - "
                                         f"{_difference('rest', 'q')})")))
    absent = (groups.join(others, "lang").filter("source != other")
              .withColumn("value", F.when(F.col("terms") > 0, F.expr(
                  f"terms * ({_difference('rest', 'q')})")).otherwise(F.lit(0))))
    pair = ["lang", "source", "other", "value"]
    mirrored = both.unionByName(alone.select(pair))
    pairs = (absent.select(pair).unionByName(mirrored).unionByName(mirrored.select(
        "lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
        .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))

    q = _share("in_lang", "lang_total")
    terms = (shares.withColumn("q", q).filter("p > q")
             .withColumn("value", F.expr(_difference("p", "q"))))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def part(name: str, rows: DataFrame, item: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), F.col(item).alias("item"),
                           "value").withColumn("rank", F.row_number().over(ranked))

    return part("pair", pairs, "other").unionByName(
        part("term", terms, "term").filter(F.col("rank") <= top_terms))
