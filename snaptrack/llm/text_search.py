"""Exact top-k search by BM25, with whole documents as queries.

The corpus is indexed once, in shards of some thousand documents, and the index is stored in the
shared work folder. Every block of queries then visits all shards. A shard answers a query by weak-AND
pruning: it reads the postings of the query's most telling words first, until the words left over
could not lift a document without any of them into the k best. For these left-over words it knows the
largest score in each run of neighbouring documents; it skips every run whose documents stay below the
k-th best score even with these maxima. Words that many of a shard's documents hold would make up most
of the reading; their sums come from one matrix product for many queries instead. Document counts and the mean length come from the whole
corpus, so scores are the same in every shard and the merged result is exact.

Words are runs of anything but ASCII white space, with A-Z in lower case; a word counts once in
a query. Documents and queries without words, or null, find nothing and are not found. Rows without
an id take no part. Rows that share an id search as one query, with the words of all of them, and don't
find each other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from snaptrack.llm.storage import stored
from snaptrack.llm.text_arrays import blocks, word_ids

K1, B = 1.2, 0.75
WORDS_AT_ONCE = 2_000_000   # words of a block of queries, unless one document alone has more
SHARD_DOCS = 5_000
RUN_DOCS = 16               # documents that share a bound
FIRST_POSTINGS = 16_000     # read before the first look at the k-th best score
COMMON_SHARE = 1 / 16       # of a shard's documents that hold a common word
COMMON_WORDS = 500          # at most, so that their scores take 20 MB
QUERIES_AT_ONCE = 64        # in one matrix product

# One row for each shard; every column is a numpy array.
INDEX = {"ids": np.int64, "sizes": np.int32, "words": np.uint64, "begin": np.int32,
         "docs": np.int16, "counts": np.int32}


def _counted(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text number, word and count of every distinct word of each text, by word; words in each text."""
    found = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for _, _, data, starts in blocks(texts):
        words, before = word_ids(data, starts)
        found.append(words)
        sizes.append(np.diff(before))
    words, sizes = np.concatenate(found), np.concatenate(sizes)
    del found  # a shard's words take much room, so each copy goes as soon as possible
    order = np.argsort(words, kind="stable")
    words = words[order]
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    del order
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], words[first], np.diff(np.append(first, len(words))), sizes


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def _spans(begin: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """All places from ``begin[c]`` up to ``begin[c + 1]``, for each chosen ``c`` in turn."""
    size = begin[chosen + 1] - begin[chosen]
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[chosen] - ends + size, size)


def index_documents(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (``doc_id, text``): the postings of each shard by word."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SHARD_DOCS):
                part = batch.slice(at, SHARD_DOCS)
                text, word, count, sizes = _counted(part["text"])
                first = _starts(word)
                arrays = {"ids": part["doc_id"].to_numpy(), "sizes": sizes, "words": word[first],
                          "begin": np.append(first, len(word)), "docs": text, "counts": count}
                yield pa.RecordBatch.from_pydict(
                    {name: pa.array([arrays[name].astype(kind).tobytes()], pa.binary())
                     for name, kind in INDEX.items()})

    known = docs.filter(F.col("doc_id").isNotNull())
    return stored(known.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        indexed, ", ".join(f"{name} binary" for name in INDEX)), "search-index")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {name: np.frombuffer(batch[name][row].as_buffer(), INDEX[name])
                   for name in batch.schema.names}


def score_step(weight: np.ndarray, words: int) -> float:
    """The unit of scores: sums of up to ``words`` multiples of it are exact in any order.

    Equal documents therefore score the same in every shard, and bounds hold without a margin.
    """
    return 2.0 ** (np.ceil(np.log2(weight.max() * (K1 + 1) * words)) - 52)


class Shard:
    """The postings of the wanted words in one shard, ready to be searched."""

    def __init__(self, index: dict[str, np.ndarray], wanted: np.ndarray, weight: np.ndarray,
                 mean: float, step: float):
        place = np.minimum(np.searchsorted(wanted, index["words"]), len(wanted) - 1)
        known = np.flatnonzero(wanted[place] == index["words"])
        self.word = np.full(len(wanted), -1)
        self.word[place[known]] = np.arange(len(known))
        own = _spans(index["begin"].astype(np.int64), known)
        sizes = np.diff(index["begin"])[known]
        word, self.doc = np.repeat(np.arange(len(known)), sizes), index["docs"][own].astype(np.int64)
        count = index["counts"][own]
        score = weight[place[known]][word] * count * (K1 + 1) / (
            count + K1 * (1 - B + B * index["sizes"][self.doc] / mean))
        self.score = np.rint(score / step) * step
        self.docs = len(index["sizes"])
        self.begin = np.append(0, np.cumsum(sizes))
        # Every word's postings fall into runs of documents, each with its largest score.
        runs = self.docs // RUN_DOCS + 1
        first = _starts(word * runs + self.doc // RUN_DOCS)
        self.run, self.run_start = self.doc[first] // RUN_DOCS, np.append(first, len(word))
        self.run_begin = np.searchsorted(first, self.begin)
        self.run_most = np.maximum.reduceat(self.score, first) if len(first) else self.score
        self.most = (np.maximum.reduceat(self.score, self.begin[:-1]) if len(known)
                     else self.score)
        self.postings_read = 0

    @functools.cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's row among the common ones, or -1, and their scores by document."""
        sizes = np.diff(self.begin)
        common = np.flatnonzero(sizes >= max(1, COMMON_SHARE * self.docs))
        common = common[np.argsort(-sizes[common], kind="stable")[:COMMON_WORDS]]
        row, scores = np.full(len(sizes), -1), np.zeros((len(common), self.docs))
        row[common] = np.arange(len(common))
        for own, word in zip(scores, common):
            postings = slice(self.begin[word], self.begin[word + 1])
            own[self.doc[postings]] = self.score[postings]
        return row, scores

    def common_sums(self, queries: list[np.ndarray]) -> np.ndarray:
        """What the common words add to every document's score, one row for each query."""
        rows, scores = self.common
        held = np.zeros((len(queries), len(scores)))
        for own, words in zip(held, queries):
            words = self.word[words]
            common = rows[words[words >= 0]]
            own[common[common >= 0]] = 1.0
        return held @ scores

    def _sums(self, postings: np.ndarray) -> np.ndarray:
        self.postings_read += len(postings)
        return np.bincount(self.doc[postings], self.score[postings], self.docs)

    def search(self, words: np.ndarray, k: int, least: float,
               common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, all of the ``k`` best among them.

        ``words`` are places in the wanted words. ``common`` is their row of ``common_sums``;
        without it, postings are read for common words too.
        """
        words = self.word[words]
        words = words[words >= 0]
        if common is not None:
            words = words[self.common[0][words] < 0]
        telling = words[np.argsort(-self.most[words], kind="stable")]
        # What the words from each place on can add to a score at most.
        left = np.append(np.cumsum(self.most[telling][::-1])[::-1], 0.0)
        ends = np.cumsum(self.begin[telling + 1] - self.begin[telling])
        total = np.zeros(self.docs) if common is None else common.copy()
        read, goal = 0, FIRST_POSTINGS
        while read < len(telling) and left[read] >= least:
            upto = max(read + 1, int(np.searchsorted(ends, goal, "right")))
            total += self._sums(_spans(self.begin, telling[read:upto]))
            read, goal = upto, 2 * int(ends[upto - 1])
            least = self._raised(least, total, k)
        rest = telling[read:]
        if len(rest):
            entries = _spans(self.run_begin, rest)
            bound = np.bincount(self.run[entries], self.run_most[entries],
                                self.docs // RUN_DOCS + 1)
            reach = total + np.repeat(bound, RUN_DOCS)[:self.docs]
            open_runs = np.zeros(len(bound), bool)
            open_runs[np.flatnonzero((total > 0) & (reach >= least)) // RUN_DOCS] = True
            total += self._sums(_spans(self.run_start, entries[open_runs[self.run[entries]]]))
            least = self._raised(least, total, k)
        found = np.flatnonzero((total > 0) & (total >= least))
        return found, total[found]

    def _raised(self, least: float, total: np.ndarray, k: int) -> float:
        above = total[total > least]  # few, once another shard has set the bar
        return np.partition(above, -k)[-k] if self.docs > k and len(above) >= k else least


def _with_common_sums(shard: Shard, queries: dict[int, np.ndarray]
                      ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query with its words and its row of the shard's ``common_sums``."""
    rows = list(queries.items())
    for at in range(0, len(rows), QUERIES_AT_ONCE):
        part = rows[at:at + QUERIES_AT_ONCE]
        for (query, words), common in zip(part, shard.common_sums([words for _, words in part])):
            yield query, words, common


def _search_block(index: DataFrame, queries: dict[int, np.ndarray], k: int) -> DataFrame:
    wanted = np.unique(np.concatenate(list(queries.values())))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, held, words = 0, np.zeros(len(wanted), np.int64), 0
        for shard in _shards(batches):
            place = np.minimum(np.searchsorted(wanted, shard["words"]), len(wanted) - 1)
            known = wanted[place] == shard["words"]
            held[place[known]] += np.diff(shard["begin"])[known]
            docs, words = docs + int((shard["sizes"] > 0).sum()), words + int(shard["sizes"].sum())
        place = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([[-1, -2], place])),
             pa.array(np.concatenate([[docs, words], held[place]]))], ["place", "held"])

    totals = (index.select("sizes", "words", "begin").mapInArrow(counted, "place long, held long")
              .groupBy("place").agg(F.sum("held").alias("held")).toPandas()
              .set_index("place")["held"])
    held = totals.reindex(np.arange(len(wanted)), fill_value=0).to_numpy()
    weight = np.log(1 + (totals[-1] - held + 0.5) / (held + 0.5))
    mean = totals[-2] / max(totals[-1], 1)
    step = score_step(weight, max(map(len, queries.values())))
    places = {q: np.searchsorted(wanted, words).astype(np.int32) for q, words in queries.items()}

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q: (np.empty(0, np.int64), np.empty(0)) for q in places}
        for index in _shards(batches):
            shard = Shard(index, wanted, weight, mean, step)
            for query, words, common in _with_common_sums(shard, places):
                own_ids, own = best[query]
                # More than k, as the query finds its own rows.
                itself = int((index["ids"] == query).sum())
                found, score = shard.search(words, k + itself,
                                            own[k - 1] if len(own) >= k else 0.0, common)
                other = index["ids"][found] != query
                own_ids = np.concatenate([own_ids, index["ids"][found][other]])
                own = np.concatenate([own, score[other]])
                order = np.lexsort((own_ids, -own))[:k]
                best[query] = own_ids[order], own[order]
        sizes = [len(own) for own, _ in best.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(list(best), np.int64), sizes)),
             pa.array(np.concatenate([own for own, _ in best.values()])),
             pa.array(np.concatenate([own for _, own in best.values()]))],
            ["query_id", "doc_id", "score"])

    return index.mapInArrow(searched, "query_id long, doc_id long, score double")


def similar_documents(docs: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best other documents for each query: ``query_id, rank, doc_id, score``.

    ``docs``: ``doc_id, text``. ``is_query`` marks the rows to search for; all rows are searched.
    Equal scores rank by ``doc_id``.
    """
    @F.arrow_udf("array<long>")
    def words_of(texts: pa.Array) -> pa.Array:
        text, word, _, sizes = _counted(texts)
        order = np.argsort(text, kind="stable")
        ends = np.searchsorted(text[order], np.arange(len(sizes) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(word[order].view(np.int64)))

    queries = stored(docs.filter(is_query & F.col("doc_id").isNotNull())
                     .select(F.col("doc_id").cast("long").alias("query_id"),
                             words_of("text").alias("words"))
                     .filter(F.size("words") > 0), "search-queries")
    index = index_documents(docs)
    words = queries.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = -(-words // WORDS_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], "query_id long, doc_id long, score double")
    for part in range(parts):
        block = {}
        for row in queries.filter(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part).toArrow(
                ).to_batches():
            for query, own in zip(row["query_id"].to_pylist(), row["words"]):
                own = own.values.to_numpy().view(np.uint64)
                block[query] = np.union1d(block.get(query, own), own)
        if block:
            found = found.union(_search_block(index, block, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
