"""Exact Jaccard join of documents' word n-gram sets, by pivots.

Documents with equal sets are joined first and stand for each other from there on. The others
are joined in a metric space in three steps:

* **Rings around the empty set.** The size of a set is its distance from the empty set. Sizes are
  cut into rings; by the triangle inequality a partner lies at most one ring further in, and only
  sets near the inner edge are copied there.
* **Regions.** In a ring, hash classes cut every set into small parts. Sets within the distance
  limit differ in fewer elements than a set has parts, so they share a whole part: a region holds
  the sets that have one part in common. A set enters just enough regions to meet every partner.
* **Pivots.** Each region measures all its sets against one pivot. Sets in one linked group are
  settled. A region that still holds several groups joins again around more pivots; pairs whose
  distances to the last pivot differ by more than the limit are left out, again by the triangle
  inequality. It ends when every region is one group or all its sets have been pivots.

Before two sets are brought together, their sketches are compared: 512 bits, each telling whether
an odd number of elements fell on it. An element in which the sets differ changes one bit, so sets
whose sketches differ in more bits than the limit allows are too far apart.

Hence a group of copies costs one comparison a copy. Documents sharing a common passage do not
meet unless most of their text is shared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window, WindowSpec

from snaptrack.llm.components import connected_components
from snaptrack.llm.storage import scratch, stored
from snaptrack.llm.text_arrays import STEP, blocks, mixed, word_ids

# Every round takes this many times as many pivots in the regions that are still open.
PIVOT_GROWTH = 8
SKETCH_BITS = 512
SETS_AT_ONCE = 500       # held in memory by a task
PAIRS_AT_ONCE = 250_000  # whose texts are on disk together
REGION_SLICES = 4        # shuffled one after the other: all regions take more room than the texts

Store = Callable[[DataFrame, str], DataFrame]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct ``words``-grams, as 64-bit ids.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer
    words is one n-gram; a text without words, or null, has none.
    """
    for first, last, data, starts in blocks(texts):
        ids, before = word_ids(data, starts)
        grams = np.zeros(max(0, len(ids) - words + 1), np.uint64)
        for k in range(words):
            grams = grams * STEP + ids[k:k + len(grams)]
        grams = mixed(grams)
        for begin, end in zip(before[:-1].tolist(), before[1:].tolist()):
            if end - begin >= words:
                yield np.unique(grams[begin:end - words + 1])
            elif end > begin:
                short = np.array([end - begin], np.uint64)
                for word in range(begin, end):
                    short = short * STEP + ids[word:word + 1]
                yield mixed(short)
            else:
                yield np.empty(0, np.uint64)


def region_keys(own: np.ndarray, similarity: float) -> np.ndarray:
    """The regions that a sorted set enters."""
    size, keys = len(own), []
    # Most elements in which a similar set can differ; one more part than that must be shared.
    differ = int(size * (1 / similarity - 1) + 1e-9)
    if not differ:
        return np.empty(0, np.uint64)
    ring = size.bit_length()
    rings = [ring] if size * similarity >= 1 << ring - 1 else [ring, ring - 1]
    for ring in rings:
        # Few enough classes that parts hold several elements, but always more than ``differ``;
        # in small sets every element is a part.
        classes = int((1 << ring) * 0.75 * (1 / similarity - 1) / similarity ** 2) + 16
        part = (own if ring < 5 else
                ((own >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32))
        begin = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1])
        ends = np.append(begin, size)[:differ + 2]
        sums = np.add.reduceat(mixed(own[:ends[-1]]), ends[:-1][ends[:-1] < ends[-1]])
        keys.append(mixed(sums + np.uint64(ring)))
    return np.concatenate(keys)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
        np.concatenate(arrays).astype(np.uint64).view(np.int64)))


def sliced(arrays: list[np.ndarray]) -> list[pa.Array]:
    """One column of lists for each slice; a region is in the same slice for every set."""
    keys, owner = np.concatenate(arrays), np.repeat(np.arange(len(arrays)), [*map(len, arrays)])
    place, columns = keys % np.uint64(REGION_SLICES), []
    for k in range(REGION_SLICES):
        own = place == k
        ends = np.cumsum(np.append(0, np.bincount(owner[own], minlength=len(arrays))))
        columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                pa.array(keys[own].view(np.int64))))
    return columns


def sketch(own: np.ndarray) -> np.ndarray:
    """For every bit, whether an odd number of the set's elements falls on it, as 64-bit words."""
    odd = np.bincount((own % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def distinct_region(doc_id: Column, region: WindowSpec) -> Column:
    """A number that regions have in common if they hold the same documents.

    If others ever share it, their members just meet in one larger region.
    """
    return F.xxhash64(F.count("*").over(region), F.min(doc_id).over(region),
                      F.max(doc_id).over(region), F.bit_xor(F.xxhash64(doc_id)).over(region))


def _measured(pairs: DataFrame, docs: DataFrame, words: int, store: Store) -> DataFrame:
    """How many ``words``-grams both and either of the texts ``a`` and ``b`` of each pair have.

    Texts are moved instead of their sets, which take more room, and only those of some pairs at
    a time.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SETS_AT_ONCE):
                part = batch.slice(at, SETS_AT_ONCE)
                both, total = [], []
                for own, other in zip(shingle_sets(part["own"], words),
                                      shingle_sets(part["other"], words)):
                    both.append(len(np.intersect1d(own, other, assume_unique=True)))
                    total.append(len(own) + len(other))
                both = np.array(both, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["a"], part["b"], pa.array(both), pa.array(np.array(total) - both)],
                    ["a", "b", "both", "either"])

    parts = max(1, -(-pairs.count() // PAIRS_AT_ONCE))
    part = F.pmod(F.xxhash64("a", "b"), F.lit(parts))
    measured = []
    for k in range(parts):
        # Written first, so that its size is known: only texts that are compared have to move.
        chosen = pairs if parts == 1 else store(pairs.filter(part == k), "pairs")
        measured.append(store(_with_texts(chosen, docs, store).mapInArrow(
            compared, "a long, b long, both long, either long"), "measured"))
    return reduce(DataFrame.union, measured)


def _with_texts(pairs: DataFrame, docs: DataFrame, store: Store) -> DataFrame:
    """Each pair ``a, b`` with its texts ``own`` and ``other``."""
    needed = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "needed")
    texts = docs.join(needed, "doc_id", "left_semi")
    # A pivot's text moves once, however many others are compared with it.
    own = texts.join(pairs.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
    others = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
    return others.join(own.select(F.col("doc_id").alias("a"), F.col("text").alias("own")),
                       "a").select("a", "b", "own", "other")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked if their sets of ``words``-grams have a Jaccard similarity of
    ``percent`` / 100 or more; a component is named after its smallest ``doc_id``. Documents
    without words are linked to nothing.
    """
    with scratch() as store:
        return stored(_components(docs.select("doc_id", "text"), words, percent, store),
                      "similar-documents")


def _described(docs: DataFrame, words: int, similarity: float,
               store: Store) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' sets, the first document of each distinct set, and the regions' members."""
    slices = [f"regions_{k}" for k in range(REGION_SLICES)]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SETS_AT_ONCE):
                part = batch.slice(at, SETS_AT_ONCE)
                sets = list(shingle_sets(part["text"], words))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(own) for own in sets], pa.int64()),
                    pa.array(np.array([mixed(own).sum(dtype=np.uint64) for own in sets],
                                      np.uint64).view(np.int64)),
                    _lists([sketch(own) for own in sets]),
                    *sliced([region_keys(own, similarity) for own in sets])],
                    ["doc_id", "n_shingles", "content", "sketch", *slices])

    region = Window.partitionBy("region")
    with scratch() as brief:
        whole = brief(docs.mapInArrow(
            described, "doc_id long, n_shingles long, content long, sketch array<long>, "
            + ", ".join(f"{name} array<long>" for name in slices)), "sets")
        sets = store(whole.drop(*slices), "sets")
        equal = store(sets.filter("n_shingles > 0").groupBy("n_shingles", "content")
                      .agg(F.min("doc_id").alias("first")), "equal")
        shared = [brief(
            whole.select("doc_id", F.col("n_shingles").alias("size"), name)
            .join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
            .select("doc_id", "size", F.explode(name).alias("region"))
            .withColumn("others", F.count("*").over(region) - 1)
            .withColumn("same", distinct_region(F.col("doc_id"), region))
            .filter("others > 0").drop("region"), "regions") for name in slices]
        # Similar texts share most of their parts: regions with the same members become one.
        members = store(reduce(DataFrame.union, shared)
                        .groupBy("doc_id", "size", F.col("same").alias("region"))
                        .agg(F.sum("others").alias("others")), "regions")
    return sets, equal, members


def _components(docs: DataFrame, words: int, percent: int, store: Store) -> DataFrame:
    similarity = percent / 100
    described_docs, equal, members = _described(docs, words, similarity, store)
    region = Window.partitionBy("region")
    # The text that copies derive from shares the most parts with the others: a good pivot.
    shared = members.groupBy("doc_id").agg(F.sum("others").alias("shared"))
    # Most sets share no region; sketches are fetched only for those that do.
    fetched = shared.join(described_docs.select("doc_id", "sketch"), "doc_id")
    members = (members.drop("others").join(fetched, "doc_id")
               .withColumn("distance", F.lit(None).cast("double"))
               .withColumn("group", F.col("doc_id")))

    links, groups, pivots = None, None, 1
    similar = (F.least("size", "pivot_size") * 100 >= percent * F.greatest("size", "pivot_size"))
    # Similar sets differ in at most (100 - percent) / (100 + percent) of their sizes' sum.
    changed = sum(F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("pivot_sketch")[k]))
                  for k in range(SKETCH_BITS // 64))
    possible = changed * (100 + percent) <= (F.col("size") + F.col("pivot_size")) * (100 - percent)
    within = F.abs(F.col("distance") - F.col("pivot_distance")) <= 1 - similarity + 1e-9
    while True:
        members = store(
            members.withColumn("linked", F.min("group").over(region) == F.max("group").over(region))
            .filter("not linked").drop("linked").withColumn("place", F.row_number().over(
                region.orderBy(F.desc("shared"), "doc_id"))), "regions")
        if members.isEmpty():
            break
        pivot = members.filter(F.col("place") <= pivots).select("region", *(
            F.col(c).alias(f"pivot_{c}")
            for c in ("doc_id", "size", "sketch", "group", "distance", "place")))
        pairs = (members.join(pivot, "region")
                 .filter("place > pivot_place and group != pivot_group")
                 .filter(similar & F.coalesce(within, F.lit(True)) & possible)
                 .select(F.col("pivot_doc_id").alias("a"), F.col("doc_id").alias("b")))
        measured = _measured(store(pairs.distinct(), "pairs"), docs, words, store)
        found = measured.filter(F.col("both") * 100 >= F.col("either") * percent).select("a", "b")
        links = found if links is None else links.union(found)
        groups = connected_components(links, store)
        # These pivots are done with; the others keep their distance to the first.
        members = (members.filter(F.col("place") > pivots)
                   .join(pivot.filter("pivot_place = 1")
                         .select("region", F.col("pivot_doc_id").alias("a")), "region")
                   .join(measured.withColumnRenamed("b", "doc_id"), ["a", "doc_id"], "left")
                   .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                   .select("doc_id", "size", "sketch", "region", "shared",
                           (1 - F.col("both") / F.col("either")).alias("distance"),
                           F.coalesce("component", "doc_id").alias("group")))
        pivots *= PIVOT_GROWTH

    first = (described_docs.select("doc_id", "n_shingles", "content")
             .join(equal, ["n_shingles", "content"], "left")
             .withColumn("first", F.coalesce("first", "doc_id")))
    if groups is None:
        return first.select("doc_id", "n_shingles", F.col("first").alias("component_id"))
    return (first.join(groups.withColumnRenamed("id", "first"), "first", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "first").alias("component_id")))
