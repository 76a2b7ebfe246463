"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Rows are packed into R-trees by sort-tile-recursive order: sorted by label, cut into slabs along
one component, each slab along the next, down to leaves. A box around a node's rows bounds the
inner product of each component with the anchor's, so their sums bound the score of every row in
it. A search opens the node with the highest bound first, and leaves out boxes outside the wanted
scores or strictly below the k-th score found.

Trees hold a bounded number of rows and anchors come in blocks, so a task holds one of each at a
time; the best rows of all trees are then ranked together. Results are exact.

Vectors are compared as whole numbers, ``floor(scale * x)``; they all have one length, and scores
must fit in a long. Rows take no part if their id, label or vector is null, or the vector is empty
or holds a null or non-finite component. Equal scores rank by id. An id that several anchors have
stands for the one with the least label and vector; other rows that repeat an id all count.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrack.llm.storage import stored

TREE_ROWS = 8192
LEAF_ROWS = 512
BRANCHES = 8
TILED = 3            # components that slabs are cut along: those that vary most
ANCHOR_ROWS = 1024   # anchors of a block
EXACT = 2.0 ** 53    # whole numbers up to here are exact in double precision

TREE = "tree long, ids binary, labels binary, vectors binary, leaves binary"


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    if largest * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def tiles(vectors: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """The rows of each leaf, in sort-tile-recursive order."""
    varied = np.argsort(-vectors.std(0), kind="stable")[:TILED].tolist()

    def cut(own: np.ndarray, components: list[int]) -> list[np.ndarray]:
        if len(own) <= LEAF_ROWS or not components:
            return [own]
        slabs = int(np.ceil(np.ceil(len(own) / LEAF_ROWS) ** (1 / len(components))))
        own = own[np.argsort(vectors[own, components[0]], kind="stable")]
        return [leaf for slab in np.array_split(own, slabs) for leaf in cut(slab, components[1:])]

    return [leaf for label in np.unique(labels)
            for leaf in cut(np.flatnonzero(labels == label), varied)]


class BoxTree:
    """Packed rows under levels of boxes, for a block of anchors.

    ``bounds`` holds the least and the highest score of each anchor in each box: leaves first, the
    root last.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                 leaves: np.ndarray, anchors: np.ndarray):
        self.ids, self.labels, self.vectors, self.anchors = ids, labels, vectors, anchors
        self.leaves = [slice(*ends) for ends in zip(leaves, [*leaves[1:], len(ids)])]
        self.scores: dict[int, np.ndarray] = {}
        self.bounds = []
        plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
        low, high = np.minimum.reduceat(vectors, leaves), np.maximum.reduceat(vectors, leaves)
        while True:
            self.bounds.append((_products(plus, low) + _products(minus, high),
                                _products(plus, high) + _products(minus, low)))
            if len(low) == 1:
                break
            starts = np.arange(0, len(low), BRANCHES)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)

    def leaf_scores(self, leaf: int, anchor: int) -> np.ndarray:
        """The scores of a leaf's rows; the first anchor that opens it scores it for all."""
        if leaf not in self.scores:
            self.scores[leaf] = _products(self.anchors, self.vectors[self.leaves[leaf]])
        return self.scores[leaf][anchor]

    def search(self, anchor: int, usable: Callable[[slice], np.ndarray], least: np.ndarray,
               most: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ``k`` best rows for each window of scores, ``least`` to ``most``: ids and scores.

        ``usable(rows)`` tells which rows of a slice may be found.
        """
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in least]
        wanted = least.copy()  # rises to the k-th score found
        top = len(self.bounds) - 1
        queue = [(-self.bounds[top][1][anchor, 0], top, 0)] if len(least) else []
        while queue:
            highest, level, node = heapq.heappop(queue)
            fits = (self.bounds[level][0][anchor, node] <= most) & (-highest >= wanted)
            if not fits.any():
                if -highest < wanted.min():
                    break
                continue
            if level:
                for child in range(node * BRANCHES, min((node + 1) * BRANCHES,
                                                        self.bounds[level - 1][0].shape[1])):
                    heapq.heappush(queue, (-self.bounds[level - 1][1][anchor, child],
                                           level - 1, child))
                continue
            own = self.leaves[node]
            scores = self.leaf_scores(node, anchor)
            near = np.flatnonzero((scores >= wanted.min()) & (scores <= most.max()) & usable(own))
            if not len(near):
                continue
            ids, scores = self.ids[own][near], scores[near]
            for w in np.flatnonzero(fits):
                inside = (scores >= wanted[w]) & (scores <= most[w])
                if inside.any():
                    both = np.concatenate([found[w][0], ids[inside]])
                    values = np.concatenate([found[w][1], scores[inside]])
                    best = np.lexsort((both, -values))[:k]
                    found[w] = both[best], values[best]
                    if len(best) == k:
                        wanted[w] = values[best[-1]]
        return found


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trees of the rows of a task, as one row each."""
    held: list[pd.DataFrame] = []

    def tree() -> pd.DataFrame:
        rows = pd.concat(held)
        held.clear()
        vectors = np.stack(rows["vector"]).astype(np.int64)
        labels = rows["label"].to_numpy(np.int64)
        leaves = tiles(vectors, labels)
        order = np.concatenate(leaves)
        starts = np.cumsum([0, *map(len, leaves[:-1])])
        parts = (rows["vec_id"].to_numpy(np.int64)[order], labels[order], vectors[order], starts)
        return pd.DataFrame([[TaskContext.get().partitionId(), *(p.tobytes() for p in parts)]],
                            columns=["tree", "ids", "labels", "vectors", "leaves"])

    for batch in batches:
        for first in range(0, len(batch), TREE_ROWS):
            held.append(batch[first:first + TREE_ROWS])
            if sum(map(len, held)) >= TREE_ROWS:
                yield tree()
    if held:
        yield tree()


def pack_trees(rows: DataFrame) -> tuple[DataFrame, int]:
    """R-trees over ``vec_id, label, vector``, and how many tree numbers there may be.

    Neighbours by label and first component share a tree. Ids keep equal vectors apart.
    """
    parts = rows.count() // TREE_ROWS + 1
    trees = (rows.select("vec_id", "label", "vector")
             .repartitionByRange(parts, "label", F.col("vector")[0], "vec_id")
             .mapInPandas(_packed, TREE).withColumn("tree", F.col("tree") % parts))
    return stored(trees, "vector-trees"), parts


def _searched(anchors: DataFrame, trees: DataFrame, parts: int, schema: str,
              search: Callable[[BoxTree, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Run ``search`` for each block of anchors on each tree."""
    blocks = anchors.count() // ANCHOR_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = (anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)))
            .withColumn("tree", every(parts)).groupBy("tree", "block"))
    right = trees.withColumn("block", every(blocks)).groupBy("tree", "block")

    def compared(block: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({name.split()[0]: [] for name in schema.split(", ")})]
        anchors = np.stack(block["vector"]) if len(block) else None
        for row in own.itertuples() if len(block) else ():
            ids, labels, vectors, leaves = (np.frombuffer(part, np.int64) for part in row[2:6])
            tree = BoxTree(ids, labels, vectors.reshape(len(ids), -1), leaves, anchors)
            found.append(search(tree, block))
        return pd.concat(found)

    return left.cogroup(right).applyInPandas(compared, schema)


def nearest_of_label(anchors: DataFrame, trees: DataFrame, parts: int, k: int) -> DataFrame:
    """The ``k`` best other rows with each anchor's label: ``anchor_id, positives``."""
    def search(tree: BoxTree, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        least, most = np.array([np.iinfo(np.int64).min]), np.array([np.iinfo(np.int64).max])
        for i, (anchor, label) in enumerate(zip(block["anchor_id"], block["label"])):
            usable = lambda own: (tree.labels[own] == label) & (tree.ids[own] != anchor)
            ids, scores = tree.search(i, usable, least, most, k)[0]
            found.append(pd.DataFrame({"anchor_id": anchor, "vec_id": ids, "score": scores}))
        return pd.concat(found)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    return (_searched(anchors, trees, parts, "anchor_id long, vec_id long, score long", search)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .groupBy("anchor_id").agg(F.array_sort(F.collect_list(
                F.struct("rank", "vec_id", "score"))).alias("positives")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256,
                        positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90) -> DataFrame:
    """Hard negatives of ``vectors`` (``vec_id, embedding, label``) for the rows ``is_anchor`` marks.

    An anchor's positives are the best other rows of its label. For each, the best rows of other
    labels that score ``low`` to ``high`` per cent of it are returned: ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    rows = vectors.filter(finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        is_anchor.alias("is_anchor")).dropna(subset=["vec_id", "label"])
    trees, parts = pack_trees(rows)
    anchors = stored(rows.filter("is_anchor").groupBy(F.col("vec_id").alias("anchor_id"))
                     .agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("anchor_id", "row.*"), "anchors")
    found = nearest_of_label(anchors, trees, parts, positives)
    schema = ("anchor_id long, place long, positive_id long, positive_score long, "
              "negative_id long, negative_score long")

    def search(tree: BoxTree, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for i, (label, own) in enumerate(zip(block["label"], block["positives"])):
            scores = np.array([p["score"] for p in own], np.int64)
            # The whole numbers from low to high per cent, both included.
            results = tree.search(i, lambda rows: tree.labels[rows] != label,
                                  -(-low * scores // 100), high * scores // 100, negatives)
            found += [pd.DataFrame({"anchor_id": block["anchor_id"].iloc[i], "place": p["rank"],
                                    "positive_id": p["vec_id"], "positive_score": p["score"],
                                    "negative_id": ids, "negative_score": values})
                      for p, (ids, values) in zip(own, results) if len(ids)]
        return pd.concat(found) if found else pd.DataFrame(columns=[
            name.split()[0] for name in schema.split(", ")])

    best = (Window.partitionBy("anchor_id", "place")
            .orderBy(F.desc("negative_score"), "negative_id"))
    return (_searched(anchors.join(found, "anchor_id"), trees, parts, schema, search)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
