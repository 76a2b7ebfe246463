"""Nearest neighbours by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded random sample; every vector is then filed under the leaf that a
greedy descent reaches. A search keeps the tree's open branches in a priority queue, nearest
centre first, and visits as many leaves as calibration found necessary: on the sample, true
neighbours lie in that many leaves with the wanted recall. It goes on until it has seen enough
vectors for a full result. With more vectors, neighbours move closer and recall rises. Leaves with
many vectors or queries are split into blocks, so that no task holds more than one block of each,
and a block's queries are scored together. Scores are exact cosines of the original vectors in
double precision.

Vectors that are null, zero, or hold null or non-finite components take no part. Equal scores
rank by id. A query finds fewer than ``k`` vectors only where there are no more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SAMPLE_ROWS = 8_000        # vectors that the tree is fitted on
CALIBRATION_QUERIES = 300  # of them, to measure recall
WANTED_RECALL = 0.97
BRANCHES = 8
LEAF_ROWS = 200            # sampled vectors below which a node is not split
BLOCK_ROWS = 5_000         # vectors or queries of a leaf in one task
QUERIES_AT_ONCE = 500      # queries scored by one matrix product


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; the largest component is scaled out first, so that none overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _kmeans(points: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = points[random.choice(len(points), BRANCHES, replace=False)]
    for _ in range(8):
        own = (points @ centres.T).argmax(1)
        sums = np.stack([points[own == k].sum(0) for k in range(BRANCHES)])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres, (points @ centres.T).argmax(1)


class VectorTree:
    """Inner nodes hold their children's centres; a leaf has a number."""

    def __init__(self, points: np.ndarray, seed: int = 1):
        random = np.random.default_rng(seed)
        self.centres: dict[int, np.ndarray] = {}
        self.children: dict[int, range] = {}
        self.nodes = 1
        waiting = [(0, points)]
        while waiting:
            node, own = waiting.pop()
            if len(own) < LEAF_ROWS or len(np.unique(own, axis=0)) <= BRANCHES:
                continue
            self.centres[node], branch = _kmeans(own, random)
            self.children[node] = range(self.nodes, self.nodes + BRANCHES)
            self.nodes += BRANCHES
            waiting += [(child, own[branch == k]) for k, child in enumerate(self.children[node])]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point reaches by the nearest centres."""
        at = np.zeros(len(points), np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, own = waiting.pop()
            if node not in self.children or not len(own):
                at[own] = node
                continue
            branch = (points[own] @ self.centres[node].T).argmax(1)
            waiting += [(c, own[branch == k]) for k, c in enumerate(self.children[node])]
        return at

    def visits(self, point: np.ndarray, leaves: int, rows: int,
               held: dict[int, int]) -> list[int]:
        """Leaves in the order of a best-bin-first search.

        It ends after ``leaves`` leaves with ``rows`` vectors together; ``held`` counts those of
        every leaf.
        """
        queue, found = [(0.0, 0)], []
        while queue and (len(found) < leaves or rows > 0):
            _, node = heapq.heappop(queue)
            if node in self.children:
                for distance, child in zip((-self.centres[node] @ point).tolist(),
                                           self.children[node]):
                    heapq.heappush(queue, (distance, child))
            else:
                found.append(node)
                rows -= held.get(node, 0)
        return found

    def visits_needed(self, points: np.ndarray, k: int) -> int:
        """Leaves to visit so that ``WANTED_RECALL`` of the ``k`` nearest points are seen."""
        leaf, needed = self.leaf_of(points), []
        for i in range(min(CALIBRATION_QUERIES, len(points))):
            near = points @ points[i]
            near[i] = -np.inf
            order = {node: n + 1 for n, node in enumerate(self.visits(points[i], self.nodes, 0, {}))}
            needed += [order[leaf[j]] for j in np.argsort(-near)[:min(k, len(points) - 1)]]
        return int(np.quantile(needed, WANTED_RECALL, method="higher")) if needed else 1


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows of one block, by exact score and then by id."""
    ids, query_ids = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    units = _directions(np.stack(rows["vector"]).astype(np.float64))
    wanted = _directions(np.stack(queries["vector"]).astype(np.float64))
    last, best, scores = min(k + 1, len(ids)), [], []  # one more, as a query may find itself
    for at in range(0, len(wanted), QUERIES_AT_ONCE):
        near = wanted[at:at + QUERIES_AT_ONCE] @ units.T
        least = np.partition(near, -last, axis=1)[:, -last]
        for i, query in enumerate(wanted[at:at + QUERIES_AT_ONCE]):
            # Rounding must not decide between equal vectors: score all near the limit again.
            own = np.flatnonzero(near[i] >= least[i] - 1e-9)
            own = own[ids[own] != query_ids[at + i]]
            score = (units[own] * query).sum(1)
            order = np.lexsort((ids[own], -score))[:k]
            best.append(ids[own][order])
            scores.append(score[order])
    return pd.DataFrame({"query_id": np.repeat(query_ids, [len(own) for own in best]),
                         "vec_id": np.concatenate(best), "score": np.concatenate(scores)})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id, rank, vec_id, score``.

    ``vectors``: ``vec_id`` and ``embedding`` (an array of one length). ``is_query`` marks the
    rows to search for; all rows are candidates.
    """
    whole = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    usable = vectors.filter(whole).select("vec_id", is_query.alias("is_query"),
                                          F.col("embedding").alias("vector"))
    rows = usable.count()
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = usable.select("vector").sample(share, seed=1).limit(2 * SAMPLE_ROWS).toPandas()
    points = (_directions(np.stack(sample["vector"]).astype(np.float64)) if len(sample)
              else np.zeros((0, 1)))
    tree = VectorTree(points)
    visits = tree.visits_needed(np.random.default_rng(2).permutation(points), k)

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf_of(_directions(
                    np.stack(batch["vector"]).astype(np.float64))))

    kind = usable.schema["vector"].dataType.simpleString()
    index = usable.select("vec_id", "vector").mapInPandas(
        filed, f"vec_id long, vector {kind}, leaf long")
    # One number for each leaf, and the tree has a bounded number of leaves.
    held = {row["leaf"]: row["count"] for row in index.groupBy("leaf").count().collect()}

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = _directions(np.stack(batch["vector"]).astype(np.float64))
                leaves = [[leaf for leaf in tree.visits(p, visits, k + 1, held) if leaf in held]
                          for p in points]
                yield batch.assign(leaf=leaves).explode("leaf").dropna(
                    subset=["leaf"]).astype({"leaf": "int64"})

    queries = usable.filter("is_query").select(F.col("vec_id").alias("query_id"), "vector")
    query_blocks = queries.count() // BLOCK_ROWS + 1
    row_blocks = F.element_at(F.create_map(*(F.lit(n) for leaf, count in held.items() for n in (
        leaf, count // BLOCK_ROWS + 1))), F.col("leaf")) if held else F.lit(1)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
    one = lambda key, n: F.pmod(F.xxhash64(key), n)
    index = (index.withColumn("row_block", one("vec_id", row_blocks))
             .withColumn("query_block", every(F.lit(query_blocks))))
    queries = (queries.mapInPandas(searched, f"query_id long, vector {kind}, leaf long")
               .withColumn("query_block", one("query_id", F.lit(query_blocks)))
               .withColumn("row_block", every(row_blocks)))
    block = ["leaf", "row_block", "query_block"]

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return (_nearest(left, right, k) if len(left) and len(right)
                else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}))

    found = (queries.select("query_id", "vector", *block).groupBy(block)
             .cogroup(index.select("vec_id", "vector", *block).groupBy(block))
             .applyInPandas(compared, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
