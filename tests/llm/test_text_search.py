"""Search against all documents: pruning, ties, repeated and missing ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from snaptrack.llm import text_search


def test_pruning_skips_postings_and_loses_no_document():
    random = np.random.default_rng(3)
    docs, words = 4_000, 400
    # A few hundred words that are common to different degrees; rare ones lie close together.
    held = random.random((docs, words)) < np.geomspace(0.002, 0.9, words)
    held[1_000:1_030, :40] = True
    word, doc = np.nonzero(held.T)
    index = {"sizes": held.sum(1), "words": np.arange(words, dtype=np.uint64),
             "begin": np.append(0, np.cumsum(held.sum(0))), "docs": doc,
             "counts": random.integers(1, 4, len(doc))}
    weight = np.log(1 + (docs - held.sum(0) + 0.5) / (held.sum(0) + 0.5))
    step = text_search.score_step(weight, words)
    shard = text_search.Shard(index, index["words"], weight, held.sum() / docs, step)
    best_of_all = np.zeros(docs)
    np.add.at(best_of_all, shard.doc, shard.score)
    found, score = shard.search(np.arange(words), 10, 0.0)
    best = np.sort(best_of_all)[-10:]
    assert set(found) == set(np.flatnonzero(best_of_all >= best[0]))
    assert (score == best_of_all[found]).all()
    assert shard.postings_read < 0.5 * len(doc)


def test_common_words_are_summed_for_many_queries_at_once():
    random = np.random.default_rng(4)
    docs, words = 3_000, 700
    held = random.random((docs, words)) < np.geomspace(0.001, 0.9, words)
    word, doc = np.nonzero(held.T)
    index = {"sizes": held.sum(1), "words": np.arange(words, dtype=np.uint64),
             "begin": np.append(0, np.cumsum(held.sum(0))), "docs": doc,
             "counts": random.integers(1, 4, len(doc))}
    weight = np.log(1 + (docs - held.sum(0) + 0.5) / (held.sum(0) + 0.5))
    step = text_search.score_step(weight, words)
    shard = text_search.Shard(index, index["words"], weight, held.sum() / docs, step)
    scores = np.zeros((docs, words))
    scores[shard.doc, np.repeat(np.arange(words), held.sum(0))] = shard.score
    queries = {q: np.flatnonzero(held[q]) for q in range(150)}
    for query, own, common in text_search._with_common_sums(shard, queries):
        total = scores[:, own].sum(1)
        best = np.sort(total)[-10:]
        found, score = shard.search(own, 10, 0.0, common)
        assert set(found) == set(np.flatnonzero(total >= best[0]))
        assert (score == total[found]).all()
    postings = sum(int(held[:, own].sum()) for own in queries.values())
    assert shard.postings_read < 0.2 * postings


def test_ties_repeated_and_missing_ids(spark):
    # Equal texts tie; id 4 stands for two rows; one row has no id; some have no words.
    rows = [(9, "red fox runs"), (3, "red fox runs"), (5, "Red FOX runs"), (4, "fox"), (4, "owl"),
            (None, "red fox runs"), (6, "owl night"), (7, None), (8, " \t")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows],
                                 "doc_id long, text string, query_id string").repartition(5)
    found = {}
    for row in text_search.similar_documents(docs, F.lit(True), 4).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.doc_id)
    assert found[9] == [3, 5, 4] and found[3] == [5, 9, 4]
    assert sorted(found[4]) == [3, 5, 6, 9]
    assert found[6] == [4]
    assert set(found) == {3, 4, 5, 6, 9}


def test_a_very_long_text_and_more_words_than_a_block_holds(spark, monkeypatch):
    monkeypatch.setattr(text_search, "WORDS_AT_ONCE", 100_000)
    long = " ".join(f"w{i}" for i in range(200_000))
    docs = spark.createDataFrame([(1, long), (2, "w7 w199999"), (3, "w199999 other"), (4, "none")],
                                 "doc_id long, text string")
    rows = text_search.similar_documents(docs, F.lit(True), 2).collect()
    assert {(r.query_id, r["rank"], r.doc_id) for r in rows} == {
        (1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 2, 1), (3, 1, 2), (3, 2, 1)}
