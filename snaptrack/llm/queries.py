"""Named corpus jobs over a folder of tables, with production parameters.

Each function takes ``(spark, folder)``, reads whole tables and returns the full result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrack.llm import (byte_bpe, jaccard_join, main_text, packing, pseudonyms, repeated_text,
                           source_divergence, text_search, toxicity, url_trust, vector_tree)
from snaptrack.sources.tables import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret that pseudonyms depend on, from ``spark.snaptrack.pseudonymKey``.

    Where none is set, every call draws a new one and forgets it: equal values are then linked
    within one run only, and nobody can reverse them.
    """
    return (spark.conf.get("spark.snaptrack.pseudonymKey", "") or secrets.token_hex(32)).encode()


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by url rules and the trust between hosts."""
    return url_trust.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms."""
    docs = read_table(spark, folder, "documents")
    text = pseudonyms.pseudonymise(F.col("text"), pseudonym_key(spark))
    return docs.select("doc_id", text.alias("text"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is rejected as toxic."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_severity(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("s"))
            .select("doc_id", "s.severity", (F.col("s.toxic") >= 0.5).alias("toxic")))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return (read_table(spark, folder, "pages")
            .select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_tree.nearest_vectors(read_table(spark, folder, "embeddings"),
                                       F.col("vec_id") % 50 == 0, k=5)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(read_table(spark, folder, "documents"), file.read())


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of what they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = F.col("tokens.token_ids")
    return (read_table(spark, folder, "documents")
            .select("doc_id", byte_bpe.encode_and_decode(F.col("text"), ranks).alias("tokens"))
            .select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("tokens.decoded", 256).alias("decoded_sha256")))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share 85 % of their four-word sequences."""
    return jaccard_join.jaccard_components(read_table(spark, folder, "documents"),
                                           words=4, percent=85)


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = repeated_text.without_spans(F.col("text"), F.col("spans"))
    return (docs.join(repeated_text.repeated_spans(docs), "doc_id", "left")
            .select("doc_id", left.alias("left"))
            .select("doc_id", "left.n_bytes", "left.n_removed", "left.n_spans",
                    F.sha2("left.kept", 256).alias("kept_sha256")))


def find_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like every hundredth one, by BM25."""
    return text_search.similar_documents(read_table(spark, folder, "documents"),
                                         F.col("doc_id") % 100 == 0, k=10)


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))
