"""Pack tokenised documents into training sequences of fixed length.

Documents become token ids, closed by an end id; only those longer than a sequence are cut,
into whole sequences and a rest. Packing fills one sequence at a time with the longest piece
that still fits. It then tries to replace the sequence's smallest piece by two unpacked ones
that fill the gap more tightly. Pieces are dealt at random to shards of bounded size that are
packed independently; each shard leaves about one sequence partly empty.

A null text counts as empty and becomes the end id alone.
"""

from __future__ import annotations

import functools
import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaptrack.llm.storage import stored

# Pieces that one task packs: about ten thousand sequences, a few megabytes.
PIECES_PER_SHARD = 50_000
# Words that a worker remembers before it starts anew (about 250 bytes each).
REMEMBERED_WORDS = 600_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer(dict):
    """The ids (little-endian 32-bit integers) of the words met so far.

    ``description`` is the JSON file of a byte-level tokenizer that drops white space: a
    normalizer, a split pattern and merge rules.
    """

    def __init__(self, description: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(description)
        split = json.loads(description)["pre_tokenizer"]["pretokenizers"][0]
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.merge = tokenizer.model.tokenize
        # The merge rules write a byte as its Latin-1 character if that is visible, and the
        # others as the characters from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.as_text = {b: 256 + k for k, b in enumerate(b for b in range(256)
                                                        if b not in visible)}

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""

    def __missing__(self, word: str) -> bytes:
        plain = word.isascii() and word.isprintable()
        ids = []
        for part in self.split(word.lower() if plain else self.normalize(word)):
            if not plain:
                part = part.encode().decode("latin-1").translate(self.as_text)
            ids += [token.id for token in self.merge(part)]
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


@functools.lru_cache(maxsize=2)
def _tokenizer(description: str) -> WordTokenizer:
    return WordTokenizer(description)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document (``doc_id``, ``text``), as ``PIECES``.

    ``tokenizer`` is the tokenizer's JSON description; it must treat words that white space
    separates on their own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.encode(text.as_py()) + end
                for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    rows.append((doc_id, k, start // 4, len(own) // 4, zlib.crc32(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], pa.int32() if i == 1 else pa.int64())
                 for i in range(5)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def fill_sequences(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions in ``lengths`` (1 to ``capacity``) that share each sequence."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i in np.argsort(-lengths, kind="stable").tolist()[::-1]:
        waiting[lengths[i]].append(i)
    here = np.array([bool(w) for w in waiting])
    sizes, left, sequences = np.arange(capacity + 1), len(lengths), []

    def longest(room: int) -> np.ndarray:
        """For 0 to ``room``, the longest waiting length up to it; 0 if none."""
        return np.maximum.accumulate(np.where(here[:room + 1], sizes[:room + 1], 0))

    def take(length: int) -> int:
        item = waiting[length].pop()
        here[length] = bool(waiting[length])
        return item

    while left:
        gap, own = capacity, []
        while gap and (length := int(longest(gap)[-1])):
            own.append(take(length))
            gap -= length
        smallest = int(lengths[own[-1]])
        if gap and left > len(own) + 1:
            room = gap + smallest
            below = longest(room)
            first = np.flatnonzero(here[:room + 1])
            second = below[room - first]
            # A length with one piece left can't be both.
            lone = np.array([a == b and len(waiting[a]) < 2 for a, b in zip(first, second)], bool)
            second = np.where(lone, below[np.maximum(second - 1, 0)], second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                waiting[smallest].append(own.pop())
                here[smallest] = True
                own += [take(int(first[best])), take(int(second[best]))]
        left -= len(own)
        sequences.append(own)
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """Each piece of ``docs`` with the sequence it belongs to and its place there.

    Adds ``sequence_id`` and ``offset`` to ``PIECES``; offsets run from 0 without gaps. Documents
    without an id are packed too.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id), "pieces", texts=True)
    shards = max(1, -(-pieces.count() // PIECES_PER_SHARD))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "piece"], ignore_index=True)
        sequences = fill_sequences(shard["length"].to_numpy(), capacity)
        order = np.array([i for own in sequences for i in own], np.int64)
        packed = shard.iloc[order].copy()
        packed["sequence_id"] = (packed["shard"].to_numpy() << 32) + np.repeat(
            np.arange(len(sequences)), [len(own) for own in sequences])
        packed["offset"] = (packed.groupby("sequence_id")["length"].cumsum() - packed["length"])
        return packed.drop(columns="shard")

    # Pandas would turn a column of ids with nulls into inexact floats.
    packed = (pieces.withColumn("known", F.col("doc_id").isNotNull())
              .withColumn("doc_id", F.coalesce("doc_id", "ids_crc32"))
              .withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
              .groupBy("shard")
              .applyInPandas(pack, PIECES + ", known boolean, sequence_id long, offset long"))
    return packed.withColumn("doc_id", F.when(F.col("known"), F.col("doc_id"))).drop("known")
