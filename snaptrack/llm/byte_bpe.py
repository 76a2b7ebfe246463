"""Byte-level BPE encoding and decoding with a rank file.

A text is cut by ``PATTERN``; every piece starts as single bytes, and the neighbouring
pair with the lowest rank (the leftmost of equals) is merged until no pair has a rank.
A segment tree over the piece's byte positions holds that pair at its root, so one merge
costs a few point updates of logarithmic depth. Pieces of similar length are merged side
by side in numpy arrays, one tree each, and recurring pieces are encoded once per worker.

Null texts encode to no tokens. Any text, however long or repetitive, round-trips exactly.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that the rank files were made for.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space inside or at the end of a longer run of white space.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
# Chunks that a worker remembers before it starts anew (about 250 bytes each).
REMEMBERED_CHUNKS = 600_000
# Tree nodes merged side by side, few enough to stay in the processor's cache.
NODES_AT_ONCE = 1 << 15
NO_PAIR = np.iinfo(np.int64).max


def _chunks(text: str) -> list[str]:
    """Cut a text where ``PATTERN`` surely cuts it too, mostly into words, which recur.

    A chunk stands for itself after a space; one that begins with a space, for the rest of
    itself alone.
    """
    if INNER_SPACE.search(text):
        return [" " + piece for piece in PATTERN.findall(text)]
    first, *others = text.split(" ")
    return [" " + first, *others] if first else others


class ByteBpe:
    """The merge rules of one rank file, and the chunks encoded so far."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        # All tokens' bytes in a row by id, and where each starts.
        by_id = dict(zip(ranks.values(), ranks))
        tokens = [by_id.get(rank, b"") for rank in range(max(by_id) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(token) for token in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(ranks.values()) + 1
        pairs = {ranks[token[:cut]] * self.width + ranks[token[cut:]]: rank
                 for token, rank in ranks.items() for cut in range(1, len(token))
                 if token[:cut] in ranks and token[cut:] in ranks}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.seen: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's token ids as little-endian 32-bit integers."""
        cut = [_chunks(text) if text else [] for text in texts]
        if len(self.seen) > REMEMBERED_CHUNKS:
            self.seen.clear()
        chunks = list(set().union(*cut).difference(self.seen))
        pieces = [PATTERN.findall(c[1:] if c[:1] == " " else " " + c) for c in chunks]
        found = self._encode_pieces(set().union(*pieces))
        for chunk, parts in zip(chunks, pieces):
            self.seen[chunk] = (found[parts[0]] if len(parts) == 1
                                else b"".join([found[p] for p in parts]))
        return [b"".join(map(self.seen.__getitem__, chunks)) for chunks in cut]

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        by_size: dict[int, list[str]] = {}
        for piece in pieces:
            by_size.setdefault((len(piece.encode()) - 1).bit_length(), []).append(piece)
        found: dict[str, bytes] = {}
        for bits, alike in by_size.items():
            step = max(1, NODES_AT_ONCE >> bits)
            for at in range(0, len(alike), step):
                part = alike[at:at + step]
                found.update(zip(part, self._merge([p.encode() for p in part], 1 << bits)))
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.token_sizes[ids]
        # From a byte's place in the result to its place among all tokens' bytes.
        shift = self.token_starts[ids] - (np.cumsum(sizes) - sizes)
        return self.token_bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()

    def _ranked(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Rank of each pair with its position in the low bits; ``NO_PAIR`` if it never merges."""
        key = np.where((left >= 0) & (right >= 0), left * self.width + right, -1)
        found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == key, self.pair_ranks[found] * size + at, NO_PAIR)

    def _merge(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Merge pieces of at most ``size`` bytes, a power of two, all in step."""
        n, lengths = len(pieces), np.array([len(p) for p in pieces])
        # Column ``size`` stands for the position after the last byte and never merges.
        inside = np.arange(size + 1) < lengths[:, None]
        token = np.full((n, size + 1), -1, np.int64)
        token[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.full((n, 2 * size), NO_PAIR)
        tree[:, size:] = self._ranked(token[:, :-1], token[:, 1:], np.arange(size), size)
        level = size // 2
        while level:
            np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2],
                       out=tree[:, level:2 * level])
            level //= 2
        # The arrays are flat from here on: a row's first entry plus the position.
        after = np.tile(np.minimum(np.arange(1, size + 2), size), n)
        before = np.tile(np.arange(-1, size), n)
        tokens, nodes = token.reshape(-1), tree.reshape(-1)
        live = np.flatnonzero(tree[:, 1] != NO_PAIR) if size > 1 else np.empty(0, np.int64)
        while len(live):
            row, root = live * (size + 1), live * 2 * size
            rank, at = np.divmod(nodes[root + 1], size)
            gone = after[row + at]
            following, previous = after[row + gone], np.maximum(before[row + at], 0)
            tokens[row + at], tokens[row + gone] = rank, -1
            after[row + at], before[row + following] = following, at
            # Three leaves change: the merged token, the one it took in, and the one before.
            nodes[root + size + gone] = NO_PAIR
            left = np.concatenate([at, previous])
            right = np.concatenate([following, after[row + previous]])
            rows, roots = np.concatenate([row, row]), np.concatenate([root, root])
            nodes[roots + size + left] = self._ranked(tokens[rows + left], tokens[rows + right],
                                                      left, size)
            roots = np.concatenate([roots, root])
            node = (size + np.concatenate([left, gone])) >> 1
            while node[0]:
                child = roots + 2 * node
                nodes[roots + node] = np.minimum(nodes[child], nodes[child + 1])
                node >>= 1
            live = live[nodes[root + 1] != NO_PAIR]
        kept = token >= 0
        ids, ends = token[kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.sum(1))
        return [ids[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


@functools.lru_cache(maxsize=4)
def _rules(rank_lines: bytes) -> ByteBpe:
    return ByteBpe(rank_lines)


def _slices(texts: pa.Array, rows: int = 1000):
    for at in range(0, len(texts), rows):
        yield texts.slice(at, rows)


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read on the driver; workers get them with the function."""
    with open(path, "rb") as file:
        return file.read()


def _encoded(rules: ByteBpe, texts: pa.Array) -> pa.ListArray:
    found = []
    for part in _slices(texts):
        found += rules.encode(part.to_pylist())
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(found), np.int32)))


def _decoded(rules: ByteBpe, tokens: pa.ListArray) -> pa.Array:
    return pa.array([rules.decode(row.values.to_numpy()) if row.is_valid else None
                     for row in tokens], pa.binary())


def encode_text(text: Column, rank_lines: bytes) -> Column:
    """Token ids (``array<int>``) of a text column."""
    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _encoded(_rules(rank_lines), texts)

    return token_ids(text)


def decode_tokens(ids: Column, rank_lines: bytes) -> Column:
    """The bytes (``binary``) that a column of token ids stands for; null ids give null."""
    @F.arrow_udf("binary")
    def decoded(tokens: pa.Array) -> pa.Array:
        return _decoded(_rules(rank_lines), tokens)

    return decoded(ids)


def encode_and_decode(text: Column, rank_lines: bytes) -> Column:
    """A struct of a text's ``token_ids`` and of the bytes that these ``decoded`` to."""
    @F.arrow_udf("token_ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(_rules(rank_lines), texts)
        return pa.StructArray.from_arrays([ids, _decoded(_rules(rank_lines), ids)],
                                          ["token_ids", "decoded"])

    # The optimizer may repeat a deterministic call for each use of its fields.
    return both.asNondeterministic()(text)
