"""Find and remove passages that occur more than once in a corpus, to the byte.

A suffix array would sort every position of the corpus. Only one question matters here: which
strings of ``length`` bytes start at two places. So positions are refined into buckets instead,
and only as far as needed:

1. A position's bucket at depth 1 is its byte. The bucket at twice the depth follows from the
   bucket identifiers at the position and at a later offset; deeper refinements reuse the
   shallower ones. Identifiers depend on content alone, so tasks agree on them.
2. Neighbouring positions whose strings share their smallest 32-byte bucket form a run. Equal
   strings always fall into runs with the same bucket, so only runs are shuffled, one for about
   eighty bytes. A run whose whole content recurs is settled without its text.
3. Where runs of one bucket differ, at the edges of repeated passages, one of each content sends
   its text, and all its positions are refined to the full depth.

Texts are read as UTF-8 bytes; null counts as empty. A passage never spans two documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from snaptrack.llm.storage import stored
from snaptrack.llm.text_arrays import BYTE_VALUES, blocks, flat_bytes, mixed

GRAM = 32                    # depth of the buckets that name a run
PLACE = np.uint64((1 << 24) - 1)
COMPARED_BYTES = 500_000     # text refined at once where runs differ

RUNS = "bucket long, content long, doc_id long, start int, positions int"


def _factor(depth: int) -> np.uint64:
    return np.uint64(pow(0xD1342543DE82EF95, depth, 2 ** 64))


def refined(data: np.ndarray, *depths: int) -> list[np.ndarray]:
    """Bucket identifiers of every position at each of the ascending ``depths``.

    Positions closer to the end than the depth have arbitrary identifiers.
    """
    powers, depth = {1: BYTE_VALUES[data]}, 1

    def joined(near: np.ndarray, offset: int, far: np.ndarray, far_depth: int) -> np.ndarray:
        new = near * _factor(far_depth)
        new[:len(new) - offset] += far[offset:]
        return new

    while 2 * depth <= depths[-1]:
        powers[2 * depth] = joined(powers[depth], min(depth, len(data)), powers[depth], depth)
        depth *= 2
    found = []
    for wanted in depths:
        parts = [d for d in sorted(powers, reverse=True) if wanted & d]
        own, covered = powers[parts[0]], parts[0]
        for part in parts[1:]:
            own = joined(own, min(covered, len(data)), powers[part], part)
            covered += part
        found.append(own)
    return found


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours from a position on."""
    own, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        own, covered = np.minimum(own[:-step], own[step:]), covered + step
    return own


def runs_of(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of positions in the texts: bucket, content, text number, start and positions."""
    if len(data) < length:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    gram, whole = refined(data, GRAM, length)
    gram = mixed(gram[:len(data) - GRAM + 1])
    # The low bits hold the place, so that the first of equal buckets counts.
    place = np.arange(len(gram), dtype=np.uint64) & PLACE
    smallest = _smallest(gram & ~PLACE | place, length - GRAM + 1)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:len(smallest)]
    at = np.flatnonzero(np.arange(len(smallest)) + length <= starts[1:][text])
    if not len(at):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    new = np.ones(len(at), bool)
    new[1:] = (smallest[at[1:]] != smallest[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    # At most ``length`` positions a run: its first and last string then cover all of it.
    first = np.flatnonzero(new)
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    first = np.flatnonzero(place % length == 0)
    positions = np.diff(np.append(first, len(at)))
    begin, end = at[first], at[first] + positions - 1
    content = mixed(mixed(whole[begin]) + whole[end] + positions.astype(np.uint64))
    bucket = gram[begin + ((smallest[begin] - begin.astype(np.uint64)) & PLACE).astype(np.int64)]
    return bucket, content, text[begin], begin - starts[text[begin]], positions


def _repeated_positions(part: pd.DataFrame, length: int) -> pd.DataFrame:
    """Positions of the runs in ``part`` (whole buckets) whose string occurs there twice."""
    sizes = part["positions"].to_numpy()
    data = np.frombuffer(b"".join(part["text"]), np.uint8)
    before = np.concatenate([[0], np.cumsum(sizes + length - 1)])[:-1]
    row = np.repeat(np.arange(len(part)), sizes)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    (whole,) = refined(data, length)
    own = whole[before[row] + offset]
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    begin = np.flatnonzero(twice & ~(np.append(False, twice[:-1]) & (offset > 0)))
    end = np.flatnonzero(twice & ~(np.append(twice[1:], False) & (np.append(offset[1:], 0) > 0)))
    return pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[row[begin]],
                         "start": (part["start"].to_numpy()[row[begin]] + offset[begin]),
                         "positions": end - begin + 1}).astype({"start": "int32",
                                                               "positions": "int32"})


def _whole_buckets(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``rows``, sorted by bucket, in parts of about ``COMPARED_BYTES`` that split no bucket."""
    bucket, sizes = rows["bucket"].to_numpy(), rows["text"].map(len).to_numpy()
    new = np.append(True, bucket[1:] != bucket[:-1])
    part = ((np.cumsum(sizes) - sizes) // COMPARED_BYTES)[new][np.cumsum(new) - 1]
    for _, own in rows.groupby(part):
        yield own


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Where repeated strings start: ``doc_id, spans`` of ``docs`` (``doc_id, text``).

    ``spans`` is an array of ``start`` and ``positions``: a string of ``length`` bytes at each of
    these positions occurs elsewhere too, in the same document or another.
    """
    docs = docs.select("doc_id", "text")

    def found_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, _, data, starts in blocks(batch["text"]):
                bucket, content, text, start, positions = runs_of(data, starts, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(ids[first + text]), pa.array(start.astype(np.int32)),
                     pa.array(positions.astype(np.int32))],
                    ["bucket", "content", "doc_id", "start", "positions"])

    own = F.struct("doc_id", "start")
    same = Window.partitionBy("bucket", "content")
    runs = stored(
        docs.mapInArrow(found_runs, RUNS)
        .withColumn("all", F.count("*").over(Window.partitionBy("bucket")))
        .filter("all > 1")
        .withColumn("same", F.count("*").over(same)).withColumn("one", F.min(own).over(same) == own)
        .withColumn("compare", F.expr("one and all > same"))
        .filter("same > 1 or compare")
        .select("bucket", "doc_id", "start", "positions", "compare",
                (F.col("same") > 1).alias("repeated")), "runs")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_bytes(batch["text"])
            rows = [(run["bucket"], doc_id, run["start"], run["positions"],
                     data[at + run["start"]:at + run["start"] + run["positions"] + length - 1]
                     .tobytes())
                    for doc_id, at, own in zip(batch["doc_id"].to_pylist(), starts.tolist(),
                                               batch["runs"].to_pylist()) for run in own]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("bucket", "doc_id", "start", "positions", "text"), r)) for r in rows],
                pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()),
                           ("positions", pa.int32()), ("text", pa.binary())]))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += int(batch["text"].map(len).sum())
            if size > COMPARED_BYTES:  # the last bucket may go on in the next batch
                rows = pd.concat(waiting)
                whole = rows["bucket"] != rows["bucket"].iloc[-1]
                if whole.any():
                    for part in _whole_buckets(rows[whole]):
                        yield _repeated_positions(part, length)
                waiting = [rows[~whole]]
                size = int(waiting[0]["text"].map(len).sum())
        if size:
            for part in _whole_buckets(pd.concat(waiting)):
                yield _repeated_positions(part, length)

    open_runs = (runs.filter("compare").groupBy("doc_id")
                 .agg(F.collect_list(F.struct("bucket", "start", "positions")).alias("runs")))
    edges = (docs.join(open_runs, "doc_id").mapInArrow(
                texts, "bucket long, doc_id long, start int, positions int, text binary")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInPandas(compared, "doc_id long, start int, positions int"))
    return (runs.filter("repeated").select("doc_id", "start", "positions").union(edges)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "positions")).alias("spans")))


def _cut(texts: pa.Array, spans: pa.Array, length: int) -> Iterator[tuple[bytes, int, int]]:
    """What is left of each text, its length before, and how many stretches are removed."""
    data, starts = flat_bytes(texts)
    for i, own in enumerate(spans):
        whole, kept, at, removed = data[starts[i]:starts[i + 1]].tobytes(), [], 0, 0
        end = -1
        for span in sorted(own.as_py() or [], key=lambda s: s["start"]):
            if span["start"] > end:
                kept.append(whole[at:span["start"]])
                removed += 1
            end = max(end, span["start"] + span["positions"] - 1 + length)
            at = end
        yield b"".join([*kept, whole[at:]]), len(whole), removed


def without_spans(text: Column, spans: Column, length: int = 200) -> Column:
    """What is left of a text: ``struct<kept: binary, n_bytes, n_removed, n_spans: long>``.

    ``spans`` as ``repeated_spans`` gives them, or null; ``n_spans`` counts the removed stretches.
    """
    @F.arrow_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [(kept, size, size - len(kept), removed)
                for kept, size, removed in _cut(texts, spans, length)]
        kept, *counts = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
            ["kept", "n_bytes", "n_removed", "n_spans"])

    return cut(text, spans)


def text_without_spans(text: Column, spans: Column, length: int = 200) -> Column:
    """What is left of a text as a string, without characters that a cut has split.

    One function does both: Spark gives every Python function that reads another one's fields
    workers of its own, and these keep their memory for later jobs.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((kept.decode(errors="ignore") for kept, _, _ in _cut(texts, spans, length)),
                        pa.string())

    return cut(text, spans)
