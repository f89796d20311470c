"""SimHash fingerprints and exact linking of those that differ in few bits.

The perfect binary Golay code covers every 23-bit word: exactly one of its 4096
code words lies within 3 bits. Two 23-bit parts of a fingerprint give it a pair
of code words, its anchor. A second fingerprint within the threshold is also
near that anchor: within 3 bits plus its own share of the differing bits, part
by part. So each fingerprint is sent to all such anchors, and every close pair
meets at the anchor of either one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.components import components
from gatehouse.llm.texts import slices

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_PART = 23
_RADIUS = 3


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are split at ASCII white space, with A-Z in lower case; a shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())]
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], np.uint64)
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) per row; ``simhash`` is the fingerprint's 64 bits as a signed long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values = np.array([fingerprint(t, shingle_words) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "simhash"])

    return docs.select("doc_id", "text").mapInArrow(rows, T.StructType([docs.schema["doc_id"], T.StructField("simhash", T.LongType())]))


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """(nearest code word's number for each 23-bit word, the 4096 code words)."""
    generator = 0b101011100011
    words = np.zeros(4096, np.int64)
    for bit in range(12):
        words ^= np.where(np.arange(4096) >> bit & 1, generator << bit, 0)
    nearest = np.full(1 << _PART, -1, np.int16)
    errors = [0] + [1 << a for a in range(_PART)] + [1 << a | 1 << b for a in range(_PART) for b in range(a)]
    errors += [1 << a | 1 << b | 1 << c for a in range(_PART) for b in range(a) for c in range(b)]
    for e in errors:
        nearest[words ^ e] = np.arange(4096)
    return nearest, words


def _anchors(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index into values, anchor, own) for all anchors each fingerprint has to visit.

    A part that takes ``t`` of the differing bits visits the code words within radius + t of it.
    """
    nearest, words = _golay()
    parts = [(values >> np.uint64(_PART * p) & np.uint64((1 << _PART) - 1)).astype(np.int64) for p in (0, 1)]
    away = [np.maximum(np.bitwise_count(x[:, None] ^ words[None, :]).astype(np.int16) - _RADIUS, 0) for x in parts]
    near = [np.nonzero(a <= bits) for a in away]
    cost = [a[i] for a, i in zip(away, near)]
    counts = np.bincount(near[1][0], minlength=len(values))
    firsts = np.cumsum(counts) - counts
    repeat = counts[near[0][0]]
    left = np.repeat(np.arange(len(near[0][0])), repeat)
    right = firsts[near[0][0]][left] + np.arange(len(left)) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    fits = cost[0][left] + cost[1][right] <= bits
    left, right = left[fits], right[fits]
    own = cost[0][left] + cost[1][right] == 0
    return near[0][0][left], near[0][1][left] << 12 | near[1][1][right], own


def close_pairs(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of different fingerprints of ``prints`` (simhash) that differ in at most ``bits`` bits."""

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 1000):
                part = values[at : at + 1000]
                index, anchor, own = _anchors(part.view(np.uint64), bits)
                yield pa.RecordBatch.from_pydict({"anchor": pa.array(anchor, pa.int32()), "simhash": part[index], "own": own})

    sent = prints.select("simhash").distinct().mapInArrow(visits, "anchor int, simhash long, own boolean")
    home = sent.where("own").select("anchor", F.col("simhash").alias("a"))
    guests = sent.select("anchor", F.col("simhash").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Both sides grow with the corpus, so neither may be gathered on the driver for a broadcast.
    return home.hint("merge").join(guests, (home["anchor"] == guests["anchor"]) & (F.col("a") != F.col("b")) & (apart <= bits)).select("a", "b")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``bits`` bits are linked; ``component_id`` is the
    smallest doc_id that links reach, null only if all of them are null. Null and empty texts have
    fingerprint 0 and are linked like any others. Equal fingerprints are compared once.
    """
    prints = with_fingerprints(docs, shingle_words).checkpoint()
    members = components(close_pairs(prints, bits))
    smallest = prints.groupBy("simhash").agg(F.min("doc_id").alias("smallest"))
    classed = smallest.hint("merge").join(members, smallest["simhash"] == members["node"], "left").select("simhash", F.coalesce("component", "simhash").alias("component"), "smallest")
    named = classed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = classed.hint("merge").join(named, "component").select("simhash", "component_id").checkpoint()
    return prints.hint("merge").join(found, "simhash").select("doc_id", "simhash", "component_id")
