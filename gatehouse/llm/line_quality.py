"""Document quality from a linear-chain random field over lines.

Every line is labelled good or bad from its own shape and its neighbours'; the
document's score is the mean probability of "good" over its lines, weighted by
their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm import chain_crf
from gatehouse.llm.texts import byte_table, flat_bytes, segment_sums, slices

#: Labelled documents that the model is fitted on, those with the smallest hash of their id.
FIT_DOCUMENTS = 3000
#: From this score on, a document counts as good.
THRESHOLD = 0.3

_CLASSES = [
    byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    byte_table("0123456789"),
    byte_table(" \t\r\f\v"),
    byte_table(".,;:?'\"()-"),
    byte_table("!"),
    byte_table("#$%&*|~^<>=+@/\\{}[]_`"),
    np.repeat([0, 1], 128).astype(np.uint8),
]
_SPACE = byte_table(" \t\r\n\f\v").astype(bool)
#: A number for each byte value; a word's sum of them stands for the word.
_BYTE_VALUES = (np.arange(256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(34)).astype(np.int64) * ~_SPACE


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of every line, bytes of every line, index of each text's first line).

    An empty text has no line; its entry equals that of the next text.
    """
    begins = offsets[:-1][np.diff(offsets) > 0]
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.union1d(begins, breaks[breaks < len(data)]).astype(np.int64)
    first_line = np.searchsorted(starts, offsets[:-1])
    if not len(starts):
        return np.zeros((0, 19)), np.zeros(0), first_line
    lengths = np.diff(np.append(starts, len(data)))
    shares = np.stack([segment_sums(t[data], starts) for t in _CLASSES], 1) / lengths[:, None]

    space = _SPACE[data]
    edge = np.append(True, space[:-1])
    edge[starts] = True
    words = np.flatnonzero(edge & ~space)
    line_of = np.searchsorted(starts, words, side="right") - 1
    value = segment_sums(_BYTE_VALUES[data], words)
    same = np.append(False, (value[1:] == value[:-1]) & (line_of[1:] == line_of[:-1]))
    n_words = np.bincount(line_of, minlength=len(starts))
    repeats = np.bincount(line_of, same, minlength=len(starts)) / np.maximum(n_words, 1)
    word_length = np.minimum(lengths / np.maximum(n_words, 1), 40) / 10

    own = np.column_stack([shares, repeats, word_length, np.log1p(lengths), n_words <= 2])
    strange = np.column_stack([shares[:, 0], shares[:, 4], shares[:, 5], repeats])
    first = np.zeros(len(starts), bool)
    first[first_line[first_line < len(starts)]] = True
    before = np.where(first[:, None], strange, np.roll(strange, 1, 0))
    after = np.where(np.append(first[1:], True)[:, None], strange, np.roll(strange, -1, 0))
    return np.column_stack([own, before, after]), lengths, first_line


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        features, _, first = line_features(*flat_bytes(part.column("text")))
        ends = np.append(first[1:], len(features))
        for i, quality in enumerate(part.column("quality").to_pylist()):
            if first[i] < ends[i]:
                rows = features[first[i] : ends[i]]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([part.column("doc_id")[i].as_py()], pa.int64()), "quality": pa.array([quality], pa.int32()), "features": pa.array([rows.astype(np.float32).tobytes()], pa.binary())})


def fit_line_quality(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> chain_crf.ChainModel | None:
    """Fit on labelled documents; a document's label (1 good, 0 bad) stands for each of its lines.

    Takes the ``documents`` labelled rows of the smallest id hash with their whole texts, so the fit
    costs the same for any corpus. Rows without an id or a label are left out. None if no labelled text is left.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(documents)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    sample = sorted(tuple(r) for r in rows.mapInArrow(_fit_rows, "doc_id long, quality int, features binary").collect())
    if not sample:
        return None
    lines = [np.frombuffer(r[2], np.float32).reshape(-1, 19) for r in sample]
    sizes = np.array([len(x) for x in lines])
    return chain_crf.fit(np.concatenate(lines).astype(float), np.repeat([r[1] for r in sample], sizes), np.cumsum(sizes) - sizes, 2)


def line_quality(docs: DataFrame, model: chain_crf.ChainModel | None) -> DataFrame:
    """Add ``quality_score`` (0 to 1), ``n_lines`` and ``n_bad_lines`` to every row of ``docs``.

    Only ``text`` is read. A null or empty text, which has no line to judge, scores 0; without a
    model every other text scores 1. Columns of these names are replaced.
    """
    kept = docs.drop("quality_score", "n_lines", "n_bad_lines")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            features, lengths, first = line_features(*flat_bytes(part.column("text")))
            good = np.ones(len(features))
            if model is not None and len(features):
                good = chain_crf.marginals(model.nodes(features), np.unique(first[first < len(features)]), model.transitions)[:, 1]
            total = lambda x: np.diff(np.append(0.0, np.cumsum(x))[np.append(first, len(x))])
            score = np.clip(total(good * lengths) / np.maximum(total(lengths), 1), 0, 1)
            columns = [score, total(np.ones(len(good))).astype(np.int64), total(good < 0.5).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns)], names=[*part.schema.names, "quality_score", "n_lines", "n_bad_lines"])

    added = T.StructType().add("quality_score", "double").add("n_lines", "long").add("n_bad_lines", "long")
    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, *added.fields]))
