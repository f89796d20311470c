"""Nearest vectors by cosine, through multi-index hashing of learned binary codes.

A vector's code holds the signs of its coordinates after learned rotations. Codes are cut into
bytes, each with an index of its own. If two codes differ in at most r bits, some byte of theirs
differs in at most r / bytes bits; looking there finds every code within r. Those are ranked by the
cosine of the vectors themselves.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.blocks import in_blocks

#: Vectors that the rotations are learned from, those with the smallest hash of their id.
FIT_VECTORS = 10_000
#: Rotations, each giving a bit per dimension up to 64.
ROTATIONS = 4
#: Share of differing bits within which codes are candidates. Cosine 0.3, a fifth-nearest neighbour
#: in a few hundred random vectors of 64 dimensions, gives 0.40 on average.
RADIUS = 0.4531
SHARD_ROWS, BLOCK_QUERIES = 20_000, 5_000


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) with v as doubles; without null, empty and zero vectors and those with null or non-finite parts."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(finite & F.exists("v", lambda x: x != 0))


def learn_rotations(vectors: np.ndarray, rotations: int = ROTATIONS, rounds: int = 20) -> np.ndarray:
    """Projections (dimensions x bits): principal axes, turned so that signs lose little of the vectors."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    _, _, axes = np.linalg.svd(unit.T @ unit)
    axes = axes[: min(64, unit.shape[1])].T
    flat = unit @ axes
    random = np.random.default_rng(7)
    turned = []
    for _ in range(rotations):
        turn = np.linalg.qr(random.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
            turn = left @ right
        turned.append(axes @ turn)
    return np.hstack(turned)


def binary_codes(vectors: np.ndarray, projections: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ projections > 0, axis=1)


class MultiIndex:
    """For each byte of the codes and each value, the set of codes near it, as bitmaps."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        values = np.arange(256, dtype=np.uint8)
        close = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius // codes.shape[1]
        self.near = []
        for byte in codes.T:
            exact = np.packbits(byte[None, :] == values[:, None], axis=1)
            self.near.append(np.stack([np.bitwise_or.reduce(exact[c], axis=0) for c in close]))

    def within(self, code: np.ndarray, least: int) -> np.ndarray:
        """Places of all codes within the radius; if those are fewer than ``least``, as many of the nearest."""
        found = np.bitwise_or.reduce([near[b] for near, b in zip(self.near, code)], axis=0)
        places = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        places = places[np.bitwise_count(self.codes[places] ^ code).sum(1) <= self.radius]
        if len(places) < min(least, len(self.codes)):
            apart = np.bitwise_count(self.codes ^ code).sum(1)
            places = np.flatnonzero(apart <= np.partition(apart, min(least, len(apart)) - 1)[min(least, len(apart)) - 1])
        return places


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 5, radius: float = RADIUS) -> DataFrame:
    """(query_id, rank, id, score) for the ``k`` nearest rows found for each query, itself left out.

    Both sides come from :func:`usable_vectors`. Only vectors of equally many dimensions can be compared,
    so each length that the queries have is fitted and searched on its own. Score is the cosine in double
    precision; ties go to the smaller id. An id listed twice counts once, with the smallest of its vectors.
    An empty side gives an empty result.
    """
    rows, queries = (side.groupBy("id").agg(F.min("v").alias("v")) for side in (rows, queries))
    lengths = [r[0] for r in queries.select(F.size("v").alias("dims")).distinct().orderBy("dims").collect()]
    found = [_nearest_of_length(rows, queries, dims, k, radius) for dims in lengths or [0]]
    return reduce(DataFrame.unionByName, found)


def _nearest_of_length(rows: DataFrame, queries: DataFrame, dims: int, k: int, radius: float) -> DataFrame:
    rows, queries = (side.where(F.size("v") == dims).select("id", "v") for side in (rows, queries))
    n_rows = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).toPandas()
    projections = learn_rotations(np.array(sample["v"].tolist()).reshape(-1, max(dims, 1))) if n_rows else np.zeros((1, 8))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        base, asked = _matrix(left), _matrix(right)
        ids, found = left.column("id").to_numpy(), []
        if len(base) and len(asked):
            order = np.argsort(ids, kind="stable")
            ids, base = ids[order], base[order]
            index = MultiIndex(binary_codes(base, projections), int(radius * projections.shape[1]))
            lengths = np.sqrt((base * base).sum(1))
            for query, vector, code in zip(right.column("id").to_pylist(), asked, binary_codes(asked, projections)):
                places = index.within(code, k + 1)
                places = places[ids[places] != query]
                score = (base[places] * vector).sum(1) / (lengths[places] * np.sqrt((vector * vector).sum()))
                best = np.argsort(-score, kind="stable")[:k]
                found += zip([query] * len(best), ids[places[best]].tolist(), score[best].tolist())
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], names=["query_id", "id", "score"])

    left, right = in_blocks(rows, "id", n_rows, SHARD_ROWS, queries, "id", queries.count(), BLOCK_QUERIES)
    found = left.cogroup(right).applyInArrow(search, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("v").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))
